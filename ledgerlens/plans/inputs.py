"""Shared inputs of the jobs: typed tables under a root folder and their cleaned forms."""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.features import FEATURE_COLUMNS, build_features
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources import stores
from ledgerlens.sources.clean import (clean_ledger, model_rows, norm, one_record_customers, scored_labels,
                                      HIGH_RISK_COUNTRIES)
from ledgerlens.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """Clean ledger rows (copies collapsed, conflicting ids dropped), cleaned once per session.

    Cleaning is a shuffle of the whole ledger on ``transaction_id``; the result is stored,
    and later jobs read the stored table with their filters and columns pushed into the scan.
    """
    path = store_dir(spark, root, "clean_ledger")
    if not stores.exists(spark, path):
        clean_ledger(table(spark, root, "bank_txns")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose id has exactly one distinct record."""
    return one_record_customers(table(spark, root, "customer_profiles"))


SERVED_COLUMNS = ["segment", "home_country", "declared_risk_rating", "peer_group"]


def served_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer once with the columns that are served; of differing records the first in the order of these columns."""
    return table(spark, root, "customer_profiles").groupBy("customer_id").agg(F.min(F.struct(*SERVED_COLUMNS)).alias("_first")) \
        .select("customer_id", *[F.col(f"_first.{c}").alias(c) for c in SERVED_COLUMNS])


def features(spark: SparkSession, root: str, carry: list[str] | None = None) -> DataFrame:
    """Feature rows of the model-ready ledger, with optional ledger columns carried along."""
    return build_features(model_rows(ledger(spark, root)), customers(spark, root), carry=carry)


# Ledger columns stored next to the features: enough to split by time, group by customer and label.
STORED_CARRY = ["timestamp", "customer_id", "is_anomalous"]


def store_dir(spark: SparkSession, root: str, *parts: object) -> str:
    """Folder under the shared checkpoint folder for a table derived from ``root`` in this application.

    The key holds the data folder, the application id and the parts, so jobs of one
    session share what an earlier job stored, and a new session never reads tables
    derived from data or code that may have changed since.
    """
    app = spark.sparkContext.applicationId
    key = hashlib.sha1(json.dumps([os.path.abspath(root), app, *map(str, parts)]).encode()).hexdigest()[:16]
    return os.path.join(ensure_checkpoint_dir(spark), "models", key)


def stored_features(spark: SparkSession, root: str, carry: list[str] | None = None) -> DataFrame:
    """Feature rows of ``root``, computed once per session and stored; later jobs read the stored table.

    Returns ``transaction_id``, the features and the requested ``carry`` columns (a subset
    of ``STORED_CARRY``).
    """
    path = store_dir(spark, root, "features")
    if not stores.exists(spark, path):
        features(spark, root, carry=STORED_CARRY).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("transaction_id", *FEATURE_COLUMNS, *(carry or []))


def scored(spark: SparkSession, root: str, model_version: str | None = None) -> DataFrame:
    """Latest non-null score per (transaction, model) with the clean ledger label."""
    return scored_labels(table(spark, root, "model_scores"), ledger(spark, root), model_version)


def scored_with_customers(spark: SparkSession, root: str, model_version: str = "stacked_v7",
                          threshold: float = 0.5) -> DataFrame:
    """Scored rows of one model joined to one-record customers, flagged at the threshold."""
    s = scored(spark, root, model_version)
    led = ledger(spark, root).select("transaction_id", "customer_id")
    cust = customers(spark, root).select(
        "customer_id", norm("segment").alias("segment"), F.col("declared_risk_rating"),
        F.when(F.col("home_country").isin(HIGH_RISK_COUNTRIES), "high_risk_country")
        .otherwise("standard_country").alias("country_bucket"))
    return (s.join(led, "transaction_id").join(cust, "customer_id")
            .withColumn("flagged", F.col("score") >= F.lit(threshold)))
