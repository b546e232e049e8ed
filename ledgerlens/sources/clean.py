"""Cleaning rules shared by every job.

* Clean ledger: the raw ledger with exact copies collapsed and transaction ids
  that still carry conflicting rows dropped. One shuffle on ``transaction_id``
  with map-side combining: per id the smallest and largest whole row are kept,
  and the id survives only when they are equal.
* Model rows: clean ledger rows a model can use: a positive amount and a
  channel and direction inside their domains after trimming and lower-casing.
* Customers: either the ids with exactly one distinct record, or the first
  distinct record of each id.
* Scores: the latest non-null score of each (transaction, model).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed values of the categorical ledger and customer columns.
CHANNELS = ["online", "card", "atm", "branch", "wire"]
DIRECTIONS = ["debit", "credit"]
SEGMENTS = ["retail", "sme", "private_banking"]
RATINGS = ["low", "medium", "high"]
TYPOLOGIES = ["structuring", "layering", "round_amount", "velocity_spike", "peer_deviation", "geographic_risk"]
VERDICTS = ["true_positive", "false_positive", "needs_review"]
# Home countries treated as high risk.
HIGH_RISK_COUNTRIES = ["KY", "PA", "MT", "CY"]

LEDGER_COLUMNS = ["transaction_id", "customer_id", "timestamp", "amount", "direction", "channel",
                  "counterparty_id", "counterparty_country", "is_cross_border", "is_anomalous", "typology"]
CUSTOMER_COLUMNS = ["customer_id", "segment", "home_country", "declared_risk_rating", "peer_group",
                    "signup_date", "relative_monthly_txn_rate", "amount_mu", "amount_sigma"]


def norm(col: str | Column) -> Column:
    """Trimmed, lower-cased text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def _unique_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key has exactly one distinct row, exact copies collapsed."""
    rest = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in rest])
    agg = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return agg.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(key, *[F.col(f"_lo.{c}").alias(c) for c in rest])


def clean_ledger(txns: DataFrame) -> DataFrame:
    """Distinct ledger rows with ids that still repeat (conflicting rows) dropped."""
    return _unique_rows(txns.select(*LEDGER_COLUMNS), "transaction_id")


def model_rows(clean: DataFrame) -> DataFrame:
    """Clean rows usable by features and models; channel and direction normalised."""
    return (clean.withColumn("channel", norm("channel")).withColumn("direction", norm("direction"))
            .where(F.col("amount").isNotNull() & (F.col("amount") > 0)
                   & F.col("channel").isin(CHANNELS) & F.col("direction").isin(DIRECTIONS)))


def is_debit() -> Column:
    return norm("direction") == F.lit("debit")


def is_credit() -> Column:
    return norm("direction") == F.lit("credit")


def one_record_customers(customers: DataFrame) -> DataFrame:
    """Customers whose id has exactly one distinct record (exact copies collapsed)."""
    return _unique_rows(customers.select(*CUSTOMER_COLUMNS), "customer_id")


def first_customer_records(customers: DataFrame) -> DataFrame:
    """First distinct record per customer id, ordering records by all their columns ascending."""
    rest = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    agg = customers.groupBy("customer_id").agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_r"))
    return agg.select("customer_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def latest_scores(scores: DataFrame, model_version: str | None = None) -> DataFrame:
    """Latest non-null score per (transaction, model) by ``scored_at``."""
    s = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    if model_version is not None:
        s = s.where(F.col("model_version") == model_version)
    return (s.groupBy("transaction_id", "model_version")
            .agg(F.max_by("score", "scored_at").alias("score"), F.max("scored_at").alias("scored_at")))


def scored_labels(scores: DataFrame, clean: DataFrame, model_version: str | None = None) -> DataFrame:
    """Latest scores joined to the clean ledger's label: transaction_id, model_version, score, label."""
    return (latest_scores(scores, model_version)
            .join(clean.select("transaction_id", F.col("is_anomalous").alias("label")), "transaction_id"))
