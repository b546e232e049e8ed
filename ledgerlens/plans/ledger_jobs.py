"""Jobs over the ledger tables under a root folder: scans, quality gates, profiles,
pattern scans, lookups and the feature table. Each takes ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import patterns, profiling, quality
from ledgerlens.functions.ranking import global_rank
from ledgerlens.operators.features import peer_statistics, peer_zscore
from ledgerlens.plans import inputs
from ledgerlens.session import scratch_path
from ledgerlens.sources import stores
from ledgerlens.sources.clean import first_customer_records, model_rows
from ledgerlens.sources.tables import SCHEMAS, check_schema, read_raw, require_schema
from ledgerlens.functions.stats import two_proportion_z


def scan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Read customers and transactions with their declared schemas; fail on a missing or mistyped column."""
    rows = []
    for name in ("bank_txns", "customer_profiles"):
        df = require_schema(read_raw(spark, root, name), name)
        rows.append(df.select(*SCHEMAS[name].fieldNames()).agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).alias("n_columns"),
                            F.lit(check_schema(df, name)).alias("schema_ok")))
    return rows[0].unionByName(rows[1])


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 18 features of every clean transaction (computed once per session), written partitioned by booking date and read back."""
    path = scratch_path(spark, "feature_table")
    stores.write_features(inputs.stored_features(spark, root, carry=["timestamp"]), path)
    return stores.read_features(spark, path)


def features_load_or_build(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored features when present, else computed and stored for the next call."""
    path = store or inputs.store_dir(spark, root, "feature_store")
    feats = stores.load_or_build_features(spark, path, lambda: inputs.stored_features(spark, root, carry=["timestamp"]))
    return feats.select("transaction_id", "velocity_count_24h", "peer_zscore", "is_new_counterparty")


def peer_group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and median absolute deviation of amount per peer group, over model-ready rows.

    These are the statistics behind every transaction's peer z-score; a refresh of the
    stored peer statistics publishes the same numbers.
    """
    return peer_statistics(model_rows(inputs.ledger(spark, root)), inputs.customers(spark, root))


def validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rule violation counts of the raw ledger; violating rows go to a quarantine table."""
    txns = inputs.table(spark, root, "bank_txns")
    quality.quarantine_transactions(txns).write.mode("overwrite").parquet(scratch_path(spark, "txn_quarantine"))
    return quality.validate_transactions(txns)


def validate_customers(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_customers(inputs.table(spark, root, "customer_profiles"))


def validate_features(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_features(inputs.stored_features(spark, root))


def validate_keys(spark: SparkSession, root: str) -> DataFrame:
    names = ["bank_txns", "customer_profiles", "model_scores", "analyst_feedback", "explanation_replies"]
    return quality.validate_keys(*[inputs.table(spark, root, n) for n in names])


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.dataset_profile(inputs.table(spark, root, "bank_txns"), inputs.table(spark, root, "customer_profiles"))


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    return profiling.category_mix(inputs.table(spark, root, "customer_profiles"), inputs.ledger(spark, root))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return profiling.daily_volume(inputs.ledger(spark, root))


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return profiling.hourly_volume(inputs.ledger(spark, root))


def amount_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiling.amount_distribution(inputs.ledger(spark, root), inputs.customers(spark, root))


def typology_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.typology_counts(inputs.ledger(spark, root))


def amount_histogram(spark: SparkSession, root: str, typology: str = "structuring") -> DataFrame:
    return profiling.amount_histogram(inputs.ledger(spark, root), typology)


def cross_border_rates(spark: SparkSession, root: str) -> DataFrame:
    return profiling.cross_border_rates(inputs.ledger(spark, root))


def round_multiple_share(spark: SparkSession, root: str) -> DataFrame:
    return profiling.round_multiple_share(inputs.ledger(spark, root))


def scan_structuring(spark: SparkSession, root: str) -> DataFrame:
    return patterns.scan_structuring(inputs.ledger(spark, root))


def scan_layering(spark: SparkSession, root: str) -> DataFrame:
    return patterns.scan_layering(inputs.ledger(spark, root))


def scan_round_amounts(spark: SparkSession, root: str, min_count: int = 3) -> DataFrame:
    return patterns.scan_round_amounts(inputs.ledger(spark, root), min_count=min_count)


def scan_velocity_spikes(spark: SparkSession, root: str) -> DataFrame:
    return patterns.scan_velocity_spikes(inputs.ledger(spark, root))


def scan_peer_deviation(spark: SparkSession, root: str) -> DataFrame:
    return patterns.scan_peer_deviation(inputs.ledger(spark, root), inputs.stored_features(spark, root))


def scan_geographic_risk(spark: SparkSession, root: str) -> DataFrame:
    return patterns.scan_geographic_risk(inputs.ledger(spark, root))


def two_proportion_ztest(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly rate of cross-border against domestic transactions, pooled two-sided z-test."""
    rows = inputs.ledger(spark, root).where(F.col("is_cross_border").isNotNull())
    lab = F.coalesce(F.col("is_anomalous"), F.lit(False))
    agg = rows.agg(F.count_if(F.col("is_cross_border") & lab).alias("count1"),
                   F.count_if(F.col("is_cross_border")).alias("nobs1"),
                   F.count_if(~F.col("is_cross_border") & lab).alias("count2"),
                   F.count_if(~F.col("is_cross_border")).alias("nobs2"))
    z, p = two_proportion_z(F.col("count1"), F.col("nobs1"), F.col("count2"), F.col("nobs2"))
    return agg.select("count1", "nobs1", "count2", "nobs2", z.alias("z"), p.alias("p_value"))


def customer_history(spark: SparkSession, root: str, customer_id: str = "C0000000000") -> DataFrame:
    """All clean rows of one customer, oldest first, numbered from 1."""
    rows = inputs.ledger(spark, root).where(F.col("customer_id") == customer_id)
    ranked = global_rank(rows, ["timestamp", "transaction_id"], "_r")
    return ranked.select((F.col("_r") + 1).alias("seq"), "transaction_id", "timestamp", "amount", "direction",
                         "channel", "counterparty_id")


def _most_reviewed(feedback: DataFrame) -> str | None:
    row = (feedback.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), "transaction_id").limit(1).collect())
    return row[0][0] if row else None


def feedback_history(spark: SparkSession, root: str, transaction_id: str | None = None) -> DataFrame:
    """A transaction's distinct verdicts, newest first (default: the most reviewed transaction)."""
    fb = inputs.table(spark, root, "analyst_feedback")
    tid = transaction_id if transaction_id is not None else _most_reviewed(fb)
    rows = fb.where(F.col("transaction_id") == F.lit(tid)).distinct()
    w = Window.orderBy(F.col("submitted_at").desc(), F.col("feedback_id").desc())
    return rows.select(F.row_number().over(w).alias("seq"), "feedback_id", "verdict", "note", "submitted_at")


def lookup_by_key(spark: SparkSession, root: str, keys: list[str] | DataFrame | None = None) -> DataFrame:
    """Ledger, customer and stored peer-statistics rows for given transaction ids.

    ``keys`` is a list of ids or a one-column DataFrame of them; by default the ids
    investigators have given verdicts on.
    """
    if keys is None:
        key_df = inputs.table(spark, root, "analyst_feedback").select("transaction_id").distinct()
    elif isinstance(keys, DataFrame):
        key_df = keys.select(F.col(keys.columns[0]).alias("transaction_id")).distinct()
    else:
        key_df = spark.createDataFrame([(k,) for k in keys], "transaction_id string").distinct()
    led = inputs.table(spark, root, "bank_txns").distinct().join(key_df, "transaction_id", "left_semi")
    cust = first_customer_records(inputs.table(spark, root, "customer_profiles")).select("customer_id", "segment", "peer_group")
    peers = inputs.table(spark, root, "stored_peer_stats").select("peer_group", "peer_median", "peer_mad")
    return (led.join(cust, "customer_id", "left").join(peers, "peer_group", "left")
            .select("transaction_id", "customer_id", "amount", "segment", "peer_group", "peer_median", "peer_mad"))


def peer_zscore_frozen(spark: SparkSession, root: str) -> DataFrame:
    """Peer z-score of every clean transaction against the stored (frozen) peer statistics."""
    led = inputs.ledger(spark, root).select("transaction_id", "customer_id", "amount")
    cust = inputs.customers(spark, root).select("customer_id", "peer_group")
    peers = inputs.table(spark, root, "stored_peer_stats").select("peer_group", "peer_median", "peer_mad")
    out = led.join(cust, "customer_id", "left").join(peers, "peer_group", "left")
    return out.select("transaction_id", "peer_group",
                      peer_zscore(F.col("amount"), F.col("peer_median"), F.col("peer_mad")).alias("peer_zscore"))

