"""Data-quality gates: one (rule, n_violations) row per rule, zeros included.

Each gate is a single aggregate of ``count_if`` expressions, unpivoted into rows,
so a check costs one scan however many rules it has. ``quarantine_*`` returns
the violating rows with their rule for a caller to store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.sources.clean import CHANNELS, CUSTOMER_COLUMNS, DIRECTIONS, RATINGS, SEGMENTS, TYPOLOGIES


def _rules_to_rows(agg: DataFrame, names: list[str], name_col: str = "rule") -> DataFrame:
    stack = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return agg.selectExpr(f"stack({len(names)}, {stack}) AS ({name_col}, n_violations)")


def raise_on_violations(report: DataFrame) -> DataFrame:
    """Fail when any rule has a positive count; return the report otherwise."""
    bad = report.where(F.col("n_violations") > 0).collect()
    if bad:
        raise ValueError("data-quality violations: " + ", ".join(f"{r[0]}={r[1]}" for r in bad))
    return report


def transaction_rules() -> dict[str, Column]:
    """Per-row transaction rules (values as stored, no trimming)."""
    return {
        "null_amount": F.col("amount").isNull(),
        "nonpositive_amount": F.col("amount") <= 0,
        "bad_direction": ~F.col("direction").isin(DIRECTIONS) | F.col("direction").isNull(),
        "bad_channel": ~F.col("channel").isin(CHANNELS) | F.col("channel").isNull(),
        "null_counterparty_id": F.col("counterparty_id").isNull(),
        "null_counterparty_country": F.col("counterparty_country").isNull(),
        "null_is_cross_border": F.col("is_cross_border").isNull(),
        "typology_without_label": F.col("typology").isNotNull() & (F.col("is_anomalous") == F.lit(False)),
        "label_without_typology": (F.col("is_anomalous") == F.lit(True)) & F.col("typology").isNull(),
        "bad_typology": F.col("typology").isNotNull() & ~F.col("typology").isin(TYPOLOGIES),
    }


def validate_transactions(txns: DataFrame) -> DataFrame:
    """Violation counts of the transaction schema rules over all raw rows."""
    rules = transaction_rules()
    agg = txns.agg((F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("duplicate_transaction_id"),
                   *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    return _rules_to_rows(agg, ["duplicate_transaction_id", *rules])


def quarantine_transactions(txns: DataFrame) -> DataFrame:
    """Raw rows that break a per-row rule, one row per (row, rule); repeated ids included."""
    rules = transaction_rules()
    repeated = txns.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    flagged = txns.join(repeated, "transaction_id", "left").select(
        *txns.columns,
        F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()],
                         F.when(F.col("_n").isNotNull(), F.lit("duplicate_transaction_id"))),
                 lambda x: x.isNotNull()).alias("_rules"))
    return flagged.where(F.size("_rules") > 0).select(*txns.columns, F.explode("_rules").alias("rule"))


def validate_customers(customers: DataFrame) -> DataFrame:
    """Violation counts of the customer schema rules over all rows as stored."""
    checks = {f"null_{c}": F.col(c).isNull() for c in CUSTOMER_COLUMNS}
    checks.update({
        "bad_segment": F.col("segment").isNotNull() & ~F.col("segment").isin(SEGMENTS),
        "bad_rating": F.col("declared_risk_rating").isNotNull() & ~F.col("declared_risk_rating").isin(RATINGS),
        "nonpositive_rate": F.col("relative_monthly_txn_rate") <= 0,
        "nonpositive_sigma": F.col("amount_sigma") <= 0,
    })
    agg = customers.agg((F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("duplicate_customer_id"),
                        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    return _rules_to_rows(agg, [*[f"null_{c}" for c in CUSTOMER_COLUMNS], "duplicate_customer_id",
                                "bad_segment", "bad_rating", "nonpositive_rate", "nonpositive_sigma"])


NONNEGATIVE = [c for c in FEATURE_COLUMNS if c.startswith("velocity_")] + ["amount_to_avg_ratio", "round_amount_count_30d"]


def validate_features(features: DataFrame) -> DataFrame:
    """Feature-table checks: no negative counts, sums or ratios, hours in 0-23, no nulls or extra columns."""
    present = set(features.columns)
    checks: dict[str, Column] = {}
    for c in NONNEGATIVE:
        checks[f"negative_{c}"] = F.col(c) < 0 if c in present else F.lit(True)
    checks["bad_hour"] = ~F.col("hour_of_day").between(0, 23) if "hour_of_day" in present else F.lit(True)
    for c in FEATURE_COLUMNS:
        checks[f"null_{c}"] = F.col(c).isNull() if c in present else F.lit(True)
    extra = len([c for c in features.columns if c not in FEATURE_COLUMNS and c != "transaction_id"])
    agg = features.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()],
                       F.lit(extra).cast("long").alias("extra_columns"))
    return _rules_to_rows(agg, [*checks, "extra_columns"])


def validate_keys(txns: DataFrame, customers: DataFrame, scores: DataFrame, feedback: DataFrame,
                  replies: DataFrame) -> DataFrame:
    """Key checks: repeated ids, orphan references and repeated score pairs."""
    ids = txns.select("transaction_id").distinct()

    def orphans(df: DataFrame, name: str) -> DataFrame:
        return df.join(ids, "transaction_id", "left_anti").agg(F.count(F.lit(1)).alias(name))

    parts = [
        txns.agg((F.count(F.lit(1)) - F.count_distinct("transaction_id")).alias("txn_id_repeats")),
        customers.agg((F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("customer_id_repeats")),
        txns.join(customers.select("customer_id").distinct(), "customer_id", "left_anti")
            .agg(F.count(F.lit(1)).alias("orphan_txn_customer")),
        orphans(scores, "orphan_score"), orphans(feedback, "orphan_feedback"), orphans(replies, "orphan_reply"),
        scores.agg((F.count(F.lit(1)) - F.count_distinct("transaction_id", "model_version")).alias("score_pair_repeats")),
    ]
    agg = parts[0]
    for p in parts[1:]:
        agg = agg.withColumn("_k", F.lit(1)).join(p.withColumn("_k", F.lit(1)), "_k").drop("_k")
    names = ["txn_id_repeats", "customer_id_repeats", "orphan_txn_customer", "orphan_score", "orphan_feedback",
             "orphan_reply", "score_pair_repeats"]
    return _rules_to_rows(agg, names, "check")
