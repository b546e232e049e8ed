"""Descriptive tables of the ledger: profile, category mix, volumes and amount shapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.clean import norm


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two single-row aggregates side by side."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k").drop("_k")


def dataset_profile(raw_txns: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """One row: counts, time span, anomaly rate and data faults of the raw ledger."""
    distinct_rows = raw_txns.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    ledger = raw_txns.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("transaction_id").alias("n_distinct_ids"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.avg(F.coalesce(F.col("is_anomalous"), F.lit(False)).cast("double")).alias("anomaly_rate"),
        F.count_if(F.col("amount").isNull()).alias("n_null_amount"),
        F.count_if(F.col("amount") <= 0).alias("n_nonpositive_amount"),
        F.count_if(F.col("counterparty_id").isNull()).alias("n_null_counterparty"),
    )
    cust = raw_customers.agg(F.count(F.lit(1)).alias("n_customer_records"),
                             F.count_distinct("customer_id").alias("n_distinct_customer_ids"))
    out = _one_row_join(_one_row_join(ledger, distinct_rows), cust)
    return out.select(
        "n_rows", "n_distinct_ids", (F.col("n_rows") - F.col("_distinct")).alias("n_exact_repeats"), "n_customers",
        "first_ts", "last_ts", F.coalesce("anomaly_rate", F.lit(0.0)).alias("anomaly_rate"), "n_null_amount",
        "n_nonpositive_amount", "n_null_counterparty", "n_customer_records", "n_distinct_customer_ids")


def _shares(long: DataFrame, by: list[str], value: str) -> DataFrame:
    counts = long.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n") / total)


def category_mix(raw_customers: DataFrame, clean: DataFrame) -> DataFrame:
    """Share of each normalised value of segment, risk rating, channel and direction."""
    cust = raw_customers.distinct().select(
        F.explode(F.array(
            F.struct(F.lit("segment").alias("attribute"), norm("segment").alias("value")),
            F.struct(F.lit("declared_risk_rating").alias("attribute"), norm("declared_risk_rating").alias("value")),
        )).alias("_a")).select("_a.*")
    ledger = clean.select(
        F.explode(F.array(
            F.struct(F.lit("channel").alias("attribute"), norm("channel").alias("value")),
            F.struct(F.lit("direction").alias("attribute"), norm("direction").alias("value")),
        )).alias("_a")).select("_a.*")
    return _shares(cust.unionByName(ledger), ["attribute"], "value").select("attribute", "value", "n", "share")


def daily_volume(clean: DataFrame) -> DataFrame:
    """Transactions and anomalous transactions per UTC day, empty days included as 0."""
    per_day = clean.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txns"), F.count_if(F.col("is_anomalous")).alias("n_anomalous"))
    # The calendar has one row per day of the span, so it is bounded by the span, not by rows.
    calendar = clean.agg(F.min(F.to_date("timestamp")).alias("lo"), F.max(F.to_date("timestamp")).alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (calendar.join(per_day, "day", "left")
            .select("day", F.coalesce("n_txns", F.lit(0)).cast("long").alias("n_txns"),
                    F.coalesce("n_anomalous", F.lit(0)).cast("long").alias("n_anomalous")))


def hourly_volume(clean: DataFrame) -> DataFrame:
    """Transactions per UTC hour of day that has rows, with the share of all rows."""
    per_hour = clean.groupBy(F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n_txns"))
    return per_hour.select(F.col("hour").cast("int"), "n_txns",
                           (F.col("n_txns") / F.sum("n_txns").over(Window.partitionBy())).alias("share"))


def amount_distribution(clean: DataFrame, one_customers: DataFrame, cap: float = 20_000.0) -> DataFrame:
    """Tenth-of-a-decade bins of log10(min(amount, cap)) by segment and by label, as shares."""
    rows = (clean.where(F.col("amount") > 0).select("customer_id", "amount", "is_anomalous")
            .join(one_customers.select("customer_id", norm("segment").alias("segment")), "customer_id"))
    binned = rows.select(
        F.floor(F.log10(F.least(F.col("amount"), F.lit(cap))) * 10).cast("int").alias("bin"),
        F.explode(F.array(
            F.struct(F.lit("segment").alias("by"), F.col("segment").alias("group")),
            F.struct(F.lit("label").alias("by"), F.when(F.col("is_anomalous"), "true").otherwise("false").alias("group")),
        )).alias("_g")).select("_g.*", "bin")
    counts = binned.groupBy("by", "group", "bin").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("by", "group")))


def typology_counts(clean: DataFrame) -> DataFrame:
    """Rows and distinct customers per recorded (non-null) typology."""
    return (clean.where(F.col("typology").isNotNull()).groupBy("typology")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_id").alias("n_customers")))


def amount_histogram(clean: DataFrame, typology: str = "structuring", bins: int = 40) -> DataFrame:
    """Equal-width bins of one typology's amounts; the last bin also holds the maximum."""
    rows = clean.where((F.col("typology") == typology) & (F.col("amount") > 0)).select("amount")
    rng = rows.agg(F.min("amount").alias("lo"), F.max("amount").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.col("lo") + (i - 1) * width

    guess = F.floor((F.col("amount") - F.col("lo")) / width) + 1
    # Settle floating-point rounding against the bin edges themselves.
    fixed = (F.when(F.col("amount") < edge(guess), guess - 1)
             .when(F.col("amount") >= edge(guess + 1), guess + 1).otherwise(guess))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = _one_row_join(rows, F.broadcast(rng)).select(b.cast("int").alias("bin")) \
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    frame = rng.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("bin_low"), edge(F.col("bin") + 1).alias("bin_high"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def cross_border_rates(clean: DataFrame) -> DataFrame:
    """Cross-border share overall, by label and by typology (null typology kept as a group)."""
    rows = clean.where(F.col("is_cross_border").isNotNull())
    long = rows.select(
        F.col("is_cross_border").cast("double").alias("_x"),
        F.explode(F.array(
            F.struct(F.lit("all").alias("grouping"), F.lit(None).cast("string").alias("group")),
            F.struct(F.lit("label").alias("grouping"),
                     F.when(F.col("is_anomalous"), "true").when(~F.col("is_anomalous"), "false").alias("group")),
            F.struct(F.lit("typology").alias("grouping"), F.col("typology").alias("group")),
        )).alias("_g")).select("_g.*", "_x")
    return long.groupBy("grouping", "group").agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("cross_border_rate"))


def round_multiple_share(clean: DataFrame, multiple: float = 500.0) -> DataFrame:
    """Share of amounts divisible by ``multiple``: round-amount typology rows against normal rows."""
    rows = clean.where(F.col("amount") > 0).select(
        F.when(F.col("typology") == "round_amount", "round_amount")
        .when(F.col("typology").isNull() & (F.col("is_anomalous") == F.lit(False)), "normal").alias("group"),
        ((F.col("amount") % multiple) == 0).cast("double").alias("_r"))
    return rows.where(F.col("group").isNotNull()).groupBy("group") \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("_r").alias("share"))
