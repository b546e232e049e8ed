"""The 18 behavioural features of every transaction, from each customer's own history.

Per customer the rows are ordered by (timestamp, transaction_id). Every feature
is a running total over that sequence or a difference of two:

* expanding prior mean and population deviation (amount, hour of day) come
  from running count, sum and sum of squares;
* the sliding windows (t - D, t] are ``total(current row) - total(ts <= t - D)``. Both are
  totals from the start of the sequence, so Spark adds each row once.

Rows meet once, in one shuffle. A customer with more than ``chunk_rows`` rows is cut into chunks of time of at least
30 days, which are the work of different tasks. Each chunk also gets the rows of the 30 days before it, totals of all
rows before those, and the counterparties that it shares with earlier chunks.
Sums of money are kept in whole cents (long), so differences of prefix totals are
exact and stay inside whole-stage code generation; squared amounts, which only feed
the deviation, are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import exact_group_median_mad, join_group_values
from ledgerlens.functions.stats import zscore

# Sliding windows: name and length in seconds.
WINDOWS = [("1h", 3600), ("24h", 86_400), ("7d", 7 * 86_400), ("30d", 30 * 86_400)]
MICROS = 1_000_000
CHUNK_ROWS = 1_000_000
MAD_SCALE = 1.4826
MONEY = "decimal(18,2)"
CENTS = 100

FEATURE_COLUMNS = [
    "velocity_count_1h", "velocity_sum_1h", "velocity_count_24h", "velocity_sum_24h",
    "velocity_count_7d", "velocity_sum_7d", "velocity_count_30d", "velocity_sum_30d",
    "amount_to_avg_ratio", "personal_amount_zscore", "is_new_counterparty", "is_channel_switch",
    "is_round_amount", "round_amount_count_30d", "peer_zscore", "hour_of_day", "hour_zscore",
    "is_cross_border",
]
BOOLEAN_FEATURES = ["is_new_counterparty", "is_channel_switch", "is_round_amount", "is_cross_border"]
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in BOOLEAN_FEATURES]


def peer_statistics(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact median and MAD of amount per peer group: peer_group, peer_median, peer_mad."""
    grouped = rows.select("customer_id", "amount").join(
        customers.select("customer_id", "peer_group").where(F.col("peer_group").isNotNull()), "customer_id")
    stats = exact_group_median_mad(grouped, "peer_group", "amount")
    return stats.select("peer_group", F.col("median").alias("peer_median"), F.col("mad").alias("peer_mad"))


def peer_zscore(amount: Column, median: Column, mad: Column) -> Column:
    """(amount - median) / (1.4826 MAD); 0 for a missing group or zero MAD."""
    ok = median.isNotNull() & mad.isNotNull() & (mad != 0)
    return F.when(ok, (amount - median) / (F.lit(MAD_SCALE) * mad)).otherwise(F.lit(0.0))


TOTALS = ["_cnt", "_amt", "_rnd", "_a2", "_hr", "_h2"]


def _chunked(base: DataFrame, chunk_rows: int) -> DataFrame:
    """Rows with their ``_chunk``, and for chunks after a customer's first what they need of earlier rows (``_own`` is false)."""
    busy = (base.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_t0"), F.max("_t").alias("_t1"))
            .where(F.col("_n") > chunk_rows).collect())  # at most one customer per chunk_rows rows
    longest = WINDOWS[-1][1] * MICROS
    if not busy:
        return base.select("*", F.lit(0).alias("_chunk"), F.lit(False).alias("_far"), F.lit(True).alias("_own"))
    widths = [(c, t0, max(longest, (t1 - t0) // -(-n // chunk_rows) + 1), t1) for c, n, t0, t1 in busy]
    cuts = base.sparkSession.createDataFrame(widths, "customer_id string, _t0 long, _width long, _t1 long")

    def chunk(t: Column) -> Column:
        return F.floor((t - F.col("_t0")) / F.col("_width")).cast("int")

    own = base.join(F.broadcast(cuts), "customer_id", "left").withColumn("_chunk", F.coalesce(chunk(F.col("_t")), F.lit(0)))
    parts = own.where(F.col("_t0").isNotNull())
    columns = [*base.columns, "_chunk"]
    until = chunk(F.col("_t") + F.lit(longest))
    before = parts.where((until > F.col("_chunk")) & (F.col("_chunk") < chunk(F.col("_t1")))).withColumn("_chunk", F.col("_chunk") + 1).select(*columns)
    # Rows further back count as totals, placed at the last of them, in every later chunk.
    far = (parts.groupBy("customer_id", (until + 1).alias("_from"), chunk(F.col("_t1")).alias("_last"))
           .agg(*[F.sum(c).alias(c) for c in TOTALS], F.max(F.struct("_t", "transaction_id", "channel")).alias("_end"))
           .where(F.col("_from") <= F.col("_last")).select("customer_id", *TOTALS, "_end.*", F.explode(F.sequence("_from", "_last")).alias("_chunk")))
    met = (parts.groupBy("customer_id", "counterparty_id", "_chunk").agg(F.min("_t0").alias("_t0"))
           .withColumn("_nth", F.row_number().over(Window.partitionBy("customer_id", "counterparty_id").orderBy("_chunk")))
           .where(F.col("_nth") > 1).select("customer_id", "counterparty_id", "_chunk", (F.col("_t0") - 1).alias("_t"), *[F.lit(0).alias(c) for c in TOTALS]))
    earlier = (before.withColumn("_far", F.lit(False)).unionByName(far.withColumn("_far", F.lit(True)), allowMissingColumns=True)
               .unionByName(met.withColumn("_far", F.lit(False)), allowMissingColumns=True).withColumn("_own", F.lit(False)))
    return own.select(*columns, F.lit(False).alias("_far"), F.lit(True).alias("_own")).unionByName(earlier)


def build_features(rows: DataFrame, customers: DataFrame, peer_stats: DataFrame | None = None,
                   carry: list[str] | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Feature rows for model-ready ledger rows.

    ``rows`` holds model rows (see ``sources.clean.model_rows``) of a stored table, as they are read more than once; ``customers``
    one record per id with ``peer_group``. ``peer_stats`` (peer_group, peer_median,
    peer_mad) replaces the statistics recomputed from ``rows`` when given.
    ``carry`` names extra ledger columns to keep next to the features.
    """
    carry = list(carry or [])
    hour = F.pmod(F.floor(F.unix_micros("timestamp") / F.lit(3600 * MICROS)), F.lit(24)).cast("int")
    base = rows.select(
        "transaction_id", "customer_id", "timestamp", "amount", "channel", "counterparty_id", "is_cross_border",
        *[c for c in carry if c not in ("transaction_id", "customer_id", "timestamp", "amount", "channel",
                                         "counterparty_id", "is_cross_border")],
        F.unix_micros("timestamp").alias("_t"), F.lit(1).cast("long").alias("_cnt"),
        F.round(F.col("amount") * CENTS).cast("long").alias("_amt"),
        (F.col("amount") % 100 == 0).cast("long").alias("_rnd"), (F.col("amount") * F.col("amount")).alias("_a2"),
        hour.cast("long").alias("_hr"), (hour * hour).cast("long").alias("_h2"),
    )
    if peer_stats is None:
        peer_stats = peer_statistics(base, customers)
    grouped = join_group_values(_chunked(base, chunk_rows), customers.select("customer_id", "peer_group"), ["customer_id"], "left")

    chunk = ["customer_id", "_chunk"]
    in_order = Window.partitionBy(*chunk).orderBy("_t", "transaction_id")
    run, prior = (in_order.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    dealings = Window.partitionBy(*chunk, "_far", "counterparty_id").orderBy("_t", "transaction_id")

    def until(seconds: int) -> Window:
        return Window.partitionBy(*chunk).orderBy("_t").rangeBetween(Window.unboundedPreceding, -seconds * MICROS)

    df = (grouped.repartition(*chunk).withColumn("_first", F.row_number().over(dealings) == 1)
          .select("*", *[F.sum(c).over(run).alias(f"{c}_g") for c in TOTALS], F.last("channel", ignorenulls=True).over(prior).alias("_prev_ch"))
          .select("*", *[F.sum(c).over(until(secs)).alias(f"{p}{k}") for k, (_, secs) in enumerate(WINDOWS) for c, p in (("_cnt", "_pc"), ("_amt", "_pa"))],
                  F.sum("_rnd").over(until(WINDOWS[-1][1])).alias("_pr30"))
          .where("_own"))
    df = join_group_values(df, peer_stats.select("peer_group", "peer_median", "peer_mad"), ["peer_group"], "left")

    n_prior = (F.col("_cnt_g") - 1).cast("double")
    mean = F.when(n_prior > 0, (F.col("_amt_g") - F.col("_amt")).cast("double") / CENTS / n_prior)
    var = (F.col("_a2_g") - F.col("amount") * F.col("amount")) / n_prior - mean * mean
    std = F.when(n_prior > 0, F.sqrt(F.greatest(var, F.lit(0.0))))
    h_mean = F.when(n_prior > 0, (F.col("_hr_g") - F.col("_hr")).cast("double") / n_prior)
    h_var = (F.col("_h2_g") - F.col("_hr") * F.col("_hr")).cast("double") / n_prior - h_mean * h_mean
    h_std = F.when(n_prior > 0, F.sqrt(F.greatest(h_var, F.lit(0.0))))

    feats: list[Column] = []
    for k, (name, _) in enumerate(WINDOWS):
        feats.append((F.col("_cnt_g") - F.coalesce(F.col(f"_pc{k}"), F.lit(0))).cast("double").alias(f"velocity_count_{name}"))
        feats.append(((F.col("_amt_g") - F.coalesce(F.col(f"_pa{k}"), F.lit(0))).cast("double") / CENTS)
                     .alias(f"velocity_sum_{name}"))
    feats += [
        F.when(mean.isNull() | (mean == 0), F.lit(1.0)).otherwise(F.col("amount") / mean).alias("amount_to_avg_ratio"),
        zscore(F.col("amount"), mean, std, F.greatest(F.lit(0.05) * F.abs(mean), F.lit(1.0))).alias("personal_amount_zscore"),
        F.col("_first").alias("is_new_counterparty"),
        F.coalesce(F.col("channel") != F.col("_prev_ch"), F.lit(False)).alias("is_channel_switch"),
        (F.col("_rnd") == 1).alias("is_round_amount"),
        (F.col("_rnd_g") - F.coalesce(F.col("_pr30"), F.lit(0))).cast("double").alias("round_amount_count_30d"),
        peer_zscore(F.col("amount"), F.col("peer_median"), F.col("peer_mad")).alias("peer_zscore"),
        F.col("_hr").cast("int").alias("hour_of_day"),
        zscore(F.col("_hr").cast("double"), h_mean, h_std, F.lit(1.0)).alias("hour_zscore"),
        F.col("is_cross_border"),
    ]
    out = df.select("transaction_id", *feats, *[F.col(c) for c in carry if c != "transaction_id"])
    return out.select("transaction_id", *FEATURE_COLUMNS, *[c for c in carry if c != "transaction_id"])


def model_matrix_columns(df: DataFrame, columns: list[str]) -> list[Column]:
    """Model inputs in a fixed order, booleans as 0/1 doubles."""
    return [F.col(c).cast("int").cast("double").alias(c) if dict(df.dtypes)[c] == "boolean"
            else F.col(c).cast("double").alias(c) for c in columns]
