"""Distributed global ranks and exact per-group medians.

A global rank over a whole table cannot use an unpartitioned window (one task
would sort everything). Instead the sort key is cut into balanced ranges at
sampled boundaries, each range is ranked by its own window task, and a tiny
table of range sizes (one row per range, bounded by the range count) gives each
range its offset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2_000_000
#: Tables are cut into at least so many ranges, unless these would have fewer rows than is worth a task.
LEAST_RANGES, LEAST_ROWS = 64, 20_000
SAMPLE_PER_RANGE = 64
MAX_RANGES = 4096


def _range_index(key: Column, bounds: list[Column]) -> Column:
    """Index of the range holding ``key``: number of boundaries <= key, by binary search."""

    def build(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key < bounds[mid], build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def range_ids(df: DataFrame, order_cols: list[str], rows_per_range: int = ROWS_PER_RANGE,
              seed: int = 17) -> tuple[DataFrame, int]:
    """Add ``_range``: ranges of the ascending composite key with about ``rows_per_range`` rows each, or fewer.

    A range is the work of one task, also in jobs that read a table stored by range, so smaller tables are cut as well.
    Boundaries come from a bounded sample of keys (at most SAMPLE_PER_RANGE per range),
    so the driver never holds more than a few hundred thousand keys.
    """
    n = df.count()
    n_ranges = max(1, min(MAX_RANGES, max(math.ceil(n / rows_per_range), min(LEAST_RANGES, n // LEAST_ROWS))))
    if n_ranges == 1:
        return df.withColumn("_range", F.lit(0)), 1
    fraction = min(1.0, SAMPLE_PER_RANGE * n_ranges / n)
    sample = df.select(*order_cols).sample(False, fraction, seed).orderBy(*order_cols).collect()
    step = len(sample) / n_ranges
    picks = sorted({tuple(sample[min(len(sample) - 1, int(i * step))]) for i in range(1, n_ranges)})
    key = F.struct(*[F.col(c) for c in order_cols])
    bounds = [F.struct(*[F.lit(v).cast(df.schema[c].dataType) for v, c in zip(p, order_cols)]) for p in picks]
    return df.withColumn("_range", _range_index(key, bounds)), len(bounds) + 1


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank",
                rows_per_range: int = ROWS_PER_RANGE, stored: bool = False) -> DataFrame:
    """Add a 0-based dense position over the ascending, unique, non-null key ``order_cols``.

    The rank counts its input, samples it and reads it twice more; unless ``stored`` says
    ``df`` is already a stored table, it is checkpointed first so those passes do not
    recompute it.
    """
    if not stored:
        df = df.checkpoint()
    ranged, n_ranges = range_ids(df, order_cols, rows_per_range)
    local = Window.partitionBy("_range").orderBy(*order_cols)
    ranked = ranged.withColumn("_pos", F.row_number().over(local) - 1)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the offset table is bounded by MAX_RANGES, so broadcasting it is safe.
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_range", "_off")
    return (ranked.join(F.broadcast(offsets), "_range")
            .withColumn(rank_col, (F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_range", "_pos", "_off"))


#: Tables with one row per group are sent to all tasks up to this many groups.
MOST_GROUPS_SENT = 100_000


def join_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a table that has one row per group. If it has few, it goes to the rows, so that a huge group needn't move."""
    groups = groups.checkpoint()
    return rows.join(F.broadcast(groups) if groups.count() <= MOST_GROUPS_SENT else groups, keys, how)


def exact_group_median(df: DataFrame, group_col: str, value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median of ``value_col`` per group (mean of the two middle values for even counts).

    Rows are first collapsed to (group, value, count) with map-side combining, so memory
    scales with the number of distinct values, not with rows. The running counts come
    from ``grouped_running_sums``, which cuts the (group, value) key into balanced
    ranges, so a group holding a third of all values is still spread over many tasks.
    """
    return _median_of_counts(_value_counts(df, group_col, value_col), group_col, value_col, out_col)


def _value_counts(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Rows per (group, value), as ``_c``. Stored, since medians read it several times."""
    return (df.where(F.col(value_col).isNotNull() & F.col(group_col).isNotNull())
            .groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_c"))).checkpoint()


def _median_of_counts(counts: DataFrame, group_col: str, value_col: str, out_col: str) -> DataFrame:
    sizes = counts.groupBy(group_col).agg(F.sum("_c").alias("_n"))
    running = grouped_running_sums(counts, [group_col], [value_col], ["_c"]).withColumnRenamed("_c_cum", "_cum")
    cum = join_group_values(running, sizes, [group_col]).withColumn("_prev", F.col("_cum") - F.col("_c"))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)

    def at(pos: Column) -> Column:
        return (F.col("_prev") <= pos) & (pos < F.col("_cum"))

    picked = cum.groupBy(group_col).agg(
        F.max(F.when(at(lo), F.col(value_col))).alias("_lo"),
        F.max(F.when(at(hi), F.col(value_col))).alias("_hi"),
    )
    return picked.select(group_col, ((F.col("_lo") + F.col("_hi")) / 2.0).cast("double").alias(out_col))


def exact_group_median_mad(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Per group: exact median and median absolute deviation from it."""
    counts = _value_counts(df, group_col, value_col)
    med = _median_of_counts(counts, group_col, value_col, "median").checkpoint()
    dev = (join_group_values(counts, med, [group_col]).groupBy(group_col, F.abs(F.col(value_col) - F.col("median")).alias("_dev"))
           .agg(F.sum("_c").alias("_c")).checkpoint())
    mad = _median_of_counts(dev, group_col, "_dev", "mad")
    return med.join(mad, group_col)


def grouped_running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], sum_cols: list[str],
                         rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` per group along the ascending unique key ``order_cols``.

    Rows are cut into balanced ranges of (group, key); each range is summed by its own window
    task and a table of per-(range, group) totals supplies the offsets, so a group holding
    most of the rows is still spread over many tasks.
    """
    ranged, _ = range_ids(df, group_cols + order_cols, rows_per_range)
    run = Window.partitionBy("_range", *group_cols).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select("*", *[F.sum(c).over(run).alias(f"_{c}_run") for c in sum_cols])
    totals = ranged.groupBy("_range", *group_cols).agg(*[F.sum(c).alias(f"_{c}_tot") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *group_cols, *[F.sum(f"_{c}_tot").over(before).alias(f"_{c}_off") for c in sum_cols])
    joined = local.join(offsets, ["_range", *group_cols], "left")
    return joined.select(
        *df.columns,
        *[(F.coalesce(F.col(f"_{c}_off"), F.lit(0)) + F.col(f"_{c}_run")).alias(f"{c}_cum") for c in sum_cols])


def _levels_below(levels: list[float], position, bound: Column) -> Column:
    """Number of ascending ``levels`` whose ``position(level)`` is below ``bound``, by binary search."""

    def build(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(position(F.lit(levels[mid])) < bound, build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(levels))


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, levels: list[float]) -> DataFrame:
    """Quantiles with linear interpolation between order statistics (position q * (n - 1)).

    ``group_cols`` must name at least one column (use a constant column for a whole table).
    Returns one row per group and level: group columns, ``level`` (index into ``levels``),
    ``q`` (the level) and ``quantile``. Values are first collapsed to distinct (group, value)
    counts, so repeated values cost nothing and memory never holds a whole group.
    """
    vals = df.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)) if dict(df.dtypes)[value_col] == "double" \
        else df.where(F.col(value_col).isNotNull())
    # Stored once: the range split counts and samples it, and the totals read it again.
    counts = vals.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    cum = grouped_running_sums(counts, group_cols, [value_col], ["_c"])
    sizes = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    lv = F.array(*[F.lit(float(q)) for q in levels])
    prev = F.col("_c_cum") - F.col("_c")
    # Cheap first cut: a value matters only if its position interval [prev, cum) holds some
    # level's lower or upper order statistic; a few rows per level pass.
    qs = sorted({float(q) for q in levels})
    last = F.col("_n") - 1

    def holds(rounding) -> Column:
        return (_levels_below(qs, lambda q: rounding(q * last), prev)
                < _levels_below(qs, lambda q: rounding(q * last), F.col("_c_cum")))

    with_n = join_group_values(cum, sizes, group_cols).where(holds(F.floor) | holds(F.ceil))
    # For each remaining value, the levels whose lower or upper order statistic it holds.
    picks = with_n.select(
        *group_cols, F.col(value_col).cast("double").alias("_v"), "_n", prev.alias("_prev"), F.col("_c_cum").alias("_cum"),
        F.filter(F.transform(lv, lambda q, i: F.struct(i.alias("level"), q.alias("q"))),
                 lambda s: ((F.floor(s["q"] * (F.col("_n") - 1)) >= prev) & (F.floor(s["q"] * (F.col("_n") - 1)) < F.col("_c_cum")))
                 | ((F.ceil(s["q"] * (F.col("_n") - 1)) >= prev) & (F.ceil(s["q"] * (F.col("_n") - 1)) < F.col("_c_cum"))))
        .alias("_lv"))
    small = picks.where(F.size("_lv") > 0).select(*group_cols, "_v", "_n", "_prev", "_cum", F.explode("_lv").alias("_l"))
    pos = F.col("_l.q") * (F.col("_n") - 1)
    lo_in = (F.floor(pos) >= F.col("_prev")) & (F.floor(pos) < F.col("_cum"))
    hi_in = (F.ceil(pos) >= F.col("_prev")) & (F.ceil(pos) < F.col("_cum"))
    per = small.groupBy(*group_cols, F.col("_l.level").alias("level"), F.col("_l.q").alias("q"), "_n").agg(
        F.max(F.when(lo_in, F.col("_v"))).alias("_lo"), F.max(F.when(hi_in, F.col("_v"))).alias("_hi"))
    frac = F.col("q") * (F.col("_n") - 1) - F.floor(F.col("q") * (F.col("_n") - 1))
    return per.select(*group_cols, "level", "q",
                      (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac).alias("quantile"))
