"""Feature table on small hand-built ledgers: known answers, ties, window edges and chunking."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.features import build_features

UTC = dt.timezone.utc
LEDGER = ("transaction_id string, customer_id string, timestamp timestamp, amount double, channel string, "
          "counterparty_id string, is_cross_border boolean")


def ts(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def five_rows(spark):
    """An invented ledger: four transactions of one customer over two mornings, one of another."""
    rows = [("P1", "D1", ts(3, 8), 40.0, "card", "M", False),
            ("P2", "D1", ts(3, 8, 20), 200.0, "atm", "M", False),
            ("P3", "D1", ts(3, 10, 30), 60.0, "atm", "N", False),
            ("P4", "D1", ts(4, 8, 10), 500.0, "atm", "N", False),
            ("Q1", "D2", ts(3, 9), 75.0, "card", "R", False)]
    return spark.createDataFrame(rows, LEDGER)


def customers(spark, pairs=(("C1", "retail_GB"), ("D1", "retail_GB"), ("D2", "sme_GB"))):
    return spark.createDataFrame(list(pairs), "customer_id string, peer_group string")


def by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


@pytest.mark.parametrize("chunk_rows", [1_000_000, 1])
def test_five_transactions_known_answers(spark, chunk_rows):
    f = by_id(build_features(five_rows(spark), customers(spark), chunk_rows=chunk_rows))

    def column(name):
        return [f[t][name] for t in ("P1", "P2", "P3", "P4")]

    assert column("velocity_count_1h") == [1, 2, 1, 1]
    assert column("velocity_count_24h") == [1, 2, 3, 3]
    assert column("amount_to_avg_ratio") == pytest.approx([1.0, 200 / 40, 60 / 120, 500 / 100])
    assert column("is_new_counterparty") == [True, False, True, False]
    assert column("is_channel_switch") == [False, True, False, False]
    assert column("is_round_amount") == [False, True, False, True]
    # Deviations before P3 and P4: 80 and the root of (60^2 + 100^2 + 40^2) / 3.
    assert column("personal_amount_zscore")[2:] == pytest.approx([-60 / 80, 400 / (15200 / 3) ** 0.5], abs=1e-6)
    assert column("hour_zscore") == pytest.approx([0.0, 0.0, 2.0, -2 / 3], abs=1e-9)
    assert f["Q1"]["amount_to_avg_ratio"] == 1.0 and f["Q1"]["is_new_counterparty"]


def test_changing_a_later_row_never_changes_an_earlier_one(spark):
    base = five_rows(spark)
    changed = base.withColumn("amount", F.when(F.col("transaction_id") == "P4", 1e6).otherwise(F.col("amount")))
    cols = ["velocity_sum_24h", "amount_to_avg_ratio", "personal_amount_zscore", "hour_zscore"]
    peer = spark.createDataFrame([("retail_GB", 100.0, 50.0)], "peer_group string, peer_median double, peer_mad double")
    a = by_id(build_features(base, customers(spark), peer_stats=peer))
    b = by_id(build_features(changed, customers(spark), peer_stats=peer))
    for t in ("P1", "P2", "P3"):
        assert [a[t][c] for c in cols] == [b[t][c] for c in cols]


@pytest.mark.parametrize("chunk_rows", [1_000_000, 2])
def test_ties_and_window_edges(spark, chunk_rows):
    t0 = ts(1, 12)
    rows = [("A1", "C1", t0, 10.0, "card", None, False),
            ("A2", "C1", t0, 20.0, "card", None, False),          # same instant: counts 1 then 2
            ("A3", "C1", t0 + dt.timedelta(hours=1), 30.0, "card", "K", False),   # exactly one hour later
            ("A4", "C1", t0 + dt.timedelta(days=30), 500.0, "atm", "K", True)]  # exactly 30 days after A1/A2
    f = by_id(build_features(spark.createDataFrame(rows, LEDGER), customers(spark), chunk_rows=chunk_rows))
    assert f["A1"]["velocity_count_1h"] == 1 and f["A2"]["velocity_count_1h"] == 2
    assert f["A3"]["velocity_count_1h"] == 1           # the rows one hour old are outside (t - 1h, t]
    assert f["A3"]["velocity_count_24h"] == 3
    assert f["A4"]["velocity_count_30d"] == 2          # A1 and A2 sit exactly on the open edge
    assert f["A4"]["velocity_sum_30d"] == pytest.approx(530.0)
    assert f["A1"]["is_new_counterparty"] and not f["A2"]["is_new_counterparty"]   # a null counterparty repeats
    assert f["A4"]["is_channel_switch"] and f["A4"]["is_cross_border"]
    assert f["A4"]["round_amount_count_30d"] == 1


def test_orphan_customer_keeps_its_row_with_zero_peer_score(spark):
    rows = five_rows(spark).unionByName(spark.createDataFrame([("TXN9", "C9", ts(3, 0), 5.0, "card", "Q", False)], LEDGER))
    f = by_id(build_features(rows, customers(spark)))
    assert "TXN9" in f and f["TXN9"]["peer_zscore"] == 0.0


def test_zero_mad_gives_zero_peer_score(spark):
    peer = spark.createDataFrame([("retail_GB", 100.0, 0.0)], "peer_group string, peer_median double, peer_mad double")
    f = by_id(build_features(five_rows(spark), customers(spark), peer_stats=peer))
    assert all(f[t]["peer_zscore"] == 0.0 for t in ("P1", "P2", "P3", "P4"))


def test_result_does_not_depend_on_partitioning(spark):
    rows = five_rows(spark)
    a = sorted(build_features(rows, customers(spark)).collect())
    b = sorted(build_features(rows.repartition(5), customers(spark), chunk_rows=1).collect())
    assert a == b


def test_a_busy_customer_cut_into_chunks_has_the_same_features(spark):
    """An invented customer with a payment every 31 hours for 300 days, long pauses and few counterparties, some of them null."""
    rows = [(f"B{i:03}", "C1", ts(1, 0) + dt.timedelta(hours=31 * i + (2000 if i > 120 else 0)), 50.0 * (1 + i * i % 13), ["card", "atm", "wire"][i * i % 3],
             None if i % 50 == 49 else f"K{i * i % 23}", False) for i in range(230)]
    ledger = spark.createDataFrame(rows, LEDGER)
    whole, cut = (by_id(build_features(ledger, customers(spark), chunk_rows=n)) for n in (1_000_000, 20))
    assert len(cut) == len(rows)
    for i, row in whole.items():
        assert list(cut[i][1:]) == pytest.approx(list(row[1:]))
    assert sum(r["is_new_counterparty"] for r in cut.values()) == len({r[5] for r in rows})


def test_rows_of_one_peer_group_or_customer_are_not_one_task(spark):
    """All rows of a busy customer, who is also a whole peer group, are spread over tasks."""
    rows = spark.range(4000).select(
        F.format_string("T%05d", "id").alias("transaction_id"), F.lit("D2").alias("customer_id"),
        (F.lit("2024-01-01").cast("timestamp") + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("timestamp"), (F.col("id") % 90 + 1.0).alias("amount"),
        F.lit("card").alias("channel"), F.lit("M").alias("counterparty_id"), F.lit(False).alias("is_cross_border"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = build_features(rows, customers(spark), chunk_rows=500).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in sizes) < 4000
