"""Arrival typing, replies, fact checks, rules, registration, idempotent stores and incremental features."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pandas as pd
import pytest
from ledgerlens.session import scratch_path
from ledgerlens.sources import stores

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 6, 1, tzinfo=UTC)


def arrivals_frame(spark, bodies):
    rows = [(i, T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "arrival_id long, received_at timestamp, body string")


def test_append_absent_is_idempotent(spark):
    path = scratch_path(spark, "append_test")
    schema = "k string, v long"
    first = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    stores.append_absent(spark, path, first, ["k"], schema)
    stores.append_absent(spark, path, spark.createDataFrame([("a", 9), ("c", 3)], schema), ["k"], schema)
    stores.append_absent(spark, path, spark.createDataFrame([("a", 9), ("c", 3)], schema), ["k"], schema)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def _brute_force_incremental(new: pd.DataFrame, hist: pd.DataFrame) -> dict:
    """Features of each new row by replaying history and earlier arrivals one row at a time."""
    out = {}
    for cid, g in new.sort_values(["received_at", "arrival_id"]).groupby("customer_id", sort=False):
        h = hist[hist.customer_id == cid]
        earlier = []
        for r in g.itertuples():
            rows = [(x.timestamp, 0, x.transaction_id, x.amount, x.channel) for x in h.itertuples()]
            rows += [(p.timestamp, 1, i, p.amount, p.channel) for i, p in enumerate(earlier)]
            rows = sorted((x for x in rows if x[0] <= r.timestamp), key=lambda x: (x[0], x[1], x[2]))
            amts = np.array([x[3] for x in rows])
            f = {"velocity_count_24h": 1 + sum(1 for x in rows if x[0] > r.timestamp - pd.Timedelta(hours=24))}
            if len(rows):
                m, sd = amts.mean(), amts.std()
                f["personal_amount_zscore"] = (r.amount - m) / max(sd, 0.05 * abs(m), 1.0)
                f["is_channel_switch"] = rows[-1][4] != r.channel
            else:
                f["personal_amount_zscore"], f["is_channel_switch"] = 0.0, False
            out[r.source_txn_id] = f
            earlier.append(r)
    return out
