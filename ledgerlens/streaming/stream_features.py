"""Arrival features maintained continuously with per-customer state.

The stored history is read once, when the stream first starts, and becomes each
customer's state; later micro-batches read only the state of their own
customers. That state is keyed, and no entry grows with a customer's history:
running totals, one entry per counterparty and per source id already processed
(so replays are ignored), totals per hour of the last 30 days, and the events of
those hours in pages of bounded size. Hours that no window reaches any more are
removed. An arrival dated before the customer's latest seen row is marked late:
its features are null, but it still enters the state, because later rows count
it in their history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import MapState, StatefulProcessor, StatefulProcessorHandle

from ledgerlens.operators.features import MAD_SCALE, MICROS, WINDOWS
from ledgerlens.session import ship_package

HOUR = 3600 * MICROS
THIRTY_DAYS = 30 * 86_400 * MICROS
#: Events in one state entry, at most.
PAGE = 256
#: Keyed map state needs Spark's RocksDB store.
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OUTPUT_SCHEMA = T.StructType([
    T.StructField("source_txn_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("arrival_id", T.LongType()), T.StructField("timestamp_us", T.LongType()),
    T.StructField("amount", T.DoubleType()), T.StructField("late", T.BooleanType()),
    *[T.StructField(f"velocity_count_{n}", T.DoubleType()) for n, _ in WINDOWS],
    T.StructField("velocity_sum_30d", T.DoubleType()), T.StructField("amount_to_avg_ratio", T.DoubleType()),
    T.StructField("personal_amount_zscore", T.DoubleType()), T.StructField("is_new_counterparty", T.BooleanType()),
    T.StructField("is_channel_switch", T.BooleanType()), T.StructField("round_amount_count_30d", T.DoubleType()),
    T.StructField("peer_zscore", T.DoubleType()), T.StructField("hour_zscore", T.DoubleType()),
])
TOTALS_SCHEMA = ("n long, amount double, amount_squares double, hour double, hour_squares double, last_t long, "
                 "last_channel string, peer_group string")
TOTALS = [field.split()[0] for field in TOTALS_SCHEMA.split(", ")]
NULL_CP = "\u0000null"


def history_rows(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored history as rows that the state starts from.

    Per customer: one row of totals (``n`` set), one per counterparty (``counterparty`` set) and one per event of the
    30 days before the latest (``t`` set).
    """
    h = history.select("customer_id", F.unix_micros("timestamp").alias("t"), "amount", "channel",
                       F.coalesce("counterparty_id", F.lit(NULL_CP)).alias("counterparty"), "transaction_id")
    hour = F.pmod(F.floor(F.col("t") / F.lit(HOUR)), F.lit(24)).cast("double")
    last = F.max(F.struct("t", "transaction_id", "channel"))
    totals = h.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"),
        F.sum(F.col("amount") * F.col("amount")).alias("amount_squares"), F.sum(hour).alias("hour"),
        F.sum(hour * hour).alias("hour_squares"), last["t"].alias("last_t"), last["channel"].alias("last_channel"))
    events = (h.join(totals.select("customer_id", "last_t"), "customer_id")
              .where(F.col("t") > F.col("last_t") - F.lit(THIRTY_DAYS)).select("customer_id", "t", "amount"))
    return (totals.join(customers.select("customer_id", "peer_group"), "customer_id", "left")
            .unionByName(h.select("customer_id", "counterparty").distinct(), allowMissingColumns=True)
            .unionByName(events, allowMissingColumns=True))


class RecentEvents:
    """One customer's events of the last 30 days, counted and summed over windows that end now."""

    def __init__(self, hours: MapState, pages: MapState) -> None:
        self._hours, self._pages = hours, pages
        self._totals = {hour: np.array(totals) for (hour,), totals in hours.iterator()}
        self._changed: set[int] = set()
        self._edges: dict[int, tuple[int, np.ndarray]] = {}

    def add(self, times: list[int], amounts: list[float]) -> None:
        """Take in events of one hour."""
        hour = times[0] // HOUR
        total = self._totals.get(hour, np.zeros(3))
        page, used = divmod(int(total[0]), PAGE)
        if used:
            kept_times, kept_amounts = self._pages.getValue((hour, page))
            times, amounts = [*kept_times, *times], [*kept_amounts, *amounts]
        for start in range(0, len(times), PAGE):
            self._pages.updateValue((hour, page + start // PAGE), (times[start:start + PAGE], amounts[start:start + PAGE]))
        self._totals[hour] = total + self._sums(np.array(amounts[used:]))
        self._changed.add(hour)
        self._edges = {k: edge for k, edge in self._edges.items() if edge[0] != hour}

    def after(self, start: int, window: int) -> np.ndarray:
        """Count, amount and round amounts of events later than ``start``; ``window`` names the asking window."""
        first = start // HOUR
        if self._edges.get(window, (None,))[0] != first:
            self._edges[window] = first, self._events(first)
        times, amounts = self._edges[window][1]
        whole = [total for hour, total in self._totals.items() if hour > first]
        return np.sum(whole, axis=0) + self._sums(amounts[times > start]) if whole else self._sums(amounts[times > start])

    def save(self, latest: int) -> None:
        """Store the hours' totals and remove hours that no window ending at ``latest`` or later reaches."""
        for hour, total in self._totals.items():
            if (hour + 1) * HOUR <= latest - THIRTY_DAYS:
                for page in range(-(-int(total[0]) // PAGE)):
                    self._pages.removeKey((hour, page))
                self._hours.removeKey((hour,))
            elif hour in self._changed:
                self._hours.updateValue((hour,), tuple(total.tolist()))

    def _events(self, hour: int) -> np.ndarray:
        found = [self._pages.getValue((hour, page)) for page in range(-(-int(self._totals.get(hour, [0])[0]) // PAGE))]
        return np.array([[t for times, _ in found for t in times], [a for _, amounts in found for a in amounts]])

    @staticmethod
    def _sums(amounts: np.ndarray) -> np.ndarray:
        return np.array([len(amounts), amounts.sum(), np.sum(np.mod(amounts, 100.0) == 0)], dtype=float)


class ArrivalFeatures(StatefulProcessor):
    """Features of each arrival from its customer's state. ``peer_table``: the small fixed table of peer statistics."""

    def __init__(self, peer_table: dict[str, tuple[float, float]], replay_ms: int | None = None) -> None:
        self._peers, self._replay_ms = peer_table, replay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._totals = handle.getValueState("totals", TOTALS_SCHEMA)
        self._counterparties = handle.getMapState("counterparties", "counterparty string", "known boolean")
        self._processed = handle.getMapState("processed", "source_txn_id string", "done boolean", self._replay_ms)
        self._hours = handle.getMapState("hours", "hour long", "events double, amount double, rounds double")
        self._pages = handle.getMapState("pages", "hour long, page long", "times array<long>, amounts array<double>")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        rows = initialState
        for r in rows[rows["n"].notna()].itertuples(index=False):
            numbers = [float(getattr(r, c)) for c in TOTALS[1:5]]
            self._totals.update((int(r.n), *numbers, int(r.last_t), _text(r.last_channel), _text(r.peer_group)))
        for counterparty in rows["counterparty"].dropna():
            self._counterparties.updateValue((counterparty,), (True,))
        events = rows[rows["t"].notna()]
        if len(events):
            recent = RecentEvents(self._hours, self._pages)
            times = events["t"].astype("int64")
            for _, hour in events.assign(t=times).groupby(times // HOUR):
                recent.add(hour["t"].tolist(), hour["amount"].tolist())
            recent.save(0)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrivals = pd.concat(list(rows), ignore_index=True)
        if arrivals.empty:
            return
        st = dict(zip(TOTALS, self._totals.get() if self._totals.exists() else (0, 0.0, 0.0, 0.0, 0.0, None, None, None)))
        recent, out = RecentEvents(self._hours, self._pages), []
        for r in arrivals.sort_values(["received_at", "arrival_id"]).itertuples(index=False):
            if self._processed.containsKey((r.source_txn_id,)):
                continue
            self._processed.updateValue((r.source_txn_id,), (True,))
            t, amount, counterparty = int(r.t), float(r.amount), _text(r.counterparty_id) or NULL_CP
            st["peer_group"] = st["peer_group"] or _text(r.new_peer_group)
            known = self._counterparties.containsKey((counterparty,))
            late = st["last_t"] is not None and t < st["last_t"]
            row = {"source_txn_id": r.source_txn_id, "customer_id": key[0], "arrival_id": int(r.arrival_id),
                   "timestamp_us": t, "amount": amount, "late": late}
            if not late:
                row |= self._features(st, recent, t, amount) | {
                    "is_new_counterparty": not known,
                    "is_channel_switch": st["last_channel"] is not None and st["last_channel"] != r.channel}
                st["last_t"], st["last_channel"] = t, _text(r.channel)
            out.append(row)
            hour = _hour_of_day(t)
            for name, value in zip(TOTALS, (1, amount, amount * amount, hour, hour * hour)):
                st[name] += value
            if not known:
                self._counterparties.updateValue((counterparty,), (True,))
            if t > st["last_t"] - THIRTY_DAYS:
                recent.add([t], [amount])
        if out:
            recent.save(st["last_t"])
            self._totals.update(tuple(st.values()))
            yield pd.DataFrame(out, columns=OUTPUT_SCHEMA.names)

    def _features(self, st: dict, recent: RecentEvents, t: int, amount: float) -> dict[str, float]:
        row, windows = {}, [recent.after(t - secs * MICROS, k) for k, (_, secs) in enumerate(WINDOWS)]
        for (name, _), (events, _, _) in zip(WINDOWS, windows):
            row[f"velocity_count_{name}"] = 1.0 + events
        _, row["velocity_sum_30d"], row["round_amount_count_30d"] = windows[-1] + [1, amount, amount % 100 == 0]
        if st["n"]:
            mean, deviation = _mean_and_deviation(st["n"], st["amount"], st["amount_squares"])
            hour_mean, hour_deviation = _mean_and_deviation(st["n"], st["hour"], st["hour_squares"])
            row["amount_to_avg_ratio"] = 1.0 if mean == 0 else amount / mean
            row["personal_amount_zscore"] = (amount - mean) / max(deviation, 0.05 * abs(mean), 1.0)
            row["hour_zscore"] = (_hour_of_day(t) - hour_mean) / max(hour_deviation, 1.0)
        else:
            row |= {"amount_to_avg_ratio": 1.0, "personal_amount_zscore": 0.0, "hour_zscore": 0.0}
        median, mad = self._peers.get(st["peer_group"], (None, None))
        row["peer_zscore"] = (amount - median) / (MAD_SCALE * mad) if median is not None and mad else 0.0
        return row


def _text(value: object) -> str | None:
    return value if isinstance(value, str) else None


def _hour_of_day(t: int) -> float:
    return float(t // HOUR % 24)


def _mean_and_deviation(n: int, total: float, squares: float) -> tuple[float, float]:
    mean = total / n
    return mean, max(squares / n - mean * mean, 0.0) ** 0.5


def start_feature_stream(spark: SparkSession, typed_stream: DataFrame, history: DataFrame,
                         peer_table: dict[str, tuple[float, float]], sink_path: str, checkpoint: str,
                         trigger: dict | None = None, replay_ms: int | None = None):
    """Start the stateful feature stream over typed, valid arrivals; returns the streaming query.

    ``history`` (see ``history_rows``) is read by the first micro-batch of a new checkpoint only. ``replay_ms``: how long
    the ids of processed arrivals are remembered, to ignore replays; for ever if not given.
    """
    ship_package(spark)
    complete = (F.col("new_customer_segment").isNotNull() & F.col("new_customer_home_country").isNotNull()
                & F.col("new_customer_declared_risk_rating").isNotNull())
    rows = typed_stream.select(
        "customer_id", "source_txn_id", "arrival_id", "received_at", F.unix_micros("timestamp").alias("t"), "amount",
        "channel", "counterparty_id",
        F.when(complete, F.concat_ws("_", "new_customer_segment", "new_customer_home_country")).alias("new_peer_group"),
    )
    out = rows.groupBy("customer_id").transformWithStateInPandas(
        ArrivalFeatures(peer_table, replay_ms), OUTPUT_SCHEMA, "Append", "ProcessingTime" if replay_ms else "None",
        initialState=history.groupBy("customer_id"))
    writer = (out.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(**(trigger or {"availableNow": True})))
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STORE, before)
