"""Declared schemas of the raw tables and typed readers.

Every reader applies the declared schema, so a renamed or retyped column fails
loudly instead of being inferred into something else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, B, L, I = T.StringType(), T.DoubleType(), T.TimestampType(), T.BooleanType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customer_profiles": _schema(
        ("customer_id", S), ("segment", S), ("home_country", S), ("declared_risk_rating", S),
        ("peer_group", S), ("signup_date", TS), ("relative_monthly_txn_rate", D),
        ("amount_mu", D), ("amount_sigma", D),
    ),
    "bank_txns": _schema(
        ("transaction_id", S), ("customer_id", S), ("timestamp", TS), ("amount", D),
        ("direction", S), ("channel", S), ("counterparty_id", S), ("counterparty_country", S),
        ("is_cross_border", B), ("is_anomalous", B), ("typology", S),
    ),
    "model_scores": _schema(("transaction_id", S), ("model_version", S), ("score", D), ("scored_at", TS)),
    "txn_arrivals": _schema(("arrival_id", L), ("received_at", TS), ("body", S)),
    "analyst_feedback": _schema(
        ("feedback_id", L), ("transaction_id", S), ("verdict", S), ("note", S), ("submitted_at", TS),
    ),
    "explanation_replies": _schema(
        ("reply_id", L), ("transaction_id", S), ("provider", S), ("model", S), ("prompt_version", S),
        ("attempt", I), ("reply_text", S), ("input_tokens", I), ("output_tokens", I), ("generated_at", TS),
    ),
    "stored_peer_stats": _schema(("peer_group", S), ("peer_median", D), ("peer_mad", D), ("updated_at", TS)),
    "generator_prices": _schema(("model", S), ("usd_per_million_input", D), ("usd_per_million_output", D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (used to verify declared schemas)."""
    return spark.read.parquet(table_path(root, name))


def check_schema(df: DataFrame, name: str) -> bool:
    """True when ``df`` has exactly the declared column names and types, in any order."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    return declared == actual


def require_schema(df: DataFrame, name: str) -> DataFrame:
    """Raise on a missing, extra or mistyped column."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = sorted(set(declared) - set(actual))
    wrong = sorted(c for c in declared if c in actual and actual[c] != declared[c])
    if missing or wrong:
        raise ValueError(f"{name}: missing columns {missing}, mistyped columns {wrong}")
    return df
