"""Prompts for a text generator and bulk explanation of flagged transactions.

The generator is any picklable object with ``generate(transaction_id, prompt, attempt)``
returning ``(reply_text, model, input_tokens, output_tokens)`` or raising. It is
called only for cache misses, from ``mapInPandas`` tasks, at most three attempts
per transaction. Replies are validated and fact-checked in Spark; a transaction
without a valid reply gets the rule-based explanation.

The default generator replays the recorded replies of ``explanation_replies``
(attempt by attempt), so the job reproduces a past explanation run offline.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import explain as ex
from ledgerlens.operators import gbt
from ledgerlens.operators.features import FEATURE_COLUMNS
from ledgerlens.plans import inputs
from ledgerlens.plans.model_jobs import (MODEL_COLUMNS, _store_dir, bundle_path, feature_rows, gbt_model, load_bundle,
                                         score_with_bundle, split_col)
from ledgerlens.session import ship_package
from ledgerlens.sources import stores

MAX_ATTEMPTS = 3
RAW_FIELDS = ["transaction_id", "customer_id", "timestamp", "amount", "direction", "channel", "counterparty_id",
              "counterparty_country", "is_cross_border"]
CUSTOMER_FIELDS = ["segment", "home_country", "declared_risk_rating", "peer_group"]


def _block(title: str, pairs: list[tuple[str, F.Column]]) -> F.Column:
    lines = [F.concat(F.lit(f"- {k}: "), F.coalesce(v.cast("string"), F.lit("null"))) for k, v in pairs]
    return F.concat_ws("\n", F.lit(title), *lines)


def flagged_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Test-split rows flagged by the stored bundle, with the 19 model inputs."""
    rows, n = feature_rows(spark, root)
    test = rows.where(split_col(n) == "test").select("transaction_id", *FEATURE_COLUMNS)
    return score_with_bundle(test, load_bundle(spark, bundle_path(spark, root))).where("is_flagged")


def flagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows flagged by the stored bundle, with the 19 model inputs."""
    rows, _ = feature_rows(spark, root)
    return score_with_bundle(rows.select("transaction_id", *FEATURE_COLUMNS), load_bundle(spark, bundle_path(spark, root))).where("is_flagged")


def prompts_for(spark: SparkSession, root: str, flagged: DataFrame) -> DataFrame:
    """Prompt text per flagged transaction: raw fields, customer, model inputs, contributions and base value."""
    trees, weights = gbt.load_trees(gbt_model(spark, root), _store_dir(spark, root, "gbt_nodes"))
    contrib = gbt.tree_contributions(flagged, MODEL_COLUMNS, trees, weights)
    per_txn = contrib.groupBy("transaction_id").agg(F.map_from_entries(F.collect_list(F.struct("feature", "contribution"))).alias("_c"))
    led = inputs.ledger(spark, root).select(*RAW_FIELDS)
    cust = inputs.customers(spark, root).select("customer_id", *CUSTOMER_FIELDS)
    rows = flagged.join(led.drop("is_cross_border"), "transaction_id").join(cust, "customer_id", "left").join(per_txn, "transaction_id")
    raw = _block("Transaction:", [(c, F.col(c)) for c in RAW_FIELDS if c != "is_cross_border"] +
                 [("is_cross_border", F.col("is_cross_border"))] + [(c, F.col(c)) for c in CUSTOMER_FIELDS])
    feats = _block("Model inputs:", [(c, F.col(c)) for c in MODEL_COLUMNS])
    shap = _block("Contributions to the log-odds of being anomalous:",
                  [(c, F.format_string("%+.4f", F.col("_c")[c])) for c in MODEL_COLUMNS])
    base = F.format_string("Base value (log-odds): %.4f", F.col("_c")["base_value"])
    prompt = F.concat_ws("\n\n", raw, feats, shap, base,
                         F.lit("Explain in two sentences why this transaction was flagged and name the most likely "
                               "typology. Reply with one JSON object with keys explanation, typology, confidence, "
                               "likely_false_positive."))
    return rows.select("transaction_id", prompt.alias("prompt"), "anomaly_probability", *MODEL_COLUMNS)


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The generator prompt of every flagged transaction."""
    # Prompts read the flagged rows more than once, and finding them means scoring the whole ledger.
    return prompts_for(spark, root, flagged_rows(spark, root).checkpoint()).select("transaction_id", "prompt")


class RecordedReplies:
    """A generator that replays recorded replies by transaction and attempt."""

    def __init__(self, replies: dict[tuple[str, int], tuple[str, str, int, int]]):
        self.replies = replies

    def generate(self, transaction_id: str, prompt: str, attempt: int) -> tuple[str, str, int, int]:
        if (transaction_id, attempt) not in self.replies:
            raise LookupError("no reply")
        return self.replies[(transaction_id, attempt)]


def _valid_reply(text: str) -> bool:
    import json
    try:
        d = json.loads(text)
    except (ValueError, TypeError):
        return False
    if not isinstance(d, dict):
        return False
    conf = d.get("confidence")
    return (isinstance(d.get("explanation"), str) and d.get("typology") in ex.EXPLANATION_TYPOLOGIES
            and isinstance(conf, (int, float)) and not isinstance(conf, bool) and 0.0 <= conf <= 1.0
            and isinstance(d.get("likely_false_positive"), bool))


GEN_SCHEMA = T.StructType([T.StructField("transaction_id", T.StringType()), T.StructField("reply_text", T.StringType()),
                           T.StructField("model", T.StringType()), T.StructField("attempts", T.IntegerType()),
                           T.StructField("input_tokens", T.LongType()), T.StructField("output_tokens", T.LongType())])


CACHE_SCHEMA = "cache_key string, payload string, written_at timestamp"


def generate_replies(misses: DataFrame, generator) -> DataFrame:
    """Call the generator for each row (up to three attempts, stopping at the first valid reply)."""
    bc = misses.sparkSession.sparkContext.broadcast(generator)

    def run(batches):
        gen = bc.value
        for pdf in batches:
            out = []
            for tid, prompt in zip(pdf["transaction_id"], pdf["prompt"]):
                text, model, tin, tout, n = None, None, 0, 0, 0
                for attempt in range(1, MAX_ATTEMPTS + 1):
                    n = attempt
                    try:
                        text, model, i, o = gen.generate(tid, prompt, attempt)
                    except Exception:
                        text = None
                        continue
                    tin, tout = tin + int(i), tout + int(o)
                    if _valid_reply(text):
                        break
                out.append((tid, text, model, n, tin, tout))
            yield pd.DataFrame(out, columns=[f.name for f in GEN_SCHEMA.fields])

    ship_package(misses.sparkSession)
    return misses.select("transaction_id", "prompt").mapInPandas(run, GEN_SCHEMA)


def bulk_explain_flagged(spark: SparkSession, root: str, sample_size: int = 25, seed: int = 42,
                         provider: str = "hosted", prompt_version: str = "v1", generator=None, model: str = "recorded",
                         cache_path: str | None = None) -> DataFrame:
    """Explain a seeded sample of flagged test transactions: cache, generator with retries, fact check, fallback, cost.

    Replies are cached at ``cache_path`` by transaction, provider, ``model`` and prompt version; another application that
    is given the same path uses them too. Of several replies with one key the latest counts.
    """
    flagged = flagged_test_rows(spark, root)
    sample = flagged.orderBy(F.xxhash64("transaction_id", F.lit(seed)), "transaction_id").limit(sample_size).checkpoint()
    prompts = prompts_for(spark, root, sample).checkpoint()
    replies = inputs.table(spark, root, "explanation_replies")
    ids = [r[0] for r in sample.select("transaction_id").collect()]
    if generator is None:
        recorded = replies.where(F.col("transaction_id").isin(ids)).select(
            "transaction_id", "attempt", "reply_text", "model", "input_tokens", "output_tokens").collect()
        generator = RecordedReplies({(r[0], int(r[1])): (r[2], r[3], int(r[4]), int(r[5])) for r in recorded})
    cache_path = cache_path or _store_dir(spark, root, "explanation_cache")
    key = F.sha2(F.concat_ws(":", "transaction_id", F.lit(provider), F.lit(model), F.lit(prompt_version)), 256)
    cache = (stores.read_or_empty(spark, cache_path, CACHE_SCHEMA).join(prompts.select("transaction_id", key.alias("cache_key")), "cache_key")
             .groupBy("transaction_id").agg(F.max_by("payload", "written_at").alias("payload"))).checkpoint()
    hits = prompts.join(cache, "transaction_id").select("transaction_id", F.col("payload").alias("reply_text"),
                                                        F.lit(None).cast("string").alias("model"), F.lit(0).alias("attempts"),
                                                        F.lit(0).cast("long").alias("input_tokens"),
                                                        F.lit(0).cast("long").alias("output_tokens"), F.lit("cache").alias("_src"))
    misses = prompts.join(cache.select("transaction_id"), "transaction_id", "left_anti")
    generated = generate_replies(misses, generator).withColumn("_src", F.lit("llm")).checkpoint()
    parsed = ex.parse_replies(hits.unionByName(generated))
    feats = prompts.select("transaction_id", *FEATURE_COLUMNS)
    led = inputs.ledger(spark, root).select("transaction_id", "amount")
    checked = parsed.join(led, "transaction_id", "left").join(feats, "transaction_id", "left").withColumn(
        "_clean", F.size(ex.fact_check_column(F.col("explanation"), ex.numeric_sources(FEATURE_COLUMNS))) == 0)
    fallback = ex.rule_explanation(feats).select("transaction_id", F.col("typology").alias("_ft"),
                                                 F.col("explanation").alias("_fe"))
    prices = inputs.table(spark, root, "generator_prices")
    out = checked.join(fallback, "transaction_id").join(prices, "model", "left").select(
        "transaction_id",
        F.when(F.col("valid"), F.col("_src")).otherwise(F.lit("fallback")).alias("source"),
        F.when(F.col("valid"), F.col("typology")).otherwise(F.col("_ft")).alias("typology"),
        F.when(F.col("valid"), F.col("explanation")).otherwise(F.col("_fe")).alias("explanation"),
        F.when(F.col("valid"), F.col("confidence")).otherwise(F.lit(ex.FALLBACK_CONFIDENCE)).alias("confidence"),
        F.when(F.col("valid"), F.col("likely_false_positive")).otherwise(F.lit(False)).alias("likely_false_positive"),
        F.when(F.col("valid"), F.col("_clean")).alias("fact_check_passed"),
        "attempts", "model",
        (F.coalesce(F.col("input_tokens") * F.col("usd_per_million_input") / 1e6, F.lit(0.0))
         + F.coalesce(F.col("output_tokens") * F.col("usd_per_million_output") / 1e6, F.lit(0.0))).alias("cost_usd"),
        F.when(F.col("valid") & (F.col("_src") == "llm"), ex.explanation_payload()).alias("_payload"),
    ).checkpoint()
    out.where(F.col("_payload").isNotNull()).select(key.alias("cache_key"), F.col("_payload").alias("payload"), F.current_timestamp().alias("written_at")) \
        .write.mode("append").parquet(cache_path)
    return out.drop("_payload")
