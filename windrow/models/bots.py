"""Detect bot edits from their content, never from the editor's identity.

The model is naive Bayes over an edit's *terms*, stored as a table of one weight per term. Training
is a count per term and scoring is a join and a sum, which keeps scores easy to interpret.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.times import timestamp_literal
from windrow.operators.edits import first_receipts
from windrow.operators.joins import lookup_join
from windrow.sinks.tables import write_table

# Decimal weights sum exactly, so a score does not depend on the order of its terms.
_WEIGHT_TYPE = "DECIMAL(8, 6)"
MODEL_SCHEMA = f"term STRING, bots BIGINT, humans BIGINT, weight {_WEIGHT_TYPE}"

# Present in every edit. Its counts are the class sizes, and its weight is the prior log-odds.
_BIAS_TERM = "#edit"

_WORD_PATTERN = r"[\p{L}\p{M}]+"

# Bots repeat the same small changes, so sizes up to this limit are not bucketed.
_EXACT_SIZE_LIMIT = 256

# Pseudo-count added to each term, split by the class prior, to shrink rare terms toward weight 0.
_SMOOTHING_EDITS = 20

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class BacktestResult:
    """Scores for held-out edits, and their :func:`area_under_roc`."""

    scores: DataFrame
    area_under_roc: float | None


def backtest(
    edits: DataFrame, training_cutoff: datetime, output_dir: str
) -> BacktestResult:
    """Train on the edits first received before ``training_cutoff``, and score the rest.

    The new tables ``model`` and ``scores`` are written to ``output_dir``.
    """
    is_training = F.col("received_at") < timestamp_literal(training_cutoff)
    train(first_receipts(edits.filter(is_training)), f"{output_dir}/model")
    held_out = first_receipts(edits).filter(~is_training)
    scores = write_table(score(held_out, f"{output_dir}/model"), f"{output_dir}/scores")
    return BacktestResult(scores, area_under_roc(scores))


def _extract_terms(edits: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per edit and ``term``: its size, minor flag, namespace and summary words."""

    def feature_term(name: str, value: Column) -> Column:
        return F.concat_ws("=", F.lit(f"#{name}"), value.cast("string"))

    diff = F.col("byte_diff").cast("bigint")
    title = F.col("title")
    size_bucket = (F.sign(diff) * F.pow(2, F.ceil(F.log2(F.abs(diff))))).cast("bigint")
    feature_terms = F.array(
        F.lit(_BIAS_TERM),
        feature_term(
            "size",
            F.when(F.abs(diff) <= _EXACT_SIZE_LIMIT, diff).otherwise(size_bucket),
        ),
        feature_term("minor", F.col("is_minor")),
        feature_term(
            "namespace", F.when(title.contains(":"), F.substring_index(title, ":", 1))
        ),
        feature_term("opening", F.get("words", 0)),
    )
    words = F.regexp_extract_all(
        F.coalesce("summary", F.lit("")), F.lit(_WORD_PATTERN), 0
    )
    terms = F.concat(feature_terms, F.array_distinct("words"))
    return edits.withColumn("words", words).select(
        *passthrough_columns, F.explode(terms).alias("term")
    )


def train(edits: DataFrame, model_path: str) -> None:
    """Train on the edits with a non-null ``is_bot`` label, and save the model as a new table."""
    counts = (
        _extract_terms(edits.filter(F.isnotnull("is_bot")), "is_bot")
        .groupBy("term")
        .agg(
            F.count_if("is_bot").alias("bots"),
            F.count_if(~F.col("is_bot")).alias("humans"),
        )
    )
    # Add-one smoothing keeps the share inside (0, 1) when a class is missing.
    bot_share = counts.agg(
        (F.max("bots") + 1) / (F.max("bots") + F.max("humans") + 2)
    ).scalar()
    share = F.col("bot_share")
    prior = F.log(share / (1 - share))
    smoothed_bots = F.col("bots") + _SMOOTHING_EDITS * share
    smoothed_humans = F.col("humans") + _SMOOTHING_EDITS * (1 - share)
    weight = F.when(F.col("term") == _BIAS_TERM, prior).otherwise(
        F.log(smoothed_bots / smoothed_humans) - prior
    )
    model = counts.withColumn("bot_share", bot_share).withColumn(
        "weight", weight.cast(_WEIGHT_TYPE)
    )
    model.drop("bot_share").write.parquet(model_path)


def score(edits: DataFrame, model_path: str) -> DataFrame:
    """Score edits with the saved model, returning ``edit_id``, ``is_bot`` and ``bot_score``."""
    model = edits.sparkSession.read.schema(MODEL_SCHEMA).parquet(model_path)
    weighted_terms = lookup_join(
        _extract_terms(edits, "edit_id", "is_bot"),
        model.select("term", "weight"),
        ["term"],
    )
    log_odds = F.zeroifnull(F.sum("weight")).cast("double")
    probability = 1 / (1 + F.exp(-log_odds))
    return weighted_terms.groupBy("edit_id", "is_bot").agg(
        probability.alias("bot_score")
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the approximate ROC AUC over labelled edits, or None if either class is missing.

    Scores are binned to four decimals to bound the size of the sort; ties count as half.
    """
    bins = scores.groupBy(F.floor(F.col("bot_score") * _SCORE_BINS).alias("bin")).agg(
        F.count_if("is_bot").cast("double").alias("bots"),
        F.count_if(~F.col("is_bot")).cast("double").alias("humans"),
    )
    humans_below = F.sum("humans").over(Window.orderBy("bin")) - F.col("humans") / 2
    ranked = bins.withColumn("wins", F.col("bots") * humans_below)
    return ranked.agg(
        F.try_divide(F.sum("wins"), F.sum("bots") * F.sum("humans"))
    ).first()[0]
