"""Corpus operators with their production settings. Each query takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.decontamination import flag_leaks
from windrow.llm.exact_dedup import find_exact_duplicates, remove_white_space
from windrow.llm.jaccard_join import find_similar_components
from windrow.llm.language_id import identify_languages, learn_languages
from windrow.llm.line_dedup import drop_repeated_runs
from windrow.llm.lm_scoring import score_documents, train_model
from windrow.llm.mixing import mix_sources, assign_cyclic_weights, word_sizes
from windrow.llm.tables import deduplicate_documents, is_in_fold, read_table
from windrow.llm.token_counts import count_tokens, resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines that span three lines, 200 characters, or a whole text."""
    return drop_repeated_runs(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 4)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "code_bits",
        "familiarity",
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, holding out a seventh of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, 7)
    model = train_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the words with cyclic source weights 3, 1, 2 and at most two copies."""
    sizes = word_sizes(docs)
    return mix_sources(
        sizes, assign_cyclic_weights(sizes, (3, 1, 2)), volume=1.5, max_copies=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`plan_source_mix` takes from each document."""
    plan = plan_source_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, using a 32,000-piece vocabulary as a unigram model."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, reporting the match and its position."""
    docs = read_table(spark, data_dir, "documents")
    return flag_leaks(docs, read_table(spark, data_dir, "benchmark"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest for matching across corpora."""
    docs = deduplicate_documents(read_table(spark, data_dir, "documents"))
    digest = F.sha2(remove_white_space(F.col("text")), 256)
    return find_exact_duplicates(docs).join(
        docs.select("doc_id", digest.alias("text_sha256")), "doc_id"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near duplicates (Jaccard >= 85% on four-word shingles)."""
    return find_similar_components(
        read_table(spark, data_dir, "documents"), words=4, percent=85
    )
