"""Five-stage pipeline that turns raw documents into a training mix.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory.
All but the last filter the documents and return only the columns of the ``documents`` table.
Every stage drops rows with a null id, deduplicates repeated rows, and returns an empty result for
empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.decontamination import find_leaks
from windrow.llm.exact_dedup import find_exact_duplicates
from windrow.llm.jaccard_join import find_similar_components
from windrow.llm.language_id import cross_fit_models, identify_languages
from windrow.llm.queries import plan_source_mix
from windrow.llm.shuffles import store
from windrow.llm.tables import (
    DOCUMENT_COLUMNS,
    deduplicate_documents,
    read_table,
    exclude_documents,
)
from windrow.operators.joins import broadcast_if_small

MIN_LANGUAGE_SCORE = 0.5
MIN_FAMILIARITY_SCORE = 0.25


def _select_distinct_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_documents(docs.select(*DOCUMENT_COLUMNS))


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no trained language.

    A document needs a language score of at least 0.5 and a familiarity (fraction of letters known
    to that language) of at least 0.25. This rejects other scripts and encoded data, but not prose
    containing keys or names. Models are cross-fitted on the documents' own labels: each of two
    folds is scored by the model trained on the other. If there are no labels to train on, every
    document containing a letter is kept.
    """
    docs = _select_distinct_documents(docs)
    meets_thresholds = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("familiarity") >= MIN_FAMILIARITY_SCORE
    )
    filtered_folds = []
    for fold_df, model in cross_fit_models(docs):
        scored_df = identify_languages(fold_df, model, keep=DOCUMENT_COLUMNS)
        filtered_folds.append(
            scored_df.filter(meets_thresholds if model.trees else F.col("has_letter"))
        )
    return DataFrame.union(*filtered_folds).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    docs = _select_distinct_documents(docs)
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per connected component at 80% Jaccard similarity on 5-word shingles."""
    docs = _select_distinct_documents(docs)
    components_df = find_similar_components(docs, words=5, percent=80)
    return exclude_documents(
        docs, components_df.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    docs = _select_distinct_documents(docs)
    return exclude_documents(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the mix: one row per sampled ``copy`` of a document, with its ``size`` in words."""
    docs = _select_distinct_documents(docs)
    sampled_df = (
        plan_source_mix(docs)
        .filter(F.col("copies") > 0)
        .select("doc_id", "size", "copies")
    )
    plan = store(sampled_df, "mix")
    copy_number = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    mixed_df = docs.join(broadcast_if_small(plan.rows, plan.size), "doc_id")
    return mixed_df.select(*DOCUMENT_COLUMNS, "size", copy_number)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = store(stage(spark, docs, sf_dir), name)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data_dir", help="folder that holds the tables documents and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
