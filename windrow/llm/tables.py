"""Corpus table schemas and helpers to read, deduplicate and filter documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.shuffles import store
from windrow.operators.joins import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the greatest row in struct order and dropping null ids.

    The duplicate check shuffles only the ids, since a valid table has no duplicates.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    id_counts = docs.groupBy("doc_id").agg(F.count("*").alias("uses"))
    (max_count,) = id_counts.agg(F.max("uses")).first()
    if max_count in (None, 1):
        return docs
    max_rows = docs.groupBy("doc_id").agg(F.max(F.struct(*docs.columns)).alias("row"))
    return max_rows.select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``excluded`` on ``doc_id``, broadcasting small id sets to avoid shuffling text."""
    ids = store(excluded.select("doc_id"), "dropped")
    return docs.join(broadcast_if_small(ids.rows, ids.size), "doc_id", "left_anti")


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to a fold, based on the CRC-32 of its id as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold
