"""Exact deduplication by most-significant-digit radix partitioning.

Each text is keyed by its length followed by its bytes. Documents are grouped by their first chunk
(radix digit), and each group is split by the next chunk until it has one member or no bytes remain.
Comparing the bytes directly rules out hash collisions.

The first chunk is short and resolves most documents. The remaining text is materialized only for
unresolved documents, and the chunk size grows on each pass so long duplicates need few passes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.shuffles import salted_join, store
from windrow.llm.tables import deduplicate_documents
from windrow.operators.joins import broadcast_if_small
from windrow.scratch import ScratchTable

WHITE_SPACE = " \t\n\v\f\r"
CHUNK_GROWTH_FACTOR = 16
MAX_CHUNK_BYTES = 2**24


def remove_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace and return the text as UTF-8 bytes, treating null as empty."""
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char))
    return F.coalesce(text, F.lit("")).cast("binary")


def find_exact_duplicates(docs: DataFrame, prefix_bytes: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document.

    Texts are duplicates if they are equal after :func:`remove_white_space`, so null, empty and
    blank texts form one group. Each group keeps the text with the most code points, with ties
    broken by the smallest id. Rows with a null id are dropped, and duplicate rows count as one
    document. ``prefix_bytes`` is the size of the first chunk, which affects the number of passes
    but never the result.
    """
    if prefix_bytes < 1:
        raise ValueError("a digit needs at least one byte")
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    content = remove_white_space(F.col("text"))

    prefixes = docs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        content.alias("rest"),
    ).select(
        "doc_id",
        "chars",
        F.lit(0).cast("long").alias("keep_id"),
        F.length("rest").alias("unread"),
        F.substring("rest", 1, prefix_bytes).alias("rest"),
    )
    with store(prefixes, "heads") as stored:
        levels = [_refine_groups(stored.rows, prefix_bytes)]

    if levels[0].measures["open"]:
        unresolved = broadcast_if_small(levels[0].rows.filter("open").drop("rest"))
        suffix = F.substr(content, F.lit(prefix_bytes + 1))
        suffixes = (
            docs.join(unresolved, "doc_id").withColumn("rest", suffix).drop("text")
        )
        with store(suffixes, "tails") as stored:
            candidates, chunk_bytes = stored.rows, prefix_bytes
            while levels[-1].measures["open"]:
                chunk_bytes = min(chunk_bytes * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
                levels.append(_refine_groups(candidates, chunk_bytes))
                candidates = levels[-1].rows.filter("open")

    resolved = reduce(DataFrame.union, (level.rows for level in levels)).filter(
        ~F.col("open")
    )
    is_kept = F.col("doc_id") == F.col("keep_id")
    return resolved.select("doc_id", "keep_id", "group_size", is_kept.alias("kept"))


def _refine_groups(candidates: DataFrame, chunk_bytes: int) -> ScratchTable:
    """Split groups by the next ``chunk_bytes`` of ``rest`` and flag unresolved ones as ``open``.

    A group is identified by ``keep_id``, its current representative, and all its members have the
    same number of ``unread`` bytes. The remaining text is dropped for resolved groups.
    """
    keys = ["parent", "unread", "digit"]
    chunks = candidates.select(
        "doc_id",
        "chars",
        F.col("keep_id").alias("parent"),
        "unread",
        F.substring("rest", 1, chunk_bytes).alias("digit"),
        F.substr("rest", F.lit(chunk_bytes + 1)).alias("rest"),
    )
    keep_id = F.min(F.struct(-F.col("chars"), "doc_id"))["doc_id"]
    groups = chunks.groupBy(*keys).agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    is_unresolved = F.isnotnull("group_size") & (F.col("unread") > chunk_bytes)
    refined = salted_join(
        chunks, groups.filter(F.col("group_size") > 1), keys, "left"
    ).select(
        "doc_id",
        "chars",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("unread") - chunk_bytes).alias("unread"),
        F.when(is_unresolved, F.col("rest")).alias("rest"),
        is_unresolved.alias("open"),
    )
    return store(refined, "radix", open=F.count_if("open"))
