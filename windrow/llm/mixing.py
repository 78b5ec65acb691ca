"""Weighted source mixing using subset-sum budget fitting.

Each source is assigned a target word count and repeated for as many full epochs as fit within it.
The remaining budget is filled with whole documents: they are counted by exact length, a bounded
knapsack determines how many of each length to select, and seeded sampling determines which ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.batches import map_text_batches
from windrow.llm.knapsack import fit_budget
from windrow.llm.shuffles import salted_join, store
from windrow.llm.tables import deduplicate_documents
from windrow.llm.words import count_words

# Documents with the same source and length are ranked within hash ranges. Use at least 256 ranges,
# and enough to limit each to about a million rows even if all documents share a source and length.
_MIN_RANGE_BITS = 8
_DOCUMENTS_PER_RANGE = 2**20


def word_sizes(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words. A null text has size 0.

    Rows with a null id are dropped, and duplicate rows are treated as one document.
    """
    docs = deduplicate_documents(docs.select("doc_id", "text", "source"))
    sizes = map_text_batches(
        docs,
        lambda: lambda texts: [count_words(texts)],
        "size BIGINT",
        ["doc_id", "source"],
    )
    return store(sizes, "sizes").rows


def assign_cyclic_weights(sizes: DataFrame, pattern: tuple[float, ...]) -> DataFrame:
    """Assign weights from a repeating pattern to sources sorted by code point, nulls last.

    Only the distinct source names are sorted in a single partition.
    """
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in pattern])[index % len(pattern)]
    return sizes.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``sizes`` has one row per document with ``doc_id``, ``source`` and ``size``, in words or other
    tokens. ``weights`` has ``source`` and ``weight``. A budget of ``volume`` times the total size
    is allocated by weight. Each source is capped at ``max_copies`` times its own size, and any
    excess is redistributed to the others. Null is treated as a regular source. Sources without a
    positive weight and documents of size 0 get no copies.

    The result adds ``source_size``, the source's ``target``, ``copies`` and ``taken``
    (``copies * size``). It is deterministic for a seed, regardless of row order or partitioning.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError("the volume cannot be negative, and one copy must be allowed")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("pool")
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    range_bits = max(
        (sizes.count() // _DOCUMENTS_PER_RANGE).bit_length(), _MIN_RANGE_BITS
    )
    docs = sizes.select(
        "doc_id",
        source_key,
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        sample_hash.alias("draw"),
        F.shiftright(sample_hash, 64 - range_bits).alias("range"),
    )
    bucket_keys = ["pool", "size", "range"]
    bucket_counts = store(docs.groupBy(*bucket_keys).count(), "cells").rows
    size_counts = bucket_counts.groupBy("pool", "size").agg(
        F.sum("count").alias("count")
    )
    source_weights = weights.groupBy(source_key).agg(F.max("weight").alias("weight"))
    quotas = _compute_quotas(
        size_counts,
        _compute_targets(size_counts, source_weights, volume, max_copies),
        seed,
    )

    running_count = F.sum("count").over(
        Window.partitionBy("pool", "size").orderBy("range")
    )
    bucket_quotas = bucket_counts.join(quotas, ["pool", "size"]).withColumn(
        "quota", F.col("quota") - (running_count - F.col("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id")
    )
    copies = F.col("epochs") + (rank <= F.col("quota")).cast("long")
    return (
        docs.join(bucket_quotas, bucket_keys)
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(
            "doc_id", "pool.source", "size", "source_size", "target", "copies", "taken"
        )
    )


def _compute_targets(
    size_counts: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``: its weight times a common scale factor, up to its cap."""
    sizes = size_counts.groupBy("pool").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    weighted = sizes.join(weights, "pool", "left").withColumn("weight", weight)
    sources = store(weighted, "sources", words=F.sum("source_size"))
    budget = volume * (sources.measures["words"] or 0)
    cap = F.col("source_size") * max_copies

    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > cap
        capped_words, uncapped_weight = sources.rows.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (budget - capped_words) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return sources.rows.withColumn(
                "target", F.least(F.col("weight") * scale, cap)
            )
        scale = next_scale


def _compute_quotas(size_counts: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of extra documents per source and length.

    Each task receives one row per distinct length in a source, regardless of the document count.
    """

    def fit_source(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")
        sizes = group["size"].to_numpy()
        counts = group["count"].to_numpy()
        source_size = group["source_size"][0].as_py()
        target = group["target"][0].as_py()
        epochs, budget = divmod(round(target), max(source_size, 1))
        quotas = np.zeros(len(sizes), np.int64)
        quotas[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], budget, seed
        )
        passthrough = {
            name: group[name] for name in ("pool", "size", "source_size", "target")
        }
        return pa.table(
            {**passthrough, "epochs": np.full(len(sizes), epochs), "quota": quotas}
        )

    schema = """
        pool STRUCT<source: STRING>, size BIGINT, source_size BIGINT, target DOUBLE,
        epochs BIGINT, quota BIGINT
    """
    counts_with_targets = salted_join(
        size_counts, targets, ["pool"], spread_by=["size"]
    )
    return counts_with_targets.groupBy("pool").applyInArrow(fit_source, schema)
