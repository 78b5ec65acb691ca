"""Word shingles of a corpus, ranked by ascending frequency.

There are about as many shingles as words, too many for one row each. They are shuffled in packed
arrays instead: bucketed first by shingle for counting, and then by document. The number of buckets
scales with the corpus, so each stays small. Shingles frequent enough to cause skew are detected
up front and salted across all buckets.

Shingles are identified by a 64-bit hash. Only collisions within one pair of documents can affect a
result. The larger the corpus, the more shingles are shared and go through the second shuffle, so
they are encoded as 32-bit *tags*: a frequency bin followed by an id unique within the bucket.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import (
    BroadcastModel,
    TextBatch,
    lengths_to_offsets,
    pieces,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from windrow.llm.shuffles import find_count_threshold, store
from windrow.llm.words import GOLDEN_RATIO_64, Words, mix64

SHINGLES_PER_BUCKET = 2**20
COMMON_SHINGLES = 2**18

_PACKED_SCHEMA = (
    "bucket BIGINT, first_id BIGINT, id_steps BINARY, id_jumps BINARY, entries BINARY"
)
_PACK_BATCH_SIZE = 2 * 2**20
_MIN_FREQUENT_COUNT = 3
_DELTA_ESCAPE = 255

_FREQUENCY_BINS_PER_DOUBLING = 8
_GRADE_BITS = 8
_BUCKET_BITS = 31
_NUMBER_BITS = 24


def compute_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = Words.of(texts)
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)

    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[shift : shift + len(windows)]
    sizes = np.maximum(counts + padding - width + 1, 0)
    shingles = windows[
        concat_ranges(lengths_to_offsets(counts + padding)[:-1], sizes)
    ].view(np.int64)

    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[offsets[:-1][sizes > 0]] = True
    return shingles[is_new], segment_sums(is_new, offsets, np.int64)


@contextmanager
def ranked_shingles(
    docs: DataFrame, width: int, min_percent: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each document's shingle set ``size``, and the sets at least ``min_percent`` shared.

    A set's ``shared`` shingles are those that also occur in another document; the rest cannot
    contribute to any overlap. They are given as sorted ranks, which are globally unique and
    increase with the frequency bin. The sets are only readable inside the ``with`` block.
    """
    stats = store(_compute_shingle_stats(docs, width), "census", shingles=F.sum("size"))
    frequent_tags = _build_frequent_shingle_tags(stats.rows)
    broadcast_tags = BroadcastModel(docs.sparkSession, frequent_tags)
    n_frequent = len(frequent_tags)
    n_buckets = max(
        math.ceil((stats.measures["shingles"] or 0) / SHINGLES_PER_BUCKET),
        2 * docs.sparkSession.sparkContext.defaultParallelism,
    )

    def pack_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_shingles = broadcast_tags.load().index
        for rows, texts in pieces(batches, _PACK_BATCH_SIZE):
            shingles, sizes = compute_shingle_sets(texts, width)
            ids = np.repeat(rows["doc_id"].to_numpy(), sizes)
            salts = ids * (frequent_shingles.get_indexer(shingles) >= 0)
            yield _pack(shingles + salts, n_buckets, ids, shingles)

    def tag_shared_shingles(bucket: pa.Table) -> pa.Table:
        ids, shingles = _unpack(bucket, np.int64)
        codes, distinct = pd.factorize(shingles)
        global_tags = broadcast_tags.load().reindex(distinct, fill_value=0).to_numpy()
        tags = np.where(
            global_tags > 0, global_tags, _assign_tags(np.bincount(codes), n_frequent)
        )[codes]
        ids = ids[tags > 0]
        tags = tags[tags > 0].astype(np.uint32)
        packed = pa.table(_pack(ids, n_buckets, ids, tags))
        return packed.append_column(
            "origin", pa.repeat(bucket["bucket"][0], len(packed))
        )

    def pack_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes in (map(np.asarray, batch.columns) for batch in batches):
            yield _pack(ids, n_buckets, ids, sizes)

    def build_ranked_sets(bucket: pa.Table, size_bucket: pa.Table) -> pa.Table:
        ids, ranks = _unpack_global_ranks(bucket, n_frequent)
        doc_ids, sizes = _unpack(size_bucket, np.int64)
        doc_indices = pd.Index(doc_ids).get_indexer(ids)
        n_shared = np.bincount(doc_indices, minlength=len(doc_ids))
        is_candidate = 100 * n_shared >= min_percent * np.maximum(sizes, 1)
        doc_indices, ranks = (
            doc_indices[is_candidate[doc_indices]],
            ranks[is_candidate[doc_indices]],
        )
        sorted_ranks = ranks[np.lexsort((ranks, doc_indices))]
        shared = pa.ListArray.from_arrays(
            lengths_to_offsets(n_shared[is_candidate]), sorted_ranks
        )
        columns = [doc_ids[is_candidate], sizes[is_candidate], shared]
        return pa.table(columns, ["doc_id", "size", "shared"])

    sizes = stats.rows.where(F.isnotnull("size")).select("doc_id", "size")
    packed_sizes = sizes.mapInArrow(pack_sizes, _PACKED_SCHEMA)
    by_shingle = docs.mapInArrow(pack_shingles, _PACKED_SCHEMA).groupBy("bucket")
    tagged = by_shingle.applyInArrow(
        tag_shared_shingles, f"{_PACKED_SCHEMA}, origin BIGINT"
    )
    with store(tagged, "shingles") as stored:
        by_document = stored.rows.groupBy("bucket").cogroup(
            packed_sizes.groupBy("bucket")
        )
        schema = "doc_id BIGINT, size BIGINT, shared ARRAY<BIGINT>"
        yield sizes, by_document.applyInArrow(build_ranked_sets, schema)


def _compute_shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """Return a ``size`` row per document and a ``count`` row per shingle frequent in a batch."""
    names = ["doc_id", "size", "shingle", "count"]

    def pad_with_nulls(**columns: np.ndarray) -> pa.RecordBatch:
        nulls = pa.nulls(len(next(iter(columns.values()))), pa.int64())
        return pa.record_batch({name: columns.get(name, nulls) for name in names})

    def compute_batch_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in pieces(batches, _PACK_BATCH_SIZE):
            shingles, sizes = compute_shingle_sets(texts, width)
            yield pad_with_nulls(doc_id=rows["doc_id"].to_numpy(), size=sizes)
            distinct, counts = np.unique(shingles, return_counts=True)
            is_frequent = counts >= _MIN_FREQUENT_COUNT
            yield pad_with_nulls(
                shingle=distinct[is_frequent], count=counts[is_frequent]
            )

    return docs.mapInArrow(
        compute_batch_stats, ", ".join(f"{name} BIGINT" for name in names)
    )


def _build_frequent_shingle_tags(stats: DataFrame) -> pd.Series:
    """Assign global tags, valid in every bucket, to at most ``COMMON_SHINGLES`` top shingles."""
    partial_counts = stats.where(F.isnotnull("shingle"))
    counts = partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    frequent = counts.where(
        F.col("count") >= find_count_threshold(counts, COMMON_SHINGLES)
    )
    table = frequent.toArrow().sort_by("shingle")
    return pd.Series(
        _assign_tags(table["count"].to_numpy(), 0), table["shingle"].to_numpy()
    )


def _assign_tags(counts: np.ndarray, first_local_id: int) -> np.ndarray:
    """Assign each shingle a tag based on its count, or 0 if it occurs in only one document."""
    is_shared = counts > 1
    local_ids = first_local_id + lengths_to_offsets(is_shared)
    if local_ids[-1] > 2**_NUMBER_BITS:
        raise ValueError("a bucket has more shared shingles than can be numbered")
    freq_bins = np.minimum(
        _FREQUENCY_BINS_PER_DOUBLING * np.log2(counts), 2**_GRADE_BITS - 1
    )
    return (freq_bins.astype(np.int64) << _NUMBER_BITS | local_ids[:-1]) * is_shared


def _unpack_global_ranks(
    bucket: pa.Table, n_frequent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack document ids and tags, combining each tag with its ``origin`` into a global rank."""
    ids, tags = _unpack(bucket, np.uint32)
    freq_bins, local_ids = np.divmod(tags.astype(np.int64), 2**_NUMBER_BITS)
    lengths = pc.binary_length(bucket["id_steps"]).to_numpy()
    origins = np.repeat(bucket["origin"].to_numpy(), lengths)
    # Frequent shingles were counted only in batches where they were frequent, so their counts are
    # lower bounds. Rank them last in their bin.
    origins[local_ids < n_frequent] = 2**_BUCKET_BITS - 1
    return ids, (freq_bins << _BUCKET_BITS | origins) << _NUMBER_BITS | local_ids


def _pack(
    keys: np.ndarray, n_buckets: int, ids: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition entries and their ids by key into one packed row per bucket.

    The ids are delta-encoded in one byte each. Deltas that do not fit are stored in ``id_jumps``.
    """
    bucket_ids = (mix64(keys.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    first_indices = order[offsets[:-1]]
    deltas = np.diff(ids[order], prepend=0)
    deltas[offsets[:-1]] = 0
    byte_deltas = np.minimum(deltas.view(np.uint64), _DELTA_ESCAPE).astype(np.uint8)
    overflows = np.flatnonzero(byte_deltas == _DELTA_ESCAPE)
    return pa.record_batch(
        {
            "bucket": bucket_ids[first_indices].astype(np.int64),
            "first_id": ids[first_indices],
            "id_steps": _to_binary_array(byte_deltas, offsets),
            "id_jumps": _to_binary_array(
                deltas[overflows], np.searchsorted(overflows, offsets)
            ),
            "entries": _to_binary_array(entries[order], offsets),
        }
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    ends = pa.py_buffer((values.itemsize * offsets).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(values)]
    )


def _unpack(bucket: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ids and entries from all rows that :func:`_pack` produced for a bucket."""
    byte_deltas, overflows, entries = (
        TextBatch.of(bucket[name].combine_chunks())
        for name in ("id_steps", "id_jumps", "entries")
    )
    deltas = byte_deltas.data.astype(np.int64)
    offsets = byte_deltas.offsets
    deltas[deltas == _DELTA_ESCAPE] = overflows.data.view(np.int64)
    prefix_sums = np.cumsum(deltas)
    bases = bucket["first_id"].to_numpy() - prefix_sums[offsets[:-1]]
    return prefix_sums + np.repeat(bases, np.diff(offsets)), entries.data.view(kind)
