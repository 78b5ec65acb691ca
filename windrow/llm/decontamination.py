"""Detect benchmark contamination in documents by approximate passage matching.

Each document is searched in full for passages starting at any offset of a benchmark item, using a
q-gram filter and banded alignment. Matching is case-insensitive, and any run of characters other
than letters, marks and digits is normalized to one space. Items are broadcast in blocks of bounded
size, each requiring one scan of the documents; documents are never shuffled.
"""

import math
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.batches import (
    BroadcastModel,
    TextBatch,
    map_text_batches,
    lengths_to_offsets,
    pieces,
)
from windrow.llm.qgram_search import PassageIndex, to_code_points
from windrow.llm.shuffles import store

# A block holds roughly PASSAGES_PER_BLOCK * passage_chars characters.
PASSAGES_PER_BLOCK = 50_000

_PASSAGES_PER_EXCERPT = 1024
_MATCH_SCHEMA = (
    "doc_id BIGINT, item_id BIGINT, edits INT, span_start BIGINT, span_end BIGINT"
)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LeakRule:
    """Match criteria for a leak: a benchmark passage with up to ``edit_percent`` of it edited.

    A passage is any substring of ``passage_chars`` characters, about thirteen words by default. A
    shorter item is a single passage. Null items are ignored, as are items shorter than
    ``min_chars``, which would match clean text by chance.
    """

    passage_chars: int = 80
    min_chars: int = 24
    edit_percent: int = 10

    def __post_init__(self) -> None:
        if (
            not 2 <= self.min_chars <= self.passage_chars
            or not 0 <= self.edit_percent < 50
        ):
            raise ValueError(
                "needs 2 <= min_chars <= passage_chars and 0 <= edit_percent < 50"
            )

    def excerpts(self, item: str) -> list[str]:
        """Split a normalized item into bounded excerpts that overlap to cover every passage."""
        if len(item) < self.min_chars:
            return []
        starts = range(
            0, max(len(item) - self.passage_chars, 0) + 1, _PASSAGES_PER_EXCERPT
        )
        size = _PASSAGES_PER_EXCERPT + self.passage_chars - 1
        return [item[start : start + size] for start in starts]


class _TextNormalizer:
    """Lowercases text and collapses each run of non-word characters to one space."""

    def __init__(self) -> None:
        # Lazily populated lookup table. Zero means unset, as no character normalizes to zero.
        self._table = np.zeros(0x110000, np.uint32)

    def joined(
        self, texts: Sequence[str], gap: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Normalize and concatenate texts into one array, with ``gap`` zeros around each.

        Also return the mask of retained characters and each text's start offset, both relative to
        the concatenated array before spaces are collapsed.
        """
        code_points = to_code_points((" " * gap).join(["", *texts, ""]))
        normalized = self._table.take(code_points)
        if not normalized.all():
            for code in np.unique(code_points[normalized == 0]).tolist():
                is_word_char = unicodedata.category(chr(code))[0] in "LMN"
                self._table[code] = (
                    ord(chr(code).lower()[0]) if is_word_char else _SPACE
                )
            normalized = self._table.take(code_points)
        starts = lengths_to_offsets(np.array([len(text) + gap for text in texts])) + gap
        normalized[starts[:, None] - np.arange(1, gap + 1)] = 0
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= normalized[:-1] != _SPACE
        return normalized[keep_mask], keep_mask, starts

    def one(self, text: str) -> str:
        """Normalize and trim a single text."""
        normalized, _, _ = self.joined([text], 1)
        return normalized.tobytes().decode("utf-32-le").strip("\0 ")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` with at least one matching passage.

    ``edits`` is the minimum edit distance over the item's passages. ``span_start`` and ``span_end``
    are code point offsets in the document that bound the matches, accurate to within their edit
    distance. A passage shared by several items is attributed to the smallest ``item_id``. Null and
    empty documents never match. Rows that share an id are all searched and reported as one
    document, and rows with a null id are dropped.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    matches = [spark.createDataFrame([], _MATCH_SCHEMA)]
    total_chars = F.sum(F.length("excerpt"))
    with store(
        _distinct_excerpts(benchmark, rule), "excerpts", chars=total_chars
    ) as excerpts:
        block_chars = PASSAGES_PER_BLOCK * rule.passage_chars
        n_blocks = math.ceil((excerpts.measures["chars"] or 0) / block_chars)
        for block_id in range(n_blocks):
            block = excerpts.rows.filter(
                F.pmod(F.xxhash64("excerpt"), n_blocks) == block_id
            ).toArrow()
            if block.num_rows:
                matches.append(_search_block(texts, block, rule))
    return (
        reduce(DataFrame.union, matches)
        .groupBy("doc_id", "item_id")
        .agg(*_span_bounds_aggs())
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and the number of matched items.

    The other columns come from :func:`find_leaks` for the item with the fewest edits, with ties
    broken by the smallest ``item_id``. They are null for clean documents.
    """
    best_match = F.min(F.struct("edits", "item_id", "span_start", "span_end"))
    leaks = find_leaks(docs, benchmark, rule).groupBy("doc_id")
    leak_stats = leaks.agg(F.count("*").alias("n_items"), best_match.alias("closest"))
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(leak_stats, "doc_id", "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.*",
    )


def _span_bounds_aggs() -> list:
    agg_funcs = {"edits": F.min, "span_start": F.min, "span_end": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _distinct_passages(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each distinct ``passage`` with its smallest ``item_id`` and its location in that item.

    ``part`` is the hash of the source excerpt, and ``start`` is the passage's offset within it.
    """

    def split_into_excerpts(texts: TextBatch) -> list[list]:
        normalizer = _TextNormalizer()
        return [[rule.excerpts(normalizer.one(text)) for text in texts.strings()]]

    items = map_text_batches(
        benchmark, lambda: split_into_excerpts, "excerpts ARRAY<STRING>", ["item_id"]
    )
    max_start = F.greatest(F.length("excerpt") - rule.passage_chars, F.lit(0))
    passage = F.substring("excerpt", F.col("start") + 1, rule.passage_chars)
    source = F.struct(F.isnull("item_id").alias("unnamed"), "item_id", "part", "start")
    return (
        items.select(
            F.col("item_id").cast("long"), F.explode("excerpts").alias("excerpt")
        )
        .withColumn("part", F.xxhash64("excerpt"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), max_start)))
        .groupBy(passage.alias("passage"))
        .agg(F.min(source).alias("owner"))
        .select("passage", "owner.item_id", "owner.part", "owner.start")
    )


def _distinct_excerpts(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Deduplicate passages, then merge each item's consecutive passages back into excerpts."""
    window = Window.partitionBy("item_id", "part").orderBy("start")
    last_char = F.struct("start", F.substring("passage", -1, 1).alias("char"))
    prefix = F.left("first", F.length("first") - 1)
    return (
        _distinct_passages(benchmark, rule)
        .withColumn("run", F.col("start") - F.row_number().over(window))
        .groupBy("item_id", "part", "run")
        .agg(
            F.min_by("passage", "start").alias("first"),
            F.sort_array(F.collect_list(last_char)).alias("endings"),
        )
        .select(
            "item_id",
            F.concat(prefix, F.array_join("endings.char", "")).alias("excerpt"),
        )
    )


def _search_block(docs: DataFrame, block: pa.Table, rule: LeakRule) -> DataFrame:
    """Search all documents for the passages in one excerpt block and materialize the matches."""
    index = PassageIndex.of(
        block["excerpt"].to_pylist(), rule.edit_percent, rule.passage_chars
    )
    broadcast_index = BroadcastModel(
        docs.sparkSession, (index, block["item_id"].combine_chunks())
    )

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (index, item_ids), normalizer = broadcast_index.load(), _TextNormalizer()
        # The gap exceeds any alignment band or edit budget, so matches cannot span documents.
        gap = 4 * index.lane
        for rows, texts in pieces(batches):
            normalized, keep_mask, starts = normalizer.joined(texts.strings(), gap)
            matches = list(index.matches(normalized))
            if not matches:
                continue
            excerpt_idx, edits, ends = map(np.concatenate, zip(*matches, strict=True))
            original_offsets = np.flatnonzero(keep_mask)
            first_pos = original_offsets[
                np.maximum(ends - index.lengths[excerpt_idx], 0)
            ]
            last_pos = original_offsets[ends - 1]
            row_idx = np.searchsorted(starts, last_pos, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row_idx),
                    "item_id": item_ids.take(excerpt_idx),
                    "edits": edits,
                    "span_start": np.maximum(first_pos - starts[row_idx], 0),
                    "span_end": np.minimum(last_pos + 1, starts[row_idx + 1] - gap)
                    - starts[row_idx],
                }
            )

    leaks = (
        docs.mapInArrow(search_batches, _MATCH_SCHEMA)
        .groupBy("doc_id", "item_id")
        .agg(*_span_bounds_aggs())
    )
    stored = store(leaks, "leaks")
    broadcast_index.release()
    return stored.rows
