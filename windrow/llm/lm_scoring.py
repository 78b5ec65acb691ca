"""Document scoring with a hashed maximum-entropy language model trained on the corpus.

A token's probability is the probability of its class given the context, from
:mod:`windrow.llm.maxent`, times its add-one smoothed probability within that class. Each class has
one out-of-vocabulary symbol. Vocabulary counts are exact and stay in a DataFrame: only the most
frequent tokens are broadcast, and the rest are joined. Tokens are identified by a 64-bit hash.

Training uses iterative parameter mixing (McDonald et al., 2010). In each step, every task applies
gradient updates from its partition to a local copy of the weights, and a shuffle averages the
deltas.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import (
    Columns,
    BroadcastModel,
    TextBatch,
    map_text_batches,
    pieces,
    segment_sums,
)
from windrow.llm.maxent import (
    BRANCHING_FACTOR,
    NUM_CLASSES,
    ClassModel,
    TokenBatch,
    class_bounds,
)
from windrow.llm.shuffles import find_count_threshold, salted_join, store
from windrow.llm.tables import deduplicate_documents

_COUNT_CHUNK_BYTES = 4 * 2**20
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each text is used once, in one of the ``steps``.

    Each feature template has ``2 ** hash_bits`` weight rows. At most ``broadcast_tokens``
    vocabulary entries are broadcast; they also determine the class boundaries.
    """

    steps: int = 3
    rate: float = 0.25
    hash_bits: int = 15
    broadcast_tokens: int = 2**20

    def __post_init__(self) -> None:
        if self.steps < 1 or not 6 <= self.hash_bits <= 19:
            raise ValueError(
                "training needs at least one step, and from 6 to 19 hash bits"
            )


@dataclass(frozen=True)
class LanguageModel:
    """The vocabulary (``count`` per ``token``), its ``frequent`` subset, and the class model."""

    vocabulary: DataFrame
    frequent: pd.Series
    tokens: int
    distinct_tokens: int
    class_sizes: np.ndarray
    classes: ClassModel


def train_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates and treating null as empty.

    Texts are tokenized into ASCII-lowercased words followed by an end token. The weights vary
    slightly with the input partitioning, but are not affected by task retries.
    """
    texts = docs.select("text")
    vocabulary = store(_count_tokens(texts), "vocabulary", tokens=F.sum("count"))
    min_count = find_count_threshold(vocabulary.rows, config.broadcast_tokens)
    frequent_tokens = vocabulary.rows.where(F.col("count") >= min_count).toArrow()
    counts = frequent_tokens["count"].to_numpy()

    bounds = class_bounds(frequent_tokens["spelling"].to_numpy(), counts)
    class_sizes = _class_sizes(vocabulary.rows, bounds)
    class_model = ClassModel.untrained(bounds, class_sizes, config.hash_bits)
    for step in range(config.steps):
        shard = texts.where(F.pmod(F.xxhash64("text"), config.steps) == step)
        _apply_averaged_updates(class_model, shard, config.rate)

    return LanguageModel(
        vocabulary.rows,
        pd.Series(counts, frequent_tokens["token"].to_numpy()),
        vocabulary.measures["tokens"] or 0,
        vocabulary.measures["rows"],
        class_sizes,
        class_model,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's ``score`` (log10 probability of its full text) and ``perplexity``.

    ``n_tokens`` counts all tokens, ``n_known`` counts those seen in training, and ``base_score`` is
    the score under an add-one unigram model. A null or empty text has only the end token. Rows with
    a null id are dropped, and duplicate rows are treated as one document.
    """
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    partial_scores = _score_with_frequent_tokens(docs, model)

    rare_tokens = partial_scores.select(
        "doc_id", F.explode("rare_tokens").alias("token")
    )
    log_count = F.log10(F.col("count") + 1)
    rare_sums = (
        salted_join(rare_tokens, model.vocabulary.select("token", "count"), ["token"])
        .groupBy("doc_id")
        .agg(F.count("*").alias("rare_known"), F.sum(log_count).alias("rare_logs"))
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    score = log_counts + F.col("log_factors")
    return partial_scores.join(rare_sums, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in pieces(batches, _COUNT_CHUNK_BYTES):
            tokens = TokenBatch.of(chunk)
            codes, unique_hashes = pd.factorize(tokens.hashes)
            prefixes = np.empty_like(unique_hashes)
            prefixes[codes] = tokens.spellings
            counts = np.bincount(codes)
            yield pa.record_batch(
                {"token": unique_hashes, "spelling": prefixes, "count": counts}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "token BIGINT, spelling BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("token").agg(
        F.min("spelling").alias("spelling"), F.sum("count").alias("count")
    )


def _class_sizes(vocabulary: DataFrame, bounds: np.ndarray) -> np.ndarray:
    """Sum the add-one smoothed token counts per class, including its out-of-vocabulary symbol."""
    splits = [-math.inf, *map(float, bounds), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="spelling", outputCol="class")
    bucketed = bucketizer.transform(vocabulary)
    sizes = (np.arange(NUM_CLASSES) <= len(bounds)).astype(np.float64)
    for class_id, size in (
        bucketed.groupBy("class").agg(F.sum(F.col("count") + 1)).collect()
    ):
        sizes[int(class_id)] += size
    return sizes


def _apply_averaged_updates(
    model: ClassModel, texts: DataFrame, learning_rate: float
) -> None:
    """Update each weight row in place by the mean delta across tasks, weighted by update count."""
    bc_model = BroadcastModel(texts.sparkSession, model)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial, local = bc_model.load(), bc_model.load()
        for _, chunk in pieces(batches):
            local.learn(TokenBatch.of(chunk), learning_rate)
        counts = (local.uses - initial.uses).astype(np.float32).reshape(-1, _BLOCK_ROWS)
        deltas = (
            (local.weights - initial.weights)
            .astype(np.float16)
            .reshape(len(counts), -1)
        )
        updated_blocks = np.flatnonzero(counts.any(axis=1)).tolist()
        yield _serialize_blocks(
            {block: (counts[block], deltas[block]) for block in updated_blocks}
        )

    def average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((_BLOCK_ROWS, 2 + BRANCHING_FACTOR)))
        for batch in batches:
            for block, counts, deltas in _deserialize_blocks(batch):
                sums[block] += counts[:, None] * np.column_stack(
                    [np.ones(len(counts)), counts, deltas]
                )
        means = {
            block: row[:, 1:] / np.maximum(row[:, :1], 1) for block, row in sums.items()
        }
        yield _serialize_blocks(
            {block: (mean[:, 0], mean[:, 1:]) for block, mean in means.items()}
        )

    schema = "block BIGINT, uses BINARY, changes BINARY"
    updates = (
        texts.mapInArrow(train, schema).repartition("block").mapInArrow(average, schema)
    )
    with store(updates, "weights") as stored:
        for block, counts, deltas in _deserialize_blocks(stored.rows.toArrow()):
            rows = slice(block * _BLOCK_ROWS, (block + 1) * _BLOCK_ROWS)
            model.uses[rows] += counts
            model.weights[rows] += deltas
    bc_model.release()


def _serialize_blocks(
    updates: dict[int, tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    def pack(index: int, dtype: type) -> pa.Array:
        values = [update[index].astype(dtype).tobytes() for update in updates.values()]
        return pa.array(values, pa.binary())

    columns = [
        pa.array(list(updates), pa.int64()),
        pack(0, np.float32),
        pack(1, np.float16),
    ]
    return pa.record_batch(columns, ["block", "uses", "changes"])


def _deserialize_blocks(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row in batch.to_pylist():
        deltas = np.frombuffer(row["changes"], np.float16).reshape(
            _BLOCK_ROWS, BRANCHING_FACTOR
        )
        yield row["block"], np.frombuffer(row["uses"], np.float32), deltas


def _score_with_frequent_tokens(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores and list the ``rare_tokens`` whose counts still need to be joined.

    A token's probability is ``count + 1`` times the factor ``class probability / class size``.
    """
    log_sizes = np.log10(np.maximum(model.class_sizes, 1))
    bc_model = BroadcastModel(docs.sparkSession, (model.classes, model.frequent))

    def make_scorer():
        class_model, frequent_counts = bc_model.load()
        # Missing tokens get index -1, which selects the appended zero.
        log_counts = np.append(np.log10(frequent_counts.to_numpy() + 1), 0)

        def score_batch(texts: TextBatch) -> Columns:
            tokens = TokenBatch.of(texts)
            classes = class_model.classes(tokens)
            log_factors = (
                class_model.log10_probabilities(tokens, classes) - log_sizes[classes]
            )
            vocab_indices = frequent_counts.index.get_indexer(tokens.hashes)
            rare_positions = np.flatnonzero(vocab_indices < 0)
            rare_offsets = np.searchsorted(rare_positions, tokens.offsets)
            return (
                np.diff(tokens.offsets),
                np.diff(tokens.offsets - rare_offsets),
                segment_sums(log_counts[vocab_indices], tokens.offsets),
                segment_sums(log_factors, tokens.offsets),
                pa.ListArray.from_arrays(rare_offsets, tokens.hashes[rare_positions]),
            )

        return score_batch

    schema = """
        n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, log_factors DOUBLE,
        rare_tokens ARRAY<BIGINT>
    """
    partial_scores = store(map_text_batches(docs, make_scorer, schema), "scores")
    bc_model.release()
    return partial_scores.rows
