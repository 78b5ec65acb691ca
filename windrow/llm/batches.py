"""Helpers for processing text with numpy in bounded chunks and broadcasting size-limited models."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import Generic, Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**18
SHARED_BYTE_LIMIT = 256 * 2**20
ROWS_PER_BATCH = 256

Model = TypeVar("Model")
Columns = Sequence[np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow string column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data_slice = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data_slice, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 bytes with U+FFFD."""
        spans = pairwise(self.offsets.tolist())
        return [str(self.data[start:end], "utf-8", "replace") for start, end in spans]


class BroadcastModel(Generic[Model]):
    """Broadcasts a model after checking its serialized size."""

    def __init__(self, spark: SparkSession, model: Model):
        pickled = cloudpickle.dumps(model)
        if len(pickled) > SHARED_BYTE_LIMIT:
            raise ValueError(
                f"a model of {len(pickled)} bytes is too large to broadcast"
            )
        self._broadcast = spark.sparkContext.broadcast(pickled)

    def load(self) -> Model:
        """Return a copy of the model that the calling task can safely mutate."""
        return cloudpickle.loads(self._broadcast.value)

    def release(self) -> None:
        """Destroy the broadcast to free its memory. Call only once no result depends on it."""
        self._broadcast.destroy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, kind: type = np.float64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, kind)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=kind)
    return sums


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into spans whose weight, excluding the last element, is below ``limit``."""
    return pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def pieces(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Split batches at row boundaries into chunks with about ``limit`` bytes of ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_weight(lengths, limit):
            chunk = batch.slice(start, end - start)
            yield chunk, TextBatch.of(chunk["text"])
    # The Python worker outlives the task, and its memory pools would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    docs: DataFrame,
    make_transform: Callable[[], Callable[[TextBatch], Columns]],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns followed by the ``schema`` columns computed from its text.

    Each task calls ``make_transform`` once to build the function applied to each chunk of texts.
    A computed column replaces a ``keep`` column of the same name. No shuffle is required.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough = [name for name in keep if name not in computed_schema.names]
    output_names = [*passthrough, *computed_schema.names]
    arrow_types = [to_arrow_type(field.dataType) for field in computed_schema]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = make_transform()
        for chunk, texts in pieces(batches, chunk_bytes):
            columns = map(pa.array, transform(texts), arrow_types)
            yield pa.record_batch(
                [*chunk.select(passthrough).columns, *columns], output_names
            )

    output_schema = StructType(
        [*(docs.schema[name] for name in passthrough), *computed_schema]
    )
    return docs.select(*dict.fromkeys([*passthrough, "text"])).mapInArrow(
        process_partition, output_schema
    )


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples, converted in small batches."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                columns = batch.slice(start, ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns), strict=True)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(iter_rows(batches))
        while rows := list(islice(results, ROWS_PER_BATCH)):
            columns = map(pa.array, zip(*rows, strict=True), arrow_schema.types)
            yield pa.record_batch(list(columns), arrow_schema.names)

    return df.mapInArrow(process_partition, schema)
