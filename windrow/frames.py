"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, StructType)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate estimating the in-memory bytes of a DataFrame without arrays or maps."""

    def variable_width_size(column: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return row_size(data_type, column.getField)
        return F.coalesce(F.octet_length(column), F.lit(0))

    def row_size(schema: StructType, get_field: Callable[[str], Column]) -> Column:
        variable_fields = [
            field
            for field in schema
            if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
        ]
        sizes = (
            variable_width_size(get_field(field.name), field.dataType)
            for field in variable_fields
        )
        return sum(sizes, F.lit(8 * (len(schema) + 1)))

    return F.coalesce(F.sum(row_size(df.schema, F.col)), F.lit(0))


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so downstream filters do not recompute expensive ``columns``.

    Catalyst pushes a filter below a projection by inlining the projected expressions. A one-row
    generator prevents this for the given columns only, without breaking whole-stage codegen.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def build_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a range predicate from the minimum and maximum of an integer column.

    Spark cannot use Parquet data skipping for ``TIMESTAMP_NTZ`` filters. When IDs increase with
    time, this predicate enables it, at the cost of one scan of just the ID and time columns.
    """
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    return F.col(id_col).between(min_id, max_id)


def hash_prefixed_window(*keys: Column | str) -> WindowSpec:
    """Build a window partitioned by the hash of the keys, followed by the keys themselves.

    The partitions match ``Window.partitionBy(*keys)`` but sort faster: Spark resolves most
    comparisons on an eight-byte prefix of the first key, which addresses and names often share.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
