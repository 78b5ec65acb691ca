"""Data profiling for free-form log fields and URI query parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.frames import with_pushdown_barrier
from windrow.functions import uri
from windrow.functions.text import is_integer, to_int
from windrow.operators.batches import flatten_logs
from windrow.operators.hits import with_path


def _sum_counts_if(condition: Column) -> Column:
    """Sum the ``count`` column over the rows matching ``condition``."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def profile_fields(batches: DataFrame) -> DataFrame:
    """Compute occurrence counts and value statistics per field name.

    Entries are pre-aggregated by value, which spreads a common field across all tasks and means
    each distinct value is inspected only once.
    """
    entries = flatten_logs(batches).select(
        F.explode("contents").alias("field_name", "value")
    )
    value_counts = entries.groupBy("field_name", "value").count()
    value = F.col("value")
    return value_counts.groupBy("field_name").agg(
        F.sum("count").alias("entries"),
        _sum_counts_if(value.isNull()).alias("null_values"),
        _sum_counts_if(value == "").alias("empty_values"),
        _sum_counts_if(is_integer(value)).alias("integer_values"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
    )


def explode_parameters(df: DataFrame, uri_col: str) -> DataFrame:
    """Explode ``uri_col`` into one decoded ``path, param_pos, name, value`` row per parameter.

    ``param_pos`` is 1-based and ``is_first`` flags the first occurrence of a name in its URI. A URI
    without parameters yields one row at position 0.
    """
    parameters = uri.parse_parameters(uri.raw_query(F.col(uri_col)))
    parsed = with_path(df, uri_col).withColumn("found", parameters)
    position = F.col("place") + 1
    return (
        with_pushdown_barrier(parsed, "path", "found")
        .withColumn("names", F.col("found.name"))
        .select("*", F.posexplode_outer("found").alias("place", "item"))
        .select(
            *df.columns,
            "path",
            F.zeroifnull(position).alias("param_pos"),
            "item.name",
            uri.decode_component(F.col("item.raw_value")).alias("value"),
            (F.array_position("names", F.col("item.name")) == position).alias(
                "is_first"
            ),
        )
    )


def profile_parameters(batches: DataFrame) -> DataFrame:
    """Compute log counts, total occurrences and first-value statistics per path and parameter.

    URIs are heavily duplicated, so they are pre-aggregated and each distinct URI is parsed once.
    """
    uri_counts = (
        flatten_logs(batches).filter(F.col("uri").contains("?")).groupBy("uri").count()
    )
    is_first = F.col("is_first")
    value_counts = (
        explode_parameters(uri_counts, "uri")
        .dropna(subset=["path", "name"])
        .groupBy("path", "name", F.when(is_first, F.col("value")).alias("first_value"))
        .agg(_sum_counts_if(is_first).alias("logs"), F.sum("count").alias("count"))
    )
    return value_counts.groupBy("path", F.col("name").alias("param")).agg(
        F.sum("logs").alias("logs"),
        F.sum("count").alias("occurrences"),
        F.count("first_value").alias("distinct_values"),
        _sum_counts_if(to_int(F.col("first_value")).isNotNull()).alias("integer_logs"),
    )
