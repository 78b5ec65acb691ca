"""Running min, max and sum over a total order, without a single-partition sort.

The ordered rows are split into blocks. Each block is scanned independently, seeded with the
aggregate of all preceding blocks; only the per-block aggregates are scanned together.
"""

import math
import sys
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks are hash-partitioned, so several per shuffle partition are needed to balance the load.
_BLOCKS_PER_PARTITION = 4


def with_range_block(
    df: DataFrame, column: str, num_blocks: int | None = None
) -> DataFrame:
    """Add ``block``, an ascending, roughly equal-sized quantile bucket of a numeric column."""
    if num_blocks is None:
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_blocks = _BLOCKS_PER_PARTITION * num_partitions
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    bounds = df.approxQuantile(column, probabilities, 0.1 / num_blocks) or [
        sys.float_info.max
    ]
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=column, outputCol="block").transform(
        df
    )
    return bucketed.withColumn("block", F.col("block").cast("int"))


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the ``F.min``, ``F.max`` or ``F.sum`` of ``value`` over preceding rows.

    ``order`` must have no ties or nulls. ``df`` needs a ``block`` column that is non-decreasing in
    that order; it is dropped from the result. With ``by``, each group is aggregated separately.
    ``df`` is read twice, so it should be materialized or come directly from an aggregation.
    """
    preceding = (Window.unboundedPreceding, -1)
    values_df = df.withColumn("_value", value)

    preceding_blocks = Window.partitionBy(*by).orderBy("block").rowsBetween(*preceding)
    block_totals = values_df.groupBy(*by, "block").agg(
        agg_func("_value").alias("_value")
    )
    seeds = block_totals.withColumns(
        {"_value": agg_func("_value").over(preceding_blocks), "_seed": F.lit(True)}
    )

    # A seed row has null sort columns, so it sorts first in its block.
    block_window = (
        Window.partitionBy(*by, "block").orderBy(*order).rowsBetween(*preceding)
    )
    return (
        values_df.unionByName(seeds, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(block_window))
        .filter(F.isnull("_seed"))
        .drop("block", "_value", "_seed")
    )


def with_row_number(df: DataFrame, output_col: str, order: Sequence[str]) -> DataFrame:
    """Add a zero-based row number to a materialized DataFrame.

    ``order`` must have no ties, and its first column must be numeric.
    """
    numbered = with_running_aggregate(
        with_range_block(df, order[0]), output_col, F.sum, F.lit(1), order=order
    )
    return numbered.withColumn(output_col, F.zeroifnull(output_col))
