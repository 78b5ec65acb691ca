"""Running totals initialized from the existing contents of the index and the topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windrow.functions.messages import DOCUMENT_FIELDS, format_topic_user
from windrow.operators.decoding import decode_documents, decode_topic_lines, is_accepted
from windrow.operators.edits import byte_diff_as_long
from windrow.sinks.keyed import KeyedTable
from windrow.streaming.run import StreamRun

_OPENING_BALANCE = "opening"
_WIDE_DECIMAL_TYPE = "decimal(28, 0)"


def _checked_bigint(decimal_col: Column) -> Column:
    """Cast a decimal to bigint, failing on overflow even when ANSI mode is off."""
    return F.coalesce(
        decimal_col.try_cast("bigint"), F.raise_error("a total exceeds 64 bits")
    )


class KeyTotals:
    """Request totals per path and key, initialized from the index and loaded incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "path STRING, key INT, old_total BIGINT, added BIGINT",
            ["path", "key"],
            {"old_total": F.sum("old_total"), "added": F.sum("added")},
            keep_history=True,
        )

    def open_with(self, documents: DataFrame) -> None:
        """Initialize the totals from valid index documents, counting duplicates only once."""
        deduplicated = (
            decode_documents(documents)
            .filter(is_accepted())
            .select(*DOCUMENT_FIELDS)
            .distinct()
        )
        totals = deduplicated.groupBy("path", "key").agg(
            F.sum("count").alias("old_total")
        )
        self._table.upsert(totals.withColumn("added", F.lit(0)), _OPENING_BALANCE)

    def add(self, hits: DataFrame, load_id: str) -> None:
        """Merge new hits into the totals. Reapplying a ``load_id`` is a no-op."""
        counts = hits.groupBy("path", "key").agg(F.count("*").alias("added"))
        self._table.upsert(
            counts.withColumn("old_total", F.lit(None)), f"load-{load_id}"
        )

    def read(self) -> DataFrame:
        """Return each row's initial total, added hits, new total and merge action."""
        old, added = F.col("old_total"), F.col("added")
        action = (
            F.when(old.isNull(), "inserted")
            .when(added > 0, "updated")
            .otherwise("kept")
        )
        derived_cols = {"new_total": F.zeroifnull(old) + added, "action": action}
        return self._table.read().withColumns(derived_cols)


class UserTotals:
    """Byte totals per user, initialized from the topic and updated from the edit stream."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark,
            path,
            "user_name STRING, opening_sum BIGINT, edits BIGINT, edit_sum BIGINT",
            ["user_name"],
            {"opening_sum": F.sum("opening_sum")},
        )

    def open_with(self, topic: DataFrame) -> None:
        """Initialize the totals from valid topic messages, unless already initialized."""
        if not self._table.is_new():
            return
        opening_sum = _checked_bigint(
            F.sum(F.col("sum_diff").cast(_WIDE_DECIMAL_TYPE))
        ).alias("opening_sum")
        totals = (
            decode_topic_lines(topic)
            .filter(is_accepted())
            .groupBy("user_name")
            .agg(opening_sum)
        )
        self._table.upsert(
            totals.withColumns({"edits": F.lit(0), "edit_sum": F.lit(0)}),
            _OPENING_BALANCE,
        )

    def start(self, edits: DataFrame, runner: StreamRun) -> StreamingQuery:
        """Start upserting the totals of users with edits in each micro-batch."""
        totals = edits.groupBy(
            format_topic_user(F.col("user_name")).alias("user_name")
        ).agg(F.count("*").alias("edits"), F.sum(byte_diff_as_long()).alias("edit_sum"))
        return runner.upsert_changes(
            totals.withColumn("opening_sum", F.lit(0)), self._table
        )

    def read(self) -> DataFrame:
        """Return each user's opening sum, subsequent edit count and byte sum, and ``total``."""
        total = _checked_bigint(
            F.col("opening_sum").cast(_WIDE_DECIMAL_TYPE) + F.col("edit_sum")
        )
        return self._table.read().withColumn("total", total)
