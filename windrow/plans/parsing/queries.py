"""Row-level views and profiles of the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.times import from_seconds
from windrow.operators import profiles, quality
from windrow.operators.batches import ARRIVAL_ORDER, flatten_logs, summarize_batches
from windrow.operators.hits import with_key, with_path, with_query
from windrow.plans.defaults import DEFAULT_TARGET, read_hits
from windrow.scratch import create_scratch_dir
from windrow.sinks.tables import write_table
from windrow.sources.files import read_table


def uri_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's decoded path and first id value, both as a string and as an integer.

    One row per log, regardless of path. Missing or undecodable values are null.
    """
    logs = with_path(flatten_logs(read_table(spark, data_dir, "log_batches")))
    keyed = with_key(with_query(logs), DEFAULT_TARGET.raw_value())
    renamed = keyed.withColumnsRenamed({"has_key": "has_id", "key_text": "id_value"})
    return renamed.select(*ARRIVAL_ORDER, "path", "has_id", "id_value", "key")


def hit_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits as typed rows with key, event time and batch minimum time.

    One row per hit, ready for windowed aggregation. ``time_from_ingest`` flags hits that had no
    usable timestamp and fell back to ingest time.
    """
    return read_hits(spark, data_dir).select(
        *ARRIVAL_ORDER,
        "path",
        "key",
        from_seconds("event_s").alias("event_time"),
        "time_from_ingest",
        (F.col("batch_min_s") * 1000).alias("batch_min_ms"),
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's raw log count, minimum time used for the watermark, and true minimum.

    A lower true minimum means the batch contains out-of-order logs, which may be late.
    """
    return summarize_batches(read_table(spark, data_dir, "log_batches"))


def page_url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded path and ordered query parameters of each stored page's URL.

    One row per page and parameter. A page without parameters gets a single row at position 0.
    """
    parameters = profiles.explode_parameters(
        read_table(spark, data_dir, "pages"), "url"
    )
    return parameters.select("page_id", "param_pos", "path", "name", "value")


def uri_parameter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each path's query parameters and how often their values are usable integer keys.

    One row per path and parameter name, both case-sensitive. Only a parameter's first value in
    each URI is evaluated, since that is the one a job would count.
    """
    return profiles.profile_parameters(read_table(spark, data_dir, "log_batches"))


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and value types of each log field.

    One row per field name. Names are matched exactly, which exposes inconsistent spellings.
    """
    return profiles.profile_fields(read_table(spark, data_dir, "log_batches"))


def bad_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid logs and return them with their rejection reason.

    The ``reason`` is ``bad_uri``, ``bad_key`` or ``bad_time``. Logs for other paths or without an
    id are filtered out rather than treated as invalid.
    """
    invalid_logs = quality.bad_logs(
        read_table(spark, data_dir, "log_batches"), DEFAULT_TARGET
    )
    quarantined = write_table(
        invalid_logs, f"{create_scratch_dir(spark, 'quarantine')}/logs"
    )
    return quarantined.select(*ARRIVAL_ORDER, "shard", "reason", "uri", "request_time")


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of logs counted, filtered out or rejected per hour and shard.

    The six verdict counts sum to ``logs``, which explains any gap between traffic and hit counts.
    """
    return quality.count_logs_by_verdict(
        read_table(spark, data_dir, "log_batches"), DEFAULT_TARGET
    )


def access_log_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each shard would fail if the count job ran in ``strict`` mode.

    One row per shard, with its fatal batches, the first fatal batch and the logs preceding it. The
    report itself never fails on invalid data.
    """
    return quality.summarize_fatal_batches(
        read_table(spark, data_dir, "log_batches"), DEFAULT_TARGET
    )


def group_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per web server that timestamps ascend within log groups, as the watermark assumes.

    Logs without a parseable, positive timestamp are skipped when comparing consecutive logs.
    """
    return quality.audit_group_order(read_table(spark, data_dir, "log_batches"))
