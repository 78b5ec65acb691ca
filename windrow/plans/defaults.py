"""Default job arguments and helpers for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from windrow.jobs.monitors import start_monitor
from windrow.operators.hits import Target, extract_hits
from windrow.scratch import create_scratch_dir
from windrow.sources.files import read_table
from windrow.streaming.run import StreamRun, finish

DEFAULT_TARGET = Target("/analysis/path")
CONSUMER_GROUP = "log-analysis"
REWIND_TIME = datetime(2019, 5, 18)


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all hits for the default target, including late and redelivered ones."""
    return extract_hits(read_table(spark, data_dir, "log_batches"), DEFAULT_TARGET)


def create_one_off_run(spark: SparkSession, job_name: str) -> tuple[str, StreamRun]:
    """Create an output directory and a runner that checkpoints there and stops at end of input."""
    output_dir = create_scratch_dir(spark, job_name)
    return output_dir, StreamRun(f"{output_dir}/checkpoint", drain=True)


def run_to_final_state(
    aggregated: DataFrame, keys: list[str], job_name: str
) -> DataFrame:
    """Run a streaming aggregation to the end of its input and return the final result table."""
    output_dir, runner = create_one_off_run(aggregated.sparkSession, job_name)
    query, table = start_monitor(aggregated, keys, f"{output_dir}/table", runner)
    finish(query)
    return table.read()
