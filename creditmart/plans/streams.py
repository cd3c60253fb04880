"""Streaming query plans over the servicing feed. Each runs its stream over every feed
message available now, then returns the table the stream maintains; rerunning resumes
from the checkpoint and finds nothing new, so the result is unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditmart.plans.layers import lake_for
from creditmart.plans.loans import silver_frame
from creditmart.sources.tables import LOAN_STATUS_FEED, table_path
from creditmart.streaming import status as stream_ops


def _feed_location(source_dir: str) -> str:
    """The feed table as a stream path. A one-character class makes it a glob that matches
    exactly the table's own name, whether the table is one file or a folder of files."""
    path = table_path(source_dir, LOAN_STATUS_FEED)
    return f"{path[:-1]}[{path[-1]}]"


def _locations(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    root = f"{lake_for(spark, source_dir).root}/streams/{name}"
    return f"{root}/table", f"{root}/checkpoint"


def run_status_upsert(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> str:
    """Bring the stream-maintained current-status table up to date; returns its location."""
    table, checkpoint = _locations(spark, source_dir, "current_status")
    stream = stream_ops.read_feed_stream(spark, _feed_location(source_dir), max_files_per_trigger)
    stream_ops.start_status_upsert(stream, table, checkpoint).awaitTermination()
    return table


def status_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-status table kept by the streaming upsert job."""
    return stream_ops.read_current_status(spark, run_status_upsert(spark, source_dir))


def live_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans per current servicing status, from the stream-maintained table."""
    return stream_ops.live_status_counts(status_stream_upsert(spark, source_dir))


def live_grade_default_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate per grade of Silver with the streamed servicing state applied."""
    return stream_ops.live_grade_default_rate(silver_frame(spark, source_dir), status_stream_upsert(spark, source_dir))


def windowed_default_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed UTC days of event time with their new Default and Charged Off reports."""
    out, checkpoint = _locations(spark, source_dir, "default_alerts")
    stream = stream_ops.read_feed_stream(spark, _feed_location(source_dir))
    stream_ops.start_default_alerts(stream, out, checkpoint).awaitTermination()
    return spark.read.parquet(out)
