"""Structured Streaming jobs over the servicer's status feed.

The current-status table holds one row per loan, in buckets by loan. Messages may arrive in
any order and any time late, so no watermark decides what counts: the ids of all messages
taken are kept by month of ``reported_at``, which re-sent copies share, and each micro-batch is
compared with the months that it touches. What remains is reduced to one row per loan and
merged into the buckets that it touches.

A row also keeps its state before the last batch that changed it. If a batch is replayed after a
stop, it is merged into that earlier state, so no message counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditmart.operators import feed as feed_ops
from creditmart.session import cut_lineage, temporary_tables
from creditmart.sources.tables import stored_table

#: Parts of the current-status table; a batch rewrites those that its loans fall in.
STATUS_BUCKETS = 16

FEED_SCHEMA = (
    "event_id long, loan_id string, reported_at timestamp, received_at timestamp, loan_status string, "
    "total_pymnt double, recoveries double, last_pymnt_d string"
)

# Alert statuses counted by the windowed default alerts.
ALERT_STATUSES = ("Default", "Charged Off")


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files under ``path`` as a stream, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


PAYMENT_COLUMNS = ("total_pymnt", "recoveries", "last_pymnt_d")


def combine_parts(parts: DataFrame) -> DataFrame:
    """One partial row per loan from several: the latest row wins by (reported_at, received_at,
    event_id), payment fields by their latest known value, and message counts add up."""
    order = F.struct("reported_at", "_received_at", "event_id")
    latest = F.max(F.struct(order.alias("k"), F.col("status").alias("v"))).alias("_latest")
    known = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(f"_k_{c}").alias("k"), F.col(c).alias("v")))).alias(f"_{c}")
        for c in PAYMENT_COLUMNS
    ]
    merged = parts.groupBy("loan_id").agg(latest, *known, F.sum("reports").cast("long").alias("reports"))
    payments = [x for c in PAYMENT_COLUMNS for x in (F.col(f"_{c}.v").alias(c), F.col(f"_{c}.k").alias(f"_k_{c}"))]
    return merged.select("loan_id", F.col("_latest.v").alias("status"), "_latest.k.*", *payments, "reports")


def merge_status_parts(parts: DataFrame) -> DataFrame:
    """The current-status table from partial per-loan rows."""
    return combine_parts(parts).select(*feed_ops.CURRENT_STATUS_COLUMNS)


def status_parts(messages: DataFrame) -> DataFrame:
    """One partial row per loan from a set of messages, keeping the ordering keys that
    later merges need."""
    key = feed_ops.message_order()

    def latest_with_key(col: str) -> F.Column:
        return F.max(F.when(F.col(col).isNotNull(), F.struct(key.alias("k"), F.col(col).alias("v"))))

    agg = messages.groupBy("loan_id").agg(
        F.max(F.struct(key.alias("k"), F.col("status").alias("v"))).alias("_latest"),
        latest_with_key("total_pymnt").alias("_tp"),
        latest_with_key("recoveries").alias("_rc"),
        latest_with_key("last_pymnt_d").alias("_lp"),
        F.count(F.lit(1)).alias("reports"),
    )
    return agg.select(
        "loan_id",
        F.col("_latest.v").alias("status"),
        F.col("_latest.k.r").alias("reported_at"),
        F.col("_latest.k.a").alias("_received_at"),
        F.col("_latest.k.e").alias("event_id"),
        F.col("_tp.v").alias("total_pymnt"), F.col("_tp.k").alias("_k_total_pymnt"),
        F.col("_rc.v").alias("recoveries"), F.col("_rc.k").alias("_k_recoveries"),
        F.col("_lp.v").alias("last_pymnt_d"), F.col("_lp.k").alias("_k_last_pymnt_d"),
        "reports",
    )


def _replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows``, replacing the partitions that they fall in and no others."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def apply_batch(batch: DataFrame, batch_id: int, table_path: str, buckets: int = STATUS_BUCKETS) -> None:
    """Merge one micro-batch of feed messages into the table at ``table_path``."""
    spark, root = batch.sparkSession, table_path.rstrip("/")
    month = F.coalesce(F.date_format("reported_at", "yyyy-MM"), F.lit("none"))
    messages = feed_ops.normalise_feed(batch).where(F.col("status").isNotNull()).dropDuplicates(["event_id"])
    messages = cut_lineage(messages.withColumn("month", month))
    seen = stored_table(spark, f"{root}/seen")
    if seen is not None:
        months = [r[0] for r in messages.select("month").distinct().collect()]  # twelve for each year of the feed
        others = seen.where(F.col("month").isin(months) & (F.col("batch_id") != batch_id))
        messages = cut_lineage(messages.join(others.select("event_id"), "event_id", "left_anti"))

    bucket = F.pmod(F.xxhash64("loan_id"), F.lit(buckets)).cast("int")
    new = status_parts(messages)
    columns = new.columns
    rows = F.struct(*columns)
    new = cut_lineage(new.withColumn("bucket", bucket))
    stored = stored_table(spark, f"{root}/loans")
    if stored is None:
        old = new.select("loan_id", "bucket", rows.alias("before")).limit(0)
    else:
        # The state without this batch, in the buckets that it touches.
        touched = stored.join(F.broadcast(new.select("bucket").distinct()), "bucket", "left_semi")
        state = F.when(F.col("batch_id") == batch_id, F.col("before")).otherwise(rows)
        old = touched.select("loan_id", "bucket", state.alias("before"), F.col("before").alias("earlier"), "batch_id")
    old = cut_lineage(old)
    merged = combine_parts(old.where("before is not null").select("before.*").unionByName(new.drop("bucket")))
    changed = new.select("loan_id", F.lit(True).alias("changed"))
    merged = merged.join(changed, "loan_id", "left").join(old.drop("bucket"), "loan_id", "left")
    if stored is None:
        kept = F.lit(batch_id), F.col("before")
    else:
        kept = (
            F.when(F.col("changed"), F.lit(batch_id)).otherwise(F.col("batch_id")),
            F.when(F.col("changed"), F.col("before")).otherwise(F.col("earlier")),
        )
    table = merged.select(*columns, kept[0].cast("long").alias("_batch"), kept[1].alias("_before"), bucket.alias("bucket"))
    table = table.withColumnsRenamed({"_batch": "batch_id", "_before": "before"})
    # Ids first: if the job stops in between, the replayed batch ignores its own ids.
    _replace_partitions(messages.select("event_id", "month", F.lit(batch_id).cast("long").alias("batch_id")), f"{root}/seen", "month", "batch_id")
    _replace_partitions(cut_lineage(table).repartition("bucket"), f"{root}/loans", "bucket")


def start_status_upsert(stream: DataFrame, table_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the job that keeps the current-status table at ``table_path`` up to date. Its
    progress is checkpointed at ``checkpoint``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables():  # a stream never ends, so neither would they
            apply_batch(batch, batch_id, table_path)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current_status(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-status table kept by :func:`start_status_upsert`; empty before its first batch."""
    stored = stored_table(spark, f"{table_path.rstrip('/')}/loans")
    if stored is None:
        return spark.createDataFrame([], "loan_id string, status string, reported_at timestamp, event_id long, "
                                         "total_pymnt double, recoveries double, last_pymnt_d string, reports long")
    return stored.select(*feed_ops.CURRENT_STATUS_COLUMNS)


def live_status_counts(current: DataFrame) -> DataFrame:
    """Loans per current status; each loan counts once, under its latest status."""
    return current.groupBy("status").agg(F.count(F.lit(1)).alias("loans"))


def live_grade_default_rate(silver: DataFrame, current: DataFrame) -> DataFrame:
    """Default rate per grade over settled loans after applying the current servicing state."""
    from creditmart.functions import rate_pct

    merged = feed_ops.loan_status_upsert(silver, current)
    settled = merged.where(F.col("is_default").isNotNull() & F.col("grade").isNotNull())
    agg = settled.groupBy("grade").agg(
        F.count("id").alias("loans"), F.coalesce(F.sum("is_default"), F.lit(0)).cast("long").alias("defaults")
    )
    return agg.select("grade", "loans", "defaults", rate_pct(F.col("defaults"), F.col("loans")).alias("default_rate"))


def start_default_alerts(stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "30 days",
                         available_now: bool = True) -> StreamingQuery:
    """Count new Default and Charged Off reports per UTC day of event time.

    Days close once the event-time watermark passes them by ``lateness``; messages
    arriving after their day closed are dropped. Closed days are appended to
    ``out_path`` exactly once.
    """
    msgs = feed_ops.normalise_feed(stream).where(F.col("status").isin(*ALERT_STATUSES))
    deduped = msgs.withWatermark("reported_at", lateness).dropDuplicatesWithinWatermark(["event_id"])
    counts = deduped.groupBy(F.window("reported_at", "1 day").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("reports")
    )
    out = counts.select(
        F.col("day.start").alias("day_start"), F.col("day.end").alias("day_end"), "status", "reports"
    )
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
