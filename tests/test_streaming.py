"""The streaming status upsert, fed in arrival order over several batches and restarted
midway, ends equal to the batch snapshot of the whole feed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from creditmart.operators import feed as feed_ops
from creditmart.session import work_dir
from creditmart.sources.tables import loan_status_feed
from creditmart.streaming import status as stream_ops

from .compare import assert_same_rows
from .conftest import data_dir


def _append_chunks(feed, bounds, folder):
    """Deliver the feed in arrival order: one appended file per received_at slice."""
    for lo, hi in bounds:
        chunk = feed.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_stream_upsert_survives_restart(spark, scratch_dir):
    feed = loan_status_feed(spark, data_dir("sf0.01"))
    cuts = list(feed.select(F.percentile_approx("received_at", [0.25, 0.5, 0.75], 1000)).first()[0])
    lo = feed.agg(F.min("received_at")).first()[0]
    hi = feed.agg(F.max("received_at")).first()[0]
    import datetime as dt

    edges = [lo, *cuts, hi + dt.timedelta(seconds=1)]
    slices = list(zip(edges, edges[1:]))
    folder, table, checkpoint = f"{scratch_dir}/feed", f"{scratch_dir}/current", f"{scratch_dir}/ckpt"

    _append_chunks(feed, slices[:2], folder)
    q = stream_ops.start_status_upsert(stream_ops.read_feed_stream(spark, folder, 1), table, checkpoint)
    q.awaitTermination()
    # Stopped here; more files arrive, and the job restarts from its checkpoint.
    _append_chunks(feed, slices[2:], folder)
    q = stream_ops.start_status_upsert(stream_ops.read_feed_stream(spark, folder, 1), table, checkpoint)
    q.awaitTermination()
    # A rerun with nothing new changes nothing.
    q = stream_ops.start_status_upsert(stream_ops.read_feed_stream(spark, folder, 1), table, checkpoint)
    q.awaitTermination()

    got = stream_ops.read_current_status(spark, table)
    want = feed_ops.current_status(feed_ops.feed_dedup(feed))
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], got.columns)
    counts = stream_ops.live_status_counts(got)
    assert counts.agg(F.sum("loans")).first()[0] == want.count()


def test_no_message_is_lost_in_any_order(spark, scratch_dir):
    feed = loan_status_feed(spark, data_dir("sf0.001"))
    folder, table, checkpoint = f"{scratch_dir}/feed", f"{scratch_dir}/current", f"{scratch_dir}/ckpt"
    feed.repartition(3, F.rand(1)).write.parquet(folder)
    stream_ops.start_status_upsert(stream_ops.read_feed_stream(spark, folder, 1), table, checkpoint).awaitTermination()
    want = feed_ops.current_status(feed_ops.feed_dedup(feed))
    wanted = [tuple(r) for r in want.collect()]
    # A batch that is replayed after a stop doesn't count twice.
    last = spark.read.parquet(sorted(spark.read.parquet(folder).inputFiles())[0])
    stream_ops.apply_batch(last, 7, table)
    stream_ops.apply_batch(last, 7, table)
    got = stream_ops.read_current_status(spark, table)
    assert_same_rows([tuple(r) for r in got.collect()], wanted, got.columns)
    assert got.select("loan_id").distinct().count() == got.count() == len(wanted)


def test_status_parts_merge_in_any_split(spark):
    # Made-up messages of one loan, split in two batches out of event order.
    import datetime as dt

    t = dt.datetime(2019, 1, 1)
    rows = [(1, "L", t + dt.timedelta(days=30), t + dt.timedelta(days=31), "Late (16-30 days)", 10.0, None, None),
            (2, "L", t, t + dt.timedelta(days=1), "Current", None, None, "Jan-2019"),
            (3, "L", t + dt.timedelta(days=30), t + dt.timedelta(days=90), "current", 12.0, None, None)]
    df = spark.createDataFrame(rows, stream_ops.FEED_SCHEMA)
    msgs = feed_ops.normalise_feed(df).where(F.col("status").isNotNull())
    split = stream_ops.status_parts(msgs.where("event_id = 3")).unionByName(
        stream_ops.status_parts(msgs.where("event_id <> 3")))
    r = stream_ops.merge_status_parts(split).first()
    assert (r.status, r.event_id, r.total_pymnt, r.last_pymnt_d, r.reports) == ("Current", 3, 12.0, "Jan-2019", 3)


def test_stream_leaves_no_intermediate_tables_and_starts_over_a_stopped_write(spark, scratch_dir):
    feed = loan_status_feed(spark, data_dir("sf0.001"))
    folder, table = f"{scratch_dir}/feed", f"{scratch_dir}/current"
    feed.repartition(4).write.parquet(folder)
    for name in ("seen", "loans"):
        os.makedirs(f"{table}/{name}/_temporary/0")  # what a job leaves that is stopped while it writes
    held = set(os.listdir(work_dir(spark))) if os.path.isdir(work_dir(spark)) else set()
    stream_ops.start_status_upsert(stream_ops.read_feed_stream(spark, folder, 1), table, f"{scratch_dir}/ckpt").awaitTermination()
    assert set(os.listdir(work_dir(spark))) == held
    want = feed_ops.current_status(feed_ops.feed_dedup(feed)).count()
    assert stream_ops.read_current_status(spark, table).count() == want
