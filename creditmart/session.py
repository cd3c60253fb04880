"""Session settings the jobs rely on, and where they store their tables.

Stored layers go under a lake root: the session setting ``spark.creditmart.lake`` when
given, else a ``creditmart`` folder in the session's warehouse directory; on a cluster both
have to be shared storage. Lineage is cut by writing a Parquet table into the folder named by
``spark.checkpoint.dir``; the jobs read that setting and never set it themselves.
"""

from __future__ import annotations

import atexit
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.creditmart.lake"


def lake_root(spark: SparkSession) -> str:
    """Root folder of the stored Bronze, Silver and Gold tables."""
    root = spark.conf.get(LAKE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/creditmart"
    return root.rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the one that ``spark.checkpoint.dir`` names, else
    a ``checkpoints`` folder in the warehouse, which the session's tables are shared through."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints").rstrip("/")


#: Folders of intermediate tables, per thread in use by :func:`temporary_tables`, else for the whole process.
_written: list[str] = []
_scope = threading.local()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and read it back, so
    later steps, and retries after a lost executor, start from it instead of recomputing its
    whole plan. The table is computed once and read with column pruning.

    The table lives until :func:`release_tables`, which also runs when Python ends.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/tables-{uuid.uuid4().hex}"
    getattr(_scope, "written", _written).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_methods(spark: SparkSession) -> Iterator[None]:
    """For jobs on tables with many parsed columns. Their code would be one method that is too large for
    the JVM to compile, and run many times slower; within the block Spark generates it in smaller parts."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), 8000))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_wide_lineage(df: DataFrame) -> DataFrame:
    """:func:`cut_lineage` with :func:`small_methods`."""
    with small_methods(df.sparkSession):
        return cut_lineage(df)


def release_tables() -> None:
    """Delete the intermediate tables that this process has written. DataFrames that still
    read them can't be used afterwards."""
    _delete(_written)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the intermediate tables that this thread writes within the block as soon as it ends."""
    _scope.written = []
    try:
        yield
    finally:
        _delete(_scope.__dict__.pop("written"))


def _delete(paths: list[str]) -> None:
    jvm = SparkContext._jvm
    while paths and jvm is not None:
        path = jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)


atexit.register(release_tables)


def build_session(master: str = "local[*]", app: str = "creditmart", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for: adaptive execution with skew
    handling, UTC time, no web UI, and whole-stage codegen limited to methods the JIT
    compiles. ``conf`` adds or overrides settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # Generated methods above the JVM's JIT size limit run interpreted; compile such
        # stages per operator instead (the wide parsing projections hit this).
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
