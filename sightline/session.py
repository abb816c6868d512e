"""Session settings the analyses rely on, and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_RUN_ID = uuid.uuid4().hex[:12]


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: UTC periods and adaptive execution.

    All calendar periods of the analyses are UTC months, weeks and days, so the
    session time zone is fixed to UTC. Adaptive query execution re-plans joins
    from runtime sizes and splits skewed shuffle partitions, which matters
    because a single map point can hold a large share of all stops.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local session without one gets a fresh folder
    of its own; a cluster session without one is an error, because tables
    written to a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="sightline-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path for one written table of this run under the shared folder."""
    return os.path.join(shared_dir(spark), f"sightline-{_RUN_ID}", f"{name}-{uuid.uuid4().hex[:8]}")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as that file system has it."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def source_state(spark: SparkSession, root: str, *tables: str) -> tuple:
    """What identifies the present contents of input tables: each one's files, bytes and last change.

    The storage is asked directly, without a Spark job, so it costs little to ask before every use.
    """
    state = [root]
    for table in tables:
        files, path = file_system(spark, f"{root}/{table}.parquet")
        held = files.getContentSummary(path)
        state += [table, held.getFileCount(), held.getLength(), files.getFileStatus(path).getModificationTime()]
    return tuple(state)


_MATERIALIZED: dict[tuple, object] = {}

# Files are read in parts of at most 12 MB, which a task can sort in its memory. These are
# some 700,000 stops, of about 500 bytes each while they are sorted. Small files count by
# their size, so that a part holds many of them.
SMALL_PARTS = {"spark.sql.files.maxPartitionBytes": "12m", "spark.sql.files.openCostInBytes": "512k"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that hold within a ``with`` block."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def small_parts(spark: SparkSession):
    """Read files in small parts within a ``with`` block."""
    return settings(spark, SMALL_PARTS)


def session_with(spark: SparkSession, values: dict[str, str]) -> SparkSession:
    """A new session of the same application with the settings of ``spark``, but for ``values``."""
    own = spark.newSession()
    for name, value in {**spark.conf.getAll, **values}.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    return own


def write_partitioned(df, path: str, *by: str, **options) -> None:
    """Write ``df`` partitioned by ``by``, columns of few values such as months, without moving rows between tasks.

    Every task sorts its rows by ``by`` and has one file open at a time. Files
    open for all values at once would fill the memory with their buffers.
    Instants are written as microseconds: 8 bytes each, not the 12 of Spark's default.
    """
    spark = df.sparkSession
    with small_parts(spark), settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        df.write.partitionBy(*by).parquet(path, **options)


def materialized(spark: SparkSession, key: tuple, name: str, build, partition_by: tuple[str, ...] = ()):
    """Build a table once per session and key, write it to the shared folder and read it back.

    Writing cuts the lineage: a lost executor re-reads files instead of
    recomputing joins, and later jobs get file statistics and pruning.
    """
    full_key = (spark.sparkContext.applicationId, name) + tuple(key)
    df = _MATERIALIZED.get(full_key)
    if df is not None:
        return df
    built = build()
    path = scratch_path(spark, name)
    if partition_by:
        write_partitioned(built, path, *partition_by)
    else:
        built.write.parquet(path)
    df = spark.read.schema(built.schema).parquet(path).select(*built.columns)
    _MATERIALIZED[full_key] = df
    return df


def store(df, name: str, **options):
    """Write ``df`` once under the shared folder and return the table read back.

    ``options`` go to the Parquet writer, such as ``compression="zstd"``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def send_if_small(table, most_bytes: int = 16 << 20):
    """``table``, a stored one, marked for broadcast if its files have at most ``most_bytes``; else as it is."""
    files = {os.path.dirname(f) for f in table.inputFiles()}
    size = sum(store.getContentSummary(path).getLength() for store, path in (file_system(table.sparkSession, f) for f in files))
    return F.broadcast(table) if size <= most_bytes else table


def cut_lineage(df):
    """Checkpoint ``df`` into the shared folder and return the reloaded table.

    Used where a plan is read several times (iterative searches, tables joined
    back to themselves), so that its inputs are computed once and a lost
    executor re-reads files instead of recomputing the plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
