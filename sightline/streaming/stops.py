"""Continuous ingestion of raw stop files with Structured Streaming.

Raw monthly files land in a folder as they are published. One streaming query
reads them with the declared raw schema and hands each micro-batch to
``foreachBatch``, which writes four logs under the output folder, each into a
sub-folder named by the micro-batch id:

* ``rows``      cleaned rows with edition and file month, partitioned by month;
* ``manifest``  the (force, file month, edition) triples the batch held;
* ``monthly``   partial stop counts per (force, file month, edition, month);
* ``places``   partial searches and hits per (force, file month, edition,
  month, ward, map cell) of the batch's analysis stops.

A micro-batch that is replayed after a failure overwrites its own sub-folder,
and the file source's checkpoint assigns every file to exactly one batch id,
so a stop and restart from the checkpoint neither loses nor repeats a file.

The readers below resolve the logs: for every (force, file month) only the
newest edition in the manifest counts. A newer edition therefore replaces (and
retracts the counts of) an older one whenever it arrives, an older edition
arriving later changes nothing, and two files of the same edition add up. Rows
dated outside their file's month keep their own month, with no lateness limit,
because nothing is ever finalised by a watermark. The manifest and the partial
counts grow with the number of files and months, not with the number of rows.
Windowed counts follow the latest stop that is still held: months that leave the
window drop out, and come back if a newer edition takes that stop away.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sightline.functions.dates import month_start
from sightline.functions.projection import with_grid
from sightline.operators.hexgrid import assign_cells
from sightline.plans.hotspots import CITY_SIZE, city_cells
from sightline.plans.prepare import (CLEAN_SCHEMA, at_points, city_index, harmonise, location_areas, map_points, outside_city,
                                     split_quarantine, with_edition)
from sightline.plans.summary import is_hit
from sightline.plans.window import latest_month, window_from_latest
from sightline.session import SMALL_PARTS, session_with, store, write_partitioned
from sightline.sources.archive import STOP_FILES, read_stop_archive
from sightline.sources.tables import RAW_STOP_SCHEMA

FORCE_MONTH = ["force", "file_month", "edition"]
# Landed raw rows: the published columns plus the path of the file they came from.
LANDED_SCHEMA = T.StructType([T.StructField("source_file", T.StringType())] + RAW_STOP_SCHEMA.fields)
ROWS_SCHEMA = T.StructType(
    [T.StructField("edition", T.StringType()), T.StructField("file_month", T.DateType())] + CLEAN_SCHEMA.fields)
MANIFEST_SCHEMA = T.StructType([T.StructField("force", T.StringType()), T.StructField("file_month", T.DateType()),
                                T.StructField("edition", T.StringType())])
MONTHLY_SCHEMA = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("year_month", T.DateType()),
                                                        T.StructField("n", T.LongType())])
PLACES_SCHEMA = T.StructType(MANIFEST_SCHEMA.fields + [
    T.StructField("year_month", T.DateType()), T.StructField("ward_code", T.StringType()),
    T.StructField("q", T.LongType()), T.StructField("r", T.LongType()),
    T.StructField("searches", T.LongType()), T.StructField("hits", T.LongType())])


def read_stop_file_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None,
                          bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A stream of raw stop files (parquet) landing in ``landing``, with the declared raw schema.

    Every micro-batch has a cost of its own, however small it is. Files are
    therefore taken together up to ``bytes_per_trigger``, unless ``files_per_trigger`` sets their number.
    Files are dealt to tasks by the settings of the session that reads them, whenever a
    micro-batch begins. So the stream has a session of its own that keeps the parts small.
    """
    most = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", bytes_per_trigger)
    return session_with(spark, SMALL_PARTS).readStream.schema(LANDED_SCHEMA).option(*most).parquet(landing)


def read_stop_path_stream(spark: SparkSession, archive: str, files_per_trigger: int = 64) -> DataFrame:
    """A stream of the paths of published CSV files landing below ``archive``; their contents are not read."""
    return (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
            .option("recursiveFileLookup", True).option("pathGlobFilter", STOP_FILES)
            .option("maxFilesPerTrigger", files_per_trigger).load(archive).select("path"))


def _log(out: str, name: str, batch_id: int) -> str:
    return os.path.join(out, name, f"batch={batch_id}")


def process_batch(spark: SparkSession, root: str, out: str, batch: DataFrame, batch_id: int,
                  places: bool = True) -> None:
    """Clean one micro-batch of raw rows and write its logs, replacing any earlier attempt of it."""
    log = _log(out, "rows", batch_id)
    write_partitioned(with_edition(batch), log, "file_month", mode="overwrite")
    rows = spark.read.schema(ROWS_SCHEMA).parquet(log)
    monthly = rows.groupBy(*FORCE_MONTH, month_start(F.col("date")).alias("year_month")).agg(F.count("*").alias("n"))
    monthly.write.mode("overwrite").parquet(_log(out, "monthly", batch_id))
    # Every row is counted in some month, so the counts name all force-months of the batch.
    counted = spark.read.schema(MONTHLY_SCHEMA).parquet(_log(out, "monthly", batch_id))
    counted.select(*FORCE_MONTH).distinct().write.mode("overwrite").parquet(_log(out, "manifest", batch_id))
    if places:
        place_counts(spark, root, rows).write.mode("overwrite").parquet(_log(out, "places", batch_id))


def place_counts(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Searches and hits per month, ward and map cell of a batch's analysis stops, by force-month edition.

    The batch's rows go through the same validation, geofence, harmonisation and
    area lookup as the batch preparation. They are counted by map point first, so
    that only counts meet the points' areas and map cells. Stops outside the city
    have no cell.
    """
    good, _ = split_quarantine(rows)
    at = ["latitude", "longitude"]
    counts = store(harmonise(good).groupBy(*FORCE_MONTH, "year_month", *at).agg(
        F.count("*").alias("searches"), F.count_if(is_hit()).alias("hits")), "point-counts")
    points = store(location_areas(map_points(counts), city_index(spark, root)), "location-areas")
    cells = assign_cells(with_grid(points.where(F.col("borough").isNotNull()), east="x", north="y"), CITY_SIZE).select(*at, "q", "r")
    placed = at_points(counts, store(points.join(cells, at, "left"), "map-cells")).where(~outside_city())
    return placed.groupBy(*FORCE_MONTH, "year_month", "ward_code", "q", "r").agg(
        F.sum("searches").alias("searches"), F.sum("hits").alias("hits"))


def start_stop_ingest(spark: SparkSession, root: str, source: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True, places: bool = True) -> StreamingQuery:
    """Start the ingestion query over a raw file stream; progress is kept in ``checkpoint``.

    ``root`` names the folder of the reference tables (boundaries and units)
    used to place stops in wards. With ``available_now`` the query processes
    every file present and stops; otherwise it keeps running.
    """
    writer = (source.writeStream
              .foreachBatch(lambda batch, batch_id: process_batch(spark, root, out, batch, batch_id, places))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_archive_ingest(spark: SparkSession, root: str, archive: str, out: str, checkpoint: str,
                         files_per_trigger: int = 64, places: bool = True) -> StreamingQuery:
    """Ingest every published CSV file that has landed below ``archive`` since the last run, then stop.

    Each micro-batch reads its files with the archive reader, by their own headings.
    """
    def ingest(paths: DataFrame, batch_id: int) -> None:
        # At most ``files_per_trigger`` paths.
        files = [row["path"] for row in paths.collect()]
        if files:
            process_batch(spark, root, out, read_stop_archive(spark, archive, files), batch_id, places)

    return (read_stop_path_stream(spark, archive, files_per_trigger).writeStream.foreachBatch(ingest)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _newest(spark: SparkSession, out: str) -> DataFrame:
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(out, "manifest"))
    newest = manifest.groupBy("force", "file_month").agg(F.max("edition").alias("edition"))
    return newest


def current_stops(spark: SparkSession, out: str) -> DataFrame:
    """The stops table as of the latest applied files: newest edition per force-month."""
    rows = spark.read.schema(ROWS_SCHEMA).parquet(os.path.join(out, "rows"))
    cols = [f.name for f in ROWS_SCHEMA.fields]
    return rows.join(_newest(spark, out), FORCE_MONTH, "left_semi").select(*cols)


def current_monthly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Stops per force and month, counting only the newest edition of each force-month."""
    part = spark.read.schema(MONTHLY_SCHEMA).parquet(os.path.join(out, "monthly"))
    kept = part.join(_newest(spark, out), FORCE_MONTH, "left_semi")
    return kept.groupBy("force", "year_month").agg(F.sum("n").cast("long").alias("n"))


def _current_places(spark: SparkSession, out: str) -> DataFrame:
    part = spark.read.schema(PLACES_SCHEMA).parquet(os.path.join(out, "places"))
    return part.join(_newest(spark, out), FORCE_MONTH, "left_semi")


def current_ward_counts(spark: SparkSession, out: str) -> DataFrame:
    """Searches and hits per ward and month, counting only the newest edition of each force-month."""
    return _current_places(spark, out).where(F.col("ward_code").isNotNull()).groupBy("ward_code", "year_month").agg(
        F.sum("searches").cast("long").alias("searches"), F.sum("hits").cast("long").alias("hits"))


def current_hotspot_counts(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Searches per cell of the city's map grid in the twelve months that end with the latest stop held.

    Cells without searches have 0. ``root`` has the area tables.
    """
    held = _current_places(spark, out)
    latest = latest_month(held)
    cells = city_cells(spark, root, CITY_SIZE).select("cell_id", "q", "r")
    inside = held.where(window_from_latest(latest).current()) if latest else held.limit(0)
    counts = inside.groupBy("q", "r").agg(F.sum("searches").alias("searches"))
    return cells.join(counts, ["q", "r"], "left").select("cell_id", F.coalesce("searches", F.lit(0)).cast("long").alias("searches"))
