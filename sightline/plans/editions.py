"""Lasting stops tables that take in one archive edition after another, and what editions changed.

A store is a folder with the merged stops, the analysis stops and the
quarantined stops. Every load adds its force-months to these tables under its
own name, and then writes a new version of the manifest: one row per force-month
with the load that now holds it. Readers follow the newest manifest, a single
file that appears at once, so they see either all of an edition or nothing of
it. Data of other force-months are never rewritten; replaced data stay on disk,
unread, until someone deletes their folders. One writer at a time may load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import config as C
from sightline.plans.prepare import ANALYSIS_SCHEMA, CLEAN_SCHEMA, city_index, enrich, split_quarantine, stop_files, with_edition
from sightline.session import configure, file_system, scratch_path, store, write_partitioned
from sightline.sources.tables import read_stop_records, read_table

FORCE_MONTH = ["force", "file_month"]
_LOAD = [T.StructField("load", T.StringType()), T.StructField("file_month", T.DateType())]
_COUNTS = ["rows", "stops", "quarantined"]
MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("force", T.StringType()),
    T.StructField("file_month", T.DateType()), T.StructField("edition", T.StringType()),
    T.StructField("load", T.StringType()), *(T.StructField(c, T.LongType()) for c in _COUNTS)])
_TABLES = {"merged": CLEAN_SCHEMA, "stops": ANALYSIS_SCHEMA, "quarantined": CLEAN_SCHEMA}


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of a store's manifest; empty for a new store."""
    files, path = file_system(spark, f"{folder}/manifest")
    if not files.exists(path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    versions = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def stored(spark: SparkSession, folder: str, table: str = "stops") -> DataFrame:
    """A store's current table: ``merged``, ``stops`` (for analysis) or ``quarantined``."""
    schema = T.StructType([*_LOAD, *_TABLES[table].fields])
    files, path = file_system(spark, f"{folder}/{table}")
    if not files.exists(path):
        return spark.createDataFrame([], _TABLES[table])
    rows = spark.read.schema(schema).parquet(f"{folder}/{table}")
    return rows.join(manifest(spark, folder), ["load", *FORCE_MONTH], "left_semi").select(*_TABLES[table].names)


def apply_editions(spark: SparkSession, folder: str, raw: DataFrame, root: str) -> DataFrame:
    """Take the raw rows of one or more archive editions into the store at ``folder``.

    Only force-months that the store lacks, or holds from an older edition, are
    cleaned, prepared and written; if there are none, nothing is written.
    ``root`` has the area tables. Returns one row per force-month held: edition,
    action ('added', 'replaced' or 'kept') and counts of its rows.
    """
    files, held = stop_files(raw), manifest(spark, folder)
    before = held.select(*FORCE_MONTH, F.col("edition").alias("held_edition"))
    brought = files.where(F.col("file_month").isNotNull()).groupBy(*FORCE_MONTH).agg(F.max("edition").alias("edition"))
    taken = store(brought.join(before, FORCE_MONTH, "left")
                  .where(F.col("held_edition").isNull() | (F.col("edition") > F.col("held_edition"))), "force-months")
    if not taken.isEmpty():
        version = 1 + (held.agg(F.max("version")).first()[0] or 0)
        load = f"{version:06d}-{uuid.uuid4().hex[:8]}"
        kept = store(files.join(taken, [*FORCE_MONTH, "edition"], "left_semi"), "taken-files")
        counted = _write_load(spark, folder, load, with_edition(raw, kept), root)
        new = (taken.join(counted, FORCE_MONTH, "left").select(*FORCE_MONTH, "edition", F.lit(load).alias("load"), *_COUNTS)
               .unionByName(held.join(taken, FORCE_MONTH, "left_anti").drop("version"))
               .withColumn("version", F.lit(version).cast("long")))
        new.select(*MANIFEST_SCHEMA.names).coalesce(1).write.mode("append").parquet(f"{folder}/manifest")
    now = manifest(spark, folder).join(taken.select(*FORCE_MONTH, "held_edition", F.lit(True).alias("taken")), FORCE_MONTH, "left")
    action = F.when(F.col("taken").isNull(), "kept").when(F.col("held_edition").isNull(), "added").otherwise("replaced")
    return now.select(*FORCE_MONTH, "edition", action.alias("action"), *_COUNTS,
                      (F.col("rows") - F.col("stops") - F.col("quarantined")).alias("dropped"))


def _write_load(spark: SparkSession, folder: str, load: str, rows: DataFrame, root: str) -> DataFrame:
    """Write the tables of one load and count their rows by force-month."""
    def write(df: DataFrame, table: str) -> DataFrame:
        path = f"{folder}/{table}/load={load}"
        write_partitioned(df, path, "file_month")
        return spark.read.schema(T.StructType([_LOAD[1], *_TABLES[table].fields])).parquet(path)

    merged = write(rows.select("file_month", *C.STOP_COLUMNS), "merged")
    good, bad = split_quarantine(merged)
    tables = {
        "rows": merged, "quarantined": write(bad, "quarantined"),
        "stops": write(enrich(good, read_table(spark, root, "area_units"), city_index(spark, root), carry=("file_month",), at=merged), "stops")}
    each = [t.select(*FORCE_MONTH, *(F.lit(int(c == name)).alias(c) for c in _COUNTS)) for name, t in tables.items()]
    return each[0].unionByName(each[1]).unionByName(each[2]).groupBy(*FORCE_MONTH).agg(
        *(F.sum(c).cast("long").alias(c) for c in _COUNTS))


def apply_new_edition(spark: SparkSession, root: str) -> DataFrame:
    """Start a store with all archive editions but the newest, apply the newest, and report each force-month."""
    configure(spark)
    raw = read_stop_records(spark, root)
    edition = F.substring_index("source_file", "/", 1)
    newest = raw.agg(F.max(edition)).first()[0]
    folder = scratch_path(spark, "lasting-stops")
    apply_editions(spark, folder, raw.where(edition < newest), root)
    return apply_editions(spark, folder, raw.where(edition == newest), root)


# ---------------------------------------------------------------- what an edition changed


def edition_changes(raw: DataFrame) -> DataFrame:
    """Rows that each archive edition kept, removed and added in force-months that an older one had published.

    Tables may repeat rows, so rows are counted, not matched: every distinct row
    is one count per edition, and only counts meet. Removed and added rows that
    differ in their outcome alone can be paired freely, so the largest pairing
    is the smaller of the two counts. Force-months that a single edition holds
    are left out before any row is counted.
    """
    values = [c for c in C.STOP_COLUMNS if c != "force"]
    files = stop_files(raw)
    editions = files.select(*FORCE_MONTH, "edition").distinct()
    by_age = Window.partitionBy(*FORCE_MONTH).orderBy("edition")
    pairs = (editions.withColumn("newer_edition", F.lead("edition").over(by_age)).where("newer_edition IS NOT NULL")
             .withColumnRenamed("edition", "older_edition"))
    # Each edition's part in its pairs, a few rows per force and month: stored, so that Spark can send them to the counts.
    parts = store(pairs.select("*", F.col("older_edition").alias("edition"), F.lit(1).alias("old"))
                  .unionByName(pairs.select("*", F.col("newer_edition").alias("edition"), F.lit(0).alias("old"))), "edition-pairs")
    compared = store(files.join(parts, [*FORCE_MONTH, "edition"], "left_semi"), "compared-files")
    counts = with_edition(raw, compared).groupBy(*FORCE_MONTH, "edition", *values).agg(F.count("*").alias("n"))
    pair = [*FORCE_MONTH, "older_edition", "newer_edition"]
    rows = counts.join(parts, [*FORCE_MONTH, "edition"]).groupBy(*pair, *values).agg(
        F.sum(F.col("n") * F.col("old")).alias("old_rows"), F.sum(F.col("n") * (1 - F.col("old"))).alias("new_rows"))
    rows = rows.withColumn("kept", F.least("old_rows", "new_rows"))
    sums = [F.sum(c).alias(c) for c in ("old_rows", "new_rows", "kept")]
    alike = rows.groupBy(*pair, *(c for c in values if c != "outcome")).agg(*sums)
    revised = F.least(F.col("old_rows"), F.col("new_rows")) - F.col("kept")
    return alike.withColumn("outcome_revised", revised).groupBy(*pair).agg(*sums, F.sum("outcome_revised").alias("outcome_revised")).select(
        *pair, "old_rows", "new_rows", "kept", (F.col("old_rows") - F.col("kept")).alias("removed"),
        (F.col("new_rows") - F.col("kept")).alias("added"), "outcome_revised")


def compare_archive_editions(spark: SparkSession, root: str) -> DataFrame:
    """What each archive edition changed in the months that an older one had already published."""
    configure(spark)
    return edition_changes(read_stop_records(spark, root))
