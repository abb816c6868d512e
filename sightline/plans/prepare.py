"""Preparation jobs: raw stop files to the enriched analysis table.

The chain is ingest (per edition) -> merge editions -> validate and quarantine
-> geofence transport-police rows -> harmonise categories -> assign areas. The
areas of a row depend only on its coordinates, and stops are snapped to shared
map points, so every spatial test runs once per distinct location and the
result joins back to the rows. The finished table is written once, partitioned
by month, and every analysis reads it with partition pruning.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline import config as C
from sightline.functions.dates import month_start, parse_offset_timestamp
from sightline.operators.spatial import areas_by_tile, points_in_areas, with_areas
from sightline.session import configure, materialized, source_state, store
from sightline.sources.tables import area_table, read_stop_records, read_table

CLEAN_SCHEMA = T.StructType([
    T.StructField("force", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_range", T.StringType()),
    T.StructField("self_defined_ethnicity", T.StringType()),
    T.StructField("officer_defined_ethnicity", T.StringType()),
    T.StructField("legislation", T.StringType()),
    T.StructField("object_of_search", T.StringType()),
    T.StructField("outcome", T.StringType()),
])

ANALYSIS_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields[:11]
    + [T.StructField("object", T.StringType()), T.StructField("outcome", T.StringType()),
       T.StructField("year", T.IntegerType()), T.StructField("year_month", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in
       ("borough", "borough_code", "ward_code", "neighbourhood_code", "unit")]
)
ANALYSIS_COLUMNS = [f.name for f in ANALYSIS_SCHEMA.fields]

# The most map points whose areas are sent to all tasks: some 20 MB.
BUSY_POINTS = 200_000


# ---------------------------------------------------------------- ingest


def force_from_path(source_file: Column) -> Column:
    """The force named by the raw file's name, or null for any other force."""
    name = F.element_at(F.split(source_file, "/"), -1)
    out = None
    for slug, force in C.FORCE_SLUGS.items():
        cond = F.contains(name, F.lit(slug))
        out = F.when(cond, F.lit(force)) if out is None else out.when(cond, F.lit(force))
    return out


def clean_stop_columns(raw: DataFrame) -> list[Column]:
    """The twelve cleaned columns: parsed UTC date, lower-cased gender, object and outcome."""
    cols = []
    for name in C.STOP_COLUMNS:
        if name == "force":
            cols.append(F.col("force") if "force" in raw.columns else force_from_path(F.col("source_file")).alias("force"))
        elif name == "date":
            cols.append(parse_offset_timestamp(F.col("date")).alias("date"))
        elif name in C.LOWERCASED_COLUMNS:
            cols.append(F.lower(F.col(name)).alias(name))
        elif name in ("latitude", "longitude"):
            cols.append(F.col(name).cast("double").alias(name))
        else:
            cols.append(F.col(name))
    return cols


def ingest_edition(raw: DataFrame, edition: str = "2022-03") -> DataFrame:
    """Cleaned rows of one archive edition, city forces only; identical rows stay."""
    picked = raw.where(F.startswith(F.col("source_file"), F.lit(edition + "/")))
    return picked.select(*clean_stop_columns(picked)).where(F.col("force").isNotNull())


def ingest_stop_files(spark: SparkSession, root: str, edition: str = "2022-03") -> DataFrame:
    """Read one edition of the raw stop files into the cleaned stops table, stored by month of date."""
    configure(spark)

    def build() -> DataFrame:
        return ingest_edition(read_stop_records(spark, root), edition).withColumn("month", month_start(F.col("date")))

    return materialized(spark, (*source_state(spark, root, "stop_records"), edition), "edition_stops", build,
                        partition_by=("month",)).drop("month")


def stop_files(raw: DataFrame) -> DataFrame:
    """Edition, file month and force of each raw file of the city's forces, from its path.

    The paths are stored first. Otherwise Spark joins later steps to their
    search, and sorts all rows for the greatest edition of each month.
    """
    parts = F.split(F.col("source_file"), "/")
    return store(raw.select("source_file").distinct(), "stop-files").select(
        "source_file", F.element_at(parts, 1).alias("edition"),
        F.try_to_date(F.concat(F.element_at(parts, 2), F.lit("-01")), "yyyy-MM-dd").alias("file_month"),
        force_from_path(F.col("source_file")).alias("force"),
    ).where(F.col("force").isNotNull())


def with_edition(raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Cleaned rows with their edition and file month; only those of ``files``, if given.

    A publisher adds a few files a month, so the table of files is sent to the rows.
    """
    rows = raw.join(F.broadcast(stop_files(raw) if files is None else files), "source_file")
    return rows.select("edition", "file_month", *clean_stop_columns(rows))


def newest_files(raw: DataFrame) -> DataFrame:
    """The files of the newest edition that holds each (force, file month)."""
    files = stop_files(raw)
    newest = files.groupBy("force", "file_month").agg(F.max("edition").alias("edition"))
    return files.join(newest, ["force", "file_month", "edition"], "left_semi")


def merge_editions(raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Keep, for each (force, file month), every row of the newest edition that holds it.

    The newest edition is found among the files, before any row is read whole.
    ``files`` has them, if they are known already.
    """
    kept = store(newest_files(raw), "newest-files") if files is None else files
    return with_edition(raw, kept).select("edition", "file_month", *C.STOP_COLUMNS)


def merged_rows(spark: SparkSession, root: str) -> DataFrame:
    """The merged stops straight from the raw files, for jobs that write them in another form."""
    raw = read_stop_records(spark, root)
    return merge_editions(raw, materialized(spark, source_state(spark, root, "stop_records"), "newest_files", lambda: newest_files(raw)))


def merge_archive_editions(spark: SparkSession, root: str) -> DataFrame:
    """The stops table of all archive editions, newest edition per force-month.

    It is written once, partitioned by file month, and again only when the raw
    files have changed.
    """
    configure(spark)
    return materialized(spark, source_state(spark, root, "stop_records"), "merged_stops",
                        lambda: merged_rows(spark, root), partition_by=("file_month",))


def merged_stops(spark: SparkSession, root: str) -> DataFrame:
    return merge_archive_editions(spark, root).drop("edition", "file_month")


# ---------------------------------------------------------------- validate


def _outside(col: str, allowed: list[str], null_ok: bool) -> Column:
    c = F.col(col)
    bad = ~F.coalesce(c.isin(allowed), F.lit(False))
    return (bad & c.isNotNull()) if null_ok else bad


BOUND_RULES = [
    ("latitude_min", "latitude", "<", -90.0),
    ("latitude_max", "latitude", ">", 90.0),
    ("longitude_min", "longitude", "<", -180.0),
    ("longitude_max", "longitude", ">", 180.0),
]


def _bound_violation(col: str, op: str, limit: float) -> Column:
    c = F.col(col)
    return F.coalesce(c < limit if op == "<" else c > limit, F.lit(False))


def row_violations(df: DataFrame) -> Column:
    """True when a row breaks any vocabulary or coordinate-bound rule."""
    conds = [_outside(c, allowed, null_ok) for c, allowed, null_ok in C.VOCABULARY_RULES if c in df.columns]
    conds += [_bound_violation(c, op, lim) for _, c, op, lim in BOUND_RULES if c in df.columns]
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return out


def validation_report(df: DataFrame, raise_on_violation: bool = False) -> DataFrame:
    """One row per contract rule: ``(rule, violations, example)``, all 17 rules reported.

    The data rules are evaluated in a single aggregation pass; the column and
    type rules come from the schema.
    """
    expected = set(C.STOP_COLUMNS)
    present = set(df.columns)
    missing = sorted(expected - present)
    extra = sorted(present - expected)
    col_example = (missing + extra)[0] if (missing or extra) else None
    schema = {f.name: f.dataType for f in df.schema.fields}
    rows = [F.struct(F.lit("columns").alias("rule"), F.lit(len(missing) + len(extra)).cast("long").alias("violations"),
                     F.lit(col_example).cast("string").alias("example"))]
    aggs = []
    for col, allowed, null_ok in C.VOCABULARY_RULES:
        name = f"vocab_{col}"
        if col in present:
            bad = _outside(col, allowed, null_ok)
            aggs += [F.count_if(bad).alias(name + "__n"), F.min(F.when(bad, F.col(col))).alias(name + "__e")]
        else:
            aggs += [F.lit(0).cast("long").alias(name + "__n"), F.lit(None).cast("string").alias(name + "__e")]
    for col, want in (("date", (T.TimestampType, T.TimestampNTZType)), ("latitude", (T.DoubleType,)),
                      ("longitude", (T.DoubleType,))):
        ok = col in schema and isinstance(schema[col], want)
        aggs += [F.lit(0 if ok else 1).cast("long").alias(f"type_{col}__n"),
                 F.lit(None if ok else (str(schema.get(col)) if col in schema else col)).cast("string")
                 .alias(f"type_{col}__e")]
    for rule, col, op, lim in BOUND_RULES:
        if col in present and isinstance(schema[col], T.NumericType):
            bad = _bound_violation(col, op, lim)
            aggs += [F.count_if(bad).alias(rule + "__n"),
                     F.min(F.when(bad, F.col(col))).cast("string").alias(rule + "__e")]
        else:
            aggs += [F.lit(0).cast("long").alias(rule + "__n"), F.lit(None).cast("string").alias(rule + "__e")]
    totals = df.agg(*aggs)
    names = [f"vocab_{c}" for c, _, _ in C.VOCABULARY_RULES] + ["type_date", "type_latitude", "type_longitude"] + [
        r for r, _, _, _ in BOUND_RULES]
    rows += [F.struct(F.lit(n).alias("rule"), F.col(n + "__n").cast("long").alias("violations"),
                      F.col(n + "__e").cast("string").alias("example")) for n in names]
    report = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    if raise_on_violation:
        broken = [r for r in report.collect() if r["violations"] > 0]
        if broken:
            raise ValueError("stop contract broken: " + ", ".join(f"{r['rule']}={r['violations']}" for r in broken))
    return report


def validate_stop_contract(spark: SparkSession, root: str, raise_on_violation: bool = False) -> DataFrame:
    """Check the merged stops against the input contract and report every rule."""
    return validation_report(merged_stops(spark, root), raise_on_violation)


# ---------------------------------------------------------------- geofence


def city_boroughs(areas: DataFrame) -> DataFrame:
    return areas.where((F.col("level") == "borough") & F.startswith("feature_code", F.lit(C.CITY_BOROUGH_PREFIX)))


def city_areas(areas: DataFrame) -> DataFrame:
    """Features of the city: its boroughs, and all wards and neighbourhoods."""
    is_borough = (F.col("level") == "borough") & F.startswith("feature_code", F.lit(C.CITY_BOROUGH_PREFIX))
    return areas.where(is_borough | F.col("level").isin("ward", "neighbourhood"))


def geofence(stops: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Keep transport-police rows located inside the city; keep every other row.

    Only the distinct locations of transport-police rows are tested, and the
    inside locations come back as a semi join, so each row is kept at most once
    and identical rows keep their multiplicity.
    """
    is_btp = F.coalesce(F.col("force") == C.TRANSPORT_FORCE, F.lit(False))
    btp = stops.where(is_btp)
    pts = btp.select("latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()
    inside = points_in_areas(pts, boroughs.select("feature_code", "geometry")).select(
        "latitude", "longitude").distinct()
    kept = btp.join(inside, ["latitude", "longitude"], "left_semi")
    return stops.where(~is_btp).unionByName(kept.select(*stops.columns))


def geofence_transport_rows(spark: SparkSession, root: str) -> DataFrame:
    """Merged stops with transport-police rows outside the city removed."""
    configure(spark)
    stops = merged_stops(spark, root)
    return geofence(stops, city_boroughs(area_table(spark, root)))


# ---------------------------------------------------------------- harmonise


def recode(col: Column, mapping: dict[str, str]) -> Column:
    """Map listed values; unlisted values pass through unchanged."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def harmonise(stops: DataFrame) -> DataFrame:
    """Analysis categories, filled unknowns, year and month; stops from 2018 on."""
    s60 = F.coalesce(F.col("legislation") == C.SECTION_60, F.lit(False))
    obj_raw = F.when(s60, F.lit("offensive weapons")).otherwise(F.col("object_of_search"))
    out = stops.withColumn("object_of_search", obj_raw).withColumns({
        "object": F.coalesce(recode(F.col("object_of_search"), C.OBJECT_RECODE), F.lit("unknown")),
        "outcome": F.coalesce(recode(F.col("outcome"), C.OUTCOME_RECODE), F.lit("unknown")),
        "year": F.year("date"),
        "year_month": month_start(F.col("date")),
    })
    out = out.where(F.col("year") >= C.FIRST_ANALYSIS_YEAR)
    cols = [c for c in C.STOP_COLUMNS if c != "outcome"] + ["object", "outcome", "year", "year_month"]
    rest = [c for c in out.columns if c not in cols]
    return out.select(*cols, *rest)


def harmonise_stops(spark: SparkSession, root: str) -> DataFrame:
    """Geofenced stops recoded into analysis categories."""
    return harmonise(geofence_transport_rows(spark, root))


# ---------------------------------------------------------------- areas


PLACE = ["borough", "borough_code", "ward_code", "neighbourhood_code"]


def location_areas(points: DataFrame, by_tile: DataFrame, x: str = "longitude") -> DataFrame:
    """``points`` with the lowest-coded borough, ward and neighbourhood that contain each; nulls where ``x`` is null."""
    def lowest(level: str) -> Column:
        return F.array_min(F.transform(F.filter("areas", lambda a: a["level"] == level),
                                       lambda a: F.struct(a["feature_code"].alias("code"), a["feature_name"].alias("name"))))

    found = with_areas(points, by_tile, x).withColumns({"b": lowest("borough"), "w": lowest("ward"), "n": lowest("neighbourhood")})
    places = F.col("b.name"), F.col("b.code"), F.col("w.code"), F.col("n.code")
    return found.select(*points.columns, *(c.alias(name) for c, name in zip(places, PLACE)))


def map_points(stops: DataFrame) -> DataFrame:
    """A stored table of the map points of ``stops``, with the number of stops at each."""
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return store(stops.where(known).groupBy("latitude", "longitude").agg(F.count("*").alias("n_stops")), "map-points")


def busy_points(points: DataFrame) -> tuple[DataFrame, float]:
    """The points with at least one in ``BUSY_POINTS`` of all stops, which can't be more than that many, and that number of stops."""
    least = (points.agg(F.sum("n_stops")).first()[0] or 0) / BUSY_POINTS
    return points.where(F.col("n_stops") >= least), least


def at_points(stops: DataFrame, points: DataFrame) -> DataFrame:
    """``stops`` with the columns of their map point; ``points`` has a row for each, with its ``n_stops``.

    Most stops happened at a few busy points. Those are sent to the rows, and
    only the stops elsewhere are shuffled. Count stops first where counts will
    do, because they are narrow.
    """
    at, place = ["latitude", "longitude"], [c for c in points.columns if c != "n_stops"]
    most, least = busy_points(points)
    busy = F.broadcast(most.select(*place, F.lit(True).alias("busy")))
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    near = stops.join(busy, at, "left").where(F.col("busy") | ~known).drop("busy")
    rest = stops.where(known).join(busy.select(*at), at, "left_anti")
    return near.unionByName(rest.join(points.where(F.col("n_stops") < least).select(*place), at, "left"))


def place_stops(stops: DataFrame, by_tile: DataFrame, at: DataFrame | None = None) -> DataFrame:
    """``stops`` with the areas that hold them, in one pass that shuffles no stop.

    Busy map points are looked up once each and sent to the rows. Stops at other
    points are looked up in the areas of their tile, row by row, as few share a point.
    Busy points are found in ``at``, if given: the stops before they were
    filtered, whose coordinates can be read without their other columns.
    """
    busy = store(location_areas(busy_points(map_points(stops if at is None else at))[0].drop("n_stops"), by_tile), "busy-points")
    here = busy.select("latitude", "longitude", F.struct(*PLACE).alias("busy"))
    rows = stops.join(F.broadcast(here), ["latitude", "longitude"], "left")
    rows = location_areas(rows.withColumn("x", F.when(F.col("busy").isNull(), F.col("longitude"))), by_tile, "x")
    return rows.select(*stops.columns, *(F.coalesce(F.col("busy")[c], F.col(c)).alias(c) for c in PLACE))


def city_index(spark: SparkSession, root: str) -> DataFrame:
    """The city's boroughs, wards and neighbourhoods by tile, built once."""
    areas = city_areas(area_table(spark, root)).select("feature_code", "feature_name", "level", "geometry")
    return materialized(spark, source_state(spark, root, "area_boundaries"), "city_tiles", lambda: areas_by_tile(areas))


def outside_city() -> Column:
    """Whether a placed stop of the transport police lies outside the city."""
    return F.coalesce(F.col("force") == C.TRANSPORT_FORCE, F.lit(False)) & F.col("borough_code").isNull()


def enrich(stops: DataFrame, units: DataFrame, by_tile: DataFrame, carry: tuple[str, ...] = (),
           at: DataFrame | None = None) -> DataFrame:
    """Quarantine-free rows -> geofenced, harmonised rows with areas and unit attached.

    ``by_tile`` has the city's areas (``city_index``); they serve both the
    geofence and the area columns. ``carry`` names extra columns of the stops
    that are kept in the output. ``at`` is as in ``place_stops``.
    """
    harm = harmonise(place_stops(stops, by_tile, at).where(~outside_city()))
    unit_map = units.select("borough", "unit").distinct()
    out = harm.join(F.broadcast(unit_map), "borough", "left")
    return out.select(*ANALYSIS_COLUMNS, *carry)


def distinct_points(stops: DataFrame) -> DataFrame:
    return stops.select("latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()


def split_quarantine(stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    bad = row_violations(stops)
    return stops.where(~bad), stops.where(bad)


class Preparation(NamedTuple):
    """The tables that a preparation writes."""

    stops: DataFrame
    quarantine: DataFrame
    report: DataFrame


def prepare(spark: SparkSession, root: str) -> Preparation:
    """The whole preparation job: writes the enriched stops, the quarantined rows and the validation report.

    Each table is written once to the session's shared checkpoint folder and
    read back, and written anew when an input table has changed. The enriched
    stops are partitioned by month, so that filters on ``year_month`` prune.
    Rows go from the raw files to these tables without being stored in between.
    """
    configure(spark)
    state = source_state(spark, root, "stop_records", "area_boundaries", "area_units")

    def merged() -> DataFrame:
        return merged_rows(spark, root).drop("edition", "file_month")

    def enriched() -> DataFrame:
        rows = merged()
        return enrich(split_quarantine(rows)[0], read_table(spark, root, "area_units"), city_index(spark, root), at=rows)

    stops = materialized(spark, state, "analysis_stops", enriched, partition_by=("year_month",))
    quarantine = materialized(spark, state, "quarantined_stops", lambda: split_quarantine(merged())[1])
    # Every row that breaks a rule is in quarantine, so the report needs no other row.
    return Preparation(stops, quarantine, materialized(spark, state, "validation_report", lambda: validation_report(quarantine)))


def analysis_stops(spark: SparkSession, root: str) -> DataFrame:
    """The enriched stops that every analysis reads."""
    return prepare(spark, root).stops


def prepare_analysis_stops(spark: SparkSession, root: str) -> DataFrame:
    """Merged, validated, geofenced, harmonised stops with areas and units attached."""
    return prepare(spark, root).stops
