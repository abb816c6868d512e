"""Small reference tables: residents, historical returns, deprivation, stations,
recorded crime and the area hierarchy.

These are separate jobs over the raw sheets. Their outputs are the
denominators and labels of the stop analyses.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.functions import geometry as G
from sightline.plans.prepare import city_boroughs, recode
from sightline.session import configure, materialized, source_state
from sightline.sources.tables import area_table, read_table

# ---------------------------------------------------------------- population


def age_band(age: Column) -> Column:
    """Single year of age to the stop records' age ranges."""
    a = age.try_cast("int")
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 10, F.lit("under 10"))
        .when(a <= 17, F.lit("10-17"))
        .when(a <= 24, F.lit("18-24"))
        .when(a <= 34, F.lit("25-34"))
        .otherwise(F.lit("over 34"))
    )


def population_rows(sheets: DataFrame, keep_boroughs: str = "city") -> DataFrame:
    """Detail rows of the projection sheets in the stop records' vocabulary.

    ``keep_boroughs='city'`` keeps the whole-city rows only; ``'all'`` keeps every
    borough with the whole city renamed ``London`` and the inner and outer
    subtotal areas dropped.
    """
    rows = sheets.where(
        (F.col("age") != C.POPULATION_ALL_AGES) & ~F.col("ethnic_group").isin(C.POPULATION_SUBTOTAL_GROUPS)
    )
    if keep_boroughs == "city":
        rows = rows.where(F.col("borough") == C.POPULATION_CITY)
    else:
        rows = rows.where(~F.col("borough").isin(C.POPULATION_SUBTOTAL_AREAS)).withColumn(
            "borough", F.when(F.col("borough") == C.POPULATION_CITY, F.lit(C.POPULATION_CITY_LABEL))
            .otherwise(F.col("borough")))
    ethnicity = F.try_element_at(
        F.create_map(*[F.lit(x) for kv in C.POPULATION_ETHNICITY.items() for x in kv]), F.col("ethnic_group"))
    return rows.withColumns({
        "sex": F.lower("sex"),
        "age_range": age_band(F.col("age")),
        "self_defined_ethnicity": ethnicity,
    })


def year_column(year: int) -> str:
    return f"pop_{year}"


def population_base(sheets: DataFrame, year: int = 2022) -> DataFrame:
    rows = population_rows(sheets, "city")
    return rows.groupBy("sex", "age_range", "self_defined_ethnicity").agg(
        F.sum(year_column(year)).alias("people"))


def build_population_base(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """City residents by sex, age band and stop-record ethnicity for one projection year, as a stored table."""
    configure(spark)
    return materialized(spark, (*source_state(spark, root, "population_sheets"), year), "population_base",
                        lambda: population_base(read_table(spark, root, "population_sheets"), year))


def borough_population(sheets: DataFrame, year: int = 2022) -> DataFrame:
    rows = population_rows(sheets, "all")
    return rows.groupBy("borough", "sex", "age_range", "self_defined_ethnicity").agg(
        F.sum(year_column(year)).alias("people"))


def build_borough_population(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    """Residents by borough, sex, age band and ethnicity, with the whole city as ``London``; a stored table."""
    configure(spark)
    return materialized(spark, (*source_state(spark, root, "population_sheets"), year), "borough_population",
                        lambda: borough_population(read_table(spark, root, "population_sheets"), year))


def population_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Residents by borough, sex, age band, ethnicity and projection year (long form)."""
    configure(spark)
    sheets = read_table(spark, root, "population_sheets")
    year_cols = [c for c in sheets.columns if re.fullmatch(r"pop_\d{4}", c)]
    rows = population_rows(sheets, "all")
    keys = ["borough", "sex", "age_range", "self_defined_ethnicity"]
    long = rows.select(*keys, *year_cols).unpivot(keys, year_cols, "col", "value")
    long = long.withColumn("year", F.substring("col", 5, 4).cast("int"))
    return long.groupBy(*keys, "year").agg(
        F.sum("value").alias("people"), F.count_if(F.col("value").isNull()).cast("long").alias("n_null"))


def sheet_borough_residents(sheets: DataFrame, year: int = 2022) -> DataFrame:
    """Residents per borough of the sheets; null when any contributing value is null."""
    rows = sheets.where(
        (F.col("age") != C.POPULATION_ALL_AGES) & ~F.col("ethnic_group").isin(C.POPULATION_SUBTOTAL_GROUPS))
    col = F.col(year_column(year))
    return rows.groupBy("borough").agg(
        F.when(F.count_if(col.isNull()) == 0, F.sum(col)).alias("residents"))


# ---------------------------------------------------------------- history


def whole_number(text: Column) -> Column:
    """A plain integer, optionally with a decimal part, as its whole part; anything else null."""
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?$"),
                  F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("long"))


def historical_totals(returns: DataFrame) -> DataFrame:
    rows = returns.where(F.col("force_name").isin(C.HISTORICAL_FORCES)).select(
        F.make_date(F.substring("financial_year", 1, 4).try_cast("int"), F.lit(4), F.lit(1)).alias("financial_year"),
        "force_name", "reason_for_search_arrest",
        whole_number(F.col("searches")).alias("searches"),
    ).where(F.col("financial_year") >= F.make_date(F.lit(C.HISTORICAL_FIRST_YEAR), F.lit(4), F.lit(1)))
    return rows.groupBy("financial_year", "force_name", "reason_for_search_arrest").agg(
        F.coalesce(F.sum("searches"), F.lit(0)).cast("long").alias("n"))


# The same totals in plain SQL over the raw table, used to check the job.
HISTORICAL_TOTALS_SQL = """
SELECT make_date(CAST(substr(financial_year, 1, 4) AS INTEGER), 4, 1) AS financial_year,
       force_name, reason_for_search_arrest,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(CAST(searches AS VARCHAR), '[0-9]+(\\.[0-9]+)?')
                              THEN CAST(regexp_extract(CAST(searches AS VARCHAR), '^([0-9]+)', 1) AS BIGINT) END), 0)
            AS BIGINT) AS n
FROM historical_returns
WHERE force_name IN ('London, City of', 'Metropolitan Police', 'British Transport Police')
  AND make_date(CAST(substr(financial_year, 1, 4) AS INTEGER), 4, 1) >= DATE '2009-04-01'
GROUP BY ALL
"""


def load_historical_totals(spark: SparkSession, root: str) -> DataFrame:
    """Annual search totals by force and reason for the city's forces, dated 1 April; a stored table."""
    configure(spark)
    return materialized(spark, source_state(spark, root, "historical_returns"), "historical_totals",
                        lambda: historical_totals(read_table(spark, root, "historical_returns")))


# ---------------------------------------------------------------- deprivation


def deprivation_ranks(scores: DataFrame) -> DataFrame:
    """Descending percent rank of the deprivation score; 0 is most deprived.

    The table has one row per neighbourhood, so the ordered window runs over a
    bounded dimension table, never over event rows.
    """
    base = scores.select(
        F.col("lsoa_code_2011").alias("lsoa_code"),
        F.col("index_of_multiple_deprivation_imd_score").alias("imd_score"),
    )
    scored = base.where(F.col("imd_score").isNotNull())
    ranked = scored.withColumn("imd_perc", F.percent_rank().over(W.orderBy(F.desc("imd_score"))))
    unscored = base.where(F.col("imd_score").isNull()).withColumn("imd_perc", F.lit(None).cast("double"))
    return ranked.unionByName(unscored)


# The same ranks in plain SQL over the raw table, used to check the job.
DEPRIVATION_RANKS_SQL = """
SELECT lsoa_code_2011 AS lsoa_code,
       index_of_multiple_deprivation_imd_score AS imd_score,
       CASE WHEN index_of_multiple_deprivation_imd_score IS NOT NULL THEN
            percent_rank() OVER (PARTITION BY index_of_multiple_deprivation_imd_score IS NULL
                                 ORDER BY index_of_multiple_deprivation_imd_score DESC) END AS imd_perc
FROM deprivation_scores
"""


def rank_deprivation(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhoods ranked by deprivation score, 0 for the most deprived; a stored table."""
    configure(spark)
    return materialized(spark, source_state(spark, root, "deprivation_scores"), "deprivation_ranks",
                        lambda: deprivation_ranks(read_table(spark, root, "deprivation_scores")))


# ---------------------------------------------------------------- stations


def _remove_first(col: Column, pattern: str) -> Column:
    if pattern.startswith("^") or pattern.endswith("$"):
        return F.regexp_replace(col, pattern, "")
    return F.regexp_replace(col, "^(.*?)" + pattern, "$1")


def canonical_names(stations: DataFrame, aliases: dict[str, str] | None = None,
                    overrides: dict[str, str] | None = None) -> DataFrame:
    """Station names cleaned into place names; gates and unnamed points dropped."""
    kept = stations.where(F.col("name").isNotNull() & ~F.startswith("name", F.lit(C.STATION_GATE_PREFIX)))
    name = F.col("name")
    for pattern in C.STATION_REMOVALS:
        name = _remove_first(name, pattern)
    name = F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), r"\s+", " ")
    if aliases:
        name = recode(name, aliases)
    if overrides:
        lookup = F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv])
        name = F.coalesce(F.try_element_at(lookup, F.col("name")), name)
    return kept.select("osm_id", F.col("name").alias("original_name"), name.alias("name"), "longitude", "latitude")


def canonical_station_names(spark: SparkSession, root: str, aliases: dict[str, str] | None = None,
                            overrides: dict[str, str] | None = None) -> DataFrame:
    """Railway stations with the place names used to label hotspots, as a stored table."""
    configure(spark)
    names = tuple(sorted((aliases or {}).items())), tuple(sorted((overrides or {}).items()))
    return materialized(spark, (*source_state(spark, root, "stations"), *names), "station_names",
                        lambda: canonical_names(read_table(spark, root, "stations"), aliases, overrides))


# ---------------------------------------------------------------- recorded crime


def month_columns(df: DataFrame, prefix: str = "crimes_") -> list[tuple[str, str]]:
    """(column, yyyyMM) for every monthly count column."""
    pat = re.compile(re.escape(prefix) + r"(\d{6})")
    return [(c, m.group(1)) for c in df.columns if (m := pat.fullmatch(c))]


def latest_month_columns(crime: DataFrame, months: int = 3) -> dict[str, dt.date]:
    """The count columns of the table's latest calendar month and the ``months - 1`` before it, with their months."""
    found = {c: dt.date(int(m[:4]), int(m[4:]), 1) for c, m in month_columns(crime)}
    number = lambda day: 12 * day.year + day.month
    return {c: day for c, day in found.items() if number(day) > number(max(found.values())) - months}


def recent_area_totals(crime: DataFrame, category: str = "Violence with Injury", months: int = 3) -> DataFrame:
    """Sum one offence category by ward over the latest calendar month of the table and the ``months - 1`` before it."""
    latest = list(latest_month_columns(crime, months))
    keys = ["look_up_borough_name", "ward_name", "ward_code"]
    picked = crime.where(F.col("minor_text") == category).select(*keys, *latest)
    long = picked.unpivot(keys, latest, "col", "crimes") if latest else picked.withColumn(
        "crimes", F.lit(None).cast("long"))
    return long.groupBy(*keys).agg(F.coalesce(F.sum("crimes"), F.lit(0)).cast("long").alias("crimes"))


# The same totals in plain SQL over the raw table (default category and three months), used to check the job.
RECENT_WARD_VIOLENCE_SQL = """
WITH long AS (
  SELECT * FROM ward_crime UNPIVOT INCLUDE NULLS (crimes FOR col IN (COLUMNS('^crimes_[0-9]{6}$')))
), months AS (
  SELECT *, strptime(substr(col, 8, 6) || '01', '%Y%m%d')::DATE AS month FROM long
), latest AS (SELECT max(month) AS last FROM months)
SELECT look_up_borough_name, ward_name, ward_code, CAST(coalesce(sum(crimes), 0) AS BIGINT) AS crimes
FROM months, latest
WHERE minor_text = 'Violence with Injury' AND month > last - INTERVAL 3 MONTH
GROUP BY ALL
"""


def recent_ward_violence(spark: SparkSession, root: str, category: str = "Violence with Injury",
                         months: int = 3) -> DataFrame:
    """One offence category totalled by ward over the latest months of recorded crime."""
    configure(spark)
    return recent_area_totals(read_table(spark, root, "ward_crime"), category, months)


# ---------------------------------------------------------------- areas


def load_area_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Boundary features as multipolygons of coordinate structs, with part, ring and point counts."""
    configure(spark)
    a = area_table(spark, root)
    g = F.col("geometry")
    return a.select("feature_code", "feature_name", "level", "parent_code", "geometry",
                    G.n_parts(g).alias("n_parts"), G.n_rings(g).alias("n_rings"), G.n_points(g).alias("n_points"))


def geometry_summary(spark: SparkSession, root: str) -> DataFrame:
    """Planar area, centroid and bounding box of every boundary feature."""
    configure(spark)
    a = area_table(spark, root)
    g = F.col("geometry")
    box = G.bbox(g)
    return a.select("feature_code", G.area(g).alias("area"), G.centroid_x(g).alias("centroid_x"),
                    G.centroid_y(g).alias("centroid_y"), box["min_x"].alias("min_x"), box["min_y"].alias("min_y"),
                    box["max_x"].alias("max_x"), box["max_y"].alias("max_y"))


def borough_units(spark: SparkSession, root: str) -> DataFrame:
    """City boroughs (code and name) with their command unit, null when none."""
    boroughs = city_boroughs(area_table(spark, root)).select(
        F.col("feature_code").alias("borough_code"), F.col("feature_name").alias("borough"))
    units = read_table(spark, root, "area_units").select("borough", "unit")
    return boroughs.join(units, "borough", "left")


def area_hierarchy(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    areas = area_table(spark, root)
    wards = areas.where((F.col("level") == "ward") & F.startswith("parent_code", F.lit(C.CITY_BOROUGH_PREFIX)))
    wards = wards.select(F.col("feature_code").alias("ward_code"), F.col("feature_name").alias("ward_name"),
                         F.col("parent_code").alias("borough_code"), F.col("parent_name").alias("borough"))
    units = read_table(spark, root, "area_units").select("borough", "unit")
    residents = sheet_borough_residents(read_table(spark, root, "population_sheets"), year).select(
        "borough", F.col("residents").alias("borough_residents"))
    members = borough_units(spark, root).join(residents, "borough", "left")
    unit_res = members.where(F.col("unit").isNotNull()).groupBy("unit").agg(
        F.when(F.count_if(F.col("borough_residents").isNull()) == 0, F.sum("borough_residents"))
        .alias("unit_residents"))
    counts = wards.groupBy("borough_code").agg(F.count("*").cast("long").alias("wards_in_borough"))
    out = (wards.join(units, "borough", "left")
           .join(residents, "borough", "left")
           .join(unit_res, "unit", "left")
           .join(counts, "borough_code", "left"))
    return out.select("ward_code", "ward_name", "borough_code", "borough", "unit", "borough_residents",
                      "unit_residents", "wards_in_borough")


def build_area_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each city ward with its borough, command unit and resident totals."""
    configure(spark)
    return area_hierarchy(spark, root)


def dissolve_units(spark: SparkSession, root: str) -> DataFrame:
    """Borough polygons merged into one multi-part region per command unit and one for the city."""
    configure(spark)
    areas = area_table(spark, root)
    members = city_boroughs(areas).select(F.col("feature_name").alias("borough"), "geometry").join(
        read_table(spark, root, "area_units").select("borough", "unit"), "borough", "left")
    members = members.withColumn("area", G.area(F.col("geometry")))
    by_unit = members.where(F.col("unit").isNotNull()).groupBy("unit")
    city = members.groupBy(F.lit(C.CITY_LABEL).alias("unit"))

    def merged(grouped):
        return grouped.agg(F.count("*").cast("long").alias("n_boroughs"), F.sum("area").alias("area_sq_deg"),
                           F.flatten(F.collect_list("geometry")).alias("geometry"))

    return merged(by_unit).unionByName(merged(city))
