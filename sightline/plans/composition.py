"""Composition of the window's stops: shares by force, type, object and people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.plans.prepare import analysis_stops
from sightline.plans.summary import is_hit
from sightline.plans.window import window_for


def windowed(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    stops, w = window_for(spark, root, months)
    return stops.where(w.current())


def composition_shares(spark: SparkSession, root: str, dims: tuple[str, ...] = ("force", "type", "object")
                       ) -> DataFrame:
    """Ranked shares of window stops by force, search type and object, with 'one in N'."""
    cur = windowed(spark, root)
    counts = None
    for d in dims:
        part = cur.groupBy(F.col(d).cast("string").alias("value")).agg(F.count("*").cast("long").alias("n")) \
            .withColumn("dimension", F.lit(d))
        counts = part if counts is None else counts.unionByName(part)
    by_dim = W.partitionBy("dimension")
    total = F.sum("n").over(by_dim)
    out = counts.withColumns({
        "share": F.col("n") / total,
        "rank": F.row_number().over(by_dim.orderBy(F.desc("n"), F.asc_nulls_last("value"))),
    })
    main = F.sum(F.when(F.col("value").isin(C.MAIN_OBJECTS), F.col("share"))).over(by_dim)
    return out.select(
        "dimension", "value", "n", "share", "rank",
        F.bround(1.0 / F.col("share"), 0).cast("long").alias("one_in"),
        F.when(F.col("dimension") == "object", F.coalesce(main, F.lit(0.0))).alias("main_share"),
    )


def frequencies(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Counts, shares and valid (non-null) shares of a column's values, optionally within groups."""
    group = F.col(by).cast("string") if by else F.lit("all")
    counts = df.groupBy(group.alias("group_value"), F.col(col).cast("string").alias("value")).agg(
        F.count("*").cast("long").alias("n"))
    g = W.partitionBy("group_value")
    valid_total = F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(g)
    return counts.select(
        "group_value", "value", "n", (F.col("n") / F.sum("n").over(g)).alias("percent"),
        F.when(F.col("value").isNotNull(), F.try_divide(F.col("n").cast("double"), valid_total)).alias("valid_percent"),
    )


def frequency_table(spark: SparkSession, root: str, col: str = "outcome", by: str | None = None) -> DataFrame:
    """Frequency table of any stop column over the window, optionally within groups."""
    return frequencies(windowed(spark, root), col, by)


def profile_group(sde: Column) -> Column:
    """Self-defined ethnicity to the profile's broad groups; 'Not stated' is unknown."""
    out = F.when(sde == C.NOT_STATED, F.lit(None).cast("string"))
    for prefix, label in C.PROFILE_GROUPS:
        out = out.when(F.startswith(sde, F.lit(prefix)), F.lit(label))
    return out


def demographic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sex, age band and broad ethnic group of the people searched in the window."""
    people = windowed(spark, root).where(F.col("type").isin(C.PERSON_TYPES)).select(
        "gender", "age_range", profile_group(F.col("self_defined_ethnicity")).alias("ethnic_group"))
    counts = people.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("category")) for d in ("gender", "age_range", "ethnic_group")
    ])).alias("d")).groupBy("d.dimension", "d.category").agg(F.count("*").cast("long").alias("n"))
    by_dim = W.partitionBy("dimension")
    total = F.sum("n").over(by_dim)
    valid = F.sum(F.when(F.col("category").isNotNull(), F.col("n"))).over(by_dim)
    main = counts.select(
        "dimension", "category", "n", (F.col("n") / total).alias("percent"),
        F.when(F.col("category").isNotNull(), F.try_divide(F.col("n").cast("double"), valid)).alias("valid_percent"))
    mf = counts.where((F.col("dimension") == "gender") & F.col("category").isin("male", "female"))
    mf_share = F.col("n") / F.sum("n").over(W.partitionBy())
    mf = mf.select(F.lit("male_female").alias("dimension"), "category", "n", mf_share.alias("percent"),
                   mf_share.alias("valid_percent"))
    return main.unionByName(mf)


def crosstab_group(sde: Column) -> Column:
    prefix = F.element_at(F.split(sde, " - "), 1)
    out = None
    for text, label in C.CROSSTAB_GROUPS:
        cond = prefix == text
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("missing"))


def object_by_ethnicity_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Window stops by object and broad ethnic group, with a total row and row percentages."""
    groups = [label for _, label in C.CROSSTAB_GROUPS] + ["missing"]
    cur = windowed(spark, root).withColumn("g", crosstab_group(F.col("self_defined_ethnicity")))
    sums = [F.count_if(F.col("g") == g).cast("long").alias(g) for g in groups]
    rows = cur.groupBy("object").agg(*sums)
    total = rows.agg(F.lit("Total").alias("object"), *[F.sum(g).cast("long").alias(g) for g in groups])
    table = rows.unionByName(total).withColumn("total", sum((F.col(g) for g in groups), F.lit(0)).cast("long"))
    return table.select("object", *groups, "total",
                        *[F.try_divide(F.col(g).cast("double"), F.col("total")).alias(f"pct_{g}") for g in groups])


def weapons_refined(object_col: Column, legislation: Column) -> tuple[Column, Column]:
    """(strict, geographic) weapons categories by legal power; other objects unchanged."""
    is_w = object_col == "weapons"
    strict = F.when(is_w & (legislation == C.SECTION_1), F.lit(C.WEAPONS_STRICT_S1)).when(
        is_w & (legislation == C.SECTION_60), F.lit(C.WEAPONS_STRICT_S60)).when(is_w, F.lit("unknown")).otherwise(
        object_col)
    geographic = F.when(is_w & F.coalesce(legislation == C.SECTION_60, F.lit(False)),
                        F.lit(C.WEAPONS_STRICT_S60)).when(is_w, F.lit(C.WEAPONS_STRICT_S1)).otherwise(object_col)
    return strict, geographic


def refine_weapons_category(spark: SparkSession, root: str) -> DataFrame:
    """Weapons searches split by power under the strict and the geographic rule."""
    stops = analysis_stops(spark, root)
    strict, geographic = weapons_refined(F.col("object"), F.col("legislation"))
    return stops.select("object", "legislation", strict.alias("strict"), geographic.alias("geographic"))


def unit_city_rollup(spark: SparkSession, root: str, by: tuple[str, ...] = ("object",),
                     include_unassigned: bool = True) -> DataFrame:
    """Stop counts and hit rates per command unit, with a whole-city 'London' row."""
    cur, keys = windowed(spark, root), list(by)
    if not include_unassigned:
        cur = cur.where(F.col("unit").isNotNull())
    # Units and city come from one pass; grouping() tells the city's total from stops without a unit.
    both = cur.groupingSets([[F.col("unit"), *map(F.col, keys)], [*map(F.col, keys)]], "unit", *keys).agg(
        F.grouping("unit").alias("is_city"), F.count("*").alias("searches"), F.count_if(is_hit()).alias("hits"))
    out = (both.where((F.col("is_city") == 1) | F.col("unit").isNotNull())
           .withColumn("scope", F.when(F.col("is_city") == 1, C.CITY_LABEL).otherwise(F.col("unit")))
           .withColumn("city_searches", F.max(F.when(F.col("is_city") == 1, F.col("searches"))).over(W.partitionBy(*keys))))
    return out.select("scope", *keys, "searches", "hits",
                      F.try_divide(F.col("hits").cast("double"), F.col("searches")).alias("hit_rate"),
                      F.try_divide(F.col("searches").cast("double"), F.col("city_searches")).alias("unit_share"))
