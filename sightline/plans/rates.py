"""Population-adjusted search rates and disparities between demographic groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.operators.models import ols_from_moments, with_t_inference
from sightline.plans.dimensions import borough_population, borough_units, build_borough_population, population_base
from sightline.plans.outcomes import first_word
from sightline.plans.window import window_for
from sightline.sources.tables import read_table

RATE_SEXES = ["male", "female"]
RATE_AGES = [a for a in C.AGE_RANGES if a != "under 10"]
BROAD_GROUPS = ["Asian", "Black", "Mixed", "White"]


def rate_filter(sex: Column, age: Column, sde: Column) -> Column:
    """Groups that enter the rate analysis: male or female, 10 and over, stated non-'Other' ethnicity."""
    return (sex.isin(RATE_SEXES) & age.isNotNull() & (age != "under 10") & sde.isNotNull()
            & ~F.startswith(sde, F.lit("Other ethnic group")))


def person_stops(spark: SparkSession, root: str) -> DataFrame:
    stops, w = window_for(spark, root)
    cur = stops.where(w.current() & F.col("type").isin(C.PERSON_TYPES)).withColumn("sex", F.col("gender"))
    return cur.where(rate_filter(F.col("sex"), F.col("age_range"), F.col("self_defined_ethnicity")))


def city_people(spark: SparkSession, root: str) -> DataFrame:
    base = population_base(read_table(spark, root, "population_sheets"))
    return base.where(rate_filter(F.col("sex"), F.col("age_range"), F.col("self_defined_ethnicity")))


def null_if_any_null(col: str) -> Column:
    return F.when(F.count_if(F.col(col).isNull()) == 0, F.sum(col))


def group_rates(searches: DataFrame, people: DataFrame, keys: list[str], per: int = 1000) -> DataFrame:
    """Full join of detailed search counts to residents, summed to broad groups, with rates."""
    detail = ["sex", "age_range", "self_defined_ethnicity"]
    joined = searches.join(people, keys + detail, "full").withColumn(
        "searches", F.coalesce("searches", F.lit(0)).cast("long"))
    joined = joined.withColumn("ethnic_group", first_word(F.element_at(F.split("self_defined_ethnicity", " - "), 1)))
    out = joined.groupBy(*keys, "sex", "age_range", "ethnic_group").agg(
        F.sum("searches").cast("long").alias("searches"), null_if_any_null("people").alias("people"))
    return out.withColumn("rate", F.when(F.col("people") > 0, F.col("searches") / (F.col("people") / per)))


def group_search_rates(spark: SparkSession, root: str, per: int = 1000) -> DataFrame:
    """Searches per 1,000 residents by sex, age band and broad ethnic group in the window."""
    counts = person_stops(spark, root).groupBy("sex", "age_range", "self_defined_ethnicity").agg(
        F.count("*").cast("long").alias("searches"))
    out = group_rates(counts, city_people(spark, root), [], per)
    return out.select("sex", "age_range", "ethnic_group", "searches", "people", "rate")


def borough_search_rates(spark: SparkSession, root: str, per: int = 1000) -> DataFrame:
    """Window stops per 1,000 residents for every city borough and command unit."""
    stops, w = window_for(spark, root)
    cur = stops.where(w.current() & F.col("borough").isNotNull())
    members = borough_units(spark, root)
    residents = borough_population(read_table(spark, root, "population_sheets")).groupBy("borough").agg(
        F.sum("people").alias("residents"))
    b = members.join(residents, "borough", "left")
    counts = cur.groupBy("borough").agg(F.count("*").cast("long").alias("n"))
    boroughs = b.join(counts, "borough", "left").select(
        F.lit("borough").alias("level"), F.col("borough").alias("area"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "residents")
    unit_res = b.where(F.col("unit").isNotNull()).groupBy("unit").agg(null_if_any_null("residents").alias("residents"))
    unit_counts = cur.where(F.col("unit").isNotNull()).groupBy("unit").agg(F.count("*").cast("long").alias("n"))
    units = unit_res.join(unit_counts, "unit", "left").select(
        F.lit("unit").alias("level"), F.col("unit").alias("area"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), "residents")
    out = boroughs.unionByName(units)
    return out.withColumn("rate", F.when(F.col("residents") > 0, F.col("n") / (F.col("residents") / per)))


def rank_desc(value: str, ties: list[str]) -> Column:
    return F.row_number().over(W.orderBy(F.desc_nulls_last(value), *ties))


def disparity_vs_overall(spark: SparkSession, root: str) -> DataFrame:
    """Each group's rate against the pooled rate of all groups with known residents."""
    rates = group_search_rates(spark, root)
    whole = W.partitionBy()
    known = F.col("people").isNotNull()
    pooled = F.sum(F.when(known, F.col("searches"))).over(whole) / (F.sum(F.when(known, F.col("people"))).over(whole)
                                                                  / 1000)
    out = rates.withColumn("pooled_rate", pooled).withColumn("rel_rate", F.col("rate") / F.col("pooled_rate"))
    return out.select("sex", "age_range", "ethnic_group", "rate", "pooled_rate", "rel_rate",
                      (F.col("rel_rate") > 1).alias("above"),
                      rank_desc("rel_rate", ["sex", "age_range", "ethnic_group"]).alias("rank"))


def object_groups(object_col: Column | str = "object", legislation: Column | str = "legislation") -> Column:
    object_col, legislation = F.col(object_col) if isinstance(object_col, str) else object_col, (
        F.col(legislation) if isinstance(legislation, str) else legislation)
    is_w = object_col == "weapons"
    return (F.when(is_w & (legislation == C.SECTION_1), F.lit(C.WEAPONS_S1_LABEL))
            .when(is_w & (legislation == C.SECTION_60), F.lit(C.WEAPONS_S60_LABEL))
            .when(is_w, F.lit("unknown")).otherwise(object_col))


def disparity_by_object(spark: SparkSession, root: str, per: int = 1000) -> DataFrame:
    """Relative search rates per group within each object, on a zero-filled grid."""
    rows = person_stops(spark, root).withColumn("object", object_groups()).where(
        ~F.col("object").isin("other", "unknown"))
    detail = ["sex", "age_range", "self_defined_ethnicity"]
    counts = rows.groupBy("object", *detail).agg(F.count("*").cast("long").alias("searches"))
    levels = counts.agg(*[F.collect_set(c).alias(c) for c in ["object", *detail]])
    grid = levels
    for c in ["object", *detail]:
        grid = grid.withColumn(c, F.explode(c))
    grid = grid.join(counts, ["object", *detail], "left").withColumn(
        "searches", F.coalesce("searches", F.lit(0)).cast("long"))
    people = city_people(spark, root)
    full = grid.join(people, detail, "left")
    full = full.withColumn("ethnic_group", first_word(F.element_at(F.split("self_defined_ethnicity", " - "), 1)))
    out = full.groupBy("object", "sex", "age_range", "ethnic_group").agg(
        F.sum("searches").cast("long").alias("searches"), null_if_any_null("people").alias("people"))
    out = out.withColumn("rate", F.when(F.col("people") > 0, F.col("searches") / (F.col("people") / per)))
    per_obj = W.partitionBy("object")
    known = F.col("people").isNotNull()
    pooled = F.sum(F.when(known, F.col("searches"))).over(per_obj) / (
        F.sum(F.when(known, F.col("people"))).over(per_obj) / per)
    out = out.withColumn("object_pooled", pooled)
    return out.select("object", "sex", "age_range", "ethnic_group", "searches", "people", "rate", "object_pooled",
                      F.when(F.col("object_pooled") > 0, F.col("rate") / F.col("object_pooled")).alias("rel_rate"))


def disparity_vs_white(spark: SparkSession, root: str, reference: str = "White") -> DataFrame:
    """Each group's rate against the reference group of the same sex and age band."""
    rates = group_search_rates(spark, root)
    strata = W.partitionBy("sex", "age_range")
    ref = F.max(F.when(F.col("ethnic_group") == reference, F.col("rate"))).over(strata)
    out = rates.withColumn("ref_rate", ref).where(F.col("ethnic_group") != reference)
    out = out.withColumn("rel_rate", F.when(F.col("ref_rate") != 0, F.col("rate") / F.col("ref_rate")))
    return out.select("sex", "age_range", "ethnic_group", "rate", "ref_rate", "rel_rate",
                      rank_desc("rel_rate", ["sex", "age_range", "ethnic_group"]).alias("rank"))


VERDICTS = [
    ("all", ["sex", "age_range", "ethnic_group"], "all same group"),
    ("all", ["sex", "ethnic_group"], "all same sex and ethnicity"),
    ("all", ["sex", "age_range"], "all same sex and age"),
    (3, ["sex", "age_range", "ethnic_group"], "group for at least 3"),
    (3, ["sex", "ethnic_group"], "sex and ethnicity for at least 3"),
    (3, ["sex", "age_range"], "sex and age for at least 3"),
]


def top_group_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Whether one demographic group tops the relative search rate across the main objects."""
    every = disparity_by_object(spark, root)
    rel = every.where(F.col("rel_rate").isNotNull())
    tops = rel.withColumn("__r", F.row_number().over(
        W.partitionBy("object").orderBy(F.desc("rel_rate"), "sex", "age_range", "ethnic_group"))).where(
        F.col("__r") == 1)
    # An object without any rate has no top group, so it can't speak against "all".
    total = every.groupBy("object").agg(F.max(F.col("rel_rate").isNotNull()).alias("rated")).agg(
        F.count("*").cast("long").alias("total_objects"), F.count_if("rated").alias("rated_objects"))
    parts = ["sex", "age_range", "ethnic_group"]
    cands = None
    for order, (need, combo, label) in enumerate(VERDICTS):
        modal = tops.groupBy(*combo).agg(F.count("*").cast("long").alias("n_objects")).withColumn(
            "__k", F.row_number().over(W.orderBy(F.desc("n_objects"), *combo))).where(F.col("__k") == 1)
        modal = modal.select(F.lit(order).alias("order"), F.lit(label).alias("verdict"), F.lit(need).cast(
            "string").alias("need"), *[(F.col(p) if p in combo else F.lit(None).cast("string")).alias(p)
                                       for p in parts], "n_objects")
        cands = modal if cands is None else cands.unionByName(modal)
    joined = cands.withColumn("__j", F.lit(1)).join(total.withColumn("__j", F.lit(1)), "__j")
    ok = F.when(F.col("need") == "all", F.col("n_objects") == F.col("rated_objects")).otherwise(
        F.col("n_objects") >= 3)
    best = joined.where(ok).withColumn("__o", F.row_number().over(W.orderBy("order"))).where(F.col("__o") == 1)
    none_row = total.select(F.lit(99).alias("order"), F.lit("none").alias("verdict"),
                            *[F.lit(None).cast("string").alias(p) for p in parts],
                            F.lit(None).cast("long").alias("n_objects"), "total_objects")
    best = best.select("order", "verdict", *parts, "n_objects", "total_objects").unionByName(none_row)
    return best.withColumn("__o", F.row_number().over(W.orderBy("order"))).where(F.col("__o") == 1).select(
        "verdict", *parts, "n_objects", "total_objects")


MODEL_TERMS = [
    ("intercept", None, None),
    ("sex=male", "sex", "male"),
    ("age_range=10-17", "age_range", "10-17"),
    ("age_range=18-24", "age_range", "18-24"),
    ("age_range=25-34", "age_range", "25-34"),
    ("ethnic_group=Asian", "ethnic_group", "Asian"),
    ("ethnic_group=Black", "ethnic_group", "Black"),
    ("ethnic_group=Mixed", "ethnic_group", "Mixed"),
]


def log_rate_model(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of log search rate on treatment-coded sex, age band and ethnic group.

    Spark aggregates the sufficient statistics XᵀX, Xᵀy and yᵀy in one pass;
    the 8 x 8 system is solved in a pandas function over that single row.
    """
    rates = group_search_rates(spark, root)
    usable = F.col("rate").isNotNull() & (F.col("rate") > 0)
    xs = [F.lit(1.0) if col is None else (F.col(col) == level).cast("double") for _, col, level in MODEL_TERMS]
    y = F.log(F.col("rate"))
    p = len(MODEL_TERMS)
    used = rates.where(usable)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(p)]
    aggs += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(p)]
    aggs += [F.sum(y * y).alias("yy"), F.count("*").cast("long").alias("n_used")]
    moments = used.agg(*aggs)
    dropped = rates.agg(F.count_if(~F.coalesce(usable, F.lit(False))).cast("long").alias("n_dropped"))
    names = [t for t, _, _ in MODEL_TERMS]

    def solve(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                n = int(row["n_used"] or 0)
                xtx = np.array([[float(row[f"xx_{i}_{j}"] or 0.0) for j in range(p)] for i in range(p)])
                xty = np.array([float(row[f"xy_{i}"] or 0.0) for i in range(p)])
                est, se, dof = ols_from_moments(xtx, xty, float(row["yy"] or 0.0), n)
                yield pd.DataFrame({"term": names, "estimate": est, "std_error": se,
                                    "df": [dof] * p, "n_used": [n] * p})

    fit = moments.mapInPandas(solve, "term string, estimate double, std_error double, df long, n_used long")
    fit = with_t_inference(fit.withColumn("estimate", F.when(~F.isnan("estimate"), F.col("estimate")))
                           .withColumn("std_error", F.when(~F.isnan("std_error"), F.col("std_error"))))
    out = fit.withColumn("__j", F.lit(1)).join(dropped.withColumn("__j", F.lit(1)), "__j")
    return out.select("term", "estimate", "std_error", "statistic", "p_value", "df", "n_used", "n_dropped")


AGE_TERMS = ["age_range=10-17", "age_range=18-24", "age_range=25-34"]


def dominant_predictors(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Terms that raise search rates more than any ethnic group, with adjacent age bands merged."""
    model = log_rate_model(spark, root)
    whole = W.partitionBy()
    e = F.max(F.when(F.startswith("term", F.lit("ethnic_group=")), F.col("estimate"))).over(whole)
    kept = model.withColumn("__e", e).where(
        (F.col("term") != "intercept") & (F.col("estimate") > 0) & (F.col("p_value") < alpha)
        & (F.col("estimate") > F.coalesce(F.col("__e"), F.lit(float("-inf")))))
    has = {t: F.max((F.col("term") == t).cast("int")).over(whole) == 1 for t in AGE_TERMS}
    a1, a2, a3 = (has[t] for t in AGE_TERMS)
    term = F.col("term")
    label = (F.when(a1 & a2 & a3 & term.isin(AGE_TERMS), F.lit("age_range=under 35"))
             .when(a1 & a2 & term.isin(AGE_TERMS[:2]), F.lit("age_range=under 25"))
             .when(a2 & a3 & term.isin(AGE_TERMS[1:]), F.lit("age_range=18-34"))
             .otherwise(term))
    return kept.withColumn("predictor", label).groupBy("predictor").agg(F.min("estimate").alias("estimate"))


def unit_group_disparity(spark: SparkSession, root: str, per: int = 1000) -> DataFrame:
    """Each demographic group's search rate in every command unit, against the unit's and the city's rates.

    Every unit has a row for every group, also those without searches or residents.
    """
    members = borough_units(spark, root).where(F.col("unit").isNotNull()).select("borough", "unit").distinct()
    group = ["sex", "age_range", "ethnic_group"]
    broad = first_word(F.element_at(F.split("self_defined_ethnicity", " - "), 1)).alias("ethnic_group")
    searches = (person_stops(spark, root).where(F.col("unit").isNotNull()).select("unit", "sex", "age_range", broad)
                .groupBy("unit", *group).agg(F.count("*").alias("searches")))
    residents = borough_population(read_table(spark, root, "population_sheets")).where(
        rate_filter(F.col("sex"), F.col("age_range"), F.col("self_defined_ethnicity"))).select("borough", "sex", "age_range", broad, "people")
    local = residents.join(members, "borough").groupBy("unit", *group).agg(F.sum("people").alias("people"))
    city = residents.where(F.col("borough") == C.CITY_LABEL).groupBy(*group).agg(F.sum("people").alias("city_people"))
    grid = members.select("unit").distinct()
    for name, values in zip(group, (RATE_SEXES, RATE_AGES, BROAD_GROUPS)):
        grid = grid.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    rows = (grid.join(searches, ["unit", *group], "left").join(local, ["unit", *group], "left").join(city, group, "left")
            .fillna(0, ["searches", "people", "city_people"]))

    def rate(n: Column, people: Column) -> Column:
        return F.when(people != 0, n / (people / per))

    in_unit, in_city = W.partitionBy("unit"), W.partitionBy(*group)
    rows = rows.withColumns({
        "rate": rate(F.col("searches"), F.col("people")),
        "unit_rate": rate(F.sum("searches").over(in_unit), F.sum("people").over(in_unit)),
        "city_rate": rate(F.sum("searches").over(in_city), F.col("city_people"))})
    return rows.select("unit", *group, F.col("searches").cast("long").alias("searches"), "people", "rate", "unit_rate", "city_rate",
                       (F.col("rate") > F.col("unit_rate")).alias("above"),
                       F.when(F.col("city_rate") != 0, F.col("rate") / F.col("city_rate")).alias("vs_city"))


def place_adjusted_disparity(spark: SparkSession, root: str) -> DataFrame:
    """Each ethnic group's searches against those expected from where its residents live, and from their sex and age.

    ``expected_city`` applies the city's rates by sex and age band to the
    group's residents, ``expected_local`` those of their own borough. What is
    left of a difference in ``ratio_local`` is therefore not explained by place.
    """
    stratum = ["borough", "sex", "age_range"]
    broad = first_word(F.element_at(F.split("self_defined_ethnicity", " - "), 1)).alias("ethnic_group")
    searches = (person_stops(spark, root).where(F.col("borough").isNotNull()).groupBy(*stratum, broad)
                .agg(F.count("*").alias("searches")))
    residents = (build_borough_population(spark, root)
                 .where(rate_filter(F.col("sex"), F.col("age_range"), F.col("self_defined_ethnicity")))
                 .join(borough_units(spark, root), "borough", "left_semi")
                 .groupBy(*stratum, broad).agg(F.sum("people").alias("people")))
    rows = searches.join(residents, [*stratum, "ethnic_group"], "full").fillna(0, ["searches", "people"])
    here, city = W.partitionBy(*stratum), W.partitionBy("sex", "age_range")
    rows = rows.withColumn("__people", F.sum("people").over(here)).where(F.col("__people") > 0)
    rows = rows.withColumns({
        "__local": F.col("people") * F.sum("searches").over(here) / F.col("__people"),
        "__city": F.col("people") * F.sum("searches").over(city) / F.sum("people").over(city)})
    sums = rows.groupBy("ethnic_group").agg(
        F.sum("searches").alias("searches"), F.sum("people").alias("people"),
        F.sum("__city").alias("expected_city"), F.sum("__local").alias("expected_local"))
    groups = spark.range(1).select(F.explode(F.array(*map(F.lit, BROAD_GROUPS))).alias("ethnic_group"))
    out = groups.join(sums, "ethnic_group", "left").fillna(0)
    return out.select("*", *(F.when(F.col(f"expected_{c}") != 0, F.col("searches") / F.col(f"expected_{c}")).alias(f"ratio_{c}")
                             for c in ("city", "local")))
