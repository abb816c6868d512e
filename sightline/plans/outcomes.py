"""Outcomes of searches: hit rates over time, outcome mix and gaps between groups."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from sightline import config as C
from sightline.functions.dates import week_start
from sightline.functions.stats import student_t_two_sided_p
from sightline.operators.models import loess_band, loess_values
from sightline.operators.timeseries import dense_periods
from sightline.plans.prepare import analysis_stops
from sightline.plans.summary import is_hit
from sightline.plans.window import latest_month, report_window_of, window_for


def split_weapons(object_col: Column | str = "object", legislation: Column | str = "legislation",
                  s60_label: str = C.WEAPONS_S60_LABEL) -> Column:
    """Weapons split by power: reasonable suspicion (s.1), authorisation (s.60), else unknown."""
    object_col, legislation = F.col(object_col) if isinstance(object_col, str) else object_col, (
        F.col(legislation) if isinstance(legislation, str) else legislation)
    is_w = object_col == "weapons"
    return (F.when(is_w & (legislation == C.SECTION_1), F.lit(C.WEAPONS_S1_LABEL))
            .when(is_w & (legislation == C.SECTION_60), F.lit(s60_label))
            .when(is_w, F.lit("unknown")).otherwise(object_col))


def outcome_objects(stops: DataFrame) -> DataFrame:
    """Stops with the object split by power, objects 'other' and 'unknown' removed."""
    return stops.withColumn("object", split_weapons()).where(~F.col("object").isin("other", "unknown"))


def monthly_hit_rates(stops: DataFrame, by: str = "none", unknown_policy: str | None = None) -> DataFrame:
    policy = unknown_policy or ("miss" if by == "none" else "exclude")
    rows = stops
    if by == "object":
        rows = outcome_objects(rows)
        obj = F.col("object")
    else:
        obj = F.lit("all")
    if policy == "exclude":
        rows = rows.where(F.col("outcome") != "unknown")
    counts = rows.groupBy(obj.alias("object"), "year_month").agg(
        F.count("*").cast("long").alias("searches"), F.count_if(is_hit()).cast("long").alias("hits"))
    last = latest_month(stops)
    if last is not None:
        counts = dense_periods(counts, ["object"], "year_month", "month", last, value="searches")
        counts = counts.withColumn("hits", F.coalesce("hits", F.lit(0)).cast("long"))
    return counts.select("object", "year_month", "searches", "hits",
                         F.try_divide(F.col("hits").cast("double"), F.col("searches")).alias("hit_rate"))


def monthly_hit_rate(spark: SparkSession, root: str, by: str = "none", unknown_policy: str | None = None
                     ) -> DataFrame:
    """Share of stops per month with a formal outcome, overall or per search object."""
    return monthly_hit_rates(analysis_stops(spark, root), by, unknown_policy)


def hit_rate_summary(spark: SparkSession, root: str, base_year: int = 2018) -> DataFrame:
    """Objects ranked by median monthly hit rate, with the last six months against the base year."""
    stops, w = window_for(spark, root)
    rates = monthly_hit_rates(stops, "object").unionByName(monthly_hit_rates(stops, "none"))
    last = latest_month(stops)
    six = [dt.date(y, m, 1) for y, m in
           ((((last.year * 12 + last.month - 1) - k) // 12, ((last.year * 12 + last.month - 1) - k) % 12 + 1)
            for k in range(6))]
    in_w = w.current()
    in_six = F.col("year_month").isin(six)
    summary = rates.groupBy("object").agg(
        F.coalesce(F.sum(F.when(in_w, F.col("searches"))), F.lit(0)).cast("long").alias("window_searches"),
        F.coalesce(F.sum(F.when(in_w, F.col("hits"))), F.lit(0)).cast("long").alias("window_hits"),
        F.percentile(F.when(in_w, F.col("hit_rate")), 0.5).alias("median_rate"),
        F.when(F.count(F.when(in_six, F.col("hit_rate"))) == 6, F.avg(F.when(in_six, F.col("hit_rate"))))
        .alias("ma6_latest"),
        F.avg(F.when(F.year("year_month") == base_year, F.col("hit_rate"))).alias("base_mean"),
    )
    is_obj = F.col("object") != "all"
    rank = F.when(is_obj, F.row_number().over(
        W.partitionBy(is_obj).orderBy(F.desc_nulls_last("median_rate"), "object")))
    return summary.select(
        "object", "window_searches", "window_hits",
        F.try_divide(F.col("window_hits").cast("double"), F.col("window_searches")).alias("window_rate"),
        "median_rate", rank.alias("rank"), "ma6_latest", "base_mean", F.col("ma6_latest").alias("last6_mean"))


def outcome_mix_rows(cur: DataFrame) -> DataFrame:
    rows = outcome_objects(cur).where(~F.col("outcome").isin("no further action", "unknown", "drugs warning",
                                                              "caution"))
    rows = rows.withColumn("outcome", F.when(F.col("outcome") == "community/local resolution",
                                             F.lit("community resolution")).otherwise(F.col("outcome")))
    counts = rows.groupBy("object", "outcome").agg(F.count("*").cast("long").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(W.partitionBy("object")))


def outcome_mix(spark: SparkSession, root: str) -> DataFrame:
    """Shares of each formal outcome per object, and objects ranked by the modal outcome's share."""
    stops, w = window_for(spark, root)
    mix = outcome_mix_rows(stops.where(w.current()))
    whole = W.orderBy(F.desc("outcome_total"), "outcome").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    mix = mix.withColumn("outcome_total", F.sum("n").over(W.partitionBy("outcome")))
    mix = mix.withColumn("modal_outcome", F.first("outcome").over(whole))
    modal_share = F.max(F.when(F.col("outcome") == F.col("modal_outcome"), F.col("share"))).over(
        W.partitionBy("object"))
    mix = mix.withColumn("__ms", F.coalesce(modal_share, F.lit(0.0)))
    rank = F.dense_rank().over(W.orderBy(F.desc("__ms"), "object"))
    return mix.select("object", "outcome", "n", "share", "modal_outcome", rank.alias("modal_rank"))


DEFAULT_IMPLAUSIBLE = [
    ("firearms", "fixed penalty"),
    (C.WEAPONS_S60_LABEL, "fixed penalty"),
    (C.WEAPONS_S1_LABEL, "fixed penalty"),
]


def implausible_outcomes(spark: SparkSession, root: str, rules: list[tuple[str, str]] | None = None,
                         min_n: int = 10) -> DataFrame:
    """Object and outcome pairs that should not occur, seen at least ``min_n`` times."""
    stops, w = window_for(spark, root)
    mix = outcome_mix_rows(stops.where(w.current()))
    rule_df = spark.createDataFrame(rules or DEFAULT_IMPLAUSIBLE, "object string, outcome string")
    hits = mix.join(F.broadcast(rule_df), ["object", "outcome"], "left_semi").where(F.col("n") >= min_n)
    return hits.select("object", "outcome", "n", "share",
                       F.row_number().over(W.orderBy(F.desc("share"), "object")).alias("rank"))


def first_word(col: Column) -> Column:
    return F.regexp_extract(col, r"^([A-Za-z]+)", 1)


def ethnicity_rates(cur: DataFrame, units: bool = True) -> DataFrame:
    rows = outcome_objects(cur).where((F.col("outcome") != "unknown") & F.col("self_defined_ethnicity").isNotNull())
    rows = rows.withColumns({"ethnic_group": first_word(F.col("self_defined_ethnicity")),
                             "positive": F.col("outcome") != "no further action"})

    def agg(df: DataFrame, scope: Column) -> DataFrame:
        return df.groupBy(scope.alias("scope"), "object", "ethnic_group").agg(
            F.count("*").cast("long").alias("searches"), F.count_if("positive").cast("long").alias("hits"))

    out = agg(rows, F.lit(C.CITY_LABEL))
    if units:
        out = agg(rows.where(F.col("unit").isNotNull()), F.col("unit")).unionByName(out)
    return out.withColumn("rate", F.col("hits") / F.col("searches"))


def hit_rate_by_ethnicity(spark: SparkSession, root: str, min_n: int = 10) -> DataFrame:
    """Formal-outcome rates by object and broad ethnic group, per unit and for the city."""
    stops, w = window_for(spark, root)
    rates = ethnicity_rates(stops.where(w.current()))
    small = F.min("searches").over(W.partitionBy("scope", "object"))
    return rates.withColumn("__min", small).where(F.col("__min") >= min_n).drop("__min").select(
        "scope", "object", "ethnic_group", "searches", "hits", "rate")


def outcome_gap_model(spark: SparkSession, root: str, groups: tuple[str, ...] = ("Asian", "Black"),
                      reference: str = "White", alpha: float = 0.05) -> DataFrame:
    """Per object, the formal-outcome gap of each group against the reference group.

    Equal to a linear fit of the 0/1 outcome on group indicators; computed in
    closed form from the grouped counts.
    """
    stops, w = window_for(spark, root)
    city = ethnicity_rates(stops.where(w.current()), units=False)
    per_obj = W.partitionBy("object")
    pooled = city.withColumns({
        "N": F.sum("searches").over(per_obj),
        "G": F.count("*").over(per_obj),
        "ss": F.sum(F.col("searches") * F.col("rate") * (1 - F.col("rate"))).over(per_obj),
        "p_ref": F.max(F.when(F.col("ethnic_group") == reference, F.col("rate"))).over(per_obj),
        "n_ref": F.max(F.when(F.col("ethnic_group") == reference, F.col("searches"))).over(per_obj),
    })
    terms = pooled.where(F.col("ethnic_group").isin(list(groups)) & F.col("n_ref").isNotNull())
    dof = (F.col("N") - F.col("G")).cast("long")
    sigma2 = F.when(dof > 0, F.col("ss") / dof)
    se = F.sqrt(sigma2 * (1.0 / F.col("searches") + 1.0 / F.col("n_ref")))
    est = F.col("rate") - F.col("p_ref")
    out = terms.select(
        "object", F.col("ethnic_group").alias("term"), est.alias("estimate"),
        F.when(se > 0, se).alias("std_error"), F.when(se > 0, dof).alias("df"))
    out = out.withColumn("statistic", F.col("estimate") / F.col("std_error"))
    out = out.withColumns({
        "estimate": F.when(F.col("std_error").isNotNull(), F.col("estimate")),
        "p_value": F.when(F.col("std_error").isNotNull(), student_t_two_sided_p(F.col("statistic"), F.col("df"))),
    })
    out = out.withColumn("exp_estimate", F.exp("estimate"))
    out = out.withColumn("sig", F.when(F.col("p_value").isNotNull(), (F.col("p_value") < alpha)
                                       & ((F.col("exp_estimate") < 0.95) | (F.col("exp_estimate") > 1.05))))
    whole = W.partitionBy()
    verdict = F.when(F.sum(F.col("sig").cast("int")).over(whole) * 2 > F.count("*").over(whole),
                     F.lit("varies")).otherwise(F.lit("similar"))
    return out.select("object", "term", "estimate", "std_error", "statistic", "df", "p_value", "exp_estimate",
                      "sig", verdict.alias("verdict"))


WEEKLY_OBJECTS = ["drugs", "firearms", "stolen goods"]


def weekly_volume_vs_hit_rate(spark: SparkSession, root: str, lo: float = 0.025, hi: float = 0.975,
                              span: float = 2.0) -> DataFrame:
    """Weekly volume against weekly hit rate per main object, trimmed and loess-smoothed."""
    stops = analysis_stops(spark, root)
    obj = F.when(F.col("object").isin(WEEKLY_OBJECTS), F.col("object")).otherwise(
        split_weapons(s60_label=C.WEAPONS_S60_WEEKLY_LABEL))
    rows = stops.where(F.col("object").isin(WEEKLY_OBJECTS + ["weapons"])).withColumn("object", obj).where(
        F.col("object") != "unknown")
    weekly = rows.groupBy("object", week_start(F.col("date"), "monday").alias("week_start")).agg(
        F.count("*").cast("long").alias("searches"), F.count_if(is_hit()).cast("long").alias("hits"))
    weekly = weekly.withColumn("hit_rate", F.col("hits") / F.col("searches"))
    bounds = weekly.groupBy("object").agg(F.percentile("searches", lo).alias("lo"),
                                          F.percentile("searches", hi).alias("hi"))
    kept = weekly.join(bounds, "object").where(F.col("searches").between(F.col("lo"), F.col("hi"))).drop("lo", "hi")
    schema = T.StructType(kept.schema.fields + [T.StructField("fitted", T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf["searches"].astype(float).to_numpy()
        pdf["fitted"] = loess_values(x, pdf["hit_rate"].astype(float).to_numpy(), x, span=span, degree=2)
        return pdf

    return kept.groupBy("object").applyInPandas(fit, schema).select(
        "object", "week_start", "searches", "hits", "hit_rate", "fitted")


def volume_hit_rate_curve(spark: SparkSession, root: str, span: float = 2.0) -> DataFrame:
    """Hit rate against weekly searches per main object, with a 95% confidence band.

    An object's weeks are fitted together; their number is that of the weeks
    in the data. Objects with fewer than three different volumes have no curve,
    and those with fewer than four weeks no band.
    """
    weekly = weekly_volume_vs_hit_rate(spark, root, span=span).select("object", "searches", "hit_rate")

    def band(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf["searches"].to_numpy(float), pdf["hit_rate"].to_numpy(float)
        columns = ["fitted", "std_error", "lower", "upper"]
        values = pd.DataFrame(np.nan, pdf.index, columns)
        if len(np.unique(x)) >= 3:
            if len(x) >= 4:
                values[columns] = np.stack(loess_band(x, y, span), axis=1)
            else:
                values["fitted"] = loess_values(x, y, x, span)
        out = pdf[["object", "searches"]].join(values).groupby(["object", "searches"], as_index=False)
        return out.first().assign(weeks=out.size()["size"])[["object", "searches", "weeks", *columns]]

    fits = weekly.groupBy("object").applyInPandas(
        band, "object string, searches long, weeks long, fitted double, std_error double, lower double, upper double")
    return fits.select("object", "searches", "weeks", *(F.nanvl(c, F.lit(None).cast("double")).alias(c)
                                                        for c in ("fitted", "std_error", "lower", "upper")))


def unit_hit_rate_moving_average(spark: SparkSession, root: str, since: dt.date = dt.date(2018, 4, 1)
                                 ) -> DataFrame:
    """Six-month moving average of each object's hit rate for every unit and the city."""
    stops = analysis_stops(spark, root)
    rows = outcome_objects(stops.where(F.col("year_month") >= F.lit(since))).where(F.col("outcome") != "unknown")
    rows = rows.withColumn("positive", F.col("outcome") != "no further action")

    def agg(df: DataFrame, scope: Column) -> DataFrame:
        return df.groupBy(scope.alias("scope"), "object", "year_month").agg(
            F.count("*").cast("long").alias("searches"), F.count_if("positive").cast("long").alias("hits"))

    counts = agg(rows.where(F.col("unit").isNotNull()), F.col("unit")).unionByName(agg(rows, F.lit(C.CITY_LABEL)))
    counts = counts.withColumn("hit_rate", F.col("hits") / F.col("searches"))
    frame = W.partitionBy("scope", "object").orderBy("year_month").rowsBetween(-5, 0)
    ma6 = F.when(F.count("*").over(frame) == 6, F.avg("hit_rate").over(frame))
    return counts.select("scope", "object", "year_month", "searches", "hit_rate", ma6.alias("ma6"))

