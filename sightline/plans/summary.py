"""Headline counts, shares and hit rates of the reporting window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline import config as C
from sightline.plans.window import window_for


def is_hit(outcome: Column | str = "outcome") -> Column:
    """A formal criminal-justice outcome: neither no further action nor unknown."""
    outcome = F.col(outcome) if isinstance(outcome, str) else outcome
    return ~F.coalesce(outcome.isin(C.NEGATIVE_OUTCOMES), F.lit(False)) & outcome.isNotNull()


def change_class(change: Column) -> Column:
    """Right-closed change classes of the headline sentence."""
    out = None
    for bound, label in C.CHANGE_CLASSES:
        out = F.when(change <= bound, F.lit(label)) if out is None else out.when(change <= bound, F.lit(label))
    return F.when(change.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(C.CHANGE_CLASS_TOP)))


def headline_summary(spark: SparkSession, root: str, months: int = 12) -> DataFrame:
    """Window stops by object with share, hit rate and change on the year before, plus 'all'."""
    stops, w = window_for(spark, root, months)
    cur, prev = w.current(), w.previous()
    scoped = stops.where(w.either())
    by_object = scoped.groupBy("object").agg(
        F.count_if(cur).alias("n_current"),
        F.count_if(prev).alias("n_previous"),
        F.count_if(cur & is_hit()).alias("hits"),
    )
    total = by_object.agg(
        F.lit("all").alias("object"), F.sum("n_current").alias("n_current"),
        F.sum("n_previous").alias("n_previous"), F.sum("hits").alias("hits"),
    )
    rows = by_object.unionByName(total).withColumns({
        "n_current": F.coalesce("n_current", F.lit(0)).cast("long"),
        "n_previous": F.coalesce("n_previous", F.lit(0)).cast("long"),
        "hits": F.coalesce("hits", F.lit(0)).cast("long"),
    })
    all_current = F.sum(F.when(F.col("object") == "all", F.col("n_current"))).over(W.partitionBy())
    return rows.select(
        "object", "n_current", "n_previous",
        F.try_divide(F.col("n_current"), all_current).alias("share"),
        "hits",
        F.try_divide(F.col("hits"), F.col("n_current")).alias("hit_rate"),
        F.try_divide(F.col("n_current") - F.col("n_previous"), F.col("n_previous")).alias("change"),
    )


def period_totals(spark: SparkSession, root: str, by: list[str] | None = None, months: int = 12) -> DataFrame:
    """Stops in the window and the year before, the change and its headline class."""
    stops, w = window_for(spark, root, months)
    by = list(by or [])
    scoped = stops.where(w.either())
    grouped = scoped.groupBy(*by) if by else scoped
    agg = grouped.agg(
        F.count_if(w.current()).cast("long").alias("n_current"),
        F.count_if(w.previous()).cast("long").alias("n_previous"),
    ).withColumns({
        "n_current": F.coalesce("n_current", F.lit(0)).cast("long"),
        "n_previous": F.coalesce("n_previous", F.lit(0)).cast("long"),
    })
    change = F.try_divide(F.col("n_current") - F.col("n_previous"), F.col("n_previous"))
    weeks = 52.0 * months / 12.0
    return agg.select(
        *by, "n_current", "n_previous", change.alias("change"), change_class(change).alias("change_class"),
        (F.col("n_current") / F.lit(weeks)).alias("per_week"),
        (F.col("n_current") / F.lit(float(w.days))).alias("per_day"),
    )
