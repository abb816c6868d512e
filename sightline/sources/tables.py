"""Readers for the raw input tables, with declared schemas for the stop records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.functions import geometry as G
from sightline.session import materialized, source_state

RAW_STOP_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("part_of_a_policing_operation", T.StringType()),
    T.StructField("policing_operation", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age_range", T.StringType()),
    T.StructField("self_defined_ethnicity", T.StringType()),
    T.StructField("officer_defined_ethnicity", T.StringType()),
    T.StructField("legislation", T.StringType()),
    T.StructField("object_of_search", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("outcome_linked_to_object_of_search", T.StringType()),
    T.StructField("removal_of_more_than_just_outer_clothing", T.StringType()),
])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_stop_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw stop rows, one per search, with the file each came from in ``source_file``."""
    return read_table(spark, root, "stop_records")


def parse_area_table(boundaries: DataFrame) -> DataFrame:
    """Boundary features with geometry parsed to a multipolygon of coordinate structs."""
    return boundaries.select(
        "feature_code", "feature_name", "level", "parent_code", "parent_name",
        G.parse_geojson(F.col("geometry_type"), F.col("geometry")).alias("geometry"),
    )


def area_table(spark: SparkSession, root: str) -> DataFrame:
    """The parsed boundary table, parsed once per session and source."""
    return materialized(spark, source_state(spark, root, "area_boundaries"), "areas",
                        lambda: parse_area_table(read_table(spark, root, "area_boundaries")))
