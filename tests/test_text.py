"""Figures as text, with expected values worked out by hand."""

from pyspark.sql import functions as F

from sightline.functions.text import and_list, percentage, whole_number


def test_numbers_and_shares(spark):
    rows = [(0.0, "0", "less than 0.1%"), (0.0009, "0", "less than 0.1%"), (0.005, "0", "0%"), (0.125, "0", "12%"),
            (0.5, "0", "50%"), (1.5, "2", "150%"), (1234567.0, "1,234,567", None), (None, None, None)]
    got = spark.createDataFrame(rows, "x double, n string, p string").select(
        "x", "n", "p", whole_number(F.col("x")).alias("got_n"), percentage(F.col("x")).alias("got_p")).collect()
    for row in got:
        assert row["got_n"] == row["n"]
        assert row["x"] == 1234567.0 or row["got_p"] == row["p"]
    tens = spark.range(1).select(whole_number(F.lit(1235), -1), whole_number(F.lit(1245), -1)).first()
    assert tuple(tens) == ("1,240", "1,240")


def test_lists(spark):
    rows = [([], None), (["a"], "a"), (["a", "b"], "a and b"), (["a", "b", "c"], "a, b and c"), (None, None)]
    got = spark.createDataFrame(rows, "items array<string>, text string").select("text", and_list(F.col("items")))
    assert all(row[0] == row[1] for row in got.collect())
