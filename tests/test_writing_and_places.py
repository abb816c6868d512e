"""How stops are written, placed and streamed, on made-up rows."""

from collections import Counter

from pyspark.sql import functions as F
from small_city import EDGE, NORTH, SCHEMA, SOUTH, WEST, searches
from test_editions import NEW_MET, OLD_BTP, OLD_MET, raw_frame, raw_row

from sightline.operators.spatial import points_in_areas
from sightline.plans import editions, hotspots, prepare
from sightline.session import materialized, small_parts
from sightline.sources.tables import area_table
from sightline.streaming import stops as S


def test_partitioned_tables_are_written_without_moving_rows(spark):
    rows = spark.range(0, 1000, 1, 4).withColumn("month", F.col("id") % 2)
    table = materialized(spark, ("made-up",), "two-months", lambda: rows, partition_by=("month",))
    assert table.select(F.input_file_name()).distinct().count() == 4 * 2  # each task wrote its own rows
    assert Counter(table.collect()) == Counter(rows.collect())


def test_busy_and_other_points_get_their_areas(spark, monkeypatch):
    monkeypatch.setattr(prepare, "BUSY_POINTS", 3)
    at = [(1.0, 1.0)] * 6 + [(2.0, 2.0)] * 5 + [(3.0, 3.0), (4.0, 4.0), (None, None), (None, 1.0)]
    stops = spark.createDataFrame([(*p, i) for i, p in enumerate(at)], "latitude double, longitude double, stop int")
    points = spark.createDataFrame([(1.0, 1.0, 6, "North"), (2.0, 2.0, 5, None), (3.0, 3.0, 1, "South"), (4.0, 4.0, 1, None)],
                                   "latitude double, longitude double, n_stops long, borough string")
    got = {r.stop: r.borough for r in prepare.at_points(stops, points).collect()}
    assert got == {i: {1.0: "North", 3.0: "South"}.get(lat) for i, (lat, _) in enumerate(at)}
    assert prepare.at_points(stops, points).count() == len(at)


def test_only_months_of_two_editions_are_compared(spark, monkeypatch):
    read, clean = [], editions.with_edition
    monkeypatch.setattr(editions, "with_edition", lambda raw, files=None: read.append(files) or clean(raw, files))
    date = "2019-01-03T10:00:00+00:00"
    raw = raw_frame(spark, [raw_row(OLD_MET, date), raw_row(NEW_MET, date), raw_row(NEW_MET, date), raw_row(OLD_BTP, date)])
    (row,) = editions.edition_changes(raw).collect()
    assert (row.old_rows, row.new_rows, row.kept, row.removed, row.added) == (1, 2, 1, 0, 1)
    assert [{f.source_file for f in files.collect()} for files in read] == [{OLD_MET, NEW_MET}]


def test_many_small_files_are_streamed_together(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    raw = raw_frame(spark, [raw_row(NEW_MET, f"2019-01-03T10:{i:02d}:00+00:00") for i in range(60)] * 2)
    raw.repartition(80).write.parquet(landing)
    S.start_stop_ingest(spark, "", S.read_stop_file_stream(spark, landing), out, str(tmp_path / "progress"),
                        places=False).awaitTermination()
    assert len(list((tmp_path / "out" / "manifest").glob("batch=*"))) == 1
    assert [r.n for r in S.current_monthly_counts(spark, out).collect()] == [120]


def test_stops_are_placed_where_they_are(spark, city, monkeypatch):
    monkeypatch.setattr(prepare, "BUSY_POINTS", 3)
    at = [NORTH] * 6 + [SOUTH, WEST, EDGE, (10.0, 10.0), (None, None), (None, NORTH[1])]
    stops = spark.createDataFrame([(*p, i) for i, p in enumerate(at)], "latitude double, longitude double, stop int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more map points than can be sent to every task
    try:
        placed = prepare.place_stops(stops, prepare.city_index(spark, city))
        got = {r.stop: r for r in placed.collect()}
        plan = placed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning" not in plan and len(got) == placed.count() == len(at)
    found = points_in_areas(stops, prepare.city_areas(area_table(spark, city))).collect()
    for level, column in (("borough", "borough_code"), ("ward", "ward_code"), ("neighbourhood", "neighbourhood_code")):
        codes = {i: min((r.feature_code for r in found if (r.stop, r.level) == (i, level)), default=None) for i in got}
        assert {i: r[column] for i, r in got.items()} == codes and any(codes.values())


def test_streamed_stops_are_counted_before_they_are_placed(spark, city, monkeypatch):
    met, place = [], S.at_points
    monkeypatch.setattr(S, "at_points", lambda rows, points: met.append(rows.count()) or place(rows, points))
    rows = prepare.with_edition(spark.createDataFrame(searches(40, "2022-03", NORTH) + searches(2, "2022-03", SOUTH), SCHEMA))
    assert sorted(r.searches for r in S.place_counts(spark, city, rows).collect()) == [2, 40] and met == [2]


def test_stops_are_stored_once_on_their_way_to_the_analysis_table(spark, city, monkeypatch):
    written, build = [], prepare.materialized
    monkeypatch.setattr("sightline.session._MATERIALIZED", {})
    monkeypatch.setattr(prepare, "materialized", lambda spark, key, name, *rest, **more: written.append(name) or build(spark, key, name, *rest, **more))
    assert prepare.analysis_stops(spark, city).count() > 0
    assert "analysis_stops" in written and "merged_stops" not in written


def test_city_stops_are_counted_by_point_before_they_meet_the_grid(spark, city):
    points = hotspots.city_points(spark, city)
    assert sorted(r.n for r in points.collect()) == [1, 3, 4, 8]
    assert sum(r.searches for r in hotspots.hex_cell_counts(spark, city).collect()) == 16


def test_a_task_sorts_a_small_part_of_a_large_table(spark, tmp_path):
    numbers = spark.range(0, 4_000_000, 1, 1).select(F.xxhash64("id").alias("number"))  # 32 MB that do not compress
    numbers.write.option("parquet.block.size", 1 << 20).parquet(str(tmp_path / "numbers"))
    cores = spark.conf.get("spark.sql.files.minPartitionNum", None)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        with small_parts(spark):
            sizes = spark.read.parquet(str(tmp_path / "numbers")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if cores is None else spark.conf.set("spark.sql.files.minPartitionNum", cores)
    assert len(sizes) > 2 and max(r["count"] for r in sizes) < 2_000_000
