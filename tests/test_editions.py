"""Edition merge and streaming ingestion on small built raw files."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from sightline.plans.prepare import ingest_edition, merge_editions
from sightline.sources.tables import RAW_STOP_SCHEMA
from sightline.streaming import stops as S

COLUMNS = ["source_file"] + [f.name for f in RAW_STOP_SCHEMA.fields]


def raw_row(path, date, outcome="A no further action disposal", lat=51.5, lon=-0.1):
    # Made-up search records for the tests.
    values = {"source_file": path, "type": "Person search", "date": date, "latitude": lat, "longitude": lon,
              "gender": "Male", "age_range": "18-24", "object_of_search": "Controlled drugs",
              "outcome": outcome, "legislation": "Misuse of Drugs Act 1971 (section 23)"}
    return tuple(values.get(c) for c in COLUMNS)


def raw_frame(spark, rows):
    schema = "source_file string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_STOP_SCHEMA.fields)
    return spark.createDataFrame(rows, schema)


OLD_MET = "2019-06/2019-01/2019-01-metropolitan-stop-and-search.csv"
NEW_MET = "2022-03/2019-01/2019-01-metropolitan-stop-and-search.csv"
OLD_BTP = "2019-06/2019-02/2019-02-btp-stop-and-search.csv"
OTHER = "2022-03/2019-01/2019-01-kent-stop-and-search.csv"

ROWS = [
    raw_row(OLD_MET, "2019-01-03T10:00:00+00:00"),
    raw_row(NEW_MET, "2019-01-03T10:00:00+00:00"),
    raw_row(NEW_MET, "2019-01-03T10:00:00+00:00"),  # identical rows both stay
    raw_row(NEW_MET, "2018-12-31T23:30:00-01:00"),  # late row, its UTC instant is in January
    raw_row(NEW_MET, ""),                            # blank date
    raw_row(OLD_BTP, "2019-02-10T00:30:00+01:00", outcome="Arrest"),
    raw_row(OTHER, "2019-01-05T10:00:00+00:00"),
]


def test_ingest_parses_offsets_and_drops_other_forces(spark):
    out = ingest_edition(raw_frame(spark, ROWS), "2022-03").collect()
    assert len(out) == 4
    assert {r.force for r in out} == {"Metropolitan Police Service"}
    dates = sorted((r.date for r in out if r.date is not None))
    assert dates[-1] == dt.datetime(2019, 1, 3, 10, 0)
    assert sum(r.date is None for r in out) == 1
    assert all(r.outcome == "a no further action disposal" for r in out)


def test_merge_takes_newest_edition_per_force_month(spark):
    out = merge_editions(raw_frame(spark, ROWS)).collect()
    met = [r for r in out if r.force == "Metropolitan Police Service"]
    btp = [r for r in out if r.force == "British Transport Police"]
    assert len(met) == 4 and {r.edition for r in met} == {"2022-03"}
    assert len(btp) == 1 and btp[0].edition == "2019-06" and btp[0].file_month == dt.date(2019, 2, 1)


def test_merging_again_or_in_another_order_changes_nothing(spark):
    once = merge_editions(raw_frame(spark, ROWS))
    newest = [r for r in ROWS if r[0] != OLD_MET]
    again = merge_editions(raw_frame(spark, newest))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    reordered = merge_editions(raw_frame(spark, list(reversed(ROWS))))
    assert once.exceptAll(reordered).count() == 0 and reordered.exceptAll(once).count() == 0


def test_stream_survives_restart_and_matches_batch_merge(spark):
    base = tempfile.mkdtemp(prefix="sightline-stream-")
    landing, out, ckpt = (os.path.join(base, n) for n in ("landing", "out", "ckpt"))
    frame = raw_frame(spark, ROWS)
    edition = F.element_at(F.split("source_file", "/"), 1)
    # Newest edition first, then the older one arrives late and must change nothing.
    for e in ("2022-03", "2019-06"):
        frame.where(edition == e).repartition("source_file").write.mode("append").parquet(landing)
        query = S.start_stop_ingest(spark, "", S.read_stop_file_stream(spark, landing, 1), out, ckpt, places=False)
        query.awaitTermination()
    got = S.current_stops(spark, out)
    want = merge_editions(frame)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    counts = {(r.force, r.year_month): r.n for r in S.current_monthly_counts(spark, out).collect()}
    assert counts[("Metropolitan Police Service", dt.date(2019, 1, 1))] == 3
    assert counts[("Metropolitan Police Service", None)] == 1
    assert counts[("British Transport Police", dt.date(2019, 2, 1))] == 1
