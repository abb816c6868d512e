"""Applying archive editions to lasting tables, and comparing editions, on made-up searches."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from small_city import NORTH, OUTSIDE, SCHEMA, SOUTH, STOPS, WEST, searches

from sightline.plans import editions, prepare
from sightline.session import file_system

LATER = [
    *searches(4, "2022-03", NORTH, edition="2022-06"), *searches(1, "2022-04", SOUTH, edition="2022-06"),
    *searches(1, "2022-04", SOUTH, edition="2022-06", gender="Unheard of"),
    *searches(2, "2022-04", OUTSIDE, force="btp", edition="2022-06"), *searches(3, "2021-03", WEST, edition="2000-01")]


def listing(spark, folder):
    files, path = file_system(spark, folder)
    found, each = set(), files.listFiles(path, True)
    while each.hasNext():
        file = each.next()
        if "_SUCCESS" not in file.getPath().getName():
            found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return found


def test_an_edition_rewrites_its_own_force_months_only(spark, city, tmp_path):
    store, (first, later) = str(tmp_path), (spark.createDataFrame(r, SCHEMA) for r in (STOPS, LATER))
    assert {r.action for r in editions.apply_editions(spark, store, first, city).collect()} == {"added"}
    before, files = editions.stored(spark, store).collect(), listing(spark, store)
    report = {(r.force[:3], r.file_month.month, r.file_month.year): r[2:]
              for r in editions.apply_editions(spark, store, later, city).collect()}
    assert report == {
        ("Met", 3, 2022): ("2022-06", "replaced", 4, 4, 0, 0), ("Met", 4, 2022): ("2022-06", "added", 2, 1, 1, 0),
        ("Bri", 4, 2022): ("2022-06", "added", 2, 0, 0, 2), ("Bri", 3, 2022): ("2022-03", "kept", 3, 1, 0, 2),
        ("Met", 1, 2022): ("2022-03", "kept", 6, 6, 0, 0), ("Met", 3, 2021): ("2022-03", "kept", 4, 4, 0, 0)}
    assert files < listing(spark, store)
    new = [path for path, *_ in listing(spark, store) - files if "file_month=" in path]
    assert new and all("file_month=2022-03" in path or "file_month=2022-04" in path for path in new)
    # The same tables as preparing all editions at once.
    whole = tmp_path / "all"
    first.unionByName(later).write.parquet(os.path.join(whole, "stop_records.parquet"))
    for table in ("area_boundaries", "area_units"):
        spark.read.parquet(f"{city}/{table}.parquet").write.parquet(os.path.join(whole, f"{table}.parquet"))
    every = prepare.prepare(spark, str(whole))
    for got, want in ((editions.stored(spark, store), every.stops), (editions.stored(spark, store, "quarantined"), every.quarantine),
                      (editions.stored(spark, store, "merged"), prepare.merged_stops(spark, str(whole)))):
        assert Counter(got.collect()) == Counter(want.collect())
    # Once more changes nothing, and an interrupted load is not seen.
    files = listing(spark, store)
    assert {r.action for r in editions.apply_editions(spark, store, later, city).collect()} == {"kept"}
    assert listing(spark, store) == files and len(before) != editions.stored(spark, store).count()
    every.stops.limit(1).withColumn("file_month", every.stops.year_month).write.partitionBy("file_month").parquet(
        f"{store}/stops/load=interrupted")
    assert editions.stored(spark, store).count() == every.stops.count()


def test_a_store_without_rows(spark, city, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert editions.apply_editions(spark, str(tmp_path), none, city).count() == 0
    assert editions.stored(spark, str(tmp_path)).count() == 0


def largest_pairing(removed, added):
    """The most pairs that differ in outcome alone, by augmenting paths."""
    partner = {}

    def place(i, seen):
        for j, row in enumerate(added):
            if row[:-1] == removed[i][:-1] and j not in seen:
                seen.add(j)
                if j not in partner or place(partner[j], seen):
                    partner[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(removed)))


@pytest.mark.parametrize("seed", [1, 2])
def test_changes_equal_a_direct_pairing(spark, seed):
    rng, raw, held = random.Random(seed), [], {}
    for edition in ("2020-01", "2021-01", "2022-01"):
        for month in ("2019-01", "2019-02"):
            if edition == "2021-01" and month == "2019-02":
                continue
            rows = [(rng.choice(["Male", "MALE", None]), rng.choice(["10-17", "18-24"]), rng.choice(["Arrest", "arrest", "Caution", None]))
                    for _ in range(rng.randint(5, 25))]
            for gender, age, outcome in rows:
                raw += searches(1, month, NORTH, edition=edition, gender=gender, age_range=age, outcome=outcome)
            held.setdefault(month, []).append((edition, Counter((g and g.lower(), a, o and o.lower()) for g, a, o in rows)))
    want = {}
    for month, copies in held.items():
        for (older, old), (newer, new) in zip(copies, copies[1:]):
            gone, come = list((old - new).elements()), list((new - old).elements())
            want[month, older, newer] = (old.total(), new.total(), (old & new).total(), len(gone), len(come), largest_pairing(gone, come))
    got = editions.edition_changes(spark.createDataFrame(raw, SCHEMA)).collect()
    assert {(r.file_month.isoformat()[:7], r.older_edition, r.newer_edition): tuple(r)[4:] for r in got} == want
    assert {r.file_month for r in got} == {dt.date(2019, 1, 1), dt.date(2019, 2, 1)}
