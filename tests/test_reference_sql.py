"""Jobs that have a plain SQL statement compared with DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from sightline.plans import dimensions as D


def duck(root, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def plain(v):
    """NaN as None and date-times as dates, so both engines' values compare alike."""
    if v is None or v != v:
        return None
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def rows(df):
    return sorted((tuple(plain(v) for v in r) for r in df.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("job, sql, tables", [
    (D.rank_deprivation, D.DEPRIVATION_RANKS_SQL, ["deprivation_scores"]),
    (D.load_historical_totals, D.HISTORICAL_TOTALS_SQL, ["historical_returns"]),
    (D.recent_ward_violence, D.RECENT_WARD_VIOLENCE_SQL, ["ward_crime"]),
])
def test_job_matches_sql(spark, data_dir, job, sql, tables):
    root = os.path.join(data_dir, "sf0.01")
    want = duck(root, tables).execute(sql).df()
    got = job(spark, root).toPandas()[list(want.columns)]
    a, b = rows(got), rows(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and v is not None:
                assert u == pytest.approx(v, abs=1e-9)
            else:
                assert str(u) == str(v)
