"""Analysis jobs against the same figures worked out in pandas from the prepared stops."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from sightline.functions.stats import student_t_quantile
from sightline.operators.models import loess_band, loess_values
from sightline.plans import areas, composition, dimensions, outcomes, prepare, rates, series, summary, units, window

SECTION_1 = "Police and Criminal Evidence Act 1984 (section 1)"
SECTION_60 = "Criminal Justice and Public Order Act 1994 (section 60)"
MAIN = ["drugs", "firearms", "stolen goods", "weapons"]
PERSONS = ["Person search", "Person and Vehicle search"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def stops(spark, folder):
    rows = prepare.analysis_stops(spark, folder).toPandas()
    rows["year_month"] = pd.to_datetime(rows["year_month"])
    return rows.assign(hit=~rows.outcome.isin(["no further action", "unknown"]))


@pytest.fixture(scope="module")
def current(stops):
    return stops[stops.year_month > stops.year_month.max() - pd.DateOffset(months=12)]


def plain(value):
    """Nulls as None and dates as text, so that values compare."""
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if value is None or value is pd.NaT or isinstance(value, (float, np.floating)) and math.isnan(value):
        return None
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10]
    return float(value) if isinstance(value, (int, float, np.number)) else value


def table(result, *keys):
    """Rows of a DataFrame by their key."""
    out = {}
    for row in result.collect():
        key = tuple(plain(row[k]) for k in keys)
        assert key not in out
        out[key if len(keys) > 1 else key[0]] = {c: plain(row[c]) for c in result.columns if c not in keys}
    return out


def agrees(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        for column, value in values.items():
            assert found[key][column] == (pytest.approx(value) if isinstance(value := plain(value), float) else value), (key, column)


def split_power(rows, geographic="weapons (based on authorisation)"):
    """Objects with weapons searches told apart by legal power; other objects are left out."""
    name = rows.object.where(rows.object != "weapons", rows.legislation.map(
        {SECTION_1: "weapons (based on reasonable suspicion)", SECTION_60: geographic}))
    return rows.assign(object=name)[~name.isin(["other", "unknown"]) & name.notna()]


def test_headline_summary(spark, folder, stops, current):
    before = stops[(stops.year_month <= stops.year_month.max() - pd.DateOffset(months=12))
                   & (stops.year_month > stops.year_month.max() - pd.DateOffset(months=24))]
    want = {}
    for name in [*sorted(set(current.object) | set(before.object)), "all"]:
        now, then = (d if name == "all" else d[d.object == name] for d in (current, before))
        want[name] = {"n_current": len(now), "n_previous": len(then), "share": len(now) / len(current), "hits": now.hit.sum(),
                      "hit_rate": now.hit.mean(), "change": (len(now) - len(then)) / len(then) if len(then) else None}
    agrees(table(summary.headline_summary(spark, folder), "object"), want)
    totals = summary.period_totals(spark, folder).first()
    bounds = window.report_window(spark, folder).first()
    assert (totals.n_current, totals.n_previous) == (len(current), len(before)) == (bounds.n_current, bounds.n_previous)


@pytest.mark.parametrize("job, column, size", [(series.monthly_series, "year_month", 1), (series.quarterly_series, "year_quarter", 3)])
def test_period_series(spark, folder, stops, job, column, size):
    start = stops.year_month.min() - pd.DateOffset(months=(stops.year_month.min().month - 1) % size)
    want, last = {}, None
    for period in pd.date_range(start, stops.year_month.max(), freq=pd.DateOffset(months=size)):
        n = stops.year_month.between(period, period + pd.DateOffset(months=size - 1)).sum()
        want[plain(period)] = {"n": n, "change": None if last is None else n - last, "change_pct": (n - last) / last if last else None}
        last = n
    agrees(table(job(spark, folder), column), want)
    found = series.largest_change_since(spark, folder, "month" if size == 1 else "quarter").first()
    changes = [abs(v["change"]) for v in want.values() if v["change"] is not None]
    assert found.is_largest == (changes[-1] > max(changes[-6:-1]))
    if found.is_largest:
        larger = [p for p, v in list(want.items())[:-1] if v["change"] is not None and abs(v["change"]) > changes[-1]]
        assert plain(found.since_period) == (larger[-1] if larger else next(iter(want)))


def test_recent_changes_and_year_on_year(spark, folder, stops):
    months = pd.date_range(stops.year_month.min(), stops.year_month.max(), freq="MS")
    n = stops.groupby("year_month").size().reindex(months, fill_value=0)
    recent = n.pct_change().replace([np.inf, -np.inf], np.nan).iloc[-24:]
    row = series.recent_change_summary(spark, folder).first()
    assert (row.months_used, row.median_change, row.mean_annual) == (
        recent.count(), pytest.approx(recent.median()), pytest.approx(12 * recent.mean()))
    city = n.rolling(12).sum()
    found = table(series.rolling_year_on_year(spark, folder), "scope", "year_month")
    for scope in ["city", *stops.unit.dropna().unique()]:
        own = stops if scope == "city" else stops[stops.unit == scope]
        annual = own.groupby("year_month").size().reindex(months, fill_value=0).rolling(12).sum()
        for month in months:
            got, year_ago = found.pop((scope, plain(month))), annual.get(month - pd.DateOffset(months=12), np.nan)
            assert got["annual"] == plain(annual[month]) and got["annual_prev"] == plain(year_ago)
            assert got["change"] == (pytest.approx((annual[month] - year_ago) / year_ago) if year_ago > 0 else None)
            assert got["share_of_city"] == (pytest.approx(annual[month] / city[month]) if city[month] > 0 else None)
    assert not found


def test_composition(spark, folder, current):
    want = {}
    for dimension in ("force", "type", "object"):
        counts = current.groupby(dimension, dropna=False).size().reset_index(name="n").sort_values(["n", dimension], ascending=[False, True])
        for rank, (value, n) in enumerate(counts.itertuples(index=False), 1):
            want[dimension, value] = {"n": n, "share": n / len(current), "rank": rank, "one_in": round(len(current) / n),
                                      "main_share": current.object.isin(MAIN).mean() if dimension == "object" else None}
    agrees(table(composition.composition_shares(spark, folder), "dimension", "value"), want)
    want = {}
    for age, n in current.age_range.value_counts(dropna=False).items():
        known = current.age_range.notna().sum()
        want["all", plain(age)] = {"n": n, "percent": n / len(current), "valid_percent": None if plain(age) is None else n / known}
    agrees(table(composition.frequency_table(spark, folder, "age_range"), "group_value", "value"), want)


def test_people_searched(spark, folder, current):
    prefix = {"Asian": "asian", "Black": "black", "Mixed": "mixed", "Other": "other", "White": "white"}
    group = current.self_defined_ethnicity.str.extract(r"^(\w+)")[0].map(prefix).fillna("missing")
    want = {}
    for name in [*current.object.unique(), "Total"]:
        own = group if name == "Total" else group[current.object == name]
        counts = {g: (own == g).sum() for g in [*prefix.values(), "missing"]}
        want[name] = counts | {"total": len(own)} | {f"pct_{g}": n / len(own) for g, n in counts.items()}
    agrees(table(composition.object_by_ethnicity_crosstab(spark, folder), "object"), want)
    people = current[current.type.isin(PERSONS)]
    found = table(composition.demographic_profile(spark, folder), "dimension", "category")
    sexes = people.gender.isin(["male", "female"]).sum()
    for value in ("male", "female"):
        assert found["gender", value]["n"] == (people.gender == value).sum()
        assert found["male_female", value]["percent"] == pytest.approx((people.gender == value).sum() / sexes)
    stated = people.self_defined_ethnicity.where(people.self_defined_ethnicity != "Other ethnic group - Not stated")
    assert found["ethnic_group", "white"]["valid_percent"] == pytest.approx(stated.dropna().str.startswith("White").mean())
    assert found["ethnic_group", None]["n"] == stated.isna().sum()


@pytest.mark.parametrize("unassigned", [True, False])
def test_rollup_of_units_and_city(spark, folder, current, unassigned):
    rows, want = current if unassigned else current[current.unit.notna()], {}
    for name, city in rows.groupby("object"):
        for scope, own in [("London", city), *city.groupby("unit")]:
            want[scope, name] = {"searches": len(own), "hits": own.hit.sum(), "hit_rate": own.hit.mean(), "unit_share": len(own) / len(city)}
    agrees(table(composition.unit_city_rollup(spark, folder, include_unassigned=unassigned), "scope", "object"), want)
    assert composition.unit_city_rollup(spark, folder, by=()).where("scope = 'London'").count() == 1


def test_outcomes(spark, folder, current):
    formal = split_power(current)
    formal = formal[~formal.outcome.isin(["no further action", "unknown", "drugs warning", "caution"])]
    formal = formal.assign(outcome=formal.outcome.replace("community/local resolution", "community resolution"))
    modal = formal.outcome.value_counts().sort_index().idxmax()
    shares = {name: (own.outcome == modal).mean() for name, own in formal.groupby("object")}
    order = sorted(shares, key=lambda name: (-shares[name], name))
    want = {(name, outcome): {"n": n, "share": n / (formal.object == name).sum(), "modal_outcome": modal, "modal_rank": order.index(name) + 1}
            for (name, outcome), n in formal.groupby(["object", "outcome"]).size().items()}
    agrees(table(outcomes.outcome_mix(spark, folder), "object", "outcome"), want)
    odd = {k: {"n": v["n"]} for k, v in want.items() if k[1] == "fixed penalty" and k[0].startswith(("firearms", "weapons"))}
    agrees(table(outcomes.implausible_outcomes(spark, folder, min_n=1), "object", "outcome"), odd)


def test_hit_rates_and_gaps_by_ethnic_group(spark, folder, current):
    known = split_power(current[current.outcome != "unknown"])
    known = known.assign(group=known.self_defined_ethnicity.str.extract(r"^(\w+)")[0], hit=known.outcome != "no further action")
    known, want = known[known.group.notna()], {}
    for scope, own in [("London", known), *known.groupby("unit")]:
        for name, some in own.groupby("object"):
            counts = some.groupby("group").hit.agg(["size", "sum", "mean"])
            if counts["size"].min() >= 10:
                want |= {(scope, name, g): {"searches": r["size"], "hits": r["sum"], "rate": r["mean"]} for g, r in counts.iterrows()}
    agrees(table(outcomes.hit_rate_by_ethnicity(spark, folder), "scope", "object", "ethnic_group"), want)
    found = table(outcomes.outcome_gap_model(spark, folder), "object", "term")
    drugs = known[known.object == "drugs"]
    groups = sorted(drugs.group.unique(), key=lambda g: g != "White")
    design = np.column_stack([np.ones(len(drugs)), *((drugs.group == g).astype(float) for g in groups[1:])])
    target = drugs.hit.to_numpy(float)
    beta = np.linalg.lstsq(design, target, rcond=None)[0]
    freedom = len(drugs) - len(groups)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * ((target - design @ beta) ** 2).sum() / freedom)
    for term in ("Asian", "Black"):
        k = groups.index(term)
        assert (found["drugs", term]["estimate"], found["drugs", term]["std_error"], found["drugs", term]["df"]) == (
            pytest.approx(beta[k]), pytest.approx(errors[k]), freedom)


def test_units_against_each_other_and_the_city(spark, folder, current):
    own = current[current.unit.notna()]
    names = sorted(own.unit.unique())
    share = {(u, o): ((own.unit == u) & (own.object == o)).sum() / (own.unit == u).sum() for u in names for o in own.object.unique()}
    want = {}
    for (unit, name), value in share.items():
        others = [share[u, name] for u in names if u != unit]
        want[unit, name] = {"share": value, "others_min": min(others), "others_max": max(others),
                            "position": "below" if value < min(others) else "above" if value > max(others) else "within"}
    agrees(table(units.unit_peer_range(spark, folder), "unit", "object"), want)
    found = table(units.unit_peer_rank(spark, folder), "unit", "metric")
    values = {"searches": own.unit.value_counts(), "s60_share": (own.legislation == SECTION_60).groupby(own.unit).mean()}
    for metric, value in values.items():
        for unit in names:
            rank = 1 + (value > value[unit]).sum()
            got = found[unit, metric]
            assert (got["value"], got["rank"]) == (pytest.approx(value[unit]), rank)
            assert (got["top"], got["bottom"]) == (rank <= 3, rank > got["n_units"] - 3)
    against = table(units.unit_vs_city(spark, folder), "unit", "metric")
    people = current[current.type.isin(PERSONS) & current.age_range.notna()]
    young = people.age_range.isin(["under 10", "10-17"])
    for unit in names:
        assert against[unit, "hit_rate"]["diff"] == pytest.approx(own.hit[own.unit == unit].mean() - current.hit.mean())
        assert against[unit, "under_18"]["unit_value"] == pytest.approx(young[people.unit == unit].mean())


def test_places(spark, folder, current):
    found = table(areas.section60_borough_pareto(spark, folder), "borough")
    s60 = current[current.legislation == SECTION_60]
    counts = s60.borough.value_counts()
    order, running = sorted(counts.index, key=lambda b: (-counts[b], b)), 0.0
    for borough in order:
        got, before = found.pop(borough), running
        running += counts[borough] / counts.sum()
        assert (got["searches"], got["in_half"], got["none"], got["total_s60"]) == (counts[borough], before < 0.5, False, len(s60))
        assert got["cum_share"] == pytest.approx(running)
    assert all(v["none"] and v["cum_share"] is None for v in found.values())
    ranks = {r.lsoa_code: r.imd_perc for r in dimensions.rank_deprivation(spark, folder).collect()}
    placed = current[current.neighbourhood_code.notna()]
    poor = placed.neighbourhood_code.map(ranks).map(lambda p: p is not None and math.ceil(100 * p) <= 50 if p == p else False)
    shares = table(areas.deprivation_share(spark, folder), "scope")
    assert (shares["all"]["stops"], shares["all"]["deprived"]) == (len(placed), poor.sum())
    assert shares["drugs"]["share"] == pytest.approx(poor[placed.object == "drugs"].mean())


def test_weapons_searches_beside_violence(spark, folder, stops):
    crime = spark.read.parquet(f"{folder}/ward_crime.parquet").toPandas()
    months = sorted(c for c in crime if c.startswith("crimes_"))[-3:]
    violence = crime[crime.minor_text == "Violence with Injury"].groupby("ward_code")[months].sum().sum(axis=1)
    weapons = stops[(stops.object == "weapons") & stops.year_month.dt.strftime("crimes_%Y%m").isin(months)].ward_code.value_counts()
    wards = sorted(r.ward_code for r in areas.ward_league(spark, folder).collect())
    weapons, violence = weapons.reindex(wards, fill_value=0), violence.reindex(wards, fill_value=0)
    ratio = (weapons / weapons.sum()) / (violence / violence.sum()).replace(0, np.nan)
    order = sorted(ratio.dropna().index, key=lambda w: (-ratio[w], w))
    agrees(table(areas.ward_weapons_searches_vs_violence(spark, folder), "ward_code"), {
        w: {"searches": weapons[w], "crimes": violence[w], "ratio": ratio[w], "rank": order.index(w) + 1 if w in order else None} for w in wards})


def test_groups_within_units(spark, folder, current):
    found = table(rates.unit_group_disparity(spark, folder), "unit", "sex", "age_range", "ethnic_group")
    city = table(rates.group_search_rates(spark, folder), "sex", "age_range", "ethnic_group")
    names = {k[0] for k in found}
    assert len(found) == 32 * len(names) and names >= set(current.unit.dropna())
    ours = current[current.type.isin(PERSONS) & (current.gender == "male") & (current.age_range == "18-24")
                   & current.self_defined_ethnicity.str.startswith("Black", na=False)]
    for unit in names:
        got = found[unit, "male", "18-24", "Black"]
        assert got["searches"] == (ours.unit == unit).sum()
        assert got["rate"] == pytest.approx(1000 * got["searches"] / got["people"])
        assert got["city_rate"] == pytest.approx(1000 * ours.unit.notna().sum() / city["male", "18-24", "Black"]["people"])
        every = [v for k, v in found.items() if k[0] == unit]
        assert got["unit_rate"] == pytest.approx(1000 * sum(v["searches"] for v in every) / sum(v["people"] for v in every))
        assert got["above"] == (got["rate"] > got["unit_rate"]) and got["vs_city"] == pytest.approx(got["rate"] / got["city_rate"])


def test_confidence_band_equals_matrix_calculation(spark, folder):
    rng = np.random.default_rng(4)
    x = np.sort(rng.integers(0, 40, 30)).astype(float)
    y = np.sin(x / 9) + rng.normal(0, 0.1, 30)
    fitted, error, lower, upper = loess_band(x, y, 2.0)
    smoother = np.stack([loess_values(x, unit, x, 2.0) for unit in np.eye(30)], axis=1)
    rest = (np.eye(30) - smoother) @ (np.eye(30) - smoother).T
    scale = ((y - smoother @ y) ** 2).sum() / np.trace(rest)
    assert np.allclose(fitted, loess_values(x, y, x, 2.0)) and np.allclose(error, np.sqrt((smoother ** 2).sum(axis=1) * scale))
    reach = student_t_quantile(0.975, np.trace(rest) ** 2 / np.trace(rest @ rest))
    assert np.allclose(upper - fitted, reach * error) and np.allclose(fitted - lower, reach * error)
    # Published quantiles.
    assert [round(student_t_quantile(0.975, n), 3) for n in (1, 2, 10, 30, 1000)] == [12.706, 4.303, 2.228, 2.042, 1.962]
    weekly = outcomes.weekly_volume_vs_hit_rate(spark, folder).toPandas()
    curve = table(outcomes.volume_hit_rate_curve(spark, folder), "object", "searches")
    assert sum(v["weeks"] for v in curve.values()) == len(weekly)
    for row in weekly.itertuples():
        assert curve[row.object, row.searches]["fitted"] == pytest.approx(row.fitted, abs=1e-9)
