"""Trends, models and series of the analysis jobs against figures worked out in pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest
from test_jobs_in_pandas import MAIN, SECTION_1, SECTION_60, agrees, current, folder, plain, split_power, stops, table  # fixtures too

from sightline.plans import areas, outcomes, rates, series, trends


def p_value(t, freedom):
    """Two-sided tail of Student's t, by summing its density."""
    x = np.linspace(0, 1, 200_001)[:-1] + 2.5e-6
    # The substitution v = x / (1 - x) brings the whole half-line to 0..1.
    v = x / (1 - x)
    weight = (1 + v * v / freedom) ** (-(freedom + 1) / 2) / (1 - x) ** 2
    return float(weight[v > abs(t)].sum() / weight.sum())


def least_squares(columns, y):
    """Estimates, standard errors and p-values of a linear model."""
    x = np.column_stack(columns)
    estimate = np.linalg.lstsq(x, y, rcond=None)[0]
    freedom = len(y) - x.shape[1]
    error = np.sqrt(((y - x @ estimate) ** 2).sum() / freedom * np.diag(np.linalg.inv(x.T @ x)))
    return estimate, error, [p_value(t, freedom) for t in estimate / error]


def line(months, values):
    """Slope and p-value over the months since the first one."""
    at = pd.DatetimeIndex(months)
    x = (at.year * 12 + at.month).to_numpy(float)
    estimate, _, p = least_squares([np.ones(len(x)), x - x.min()], np.asarray(values, float))
    return estimate[1], p[1]


def judged(found, rose, fell, flat, all_rose, all_fell, some_rose, some_fell, among=None):
    """Check each direction against its slope and p-value, and the verdict against all directions."""
    ways = []
    for key, row in found.items():
        way = flat if row["p_value"] >= 0.05 else rose if row["slope"] > 0 else fell
        assert row["direction"] == way
        ways += [way] if among is None or key in among else []
    expected = (all_rose if set(ways) == {rose} else all_fell if set(ways) == {fell} else
                "mixed" if {rose, fell} <= set(ways) else some_rose if rose in ways else some_fell if fell in ways else "none")
    assert {row["verdict"] for row in found.values()} == {expected}


def test_trends_of_objects(spark, folder, current):
    months = pd.date_range(current.year_month.min(), current.year_month.max(), freq="MS")
    counts = current.groupby(["year_month", "object"]).size().unstack(fill_value=0).reindex(months, fill_value=0)
    found = table(trends.linear_trends(spark, folder), "series")
    for name in MAIN:
        slope, p = line(months, counts[name])
        assert (found[name]["slope"], found[name]["n"]) == (pytest.approx(slope), 12)
        assert found[name]["p_value"] == pytest.approx(p, abs=1e-4)
    judged(table(trends.classify_trends(spark, folder), "series"), "increasing", "decreasing", "flat",
           "all increasing", "all decreasing", "some increasing", "some decreasing")

    found = table(trends.object_type_trends(spark, folder), "object")
    for name in MAIN:
        seen = counts[name][counts[name] > 0]
        slope, p = line(seen.index, seen / seen.iloc[0])
        assert (found[name]["slope"], found[name]["months"]) == (pytest.approx(slope), len(seen))
        assert found[name]["p_value"] == pytest.approx(p, abs=1e-4)
    judged(found, "increased", "decreased", "no change", "all increased", "all decreased", "some increased",
           "some decreased", MAIN)
    assert [abs(r["slope"]) for r in sorted(found.values(), key=lambda r: r["rank"])] == sorted(
        (abs(r["slope"]) for r in found.values()), reverse=True)

    share = current.object.eq("weapons").groupby(current.year_month).mean()
    slope, p = line(share.index, share)
    (row,) = trends.weapons_share_trend(spark, folder).collect()
    assert (row["slope"], row["annual_change"]) == (pytest.approx(slope), pytest.approx(12 * slope))
    assert row["p_value"] == pytest.approx(p, abs=1e-4)


def test_trend_features_and_ranks_of_anomalies(spark, folder):
    parts = trends.detect_anomalies(spark, folder).toPandas().sort_values("period")
    found = table(trends.trend_features(spark, folder), "series")
    for name, part in parts.groupby("series"):
        rest = part.remainder.var()
        strength = max(0, 1 - rest / (part.trend + part.remainder).var())
        t = np.arange(len(part))
        assert found[name]["trend_strength"] == pytest.approx(strength)
        assert found[name]["linearity"] == pytest.approx(np.polyfit(t, part.trend, 1)[0] * t.std(ddof=1), abs=1e-6)
        assert found[name]["strong_trend"] == (strength > 0.5)

    odd = parts[parts.anomaly].assign(latest=lambda d: d.period == parts.period.max())
    found = table(trends.rank_anomalies(spark, folder), "series", "period")
    assert len(found) == len(odd)
    for (name, _), group in odd[odd.remainder > 0].groupby(["series", "latest"]):
        size = (group.remainder / group.value).sort_values(ascending=False)
        for rank, k in enumerate(size.index, 1):
            assert found[name, plain(group.period[k])]["rank"] == rank
    assert all(r["direction"] == ("high" if r["remainder"] > 0 else "low") for r in found.values())


def test_model_of_search_rates(spark, folder):
    groups = rates.group_search_rates(spark, folder).toPandas()
    used = groups[groups.rate > 0]
    found = table(rates.log_rate_model(spark, folder), "term")
    terms = [t for t in found if t != "intercept"]
    columns = [np.ones(len(used))] + [(used[t.split("=")[0]] == t.split("=")[1]).to_numpy(float) for t in terms]
    estimate, error, p = least_squares(columns, np.log(used.rate.to_numpy(float)))
    for k, term in enumerate(["intercept", *terms]):
        assert (found[term]["estimate"], found[term]["std_error"]) == (pytest.approx(estimate[k]), pytest.approx(error[k]))
        assert found[term]["p_value"] == pytest.approx(p[k], abs=1e-4)
        assert (found[term]["n_used"], found[term]["n_dropped"]) == (len(used), len(groups) - len(used))

    ethnic = max(r["estimate"] for t, r in found.items() if t.startswith("ethnic_group="))
    strong = {t: r["estimate"] for t, r in found.items()
              if t != "intercept" and r["p_value"] < 0.05 and r["estimate"] > max(0, ethnic)}
    kept = table(rates.dominant_predictors(spark, folder), "predictor")
    assert {r["estimate"] for r in kept.values()} <= set(strong.values())
    assert ("sex=male" in kept) == ("sex=male" in strong)
    assert any("age_range" in t for t in kept) == any("age_range" in t for t in strong)


def test_groups_that_lead_for_every_object(spark, folder):
    every = rates.disparity_by_object(spark, folder).toPandas()
    known = every[every.people.notna()]
    pooled = known.groupby("object").searches.sum() / known.groupby("object").people.sum() * 1000
    rated = every[every.people > 0]
    np.testing.assert_allclose(rated.rate, rated.searches / rated.people * 1000)
    np.testing.assert_allclose(rated.object_pooled, rated.object.map(pooled))
    ranked = every[every.rel_rate.notna()].sort_values(["rel_rate", "sex", "age_range", "ethnic_group"],
                                                      ascending=[False, True, True, True])
    tops = ranked.groupby("object").first()
    names = [("group", ["sex", "age_range", "ethnic_group"]), ("sex and ethnicity", ["sex", "ethnic_group"]),
             ("sex and age", ["sex", "age_range"])]
    expected = "none"
    for need, form in ((3, "{} for at least 3"), (len(tops), "all same {}")):
        for name, columns in reversed(names):
            if tops.groupby(columns).size().max() >= need:
                expected = form.format(name)
    (row,) = rates.top_group_consistency(spark, folder).collect()
    assert row["verdict"] == expected and row["total_objects"] == every.object.nunique()


def test_series_of_powers_and_objects(spark, folder, stops, current):
    armed = stops[stops.object_of_search.isin(["offensive weapons", "anything to threaten or harm anyone"])
                  & stops.legislation.isin([SECTION_1, SECTION_60]) & (stops.year_month >= "2018-06-01")]
    months = pd.date_range(armed.year_month.min(), stops.year_month.max(), freq="MS")
    counts = armed.groupby(["legislation", "year_month"]).size().unstack(0, fill_value=0).reindex(months, fill_value=0)
    recent = counts[counts.index >= current.year_month.min()].sum()
    agrees(table(series.weapons_power_series(spark, folder), "legislation", "year_month"), {
        (power, plain(month)): {"n": n, "window_n": recent[power], "window_share": recent[power] / recent.sum()}
        for power in counts for month, n in counts[power].items()})

    main = stops[stops.object.isin(MAIN) & (stops.year_month >= "2018-08-01")]
    counts = main.groupby(["object", "year_month"]).size()
    order = counts.groupby("object").mean().sort_values(ascending=False)
    agrees(table(series.indexed_object_series(spark, folder), "object", "year_month"), {
        (name, plain(month)): {"n": n, "index": n / counts[name].iloc[0], "mean_n": order[name]}
        for (name, month), n in counts.items()})


def test_weeks_of_units(spark, folder, current):
    rows = current[current.unit.notna()]
    day = pd.to_datetime(rows.date).dt.normalize()
    sunday = day - pd.to_timedelta((day.dt.weekday + 1) % 7, unit="D")
    found = series.weekly_unit_series(spark, folder).toPandas()
    counts = found[found.n > 0].set_index(["unit", "week_start"]).n
    expected = rows.groupby(["unit", sunday.dt.date]).size()
    assert counts.to_dict() == expected.to_dict()
    assert (found.groupby("week_start").n.transform("median") == found.median_units).all()
    assert found.groupby("unit").size().nunique() == 1 and (found.above_median == (found.n > found.median_units)).all()


def test_moving_average_of_hit_rates(spark, folder, stops):
    rows = stops[(stops.year_month >= "2018-04-01") & (stops.outcome != "unknown") & stops.unit.notna()]
    monthly = split_power(rows).groupby(["unit", "object", "year_month"]).hit.agg(["size", "mean"])
    average = monthly["mean"].groupby(["unit", "object"]).transform(lambda rate: rate.rolling(6).mean())
    found = table(outcomes.unit_hit_rate_moving_average(spark, folder), "scope", "object", "year_month")
    units = set(rows.unit)
    agrees({k: v for k, v in found.items() if k[0] in units}, {
        (unit, name, plain(month)): {"searches": row["size"], "hit_rate": row["mean"], "ma6": average[unit, name, month]}
        for (unit, name, month), row in monthly.iterrows()})


def test_concentration_in_neighbourhoods(spark, folder, current):
    city = {r[0] for r in areas.city_neighbourhoods(spark, folder).collect()}
    inside = current[current.neighbourhood_code.isin(city)]
    counts = inside.groupby("neighbourhood_code").size().sort_values(ascending=False)
    position = int((counts.cumsum() / counts.sum() > 0.5).to_numpy().argmax()) + 1
    (row,) = areas.neighbourhood_concentration(spark, folder).collect()
    assert (row["n_areas"], row["position"]) == (len(city), position)
    assert row["share_of_areas"] == pytest.approx(position / len(city))
    listed = table(areas.neighbourhood_counts(spark, folder), "neighbourhood_code")
    assert {k: r["searches"] for k, r in listed.items() if r["searches"]} == counts.to_dict()
    assert listed.keys() == city
