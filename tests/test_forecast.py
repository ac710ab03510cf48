"""Forecasts of daily views on made-up weeks, and against the plain average on the landed logs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from viewstream.plans import forecast

START = dt.date(2024, 1, 3)


def forecasts(spark, series):
    rows = [(c, START + dt.timedelta(i), int(v)) for c, values in series.items() for i, v in enumerate(values) if v]
    found = defaultdict(list)
    for r in forecast.category_view_forecast(spark.createDataFrame(rows, forecast.DAILY_VIEWS)).orderBy("category", "day").collect():
        found[r["category"]].append((r["day"], r["actual"], r["forecast"]))
    return found


def test_weeks_that_repeat_go_on(spark):
    week = [10, 0, 30, 40, 50, 600, 7]
    found = forecasts(spark, {"Toys": week * 4, "Changed": [5000] * 7 + week * 3, "New": [0] * 24 + [9, 9, 9, 9]})
    assert [d for d, *_ in found["Toys"]] == [START + dt.timedelta(i) for i in range(21, 35)]
    assert [a for _, a, _ in found["Toys"]] == week + [None] * 7
    assert np.allclose([f for *_, f in found["Toys"]], week * 2)
    assert np.allclose([f for *_, f in found["Changed"]][7:], week)
    assert [f for *_, f in found["New"]][:7] == [0.0] * 7


def test_days_without_a_pattern_are_forecast_near_their_mean(spark):
    rng = np.random.default_rng(5)
    series = {f"c{i}": rng.poisson(100, 28) for i in range(40)}
    found = forecasts(spark, series)
    error = sum(abs(f - a) for rows in found.values() for _, a, f in rows[:7])
    plain = sum(abs(v - values[:21].mean()) for values in series.values() for v in values[21:])
    assert error <= 1.1 * plain


def test_short_and_empty_histories(spark):
    assert forecasts(spark, {}) == {}
    found = forecasts(spark, {"Toys": [4, 8]})["Toys"]
    assert [a for _, a, _ in found] == [0, 0, 0, 0, 0, 4, 8] + [None] * 7
    assert [f for *_, f in found] == [0.0] * 7 + [6.0] * 7


def test_last_week_of_the_logs_is_forecast_no_worse_than_by_the_average(spark, folders):
    for folder in folders.values():
        rows = forecast.category_view_forecast_from_logs(spark, folder).collect()
        last = max(r["day"] for r in rows if r["actual"] is not None)
        daily = forecast.daily_category_views(forecast.tables.product_views(spark, folder),
                                              forecast.tables.product_changes(spark, folder)).collect()
        cut, first = last - dt.timedelta(7), min(r["day"] for r in daily)
        before = defaultdict(int)
        for r in daily:
            before[r["category"]] += r["views"] * (r["day"] <= cut)
        past = [r for r in rows if r["actual"] is not None]
        assert {(r["category"], r["day"]): r["views"] for r in daily if r["day"] > cut} == {
            (r["category"], r["day"]): r["actual"] for r in past if r["actual"]}
        error = sum(abs(r["forecast"] - r["actual"]) for r in past)
        plain = sum(abs(before[r["category"]] / ((cut - first).days + 1) - r["actual"]) for r in past)
        print(folder, error / plain)
        assert len(rows) == 14 * len(before) and min(r["forecast"] for r in rows) >= 0 and error <= 1.1 * plain
