"""Retraining, the search for LSTM settings, economic series in features, and the forecast sheet."""

import bisect
import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from barcast import schemas
from barcast.operators import features, history
from barcast.plans import layers, runs, sql
from barcast.sources.tables import Tables
from tests.conftest import duck, rows_of_spark, sf_dir


def closes(ticker, n, seed):
    rng = np.random.default_rng(seed)
    return [(ticker, date(2024, 1, 1) + timedelta(days=i), float(c)) for i, c in enumerate(50 + rng.normal(size=n).cumsum())]


@pytest.fixture(scope="module")
def feats(spark):
    rows = closes("A", 60, 1) + closes("B", 41, 2) + closes("short", 12, 3) + [("flat", date(2024, 1, 1) + timedelta(days=i), 5.0) for i in range(13)]
    return spark.createDataFrame(rows[::-1], "ticker string, date date, close double")


def plain_split(values):
    held = len(values) // 5
    low, high = min(values[: len(values) - held]), max(values[: len(values) - held])
    scaled = [(v - low) / ((high - low) or 1) for v in values]
    samples = [(scaled[i - 10: i], scaled[i]) for i in range(10, len(values))]
    return samples[: len(samples) - held], samples[len(samples) - held:]


def plain_error(samples, predict):
    return math.sqrt(sum((predict(np.array([x]))[0] - y) ** 2 for x, y in samples) / len(samples))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_macro_values_match_a_loop(spark, tables):
    published = {}
    wide = Tables(spark, sf_dir(tables)).wide_quotes()
    for r in wide.collect():
        for name, value in (r.close.asDict() if r.close else {}).items():
            if value is not None and value == value:
                days = published.setdefault(name, {})
                days[r.date] = max(value, days.get(r.date, value))
    series = [(sorted(days := published.get(name, {})), days) for name in sorted(wide.schema["close"].dataType.fieldNames())]
    got = runs.macro_features(spark, sf_dir(tables))
    assert rows_of_spark(got.drop("macro")) == rows_of_spark(layers.gold_features(spark, sf_dir(tables)))
    for r in got.select("date", "macro").distinct().collect():
        want = [days[order[at - 1]] if (at := bisect.bisect_left(order, r.date)) else None for order, days in series]
        assert r.macro == want


def test_macro_never_sees_the_same_day(spark):
    struct = "date date, close struct<`b.X`: double, `a`: double>"
    wide = spark.createDataFrame([(date(2024, 1, 2), (1.0, None)), (date(2024, 1, 4), (float("nan"), 7.0)), (date(2024, 1, 5), None)], struct)
    rows = spark.createDataFrame([("A", date(2024, 1, d)) for d in (2, 3, 4, 5, 9)], "ticker string, date date")
    got = features.add_macro(rows, features.published_values(wide), ["b.X", "a"]).collect()
    assert {r.date.day: r.macro for r in got} == {2: [None, None], 3: [None, 1.0], 4: [None, 1.0], 5: [7.0, 1.0], 9: [7.0, 1.0]}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sheet_matches_expected_sql(spark, tables):
    got = runs.publish_forecasts(spark, sf_dir(tables))
    want = duck(sf_dir(tables)).execute(sql.PUBLISH_FORECASTS_SQL).fetchall()
    assert len(want) > 0 and len(want) == got.count()
    for found, expected in zip(sorted(map(tuple, got.collect())), sorted(want), strict=True):
        assert found == tuple(pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v for v in expected)


def forecast(ticker, day, prophet, lstm, last, run):
    return (date(2024, 1, day), ticker, prophet, lstm, last, "prophet", datetime(2024, 1, 1), run)


def test_sheet_picks_the_model_with_the_best_record(spark):
    nan = float("nan")
    rows = [forecast("A", 2, 11.0, 12.0, 9.0, 1), forecast("A", 3, 10.5, 10.1, 8.0, 2), forecast("A", 4, 20.0, 22.0, 10.0, 3),
            forecast("tie", 2, 11.0, 9.0, 11.0, 1), forecast("tie", 4, 3.0, 2.0, 0.0, 2),
            forecast("gone", 2, 9.0, 10.0, 9.0, 1), forecast("gone", 4, 5.0, nan, 4.0, 2), forecast("new", 4, 5.0, 6.0, 7.0, 2)]
    bars = [(date(2024, 1, d), t, 10.0) for d in (2, 3) for t in ("A", "tie", "gone")]
    sheet = history.forecast_sheet(
        spark.createDataFrame(rows + rows, schemas.FORECAST_HISTORY), spark.createDataFrame(bars, "date date, ticker string, close double"),
        spark.createDataFrame([("A", "X", ' "A", Inc.\nB ', "C", None, True)], schemas.SYMBOLS))
    got = {r.ticker: r for r in sheet.collect()}
    assert {t: (r.model, r.forecast, r.expected_error) for t, r in got.items()} == {
        "A": ("prophet", 20.0, 0.75), "tie": ("fallback", 0.0, 1.0), "gone": ("fallback", 4.0, 1.0), "new": ("fallback", 7.0, None)}
    assert got["A"].change == 1.0 and got["tie"].change is None and got["A"].name == ' "A", Inc.\nB ' and got["new"].name is None
