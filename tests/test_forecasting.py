"""Hand-built series with known features, gates and forecast labels."""

from datetime import date, datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barcast import schemas
from barcast.operators import bars, features, forecasts
from barcast.operators.forecast_run import forecast_run

RUN_TS = datetime(2024, 2, 1, 12, 0, tzinfo=timezone.utc)


def weekdays(start: date, n: int):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += timedelta(days=1)
    return out


def ramp(spark, n, ticker="R", null_volume_row=None, null_close_row=None):
    """One ticker on n weekdays from Monday 2024-01-01; every price is the row number."""
    rows = []
    for i, d in enumerate(weekdays(date(2024, 1, 1), n), start=1):
        p = float(i)
        close = None if i == null_close_row else p
        vol = None if i == null_volume_row else 100
        rows.append((d, p, p, p, close, p, vol, ticker))
    return spark.createDataFrame(rows, schemas.SILVER)


def no_models(spark):
    return spark.createDataFrame([], schemas.LSTM_MODELS)


def feature_table(silver):
    return features.feature_rows(bars.trailing_history(bars.valid_bars(silver), 3650))


def run(spark, silver):
    out = forecast_run(silver, no_models(spark), 1, RUN_TS, epochs=1)
    f = out.forecasts.collect()
    m = out.metrics.collect()
    return (f[0] if f else None), m[0]


def test_ramp_10_gives_one_feature_row(spark):
    rows = feature_table(ramp(spark, 10)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["lag_1"], r["lag_2"], r["lag_3"], r["ma_5"], r["ma_10"]) == (9.0, 8.0, 7.0, 8.0, 5.5)


def test_ramp_9_keeps_typed_empty_features_and_falls_back(spark):
    feats = feature_table(ramp(spark, 9))
    assert feats.count() == 0 and feats.schema == schemas.FEATURES
    f, m = run(spark, ramp(spark, 9))
    assert f["model_used"] == "fallback_latest_close"
    assert f["prophet_forecast"] == f["lstm_forecast"] == f["latest_close_fallback"] == 9.0


def test_ramp_19_both_gates_closed(spark):
    f, m = run(spark, ramp(spark, 19))
    assert m["base_rows"] == 19 and m["feature_rows"] == 10
    assert m["prophet_status"] == m["lstm_status"] == "insufficient_rows"
    assert m["prophet_error"] == "Prophet needs >= 20 rows, found 19"
    assert m["lstm_error"] == "LSTM needs > 10 feature rows, found 10"
    assert f["model_used"] == "fallback_latest_close"


def test_ramp_20_runs_both_models(spark):
    f, m = run(spark, ramp(spark, 20))
    assert m["base_rows"] == 20 and m["feature_rows"] == 11
    assert f["model_used"] == "prophet_lstm"
    assert (m["prophet_status"], m["lstm_status"]) == ("success", "success_incremental")
    assert f["forecast_date"] == date(2024, 1, 29)
    assert f["latest_close_fallback"] == 20.0
    assert abs(f["prophet_forecast"] - 21.0) < 0.5


def test_null_volume_drops_a_feature_row_but_feeds_later_lags(spark):
    silver = ramp(spark, 20, null_volume_row=15)
    feats = {r["date"]: r for r in feature_table(silver).collect()}
    assert len(feats) == 10
    row16 = feats[weekdays(date(2024, 1, 1), 20)[15]]
    assert row16["lag_1"] == 15.0
    f, _ = run(spark, silver)
    assert f["model_used"] == "prophet"


def test_null_close_leaves_history_and_falls_back(spark):
    silver = ramp(spark, 20, null_close_row=15)
    feats = {r["date"]: r for r in feature_table(silver).collect()}
    assert len(feats) == 10
    assert feats[weekdays(date(2024, 1, 1), 20)[15]]["lag_1"] == 14.0
    f, m = run(spark, silver)
    assert m["base_rows"] == 19 and f["model_used"] == "fallback_latest_close"


@pytest.mark.parametrize(
    "a,l,label",
    [
        ("success", "success_incremental", "prophet_lstm"),
        ("success", "fallback", "prophet"),
        ("fallback", "success_incremental", "lstm_incremental"),
        ("insufficient_rows", "insufficient_rows", "fallback_latest_close"),
    ],
)
def test_model_used_labels(spark, a, l, label):
    df = spark.createDataFrame([(a, l)], "a string, l string")
    assert df.select(forecasts.model_used(F.col("a"), F.col("l"))).first()[0] == label


@pytest.mark.parametrize(
    "last,expected",
    [
        (date(2024, 1, 25), date(2024, 1, 26)),
        (date(2024, 1, 26), date(2024, 1, 29)),
        (date(2024, 1, 27), date(2024, 1, 29)),
        (date(2024, 1, 28), date(2024, 1, 29)),
    ],
)
def test_next_trading_day(spark, last, expected):
    from barcast.functions.dates import next_trading_day

    df = spark.createDataFrame([(last,)], "d date")
    assert df.select(next_trading_day("d")).first()[0] == expected


def test_window_edge_is_inclusive(spark):
    last = date(2024, 6, 3)
    keep, drop = last - timedelta(days=3650), last - timedelta(days=3651)
    rows = [(d, 1.0, 1.0, 1.0, 1.0, 1.0, 1, "W") for d in (drop, keep, last)]
    hist = bars.trailing_history(spark.createDataFrame(rows, schemas.SILVER), 3650)
    assert sorted(r["date"] for r in hist.collect()) == [keep, last]


def test_interleaved_tickers_match_single_ticker_results(spark):
    a, b = ramp(spark, 25, "A"), ramp(spark, 30, "B").withColumn("close", F.col("close") * 3)
    both = feature_table(a.unionByName(b)).collect()
    alone = feature_table(a).collect() + feature_table(b).collect()
    assert sorted(both) == sorted(alone)


def test_dedupe_newest_batch_then_greatest_values(spark):
    rows = [
        (date(2024, 1, 2), 1.0, 1.0, 1.0, 10.0, 1.0, 5, "T", "full", 1),
        (date(2024, 1, 2), 1.0, 1.0, 1.0, 11.0, 1.0, 5, "T", "incremental", 2),
        (date(2024, 1, 2), 1.0, 1.0, 1.0, None, 1.0, 5, "T", "incremental", 2),
        (date(2024, 1, 3), 1.0, 1.0, 1.0, float("nan"), 1.0, 5, "T", "incremental", 2),
        (date(2024, 1, 3), 1.0, 1.0, 1.0, 3.0, 1.0, 5, "T", "incremental", 2),
    ]
    silver = {r["date"]: r for r in bars.silver(spark.createDataFrame(rows, schemas.BRONZE)).collect()}
    assert silver[date(2024, 1, 2)]["close"] == 11.0
    assert silver[date(2024, 1, 3)]["close"] == 3.0


def test_latest_full_load_supersedes_older_batches(spark):
    rows = [
        (date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 5, "T", "incremental", 1),
        (date(2024, 1, 3), 1.0, 1.0, 1.0, 2.0, 1.0, 5, "T", "full", 2),
        (date(2024, 1, 4), 1.0, 1.0, 1.0, 3.0, 1.0, 5, "T", "incremental", 3),
        (date(2024, 1, 2), 1.0, 1.0, 1.0, 9.0, 1.0, 5, "U", "incremental", 1),
    ]
    silver = bars.silver(spark.createDataFrame(rows, schemas.BRONZE))
    got = sorted((r["ticker"], r["date"].day) for r in silver.collect())
    assert got == [("T", 3), ("T", 4), ("U", 2)]
