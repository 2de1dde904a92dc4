"""Late bars, restated prices after splits, forecast ranges and the pooled model."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barcast import schemas
from barcast.models import pooled
from barcast.operators import bars, history, loads, splits
from barcast.plans import  queries, runs, sql
from tests.conftest import assert_matches_sql, sf_dir

DAYS = [date(2024, 1, 1) + timedelta(days=n) for n in range(200)]


@pytest.mark.parametrize("job, expected_sql", [
    (runs.backfill_late_bars, sql.BACKFILL_LATE_BARS_SQL), (queries.forecast_ranges, sql.FORECAST_RANGES_SQL)])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, job, expected_sql, tables):
    assert_matches_sql(job(spark, sf_dir(tables)), sf_dir(tables), expected_sql)


def quote(day, close, fetched=1, ticker="A"):
    return (ticker, day, 1.0, 1.0, 1.0, close, 1.0, 7, datetime(2024, 2, fetched))


def test_only_late_or_revised_days_are_loaded(spark):
    nan = float("nan")
    landed = spark.createDataFrame([
        quote("2024-01-01", 10.0),  # as stored
        quote("2024-01-02", 11.0), quote("2024-01-02", 12.0, fetched=2),  # revised: the later row counts
        quote("2024-01-03", 13.0), quote("2024-01-03", nan, fetched=2),  # stored without a close
        quote("2024-01-04T00:00", 14.0),  # not stored
        quote("2024-01-06", 15.0), quote("2024-13-01", 1.0), quote("2024-01-02", 1.0, ticker="B"),  # after the watermark, no date, a full load
    ], schemas.LANDED_QUOTES)
    plan = spark.createDataFrame([("A", date(2024, 1, 5), date(2024, 1, 9), "incremental"), ("B", None, date(2024, 1, 9), "full")],
                                 "ticker string, watermark date, end_date date, load_mode string")
    silver = spark.createDataFrame([(d, 1.0, 1.0, 1.0, c, 1.0, 7, "A") for d, c in zip(DAYS, (10.0, 11.0, None))], schemas.SILVER)
    got = loads.late_bars(landed, plan, silver).select("ticker", "date", "close").collect()
    assert sorted(map(tuple, got)) == [("A", DAYS[1], 12.0), ("A", DAYS[2], 13.0), ("A", DAYS[3], 14.0)]


def test_only_split_tickers_are_restated(spark):
    silver = spark.createDataFrame(
        [(d, 8.0, None, 8.0, 8.0, 8.0, 5, t) for t in "ABC" for d in DAYS[:6]], schemas.SILVER)
    landed = spark.createDataFrame(
        [quote(str(d), close, ticker=t) for t, close, n in (("A", 2.0, 6), ("B", 8.2, 6), ("C", 2.0, 4)) for d in DAYS[:n]]
        + [quote(str(DAYS[0]), 0.0, fetched=9)], schemas.LANDED_QUOTES)
    got = splits.restated(silver, splits.split_factors(silver, landed)).select("ticker", "open", "high", "close", "volume", "factor").distinct()
    assert sorted(map(tuple, got.collect())) == [("A", 2.0, None, 2.0, 20, 0.25), ("B", 8.0, None, 8.0, 5, 1.0), ("C", 8.0, None, 8.0, 5, 1.0)]


def test_a_known_range(spark):
    # Twelve forecasts of 100 whose closes are 101 to 111, and one for a day without a close.
    past = [(DAYS[n], "A", 100.0, None, -1.0, "m", datetime(2024, 1, 1), n) for n in range(12)]
    forecasts = spark.createDataFrame(past, schemas.FORECAST_HISTORY)
    valid = spark.createDataFrame([(DAYS[n], 101.0 + n, "A") for n in range(11)], "date date, close double, ticker string")
    got = {r.model: r for r in history.forecast_ranges(forecasts, valid).collect()}
    now = got["prophet"]
    # Of eleven ratios the second and the tenth; the eleventh close lay above the ten before it.
    assert (now.forecast_date, now.forecast, now.tested, now.held) == (DAYS[11], 100.0, 1, 0.0)
    assert (now.low, now.high) == pytest.approx((102.0, 110.0))
    assert all((got[m].forecast, got[m].low, got[m].tested, got[m].held) == (None, None, 0, None) for m in ("lstm", "fallback"))


def feature(ticker, n, close, macro):
    return (DAYS[n], close, close, close, close, close, 5, ticker, *[close] * 5, [macro, None])


def test_pooled_model_learns_from_other_tickers(spark):
    # The economic value tells whether the next close rises or falls by 2%.
    rows = []
    for ticker, first in (("A", 0), ("B", 0), ("YOUNG", 197)):
        close = 50.0
        for n in range(first, 200):
            sign = 1.0 if (n * 7919) % 13 % 2 else -1.0
            rows.append(feature(ticker, n, close, sign))
            close *= 1 + 0.02 * sign
    table = spark.createDataFrame(rows, StructType([*schemas.FEATURES.fields, StructField("macro", ArrayType(DoubleType()))]))
    latest = bars.latest_bars(table)
    got = {r.ticker: r for r in pooled.pooled_forecasts(table, latest, 2).collect()}
    assert {t: r.holdout_rows for t, r in got.items()} == {"A": 90, "B": 90, "YOUNG": 2}
    for r in got.values():
        assert r.naive_mape == pytest.approx(0.02, rel=0.05) and r.mape < r.naive_mape / 2
        assert r.forecast / r.last_close - 1 == pytest.approx(0.02 if (199 * 7919) % 13 % 2 else -0.02, rel=0.5)
    alone = pooled.pooled_forecasts(table.filter("ticker = 'YOUNG'").limit(1), latest, 2).collect()
    assert [(r.holdout_rows, r.mape, r.forecast) for r in alone] == [(0, None, 50.0)]
    assert pooled.pooled_forecasts(table.limit(0), latest, 2).isEmpty()


def test_pooled_forecasts_stay_near_the_naive_error(spark):
    got = runs.pooled_forecasts(spark, sf_dir("sf0.01"))
    total = got.agg(F.sum(F.col("mape") * F.col("holdout_rows")), F.sum(F.col("naive_mape") * F.col("holdout_rows"))).first()
    assert total[0] <= 1.5 * total[1]
    assert got.filter("forecast is null or isnan(forecast)").isEmpty()
