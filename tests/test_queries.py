import pytest

from barcast.plans import queries, sql
from tests.conftest import assert_matches_sql, sf_dir


def test_batch_profile_within_error_bound(spark):
    tables = sf_dir("sf0.01")
    got = {r["batch_id"]: r for r in queries.batch_profile_approx(spark, tables).collect()}
    from tests.conftest import duck

    exact = duck(tables).execute(sql.BATCH_PROFILE_SQL).fetchall()
    assert len(got) == len(exact)
    for batch_id, rows, tickers, keys, first, last in exact:
        g = got[batch_id]
        assert g["rows"] == rows and g["first_date"] == first and g["last_date"] == last
        assert abs(g["tickers_approx"] - tickers) <= 0.05 * tickers
        assert abs(g["keys_approx"] - keys) <= 0.05 * keys


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_brute_force_sql(spark, scale):
    tables = sf_dir(scale)
    assert_matches_sql(queries.replay_fallback_forecasts(spark, tables), tables, sql.REPLAY_FALLBACK_FORECASTS_SQL)


def test_weekday_gap_arithmetic(spark):
    from datetime import date, timedelta

    from pyspark.sql import functions as F

    from barcast.functions.dates import weekdays_through

    pairs = [(date(2024, 1, 5), date(2024, 1, 8)), (date(2024, 1, 1), date(2024, 1, 31)),
             (date(1969, 12, 26), date(1970, 1, 6)), (date(2024, 1, 6), date(2024, 1, 7))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select((weekdays_through(F.date_sub("b", 1)) - weekdays_through("a")).alias("n")).collect()
    for (a, b), r in zip(pairs, got):
        brute = sum(1 for k in range(1, (b - a).days) if (a + timedelta(days=k)).weekday() < 5)
        assert r["n"] == brute


def test_forecast_revisions_on_built_history(spark):
    import datetime as dt

    from barcast.operators import history
    from barcast.schemas import FORECAST_HISTORY

    day = dt.date(2024, 1, 2)

    def ts(h):
        return dt.datetime(2024, 1, 1, h)

    rows = [
        (day, "A", 10.0, 20.0, 9.0, "both", ts(1), 1),
        # run 2 was retried: its later write wins and it still counts as one run
        (day, "A", 11.0, 21.0, 9.0, "both", ts(2), 2),
        (day, "A", 12.0, 22.0, 9.0, "both", ts(3), 2),
        (day, "A", 13.0, 25.0, 9.0, "both", ts(4), 3),
        # one run only: nothing to revise
        (day, "B", 5.0, 5.0, 5.0, "both", ts(1), 1),
        # a model with no value in the first run has no revision
        (day, "C", 7.0, None, 7.0, "prophet", ts(1), 1),
        (day, "C", 8.0, 9.0, 7.0, "both", ts(2), 2),
    ]
    got = history.forecast_revisions(spark.createDataFrame(rows, FORECAST_HISTORY))
    out = sorted(tuple(r) for r in got.collect())
    assert out == [("A", day, 3, 1, 3, 3.0, 5.0), ("C", day, 2, 1, 2, 1.0, None)]
