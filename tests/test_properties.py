"""Property tests: features equal pandas shift/rolling, and do not depend on row order,
partitioning or other tickers; scaling inverts."""

from datetime import date, timedelta

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barcast import schemas
from barcast.operators import bars, features

closes = st.lists(st.floats(min_value=0.01, max_value=1e5, allow_nan=False), min_size=1, max_size=40)


def _silver(spark, values, ticker="P", gaps=None):
    d, rows = date(2023, 1, 2), []
    for i, v in enumerate(values):
        rows.append((d, v, v, v, v, v, 1, ticker))
        d += timedelta(days=1 + (gaps[i] if gaps else 0))
    return spark.createDataFrame(rows, schemas.SILVER)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=closes)
def test_features_equal_pandas_shift_and_rolling(spark, values):
    got = features.history_features(bars.valid_bars(_silver(spark, values))).orderBy("date").toPandas()
    s = pd.Series(values)
    for n in (1, 2, 3):
        pd.testing.assert_series_equal(got[f"lag_{n}"], s.shift(n), check_names=False)
    for n in (5, 10):
        pd.testing.assert_series_equal(got[f"ma_{n}"], s.rolling(n).mean(), check_names=False, rtol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=closes, other=closes, seed=st.integers(0, 1000), parts=st.integers(1, 7))
def test_features_ignore_row_order_partitions_and_other_tickers(spark, values, other, seed, parts):
    alone = features.feature_rows(bars.trailing_history(_silver(spark, values), 3650))
    mixed = _silver(spark, values).unionByName(_silver(spark, other, ticker="Q"))
    shuffled = mixed.orderBy(F.rand(seed)).repartition(parts)
    together = features.feature_rows(bars.trailing_history(shuffled, 3650)).filter(F.col("ticker") == "P")
    assert sorted(alone.collect()) == sorted(together.collect())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 9))
def test_silver_ignores_row_order_partitions_and_other_tickers(spark, seed, parts):
    from barcast.sources.tables import Tables
    from tests.conftest import sf_dir

    from tests.conftest import rows_of_spark

    bronze = Tables(spark, sf_dir("odd")).bronze_bars()
    base = rows_of_spark(bars.silver(bronze))
    shuffled = bronze.orderBy(F.rand(seed)).repartition(parts)
    assert rows_of_spark(bars.silver(shuffled)) == base
    one = bronze.select("ticker").distinct().orderBy(F.rand(seed)).first()["ticker"]
    alone = rows_of_spark(bars.silver(bronze.filter(F.col("ticker") == one)))
    assert alone == [r for r in base if r[-1] == one]


def _python_quote_date(text):
    """The quote-date rule written plainly: a real yyyy-MM-dd in the first ten
    characters, then nothing or a space or 'T'."""
    import re
    from datetime import date as d

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text[:10]):
        return None
    if len(text) > 10 and text[10] not in (" ", "T"):
        return None
    try:
        return d(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


date_texts = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, dd, tail: f"{y:04d}-{m:02d}-{dd:02d}{tail}",
        st.integers(1900, 2100),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " 00:00:00", "T00:00:00+05:30", "x", "Z", " ", "T"]),
    ),
    st.text(max_size=14),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(date_texts, min_size=1, max_size=60))
def test_lenient_quote_date_matches_plain_rule(spark, texts):
    from barcast.functions.dates import lenient_quote_date

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", lenient_quote_date("t").alias("d")).collect()}
    assert [got[i] for i in range(len(texts))] == [_python_quote_date(t) for t in texts]
