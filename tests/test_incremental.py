"""The incrementally kept feature table against a rebuild."""

from datetime import date, timedelta

import pytest

from barcast import schemas
from barcast.operators import bars, features, incremental
from barcast.plans import sql

START = date(2020, 1, 1)


def bar(ticker, day, close, batch, mode="incremental"):
    price = None if close is None else float(close)
    values = {"ticker": ticker, "date": START + timedelta(day), "batch_id": batch, "load_mode": mode, "volume": 100}
    return values | {c: price if c == "close" else 1.0 for c in schemas.PRICE_COLS}


# Made-up second batches over 40 daily bars, with a trailing window of 30 days.
LATER = {
    "window moves on": [bar("A", 45, 7, 2)],
    "last bar loses its close": [bar("A", 39, None, 2), bar("A", 38, None, 2)],
    "correction in the middle": [bar("A", 25, 99, 2)],
    "late bar between others": [bar("B", 11, 5, 2)],
    "full reload with fewer bars": [bar("A", d, d + 1, 2, "full") for d in range(5, 20)],
    "no close left": [bar("A", 0, None, 2, "full")],
    "new ticker": [bar("C", d, d, 2) for d in range(12)],
    "same values again": [bar("A", 20, 20, 2)],
}


def test_stored_layers_are_joined_without_a_shuffle(spark):
    bronze = spark.createDataFrame([tuple(bar("A", d, d, 1).get(f.name) for f in schemas.BRONZE) for d in range(20)], schemas.BRONZE)
    silver = bars.dedupe_bars(bronze, keep_batch=True).checkpoint()
    feats = features.feature_rows(bars.trailing_history(bars.valid_bars(silver), 30)).checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for layers too large to be broadcast
    try:
        merged = incremental.merge_batches(silver, bronze)
        for result in (merged, incremental.merged_silver(silver, merged.checkpoint())):
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert "BroadcastHashJoin" in incremental.merged_features(feats, merged, 30)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
