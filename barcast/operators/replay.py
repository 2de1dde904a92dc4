"""Point-in-time replay: the fallback forecast each ticker had right after every load batch.

Recomputing silver once per batch would cost batches x rows. Instead bronze is
cut per ticker into full-load segments (a full load supersedes every older
batch, so the state after a batch depends only on its own segment), each bar is
reduced to its best version per batch with a map-side aggregation, and one
ordered sweep per (ticker, segment) replays the batches: each batch replaces
the versions of the dates it carries, and a heap keeps the latest date whose
current version has a close. A segment holds one full load plus the
incremental batches up to the next one, so its size is bounded by the dates it
covers, not by the size of bronze.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from barcast.session import group_partitions
from barcast.functions.dates import next_trading_day
from barcast.operators import bars
from barcast.schemas import VERSION_ORDER

REPLAYED = StructType(
    [
        StructField("ticker", StringType()),
        StructField("batch_id", LongType()),
        StructField("last_date", DateType()),
        StructField("latest_close_fallback", DoubleType()),
    ]
)


def batch_segments(bronze: DataFrame) -> DataFrame:
    """Per (ticker, batch): the latest full-load batch at or before it (0 before the first)."""
    per_batch = bronze.groupBy("ticker", "batch_id").agg(
        F.max(F.when(F.col("load_mode") == "full", 1).otherwise(0)).alias("is_full")
    )
    upto = Window.partitionBy("ticker").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        "ticker",
        "batch_id",
        F.coalesce(F.max(F.when(F.col("is_full") == 1, F.col("batch_id"))).over(upto), F.lit(0)).alias("segment"),
    )


def _sweep(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["batch_id", "date"])
    ticker = pdf["ticker"].iloc[0]
    state: dict = {}
    heap: list = []
    out = []
    for batch_id, rows in pdf.groupby("batch_id", sort=True):
        for d, close in zip(rows["date"], rows["close"]):
            valid = close is not None and not pd.isna(close)
            state[d] = float(close) if valid else None
            if valid:
                heapq.heappush(heap, (-pd.Timestamp(d).value, d))
        while heap and state.get(heap[0][1]) is None:
            heapq.heappop(heap)
        if heap:
            d = heap[0][1]
            out.append((ticker, int(batch_id), d, state[d]))
    return pd.DataFrame(out, columns=REPLAYED.fieldNames())


def replay_fallback_forecasts(bronze: DataFrame) -> DataFrame:
    """Per ticker and batch: last valid date and close of silver as of that batch, and the
    next trading day as the forecast date."""
    best = bars.nan_to_null(bronze).groupBy("ticker", "date", "batch_id").agg(
        F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("v")
    )
    segs = batch_segments(bronze)
    events = best.join(segs, ["ticker", "batch_id"]).select(
        "ticker", "segment", "batch_id", "date", F.col("v.close").alias("close")
    )
    n = group_partitions(bronze.sparkSession)
    swept = events.repartition(n, "ticker", "segment").groupBy("ticker", "segment").applyInPandas(
        _sweep, REPLAYED
    )
    return swept.select(
        "ticker", "batch_id", "last_date", next_trading_day("last_date").alias("forecast_date"),
        "latest_close_fallback",
    )
