"""Read-only queries over the bar layers, each computed from the input tables.

Every function takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
``<name>.parquet`` per input table, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.dates import next_trading_day
from barcast.operators import bars, features
from barcast.plans import defaults
from barcast.sources.tables import Tables


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bars.silver(Tables(spark, tables_dir).bronze_bars())


def _history(spark: SparkSession, tables_dir: str, days: int = defaults.HISTORY_DAYS) -> DataFrame:
    return bars.trailing_history(bars.valid_bars(_silver(spark, tables_dir)), days)


def effective_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows still honoured: per ticker, batches from its latest full reload onward."""
    return bars.effective_bronze(Tables(spark, tables_dir).bronze_bars())


def silver_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver computed from all of bronze, without writing it."""
    return _silver(spark, tables_dir)


def silver_as_of_batch(
    spark: SparkSession, tables_dir: str, as_of_batch: int = defaults.AS_OF_BATCH
) -> DataFrame:
    """Point-in-time silver: the bars a run saw right after load batch ``as_of_batch``."""
    return bars.silver_as_of_batch(Tables(spark, tables_dir).bronze_bars(), as_of_batch)


def valid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver bars with a close: the rows every model reads."""
    return bars.valid_bars(_silver(spark, tables_dir))


def trailing_history(
    spark: SparkSession, tables_dir: str, days: int = defaults.HISTORY_DAYS
) -> DataFrame:
    """Each ticker's training window, anchored on its own last valid bar."""
    return _history(spark, tables_dir, days)


def history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All history rows with lags and averages, before incomplete rows are dropped."""
    cols = ["date", "ticker", "close", "volume", "lag_1", "lag_2", "lag_3", "ma_5", "ma_10"]
    return features.history_features(_history(spark, tables_dir)).select(cols)


def gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold feature table computed from all of bronze, without writing it."""
    return features.feature_rows(_history(spark, tables_dir))


def features_as_of_batch(
    spark: SparkSession, tables_dir: str, as_of_batch: int = defaults.AS_OF_BATCH
) -> DataFrame:
    """Point-in-time gold features: what a run right after ``as_of_batch`` would have built."""
    silver_then = bars.silver_as_of_batch(Tables(spark, tables_dir).bronze_bars(), as_of_batch)
    history = bars.trailing_history(bars.valid_bars(silver_then), defaults.HISTORY_DAYS)
    return features.feature_rows(history)


def latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's last valid bar: date, close, and how many valid bars it has."""
    return bars.latest_bars(bars.valid_bars(_silver(spark, tables_dir)))


def next_trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's forecast target: the first weekday after its last valid bar."""
    last = bars.valid_bars(_silver(spark, tables_dir)).groupBy("ticker").agg(
        F.max("date").alias("last_date")
    )
    return last.select("ticker", "last_date", next_trading_day("last_date").alias("forecast_date"))
