"""Share splits: stored history brought to the scale of the provider's restated prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.dates import lenient_quote_date
from barcast.schemas import PRICE_COLS, SILVER, names

LEAST_DAYS = 5
LEAST_CHANGE = 0.05


def _sound(close: str) -> F.Column:
    return (F.col(close) > 0) & (F.col(close) < float("inf"))


def split_factors(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """(ticker, factor) of the tickers whose provider closes lie on another scale than silver's.

    The factor is the median ratio of both closes over the days that have them. It takes
    ``LEAST_DAYS`` such days and a ratio more than ``LEAST_CHANGE`` away from 1. A ticker has at most a
    ratio per calendar day.
    """
    quotes = landed.filter(_sound("close")).select("ticker", lenient_quote_date("date").alias("date"), "fetched_at", "close")
    provider = quotes.groupBy("ticker", "date").agg(F.max(F.struct("fetched_at", "close"))["close"].alias("provider"))
    ratios = silver.filter(_sound("close")).join(provider, ["ticker", "date"]).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"), F.median(F.col("provider") / F.col("close")).alias("factor"))
    return ratios.filter((F.col("days") >= LEAST_DAYS) & (F.abs(F.col("factor") - 1) > LEAST_CHANGE)).select("ticker", "factor")


def restated(silver: DataFrame, factors: DataFrame) -> DataFrame:
    """Silver with ``factor``: prices times the ticker's factor, volume divided by it; others keep theirs (1)."""
    rows = silver.join(factors, "ticker", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    scaled = {c: F.col(c) * F.col("factor") for c in PRICE_COLS}
    scaled["volume"] = F.when(F.col("factor") == 1, F.col("volume")).otherwise(F.round(F.col("volume") / F.col("factor")).cast("long"))
    return rows.select(*[scaled.get(c, F.col(c)).alias(c) for c in names(SILVER)], "factor")
