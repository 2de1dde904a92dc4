"""Bar cleaning: honoured bronze, silver deduplication, valid bars, trailing history.

Skew note: raw bronze may hold one ticker many times over (reloads, retries). Every
step here that touches raw bronze groups by ``(ticker, date)`` or aggregates per
ticker with map-side combine, so a hot ticker never lands in one task. Only after
deduplication - at most one row per calendar day per ticker - do later steps
partition by ticker alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.schemas import BRONZE, PRICE_COLS, SILVER, VERSION_ORDER, names


def nan_to_null(df: DataFrame, cols=PRICE_COLS) -> DataFrame:
    """NaN prices become null, so null and NaN mean the same from here on."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def latest_full_batches(bronze: DataFrame) -> DataFrame:
    """Per ticker, the largest batch_id among its full-load rows."""
    return (
        bronze.filter(F.col("load_mode") == "full")
        .groupBy("ticker")
        .agg(F.max("batch_id").alias("full_from"))
    )


def effective_bronze(bronze: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Bronze rows readers honour: per ticker, batches from its latest full load onward.

    A ticker without full-load rows keeps everything. Values, NaN and repeats are
    untouched. ``marks``: the latest full batches, where the caller says how they are joined.
    """
    marks = latest_full_batches(bronze) if marks is None else marks
    kept = bronze.join(marks, "ticker", "left").filter(
        F.col("full_from").isNull() | (F.col("batch_id") >= F.col("full_from"))
    )
    return kept.select(bronze.columns)


def version_winner(cols=("batch_id", *VERSION_ORDER)):
    # Struct comparison is field by field with null lowest, so max() is exactly
    # "newest batch, then greatest close, adj_close, open, high, low, volume".
    return F.max(F.struct(*[F.col(c) for c in cols]))


def dedupe_bars(honoured: DataFrame, keep_batch: bool = False) -> DataFrame:
    """One bar per (ticker, date): the newest batch's, ties broken on the values.

    Runs as a partial (map-side) aggregation on ``(ticker, date)``.
    """
    clean = nan_to_null(honoured)
    won = clean.groupBy("ticker", "date").agg(version_winner().alias("w"))
    cols = [F.col("date")] + [F.col(f"w.{c}").alias(c) for c in ("open", "high", "low", "close", "adj_close", "volume")]
    cols.append(F.col("ticker"))
    if keep_batch:
        cols.append(F.col("w.batch_id").alias("batch_id"))
    return won.select(cols)


def silver(bronze: DataFrame) -> DataFrame:
    """The silver layer: honoured bronze, NaN as null, one bar per ticker and day."""
    return dedupe_bars(effective_bronze(bronze)).select(names(SILVER))


def silver_as_of_batch(bronze: DataFrame, as_of_batch: int) -> DataFrame:
    """Silver as it stood right after load batch ``as_of_batch``."""
    return silver(bronze.filter(F.col("batch_id") <= F.lit(as_of_batch)))


def compacted(bronze: DataFrame, keep_after: int) -> DataFrame:
    """Bronze with only those bars of batches up to ``keep_after`` that silver held right after that batch.

    They keep silver's values, their batch and load mode (full, where equal rows differ in
    it). Later batches stay as they are. So silver as of ``keep_after`` or any later batch is the same.
    """
    old = nan_to_null(effective_bronze(bronze.filter(F.col("batch_id") <= keep_after)))
    order = ["batch_id", *VERSION_ORDER, "is_full", "load_mode"]
    won = old.withColumn("is_full", F.col("load_mode") == "full").groupBy("ticker", "date").agg(version_winner(order).alias("w"))
    kept = won.select(*[F.col(c) if c in ("ticker", "date") else F.col(f"w.{c}").alias(c) for c in names(BRONZE)])
    return bronze.filter(F.col("batch_id") > keep_after).select(names(BRONZE)).unionByName(kept)


def valid_bars(silver_df: DataFrame) -> DataFrame:
    """Silver bars usable for modelling: those with a close."""
    return silver_df.filter(F.col("close").isNotNull())


def last_valid_dates(valid: DataFrame) -> DataFrame:
    return valid.groupBy("ticker").agg(F.max("date").alias("anchor_date"))


def trailing_history(valid: DataFrame, days: int = 3650) -> DataFrame:
    """Valid bars from each ticker's last valid date back ``days`` calendar days, inclusive.

    Anchored on the data, not on today. Input is deduplicated per ticker and day,
    so a ticker partition holds at most one row per calendar day of the data; the
    anchor is therefore a window over ``ticker``, which shares its exchange with
    the date-ordered feature windows downstream instead of recomputing silver for
    a separate per-ticker aggregate. The result holds at most ``days + 1`` rows
    per ticker.
    """
    anchor = F.max("date").over(Window.partitionBy("ticker"))
    kept = valid.withColumn("anchor_date", anchor).filter(
        F.col("date") >= F.date_sub(F.col("anchor_date"), days)
    )
    return kept.select(valid.columns)


def latest_bars(valid: DataFrame) -> DataFrame:
    """Per ticker: last valid date, its close, and the number of valid bars."""
    return valid.groupBy("ticker").agg(
        F.max("date").alias("max_date"),
        F.max_by("close", "date").alias("latest_close"),
        F.count(F.lit(1)).alias("bars"),
    )
