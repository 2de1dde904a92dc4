"""Audits of the bronze layer: conflicting bar versions, retried batches, batch profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators import bars
from barcast.schemas import BAR_VALUE_COLS, BRONZE, PRICE_COLS, names


def bar_corrections(bronze: DataFrame) -> DataFrame:
    """Keys whose honoured bronze rows disagree on the bar values.

    versions counts distinct value tuples (null equal to null, NaN read as null);
    the kept version is the one silver keeps. Exact repeats alone never qualify.
    """
    honoured = bars.nan_to_null(bars.effective_bronze(bronze))
    tuple_ = F.struct(*[F.col(c) for c in BAR_VALUE_COLS])
    won = bars.version_winner()
    per_key = honoured.groupBy("ticker", "date").agg(
        F.size(F.collect_set(tuple_)).cast("long").alias("versions"),
        F.size(F.collect_set("batch_id")).cast("long").alias("batches"),
        won.alias("w"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return per_key.filter(F.col("versions") > 1).select(
        "ticker",
        "date",
        "versions",
        "batches",
        F.col("w.batch_id").alias("kept_batch_id"),
        F.col("w.close").alias("kept_close"),
        "min_close",
        "max_close",
    )


def repeated_batch_rows(bronze: DataFrame) -> DataFrame:
    """(ticker, batch) groups where a retried write left identical rows.

    Distinct rows compare all ten columns with NaN equal to NaN and null equal to
    null; Spark's grouping already treats both that way.
    """
    all_cols = names(BRONZE)
    distinct_rows = bronze.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies"))
    per_group = distinct_rows.groupBy("ticker", "batch_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_group.withColumn("repeated", F.col("rows") - F.col("distinct_rows")).filter(
        F.col("repeated") > 0
    )


def batch_profile_approx(bronze: DataFrame) -> DataFrame:
    """Per batch: rows, distinct tickers, distinct (ticker, date) keys and date range.

    Cheap enough for a huge bronze layer and exact: the first aggregation runs
    per (batch, ticker) with map-side combine, keeping the set of dates the
    ticker has in the batch - bounded by the calendar span, never by the row
    count - and the second sums those small rows per batch. Sketches such as
    HyperLogLog miss by one on tiny batches, which is a large relative error.
    """
    per_ticker = bronze.groupBy("batch_id", "ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("date")).alias("keys"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return per_ticker.groupBy("batch_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("tickers_approx"),
        F.sum("keys").cast("long").alias("keys_approx"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def universe_coverage(symbols: DataFrame, marks: DataFrame, landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Which datasets know each ticker, from one union and one aggregation."""

    def flags(df: DataFrame, which: str, active=None) -> DataFrame:
        cols = {n: F.lit(n == which) for n in ("in_symbols", "in_marks", "in_landed", "in_bronze")}
        return df.select(
            "ticker",
            *[v.alias(k) for k, v in cols.items()],
            (active if active is not None else F.lit(None).cast("boolean")).alias("active"),
        )

    unioned = (
        flags(symbols, "in_symbols", F.col("active"))
        .unionByName(flags(marks.select("ticker"), "in_marks"))
        .unionByName(flags(landed.select("ticker"), "in_landed"))
        .unionByName(flags(bronze.select("ticker"), "in_bronze"))
    )
    return unioned.groupBy("ticker").agg(
        F.bool_or("in_symbols").alias("in_symbols"),
        F.bool_or("in_marks").alias("in_marks"),
        F.bool_or("in_landed").alias("in_landed"),
        F.bool_or("in_bronze").alias("in_bronze"),
        F.max("active").alias("active"),
    )


def preview_bars(silver_df: DataFrame, n: int = 5) -> DataFrame:
    """Each ticker's ``n`` earliest ('head') and ``n`` latest ('tail') silver bars.

    Ranked with row_number; Spark turns ``rank <= n`` into a per-partition group
    limit before the shuffle, so only ``2n`` rows per ticker move.
    """
    value_cols = ["date", *PRICE_COLS, "volume"]
    out = None
    for side, order in (("head", F.col("date").asc()), ("tail", F.col("date").desc())):
        w = Window.partitionBy("ticker").orderBy(order)
        ranked = (
            silver_df.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("ticker", F.lit(side).alias("side"), F.col("rank").cast("int"), *value_cols)
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def bar_gaps(silver_df: DataFrame) -> DataFrame:
    """Per ticker: weekdays without a bar between its first and last bar, and the longest run.

    Gaps (holidays, suspensions) are never filled, so this shows where lags and
    averages span more than one trading day. A lag over each ticker's dates
    (at most one row per calendar day) finds consecutive bars; weekday counts come
    from arithmetic, not from expanding the dates.
    """
    from barcast.functions.dates import weekdays_through

    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("date").over(w)
    gap = weekdays_through(F.date_sub(F.col("date"), 1)) - weekdays_through(prev)
    steps = silver_df.select("ticker", "date", F.when(prev.isNotNull(), gap).alias("gap"))
    return steps.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("missing_weekdays"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )
