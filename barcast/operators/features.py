"""Lag and moving-average features over each ticker's trailing history.

Windows are partitioned by ticker and ordered by date. They run on trailing
history, which holds at most ``days + 1`` rows per ticker, so no window
partition grows with the data. Rows count, not days: gaps are never filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.schemas import FEATURE_COLS, FEATURES

LAGS = (1, 2, 3)
MOVING_AVERAGES = (5, 10)


def by_date():
    """Each ticker's rows in date order."""
    return Window.partitionBy("ticker").orderBy("date")


def add_lags(history: DataFrame, lags=LAGS, col: str = "close", window=None) -> DataFrame:
    """``lag_n``: the close ``n`` rows earlier; null at the start of the series."""
    w = by_date() if window is None else window
    return history.withColumns({f"lag_{n}": F.lag(col, n).over(w) for n in lags})


def add_moving_averages(history: DataFrame, sizes=MOVING_AVERAGES, col: str = "close", window=None) -> DataFrame:
    """``ma_n``: mean of the current and previous ``n - 1`` closes; null until ``n`` exist."""
    w = by_date() if window is None else window
    out = {}
    for n in sizes:
        frame = w.rowsBetween(1 - n, 0)
        out[f"ma_{n}"] = F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))
    return history.withColumns(out)


def history_features(history: DataFrame) -> DataFrame:
    """Every history row with its lags and averages, warm-up rows included."""
    return history.transform(add_lags).transform(add_moving_averages)


def complete_flag() -> F.Column:
    """True when none of the 13 feature-table columns is null."""
    flag = F.lit(True)
    for c in FEATURE_COLS:
        flag = flag & F.col(c).isNotNull()
    return flag


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows where none of the 13 feature-table columns is null."""
    return df.dropna(how="any", subset=FEATURE_COLS)


def conform_features(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType) for f in FEATURES.fields])


def feature_rows(history: DataFrame) -> DataFrame:
    """The gold feature table: complete rows only, typed even when empty.

    Incomplete rows are dropped after the windows, so a row dropped for, say, a
    null volume still feeds later lags and averages.
    """
    return history.transform(history_features).transform(complete_rows).transform(conform_features)


def published_values(wide: DataFrame, column: str = "close") -> DataFrame:
    """(series, date, value) of the economic series that stand as fields of a struct column.

    Null and NaN publish nothing; of a repeated date the largest value counts.
    """
    names = wide.schema[column].dataType.fieldNames()
    series = F.array(*[F.struct(F.lit(n).alias("series"), F.col(column).getField(n).cast("double").alias("value")) for n in names])
    rows = wide.select("date", F.inline(series)) if names else wide.select("date", F.lit("").alias("series"), F.lit(0.0).alias("value")).limit(0)
    return rows.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("series", "date").agg(F.max("value").alias("value"))


def add_macro(rows: DataFrame, published: DataFrame, series: list[str]) -> DataFrame:
    """Add ``macro``: each series' latest value published before the row's date, in order of the series' names.

    The dates of rows and of publications are merged, and every series carries its values forward
    over them, so the rows join on equal dates. That table has a line for each calendar day at most.
    """
    names = sorted(series, key=lambda name: name.encode())
    asked = rows.select("date").distinct().select("date", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("series"))
    merged = asked.withColumn("asked", F.lit(True)).join(published, ["series", "date"], "full")
    before = Window.partitionBy("series").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = merged.withColumn("known", F.last("value", ignorenulls=True).over(before)).filter("asked")
    of_day = known.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("series", "known"))).alias("values"))
    macro = F.coalesce(F.transform("values", lambda v: v["known"]), F.array().cast("array<double>"))
    return rows.join(of_day, "date", "left").select(*[rows[c] for c in rows.columns], macro.alias("macro"))
