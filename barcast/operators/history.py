"""Queries over stored forecast history: current forecasts, model usage, accuracy."""

from __future__ import annotations

from bisect import insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from barcast.schemas import FORECAST_HISTORY, names

FORECAST_VALUE_COLS = ["prophet_forecast", "lstm_forecast", "latest_close_fallback", "model_used"]


def latest_forecasts(history: DataFrame) -> DataFrame:
    """One row per (ticker, forecast_date): the one from the largest run_id, then the latest
    run_timestamp; exact repeats collapse. Ties past that go to the greatest values."""
    cols = names(FORECAST_HISTORY)
    order = ["run_id", "run_timestamp", *FORECAST_VALUE_COLS]
    won = history.groupBy("ticker", "forecast_date").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("w")
    )
    return won.select(
        *[F.col(c) if c in ("ticker", "forecast_date") else F.col(f"w.{c}").alias(c) for c in cols]
    )


def last_write_per_run(history: DataFrame) -> DataFrame:
    """Per (ticker, run_id), only the row with the latest run_timestamp.

    A retried run may have left copies; exact repeats count once and ties past the
    timestamp go to the greatest values.
    """
    order = ["run_timestamp", "forecast_date", *FORECAST_VALUE_COLS]
    won = history.groupBy("ticker", "run_id").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("w")
    )
    return won.select(
        *[F.col(c) if c in ("ticker", "run_id") else F.col(f"w.{c}").alias(c) for c in names(FORECAST_HISTORY)]
    )


def model_usage_by_run(history: DataFrame) -> DataFrame:
    """Per run and model label: how many tickers used it and their share of the run."""
    per_run = last_write_per_run(history)
    counts = per_run.groupBy("run_id", "model_used").agg(
        F.count_distinct("ticker").alias("tickers")
    )
    totals = per_run.groupBy("run_id").agg(F.count_distinct("ticker").alias("run_tickers"))
    # One row per run: tiny, so a plain join.
    return counts.join(totals, "run_id").select(
        "run_id",
        "model_used",
        "tickers",
        (F.col("tickers") / F.col("run_tickers")).alias("share"),
    )


def forecast_accuracy(history: DataFrame, valid: DataFrame) -> DataFrame:
    """Error per ticker and model of past forecasts against the close that followed."""
    forecasts = last_write_per_run(history)
    actual = valid.select("ticker", F.col("date").alias("forecast_date"), F.col("close").alias("actual"))
    joined = forecasts.join(actual, ["ticker", "forecast_date"])
    long = joined.select(
        "ticker",
        "actual",
        F.inline(
            F.array(
                F.struct(F.lit("prophet").alias("model"), F.col("prophet_forecast").alias("value")),
                F.struct(F.lit("lstm").alias("model"), F.col("lstm_forecast").alias("value")),
                F.struct(F.lit("fallback").alias("model"), F.col("latest_close_fallback").alias("value")),
            )
        ),
    ).filter(F.col("value").isNotNull())
    err = F.col("value") - F.col("actual")
    return long.groupBy("ticker", "model").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))).alias("mape"),
        F.avg(err).alias("bias"),
    )


def forecast_revisions(history: DataFrame) -> DataFrame:
    """Per (ticker, forecast_date) forecast by more than one run: first and last run's values.

    Retried copies collapse to each run's last write first. Revisions are the last
    run's value minus the first run's, per model.
    """
    per_run = last_write_per_run(history)
    vals = F.struct("run_id", "prophet_forecast", "lstm_forecast")
    g = per_run.groupBy("ticker", "forecast_date").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by(vals, "run_id").alias("first"),
        F.max_by(vals, "run_id").alias("last"),
    ).filter(F.col("runs") > 1)
    return g.select(
        "ticker",
        "forecast_date",
        "runs",
        F.col("first.run_id").alias("first_run_id"),
        F.col("last.run_id").alias("last_run_id"),
        (F.col("last.prophet_forecast") - F.col("first.prophet_forecast")).alias("prophet_revision"),
        (F.col("last.lstm_forecast") - F.col("first.lstm_forecast")).alias("lstm_revision"),
    )


def forecast_drift_alerts(history: DataFrame, share: float = 0.05) -> DataFrame:
    """Per ticker and model, the newest run's forecast when it moved more than ``share``
    of the previous run's forecast.

    Retried copies collapse to each run's last write first. Only each ticker's two
    newest runs survive the ranking, and Spark applies that limit per partition before
    the ticker exchange, so the shuffle carries at most two rows per ticker and task.
    A model with no value (null or NaN) in either run, or a previous value of zero,
    raises no alert.
    """
    per_run = last_write_per_run(history)
    newest = Window.partitionBy("ticker").orderBy(F.col("run_id").desc())
    top2 = per_run.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= 2)
    vals = F.struct("run_id", "forecast_date", "prophet_forecast", "lstm_forecast")
    pairs = top2.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min_by(vals, "run_id").alias("prev"),
        F.max_by(vals, "run_id").alias("last"),
    ).filter(F.col("runs") == 2)
    long = pairs.select(
        "ticker",
        F.col("prev.run_id").alias("previous_run_id"),
        F.col("last.run_id").alias("last_run_id"),
        F.col("last.forecast_date").alias("forecast_date"),
        F.inline(
            F.array(
                F.struct(
                    F.lit("prophet").alias("model"),
                    F.col("prev.prophet_forecast").alias("previous_forecast"),
                    F.col("last.prophet_forecast").alias("last_forecast"),
                ),
                F.struct(
                    F.lit("lstm").alias("model"),
                    F.col("prev.lstm_forecast").alias("previous_forecast"),
                    F.col("last.lstm_forecast").alias("last_forecast"),
                ),
            )
        ),
    )
    change = (F.col("last_forecast") - F.col("previous_forecast")) / F.abs(F.col("previous_forecast"))
    return (
        long.filter(
            (F.col("previous_forecast") != 0)
            & ~F.isnan("previous_forecast")
            & ~F.isnan("last_forecast")
        )
        .withColumn("change", change)
        .filter(F.abs(F.col("change")) > F.lit(share))
        .select(
            "ticker", "model", "previous_run_id", "last_run_id", "forecast_date",
            "previous_forecast", "last_forecast", "change",
        )
    )


RANGES = StructType([
    StructField("ticker", StringType()), StructField("model", StringType()), StructField("forecast_date", DateType()),
    StructField("forecast", DoubleType()), StructField("low", DoubleType()), StructField("high", DoubleType()),
    StructField("tested", LongType()), StructField("held", DoubleType()),
])
LEAST_RATIOS = 10


def _range_of(ratios: list[float]) -> tuple[float, float] | None:
    """First and last of the middle four fifths of ascending ratios; None if they are too few."""
    n = len(ratios)
    return (ratios[-(-n // 10) - 1], ratios[-(-9 * n // 10) - 1]) if n >= LEAST_RATIOS else None


def _ranges(pdf: pd.DataFrame) -> pd.DataFrame:
    """One ticker and model: every forecast is held against the range of those before it."""
    earlier: list[float] = []
    tested = held = 0
    for row in pdf.sort_values("forecast_date").itertuples():
        span = _range_of(earlier)
        if row.newest:
            now = (row.forecast_date, row.forecast, *(r * row.forecast for r in span or (np.nan, np.nan)))
        if not np.isnan(row.ratio):
            if span:
                tested += 1
                held += span[0] <= row.ratio <= span[1]
            insort(earlier, row.ratio)
    values = [None if isinstance(v, float) and np.isnan(v) else v for v in now]
    out = pd.DataFrame([(pdf["ticker"].iloc[0], pdf["model"].iloc[0], *values, tested, held / tested if tested else None)], columns=RANGES.fieldNames())
    return out.astype({c: "float64" for c in ("forecast", "low", "high", "held")})


def forecast_ranges(history: DataFrame, valid: DataFrame) -> DataFrame:
    """A range around each ticker's newest forecasts that should hold the close four times in five.

    It spans the middle four fifths of the ratios of close and forecast on earlier dates; with
    fewer than ``LEAST_RATIOS`` there is none. ``tested`` past forecasts had a range, and the close lay
    inside in the share ``held``. Values that are missing, not finite or not above 0 are no forecasts.
    A ticker has at most one forecast per calendar day, so groups are bounded by the calendar.
    """
    latest = latest_forecasts(history)
    newest = latest.groupBy("ticker").agg(F.max(F.struct("run_id", "run_timestamp", "forecast_date"))["forecast_date"].alias("newest"))
    actual = valid.filter(~F.isnan("close") & (F.abs("close") < float("inf"))).select("ticker", F.col("date").alias("forecast_date"), "close")
    values = F.array(*[F.struct(F.lit(model).alias("model"), F.col(column).alias("value")) for model, column in SHEET_MODELS.items()])
    forecast = F.when((F.col("value") > 0) & (F.col("value") < float("inf")), F.col("value"))
    rows = latest.join(actual, ["ticker", "forecast_date"], "left").join(newest, "ticker").select(
        "ticker", "forecast_date", "close", F.col("forecast_date").eqNullSafe(F.col("newest")).alias("newest"), F.inline(values))
    rows = rows.select("ticker", "model", "forecast_date", "newest", forecast.alias("forecast"), (F.col("close") / forecast).alias("ratio"))
    return rows.groupBy("ticker", "model").applyInPandas(_ranges, RANGES)


SHEET_MODELS = {"fallback": "latest_close_fallback", "prophet": "prophet_forecast", "lstm": "lstm_forecast"}
TIED = 1e-9  # relative difference below which two errors count as equal


def forecast_sheet(history: DataFrame, valid: DataFrame, symbols: DataFrame) -> DataFrame:
    """One next-close number per ticker, from the model whose past forecasts came closest.

    A model's record is its mean absolute error over the dates that have a close. Models with
    equal records go in the order of SHEET_MODELS, the latest close first; it also stands where
    no model has a record. Values that are not finite take no part.
    """
    def finite(value: F.Column) -> F.Column:
        return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)

    latest = latest_forecasts(history)
    latest = latest.withColumns({column: finite(F.col(column)) for column in SHEET_MODELS.values() if column != "latest_close_fallback"})
    actual = valid.select("ticker", F.col("date").alias("forecast_date"), finite(F.col("close")).alias("close"))
    record = latest.join(actual, ["ticker", "forecast_date"]).groupBy("ticker").agg(
        *[F.avg(F.abs(finite(F.col(column)) - F.col("close"))).alias(f"{model}_error") for model, column in SHEET_MODELS.items()])
    newest = latest.groupBy("ticker").agg(
        F.max(F.struct("run_id", "run_timestamp", "forecast_date", *SHEET_MODELS.values())).alias("now")).select("ticker", "now.*")

    judged = newest.join(record, "ticker", "left")
    usable = {model: F.when(finite(F.col(column)).isNotNull(), F.col(f"{model}_error")) for model, column in SHEET_MODELS.items()}
    least = F.least(*usable.values())
    best = F.coalesce(*[F.when(error <= least * (1 + TIED), model) for model, error in usable.items()], F.lit("fallback"))
    judged = judged.withColumn("model", best)

    def of_model(columns: dict[str, str]) -> F.Column:
        return F.coalesce(*[F.when(F.col("model") == model, F.col(column)) for model, column in columns.items()])

    last = F.col("latest_close_fallback")
    named = symbols.groupBy("ticker").agg(F.max(F.struct("name", "currency")).alias("known"))
    return judged.withColumn("forecast", of_model(SHEET_MODELS)).join(named, "ticker", "left").select(
        "ticker", F.col("known.name").alias("name"), F.col("known.currency").alias("currency"), "forecast_date", "model", "forecast",
        of_model({model: f"{model}_error" for model in SHEET_MODELS}).alias("expected_error"), last.alias("last_close"),
        F.when(last != 0, F.col("forecast") / last - 1).alias("change"))
