"""Read-only audit, planning and model-input queries computed from the input tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; optional
keyword parameters default to the values in :mod:`barcast.plans.defaults`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import audit, bars, features, forecasts, history, loads
from barcast.plans import defaults
from barcast.sources.tables import Tables


def _history(t: Tables, days: int = defaults.HISTORY_DAYS) -> DataFrame:
    return bars.trailing_history(bars.valid_bars(bars.silver(t.bronze_bars())), days)


def _features(t: Tables) -> DataFrame:
    return features.feature_rows(_history(t))


# --- bronze audits -----------------------------------------------------------


def bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars bronze holds in conflicting versions, with the version silver kept."""
    return audit.bar_corrections(Tables(spark, tables_dir).bronze_bars())


def repeated_batch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retried load batches that wrote identical rows into bronze."""
    return audit.repeated_batch_rows(Tables(spark, tables_dir).bronze_bars())


def batch_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch row counts and approximate distinct tickers and bar keys."""
    return audit.batch_profile_approx(Tables(spark, tables_dir).bronze_bars())


def universe_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of symbols, watermarks, landed quotes and bronze know each ticker."""
    t = Tables(spark, tables_dir)
    return audit.universe_coverage(t.symbols(), t.load_marks(), t.landed_quotes(), t.bronze_bars())


def preview_bars(spark: SparkSession, tables_dir: str, n: int = defaults.PREVIEW_ROWS) -> DataFrame:
    """First and last ``n`` silver bars of every ticker."""
    return audit.preview_bars(bars.silver(Tables(spark, tables_dir).bronze_bars()), n)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-ticker row counts through raw bronze, honoured bronze, silver, history and features.

    Two passes: one over bronze counts raw and honoured rows together; one over
    silver counts silver rows, then flags history rows (the trailing window) and
    complete feature rows, with the feature windows partitioned by ticker and
    history flag so every silver row stays in the same pipeline.
    """
    from pyspark.sql import Window

    t = Tables(spark, tables_dir)
    bronze = t.bronze_bars()
    marks = bars.latest_full_batches(bronze)
    honoured = F.col("full_from").isNull() | (F.col("batch_id") >= F.col("full_from"))
    raw = bronze.select("ticker", "batch_id").join(marks, "ticker", "left").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count(F.when(honoured, 1)).alias("effective_rows")
    )
    silver = bars.silver(bronze)
    by_ticker = Window.partitionBy("ticker")
    anchor = F.max(F.when(F.col("close").isNotNull(), F.col("date"))).over(by_ticker)
    flagged = silver.withColumn(
        "in_history",
        F.col("close").isNotNull() & (F.col("date") >= F.date_sub(anchor, defaults.HISTORY_DAYS)),
    )
    ordered = Window.partitionBy("ticker", "in_history").orderBy("date")
    withf = features.add_moving_averages(features.add_lags(flagged, window=ordered), window=ordered)
    layered = withf.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count(F.when(F.col("in_history"), 1)).alias("base_rows"),
        F.count(F.when(F.col("in_history") & features.complete_flag(), 1)).alias("feature_rows"),
    )
    out = raw.join(layered, "ticker", "left")
    cols = ["bronze_rows", "effective_rows", "silver_rows", "base_rows", "feature_rows"]
    return out.select("ticker", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def watermark_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does each stored watermark agree with the last batch bronze holds for the ticker?"""
    t = Tables(spark, tables_dir)
    marks = loads.read_watermarks(t.load_marks()).select(
        "ticker", F.col("last_loaded_date").alias("watermark")
    )
    last = t.bronze_bars().groupBy("ticker").agg(
        F.max(F.struct("batch_id", "date")).alias("lb")
    )
    # The latest date within the last batch: max over (batch_id, date) pairs.
    last = last.select(
        "ticker", F.col("lb.batch_id").alias("last_batch_id"), F.col("lb.date").alias("last_batch_date")
    )
    j = marks.join(last, "ticker", "full")
    status = (
        F.when(F.col("last_batch_id").isNull(), "no_bronze")
        .when(F.col("watermark").isNull(), "no_watermark")
        .when(F.col("watermark") < F.col("last_batch_date"), "behind")
        .when(F.col("watermark") == F.col("last_batch_date"), "match")
        .otherwise("ahead")
    )
    return j.select("ticker", "watermark", "last_batch_id", "last_batch_date", status.alias("status"))


# --- load planning -------------------------------------------------------------


def read_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-ticker watermarks as dates; empty or null means none."""
    return loads.read_watermarks(Tables(spark, tables_dir).load_marks())


def bronze_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each universe ticker, whether bronze already holds bars for it."""
    t = Tables(spark, tables_dir)
    return loads.bronze_presence(t.symbols(), t.bronze_bars())


def plan_loads(
    spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF, days: int = defaults.HISTORY_DAYS
) -> DataFrame:
    """Each universe ticker's next load: full reload or incremental after its watermark."""
    t = Tables(spark, tables_dir)
    return loads.plan_loads(t.symbols(), t.load_marks(), t.bronze_bars(), as_of, days)


def scan_quotes(
    spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF, days: int = defaults.HISTORY_DAYS
) -> DataFrame:
    """Landed provider bars each ticker's plan asks for, with leniently parsed dates."""
    t = Tables(spark, tables_dir)
    plan = loads.plan_loads(t.symbols(), t.load_marks(), t.bronze_bars(), as_of, days)
    return loads.scan_quotes(t.landed_quotes(), plan).drop("load_mode")


def next_watermarks(
    spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF, batch_id: int = defaults.RUN_ID
) -> DataFrame:
    """Each planned ticker's new watermark after loading the batch."""
    t = Tables(spark, tables_dir)
    plan = loads.plan_loads(t.symbols(), t.load_marks(), t.bronze_bars(), as_of, ignore_batch=batch_id)
    batch = loads.batch_rows(loads.scan_quotes(t.landed_quotes(), plan), batch_id)
    return loads.next_watermarks(plan, batch)


def flatten_wide_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A multi-ticker wide download as long bars, one row per date and ticker."""
    return loads.flatten_wide_quotes(Tables(spark, tables_dir).wide_quotes())


# --- forecast history ------------------------------------------------------------


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current forecast per ticker and target date, ignoring retried duplicates."""
    return history.latest_forecasts(Tables(spark, tables_dir).forecast_history())


def model_usage_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tickers per run that used each model or fell back."""
    return history.model_usage_by_run(Tables(spark, tables_dir).forecast_history())


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of past forecasts against the closes that followed, per ticker and model."""
    t = Tables(spark, tables_dir)
    valid = bars.valid_bars(bars.silver(t.bronze_bars()))
    return history.forecast_accuracy(t.forecast_history(), valid)


def forecast_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A range around each ticker's newest forecasts, and how often such ranges held before."""
    t = Tables(spark, tables_dir)
    return history.forecast_ranges(t.forecast_history(), bars.valid_bars(bars.silver(t.bronze_bars())))


# --- model inputs and gates ---------------------------------------------------------


def model_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-count gates of the two models per ticker with history."""
    return forecasts.model_eligibility(_history(Tables(spark, tables_dir)))


def fallback_forecasts(
    spark: SparkSession, tables_dir: str, run_timestamp=defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Latest close as the next trading day's forecast, for every ticker with history."""
    return forecasts.fallback_forecasts(_history(Tables(spark, tables_dir)), run_timestamp)


def future_dates(spark: SparkSession, tables_dir: str, periods: int = defaults.FUTURE_PERIODS) -> DataFrame:
    """Calendar days after each ticker's last history date that the additive model predicts."""
    return forecasts.future_dates(_history(Tables(spark, tables_dir)), periods)


# --- stored models ---------------------------------------------------------------------


def replay_fallback_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every past load batch, the fallback forecast each ticker had right after it."""
    from barcast.operators import replay

    return replay.replay_fallback_forecasts(Tables(spark, tables_dir).bronze_bars())


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each target date's forecast moved between the first and last run that made it."""
    return history.forecast_revisions(Tables(spark, tables_dir).forecast_history())


def forecast_drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose newest forecast moved more than 5% from the previous run's, per model."""
    return history.forecast_drift_alerts(Tables(spark, tables_dir).forecast_history())


def bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays each ticker's silver bars skip (holidays, suspensions), in total and at most."""
    return audit.bar_gaps(bars.silver(Tables(spark, tables_dir).bronze_bars()))
