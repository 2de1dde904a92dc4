"""Runnable jobs over the input tables: each builds a fresh lake on top of them.

The lake lives in a new folder under ``spark.checkpoint.dir`` and treats the
input tables as already stored, so nothing is copied: the jobs add bronze
batches, snapshots, forecasts, metrics, models and the watermark beside them.
Each function takes ``(spark, tables_dir)`` plus optional parameters and
returns what the job leaves behind, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import schemas
from barcast.functions.dates import next_trading_day
from barcast.models import pooled
from barcast.models.additive import fit_additive as fit_additive_params
from barcast.models.holdout import tuned_settings
from barcast.models.lstm import predict_lstm
from barcast.operators import bars, features, forecasts, sequences, store
from barcast.operators.forecast_run import additive_predictions, lstm_predictions
from barcast.plans import defaults, jobs
from barcast.session import new_run_dir
from barcast.sources.lake import Lake
from barcast.sources.tables import Tables


def open_lake(spark: SparkSession, tables_dir: str, name: str) -> tuple[Lake, Tables]:
    tables = Tables(spark, tables_dir)
    return Lake(spark, new_run_dir(spark, name), base=tables), tables


# --- ingest ----------------------------------------------------------------------------


def ingest_bronze(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF,
                  batch_id: int = defaults.RUN_ID) -> DataFrame:
    """Bronze after loading the landed quotes as batch ``batch_id``."""
    lake, t = open_lake(spark, tables_dir, "ingest")
    jobs.ingest_bronze(lake, t.symbols(), t.landed_quotes(), as_of, batch_id)
    return lake.bronze()


def retry_ingest_batch(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF,
                       batch_id: int = defaults.RUN_ID) -> DataFrame:
    """Bronze after an ingest was run, stopped before committing, and run again."""
    lake, t = open_lake(spark, tables_dir, "retry-ingest")
    jobs.ingest_bronze(lake, t.symbols(), t.landed_quotes(), as_of, batch_id)
    jobs.ingest_bronze(lake, t.symbols(), t.landed_quotes(), as_of, batch_id)
    return lake.bronze()


def full_reload_tickers(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF,
                        batch_id: int = defaults.RUN_ID, tickers=defaults.RELOAD_TICKERS) -> DataFrame:
    """Bronze after reloading the listed tickers' last ten years in full."""
    lake, t = open_lake(spark, tables_dir, "full-reload")
    jobs.ingest_bronze(lake, t.symbols(), t.landed_quotes(), as_of, batch_id, tickers=tickers)
    return lake.bronze()


def backfill_late_bars(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF,
                       batch_id: int = defaults.RUN_ID) -> DataFrame:
    """Bars that came late, lacked a close or were revised after their day was loaded, as loaded now."""
    lake, t = open_lake(spark, tables_dir, "backfill")
    return jobs.backfill_late_bars(lake, t.symbols(), t.landed_quotes(), as_of, batch_id)


def bronze_catalogue(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF,
                     batch_id: int = defaults.RUN_ID) -> DataFrame:
    """What every load batch brought per ticker, after loading the landed quotes as batch ``batch_id``."""
    lake, t = open_lake(spark, tables_dir, "catalogue")
    jobs.ingest_bronze(lake, t.symbols(), t.landed_quotes(), as_of, batch_id)
    return lake.catalogue()


def compact_bronze(spark: SparkSession, tables_dir: str, keep_after: int = defaults.KEEP_AFTER) -> DataFrame:
    """Bronze after its batches up to ``keep_after`` were shrunk to the bars that silver uses."""
    lake, _ = open_lake(spark, tables_dir, "compact")
    return jobs.compact_bronze(lake, keep_after)


def quarantine_quotes(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Landed quotes that a load could not use or should not trust, with the reason."""
    lake, t = open_lake(spark, tables_dir, "quarantine")
    return jobs.quarantine_quotes(lake, t.symbols(), t.landed_quotes(), as_of)


# --- layers ----------------------------------------------------------------------------


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver snapshot rebuilt from all of bronze, read back after writing."""
    lake, _ = open_lake(spark, tables_dir, "silver")
    return jobs.build_silver(lake)


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold feature snapshot rebuilt from a fresh silver, read back after writing."""
    lake, _ = open_lake(spark, tables_dir, "features")
    jobs.build_silver(lake)
    return jobs.build_features(lake)


def export_layer_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver exported as one headered CSV per ticker, read back from the files."""
    lake, _ = open_lake(spark, tables_dir, "export")
    lake.export(jobs.build_silver(lake), "silver")
    return spark.read.schema(schemas.SILVER).option("header", True).csv(lake.readable_path("silver"))


def incremental_features(spark: SparkSession, tables_dir: str,
                         last_batch: int = defaults.LAST_BUILT_BATCH) -> DataFrame:
    """Gold features built through ``last_batch``, then brought up to date from later batches alone."""
    lake, _ = open_lake(spark, tables_dir, "incremental")
    jobs.update_features(lake, through=last_batch)
    return jobs.update_features(lake)


def macro_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold features with the economic series of ``wide_quotes``, as known before each bar's day."""
    lake, t = open_lake(spark, tables_dir, "macro")
    return jobs.build_macro_features(lake, t.wide_quotes())


# --- forecasting -----------------------------------------------------------------------------


def _forecast_lake(spark: SparkSession, tables_dir: str, name: str, run_id: int, run_timestamp):
    lake, _ = open_lake(spark, tables_dir, name)
    jobs.build_silver(lake)
    jobs.build_features(lake)
    return lake, jobs.forecast_next_close(lake, run_id, run_timestamp)


def forecast_next_close(spark: SparkSession, tables_dir: str, run_id: int = defaults.RUN_ID,
                        run_timestamp=defaults.RUN_TIMESTAMP) -> DataFrame:
    """Each ticker's next-close forecast from both models, with the latest-close fallback."""
    _, run = _forecast_lake(spark, tables_dir, "forecast", run_id, run_timestamp)
    return run.forecasts


def run_metrics(spark: SparkSession, tables_dir: str, run_id: int = defaults.RUN_ID,
                run_timestamp=defaults.RUN_TIMESTAMP) -> DataFrame:
    """Per-ticker metrics row of a forecast run, read back from the metrics history."""
    _, run = _forecast_lake(spark, tables_dir, "metrics", run_id, run_timestamp)
    return run.metrics


def append_forecasts(spark: SparkSession, tables_dir: str, run_id: int = defaults.RUN_ID,
                     run_timestamp=defaults.RUN_TIMESTAMP) -> DataFrame:
    """Forecast history after appending one run's fallback forecasts as partition ``run_id``."""
    lake, t = open_lake(spark, tables_dir, "append-forecasts")
    history = bars.trailing_history(bars.valid_bars(bars.silver(t.bronze_bars())), defaults.HISTORY_DAYS)
    rows = forecasts.fallback_forecasts(history, run_timestamp).withColumn("run_id", F.lit(run_id).cast("long"))
    lake.write_forecasts(rows)
    lake.export_whole(lake.forecast_history().filter(F.col("run_id") == run_id), f"forecasts/run_id={run_id}")
    return lake.forecast_history()


def daily_refresh(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF, run_id: int = defaults.RUN_ID,
                  run_timestamp=defaults.RUN_TIMESTAMP) -> DataFrame:
    """The whole run - ingest, silver, features, forecasts, watermark - returning its forecasts."""
    lake, t = open_lake(spark, tables_dir, "refresh")
    return jobs.daily_refresh(lake, t.symbols(), t.landed_quotes(), as_of, run_id, run_timestamp).forecasts


def commit_watermark(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF, run_id: int = defaults.RUN_ID,
                     run_timestamp=defaults.RUN_TIMESTAMP) -> DataFrame:
    """The watermark a complete run commits, read back from storage."""
    lake, t = open_lake(spark, tables_dir, "commit")
    return jobs.daily_refresh(lake, t.symbols(), t.landed_quotes(), as_of, run_id, run_timestamp).watermarks


def resume_daily_refresh(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF,
                         run_id: int = defaults.RUN_ID, run_timestamp=defaults.RUN_TIMESTAMP,
                         stop_after: str = "forecast") -> DataFrame:
    """Committed watermark after a refresh stopped after ``stop_after`` and was run again."""
    lake, t = open_lake(spark, tables_dir, "resume")
    try:
        jobs.daily_refresh(lake, t.symbols(), t.landed_quotes(), as_of, run_id, run_timestamp,
                           stop_after=stop_after)
    except jobs.StopAfter:
        pass
    return jobs.daily_refresh(lake, t.symbols(), t.landed_quotes(), as_of, run_id, run_timestamp).watermarks


def publish_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast sheet, one number per ticker from the model with the best record, read back from its CSV file."""
    lake, t = open_lake(spark, tables_dir, "publish")
    return jobs.publish_forecasts(lake, bars.silver(t.bronze_bars()), t.symbols())


# --- models ----------------------------------------------------------------------------------


def _history_and_features(t: Tables, tickers: DataFrame | None = None):
    """Trailing history and feature rows, each checkpointed once to the shared work folder.

    Model queries derive ranges, sequences, counts and dates from both; the
    checkpoints cut the lineage so silver and the windows run once.
    """
    bronze = t.bronze_bars()
    if tickers is not None:
        bronze = bronze.join(tickers, "ticker", "left_semi")
    history = bars.trailing_history(bars.valid_bars(bars.silver(bronze)), defaults.HISTORY_DAYS).checkpoint()
    return history, features.feature_rows(history).checkpoint()


def fit_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive-model parameters per ticker with at least 20 history rows."""
    history, _ = _history_and_features(Tables(spark, tables_dir))
    counts = history.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    eligible = counts.filter(F.col("n") >= forecasts.ADDITIVE_MIN_ROWS).select("ticker")
    return fit_additive_params(history.join(eligible, "ticker", "left_semi"))


def additive_next_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The additive model's close for each eligible ticker's forecast date."""
    history, _ = _history_and_features(Tables(spark, tables_dir))
    last = history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("latest_close"),
    ).filter(F.col("n") >= forecasts.ADDITIVE_MIN_ROWS)
    targets = last.select("ticker", next_trading_day("last_date").alias("target_date"))
    pred = additive_predictions(history, targets)
    return targets.join(pred, "ticker").select(
        "ticker", F.col("target_date").alias("forecast_date"), F.col("yhat").alias("prophet_forecast"),
        F.when(F.col("yhat").isNotNull(), "success").otherwise("fallback").alias("status"),
        F.col("fit_error").alias("error"),
    )


def train_lstm(spark: SparkSession, tables_dir: str, run_id: int = defaults.RUN_ID) -> DataFrame:
    """Train and store an LSTM for every eligible ticker without a usable stored one."""
    lake, t = open_lake(spark, tables_dir, "train-lstm")
    _, feats = _history_and_features(t)
    _, new_models = lstm_predictions(feats, lake.models(), run_id)
    lake.write_models(new_models)
    return lake.models().filter(F.col("run_id") == run_id)


def lstm_next_close(spark: SparkSession, tables_dir: str, run_id: int = defaults.RUN_ID) -> DataFrame:
    """Each eligible ticker's one-step LSTM forecast, reusing or training its model."""
    t = Tables(spark, tables_dir)
    history, feats = _history_and_features(t)
    preds, _ = lstm_predictions(feats, t.lstm_models(), run_id)
    last = history.groupBy("ticker").agg(F.max("date").alias("last_date"))
    return preds.join(last, "ticker").select(
        "ticker", next_trading_day("last_date").alias("forecast_date"), "lstm_forecast",
        F.col("lstm_fail").alias("error"),
    )


def stored_model_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-close prediction of every reusable stored model, in current price units.

    Silver and features are built only for the tickers that have such a model.
    """
    t = Tables(spark, tables_dir)
    usable = store.latest_stored_models(t.lstm_models(), with_weights=True).filter(F.col("usable"))
    history, feats = _history_and_features(t, usable.select("ticker"))
    ranges = sequences.minmax_ranges(feats)
    long_enough = ranges.filter(F.col("feature_rows") > forecasts.LSTM_MIN_FEATURE_ROWS)
    inputs = (
        usable.select("ticker", "weights")
        .join(long_enough.select("ticker", F.col("train_min").alias("lo"), F.col("train_max").alias("hi")), "ticker")
        .join(sequences.last_sequences(sequences.scaled_closes(feats, ranges)), "ticker")
    )
    last = history.groupBy("ticker").agg(F.max("date").alias("max_date"))
    return (
        predict_lstm(inputs)
        .join(usable.select("ticker", F.col("run_id").alias("model_run_id")), "ticker")
        .join(last, "ticker")
        .select("ticker", next_trading_day("max_date").alias("forecast_date"), "model_run_id", "lstm_forecast")
    )


def retrain_models(spark: SparkSession, tables_dir: str, run_id: int = defaults.RUN_ID) -> DataFrame:
    """New LSTMs against the stored ones on held-out closes; the better new ones are stored."""
    lake, t = open_lake(spark, tables_dir, "retrain")
    return jobs.retrain_models(lake, _history_and_features(t)[1], run_id)


def tune_lstm(spark: SparkSession, tables_dir: str, units=defaults.TUNED_UNITS, epochs=defaults.TUNED_EPOCHS) -> DataFrame:
    """Every ticker's held-out error for each LSTM size and training length, the best one marked."""
    return tuned_settings(_history_and_features(Tables(spark, tables_dir))[1], list(units), list(epochs))


def pooled_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker's next close by one model learned from all tickers and the economic series."""
    t = Tables(spark, tables_dir)
    history, feats = _history_and_features(t)
    wide = t.wide_quotes()
    series = wide.schema["close"].dataType.fieldNames()
    rows = features.add_macro(feats, features.published_values(wide), series)
    return pooled.pooled_forecasts(rows, bars.latest_bars(history), len(series))


def walk_forward_backtest(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Both models re-run at each ticker's monthly cut-offs, scored against the next close."""
    from barcast.operators.backtest import walk_forward_backtest as backtest

    history, feats = _history_and_features(Tables(spark, tables_dir))
    return backtest(history, feats, seed)


def backtest_scores(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Per ticker and model, the walk-forward backtest's error against the next close."""
    from barcast.operators.backtest import backtest_scores as scores

    return scores(walk_forward_backtest(spark, tables_dir, seed))
