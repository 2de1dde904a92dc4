"""One forecast run over every ticker: gates, both models, fallback, forecast and metrics rows.

Per-ticker scalars are rows here, joined on ticker: a run forecasts any number
of tickers at once. Only the model fits run in Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast import messages as msg
from barcast.functions.dates import next_trading_day
from barcast.models.additive import fit_additive, predict_additive
from barcast.models.lstm import predict_lstm, train_lstm
from barcast.operators import bars, features, sequences, store
from barcast.operators.forecasts import ADDITIVE_MIN_ROWS, LSTM_MIN_FEATURE_ROWS, model_used
from barcast.schemas import FORECAST, METRICS, names


@dataclass
class RunOutput:
    forecasts: DataFrame
    metrics: DataFrame
    new_models: DataFrame


def _finite(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def additive_predictions(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Fit on each eligible ticker's history, predict at its target date.

    ``targets`` has ``ticker, target_date``. Returns ``ticker, yhat, fit_error``.
    """
    params = fit_additive(history.join(targets.select("ticker"), "ticker", "left_semi"))
    pred = predict_additive(params, targets, "target_date")
    return pred.select("ticker", "yhat", F.col("error").alias("fit_error"))


def lstm_predictions(feats: DataFrame, stored_models: DataFrame, run_id: int, seed: int = 0,
                     retrain: bool = False, epochs: int | None = None):
    """Reuse each ticker's newest usable stored model, train the rest, predict one step.

    Returns ``(predictions, new_models)``: predictions have ``ticker, lstm_forecast,
    lstm_fail``; new models are rows for the model store, stamped with ``run_id``.
    Training output is checkpointed so the fits run once and survive lost executors.
    """
    ranges = sequences.minmax_ranges(feats)
    scaled = sequences.scaled_closes(feats, ranges)
    eligible = ranges.filter(F.col("feature_rows") > LSTM_MIN_FEATURE_ROWS).select("ticker")
    newest = store.latest_stored_models(stored_models, with_weights=True)
    reusable = newest.filter(F.col("usable")).select("ticker", "weights", F.col("run_id").alias("model_run_id"))
    if retrain:
        reusable = reusable.limit(0)
    reuse = eligible.join(reusable, "ticker")
    to_train = eligible.join(reusable.select("ticker"), "ticker", "left_anti")
    kwargs = {} if epochs is None else {"epochs": epochs}
    trained = train_lstm(scaled.join(to_train, "ticker", "left_semi"), ranges, seed, **kwargs).checkpoint()
    weights = reuse.select("ticker", "weights").unionByName(
        trained.filter(F.col("weights").isNotNull()).select("ticker", "weights")
    )
    inputs = (
        weights.join(sequences.last_sequences(scaled), "ticker")
        .join(ranges.select("ticker", F.col("train_min").alias("lo"), F.col("train_max").alias("hi")), "ticker")
    )
    preds = predict_lstm(inputs).select("ticker", "lstm_forecast", F.col("error").alias("lstm_fail"))
    failed_fits = trained.filter(F.col("weights").isNull()).select(
        "ticker", F.lit(None).cast("double").alias("lstm_forecast"), F.col("error").alias("lstm_fail")
    )
    new_models = trained.filter(F.col("weights").isNotNull()).select(
        "ticker", "seq_len", "units", "weights", "train_min", "train_max", "trained_through",
        F.lit(run_id).cast("long").alias("run_id"),
    )
    return preds.unionByName(failed_fits), new_models


def forecast_run(
    silver: DataFrame,
    stored_models: DataFrame,
    run_id: int,
    run_timestamp,
    days: int = 3650,
    seed: int = 0,
    retrain: bool = False,
    horizon: str = "trading",
    feats: DataFrame | None = None,
    epochs: int | None = None,
) -> RunOutput:
    """Forecast every ticker's next close with both models and the latest-close fallback.

    ``horizon='trading'`` predicts the additive model at the forecast date (the
    next weekday); ``'calendar'`` at the next calendar day, labelled with the
    forecast date all the same.
    """
    # History feeds the gates, the additive fit and the fallback; cut its lineage once.
    history = bars.trailing_history(bars.valid_bars(silver), days).checkpoint()
    feats = features.feature_rows(history).checkpoint() if feats is None else feats
    base = history.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("base_rows"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("latest_close"),
    )
    fcounts = feats.groupBy("ticker").agg(F.count(F.lit(1)).alias("feature_rows"))
    per_ticker = base.join(fcounts, "ticker", "left").withColumn(
        "feature_rows", F.coalesce("feature_rows", F.lit(0)).cast("long")
    ).withColumn("forecast_date", next_trading_day("last_date"))

    target = F.col("forecast_date") if horizon == "trading" else F.date_add("last_date", 1)
    targets = per_ticker.filter(F.col("base_rows") >= ADDITIVE_MIN_ROWS).select(
        "ticker", target.alias("target_date")
    )
    additive = additive_predictions(history, targets)
    lstm, new_models = lstm_predictions(feats, stored_models, run_id, seed, retrain, epochs)

    j = per_ticker.join(additive, "ticker", "left").join(lstm, "ticker", "left")
    add_gate = F.col("base_rows") >= ADDITIVE_MIN_ROWS
    lstm_gate = F.col("feature_rows") > LSTM_MIN_FEATURE_ROWS
    add_ok = add_gate & _finite(F.col("yhat"))
    lstm_ok = lstm_gate & _finite(F.col("lstm_forecast"))
    add_status = (
        F.when(~add_gate, msg.STATUS_TOO_FEW_ROWS).when(add_ok, msg.STATUS_ADDITIVE_OK).otherwise(msg.STATUS_FALLBACK)
    )
    lstm_status = (
        F.when(~lstm_gate, msg.STATUS_TOO_FEW_ROWS).when(lstm_ok, msg.STATUS_LSTM_OK).otherwise(msg.STATUS_FALLBACK)
    )
    add_error = (
        F.when(~add_gate, F.format_string(msg.ADDITIVE_GATE, F.col("base_rows")))
        .when(add_ok, F.lit(""))
        .otherwise(F.coalesce(F.nullif(F.col("fit_error"), F.lit("")), F.lit("additive prediction is not finite")))
    )
    lstm_error = (
        F.when(~lstm_gate, F.format_string(msg.LSTM_GATE, F.col("feature_rows")))
        .when(lstm_ok, F.lit(""))
        .otherwise(F.coalesce(F.nullif(F.col("lstm_fail"), F.lit("")), F.lit("LSTM prediction is not finite")))
    )
    scored = j.select(
        "*",
        add_status.alias("prophet_status"),
        add_error.alias("prophet_error"),
        lstm_status.alias("lstm_status"),
        lstm_error.alias("lstm_error"),
        F.when(add_ok, F.col("yhat")).otherwise(F.col("latest_close")).alias("prophet_forecast"),
        F.when(lstm_ok, F.col("lstm_forecast")).otherwise(F.col("latest_close")).alias("lstm_value"),
    ).withColumn("model_used", model_used(F.col("prophet_status"), F.col("lstm_status")))
    scored = scored.checkpoint()

    forecasts = scored.select(
        "forecast_date",
        "ticker",
        "prophet_forecast",
        F.col("lstm_value").alias("lstm_forecast"),
        F.col("latest_close").alias("latest_close_fallback"),
        "model_used",
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
    ).select(names(FORECAST))

    # Metrics cover every silver ticker, also those without a valid bar.
    silver_tickers = silver.select("ticker").distinct()
    m = silver_tickers.join(scored, "ticker", "left")
    metrics = m.select(
        "ticker",
        F.col("last_date").alias("max_date"),
        F.coalesce("base_rows", F.lit(0)).cast("long").alias("base_rows"),
        F.coalesce("feature_rows", F.lit(0)).cast("long").alias("feature_rows"),
        F.coalesce("prophet_status", F.lit(msg.STATUS_TOO_FEW_ROWS)).alias("prophet_status"),
        F.coalesce("prophet_error", F.lit(msg.ADDITIVE_GATE % 0)).alias("prophet_error"),
        F.coalesce("lstm_status", F.lit(msg.STATUS_TOO_FEW_ROWS)).alias("lstm_status"),
        F.coalesce("lstm_error", F.lit(msg.LSTM_GATE % 0)).alias("lstm_error"),
        F.coalesce("model_used", F.lit(msg.MODEL_FALLBACK)).alias("model_used"),
        F.lit(run_id).cast("long").alias("run_id"),
    ).select(names(METRICS))
    return RunOutput(forecasts, metrics, new_models)
