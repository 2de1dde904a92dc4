"""Forecast assembly: eligibility gates, fallback rows, model labels, run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast import messages as msg
from barcast.functions.dates import next_trading_day

ADDITIVE_MIN_ROWS = 20
LSTM_MIN_FEATURE_ROWS = 10  # strictly more than this many feature rows


def gate_counts(history: DataFrame) -> DataFrame:
    """Per ticker with history: its history rows and how many of them are complete feature rows.

    One pass: the feature windows run over the history and completeness is
    counted in the same aggregation.
    """
    from barcast.operators.features import complete_flag, history_features

    flagged = history_features(history).withColumn("complete", complete_flag())
    return flagged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("base_rows"),
        F.count(F.when(F.col("complete"), 1)).alias("feature_rows"),
    )


def model_eligibility(history: DataFrame) -> DataFrame:
    """Row-count gates per ticker with history.

    The additive model needs at least 20 history rows, the LSTM more than 10
    feature rows; a closed gate carries the fixed message with the count.
    """
    j = gate_counts(history)
    additive_ok = F.col("base_rows") >= ADDITIVE_MIN_ROWS
    lstm_ok = F.col("feature_rows") > LSTM_MIN_FEATURE_ROWS
    return j.select(
        "ticker",
        "base_rows",
        "feature_rows",
        additive_ok.alias("additive_ok"),
        lstm_ok.alias("lstm_ok"),
        F.when(additive_ok, F.lit("")).otherwise(F.format_string(msg.ADDITIVE_GATE, F.col("base_rows"))).alias(
            "additive_error"
        ),
        F.when(lstm_ok, F.lit("")).otherwise(F.format_string(msg.LSTM_GATE, F.col("feature_rows"))).alias(
            "lstm_error"
        ),
    )


def fallback_forecasts(history: DataFrame, run_timestamp) -> DataFrame:
    """The degraded forecast: each ticker's latest close for its next trading day."""
    last = history.groupBy("ticker").agg(
        F.max("date").alias("last_date"), F.max_by("close", "date").alias("latest_close")
    )
    return last.select(
        next_trading_day("last_date").alias("forecast_date"),
        "ticker",
        F.col("latest_close").alias("prophet_forecast"),
        F.col("latest_close").alias("lstm_forecast"),
        F.col("latest_close").alias("latest_close_fallback"),
        F.lit(msg.MODEL_FALLBACK).alias("model_used"),
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
    )


def model_used(additive_status: F.Column, lstm_status: F.Column) -> F.Column:
    """Which models succeeded; the two forecasts are never blended."""
    a = additive_status == msg.STATUS_ADDITIVE_OK
    lstm = lstm_status == msg.STATUS_LSTM_OK
    return (
        F.when(a & lstm, msg.MODEL_BOTH)
        .when(a, msg.MODEL_ADDITIVE)
        .when(lstm, msg.MODEL_LSTM)
        .otherwise(msg.MODEL_FALLBACK)
    )


def future_dates(history: DataFrame, periods: int = 1) -> DataFrame:
    """Calendar days after each ticker's last history date, one row per step."""
    last = history.groupBy("ticker").agg(F.max("date").alias("last_date"))
    steps = last.select("ticker", "last_date", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
    return steps.select("ticker", F.col("step").cast("int"), F.date_add("last_date", F.col("step")).alias("ds"))
