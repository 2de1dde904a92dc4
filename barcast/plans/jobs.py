"""The pipeline's jobs over a lake: ingest, silver, features, forecast, watermark commit.

Each job reads what the previous one wrote, and every write is repeatable: a
retried batch or run replaces its own partition, snapshots are replaced in
full, and the watermark is committed last, so a run that stops anywhere can
simply be run again with the same parameters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast import messages
from barcast.models import lstm_net
from barcast.models.holdout import retrained_models
from barcast.operators import bars, features, history, incremental, loads, splits, store
from barcast.operators.forecast_run import RunOutput, forecast_run
from barcast.schemas import FEATURES, SILVER, names
from barcast.sources.csv_export import sheet_reader
from barcast.sources.lake import Lake


class EmptyLayerError(RuntimeError):
    """A layer the next step needs has no usable rows."""


@dataclass
class IngestResult:
    plan: DataFrame
    batch: DataFrame
    watermarks: DataFrame
    rows_written: int


def ingest_bronze(lake: Lake, symbols: DataFrame, landed: DataFrame, as_of, batch_id: int,
                  days: int = loads.FULL_LOAD_DAYS, tickers=None, overlap_days: int = 0) -> IngestResult:
    """Load landed provider bars into bronze as batch ``batch_id``, per each ticker's plan.

    Presence ignores the batch's own rows, so a retry plans exactly like the first
    attempt and replaces its partition. Planning reads the catalogue of bronze, no bars. ``tickers`` forces a full reload of the
    listed tickers only (a repair); ``overlap_days`` re-reads that many days before
    each incremental start so late corrections win. An empty batch writes nothing, unless
    bronze holds rows of its id: then it takes their place. Returns the
    plan, the (checkpointed) batch and the new per-ticker watermark.
    """
    held = lake.catalogue()
    universe = symbols
    if tickers is not None:
        universe = symbols.filter(F.col("ticker").isin(list(tickers)))
        marks = lake.watermarks().limit(0)
    else:
        marks = lake.watermarks()
    # Without marks every listed ticker plans a full reload of the trailing window.
    plan = loads.plan_loads(
        universe, marks, held, as_of, days, ignore_batch=batch_id, overlap_days=overlap_days
    ).checkpoint()
    batch = loads.batch_rows(loads.scan_quotes(loads.quotes_in_range(landed, plan), plan), batch_id).checkpoint()
    rows = _store_batch(lake, held, batch, batch_id)
    return IngestResult(plan, batch, loads.next_watermarks(plan, batch), rows)


def _store_batch(lake: Lake, held: DataFrame, batch: DataFrame, batch_id: int) -> int:
    """Write a (checkpointed) batch with its catalogue entries and CSV copy; returns its number of rows."""
    rows, retried = batch.count(), not held.filter(F.col("batch_id") == batch_id).isEmpty()
    if rows or retried:
        lake.write_catalogue(batch_id, None)
        if rows:
            lake.write_bronze_batch(batch)
        else:
            lake.write_empty_batch(batch_id)
        lake.write_catalogue(batch_id, batch)
        lake.export_bronze(batch_id, batch, retried)
    return rows


def backfill_late_bars(lake: Lake, symbols: DataFrame, landed: DataFrame, as_of, batch_id: int) -> DataFrame:
    """Load, as batch ``batch_id``, bars that came or changed after their day was loaded; returns them.

    The id must be larger than all others. A retry replaces its batch; the watermark stays.
    """
    held = lake.catalogue()
    plan = loads.plan_loads(symbols, lake.watermarks(), held, as_of, ignore_batch=batch_id)
    silver = bars.silver(lake.bronze().filter(F.col("batch_id") != batch_id))
    batch = loads.batch_rows(loads.late_bars(landed, plan, silver), batch_id).checkpoint()
    _store_batch(lake, held, batch, batch_id)
    return batch


def restate_after_splits(lake: Lake, landed: DataFrame, batch_id: int) -> DataFrame:
    """Bring tickers with a share split to the provider's new scale; returns silver with each bar's ``factor``.

    Their restated bars become a full load under ``batch_id``, which must be larger than all
    others, so older batches no longer count. A retry replaces it; other tickers' bronze stays.
    """
    silver = bars.silver(lake.bronze().filter(F.col("batch_id") != batch_id))
    rows = splits.restated(silver, splits.split_factors(silver, landed)).checkpoint()
    batch = loads.batch_rows(rows.filter("factor <> 1").withColumn("load_mode", F.lit("full")), batch_id)
    _store_batch(lake, lake.catalogue(), batch, batch_id)
    return rows


def ingest_provider_files(lake: Lake, symbols: DataFrame, quotes: list[DataFrame], as_of, batch_id: int) -> IngestResult:
    """Load provider files with their own headers and text values, one frame per kind of file.

    Headers are mapped and numbers read before anything is written, so a missing column
    fails first.
    """
    bars_ = reduce(DataFrame.unionByName, [loads.normalize_columns(q) for q in quotes])
    return ingest_bronze(lake, symbols, bars_.withColumn("fetched_at", F.lit(None).cast("timestamp")), as_of, batch_id)


def compact_bronze(lake: Lake, keep_after: int) -> DataFrame:
    """Shrink batches up to ``keep_after`` to the bars that silver took from them; returns bronze."""
    lake.write_compacted_bronze(bars.compacted(lake.bronze(), keep_after))
    return lake.bronze()


def quarantine_quotes(lake: Lake, symbols: DataFrame, landed: DataFrame, as_of) -> DataFrame:
    """Write landed rows with a problem, and those without one, as two tables; returns the former."""
    judged = loads.quote_problems(landed, symbols, as_of).checkpoint()
    judged.filter("reason is null").drop("reason").write.mode("overwrite").parquet(lake.path("landed", "accepted"))
    judged.filter("reason is not null").write.mode("overwrite").parquet(lake.path("landed", "quarantine"))
    return lake.spark.read.schema(judged.schema).parquet(lake.path("landed", "quarantine"))


def build_silver(lake: Lake) -> DataFrame:
    """Rebuild silver from all of bronze and replace the snapshot; returns it read back."""
    # The ordered write samples its input before writing it; the checkpoint keeps
    # both passes from re-reading and re-deduplicating all of bronze.
    silver = bars.silver(lake.bronze()).select(names(SILVER)).checkpoint()
    lake.write_snapshot(silver, lake.silver_path)
    written = lake.silver()
    lake.export_copy(written, "silver")
    return written


def build_features(lake: Lake, days: int = 3650) -> DataFrame:
    """Rebuild the gold feature table from the silver snapshot; returns it read back.

    Fails when silver is empty, and with another message when no row has both a
    date and a close.
    """
    silver = lake.silver()
    if silver.isEmpty():
        raise EmptyLayerError(messages.SILVER_EMPTY)
    valid = bars.valid_bars(silver)
    if valid.isEmpty():
        raise EmptyLayerError(messages.SILVER_NO_VALID)
    feats = features.feature_rows(bars.trailing_history(valid, days)).select(names(FEATURES))
    lake.write_snapshot(feats, lake.features_path)
    written = lake.features()
    lake.export_copy(written, "features")
    return written


def build_macro_features(lake: Lake, wide: DataFrame) -> DataFrame:
    """Gold features and, with each row, the economic series as known the day before; returns the stored table."""
    feats = features.feature_rows(bars.trailing_history(bars.valid_bars(bars.silver(lake.bronze()))))
    rows = features.add_macro(feats, features.published_values(wide), wide.schema["close"].dataType.fieldNames())
    path = lake.path("gold", "macro_features")
    rows.write.mode("overwrite").parquet(path)
    return lake.spark.read.schema(rows.schema).parquet(path)


def update_features(lake: Lake, through: int | None = None, days: int = 3650) -> DataFrame:
    """Bring the incrementally kept feature table up to load batch ``through`` (default: the newest).

    Only bronze of batches after the last update is read; batch ids rise with every load.
    The first update builds the table. Each update is a version of its own, so a stop on
    the way leaves the last complete one in force. Returns the stored table.
    """
    built = lake.built_batches()
    new = lake.bronze()
    if built:
        new = new.filter(F.col("batch_id") > built[-1])
    if through is None:
        through = new.agg(F.max("batch_id")).first()[0]
    if through is not None and (not built or through > built[-1]):
        silver, feats = lake.built_layers()
        merged = incremental.merge_batches(silver, new.filter(F.col("batch_id") <= through)).checkpoint()
        lake.write_built(through, incremental.merged_silver(silver, merged),
                         incremental.merged_features(feats, merged, days))
    return lake.built_layers()[1]


def forecast_next_close(lake: Lake, run_id: int, run_timestamp, days: int = 3650, seed: int = 0,
                        retrain: bool = False, horizon: str = "trading") -> RunOutput:
    """Forecast every ticker from the silver and feature snapshots and record the run.

    Newly trained models are stored first (a failed save is logged in the metrics
    and does not stop the forecast), then the forecasts and metrics are written
    as partition ``run_id`` of their histories.
    """
    out = forecast_run(lake.silver(), lake.models(), run_id, run_timestamp, days, seed, retrain,
                       horizon, feats=lake.features())
    save_error = ""
    try:
        lake.write_models(out.new_models)
    except Exception as exc:  # keep forecasting when the model store is unavailable
        save_error = f"ERROR saving LSTM models: {exc}"
    metrics = out.metrics
    if save_error:
        metrics = metrics.withColumn(
            "lstm_error", F.when(F.col("lstm_error") == "", F.lit(save_error)).otherwise(F.col("lstm_error"))
        )
    with_run = out.forecasts.withColumn("run_id", F.lit(run_id).cast("long"))
    lake.write_forecasts(with_run)
    lake.write_metrics(metrics)
    stored = lake.forecast_history().filter(F.col("run_id") == run_id)
    lake.export_whole(stored, f"forecasts/run_id={run_id}")
    lake.export_whole(lake.metrics().filter(F.col("run_id") == run_id), f"metrics/run_id={run_id}")
    return RunOutput(stored.drop("run_id"), lake.metrics().filter(F.col("run_id") == run_id), out.new_models)


def publish_forecasts(lake: Lake, silver: DataFrame, symbols: DataFrame) -> DataFrame:
    """Write the forecast sheet for readers as one CSV file in place of the last one; returns it read back."""
    sheet = history.forecast_sheet(lake.forecast_history(), bars.valid_bars(silver), symbols).orderBy("ticker")
    path = lake.publish(sheet, "forecasts.csv")
    return sheet_reader(lake.spark, sheet.schema).csv(path)


def retrain_models(lake: Lake, feats: DataFrame, run_id: int) -> DataFrame:
    """Train every ticker's LSTM anew and store those that beat the stored model on held-out closes.

    The run's own models count as not stored, so a retry decides alike and replaces them.
    """
    stored = store.latest_stored_models(lake.models().filter(F.col("run_id") != run_id), with_weights=True)
    judged = retrained_models(feats, stored).checkpoint()
    new = judged.filter("promoted").select(
        "ticker", F.lit(lstm_net.SEQ_LEN).alias("seq_len"), F.lit(lstm_net.UNITS).alias("units"), "weights", "train_min", "train_max",
        "trained_through", F.lit(run_id).cast("long").alias("run_id"))
    lake.replace_models(run_id, new)
    return judged.select("ticker", "holdout_rows", "trained_through", "stored_run_id", "stored_rmse", "new_rmse", "promoted")


def commit_watermark(lake: Lake, ingest: IngestResult, run_id: int) -> DataFrame:
    """Store the run's watermark; planned tickers get their new mark, others keep theirs."""
    marks = loads.committed_marks(ingest.plan, ingest.batch, lake.watermarks(), run_id)
    lake.commit_watermarks(marks)
    return lake.watermarks()


@dataclass
class RefreshResult:
    forecasts: DataFrame
    watermarks: DataFrame


class StopAfter(RuntimeError):
    """Raised to stop a refresh after a given step (restart drills)."""


STEPS = ("ingest", "silver", "features", "forecast", "commit")


def daily_refresh(lake: Lake, symbols: DataFrame, landed: DataFrame, as_of, run_id: int, run_timestamp,
                  days: int = 3650, seed: int = 0, stop_after: str | None = None) -> RefreshResult:
    """Ingest, silver, gold features and forecasts in order, committing the watermark last.

    ``run_id`` is also the bronze batch id. A failure in any step leaves the
    watermark uncommitted, so rerunning with the same parameters repeats the load
    and replaces every partition the stopped run wrote.
    """
    def checkpoint(step: str) -> None:
        if stop_after == step:
            raise StopAfter(step)

    ingest = ingest_bronze(lake, symbols, landed, as_of, run_id, days)
    checkpoint("ingest")
    build_silver(lake)
    checkpoint("silver")
    build_features(lake, days)
    checkpoint("features")
    run = forecast_next_close(lake, run_id, run_timestamp, days, seed)
    checkpoint("forecast")
    marks = commit_watermark(lake, ingest, run_id)
    checkpoint("commit")
    return RefreshResult(run.forecasts, marks)
