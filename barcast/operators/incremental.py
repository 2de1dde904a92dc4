"""Silver and the feature table brought up to date from new load batches alone.

Stored silver keeps each bar's winning ``batch_id``, so a later batch merges by the same
rule that deduplicates bronze. Features are redone from each ticker's first changed day.
What is known per ticker is broadcast, so stored layers are read without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators import bars, features
from barcast.schemas import SILVER, VERSION_ORDER, names

BAR = ["batch_id", *VERSION_ORDER]
WARM_UP = max(*features.LAGS, *(n - 1 for n in features.MOVING_AVERAGES))


def merge_batches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Every bar of the tickers in ``new`` as ``was`` (stored) and ``now`` (with the new batches).

    ``stored`` has the silver columns and ``batch_id``; ``new`` holds bronze rows of later
    batches. A full load retires its ticker's earlier bars: their ``now`` is null.
    """
    bar = F.struct(*BAR)
    tickers = new.groupBy("ticker").agg(F.max(F.when(F.col("load_mode") == "full", True)).alias("reloaded"))
    old = stored.join(F.broadcast(tickers), "ticker").select(
        "ticker", "date", bar.alias("was"), F.when(F.col("reloaded").isNull(), bar).alias("now")
    )
    # The newest version of a repeated bar wins in the same grouping that merges it with the stored one.
    latest = bars.nan_to_null(bars.effective_bronze(new, F.broadcast(bars.latest_full_batches(new))))
    added = latest.select("ticker", "date", F.lit(None).cast(old.schema["was"].dataType).alias("was"), bar.alias("now"))
    return old.unionByName(added).groupBy("ticker", "date").agg(F.max("was").alias("was"), F.max("now").alias("now"))


def merged_silver(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Stored silver with the merged tickers' bars in place of their old ones."""
    columns = [*names(SILVER), "batch_id"]
    current = merged.filter(F.col("now").isNotNull()).select("ticker", "date", "now.*").select(columns)
    others = stored.join(F.broadcast(merged.select("ticker").distinct()), "ticker", "left_anti").select(columns)
    return others.unionByName(current)


def merged_features(stored: DataFrame, merged: DataFrame, days: int) -> DataFrame:
    """Stored features with each merged ticker's rows redone from its first changed day.

    The nine bars before that day feed the redone rows' lags and averages. When the
    trailing window moves on, its first nine bars lose theirs and leave the table. When it
    moves back, older bars enter and the whole ticker is redone.
    """
    ticker, by_date = Window.partitionBy("ticker"), features.by_date()
    valid = F.col("now.close").isNotNull()
    values = [F.struct(*[F.col(f"{side}.{c}") for c in VERSION_ORDER]) for side in ("was", "now")]
    dated = merged.filter(F.col("date").isNotNull()).withColumns({
        "old_end": F.max(F.when(F.col("was.close").isNotNull(), F.col("date"))).over(ticker),
        "end": F.max(F.when(valid, F.col("date"))).over(ticker),
        "changed": F.min(F.when(~values[0].eqNullSafe(values[1]), F.col("date"))).over(ticker),
    })
    begin = F.date_sub("end", days)
    whole = F.col("old_end").isNull() | (F.col("end") < F.col("old_end"))
    redo_from = F.when(whole, begin).otherwise(F.coalesce("changed", F.date_add("end", 1)))
    history = dated.filter(valid & (F.col("date") >= begin)).select(
        "ticker", "date", *[F.col(f"now.{c}").alias(c) for c in VERSION_ORDER], redo_from.alias("redo_from"),
        F.row_number().over(by_date).alias("place"), F.coalesce(F.lead("date", WARM_UP).over(by_date), "end").alias("later"),
    ).checkpoint()

    spans = history.groupBy("ticker").agg(
        F.min(F.when(F.col("place") > WARM_UP, F.col("date"))).alias("warm_from"), F.first("redo_from").alias("redo_from"))
    spans = merged.select("ticker", F.lit(True).alias("merged")).distinct().join(spans, "ticker", "left")
    kept = stored.join(F.broadcast(spans), "ticker", "left").filter(
        F.col("merged").isNull() | ((F.col("date") >= F.col("warm_from")) & (F.col("date") < F.col("redo_from")))
    )
    redone = (
        history.filter((F.col("date") >= F.col("redo_from")) | (F.col("later") >= F.col("redo_from")))
        .transform(features.history_features)
        .filter(F.col("date") >= F.col("redo_from"))
        .transform(features.complete_rows)
    )
    return features.conform_features(kept).unionByName(features.conform_features(redone))
