"""One linear model of the next close for all tickers, from gold features and economic series.

It learns the relative change to the next close, so tickers of any price, and those with little
history, share its coefficients. Inputs are lags and averages relative to the close, and
the economic series, centred and scaled; the fit is Spark ML's ridge regression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.dates import next_trading_day
from barcast.operators.features import by_date

PRICE_INPUTS = ("lag_1", "lag_2", "lag_3", "ma_5", "ma_10")
HOLDOUT_DAYS = 90
RIDGE = 0.002  # Spark ML divides it by the spread of the changes, some 0.02 a day
# Single bad prices must not steer the fit: changes beyond these count as these.
MOST_CHANGE, MOST_INPUT, MOST_DEVIATION = 0.2, 0.5, 4.0


def finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def _within(value: Column, most: float) -> Column:
    """The value held within +-``most``; 0 where there is none."""
    return F.coalesce(F.least(F.greatest(finite(value), F.lit(-most)), F.lit(most)), F.lit(0.0))


def usable(column: str) -> Column:
    return F.coalesce(finite(F.col(column)) != 0, F.lit(False))


def fit_changes(samples: DataFrame, series: int) -> Callable[[DataFrame], DataFrame]:
    """Learn from samples (features, ``macro`` with ``series`` values, ``target``); the result adds ``change`` to such rows.

    Without a usable sample no change is foreseen.
    """
    known = samples.filter(usable("close") & usable("target"))
    macro = [finite(F.col("macro")[i]) for i in range(series)]
    stats = known.agg(F.count(F.lit(1)), *[f(m) for m in macro for f in (F.avg, F.stddev_pop)]).first()
    if not stats[0]:
        return lambda rows: rows.withColumn("change", F.lit(0.0))
    inputs = [_within(F.try_divide(F.col(c), F.col("close")) - 1, MOST_INPUT) for c in PRICE_INPUTS]
    for value, mean, spread in zip(macro, stats[1::2], stats[2::2]):
        if spread:
            inputs.append(_within((value - mean) / spread, MOST_DEVIATION))
    vector = array_to_vector(F.array(*inputs))
    learned = known.select(vector.alias("inputs"), _within(F.col("target") / F.col("close") - 1, MOST_CHANGE).alias("label"))
    model = LinearRegression(featuresCol="inputs", predictionCol="foreseen", regParam=RIDGE, solver="normal").fit(learned)
    return lambda rows: model.transform(rows.withColumn("inputs", vector)).withColumn(
        "change", _within(F.col("foreseen"), MOST_CHANGE)).drop("inputs", "foreseen")


def pooled_forecasts(rows: DataFrame, latest: DataFrame, series: int) -> DataFrame:
    """Every ticker's next close by the pooled model, and its error on the latest ``HOLDOUT_DAYS`` days.

    ``rows`` are features with ``macro``, ``latest`` each ticker's latest bar. The errors are those of a second
    model that learned from older samples only; ``naive_mape`` is the error of expecting no change. A close that
    is not finite is replaced by the ticker's last finite one (or 0), so every forecast is finite.
    """
    ahead = by_date()
    so_far = ahead.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({
        "target": F.lead("close").over(ahead), "target_date": F.lead("date").over(ahead),
        "base": F.coalesce(F.last(finite(F.col("close")), ignorenulls=True).over(so_far), F.lit(0.0)),
    }).checkpoint()
    samples = rows.filter("target_date is not null")
    end = rows.agg(F.max("date")).first()[0]
    since = F.date_sub(F.lit(end).cast("date"), HOLDOUT_DAYS)

    held_out = samples.filter((F.col("target_date") > since) & usable("close") & usable("target"))
    judged = fit_changes(samples.filter(F.col("target_date") <= since), series)(held_out)

    def error(value: Column) -> Column:
        return F.avg(F.abs(value - F.col("target")) / F.abs("target"))

    record = judged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("holdout_rows"), error(F.col("close") * (1 + F.col("change"))).alias("mape"), error(F.col("close")).alias("naive_mape"))
    newest = fit_changes(samples, series)(rows.filter("target_date is null"))
    forecast = F.coalesce(finite(F.col("base") * (1 + F.col("change"))), F.col("base"))
    return newest.join(latest, "ticker").join(record, "ticker", "left").select(
        "ticker", next_trading_day("max_date").alias("forecast_date"), F.col("latest_close").alias("last_close"), forecast.alias("forecast"),
        F.coalesce("holdout_rows", F.lit(0)).cast("long").alias("holdout_rows"), "mape", "naive_mape")
