"""Explicit schemas of every dataset the engine reads or writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE_COLS = ["open", "high", "low", "close", "adj_close"]
BAR_VALUE_COLS = [*PRICE_COLS, "volume"]

# Order in which two versions of one bar from the same batch are ranked: the
# greater close wins, then adj_close, open, high, low and volume; null lowest.
VERSION_ORDER = ["close", "adj_close", "open", "high", "low", "volume"]


def _fields(spec):
    return [StructField(name, dtype, True) for name, dtype in spec]


_BAR = [
    ("date", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
    ("ticker", StringType()),
]

SILVER = StructType(_fields(_BAR))
BRONZE = StructType(_fields(_BAR + [("load_mode", StringType()), ("batch_id", LongType())]))
# What one load batch brought for one ticker.
CATALOGUE = StructType(
    _fields(
        [
            ("batch_id", LongType()),
            ("ticker", StringType()),
            ("rows", LongType()),
            ("first_date", DateType()),
            ("last_date", DateType()),
            ("full_load", BooleanType()),
        ]
    )
)
FEATURES = StructType(
    _fields(
        _BAR
        + [
            ("lag_1", DoubleType()),
            ("lag_2", DoubleType()),
            ("lag_3", DoubleType()),
            ("ma_5", DoubleType()),
            ("ma_10", DoubleType()),
        ]
    )
)
FEATURE_COLS = [f.name for f in FEATURES.fields]

SYMBOLS = StructType(
    _fields(
        [
            ("ticker", StringType()),
            ("exchange", StringType()),
            ("name", StringType()),
            ("currency", StringType()),
            ("listed_on", DateType()),
            ("active", BooleanType()),
        ]
    )
)

LOAD_MARKS = StructType(
    _fields([("ticker", StringType()), ("last_loaded_date", StringType()), ("run_id", LongType())])
)

LANDED_QUOTES = StructType(
    _fields(
        [
            ("ticker", StringType()),
            ("date", StringType()),
            ("open", DoubleType()),
            ("high", DoubleType()),
            ("low", DoubleType()),
            ("close", DoubleType()),
            ("adj_close", DoubleType()),
            ("volume", LongType()),
            ("fetched_at", TimestampType()),
        ]
    )
)

LSTM_MODELS = StructType(
    _fields(
        [
            ("ticker", StringType()),
            ("seq_len", IntegerType()),
            ("units", IntegerType()),
            ("weights", ArrayType(DoubleType())),
            ("train_min", DoubleType()),
            ("train_max", DoubleType()),
            ("trained_through", DateType()),
            ("run_id", LongType()),
        ]
    )
)

FORECAST = StructType(
    _fields(
        [
            ("forecast_date", DateType()),
            ("ticker", StringType()),
            ("prophet_forecast", DoubleType()),
            ("lstm_forecast", DoubleType()),
            ("latest_close_fallback", DoubleType()),
            ("model_used", StringType()),
            ("run_timestamp", TimestampType()),
        ]
    )
)
FORECAST_HISTORY = StructType(FORECAST.fields + [StructField("run_id", LongType(), True)])

METRICS = StructType(
    _fields(
        [
            ("ticker", StringType()),
            ("max_date", DateType()),
            ("base_rows", LongType()),
            ("feature_rows", LongType()),
            ("prophet_status", StringType()),
            ("prophet_error", StringType()),
            ("lstm_status", StringType()),
            ("lstm_error", StringType()),
            ("model_used", StringType()),
            ("run_id", LongType()),
        ]
    )
)

WATERMARKS = LOAD_MARKS


def names(schema):
    return [f.name for f in schema.fields]
