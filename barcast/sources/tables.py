"""Reading the input tables: explicit schemas, required-column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast import schemas


class MissingColumnsError(ValueError):
    """A dataset lacks columns an operator requires."""


def require_columns(df: DataFrame, required, what: str = "input") -> DataFrame:
    """Fail, naming every missing column (names compare case-sensitively)."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"Missing required columns in {what}: {missing}")
    return df


def conform(df: DataFrame, schema: StructType, what: str = "input") -> DataFrame:
    """Check the schema's columns exist, then project and cast to it.

    Extra columns drop; a value that its type cannot hold becomes null.
    """
    require_columns(df, schemas.names(schema), what)
    return df.select([F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: StructType, what: str) -> DataFrame:
    """Scan a Parquet table, checking its own columns before typing them.

    The footer schema is read first so a missing column fails loudly instead of
    silently reading as nulls.
    """
    return conform(spark.read.parquet(path), schema, what)


class Tables:
    """The input tables of a folder holding one ``<name>.parquet`` per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def stream_pattern(self, name: str) -> str:
        """Glob a file stream watches for the table: its file and later drops beside it."""
        return f"{self.root}/{name}*.parquet"

    def bronze_bars(self) -> DataFrame:
        return read_parquet(self.spark, self.path("bronze_bars"), schemas.BRONZE, "bronze_bars")

    def symbols(self) -> DataFrame:
        return read_parquet(self.spark, self.path("symbols"), schemas.SYMBOLS, "symbols")

    def load_marks(self) -> DataFrame:
        return read_parquet(self.spark, self.path("load_marks"), schemas.LOAD_MARKS, "load_marks")

    def landed_quotes(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("landed_quotes"), schemas.LANDED_QUOTES, "landed_quotes"
        )

    def lstm_models(self) -> DataFrame:
        return read_parquet(self.spark, self.path("lstm_models"), schemas.LSTM_MODELS, "lstm_models")

    def forecast_history(self) -> DataFrame:
        return read_parquet(
            self.spark, self.path("forecast_history"), schemas.FORECAST_HISTORY, "forecast_history"
        )

    def wide_quotes(self) -> DataFrame:
        """Wide download: field names of its structs are tickers, so no fixed schema."""
        return self.spark.read.parquet(self.path("wide_quotes"))
