"""Readable CSV copies of a layer: one headered file per ticker, rows in date order."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barcast.sources import files

_PART = "_ticker_file"
PREFIX = "bars-"


def csv_writer(df: DataFrame):
    """Headered CSV that keeps white space around values."""
    return (
        df.write.mode("overwrite").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def sheet_writer(df: DataFrame):
    """CSV as spreadsheets read it: a quote inside a value is doubled."""
    return csv_writer(df).option("escape", '"')


def sheet_reader(spark: SparkSession, schema: StructType):
    """Reads what ``sheet_writer`` wrote, values of several lines included."""
    return (
        spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )


def write_by_ticker(df: DataFrame, dest: str, order=None) -> None:
    """Write a folder per ticker with its rows in date order.

    The prefix before each ticker keeps readers from taking a name such as "_X" for hidden.
    """
    if order is None:
        order = [c for c in ("date", "forecast_date") if c in df.columns][:1]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn(_PART, F.concat(F.lit(PREFIX), F.col("ticker"))).repartition(parts, _PART)
    csv_writer(dealt.sortWithinPartitions(_PART, *order)).partitionBy(_PART).csv(dest)


def export_csv(df: DataFrame, dest: str, order=None, threads: int = 16) -> list[str]:
    """Write ``df`` under ``dest`` as ``bars-<ticker>.csv`` files, replacing a previous export.

    Rows are shuffled by ticker into an explicit number of partitions (so adaptive
    execution cannot fold them into one task) and sorted within each task, so each
    ticker's file is written by one task in date order; the layer must be
    deduplicated per ticker and day (silver, features, forecasts), which bounds
    every file. Spark's partition folders are then flattened into plain file
    names: one listing call, then renames on a small thread pool. An empty layer
    gives one file holding only the header. Returns the written file names.
    """
    spark = df.sparkSession
    write_by_ticker(df, dest, order)
    found = files.glob_paths(spark, f"{dest}/{_PART}=*/*.csv")
    by_folder: dict[str, list[str]] = {}
    for path in found:
        folder, _, _ = path.rpartition("/")
        by_folder.setdefault(folder, []).append(path)

    def flatten(folder: str) -> str:
        paths = by_folder[folder]
        value = folder.rpartition("/")[2][len(_PART) + 1 :]
        if len(paths) != 1:
            raise RuntimeError(f"expected one CSV part for ticker {value}, found {len(paths)}")
        target = f"{value}.csv"
        files.rename(spark, paths[0], f"{dest}/{target}")
        files.delete_own(spark, folder)
        return target

    with ThreadPoolExecutor(max_workers=threads) as pool:
        written = list(pool.map(flatten, sorted(by_folder)))
    if not written:
        csv_writer(df.coalesce(1)).csv(dest)
        csvs = [n for n in files.list_names(spark, dest) if n.endswith(".csv")]
        for i, name in enumerate(csvs):
            target = "empty.csv" if i == 0 else f"empty-{i}.csv"
            files.rename(spark, f"{dest}/{name}", f"{dest}/{target}")
            written.append(target)
    for name in files.list_names(spark, dest):
        if name.startswith("_SUCCESS") or name.startswith("._SUCCESS"):
            files.delete_own(spark, f"{dest}/{name}")
    return written
