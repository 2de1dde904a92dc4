"""Continuous ingest: landed provider bars streamed into an append-only bronze table.

The file sink keeps a commit log next to the data and the checkpoint records
source offsets, so a stopped stream restarted on the same checkpoint resumes
where it left off: every accepted input row is appended exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast import schemas
from barcast.functions.dates import lenient_quote_date
from barcast.plans import defaults
from barcast.session import new_run_dir
from barcast.sources.tables import Tables


def batch_id_from_fetch(fetched_at: F.Column) -> F.Column:
    """``yyyymmdd`` of the fetch day in UTC times 10000 plus ``hhmm``: never decreases with fetched_at."""
    minutes = F.floor(F.unix_seconds(fetched_at) / 60)
    day = F.date_from_unix_date(F.floor(minutes / 1440).cast("int"))
    of_day = F.pmod(minutes, F.lit(1440))
    number = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return (number.cast("long") * 10000 + F.floor(of_day / 60) * 100 + of_day % 60).cast("long")


def accepted_bars(quotes: DataFrame, as_of) -> DataFrame:
    """Quotes with a valid date on or before ``as_of``, as incremental bronze rows."""
    parsed = quotes.withColumn("bar_date", lenient_quote_date("date"))
    kept = parsed.filter(F.col("bar_date").isNotNull() & (F.col("bar_date") <= F.lit(as_of).cast("date")))
    return kept.select(
        F.col("bar_date").alias("date"),
        *schemas.BAR_VALUE_COLS,
        "ticker",
        F.lit("incremental").alias("load_mode"),
        batch_id_from_fetch(F.col("fetched_at")).alias("batch_id"),
    )


def start_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str, as_of,
                 files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from ``source`` (Parquet files of landed quotes) into ``sink``."""
    reader = spark.readStream.schema(schemas.LANDED_QUOTES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    bars = accepted_bars(reader.parquet(source), as_of)
    writer = (
        bars.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("batch_id")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(schemas.BRONZE).parquet(sink).select(schemas.names(schemas.BRONZE))


def stream_ingest_bronze(spark: SparkSession, tables_dir: str, as_of=defaults.AS_OF) -> DataFrame:
    """Landed quotes streamed into a new bronze table, with a restart in between.

    The second start finds every offset committed and appends nothing.
    """
    root = new_run_dir(spark, "stream-ingest")
    source = Tables(spark, tables_dir).stream_pattern("landed_quotes")
    for _ in range(2):
        query = start_ingest(spark, source, f"{root}/bronze", f"{root}/_checkpoint", as_of)
        query.awaitTermination()
    return read_sink(spark, f"{root}/bronze")


# Expected rows of the streamed ingest for the default as-of day, in DuckDB's
# dialect: accepted quotes as incremental bars, batch id from the fetch time (UTC).
STREAM_INGEST_BRONZE_SQL = f"""
WITH parsed AS (
  SELECT *, CASE WHEN (length(date) = 10 OR substr(date, 11, 1) IN (' ', 'T'))
      AND regexp_full_match(substr(date, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
     THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS bar_date
  FROM landed_quotes)
SELECT bar_date AS date, open, high, low, close, adj_close, volume, ticker, 'incremental' AS load_mode,
  CAST(strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d') AS BIGINT) * 10000
    + hour(fetched_at AT TIME ZONE 'UTC') * 100 + minute(fetched_at AT TIME ZONE 'UTC') AS batch_id
FROM parsed
WHERE bar_date IS NOT NULL AND bar_date <= DATE '{defaults.AS_OF.isoformat()}'
"""
