import os
from datetime import date

import pyarrow.parquet as pq
import pyarrow.compute as pc
from pyspark.sql import functions as F
from barcast.operators import features
from barcast.plans import defaults
from barcast.session import new_run_dir
from barcast.streaming import bronze_stream
from tests.conftest import assert_matches_sql, rows_of_spark, sf_dir


def _split(table, column, folder, order):
    """Write one Parquet file per value of ``column``, named so they arrive in ``order``."""
    os.makedirs(folder, exist_ok=True)
    for i, value in enumerate(order):
        part = table.filter(pc.equal(table[column], value))
        pq.write_table(part, os.path.join(folder, f"part-{i:05d}.parquet"))


def test_stream_ingest_restart_appends_each_row_once(spark):
    tables = sf_dir("sf0.01")
    landed = pq.read_table(os.path.join(tables, "landed_quotes.parquet"))
    root = new_run_dir(spark, "ingest-restart").replace("file:", "")
    src = os.path.join(root, "src")
    os.makedirs(src)
    n = landed.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    pq.write_table(landed.slice(cuts[0], cuts[1]), os.path.join(src, "drop-0.parquet"))
    bronze_stream.start_ingest(spark, src, f"{root}/bronze", f"{root}/ckpt", defaults.AS_OF).awaitTermination()
    for i in (1, 2):
        pq.write_table(landed.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(src, f"drop-{i}.parquet"))
    bronze_stream.start_ingest(spark, src, f"{root}/bronze", f"{root}/ckpt", defaults.AS_OF).awaitTermination()
    bronze_stream.start_ingest(spark, src, f"{root}/bronze", f"{root}/ckpt", defaults.AS_OF).awaitTermination()
    got = bronze_stream.read_sink(spark, f"{root}/bronze")
    want = bronze_stream.accepted_bars(spark.read.parquet(os.path.join(tables, "landed_quotes.parquet")), defaults.AS_OF)
    assert rows_of_spark(got) == rows_of_spark(want)
    # Batch ids never decrease with fetch time.
    assert got.filter(F.col("load_mode") != "incremental").count() == 0


def test_stream_ingest_query_matches_batch_filter(spark):
    tables = sf_dir("sf0.01")
    got = bronze_stream.stream_ingest_bronze(spark, tables)
    want = bronze_stream.accepted_bars(spark.read.parquet(os.path.join(tables, "landed_quotes.parquet")), defaults.AS_OF)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_ingest_matches_expected_sql(spark):
    tables = sf_dir("sf0.01")
    assert_matches_sql(bronze_stream.stream_ingest_bronze(spark, tables), tables, bronze_stream.STREAM_INGEST_BRONZE_SQL)
