import csv
import os

import pytest
from pyspark.sql import functions as F

from barcast import schemas
from barcast.plans import  runs, sql
from barcast.session import new_run_dir
from barcast.sources.tables import Tables
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (runs.ingest_bronze, sql.INGEST_BRONZE_SQL),
    (runs.retry_ingest_batch, sql.INGEST_BRONZE_SQL),
    (runs.full_reload_tickers, sql.FULL_RELOAD_TICKERS_SQL),
    (runs.build_silver, sql.SILVER_SQL),
    (runs.build_features, sql.FEATURES_SQL),
    (runs.export_layer_csv, sql.SILVER_SQL),
    (runs.incremental_features, sql.FEATURES_SQL),
    (runs.append_forecasts, sql.APPEND_FORECASTS_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_output_matches_expected_sql(spark, job, expected_sql):
    tables = sf_dir("sf0.01")
    assert_matches_sql(job(spark, tables), tables, expected_sql)


@pytest.mark.parametrize("job", [runs.ingest_bronze, runs.build_silver, runs.incremental_features])
def test_job_on_odd_tables(spark, job):
    tables = sf_dir("odd")
    expected_sql = dict((c[0], c[1]) for c in CASES)[job]
    assert_matches_sql(job(spark, tables), tables, expected_sql)


def visible(folder):
    """Entries of a local folder, without the local file system's hidden checksum files."""
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def test_empty_layer_exports_header_only(spark):
    out = new_run_dir(spark, "empty-export")
    from barcast.sources.csv_export import export_csv

    export_csv(spark.createDataFrame([], schemas.SILVER), out)
    local = out.replace("file:", "")
    files = visible(local)
    csvs = [f for f in files if f.endswith(".csv")]
    assert len(csvs) == 1
    with open(os.path.join(local, csvs[0])) as fh:
        assert fh.read().strip() == ",".join(schemas.names(schemas.SILVER))


def test_project_bars_adds_constant_ticker_and_default_adj_close(spark):
    from barcast.operators.loads import default_adj_close, project_bars

    # A made-up provider frame without ticker or adj close columns.
    df = spark.createDataFrame([("2024-01-02", 1.0, 2.0, 0.5, 1.5, 10)], "date string, open double, high double, low double, close double, volume long")
    out = project_bars(default_adj_close(df), ticker="X.XN").first()
    assert out["ticker"] == "X.XN" and out["adj_close"] == 1.5
    with_null = df.withColumn("adj_close", F.lit(None).cast("double"))
    assert project_bars(default_adj_close(with_null), ticker="X").first()["adj_close"] is None
    with pytest.raises(ValueError, match="volume"):
        project_bars(df.drop("volume"), ticker="X")


def test_run_metrics_match_gates_when_models_succeed(spark):
    tables = sf_dir("sf0.01")
    assert_matches_sql(runs.run_metrics(spark, tables), tables, sql.RUN_METRICS_SQL)


def test_plan_loads_fixed_cases(spark):
    from datetime import date

    from barcast.operators.loads import plan_loads

    as_of = date(2024, 1, 10)
    symbols = spark.createDataFrame([(t, "X", "n", "C", None, True) for t in "ABCDEF"], schemas.SYMBOLS)
    # Made-up marks: a normal mark, one at as_of, empty text, and one for a ticker without bronze.
    marks = spark.createDataFrame(
        [("A", "2024-01-05", 1), ("B", "2024-01-10", 1), ("C", "", 1), ("F", "2024-01-05", 1)], schemas.LOAD_MARKS
    )
    bronze_rows = [(date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, 1, t, "full", 1) for t in "ABCD"]
    bronze = spark.createDataFrame(bronze_rows, schemas.BRONZE)
    plan = {r["ticker"]: r for r in plan_loads(symbols, marks, bronze, as_of).collect()}
    assert (plan["A"]["load_mode"], plan["A"]["start_date"]) == ("incremental", date(2024, 1, 6))
    assert (plan["B"]["load_mode"], plan["B"]["start_date"]) == ("incremental", date(2024, 1, 11))
    for t in "CDEF":
        assert (plan[t]["load_mode"], plan[t]["start_date"]) == ("full", date(2014, 1, 12))
    assert {r["end_date"] for r in plan.values()} == {date(2024, 1, 11)}
    assert plan["F"]["watermark"] is None and not plan["E"]["has_bronze"]
    overlapped = {r["ticker"]: r for r in plan_loads(symbols, marks, bronze, as_of, overlap_days=3).collect()}
    assert overlapped["A"]["start_date"] == date(2024, 1, 3)
    bad = spark.createDataFrame([("A", "05/01/2024", 1)], schemas.LOAD_MARKS)
    with pytest.raises(Exception, match="Malformed watermark for ticker A"):
        plan_loads(symbols, bad, bronze, as_of).collect()


def test_flatten_wide_quotes_keeps_every_date_and_ticker(spark):
    from datetime import date

    from barcast.operators.loads import flatten_wide_quotes

    fields = "`A.XN`: double, `B-C.XQ`: double"
    schema = (
        f"date date, open struct<{fields}>, high struct<{fields}>, low struct<{fields}>, "
        f"close struct<{fields}>, adj_close struct<{fields}>, volume struct<`A.XN`: bigint, `B-C.XQ`: bigint>"
    )
    # Made-up wide rows: a null field on day one, a whole null close struct on day two.
    rows = [
        (date(2024, 1, 2), (1.0, 2.0), (1.5, 2.5), (0.5, None), (1.2, 2.2), (1.1, 2.1), (10, 20)),
        (date(2024, 1, 3), (3.0, 4.0), (3.5, 4.5), (2.5, 3.5), None, (3.1, 4.1), (30, None)),
    ]
    long = {(r["date"], r["ticker"]): r for r in flatten_wide_quotes(spark.createDataFrame(rows, schema)).collect()}
    assert len(long) == 4
    assert long[(date(2024, 1, 2), "B-C.XQ")]["low"] is None
    assert long[(date(2024, 1, 3), "A.XN")]["close"] is None and long[(date(2024, 1, 3), "A.XN")]["open"] == 3.0
    assert long[(date(2024, 1, 3), "B-C.XQ")]["volume"] is None
    assert long[(date(2024, 1, 2), "A.XN")]["volume"] == 10


@pytest.mark.parametrize("position", [0.0, 0.5, 1.0])
def test_incremental_features_equal_rebuild_at_any_cut(spark, position):
    tables = sf_dir("odd")
    ids = sorted(r["batch_id"] for r in Tables(spark, tables).bronze_bars().select("batch_id").distinct().collect())
    cut = ids[int(position * (len(ids) - 1))]
    assert_matches_sql(runs.incremental_features(spark, tables, last_batch=cut), tables, sql.FEATURES_SQL)
