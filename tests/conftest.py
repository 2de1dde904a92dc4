import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from barcast.session import work_dir

TABLES = [
    "symbols",
    "load_marks",
    "landed_quotes",
    "bronze_bars",
    "lstm_models",
    "forecast_history",
    "wide_quotes",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("barcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    work_dir(session)
    yield session


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(tables_dir, sql, columns):
    con = duck(tables_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    out = rel.fetchall()
    assert names == columns, f"columns {names} != {columns}"
    return sorted((tuple(_norm(v) for v in r) for r in out), key=_key)


def assert_matches_sql(df, tables_dir, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(tables_dir, sql, df.columns)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
