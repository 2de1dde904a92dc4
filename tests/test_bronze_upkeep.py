"""The catalogue of bronze, its compaction, its readable copy, and the scan of landed quotes."""

import os
from datetime import date

import pytest

from barcast import schemas
from barcast.operators import bars, loads
from barcast.plans import defaults, runs, sql
from tests.conftest import assert_matches_sql, sf_dir

LATER = defaults.RUN_ID + 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, expected_sql", [
    (runs.bronze_catalogue, sql.BRONZE_CATALOGUE_SQL), (runs.compact_bronze, sql.COMPACT_BRONZE_SQL)])
def test_upkeep_matches_expected_sql(spark, job, expected_sql, tables):
    assert_matches_sql(job(spark, sf_dir(tables)), sf_dir(tables), expected_sql)


def bar(day, close, batch, mode="incremental", ticker="A", volume=5):
    return (date(2024, 1, day), close, close, close, close, close, volume, ticker, mode, batch)


def test_a_known_catalogue(spark):
    rows = [bar(3, 1.0, 1, "full"), bar(4, 1.0, 1, "full"), bar(4, 1.0, 1, "full"), bar(5, 2.0, 2), bar(5, 2.0, 2, ticker="a ")]
    got = loads.catalogue(spark.createDataFrame(rows, schemas.BRONZE)).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, "A", 3, date(2024, 1, 3), date(2024, 1, 4), True), (2, "A", 1, date(2024, 1, 5), date(2024, 1, 5), False),
        (2, "a ", 1, date(2024, 1, 5), date(2024, 1, 5), False)]


def test_known_bars_survive_compaction(spark):
    nan = float("nan")
    rows = [bar(2, 9.0, 1), bar(3, 1.0, 2, "full"), bar(3, 1.0, 2), bar(4, nan, 2, "full"), bar(4, 3.0, 3), bar(4, 2.0, 3),
            bar(5, nan, 3), bar(6, nan, 4), bar(6, nan, 4)]
    got = bars.compacted(spark.createDataFrame(rows, schemas.BRONZE), 3)
    assert sorted((r.date.day, str(r.close), r.batch_id, r.load_mode) for r in got.collect()) == [
        (3, "1.0", 2, "full"), (4, "3.0", 3, "incremental"), (5, "None", 3, "incremental"),
        (6, "nan", 4, "incremental"), (6, "nan", 4, "incremental")]
