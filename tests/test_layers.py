import pytest

from barcast.plans import layers, sql
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (layers.effective_bronze, sql.EFFECTIVE_BRONZE_SQL),
    (layers.silver_bars, sql.SILVER_SQL),
    (layers.silver_as_of_batch, sql.SILVER_AS_OF_BATCH_SQL),
    (layers.valid_bars, sql.VALID_BARS_SQL),
    (layers.trailing_history, sql.TRAILING_HISTORY_SQL),
    (layers.history_features, sql.HISTORY_FEATURES_SQL),
    (layers.gold_features, sql.FEATURES_SQL),
    (layers.features_as_of_batch, sql.FEATURES_AS_OF_BATCH_SQL),
    (layers.latest_bars, sql.LATEST_BARS_SQL),
    (layers.next_trading_days, sql.NEXT_TRADING_DAYS_SQL),
]


@pytest.mark.parametrize("query,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_layer_query_matches_expected_sql(spark, query, expected_sql, scale):
    tables = sf_dir(scale)
    assert_matches_sql(query(spark, tables), tables, expected_sql)


def test_as_of_the_newest_batch_equals_the_current_layers(spark):
    from barcast.sources.tables import Tables
    from tests.conftest import rows_of_spark

    tables = sf_dir("odd")
    newest = Tables(spark, tables).bronze_bars().agg({"batch_id": "max"}).first()[0]
    assert rows_of_spark(layers.silver_as_of_batch(spark, tables, newest)) == rows_of_spark(layers.silver_bars(spark, tables))
    assert rows_of_spark(layers.features_as_of_batch(spark, tables, newest)) == rows_of_spark(
        layers.gold_features(spark, tables)
    )
