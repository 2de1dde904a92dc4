"""barcast: daily price-bar cleaning, feature building and next-close forecasting on Spark.

Bars flow through three Parquet layers:

* bronze - every bar every load batch wrote, partitioned by ``batch_id``;
* silver - one typed bar per ``(ticker, date)``, newest batch wins;
* gold   - lag and moving-average features, forecasts and run metrics.

Every operator is keyed by ``ticker`` and runs as DataFrame/SQL plans on the
executors; only the two model fits cross into Python workers, over Arrow.
"""

__version__ = "0.1.0"
