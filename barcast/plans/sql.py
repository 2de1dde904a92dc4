"""SQL statements, in DuckDB's dialect, of what the bar, load, forecast and job queries return.

Each query's SQL is a constant named for what it computes; tests compare the
Spark plan with it over the same tables. Shared steps are common table
expressions composed below.
"""

from barcast.plans.defaults import (
    AS_OF_BATCH,
    AS_OF_SQL,
    HISTORY_DAYS,
    KEEP_AFTER,
    RELOAD_TICKERS,
    RUN_ID,
    RUN_TIMESTAMP_SQL,
)


def _unnan(col: str) -> str:
    # NaN read as null; tested through text because NaN tests on a pushed-down
    # Parquet scan are unreliable in DuckDB.
    return f"CASE WHEN CAST({col} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {col} END AS {col}"


def _silver_ctes(source: str = "bronze_bars") -> str:
    return f"""
fulls AS (
  SELECT ticker, max(batch_id) AS full_from FROM {source} WHERE load_mode = 'full' GROUP BY ticker),
honoured AS (
  SELECT b.* FROM {source} b LEFT JOIN fulls f ON b.ticker = f.ticker
  WHERE f.full_from IS NULL OR b.batch_id >= f.full_from),
unnan AS (
  SELECT date, ticker, batch_id, volume,
    {_unnan("open")}, {_unnan("high")}, {_unnan("low")}, {_unnan("close")}, {_unnan("adj_close")}
  FROM honoured),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY batch_id DESC,
    close DESC NULLS LAST, adj_close DESC NULLS LAST, open DESC NULLS LAST,
    high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM unnan),
silver AS (
  SELECT date, open, high, low, close, adj_close, volume, ticker, batch_id AS kept_batch_id
  FROM ranked WHERE rn = 1)"""


def _history_ctes(source: str = "bronze_bars", days: int = HISTORY_DAYS) -> str:
    return _silver_ctes(source) + f""",
valid AS (SELECT * FROM silver WHERE close IS NOT NULL),
anchors AS (SELECT ticker, max(date) AS anchor FROM valid GROUP BY ticker),
history AS (
  SELECT v.* FROM valid v JOIN anchors a ON v.ticker = a.ticker
  WHERE v.date >= CAST(a.anchor - INTERVAL {days} DAY AS DATE)),
hist_feat AS (
  SELECT *,
    lag(close, 1) OVER w AS lag_1, lag(close, 2) OVER w AS lag_2, lag(close, 3) OVER w AS lag_3,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS ma_10
  FROM history
  WINDOW w AS (PARTITION BY ticker ORDER BY date),
    w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
    w10 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
features AS (
  SELECT date, open, high, low, close, adj_close, volume, ticker, lag_1, lag_2, lag_3, ma_5, ma_10
  FROM hist_feat
  WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL AND ticker IS NOT NULL
    AND lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL
    AND ma_5 IS NOT NULL AND ma_10 IS NOT NULL)"""


SILVER_CTES = _silver_ctes()
HISTORY_CTES = _history_ctes()

EFFECTIVE_BRONZE_SQL = f"""
WITH fulls AS (
  SELECT ticker, max(batch_id) AS full_from FROM bronze_bars WHERE load_mode = 'full' GROUP BY ticker)
SELECT b.date, b.open, b.high, b.low, b.close, b.adj_close, b.volume, b.ticker, b.load_mode, b.batch_id
FROM bronze_bars b LEFT JOIN fulls f ON b.ticker = f.ticker
WHERE f.full_from IS NULL OR b.batch_id >= f.full_from
"""

SILVER_SQL = f"""
WITH {SILVER_CTES}
SELECT date, open, high, low, close, adj_close, volume, ticker FROM silver
"""

SILVER_AS_OF_BATCH_SQL = f"""
WITH upto AS (SELECT * FROM bronze_bars WHERE batch_id <= {AS_OF_BATCH}),
{_silver_ctes("upto")}
SELECT date, open, high, low, close, adj_close, volume, ticker FROM silver
"""

VALID_BARS_SQL = f"""
WITH {SILVER_CTES}
SELECT date, open, high, low, close, adj_close, volume, ticker FROM silver WHERE close IS NOT NULL
"""

TRAILING_HISTORY_SQL = f"""
WITH {HISTORY_CTES}
SELECT date, open, high, low, close, adj_close, volume, ticker FROM history
"""

HISTORY_FEATURES_SQL = f"""
WITH {HISTORY_CTES}
SELECT date, ticker, close, volume, lag_1, lag_2, lag_3, ma_5, ma_10 FROM hist_feat
"""

FEATURES_SQL = f"""
WITH {HISTORY_CTES}
SELECT * FROM features
"""

FEATURES_AS_OF_BATCH_SQL = f"""
WITH upto AS (SELECT * FROM bronze_bars WHERE batch_id <= {AS_OF_BATCH}),
{_history_ctes("upto")}
SELECT * FROM features
"""

LATEST_BARS_SQL = f"""
WITH {SILVER_CTES}, valid AS (SELECT * FROM silver WHERE close IS NOT NULL)
SELECT ticker, max(date) AS max_date, arg_max(close, date) AS latest_close, count(*) AS bars
FROM valid GROUP BY ticker
"""

NEXT_TRADING_DAYS_SQL = f"""
WITH {SILVER_CTES}, valid AS (SELECT * FROM silver WHERE close IS NOT NULL),
last AS (SELECT ticker, max(date) AS last_date FROM valid GROUP BY ticker)
SELECT ticker, last_date,
  CAST(last_date + INTERVAL (CASE isodow(last_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END) DAY AS DATE)
    AS forecast_date
FROM last
"""

_NEXT_WEEKDAY = (
    "CAST({d} + INTERVAL (CASE isodow({d}) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END) DAY AS DATE)"
)

BAR_CORRECTIONS_SQL = f"""
WITH {SILVER_CTES},
per_key AS (
  SELECT ticker, date,
    count(DISTINCT struct_pack(open := open, high := high, low := low, close := close,
                               adj_close := adj_close, volume := volume)) AS versions,
    count(DISTINCT batch_id) AS batches, min(close) AS min_close, max(close) AS max_close
  FROM unnan GROUP BY ticker, date)
SELECT p.ticker, p.date, p.versions, p.batches, s.kept_batch_id, s.close AS kept_close,
  p.min_close, p.max_close
FROM per_key p JOIN silver s ON p.ticker = s.ticker AND p.date = s.date
WHERE p.versions > 1
"""

REPEATED_BATCH_ROWS_SQL = """
WITH d AS (
  SELECT ticker, batch_id, count(*) AS copies FROM bronze_bars
  GROUP BY date, open, high, low, close, adj_close, volume, ticker, load_mode, batch_id),
g AS (SELECT ticker, batch_id, sum(copies) AS rows, count(*) AS distinct_rows FROM d GROUP BY ticker, batch_id)
SELECT ticker, batch_id, CAST(rows AS BIGINT) AS rows, distinct_rows,
  CAST(rows - distinct_rows AS BIGINT) AS repeated
FROM g WHERE rows > distinct_rows
"""

BATCH_PROFILE_SQL = """
SELECT batch_id, count(*) AS rows, count(DISTINCT ticker) AS tickers_approx,
  count(DISTINCT (ticker, date)) AS keys_approx, min(date) AS first_date, max(date) AS last_date
FROM bronze_bars GROUP BY batch_id
"""

UNIVERSE_COVERAGE_SQL = """
WITH all_t AS (
  SELECT ticker FROM symbols UNION SELECT ticker FROM load_marks
  UNION SELECT ticker FROM landed_quotes UNION SELECT ticker FROM bronze_bars)
SELECT a.ticker,
  a.ticker IN (SELECT ticker FROM symbols) AS in_symbols,
  a.ticker IN (SELECT ticker FROM load_marks) AS in_marks,
  a.ticker IN (SELECT ticker FROM landed_quotes) AS in_landed,
  a.ticker IN (SELECT ticker FROM bronze_bars) AS in_bronze,
  (SELECT any_value(s.active) FROM symbols s WHERE s.ticker = a.ticker) AS active
FROM all_t a
"""

PREVIEW_BARS_SQL = f"""
WITH {SILVER_CTES},
h AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS r FROM silver),
t AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS r FROM silver)
SELECT ticker, 'head' AS side, CAST(r AS INTEGER) AS rank, date, open, high, low, close, adj_close, volume
FROM h WHERE r <= 5
UNION ALL
SELECT ticker, 'tail', CAST(r AS INTEGER), date, open, high, low, close, adj_close, volume FROM t WHERE r <= 5
"""

STAGE_ROW_COUNTS_SQL = f"""
WITH {HISTORY_CTES},
b AS (SELECT ticker, count(*) AS n FROM bronze_bars GROUP BY ticker),
e AS (SELECT ticker, count(*) AS n FROM honoured GROUP BY ticker),
s AS (SELECT ticker, count(*) AS n FROM silver GROUP BY ticker),
h AS (SELECT ticker, count(*) AS n FROM history GROUP BY ticker),
f AS (SELECT ticker, count(*) AS n FROM features GROUP BY ticker)
SELECT b.ticker, b.n AS bronze_rows, coalesce(e.n, 0) AS effective_rows, coalesce(s.n, 0) AS silver_rows,
  coalesce(h.n, 0) AS base_rows, coalesce(f.n, 0) AS feature_rows
FROM b LEFT JOIN e USING (ticker) LEFT JOIN s USING (ticker) LEFT JOIN h USING (ticker)
  LEFT JOIN f USING (ticker)
"""

WATERMARK_CONSISTENCY_SQL = """
WITH m AS (
  SELECT ticker, CASE WHEN last_loaded_date IS NULL OR last_loaded_date = '' THEN NULL
    ELSE CAST(last_loaded_date AS DATE) END AS watermark FROM load_marks),
lb AS (SELECT ticker, max(batch_id) AS last_batch_id FROM bronze_bars GROUP BY ticker),
ld AS (
  SELECT b.ticker, lb.last_batch_id, max(b.date) AS last_batch_date
  FROM bronze_bars b JOIN lb ON b.ticker = lb.ticker AND b.batch_id = lb.last_batch_id
  GROUP BY b.ticker, lb.last_batch_id)
SELECT coalesce(m.ticker, ld.ticker) AS ticker, m.watermark, ld.last_batch_id, ld.last_batch_date,
  CASE WHEN ld.last_batch_id IS NULL THEN 'no_bronze'
       WHEN m.watermark IS NULL THEN 'no_watermark'
       WHEN m.watermark < ld.last_batch_date THEN 'behind'
       WHEN m.watermark = ld.last_batch_date THEN 'match'
       ELSE 'ahead' END AS status
FROM m FULL OUTER JOIN ld ON m.ticker = ld.ticker
"""

READ_WATERMARKS_SQL = """
SELECT ticker, CASE WHEN last_loaded_date IS NULL OR last_loaded_date = '' THEN NULL
  ELSE CAST(last_loaded_date AS DATE) END AS last_loaded_date, run_id
FROM load_marks
"""

BRONZE_PRESENCE_SQL = """
WITH c AS (SELECT ticker, count(*) AS n FROM bronze_bars GROUP BY ticker)
SELECT s.ticker, coalesce(c.n, 0) > 0 AS has_bronze, coalesce(c.n, 0) AS bronze_rows
FROM symbols s LEFT JOIN c ON s.ticker = c.ticker
"""


def _plan_cte(as_of: str, days: int = HISTORY_DAYS, ignore_batch: int | None = None) -> str:
    skip = "" if ignore_batch is None else f"WHERE batch_id <> {ignore_batch}"
    return f"""
pres AS (
  SELECT s.ticker, coalesce(c.n, 0) > 0 AS has_bronze FROM symbols s
  LEFT JOIN (SELECT ticker, count(*) AS n FROM bronze_bars {skip} GROUP BY ticker) c
    ON s.ticker = c.ticker),
wm AS (
  SELECT p.ticker, p.has_bronze,
    CASE WHEN p.has_bronze AND m.last_loaded_date <> '' THEN CAST(m.last_loaded_date AS DATE) END
      AS watermark
  FROM pres p LEFT JOIN load_marks m ON p.ticker = m.ticker),
plan AS (
  SELECT ticker, has_bronze, watermark,
    CASE WHEN watermark IS NULL THEN 'full' ELSE 'incremental' END AS load_mode,
    CASE WHEN watermark IS NULL THEN CAST({as_of} - INTERVAL {days} DAY AS DATE)
         ELSE CAST(watermark + INTERVAL 1 DAY AS DATE) END AS start_date,
    CAST({as_of} + INTERVAL 1 DAY AS DATE) AS end_date
  FROM wm)"""


_QUOTE_DATE = """
CASE WHEN (length(date) = 10 OR substr(date, 11, 1) IN (' ', 'T'))
      AND regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
     THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END"""


def _scan_cte(as_of: str, days: int = HISTORY_DAYS, ignore_batch: int | None = None) -> str:
    return _plan_cte(as_of, days, ignore_batch) + f""",
parsed AS (SELECT *, {_QUOTE_DATE} AS bar_date FROM landed_quotes),
scanned AS (
  SELECT q.ticker, q.bar_date AS date, q.open, q.high, q.low, q.close, q.adj_close, q.volume,
    q.fetched_at, p.load_mode
  FROM parsed q JOIN plan p ON q.ticker = p.ticker
  WHERE q.bar_date IS NOT NULL AND q.bar_date >= p.start_date AND q.bar_date < p.end_date)"""

PLAN_LOADS_SQL = f"""
WITH {_plan_cte(AS_OF_SQL)}
SELECT * FROM plan
"""

SCAN_QUOTES_SQL = f"""
WITH {_scan_cte(AS_OF_SQL)}
SELECT ticker, date, open, high, low, close, adj_close, volume, fetched_at FROM scanned
"""

NEXT_WATERMARKS_SQL = f"""
WITH {_scan_cte(AS_OF_SQL, ignore_batch=RUN_ID)},
loaded AS (SELECT ticker, max(date) AS d FROM scanned GROUP BY ticker)
SELECT p.ticker, coalesce(l.d, p.watermark) AS last_loaded_date
FROM plan p LEFT JOIN loaded l ON p.ticker = l.ticker
"""

LATEST_FORECASTS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, forecast_date ORDER BY run_id DESC,
    run_timestamp DESC, prophet_forecast DESC NULLS LAST, lstm_forecast DESC NULLS LAST,
    latest_close_fallback DESC NULLS LAST, model_used DESC NULLS LAST) AS rn
  FROM forecast_history)
SELECT forecast_date, ticker, prophet_forecast, lstm_forecast, latest_close_fallback, model_used,
  run_timestamp, run_id
FROM r WHERE rn = 1
"""

_LAST_WRITE_CTE = """
last_write AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, run_id ORDER BY run_timestamp DESC,
      forecast_date DESC, prophet_forecast DESC NULLS LAST, lstm_forecast DESC NULLS LAST,
      latest_close_fallback DESC NULLS LAST, model_used DESC NULLS LAST) AS rn
    FROM forecast_history) WHERE rn = 1)"""

MODEL_USAGE_BY_RUN_SQL = f"""
WITH {_LAST_WRITE_CTE},
c AS (SELECT run_id, model_used, count(DISTINCT ticker) AS tickers FROM last_write GROUP BY 1, 2),
t AS (SELECT run_id, count(DISTINCT ticker) AS n FROM last_write GROUP BY 1)
SELECT c.run_id, c.model_used, c.tickers, c.tickers / t.n AS share FROM c JOIN t USING (run_id)
"""

FORECAST_ACCURACY_SQL = f"""
WITH {SILVER_CTES}, {_LAST_WRITE_CTE},
valid AS (SELECT * FROM silver WHERE close IS NOT NULL),
j AS (SELECT f.*, v.close AS actual FROM last_write f JOIN valid v
      ON f.ticker = v.ticker AND f.forecast_date = v.date),
long AS (
  SELECT ticker, 'prophet' AS model, prophet_forecast AS value, actual FROM j
  UNION ALL SELECT ticker, 'lstm', lstm_forecast, actual FROM j
  UNION ALL SELECT ticker, 'fallback', latest_close_fallback, actual FROM j)
SELECT ticker, model, count(*) AS forecasts, avg(abs(value - actual)) AS mae,
  avg(CASE WHEN actual <> 0 THEN abs(value - actual) / abs(actual) END) AS mape,
  avg(value - actual) AS bias
FROM long WHERE value IS NOT NULL GROUP BY ticker, model
"""

MODEL_ELIGIBILITY_SQL = f"""
WITH {HISTORY_CTES},
b AS (SELECT ticker, count(*) AS base_rows FROM history GROUP BY ticker),
f AS (SELECT ticker, count(*) AS n FROM features GROUP BY ticker)
SELECT b.ticker, b.base_rows, coalesce(f.n, 0) AS feature_rows, b.base_rows >= 20 AS additive_ok,
  coalesce(f.n, 0) > 10 AS lstm_ok,
  CASE WHEN b.base_rows >= 20 THEN '' ELSE 'Prophet needs >= 20 rows, found ' || b.base_rows END
    AS additive_error,
  CASE WHEN coalesce(f.n, 0) > 10 THEN '' ELSE 'LSTM needs > 10 feature rows, found ' || coalesce(f.n, 0) END
    AS lstm_error
FROM b LEFT JOIN f USING (ticker)
"""

FALLBACK_FORECASTS_SQL = f"""
WITH {HISTORY_CTES},
last AS (SELECT ticker, max(date) AS d, arg_max(close, date) AS c FROM history GROUP BY ticker)
SELECT {_NEXT_WEEKDAY.format(d="d")} AS forecast_date, ticker, c AS prophet_forecast, c AS lstm_forecast,
  c AS latest_close_fallback, 'fallback_latest_close' AS model_used, {RUN_TIMESTAMP_SQL} AS run_timestamp
FROM last
"""

FUTURE_DATES_SQL = f"""
WITH {HISTORY_CTES}
SELECT ticker, CAST(1 AS INTEGER) AS step, CAST(max(date) + INTERVAL 1 DAY AS DATE) AS ds
FROM history GROUP BY ticker
"""

_SCALED_CTES = """,
ranges AS (SELECT ticker, min(close) AS lo, max(close) AS hi, count(*) AS feature_rows
           FROM features GROUP BY ticker),
scaled AS (
  SELECT f.ticker, f.date, f.close,
    (f.close - r.lo) / (CASE WHEN r.hi = r.lo THEN 1 ELSE r.hi - r.lo END) AS scaled
  FROM features f JOIN ranges r ON f.ticker = r.ticker)"""

MINMAX_RANGES_SQL = f"""
WITH {HISTORY_CTES}{_SCALED_CTES}
SELECT ticker, lo AS train_min, hi AS train_max, feature_rows FROM ranges
"""

SCALED_CLOSES_SQL = f"""
WITH {HISTORY_CTES}{_SCALED_CTES}
SELECT ticker, date, close, scaled FROM scaled
"""

TRAINING_SEQUENCES_SQL = f"""
WITH {HISTORY_CTES}{_SCALED_CTES},
w AS (
  SELECT ticker, date, scaled AS y,
    list(scaled) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS x
  FROM scaled)
SELECT ticker, date, x, y FROM w WHERE len(x) = 10
"""

LAST_SEQUENCES_SQL = f"""
WITH {HISTORY_CTES}{_SCALED_CTES},
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS pos FROM scaled)
SELECT ticker, max(date) AS last_date, list(scaled ORDER BY date) AS x
FROM r WHERE pos <= 10 GROUP BY ticker HAVING count(*) = 10
"""

_STORED_CTE = """
stored AS (
  SELECT * FROM (
    SELECT ticker, run_id, trained_through, train_min, train_max,
      coalesce(weights IS NOT NULL AND len(weights) = 10451
        AND len(list_filter(weights, lambda w: w IS NULL OR isnan(w) OR isinf(w))) = 0
        AND seq_len = 10 AND units = 50, false) AS usable,
      row_number() OVER (PARTITION BY ticker ORDER BY run_id DESC, trained_through DESC,
        train_min DESC, train_max DESC) AS rn
    FROM lstm_models) WHERE rn = 1)"""

LATEST_STORED_MODELS_SQL = f"""
WITH {_STORED_CTE}
SELECT ticker, run_id, trained_through, train_min, train_max, usable FROM stored
"""

MODEL_REUSE_PLAN_SQL = f"""
WITH {HISTORY_CTES}, {_STORED_CTE},
n AS (SELECT ticker, count(*) AS n FROM features GROUP BY ticker)
SELECT n.ticker, CASE WHEN s.usable THEN 'reuse' ELSE 'train' END AS action,
  CASE WHEN s.usable THEN s.run_id END AS model_run_id
FROM n LEFT JOIN stored s ON n.ticker = s.ticker
WHERE n.n > 10
"""

MODEL_RANGE_DRIFT_SQL = f"""
WITH {HISTORY_CTES}{_SCALED_CTES}, {_STORED_CTE},
last AS (SELECT ticker, max(date) AS d FROM features GROUP BY ticker)
SELECT s.ticker, s.run_id AS model_run_id, s.train_min AS stored_min, s.train_max AS stored_max,
  r.lo AS current_min, r.hi AS current_max,
  CASE WHEN s.train_max - s.train_min <> 0 THEN (r.hi - r.lo) / (s.train_max - s.train_min) END AS span_ratio,
  CAST(l.d - s.trained_through AS INTEGER) AS days_since_training
FROM stored s JOIN ranges r ON s.ticker = r.ticker JOIN last l ON s.ticker = l.ticker
WHERE s.usable
"""

_BATCH_FROM_SCAN = f"""
SELECT date, open, high, low, close, adj_close, volume, ticker, load_mode, CAST({RUN_ID} AS BIGINT) AS batch_id
FROM scanned"""

INGEST_BRONZE_SQL = f"""
WITH {_scan_cte(AS_OF_SQL, ignore_batch=RUN_ID)}
SELECT date, open, high, low, close, adj_close, volume, ticker, load_mode, batch_id
FROM bronze_bars WHERE batch_id <> {RUN_ID}
UNION ALL {_BATCH_FROM_SCAN}
"""

RELOAD_TICKERS_SQL_LIST = ", ".join(f"'{t}'" for t in RELOAD_TICKERS)

FULL_RELOAD_TICKERS_SQL = f"""
WITH plan AS (
  SELECT ticker, 'full' AS load_mode, CAST({AS_OF_SQL} - INTERVAL {HISTORY_DAYS} DAY AS DATE) AS start_date,
    CAST({AS_OF_SQL} + INTERVAL 1 DAY AS DATE) AS end_date
  FROM symbols WHERE ticker IN ({RELOAD_TICKERS_SQL_LIST})),
parsed AS (SELECT *, {_QUOTE_DATE} AS bar_date FROM landed_quotes),
scanned AS (
  SELECT q.bar_date AS date, q.open, q.high, q.low, q.close, q.adj_close, q.volume, q.ticker, p.load_mode
  FROM parsed q JOIN plan p ON q.ticker = p.ticker
  WHERE q.bar_date IS NOT NULL AND q.bar_date >= p.start_date AND q.bar_date < p.end_date)
SELECT date, open, high, low, close, adj_close, volume, ticker, load_mode, batch_id FROM bronze_bars
UNION ALL {_BATCH_FROM_SCAN}
"""

APPEND_FORECASTS_SQL = f"""
WITH {HISTORY_CTES},
last AS (SELECT ticker, max(date) AS d, arg_max(close, date) AS c FROM history GROUP BY ticker)
SELECT forecast_date, ticker, prophet_forecast, lstm_forecast, latest_close_fallback, model_used,
  run_timestamp, run_id
FROM forecast_history WHERE run_id <> {RUN_ID}
UNION ALL
SELECT {_NEXT_WEEKDAY.format(d="d")}, ticker, c, c, c, 'fallback_latest_close', {RUN_TIMESTAMP_SQL},
  CAST({RUN_ID} AS BIGINT)
FROM last
"""

COMMIT_WATERMARK_SQL = f"""
WITH {_scan_cte(AS_OF_SQL, ignore_batch=RUN_ID)},
loaded AS (SELECT ticker, max(date) AS d FROM scanned GROUP BY ticker)
SELECT p.ticker, coalesce(strftime(coalesce(l.d, p.watermark), '%Y-%m-%d'), '') AS last_loaded_date,
  CAST({RUN_ID} AS BIGINT) AS run_id
FROM plan p LEFT JOIN loaded l ON p.ticker = l.ticker
UNION ALL
SELECT ticker, last_loaded_date, run_id FROM load_marks WHERE ticker NOT IN (SELECT ticker FROM symbols)
"""

REPLAY_FALLBACK_FORECASTS_SQL = """
WITH tb AS (SELECT DISTINCT ticker, batch_id AS b FROM bronze_bars),
rows_upto AS (
  SELECT tb.ticker, tb.b, r.* EXCLUDE (ticker)
  FROM tb JOIN bronze_bars r ON r.ticker = tb.ticker AND r.batch_id <= tb.b),
fulls AS (SELECT ticker, b, max(CASE WHEN load_mode = 'full' THEN batch_id END) AS f FROM rows_upto GROUP BY 1, 2),
kept AS (SELECT u.* FROM rows_upto u JOIN fulls f ON u.ticker = f.ticker AND u.b = f.b
         WHERE f.f IS NULL OR u.batch_id >= f.f),
ranked AS (
  SELECT ticker, b, date, CASE WHEN CAST(close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close END AS c,
    row_number() OVER (PARTITION BY ticker, b, date ORDER BY batch_id DESC,
      CASE WHEN CAST(close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close END DESC NULLS LAST,
      CASE WHEN CAST(adj_close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE adj_close END DESC NULLS LAST,
      CASE WHEN CAST(open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE open END DESC NULLS LAST,
      CASE WHEN CAST(high AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE high END DESC NULLS LAST,
      CASE WHEN CAST(low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE low END DESC NULLS LAST,
      volume DESC NULLS LAST) AS rn
  FROM kept),
valid AS (SELECT ticker, b, date, c FROM ranked WHERE rn = 1 AND c IS NOT NULL),
last AS (SELECT ticker, b, max(date) AS d, arg_max(c, date) AS c FROM valid GROUP BY 1, 2)
SELECT ticker, b AS batch_id, d AS last_date,
  CAST(d + INTERVAL (CASE isodow(d) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END) DAY AS DATE) AS forecast_date,
  c AS latest_close_fallback
FROM last
"""

FORECAST_REVISIONS_SQL = f"""
WITH {_LAST_WRITE_CTE},
g AS (
  SELECT ticker, forecast_date, count(*) AS runs, min(run_id) AS first_run_id, max(run_id) AS last_run_id
  FROM last_write GROUP BY ticker, forecast_date HAVING count(*) > 1)
SELECT g.ticker, g.forecast_date, g.runs, g.first_run_id, g.last_run_id,
  l.prophet_forecast - f.prophet_forecast AS prophet_revision,
  l.lstm_forecast - f.lstm_forecast AS lstm_revision
FROM g
JOIN last_write f ON f.ticker = g.ticker AND f.forecast_date = g.forecast_date AND f.run_id = g.first_run_id
JOIN last_write l ON l.ticker = g.ticker AND l.forecast_date = g.forecast_date AND l.run_id = g.last_run_id
"""

# Metrics of a run where every model that passes its gate returns a finite value.
RUN_METRICS_SQL = f"""
WITH {HISTORY_CTES},
t AS (SELECT DISTINCT ticker FROM silver),
b AS (SELECT ticker, count(*) AS base_rows, max(date) AS max_date FROM history GROUP BY ticker),
f AS (SELECT ticker, count(*) AS n FROM features GROUP BY ticker),
m AS (
  SELECT t.ticker, b.max_date, coalesce(b.base_rows, 0) AS base_rows, coalesce(f.n, 0) AS feature_rows
  FROM t LEFT JOIN b USING (ticker) LEFT JOIN f USING (ticker))
SELECT ticker, max_date, base_rows, feature_rows,
  CASE WHEN base_rows >= 20 THEN 'success' ELSE 'insufficient_rows' END AS prophet_status,
  CASE WHEN base_rows >= 20 THEN '' ELSE 'Prophet needs >= 20 rows, found ' || base_rows END AS prophet_error,
  CASE WHEN feature_rows > 10 THEN 'success_incremental' ELSE 'insufficient_rows' END AS lstm_status,
  CASE WHEN feature_rows > 10 THEN '' ELSE 'LSTM needs > 10 feature rows, found ' || feature_rows END AS lstm_error,
  CASE WHEN base_rows >= 20 AND feature_rows > 10 THEN 'prophet_lstm'
       WHEN base_rows >= 20 THEN 'prophet'
       WHEN feature_rows > 10 THEN 'lstm_incremental'
       ELSE 'fallback_latest_close' END AS model_used,
  CAST({RUN_ID} AS BIGINT) AS run_id
FROM m
"""

_WEEKDAYS_THROUGH = (
    "(floor(({d} - DATE '1970-01-05') / 7) * 5 + least(((({d} - DATE '1970-01-05') % 7) + 7) % 7 + 1, 5))"
)

BAR_GAPS_SQL = f"""
WITH {SILVER_CTES},
steps AS (
  SELECT ticker, date, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM silver),
gaps AS (
  SELECT ticker, date,
    CASE WHEN prev IS NOT NULL THEN
      {_WEEKDAYS_THROUGH.format(d="CAST(date - INTERVAL 1 DAY AS DATE)")} - {_WEEKDAYS_THROUGH.format(d="prev")}
    END AS gap
  FROM steps)
SELECT ticker, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
  CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_weekdays, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM gaps GROUP BY ticker
"""

# Newest run's forecast per ticker and model when it moved more than 5% of the previous run's.
FORECAST_DRIFT_ALERTS_SQL = f"""
WITH {_LAST_WRITE_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY run_id DESC) AS k FROM last_write),
p AS (
  SELECT l.ticker, p.run_id AS previous_run_id, l.run_id AS last_run_id, l.forecast_date,
    p.prophet_forecast AS pp, l.prophet_forecast AS lp, p.lstm_forecast AS pl, l.lstm_forecast AS ll
  FROM r l JOIN r p ON p.ticker = l.ticker AND l.k = 1 AND p.k = 2),
long AS (
  SELECT ticker, 'prophet' AS model, previous_run_id, last_run_id, forecast_date,
    pp AS previous_forecast, lp AS last_forecast FROM p
  UNION ALL
  SELECT ticker, 'lstm', previous_run_id, last_run_id, forecast_date, pl, ll FROM p)
SELECT *, (last_forecast - previous_forecast) / abs(previous_forecast) AS change
FROM long
WHERE previous_forecast <> 0 AND NOT isnan(previous_forecast) AND NOT isnan(last_forecast)
  AND abs((last_forecast - previous_forecast) / abs(previous_forecast)) > 0.05
"""

BRONZE_CATALOGUE_SQL = f"""
SELECT batch_id, ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
  bool_or(load_mode = 'full') AS full_load
FROM ({INGEST_BRONZE_SQL}) GROUP BY ALL
"""

# The bar silver took: newest batch, then greatest close, adj_close, open, high, low and volume (NaN as null, null last).
COMPACT_BRONZE_SQL = f"""
WITH old AS (
  SELECT date, ticker, volume, load_mode, batch_id,
    {", ".join(_unnan(c) for c in ("open", "high", "low", "close", "adj_close"))}
  FROM bronze_bars WHERE batch_id <= {KEEP_AFTER}),
honoured AS (
  SELECT * FROM old WHERE batch_id >= coalesce(
    (SELECT max(batch_id) FROM old f WHERE f.ticker = old.ticker AND f.load_mode = 'full'), 0)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY batch_id DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in ("close", "adj_close", "open", "high", "low", "volume"))}, load_mode = 'full' DESC) AS place
  FROM honoured)
SELECT date, open, high, low, close, adj_close, volume, ticker, load_mode, batch_id FROM ranked WHERE place = 1
UNION ALL
SELECT date, open, high, low, close, adj_close, volume, ticker, load_mode, batch_id FROM bronze_bars WHERE batch_id > {KEEP_AFTER}
"""

PUBLISH_FORECASTS_SQL = f"""
WITH latest AS ({LATEST_FORECASTS_SQL}), {_silver_ctes()},
long AS (
  SELECT ticker, forecast_date, run_id, run_timestamp, latest_close_fallback AS last_close, model, place,
    CASE WHEN isfinite(value) THEN value END AS value
  FROM (
    SELECT *, 'fallback' AS model, 1 AS place, latest_close_fallback AS value FROM latest
    UNION ALL SELECT *, 'prophet', 2, prophet_forecast FROM latest
    UNION ALL SELECT *, 'lstm', 3, lstm_forecast FROM latest)),
errors AS (
  SELECT l.ticker, model, avg(abs(value - close)) AS error
  FROM long l JOIN silver s ON l.ticker = s.ticker AND l.forecast_date = s.date
  WHERE value IS NOT NULL AND isfinite(close) GROUP BY ALL),
now AS (
  SELECT * FROM long QUALIFY rank() OVER (PARTITION BY ticker ORDER BY run_id DESC, run_timestamp DESC, forecast_date DESC) = 1),
judged AS (
  SELECT now.*, error, min(CASE WHEN value IS NOT NULL THEN error END) OVER (PARTITION BY now.ticker) AS least
  FROM now LEFT JOIN errors e ON now.ticker = e.ticker AND now.model = e.model),
chosen AS (
  SELECT * FROM judged WHERE (least IS NULL AND place = 1) OR (value IS NOT NULL AND error <= least * (1 + 1e-9))
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY place) = 1)
SELECT c.ticker, name, currency, forecast_date, model, value AS forecast, error AS expected_error, last_close,
  CASE WHEN last_close <> 0 THEN value / last_close - 1 END AS change
FROM chosen c LEFT JOIN symbols s ON c.ticker = s.ticker
"""

BACKFILL_LATE_BARS_SQL = f"""
WITH {_plan_cte(AS_OF_SQL, ignore_batch=RUN_ID)}, {_silver_ctes()},
quotes AS (
  SELECT q.* EXCLUDE (date), q.bar_date AS date
  FROM (SELECT *, {_QUOTE_DATE} AS bar_date FROM landed_quotes) q JOIN plan p ON q.ticker = p.ticker
  WHERE p.load_mode = 'incremental' AND q.bar_date <= p.watermark AND q.bar_date <= {AS_OF_SQL}
    AND close IS NOT NULL AND NOT isnan(close)
  QUALIFY row_number() OVER (PARTITION BY q.ticker, q.bar_date ORDER BY fetched_at DESC NULLS LAST,
    {", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END DESC NULLS LAST" for c in ("close", "adj_close", "open", "high", "low"))},
    volume DESC NULLS LAST) = 1)
SELECT q.date, q.open, q.high, q.low, q.close, q.adj_close, q.volume, q.ticker, 'incremental' AS load_mode, {RUN_ID} AS batch_id
FROM quotes q LEFT JOIN silver s ON q.ticker = s.ticker AND q.date = s.date
WHERE s.close IS DISTINCT FROM q.close
"""

FORECAST_RANGES_SQL = f"""
WITH latest AS ({LATEST_FORECASTS_SQL}), {_silver_ctes()},
long AS (
  SELECT ticker, forecast_date, run_id, run_timestamp, model, CASE WHEN isfinite(value) AND value > 0 THEN value END AS value
  FROM (
    SELECT *, 'fallback' AS model, latest_close_fallback AS value FROM latest
    UNION ALL SELECT *, 'prophet', prophet_forecast FROM latest
    UNION ALL SELECT *, 'lstm', lstm_forecast FROM latest)),
scored AS (
  SELECT l.*, close / value AS ratio
  FROM long l LEFT JOIN silver s ON l.ticker = s.ticker AND l.forecast_date = s.date AND isfinite(s.close)),
ranged AS (
  SELECT a.*, e.ratios, len(e.ratios) AS m
  FROM scored a, LATERAL (
    SELECT list_sort(list(b.ratio)) AS ratios FROM scored b
    WHERE b.ticker = a.ticker AND b.model = a.model AND b.forecast_date < a.forecast_date AND b.ratio IS NOT NULL) e),
spans AS (
  SELECT *, CASE WHEN m >= 10 THEN ratios[CAST((m + 9) // 10 AS BIGINT)] END AS lowest,
    CASE WHEN m >= 10 THEN ratios[CAST((9 * m + 9) // 10 AS BIGINT)] END AS highest FROM ranged),
tests AS (
  SELECT ticker, model, count(*) FILTER (ratio IS NOT NULL AND lowest IS NOT NULL) AS tested,
    avg(CASE WHEN ratio BETWEEN lowest AND highest THEN 1.0 ELSE 0.0 END) FILTER (ratio IS NOT NULL AND lowest IS NOT NULL) AS held
  FROM spans GROUP BY ALL),
now AS (
  SELECT * FROM spans QUALIFY rank() OVER (PARTITION BY ticker ORDER BY run_id DESC, run_timestamp DESC, forecast_date DESC) = 1)
SELECT n.ticker, n.model, forecast_date, value AS forecast, value * lowest AS low, value * highest AS high, tested, held
FROM now n JOIN tests t ON n.ticker = t.ticker AND n.model = t.model
"""
