"""Parameter values the convenience entry points use when a caller gives none.

The tables land on Monday 2026-11-30; ids are ``yyyymmdd`` of the run day times
10000 plus a small number, so the default run sorts after every stored batch.
"""

from datetime import date, datetime, timezone

AS_OF = date(2026, 11, 30)
RUN_ID = 202611300100
RUN_TIMESTAMP = datetime(2026, 11, 30, 20, 0, 0, tzinfo=timezone.utc)
HISTORY_DAYS = 3650
PREVIEW_ROWS = 5
# A mid-history batch for point-in-time queries and incremental rebuilds.
AS_OF_BATCH = 202611180000
LAST_BUILT_BATCH = 202611200000
# Batches up to the end of 2025 are old enough to be compacted.
KEEP_AFTER = 202512319999
# Ticker repaired by a full reload: the most reloaded one.
RELOAD_TICKERS = ("KQVX.XN",)
FUTURE_PERIODS = 1
TUNED_UNITS = (25, 50)
TUNED_EPOCHS = (5, 10)

AS_OF_SQL = f"DATE '{AS_OF.isoformat()}'"
RUN_TIMESTAMP_SQL = "TIMESTAMPTZ '2026-11-30 20:00:00+00'"
