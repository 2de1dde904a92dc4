"""Load planning and landed-quote handling for the incremental bronze ingest.

A watermark is a per-ticker bookmark: the last bar date already loaded. An
empty bronze discards it, which forces a full reload of the trailing window.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.dates import is_malformed_mark, lenient_quote_date, strict_iso_date
from barcast.schemas import BAR_VALUE_COLS, BRONZE, VERSION_ORDER, names
from barcast.sources.tables import MissingColumnsError

FULL_LOAD_DAYS = 3650


def _fail_on_malformed(text: F.Column, ticker: F.Column, guard: F.Column | None = None) -> F.Column:
    """The stored text as a date; a malformed value fails the job, naming the ticker."""
    bad = is_malformed_mark(text) if guard is None else (guard & is_malformed_mark(text))
    message = F.concat(
        F.lit("Malformed watermark for ticker "), F.coalesce(ticker, F.lit("<null>")),
        F.lit(": '"), text, F.lit("' is not a yyyy-MM-dd date"),
    )
    return F.when(bad, F.raise_error(message)).otherwise(strict_iso_date(text))


def read_watermarks(marks: DataFrame) -> DataFrame:
    """Stored marks as dates; null or empty text means no watermark."""
    return marks.select(
        "ticker",
        _fail_on_malformed(F.col("last_loaded_date"), F.col("ticker")).alias("last_loaded_date"),
        "run_id",
    )


def catalogue(bronze: DataFrame) -> DataFrame:
    """What each load batch brought per ticker: rows, date range, and whether it was a full load."""
    return bronze.groupBy("batch_id", "ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.bool_or(F.col("load_mode") == "full").alias("full_load"),
    )


def bronze_presence(symbols: DataFrame, bronze: DataFrame, ignore_batch: int | None = None) -> DataFrame:
    """Per universe ticker: how many bronze rows it has (exact ticker match) and whether any.

    ``bronze`` is the bars or, which reads none, their catalogue. ``ignore_batch`` leaves
    out one batch's own rows, so a retried load plans the same way as its first attempt.
    """
    rows = bronze if ignore_batch is None else bronze.filter(F.col("batch_id") != F.lit(ignore_batch))
    held = F.sum("rows") if "rows" in bronze.columns else F.count(F.lit(1))
    counts = rows.groupBy("ticker").agg(held.alias("bronze_rows"))
    j = symbols.select("ticker").join(counts, "ticker", "left")
    n = F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("long")
    return j.select("ticker", (n > 0).alias("has_bronze"), n.alias("bronze_rows"))


def plan_loads(
    symbols: DataFrame,
    marks: DataFrame,
    bronze: DataFrame,
    as_of,
    days: int = FULL_LOAD_DAYS,
    ignore_batch: int | None = None,
    overlap_days: int = 0,
) -> DataFrame:
    """Each universe ticker's next load: full ten-year reload or incremental after its mark.

    ``end_date`` is exclusive (the day after ``as_of``); a start on or after it
    means nothing to load. ``overlap_days`` starts incremental loads that many
    days before the day after the mark, so a provider's late corrections of
    recent bars are loaded again and win as the newest batch. Nothing depends on
    the current clock.
    """
    presence = bronze_presence(symbols, bronze, ignore_batch)
    stored = marks.select("ticker", F.col("last_loaded_date").alias("mark_text"))
    j = presence.join(stored, "ticker", "left")
    parsed = _fail_on_malformed(F.col("mark_text"), F.col("ticker"), guard=F.col("has_bronze"))
    as_of_col = F.lit(as_of).cast("date")
    planned = j.withColumn("watermark", F.when(F.col("has_bronze"), parsed))
    full = F.col("watermark").isNull()
    return planned.select(
        "ticker",
        "has_bronze",
        "watermark",
        F.when(full, F.lit("full")).otherwise(F.lit("incremental")).alias("load_mode"),
        F.when(full, F.date_sub(as_of_col, days))
        .otherwise(F.date_add("watermark", 1 - overlap_days))
        .alias("start_date"),
        F.date_add(as_of_col, 1).alias("end_date"),
    )


def quotes_in_range(landed: DataFrame, plan: DataFrame) -> DataFrame:
    """Landed rows between the earliest start and the last end of the plan.

    Both become literals that the file scan filters by. A usable date text begins with its
    ``yyyy-MM-dd`` day, so texts order as their days do.
    """
    wanted = plan.filter(F.col("start_date") < F.col("end_date"))
    since, until = wanted.agg(F.min("start_date").cast("string"), F.max("end_date").cast("string")).first()
    if since is None:
        return landed.filter("false")
    return landed.filter((F.col("date") >= since) & (F.col("date") < until))


def scan_quotes(landed: DataFrame, plan: DataFrame) -> DataFrame:
    """Landed rows the plan asks for: valid date text inside ``[start_date, end_date)``.

    Rows repeat as landed; prices keep NaN and nulls. Tickers absent from the plan
    are not loaded.
    """
    parsed = landed.withColumn("bar_date", lenient_quote_date("date")).filter(F.col("bar_date").isNotNull())
    ranges = plan.select("ticker", "start_date", "end_date", "load_mode")
    j = parsed.join(ranges, "ticker").filter(
        (F.col("bar_date") >= F.col("start_date")) & (F.col("bar_date") < F.col("end_date"))
    )
    return j.select(
        "ticker", F.col("bar_date").alias("date"), *BAR_VALUE_COLS, "fetched_at", "load_mode"
    )


def batch_rows(scanned: DataFrame, batch_id: int) -> DataFrame:
    """Scanned quotes as bronze rows of one load batch."""
    return scanned.select(
        "date", *BAR_VALUE_COLS, "ticker", "load_mode", F.lit(batch_id).cast("long").alias("batch_id")
    ).select(names(BRONZE))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Of each ticker and day the landed row fetched last, ties to the greatest values; NaN ranks as missing."""
    ranks = [F.nanvl(F.col(c), F.lit(None).cast("double")) if c != "volume" else F.col(c) for c in VERSION_ORDER]
    order = F.struct("fetched_at", *[rank.alias(f"by_{c}") for c, rank in zip(VERSION_ORDER, ranks)], *BAR_VALUE_COLS)
    return quotes.groupBy("ticker", "date").agg(F.max(order).alias("w")).select("ticker", "date", *[f"w.{c}" for c in BAR_VALUE_COLS])


def late_bars(landed: DataFrame, plan: DataFrame, silver: DataFrame) -> DataFrame:
    """Landed bars of days already loaded that silver lacks, or holds without a close or with another one.

    Only tickers that the plan loads incrementally, and their days up to the watermark and the
    plan's end, are considered. The provider's latest row with a close counts.
    """
    due = plan.filter("load_mode = 'incremental'").select("ticker", "watermark", "end_date").distinct()
    dated = landed.filter(F.col("close").isNotNull() & ~F.isnan("close")).withColumn("date", lenient_quote_date("date"))
    quotes = dated.join(due, "ticker").filter((F.col("date") <= F.col("watermark")) & (F.col("date") < F.col("end_date")))
    held = silver.select("ticker", "date", F.col("close").alias("held"))
    return (
        latest_quotes(quotes).join(held, ["ticker", "date"], "left").filter(~F.col("held").eqNullSafe(F.col("close")))
        .select("ticker", "date", *BAR_VALUE_COLS, F.lit("incremental").alias("load_mode"))
    )


def next_watermarks(plan: DataFrame, batch: DataFrame) -> DataFrame:
    """Per planned ticker: latest date it just loaded, else its previous watermark."""
    loaded = batch.groupBy("ticker").agg(F.max("date").alias("loaded_through"))
    j = plan.select("ticker", "watermark").join(loaded, "ticker", "left")
    return j.select("ticker", F.coalesce("loaded_through", "watermark").alias("last_loaded_date"))


def committed_marks(plan: DataFrame, batch: DataFrame, marks: DataFrame, run_id: int) -> DataFrame:
    """The watermark content to store after a run.

    Planned tickers get the latest loaded date as text, or their previous mark
    ('' when it was absent or discarded), stamped with ``run_id``; other tickers
    keep their stored row unchanged.
    """
    new = next_watermarks(plan, batch).select(
        "ticker",
        F.coalesce(F.date_format("last_loaded_date", "yyyy-MM-dd"), F.lit("")).alias("last_loaded_date"),
        F.lit(run_id).cast("long").alias("run_id"),
    )
    untouched = marks.join(plan.select("ticker"), "ticker", "left_anti").select(
        "ticker", "last_loaded_date", "run_id"
    )
    return new.unionByName(untouched)


def flatten_wide_quotes(wide: DataFrame) -> DataFrame:
    """Wide provider download (one struct field per ticker) to long bars.

    Field names are read from the schema; every (date, ticker) pair is emitted,
    even when all six values are null.
    """
    value_cols = ["open", "high", "low", "close", "adj_close", "volume"]
    tickers: list[str] = []
    for c in value_cols:
        if c in wide.columns:
            for f in wide.schema[c].dataType.fields:
                if f.name not in tickers:
                    tickers.append(f.name)
    types = {"volume": "bigint"}

    def field(c: str, t: str) -> F.Column:
        dtype = types.get(c, "double")
        has = c in wide.columns and t in wide.schema[c].dataType.fieldNames()
        value = F.col(c).getField(t) if has else F.lit(None)
        return value.cast(dtype).alias(c)

    rows = F.array(*[F.struct(F.lit(t).alias("ticker"), *[field(c, t) for c in value_cols]) for t in tickers])
    return wide.select("date", F.inline(rows)).select("date", "ticker", *value_cols)


CANONICAL_QUOTE_COLS = ["date", "open", "high", "low", "close", "adj_close", "volume", "ticker"]
_HEADER_ALIASES = {
    "date": "date",
    "index": "date",
    "datetime": "date",
    "adj close": "adj_close",
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "volume": "volume",
    "ticker": "ticker",
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Map provider headers onto canonical bar columns.

    Headers match after trimming and lower-casing ('Date', 'DATETIME', 'index',
    'Adj Close', ...). Unknown columns are dropped; a missing adj close column
    copies close (nulls in an existing one stay). A missing required column, or
    two headers mapping to one name, fails.
    """
    mapped: dict[str, str] = {}
    for name in df.columns:
        canon = _HEADER_ALIASES.get(name.strip().lower())
        if canon is None:
            continue
        if canon in mapped:
            raise ValueError(f"Columns {mapped[canon]!r} and {name!r} both map to {canon!r}")
        mapped[canon] = name
    renamed = df.select([F.col(f"`{src}`").alias(canon) for canon, src in mapped.items()])
    return project_bars(default_adj_close(renamed))


def default_adj_close(df: DataFrame) -> DataFrame:
    """Copy close into adj_close when the column is absent; nulls in an existing one stay."""
    if "adj_close" in df.columns or "close" not in df.columns:
        return df
    return df.withColumn("adj_close", F.col("close"))


def project_bars(df: DataFrame, ticker: str | None = None) -> DataFrame:
    """The canonical quote columns in fixed order, typed; date stays text.

    Without a ticker column, ``ticker`` supplies it as a constant; a missing
    required column fails, naming it.
    """
    if "ticker" not in df.columns and ticker is not None:
        df = df.withColumn("ticker", F.lit(ticker))
    missing = [c for c in CANONICAL_QUOTE_COLS if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"Missing required columns in quotes: {missing}")
    types = {"date": "string", "volume": "bigint", "ticker": "string"}
    text = {c for c, kind in df.dtypes if kind == "string"}
    values = {c: number_of_text(c) if c in text and c not in ("date", "ticker") else F.col(c) for c in CANONICAL_QUOTE_COLS}
    return df.select([values[c].cast(types.get(c, "double")).alias(c) for c in CANONICAL_QUOTE_COLS])


def number_of_text(column: str) -> F.Column:
    """The number a text holds; null for any other text, 'NaN' included."""
    plain = F.col(column).rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(plain, F.col(column).try_cast("double"))


def quote_problems(landed: DataFrame, symbols: DataFrame, as_of) -> DataFrame:
    """Every landed row with ``reason``: the first problem that makes it unusable, or null.

    Problems are an unknown ticker, a date that is no date or lies after ``as_of``, a missing
    close, and prices out of order; a missing or NaN price is left out of the comparisons.
    """
    known = symbols.select(F.col("ticker").alias("known_ticker")).distinct()
    day = lenient_quote_date("date")
    open_, high, low, close = (F.when(~F.isnan(c), F.col(c)) for c in ("open", "high", "low", "close"))
    disorder = [high < open_, high < low, high < close, low > open_, low > close]
    reason = (
        F.when(F.col("known_ticker").isNull(), "unknown_ticker")
        .when(day.isNull(), "bad_date")
        .when(day > F.lit(as_of).cast("date"), "future_date")
        .when(close.isNull(), "no_close")
        .when(reduce(or_, [F.coalesce(d, F.lit(False)) for d in disorder]), "price_order")
    )
    rows = landed.join(known, landed["ticker"] == known["known_ticker"], "left")
    return rows.select(*[landed[c] for c in landed.columns], reason.alias("reason"))
