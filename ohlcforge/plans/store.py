"""Bar-store and ingest jobs: merging fresh bars into stored ones, backfills, roll-ups, drift
checks and checkpointed incremental loads.

Restart safety comes from two rules. Every load or merge writes to a folder named after the run
(``overwrite`` mode), so running it again replaces that folder instead of adding to it. The run's
checkpoint is appended to a small checkpoint table only after that write has committed, and the
next run starts from the greatest checkpoint stored. A run that stops between the two steps is
simply repeated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ohlcforge.functions.columns import MS_PER_DAY, MS_PER_HOUR, floor_div_long, utc_day
from ohlcforge.operators.bars import TICK_COLUMNS, bars
from ohlcforge.plans.quality import TRADE_COLUMNS
from ohlcforge.plans.requests import write_partitions
from ohlcforge.plans.workspace import input_output_path
from ohlcforge.sources.schema import TRADES_SCHEMA
from ohlcforge.sources.stores import READABLE_EXTENSION, file_extension
from ohlcforge.sources.tables import stored_bars, trade_files, trades

MARKET = ["exchange", "symbol"]
BAR_KEY = ["exchange", "symbol", "unit", "quantity", "bin"]
BAR_VALUES = ["datetime", "open", "high", "low", "close", "value", "volume", "win"]
HOURLY = ("milliseconds", 3_600_000.0)


def utc_ms(text: str) -> int:
    """Epoch milliseconds of an ISO-8601 UTC instant such as '2026-03-15T00:00:00Z'."""
    return int(datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).timestamp() * 1000)


def market_hourly_bars(ticks: DataFrame) -> DataFrame:
    """Hourly bars per (exchange, symbol as stored), keyed like the bar store."""
    cols = list(dict.fromkeys(["seq", *MARKET, *TICK_COLUMNS]))
    b = bars(ticks.select(*cols), "milliseconds", MS_PER_HOUR, by=MARKET, ordered=False)
    return b.withColumnRenamed("timestamp_group", "bin")


def latest_stored(stored: DataFrame, *, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """One stored bar per key: the latest write (then the greatest of ``tie_break`` columns)."""
    rank = F.struct(F.col("written_at"), *[F.col(c) for c in tie_break])
    latest = F.max_by(F.struct(*[F.col(c) for c in BAR_VALUES]), rank)
    return stored.groupBy(*BAR_KEY).agg(latest.alias("_v")).select(
        *BAR_KEY, *[F.col(f"_v.{c}").alias(c) for c in BAR_VALUES]
    )


# ---------------------------------------------------------------- checkpoints


def read_checkpoint(spark: SparkSession, path: str, default: int) -> int:
    """The greatest checkpoint (epoch microseconds) stored at ``path``, or ``default`` when none
    was stored yet. Any other failure to read it is raised."""
    try:
        stored = spark.read.schema("checkpoint_us bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return default
    greatest = stored.agg(F.max("checkpoint_us").alias("c")).first().c
    return default if greatest is None else int(greatest)


def store_checkpoint(spark: SparkSession, path: str, value_us: int) -> None:
    """Append a checkpoint; called only after the data it covers has been committed."""
    spark.createDataFrame([(int(value_us),)], "checkpoint_us bigint").write.mode("append").parquet(path)


# ---------------------------------------------------------------- jobs


def stored_bars_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge fresh hourly per-market bars into the stored bars: every new bar, plus the latest
    stored row of each key no new bar has. Written as the new bar store; a rerun on the same
    inputs writes the same store."""
    t = trades(spark, folder).where(F.col("timestamp").isNotNull())
    new = (
        market_hourly_bars(t)
        .withColumn("unit", F.lit(HOURLY[0]))
        .withColumn("quantity", F.lit(HOURLY[1]))
        .withColumn("source", F.lit("new"))
    )
    kept = (
        latest_stored(stored_bars(spark, folder))
        .join(new.select(*BAR_KEY), BAR_KEY, "left_anti")
        .withColumn("source", F.lit("stored"))
    )
    cols = [*BAR_KEY, *BAR_VALUES, "source"]
    merged = new.select(*cols).unionByName(kept.select(*cols))
    path = out or input_output_path(spark, folder, "bar_store_upsert")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "exchange", "symbol", "unit", "quantity", "bin", "datetime", "open", "high", "low",
        "close", "value", "volume", "win", "source",
    )


def backfill_days(ticks: DataFrame, first_day: str, last_day: str, path: str) -> None:
    """Recompute per-market hourly bars for the UTC days ``first_day``..``last_day`` and replace
    exactly those date partitions of the bar folder at ``path``. A day without trades gets an
    empty partition."""
    start = utc_ms(f"{first_day}T00:00:00Z")
    end = utc_ms(f"{last_day}T00:00:00Z") + MS_PER_DAY
    t = ticks.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    b = market_hourly_bars(t).withColumnRenamed("bin", "timestamp_group")
    b = b.withColumn("date", utc_day(F.col("timestamp_group") * MS_PER_HOUR))
    write_partitions(b, path, "date")
    traded = {r.day for r in t.select(utc_day("timestamp").alias("day")).distinct().collect()}
    day = date.fromisoformat(first_day)
    while day <= date.fromisoformat(last_day):
        if day not in traded:
            b.where(F.lit(False)).drop("date").write.mode("overwrite").parquet(f"{path}/date={day}")
        day += timedelta(days=1)


def bar_backfill_overwrite(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Backfill 2026-03-10 to 2026-03-12: only those date partitions of the bar folder are
    replaced; returns the bars of those days as the folder holds them."""
    path = out or input_output_path(spark, folder, "bar_folder")
    backfill_days(trades(spark, folder), "2026-03-10", "2026-03-12", path)
    days = [F.lit(d).cast("date") for d in ("2026-03-10", "2026-03-11", "2026-03-12")]
    b = spark.read.parquet(path).where(F.col("date").isin(*days))
    return b.select(
        *MARKET, "timestamp_group", "date", "datetime", "open", "high", "low", "close", "value",
        "volume", "win",
    )


def stored_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars per market from the stored hourly bars, using the latest write of each hour
    (ties: greatest volume, then value)."""
    s = stored_bars(spark, folder).where(
        (F.col("unit") == HOURLY[0]) & (F.col("quantity") == HOURLY[1])
    )
    hourly = latest_stored(s, tie_break=("volume", "value"))
    d = hourly.withColumn("day", utc_day(F.col("bin") * MS_PER_HOUR))
    agg = d.groupBy(*MARKET, "day").agg(
        # A struct key keeps bars with a null bin (they form the null day) in the ordering.
        F.min_by("open", F.struct("bin")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.struct("bin")).alias("close"),
        F.sum(F.col("value").try_cast("decimal(38,18)")).cast("double").alias("value"),
        F.sum(F.col("volume").try_cast("decimal(38,18)")).cast("double").alias("volume"),
        F.count(F.lit(1)).alias("hours"),
    )
    return agg.withColumn("win", F.coalesce(F.col("close") > F.col("open"), F.lit(False)))


def _readable_file_ids(files: DataFrame, landed_after_us: int | None = None, landed_until_us: int | None = None) -> DataFrame:
    cond = file_extension("path") == F.lit(READABLE_EXTENSION)
    if landed_after_us is not None:
        cond = cond & (F.unix_micros("landed_at") > landed_after_us)
    if landed_until_us is not None:
        cond = cond & (F.unix_micros("landed_at") <= landed_until_us)
    return files.where(cond).select("file_id").distinct()


def touched_hours(ticks: DataFrame, files: DataFrame, since_us: int) -> DataFrame:
    """Distinct (exchange, symbol, timestamp_group) of timed ticks in readable files landed
    after ``since_us``."""
    fresh = ticks.join(_readable_file_ids(files, since_us), "file_id", "left_semi")
    return (
        fresh.where(F.col("timestamp").isNotNull())
        .select(*MARKET, floor_div_long("timestamp", MS_PER_HOUR).alias("timestamp_group"))
        .distinct()
    )


def refresh_touched_bars(ticks: DataFrame, files: DataFrame, since_us: int) -> DataFrame:
    """Per-market hourly bars of every (market, hour) touched by a readable file landed after
    ``since_us``, recomputed from all ticks of readable files in that market and hour."""
    readable = ticks.join(_readable_file_ids(files), "file_id", "left_semi")
    r = readable.withColumn("timestamp_group", floor_div_long("timestamp", MS_PER_HOUR))
    r = r.join(touched_hours(ticks, files, since_us), [*MARKET, "timestamp_group"], "left_semi")
    cols = list(dict.fromkeys(["seq", *MARKET, *TICK_COLUMNS]))
    return bars(r.select(*cols), "milliseconds", MS_PER_HOUR, by=MARKET, ordered=False)


def merge_into_store(spark: SparkSession, root: str, fresh: DataFrame, until_us: int) -> str:
    """Replace the fresh bars' keys in the bar store at ``root`` and commit a new version named
    by ``until_us``; the checkpoint is stored after the version is written. Returns the path of
    the current version."""
    ckpt_path = f"{root}/_checkpoints"
    key = [*MARKET, "timestamp_group"]
    previous = read_checkpoint(spark, ckpt_path, -1)
    version_path = f"{root}/versions/checkpoint_us={until_us}"
    if previous == until_us:
        return version_path
    if previous >= 0:
        old = spark.read.parquet(f"{root}/versions/checkpoint_us={previous}")
        merged = fresh.unionByName(old.join(fresh.select(*key), key, "left_anti"))
    else:
        merged = fresh
    merged.write.mode("overwrite").parquet(version_path)
    store_checkpoint(spark, ckpt_path, until_us)
    return version_path


def incremental_bar_refresh(
    spark: SparkSession, folder: str, store: str | None = None, start: str = "2026-03-15T00:00:00Z"
) -> DataFrame:
    """Recompute only the hourly bars touched by files landed since the stored checkpoint (or
    ``start`` on the first run), merge them into the bar store, then store the greatest
    ``landed_at`` read as the next checkpoint. Returns the store's bars for the hours touched
    by files landed after ``start``, so a rerun returns the same rows."""
    root = store or input_output_path(spark, folder, "incremental_bar_store")
    start_us = utc_ms(start) * 1000
    since = read_checkpoint(spark, f"{root}/_checkpoints", start_us)
    files = trade_files(spark, folder)
    t = trades(spark, folder)
    until = files.agg(F.max(F.unix_micros("landed_at")).alias("m")).first().m
    current = spark.read.parquet(
        merge_into_store(spark, root, refresh_touched_bars(t, files, since), until)
    )
    touched = touched_hours(t, files, start_us)
    return current.join(touched, [*MARKET, "timestamp_group"], "left_semi").select(
        *MARKET, "timestamp_group", "datetime", "open", "high", "low", "close", "value", "volume", "win"
    )


def _relatively_equal(a: Column, b: Column) -> Column:
    both_null = a.isNull() & b.isNull()
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(close, F.lit(False))


def stored_bars_drift(
    spark: SparkSession, folder: str, start: str = "2026-03-01T00:00:00Z", end: str = "2026-03-03T00:00:00Z"
) -> DataFrame:
    """Stored hourly bars against bars recomputed from trades over hours in [start, end):
    'only_stored', 'only_new', 'match' (all six values within 1e-9 relative) or 'differs'."""
    lo, hi = utc_ms(start) // MS_PER_HOUR, utc_ms(end) // MS_PER_HOUR
    s = stored_bars(spark, folder).where(
        (F.col("unit") == HOURLY[0]) & (F.col("quantity") == HOURLY[1])
        & (F.col("bin") >= lo) & (F.col("bin") < hi)
    )
    stored = latest_stored(s).select(*MARKET, "bin", *[F.col(c).alias(f"s_{c}") for c in BAR_VALUES])
    t = trades(spark, folder).where(
        (F.col("timestamp") >= lo * MS_PER_HOUR) & (F.col("timestamp") < hi * MS_PER_HOUR)
    )
    new = market_hourly_bars(t).select(*MARKET, "bin", *[F.col(c).alias(f"n_{c}") for c in BAR_VALUES])
    d = stored.join(new, [*MARKET, "bin"], "full")
    in_stored = F.col("s_win").isNotNull()
    in_new = F.col("n_win").isNotNull()
    same = None
    for c in ("open", "high", "low", "close", "value", "volume"):
        eq = _relatively_equal(F.col(f"s_{c}"), F.col(f"n_{c}"))
        same = eq if same is None else same & eq
    status = (
        F.when(~in_new, F.lit("only_stored"))
        .when(~in_stored, F.lit("only_new"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return d.select(
        *MARKET, "bin",
        F.col("s_close").alias("stored_close"), F.col("n_close").alias("new_close"),
        F.col("s_volume").alias("stored_volume"), F.col("n_volume").alias("new_volume"),
        status.alias("status"),
    )


def ingest_landed_files(
    spark: SparkSession, ticks: DataFrame, files: DataFrame, table: str, start_us: int
) -> int:
    """Load the ticks of readable files landed since the last stored checkpoint into the tick
    table at ``table`` (partitioned by trade date), list skipped files, then store the new
    checkpoint. Returns the checkpoint of this run. Safe to repeat after a stop."""
    ckpt_path = f"{table}/_checkpoints"
    since = read_checkpoint(spark, ckpt_path, start_us)
    until = files.agg(F.max(F.unix_micros("landed_at")).alias("m")).first().m
    if until is None or until <= since:
        return since
    window = (F.unix_micros("landed_at") > since) & (F.unix_micros("landed_at") <= until)
    landed = files.where(window)
    landed.where(file_extension("path") != READABLE_EXTENSION).select(
        "file_id", "store", "bucket", "path", "landed_at"
    ).write.mode("overwrite").parquet(f"{table}/_skipped/load_us={until}")
    due = landed.where(file_extension("path") == READABLE_EXTENSION).select("file_id").distinct()
    rows = ticks.join(due, "file_id", "left_semi").withColumn("date", utc_day("timestamp"))
    write_partitions(rows, f"{table}/data/load_us={until}", "date")
    store_checkpoint(spark, ckpt_path, until)
    return until


def current_ticks(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the tick table, each file's rows taken from its latest load only (a file landed
    again replaces what was loaded from it before). None if nothing was loaded yet."""
    fields = [TRADES_SCHEMA[c] for c in TRADE_COLUMNS]
    schema = StructType([*fields, StructField("load_us", LongType()), StructField("date", DateType())])
    try:
        d = spark.read.schema(schema).parquet(f"{table}/data")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    latest = d.groupBy("file_id").agg(F.max("load_us").alias("load_us"))
    return d.join(latest, ["file_id", "load_us"], "left_semi")


def landed_file_ingest(
    spark: SparkSession, folder: str, table: str | None = None, start: str = "2026-03-15T00:00:00Z"
) -> DataFrame:
    """Incremental, restartable load of files landed after ``start`` (or the stored checkpoint)
    into the tick table; returns the rows loaded since ``start``."""
    path = table or input_output_path(spark, folder, "tick_table")
    start_us = utc_ms(start) * 1000
    ingest_landed_files(
        spark, trades(spark, folder).select(*TRADE_COLUMNS), trade_files(spark, folder), path, start_us
    )
    d = current_ticks(spark, path).where(F.col("load_us") > start_us)
    return d.select(*TRADE_COLUMNS)


__all__ = [
    "bar_backfill_overwrite",
    "current_ticks",
    "incremental_bar_refresh",
    "ingest_landed_files",
    "landed_file_ingest",
    "stored_bars_drift",
    "stored_bars_upsert",
    "stored_daily_rollup",
]


# DuckDB statements stating what the jobs above return.
_O_SQL = "timestamp NULLS FIRST, seq"
_BAR_SQL = (
    f"last(datetime ORDER BY {_O_SQL}) AS datetime, first(price ORDER BY {_O_SQL}) AS open,"
    f" max(price) AS high, min(price) AS low, last(price ORDER BY {_O_SQL}) AS close,"
    " sum(cost)::DOUBLE AS value, sum(amount)::DOUBLE AS volume,"
    f" coalesce(last(price ORDER BY {_O_SQL}) > first(price ORDER BY {_O_SQL}), false) AS win"
)
_LATEST_SQL = (
    "SELECT DISTINCT ON (exchange, symbol, unit, quantity, bin) * FROM stored_bars"
    " ORDER BY exchange, symbol, unit, quantity, bin, written_at DESC{extra}"
)
_READABLE_SQL = "regexp_extract(path, '[^.]*$') = 'parquet'"

STORED_BARS_UPSERT_SQL = f"""
WITH n AS (SELECT exchange, symbol, 'milliseconds' AS unit, 3600000.0::DOUBLE AS quantity,
                  floor(timestamp / 3600000)::BIGINT AS bin, {_BAR_SQL}
           FROM trades WHERE timestamp IS NOT NULL GROUP BY exchange, symbol, bin),
     s AS ({_LATEST_SQL.format(extra='')})
SELECT *, 'new' AS source FROM n
UNION ALL
SELECT s.exchange, s.symbol, s.unit, s.quantity, s.bin, s.datetime, s.open, s.high, s.low, s.close,
       s.value, s.volume, s.win, 'stored' AS source
FROM s ANTI JOIN n USING (exchange, symbol, unit, quantity, bin)"""

BAR_BACKFILL_OVERWRITE_SQL = f"""
SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS timestamp_group,
       (DATE '1970-01-01' + CAST(floor(timestamp / 86400000) AS INTEGER)) AS date, {_BAR_SQL}
FROM trades WHERE timestamp >= {utc_ms('2026-03-10T00:00:00Z')} AND timestamp < {utc_ms('2026-03-13T00:00:00Z')}
GROUP BY ALL"""

STORED_DAILY_ROLLUP_SQL = f"""
WITH h AS ({_LATEST_SQL.format(extra=', volume DESC, value DESC').replace('FROM stored_bars', "FROM stored_bars WHERE unit = 'milliseconds' AND quantity = 3600000")})
SELECT exchange, symbol, (DATE '1970-01-01' + CAST(floor(bin * 3600000 / 86400000) AS INTEGER)) AS day,
       first(open ORDER BY bin) AS open, max(high) AS high, min(low) AS low, last(close ORDER BY bin) AS close,
       sum(value)::DOUBLE AS value, sum(volume)::DOUBLE AS volume, count(*) AS hours,
       coalesce(last(close ORDER BY bin) > first(open ORDER BY bin), false) AS win
FROM h GROUP BY ALL"""

INCREMENTAL_BAR_REFRESH_SQL = f"""
WITH r AS (SELECT * FROM trades WHERE file_id IN (SELECT file_id FROM trade_files WHERE {_READABLE_SQL})),
     n AS (SELECT DISTINCT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS timestamp_group FROM trades
           WHERE timestamp IS NOT NULL AND file_id IN (SELECT file_id FROM trade_files WHERE {_READABLE_SQL}
           AND landed_at > TIMESTAMPTZ '2026-03-15 00:00:00+00'))
SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS timestamp_group, {_BAR_SQL}
FROM r SEMI JOIN n ON n.exchange = r.exchange AND n.symbol = r.symbol
     AND n.timestamp_group = floor(r.timestamp / 3600000)
GROUP BY ALL"""

STORED_BARS_DRIFT_SQL = f"""
WITH s AS ({_LATEST_SQL.format(extra='').replace('FROM stored_bars', "FROM stored_bars WHERE unit = 'milliseconds' AND quantity = 3600000 AND bin >= 492312 AND bin < 492360")}),
     n AS (SELECT exchange, symbol, floor(timestamp / 3600000)::BIGINT AS bin, {_BAR_SQL} FROM trades
           WHERE timestamp >= 492312::BIGINT * 3600000 AND timestamp < 492360::BIGINT * 3600000 GROUP BY ALL),
     j AS (SELECT coalesce(s.exchange, n.exchange) AS exchange, coalesce(s.symbol, n.symbol) AS symbol,
                  coalesce(s.bin, n.bin) AS bin, s.close AS stored_close, n.close AS new_close,
                  s.volume AS stored_volume, n.volume AS new_volume, s.win IS NOT NULL AS in_s, n.win IS NOT NULL AS in_n,
                  [s.open, s.high, s.low, s.close, s.value, s.volume] AS sv, [n.open, n.high, n.low, n.close, n.value, n.volume] AS nv
           FROM s FULL JOIN n ON s.exchange = n.exchange AND s.symbol = n.symbol AND s.bin = n.bin)
SELECT exchange, symbol, bin, stored_close, new_close, stored_volume, new_volume,
       CASE WHEN NOT in_n THEN 'only_stored' WHEN NOT in_s THEN 'only_new'
            WHEN list_bool_and(list_transform(range(1, 7), lambda i: (sv[i] IS NULL AND nv[i] IS NULL)
                 OR coalesce(abs(sv[i] - nv[i]) <= 1e-9 * greatest(abs(sv[i]), abs(nv[i])), false)))
            THEN 'match' ELSE 'differs' END AS status
FROM j"""

LANDED_FILE_INGEST_SQL = f"""
SELECT * FROM trades WHERE file_id IN (
  SELECT file_id FROM trade_files WHERE {_READABLE_SQL}
  AND landed_at > TIMESTAMPTZ '2026-03-15 00:00:00+00'
  AND landed_at <= (SELECT max(landed_at) FROM trade_files))"""
