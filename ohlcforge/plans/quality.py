"""Data-quality jobs over raw trade capture: de-duplication, validation, symbol normalisation,
catalogue coverage, file reconciliation and consistency reports.

Every job is a handful of grouped aggregations and equi-joins. The market catalogue and the file
listing are joined with ordinary joins; adaptive execution broadcasts them only when their
measured size is below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ohlcforge.functions.columns import (
    MS_PER_DAY,
    epoch_ms_of,
    exact_sum,
    floor_div_long,
    is_positive_number,
    iso_utc_text,
    market_symbol,
    utc_day,
)
from ohlcforge.operators.dedup import one_per_seq, one_per_trade, trade_key
from ohlcforge.plans.workspace import input_output_path
from ohlcforge.sources.stores import file_extension, latest_file_versions
from ohlcforge.sources.tables import markets, trade_files, trades

TRADE_COLUMNS = [
    "seq", "exchange", "symbol", "trade_id", "order_id", "timestamp", "datetime", "side",
    "taker_or_maker", "price", "amount", "cost", "fee", "info", "file_id", "fetched_at",
]


def utc_day_of_timestamp(c: str | Column) -> Column:
    """UTC date of a timestamp column, independent of the session time zone."""
    micros = F.unix_micros(F.col(c) if isinstance(c, str) else c)
    return F.date_from_unix_date(floor_div_long(micros, MS_PER_DAY * 1000).cast("int"))


def catalogue_keys(m: DataFrame, active_only: bool = False) -> DataFrame:
    """Distinct (exchange, symbol) listings of the market catalogue."""
    if active_only:
        m = m.where(F.col("active"))
    return m.select("exchange", "symbol").distinct()


def active_listing(m: DataFrame, *cols: str) -> DataFrame:
    """Per (exchange, symbol): the given columns of the active listing with the smallest id."""
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("market_id"))
    return (
        m.where(F.col("active"))
        .groupBy("exchange", "symbol")
        .agg(best.alias("_l"))
        .select("exchange", "symbol", *[F.col(f"_l.{c}").alias(c) for c in cols])
    )


def trade_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trade: re-delivered copies and second fetches dropped, smallest seq kept."""
    return one_per_trade(trades(spark, folder).select(*TRADE_COLUMNS))


# Validation rules, in reporting order.
VALIDATION_RULES = ("no_timestamp", "bad_price", "bad_amount", "no_cost", "unknown_market")


def validate_trades(t: DataFrame, m: DataFrame) -> DataFrame:
    """Every distinct trade record with ``reasons``: the rules it fails, in rule order."""
    keys = catalogue_keys(m).withColumn("_listed", F.lit(True))
    d = one_per_seq(t).withColumn("_norm", market_symbol("symbol"))
    d = d.join(
        keys.withColumnRenamed("exchange", "_kx").withColumnRenamed("symbol", "_ks"),
        (F.col("exchange") == F.col("_kx")) & (F.col("_norm") == F.col("_ks")),
        "left",
    )
    checks = {
        "no_timestamp": F.col("timestamp").isNull(),
        "bad_price": ~is_positive_number("price"),
        "bad_amount": ~is_positive_number("amount"),
        "no_cost": F.col("cost").isNull() | F.isnan("cost"),
        "unknown_market": F.col("_listed").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_RULES]), lambda x: x.isNotNull()
    )
    return d.withColumn("reasons", reasons).drop("_norm", "_kx", "_ks", "_listed")


def write_validated(validated: DataFrame, path: str) -> None:
    """Write validated records in one pass as two tables: ``<path>/outcome=clean`` (records that
    pass every rule, without reasons) and ``<path>/outcome=quarantine`` (failures and reasons)."""
    outcome = F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantine"))
    validated.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(
        path
    )


def trade_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine trade records that fail a rule, with every reason; clean records go to their
    own table. Returns the quarantine table as written."""
    path = out or input_output_path(spark, folder, "trade_validation")
    validated = validate_trades(trades(spark, folder), markets(spark, folder))
    write_validated(validated, path)
    # With its schema given, the table can be read even when no record failed.
    schema = validated.withColumn("outcome", F.lit("quarantine")).schema
    q = spark.read.schema(schema).parquet(path).where(F.col("outcome") == "quarantine")
    return q.select("seq", "exchange", "symbol", "reasons")


def symbol_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw (exchange, symbol) spelling with its normalised symbol, catalogue id and rows."""
    spellings = trades(spark, folder).groupBy("exchange", "symbol").agg(
        F.count(F.lit(1)).alias("trade_rows")
    )
    ids = (
        markets(spark, folder)
        .where(F.col("active"))
        .groupBy("exchange", "symbol")
        .agg(F.min("market_id").alias("market_id"))
        .withColumnRenamed("exchange", "_mx")
        .withColumnRenamed("symbol", "_ms")
    )
    d = spellings.withColumn("norm_symbol", market_symbol("symbol"))
    d = d.join(ids, (F.col("exchange") == F.col("_mx")) & (F.col("norm_symbol") == F.col("_ms")), "left")
    return d.select("exchange", "symbol", "norm_symbol", "market_id", "trade_rows")


def market_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue listings against traded markets: listings without trades and the reverse."""
    listed = markets(spark, folder).groupBy("exchange", "symbol").agg(
        F.count(F.lit(1)).alias("listings"), F.bool_or("active").alias("active")
    )
    traded = (
        trades(spark, folder)
        .groupBy(F.col("exchange"), market_symbol("symbol").alias("symbol"))
        .agg(
            F.count(F.lit(1)).alias("trade_rows"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    d = listed.join(traded, ["exchange", "symbol"], "full")
    return d.select(
        "exchange",
        "symbol",
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce("active", F.lit(False)).alias("active"),
        F.coalesce("trade_rows", F.lit(0)).cast("bigint").alias("trade_rows"),
        "first_ts",
        "last_ts",
    )


def _rows_per_file(t: DataFrame) -> DataFrame:
    return t.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"))


def file_row_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose claimed row count is missing or differs from the trade rows loaded from them."""
    files = latest_file_versions(trade_files(spark, folder))
    d = files.join(_rows_per_file(trades(spark, folder)), "file_id", "left")
    actual = F.coalesce("_rows", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("row_count").isNull(), F.lit("missing"))
        .when(F.col("row_count") < actual, F.lit("short"))
        .otherwise(F.lit("over"))
    )
    d = d.where(F.col("row_count").isNull() | (F.col("row_count") != actual))
    return d.select(
        "file_id", "path", F.col("row_count").alias("claimed"), actual.alias("actual"), status.alias("status")
    )


def unreadable_files_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files a Parquet-only reader skips because of their extension, with the records lost."""
    files = latest_file_versions(trade_files(spark, folder)).withColumn(
        "extension", file_extension("path")
    )
    files = files.where(F.col("extension") != F.lit("parquet"))
    d = files.join(_rows_per_file(trades(spark, folder)), "file_id", "left")
    return d.select(
        "file_id", "store", "bucket", "path", "extension",
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("trade_rows"),
    )


def _delay_ms() -> Column:
    return epoch_ms_of("fetched_at") - F.col("timestamp")


def late_trade_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late records arrive after their trade time, per exchange and trade day."""
    t = trades(spark, folder).select("seq", "exchange", "timestamp", "fetched_at")
    d = one_per_seq(t.where(F.col("timestamp").isNotNull())).withColumn("_delay", _delay_ms())
    agg = d.groupBy("exchange", utc_day("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > 600_000, True)).alias("late_rows"),
        F.max("_delay").alias("max_delay_ms"),
    )
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def datetime_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose ISO datetime text does not state the instant of ``timestamp`` in the
    canonical ``YYYY-MM-DDTHH:MM:SS.mmmZ`` form."""
    d = one_per_seq(trades(spark, folder).select("seq", "timestamp", "datetime"))
    d = d.withColumn("expected", iso_utc_text("timestamp"))
    issue = (
        F.when(F.col("timestamp").isNull() & F.col("datetime").isNotNull(), F.lit("missing_timestamp"))
        .when(F.col("datetime").isNull() & F.col("timestamp").isNotNull(), F.lit("missing_datetime"))
        .when(
            F.col("datetime").isNotNull()
            & F.col("timestamp").isNotNull()
            & (F.col("datetime") != F.col("expected")),
            F.lit("mismatch"),
        )
    )
    return d.withColumn("issue", issue).where(F.col("issue").isNotNull())


def cost_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose traded value disagrees with price x amount x contract size."""
    t = trades(spark, folder).select("seq", "exchange", "symbol", "price", "amount", "cost")
    d = one_per_seq(t).where(
        F.col("price").isNotNull() & F.col("amount").isNotNull() & F.col("cost").isNotNull()
    )
    sizes = active_listing(markets(spark, folder), "contract_size")
    sizes = sizes.withColumnRenamed("exchange", "_mx").withColumnRenamed("symbol", "_ms")
    d = d.join(
        sizes,
        (F.col("exchange") == F.col("_mx")) & (market_symbol("symbol") == F.col("_ms")),
        "left",
    )
    size = F.when(F.isnan("contract_size"), None).otherwise(F.col("contract_size"))
    d = d.withColumn("expected", F.col("price") * F.col("amount") * F.coalesce(size, F.lit(1.0)))
    tolerance = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("expected"))
    d = d.where(F.abs(F.col("cost") - F.col("expected")) > tolerance)
    return d.select(
        "seq", "exchange", "symbol", "cost", "expected",
        F.try_divide(F.col("cost") - F.col("expected"), F.col("expected")).alias("rel_diff"),
    )


def duplicate_trade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and refetched records per exchange and arrival day."""
    t = trades(spark, folder).select("seq", "exchange", "symbol", "trade_id", "fetched_at")
    # Copies collapse first (map-side), keeping how many rows each record had.
    per_seq = t.groupBy("seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("exchange").alias("exchange"),
        F.first("symbol").alias("symbol"),
        F.first("trade_id").alias("trade_id"),
        F.first("fetched_at").alias("fetched_at"),
    )
    first_seq = F.min("seq").over(Window.partitionBy(trade_key()))
    per_seq = per_seq.withColumn(
        "_refetched", F.col("trade_id").isNotNull() & (F.col("seq") != first_seq)
    )
    agg = per_seq.groupBy("exchange", utc_day_of_timestamp("fetched_at").alias("day")).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count(F.when(F.col("_refetched"), True)).alias("refetched_rows"),
    )
    return agg.select(
        "exchange", "day", "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "refetched_rows",
    )


def fee_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fees paid per exchange, fee currency and trade day, each trade counted once."""
    t = trades(spark, folder).select("seq", "exchange", "symbol", "trade_id", "timestamp", "fee")
    d = one_per_trade(t).where(
        F.col("timestamp").isNotNull() & F.col("fee").isNotNull() & F.col("fee.cost").isNotNull()
    )
    return d.groupBy(
        "exchange", F.col("fee.currency").alias("currency"), utc_day("timestamp").alias("day")
    ).agg(exact_sum("fee.cost").alias("fee_total"), F.count(F.lit(1)).alias("fee_trades"))


# DuckDB statements stating what the jobs above return.
_NORM_SQL = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_DAY_SQL = "(DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER))"
_EXT_SQL = "regexp_extract({p}, '[^.]*$')"

TRADE_DEDUP_SQL = f"""
SELECT {', '.join(TRADE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY CASE WHEN trade_id IS NULL THEN 's' || seq
                        ELSE 't' || exchange || chr(1) || trade_id || chr(1) || {_NORM_SQL.format(c='symbol')} END
      ORDER BY seq) AS rn
  FROM (SELECT DISTINCT ON (seq) * FROM trades))
WHERE rn = 1"""

TRADE_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM trades),
     k AS (SELECT DISTINCT exchange, symbol FROM markets),
     r AS (
  SELECT d.seq, d.exchange, d.symbol,
         list_filter([
           CASE WHEN d.timestamp IS NULL THEN 'no_timestamp' END,
           CASE WHEN d.price IS NULL OR isnan(d.price) OR d.price <= 0 THEN 'bad_price' END,
           CASE WHEN d.amount IS NULL OR isnan(d.amount) OR d.amount <= 0 THEN 'bad_amount' END,
           CASE WHEN d.cost IS NULL OR isnan(d.cost) THEN 'no_cost' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM k WHERE k.exchange = d.exchange
                                  AND k.symbol = {_NORM_SQL.format(c='d.symbol')}) THEN 'unknown_market' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM d)
SELECT * FROM r WHERE len(reasons) > 0"""

SYMBOL_NORMALIZATION_SQL = f"""
SELECT t.exchange, t.symbol, {_NORM_SQL.format(c='t.symbol')} AS norm_symbol,
       (SELECT min(market_id) FROM markets m WHERE m.active AND m.exchange = t.exchange
          AND m.symbol = {_NORM_SQL.format(c='t.symbol')}) AS market_id,
       count(*) AS trade_rows
FROM trades t GROUP BY t.exchange, t.symbol"""

MARKET_COVERAGE_SQL = f"""
WITH l AS (SELECT exchange, symbol, count(*) AS listings, bool_or(active) AS active
           FROM markets GROUP BY ALL),
     t AS (SELECT exchange, {_NORM_SQL.format(c='symbol')} AS symbol, count(*) AS trade_rows,
                  min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM trades GROUP BY ALL)
SELECT coalesce(l.exchange, t.exchange) AS exchange, coalesce(l.symbol, t.symbol) AS symbol,
       coalesce(listings, 0)::BIGINT AS listings, coalesce(active, false) AS active,
       coalesce(trade_rows, 0)::BIGINT AS trade_rows, first_ts, last_ts
FROM l FULL JOIN t ON l.exchange = t.exchange AND l.symbol = t.symbol"""

FILE_ROW_COUNT_RECONCILE_SQL = """
WITH f AS (SELECT DISTINCT ON (file_id) * FROM trade_files ORDER BY file_id, landed_at DESC),
     n AS (SELECT file_id, count(*) AS c FROM trades GROUP BY file_id)
SELECT f.file_id, f.path, f.row_count AS claimed, coalesce(n.c, 0)::BIGINT AS actual,
       CASE WHEN f.row_count IS NULL THEN 'missing'
            WHEN f.row_count < coalesce(n.c, 0) THEN 'short' ELSE 'over' END AS status
FROM f LEFT JOIN n USING (file_id)
WHERE f.row_count IS NULL OR f.row_count <> coalesce(n.c, 0)"""

UNREADABLE_FILES_REPORT_SQL = f"""
WITH f AS (SELECT DISTINCT ON (file_id) * FROM trade_files ORDER BY file_id, landed_at DESC),
     n AS (SELECT file_id, count(*) AS c FROM trades GROUP BY file_id)
SELECT f.file_id, f.store, f.bucket, f.path, {_EXT_SQL.format(p='f.path')} AS extension,
       coalesce(n.c, 0)::BIGINT AS trade_rows
FROM f LEFT JOIN n USING (file_id)
WHERE {_EXT_SQL.format(p='f.path')} <> 'parquet'"""

LATE_TRADE_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) exchange, timestamp,
                  (epoch_us(fetched_at) // 1000) - timestamp AS delay
           FROM trades WHERE timestamp IS NOT NULL)
SELECT exchange, {_DAY_SQL.format(ms='timestamp')} AS day, count(*) AS rows,
       count(*) FILTER (WHERE delay > 600000) AS late_rows, max(delay) AS max_delay_ms,
       (count(*) FILTER (WHERE delay > 600000)) / count(*) AS late_share
FROM d GROUP BY ALL"""

DATETIME_CONSISTENCY_CHECK_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) seq, timestamp, datetime,
                  strftime(make_timestamp(timestamp * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS expected
           FROM trades),
     i AS (SELECT *, CASE WHEN timestamp IS NULL AND datetime IS NOT NULL THEN 'missing_timestamp'
                          WHEN datetime IS NULL AND timestamp IS NOT NULL THEN 'missing_datetime'
                          WHEN datetime IS NOT NULL AND timestamp IS NOT NULL
                               AND datetime <> expected THEN 'mismatch' END AS issue FROM d)
SELECT * FROM i WHERE issue IS NOT NULL"""

COST_CONSISTENCY_CHECK_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) seq, exchange, symbol, price, amount, cost FROM trades
           WHERE price IS NOT NULL AND amount IS NOT NULL AND cost IS NOT NULL),
     s AS (SELECT DISTINCT ON (exchange, symbol) exchange, symbol, contract_size
           FROM markets WHERE active ORDER BY exchange, symbol, market_id),
     e AS (SELECT d.*, d.price * d.amount * coalesce(CASE WHEN isnan(s.contract_size) THEN NULL
                                                      ELSE s.contract_size END, 1.0) AS expected
           FROM d LEFT JOIN s ON s.exchange = d.exchange AND s.symbol = {_NORM_SQL.format(c='d.symbol')})
SELECT seq, exchange, symbol, cost, expected,
       CASE WHEN expected = 0 THEN NULL ELSE (cost - expected) / expected END AS rel_diff
FROM e WHERE abs(cost - expected) > 1e-6 * greatest(1.0, abs(expected))"""

DUPLICATE_TRADE_REPORT_SQL = f"""
WITH c AS (SELECT seq, count(*) AS copies, any_value(exchange) AS exchange, any_value(symbol) AS symbol,
                  any_value(trade_id) AS trade_id, any_value(fetched_at) AS fetched_at
           FROM trades GROUP BY seq),
     r AS (SELECT *, trade_id IS NOT NULL AND seq <> min(seq) OVER (
                   PARTITION BY CASE WHEN trade_id IS NULL THEN 's' || seq
                   ELSE 't' || exchange || chr(1) || trade_id || chr(1) || {_NORM_SQL.format(c='symbol')} END)
                   AS refetched FROM c)
SELECT exchange, (DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER)) AS day,
       sum(copies)::BIGINT AS rows, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE refetched) AS refetched_rows
FROM r GROUP BY ALL"""

FEE_TOTALS_SQL = f"""
WITH d AS ({TRADE_DEDUP_SQL})
SELECT exchange, fee.currency AS currency, {_DAY_SQL.format(ms='timestamp')} AS day,
       sum(fee.cost)::DOUBLE AS fee_total, count(*) AS fee_trades
FROM d WHERE timestamp IS NOT NULL AND fee IS NOT NULL AND fee.cost IS NOT NULL
GROUP BY ALL"""
