"""Data-quality jobs against DuckDB statements."""

import pytest

from ohlcforge.plans import quality as qa
from tests.compare import assert_same_rows, duck

CASES = [
    (qa.trade_dedup, qa.TRADE_DEDUP_SQL),
    (qa.trade_validation, qa.TRADE_VALIDATION_SQL),
    (qa.symbol_normalization, qa.SYMBOL_NORMALIZATION_SQL),
    (qa.market_coverage, qa.MARKET_COVERAGE_SQL),
    (qa.file_row_count_reconcile, qa.FILE_ROW_COUNT_RECONCILE_SQL),
    (qa.unreadable_files_report, qa.UNREADABLE_FILES_REPORT_SQL),
    (qa.late_trade_report, qa.LATE_TRADE_REPORT_SQL),
    (qa.datetime_consistency_check, qa.DATETIME_CONSISTENCY_CHECK_SQL),
    (qa.cost_consistency_check, qa.COST_CONSISTENCY_CHECK_SQL),
    (qa.duplicate_trade_report, qa.DUPLICATE_TRADE_REPORT_SQL),
    (qa.fee_totals, qa.FEE_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder, sql))


def test_dedup_laws(spark, sf001):
    rows = qa.trade_dedup(spark, sf001).collect()
    seqs = [r.seq for r in rows]
    assert len(seqs) == len(set(seqs))
    keys = [(r.exchange, r.trade_id, r.symbol.strip().upper()) for r in rows if r.trade_id is not None]
    assert len(keys) == len(set(keys))
