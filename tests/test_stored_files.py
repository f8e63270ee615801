"""Bars from files in stores. Mounted folders stand for the stores; all trades are made up for the tests."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ohlcforge.plans.stored_files import locate_files, recorder_stores, write_file_bars

HOUR = 3_600_000
CATALOGUE = "store string, bucket string, path string, file_id long"


def put(root, store, bucket, path, rows, columns=("timestamp", "datetime", "symbol", "price", "amount", "cost", "seq")):
    name = os.path.join(root, store, bucket, path)
    os.makedirs(os.path.dirname(name), exist_ok=True)
    kinds = dict(timestamp=pa.int64(), datetime=pa.string(), symbol=pa.string(), seq=pa.int64())
    table = {c: pa.array([row[i] for row in rows], kinds.get(c, pa.float64())) for i, c in enumerate(columns)}
    pq.write_table(pa.table(table), name)


@pytest.fixture
def store(spark, tmp_path):
    root = str(tmp_path)
    put(root, "s3fs", "b", "x/a b+c%.parquet", [
        (HOUR, "t1", "A", 1.0, 2.0, 2.0, 5), (HOUR, "t0", "B", 3.0, None, None, 4), (None, None, "C", None, 1.0, 1.0, 1)
    ])
    # Rows without seq are in file order.
    put(root, "gcsfs", "b", "x/a.parquet", [(HOUR + 1, "u", "A", 5.0, 1.0, 1.0), (HOUR + 1, "v", "B", 6.0, 1.0, 1.0)],
        ("timestamp", "datetime", "symbol", "price", "amount", "cost"))
    put(root, "azfs", "c", "empty.parquet", [])
    templates = {s: f"file://{root}/{s}/{{bucket}}/{{path}}" for s in ("s3fs", "gcsfs", "azfs")}
    return root, templates


def catalogue(spark, *rows):
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], CATALOGUE)


READABLE = [("s3fs", "b", "x/a b+c%.parquet"), ("gcsfs", "b", "x/a.parquet"), ("azfs", "c", "empty.parquet")]


def test_one_table_of_bars_from_all_files(spark, store, tmp_path):
    root, templates = store
    bad = [("ftp", "b", "a.parquet"), (None, "b", "a.parquet"), ("s3fs", "b", "a.PARQUET"), ("s3fs", "b", "a.parquet.tmp"),
           ("s3fs", "b", "plain"), ("s3fs", None, "a.parquet")]
    # A file that landed twice is read once.
    files = catalogue(spark, *READABLE, READABLE[0], *bad)
    for _ in range(2):
        bars = write_file_bars(spark, files, templates, f"file://{root}/out").collect()
        got = {(r.store, r.path, r.timestamp_group): tuple(r)[4:] for r in bars}
        assert len(bars) == 3 and got == {
            ("s3fs", "x/a b+c%.parquet", 1): ("t1", "B", 3.0, 3.0, 1.0, 1.0, 2.0, 2.0, False),
            ("s3fs", "x/a b+c%.parquet", None): (None, "C", None, None, None, None, 1.0, 1.0, False),
            ("gcsfs", "x/a.parquet", 1): ("v", "A", 5.0, 6.0, 5.0, 6.0, 2.0, 2.0, True),
        }
    reasons = [r.reason for r in spark.read.parquet(f"file://{root}/out/rejected").collect()]
    assert sorted(reasons) == [
        "no bucket or path", "unknown store ftp", "unknown store null", "unreadable extension PARQUET",
        "unreadable extension plain", "unreadable extension tmp",
    ]


def test_errors_name_files_and_columns(spark, store):
    root, templates = store
    put(root, "s3fs", "b", "short.parquet", [(1, "t", "A", 1.0)], ("timestamp", "datetime", "symbol", "price"))
    with pytest.raises(ValueError, match="short.parquet lacks amount, cost"):
        write_file_bars(spark, catalogue(spark, *READABLE, ("s3fs", "b", "short.parquet")), templates, f"file://{root}/out")
    with pytest.raises(Exception, match="gone.parquet"):
        write_file_bars(spark, catalogue(spark, ("s3fs", "b", "gone.parquet")), templates, f"file://{root}/out")
    assert not os.path.exists(f"{root}/out")


def test_no_readable_file_gives_no_bars(spark, store):
    root, templates = store
    assert write_file_bars(spark, catalogue(spark, ("ftp", "b", "a.parquet")), templates, f"file://{root}/out").isEmpty()


def test_addresses_of_each_store(spark):
    files = catalogue(spark, ("s3fs", "b", "a.parquet"), ("gcsfs", "b", "a.parquet"), ("azfs", "b", "a.parquet"))
    uris = {r.store: (r.uri, r.reason) for r in locate_files(files, recorder_stores("acc")).collect()}
    assert uris == {
        "s3fs": ("s3a://b/a.parquet", None),
        "gcsfs": ("gs://b/a.parquet", None),
        "azfs": ("abfss://b@acc.dfs.core.windows.net/a.parquet", None),
    }
    known = locate_files(files, recorder_stores()).where("reason is null")
    assert sorted(r.store for r in known.collect()) == ["gcsfs", "s3fs"]
