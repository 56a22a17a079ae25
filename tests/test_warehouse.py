"""Tables built and published together, and erasure of accounts."""

import os
from collections import Counter

import pytest

from reelflow.plans import erasure
from reelflow.sources.tables import read_table, table_path


def rows(df):
    return Counter(map(str, df.collect()))


def test_erased_accounts(spark, odd, tmp_path):
    requests = read_table(spark, odd, "accounts").filter("uid % 3 = 0")
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    report = {r.table_name: (r.rows_before, r.rows_erased) for r in erasure.erase_accounts(spark, odd, requests, once).collect()}
    gone = {r.uid for r in requests.collect()}
    cids = {r.cid for r in read_table(spark, odd, "comments").collect() if r.uid in gone}
    for name, (before, erased) in report.items():
        columns = erasure.PERSON_COLUMNS.get(name, ["cid"])
        ids = cids if name == "comment_labels" else gone
        raw = spark.read.parquet(table_path(odd, name)).collect()
        kept = [r for r in raw if not any(r[c] in ids for c in columns)]
        assert (len(raw), len(raw) - len(kept)) == (before, erased) and erased > 0
        assert rows(spark.read.parquet(table_path(once, name))) == Counter(map(str, kept))
    again = erasure.erase_accounts(spark, once, requests, twice).collect()
    assert len(again) == 9 and all(r.rows_erased == 0 for r in again)
