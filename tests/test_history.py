"""Past states of trades and the repair of archived texts, against plain walks over the rows."""

import hashlib
import os
from collections import defaultdict

import pytest

from candlewick.jobs import archive as ja
from candlewick.jobs import trades as jt
from candlewick.operators import archive as oa
from candlewick.operators import trades as ot
from candlewick.sources.tables import load
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_trade_history_equals_walking_the_log(spark, data_dir):
    trades, log = load(spark, data_dir, "trades"), load(spark, data_dir, "trade_changes")
    changes = defaultdict(dict)
    for r in log.collect():
        changes[r.id][r.version] = r
    stored = {r.id: r for r in trades.collect()}
    want = {}
    for i in {*stored, *changes}:
        row, state = (stored[i], None, None) if i in stored else None, 0
        for _, r in sorted(changes[i].items()):
            op = r.op.strip().lower()
            if op == "insert" or row:
                if row:
                    want[i, state] = (row[1], r.changed_at, row[0])
                state += 1
                row = None if op == "delete" else (r, r.changed_at, None)
        if row:
            want[i, state] = (row[1], None, row[0])
    history = jt.trade_history(spark, data_dir).cache()
    rows = {(r.id, r.state): r for r in history.collect()}
    assert rows.keys() == want.keys() and len(rows) == history.count()
    for key, (since, until, values) in want.items():
        assert (rows[key].valid_from, rows[key].valid_to) == (since, until)
        assert all(str(rows[key][c]) == str(values[c]) for c in ot.VALUE_COLUMNS)
    plain = lambda df: sorted(map(str, df.select(*ot.TRADE_COLUMNS).collect()))
    assert plain(history.filter("valid_to IS NULL")) == plain(ot.trade_upsert(trades, log))
    assert plain(history.filter("state = 0")) == plain(trades)
    assert plain(ot.trades_as_of(history, 4_000_000_000)) == plain(ot.trade_upsert(trades, log))


def test_archive_is_repaired_from_the_majority_of_sites(spark, data_dir):
    archive, replicas = (spark.read.parquet(f"{data_dir}/{n}.parquet") for n in ("archive", "replicas"))
    digest = lambda text: text is not None and hashlib.sha256(text.encode()).hexdigest()
    copies = defaultdict(dict)
    for r in replicas.collect():
        copies[r.record_id][r.site] = r.body
    want = {}
    for r in archive.collect():
        held = list(copies[r.record_id].values())
        right = [t for t in held if digest(t) == r.sha256.lower()]
        if digest(r.body) == r.sha256.lower():
            want[r.record_id] = ("intact", r.body)
        else:
            want[r.record_id] = ("repaired", right[0]) if 2 * len(right) > len(held) else ("unrepaired", r.body)
    repaired = ja.replica_repair(spark, data_dir)
    assert {r.record_id: (r.status, r.body) for r in repaired.collect()} == want
    assert {"intact", "repaired", "unrepaired"} == {status for status, _ in want.values()}
    again = archive.drop("body").join(repaired.select("record_id", "body"), "record_id")
    assert oa.replica_repair(again, replicas).filter("status = 'repaired'").count() == 0
