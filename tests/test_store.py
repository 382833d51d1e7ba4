"""The table store: merges leave other files alone, and runs that stop half way change nothing."""

import json

import pytest

from ledgerloom.operators.store import Added, TableStore
from ledgerloom.streaming.merges import MergedCollection, run_merge_stream
from tests.builders import DOC_EXPORTS, account, bucket, oid, trade, ts
from tests.compare import rows_of_spark, same_rows


def test_merges_write_only_buckets_with_changed_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=8)
    store.commit({"t": spark.range(100).selectExpr("id", "0 AS v")}, "first")
    for n, (load, ids) in enumerate([("second", [1, 2]), ("third", [3]), ("fourth", [3, 200])], 1):
        new = spark.createDataFrame([(i, n, f"new {i}") for i in ids], "id bigint, v int, more string")
        before = set(store.read("t").inputFiles())
        store.commit({"t": store.merge("t", new, "id", new.select("id"), store.touched(new, "id"))}, load)
        kept = before & set(store.read("t").inputFiles())
        assert bool(kept) == (n > 1)  # the first merge puts the whole table into buckets
    again = TableStore(spark, str(tmp_path), buckets=8).read("t")
    assert again.columns == ["id", "v", "more"]
    rows = {r.id: (r.v, r.more) for r in again.collect()}
    assert len(rows) == again.count() == 101
    assert rows[0] == (0, None) and rows[1] == (1, "new 1") and rows[3] == (3, "new 3") and rows[200] == (3, "new 200")
    files = set(again.inputFiles())
    store.commit({"t": Added(spark.createDataFrame([(500, 1)], "id bigint, v int"))}, "fifth")
    assert files < set(store.read("t").inputFiles()) and store.read("t").count() == 102


def test_buckets_may_become_empty(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), buckets=4)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    for load in ("a", "b"):
        store.commit({"t": store.merge("t", rows, "id", rows.select("id"), store.touched(rows, "id"))}, load)
    store.commit({"t": store.merge("t", rows.limit(0), "id", rows.select("id"), store.touched(rows, "id"))}, "c")
    assert store.read("t").count() == 0 and store.read("t").columns == ["id", "v"]


def line(n, **fields):
    return json.dumps({"_id": {"$oid": oid(n)}, **fields})


class Stopped(Exception):
    pass


def stop_before_commit(monkeypatch):
    """Let the next commit write its folders but fail before it is recorded."""
    def fail(*args, **kwargs):
        raise Stopped

    monkeypatch.setattr(TableStore, "_record", fail)


def test_merge_stream_survives_a_stop_between_write_and_commit(spark, tables, tmp_path):
    from ledgerloom.sources import read_table

    trades = [trade(ts(2016, 1, d), 10 * d, "buy", "abc", "0.1") for d in (1, 2, 3)]
    data = tables(trade_buckets=[bucket(1, 1, trades), bucket(2, 1, trades[:1])])
    target = MergedCollection(spark, str(tmp_path / "state"), "transactions", buckets=4, summary=True)
    target.start_from_snapshot(read_table(spark, data, "trade_buckets"))
    sent = {"date": {"$date": "2016-01-02T00:00:00Z"}, "amount": 7, "transaction_code": "buy", "symbol": "abc", "price": "0.3", "total": "2.1"}
    lines = [(1, "transactions", ts(2017, 1, 1), line(1, account_id=1, transactions=[sent]))]
    landing = str(tmp_path / "in")
    spark.createDataFrame(lines, DOC_EXPORTS).coalesce(1).write.parquet(landing)
    before = rows_of_spark(target.documents())
    with pytest.MonkeyPatch.context() as patch:
        stop_before_commit(patch)
        with pytest.raises(Exception, match="Stopped"):
            run_merge_stream(spark, landing, target, str(tmp_path / "ckpt"))
    target = MergedCollection(spark, str(tmp_path / "state"), "transactions", buckets=4, summary=True)
    assert rows_of_spark(target.documents()) == before
    run_merge_stream(spark, landing, target, str(tmp_path / "ckpt"))
    assert {r._id: len(r.transactions) for r in target.documents().collect()} == {oid(1): 1, oid(2): 1}
    summary = {r.transaction_date.day: (r.total_volume, r.total_value, r.avg_price) for r in target.daily_summary().collect()}
    assert summary == {1: (10, 1.0, 0.1), 2: (7, 2.1, 0.3)}


def test_cursor_follows_the_written_rows(spark, tmp_path):
    """A source that gains a document while the load runs loses none."""
    from ledgerloom.operators.incremental import CursorState
    from ledgerloom.plans import cursors

    path = str(tmp_path / "source")
    schema = "_id string, date timestamp"
    spark.createDataFrame([("a", ts(2017, 1, 1))], schema).write.parquet(path)
    store = TableStore(spark, str(tmp_path / "tables"))
    state = CursorState(spark, str(tmp_path / "state"), "comments", "date")
    merge = cursors.merge_load

    def merge_then_grow(*args):
        merge(*args)
        spark.createDataFrame([("b", ts(2017, 1, 5)), ("c", ts(2017, 1, 3))], schema).write.mode("append").parquet(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cursors, "merge_load", merge_then_grow)
        cursors.incremental_merge(store, state, spark.read.parquet(path), "comments")
    assert state.last_value().day == 1
    cursors.incremental_merge(store, state, spark.read.parquet(path), "comments")
    assert {r._id for r in store.read("comments").collect()} == {"a", "b", "c"}


def test_gathered_export_files_are_merged_together(spark, tables, tmp_path):
    """Five small files, made up for the test, waiting for a stream that was stopped."""
    from ledgerloom.sources import read_table

    target = MergedCollection(spark, str(tmp_path / "state"), "accounts", buckets=2)
    target.start_from_snapshot(read_table(spark, tables(account_docs=[account(1, 1, 9000, ["A"])]), "account_docs"))
    landing = str(tmp_path / "in")
    for n in range(1, 6):
        sent = [(n, "accounts", ts(2017, 1, n), line(1 + n % 2, account_id=n))]
        spark.createDataFrame(sent, DOC_EXPORTS).coalesce(1).write.mode("append").parquet(landing)
    run_merge_stream(spark, landing, target, str(tmp_path / "ckpt"))
    assert {r._id: r.account_id for r in target.documents().collect()} == {oid(1): 4, oid(2): 5}
    assert target.store.commits().select("load_id").distinct().count() == 2  # the snapshot and one merge


def test_merges_add_to_the_tables_and_fold_them_now_and_then(spark, tables, tmp_path, monkeypatch):
    """Made-up batches: trades that shrink, a late line, a new document, and one replaced again and again."""
    from ledgerloom.plans import merged_collection
    from ledgerloom.plans.reports import summary_from_lines
    from ledgerloom.sources import read_table

    def sent(batch, n, amounts):
        trades = [{"date": {"$date": "2016-01-02T00:00:00Z"}, "amount": a, "transaction_code": "buy", "symbol": "abc",
                   "price": "0.1", "total": "0.7"} for a in amounts]
        return batch, "transactions", ts(2017, 1, batch), line(n, account_id=n, transactions=trades)

    monkeypatch.setattr(merged_collection, "FOLD_AFTER", 2)
    data = tables(trade_buckets=[bucket(n, n, [trade(ts(2016, 1, n), n, "buy", "abc", "0.1")] * 3) for n in (1, 2, 3, 4)])
    snapshot = read_table(spark, data, "trade_buckets")
    target = MergedCollection(spark, str(tmp_path / "steps"), "transactions", buckets=4, summary=True)
    target.start_from_snapshot(snapshot)
    loads = [[sent(2, 1, [7, 8])], [sent(1, 1, [9]), sent(3, 2, [])], [sent(4, 5, [1])], [sent(5, 1, [2])], [sent(6, 1, [3]), sent(6, 5, [4, 4])]]
    for n, rows in enumerate(loads):
        before = set(target.store.read("transactions").inputFiles())
        target.merge_batch(spark.createDataFrame(rows, DOC_EXPORTS), f"load-{n}")
        assert (before < set(target.store.read("transactions").inputFiles())) == (n != 2)
        whole = MergedCollection(spark, str(tmp_path / f"whole-{n}"), "transactions")
        whole.start_from_snapshot(snapshot, spark.createDataFrame(sum(loads[: n + 1], []), DOC_EXPORTS))
        assert rows_of_spark(target.documents()) == rows_of_spark(whole.documents())
        assert rows_of_spark(target.elements()) == rows_of_spark(whole.elements())
        assert same_rows(rows_of_spark(target.daily_summary()), rows_of_spark(summary_from_lines(whole.elements())))


def test_summary_of_kept_trades_parses_no_texts(spark, tables, tmp_path):
    from ledgerloom.plans.reports import summary_from_lines
    from ledgerloom.sources import read_table

    data = tables(trade_buckets=[bucket(1, 1, [trade(ts(2016, 1, 1), 10, "Buy", "abc", "0.1")])])
    target = MergedCollection(spark, str(tmp_path / "state"), "transactions", buckets=2, summary=True)
    target.start_from_snapshot(read_table(spark, data, "trade_buckets"))
    summary = summary_from_lines(target.store.read("transactions__transactions"))
    assert "regexp" not in summary._jdf.queryExecution().toString()
    assert rows_of_spark(summary) == rows_of_spark(target.daily_summary())
    assert target.elements().columns[-1] == "total"


@pytest.mark.parametrize("made_with, opened_with", [(False, True), (True, False)])
def test_summary_can_be_switched_on_and_off(spark, tables, tmp_path, made_with, opened_with):
    """Made-up trades: one document is replaced under the other setting, then one more with the summary on."""
    from ledgerloom.sources import read_table

    def sent(batch, n, amount):
        trades = [{"date": {"$date": "2016-01-02T00:00:00Z"}, "amount": amount, "transaction_code": "buy", "symbol": "abc",
                   "price": "0.5", "total": "2.5"}]
        rows = [(batch, "transactions", ts(2017, 1, batch), line(n, account_id=n, transactions=trades))]
        return spark.createDataFrame(rows, DOC_EXPORTS)

    data = tables(trade_buckets=[bucket(n, n, [trade(ts(2016, 1, n), n, "buy", "abc", "0.1", "0.3")]) for n in (1, 2, 3)])
    first = MergedCollection(spark, str(tmp_path / "state"), "transactions", buckets=2, summary=made_with)
    first.start_from_snapshot(read_table(spark, data, "trade_buckets"))
    MergedCollection(spark, first.store.root, "transactions", buckets=2, summary=opened_with).merge_batch(sent(1, 1, 7), "one")
    target = MergedCollection(spark, first.store.root, "transactions", buckets=2, summary=True)
    target.merge_batch(sent(2, 2, 8), "two")
    summary = {r.transaction_date.day: (r.total_volume, r.total_value, r.avg_price) for r in target.daily_summary().collect()}
    assert summary == {2: (15, 5.0, 0.5), 3: (3, 0.3, 0.1)}
