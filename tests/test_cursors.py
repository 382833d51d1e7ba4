"""Cursor bounds, boundary keys, backfills and resumed incremental loads."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.incremental import CursorState, cursor_range, limit_value
from ledgerloom.plans import cursors
from ledgerloom.plans.cursors import backfill, incremental_merge
from ledgerloom.operators.normalize import normalize
from ledgerloom.plans.loads import merge_load
from ledgerloom.operators.store import TableStore
from ledgerloom.session import run_dir
from tests.builders import oid

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def comments(spark, rows):
    return spark.createDataFrame(
        [(oid(n), f"n{n}", None, "m", "text", d) for n, d in rows],
        "_id string, name string, email string, movie_id string, text string, date timestamp",
    )


def at(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_epoch_is_a_bound_and_end_is_exclusive(spark):
    docs = comments(spark, [(1, at(0)), (2, at(0)), (3, at(1)), (4, at(2)), (5, None)])
    assert ids(cursor_range(docs, "date", True, at(0))) == [oid(1), oid(2), oid(3), oid(4)]
    assert ids(cursor_range(docs, "date", True, at(0), at(2))) == [oid(1), oid(2), oid(3)]
    assert ids(cursor_range(docs, "date", False, at(1))) == [oid(1), oid(2), oid(3)]
    assert ids(cursor_range(docs, "date", False, at(2), at(0))) == [oid(3), oid(4)]


def test_boundary_keys_load_once_and_new_key_at_boundary_loads(spark):
    root = run_dir(spark, "test_boundary")
    store = TableStore(spark, root + "/tables")
    state = CursorState(spark, root + "/state", "c", "date", initial_value=at(0))
    first = comments(spark, [(1, at(0)), (2, at(0)), (3, at(1)), (4, at(2))])
    incremental_merge(store, state, first, "comments")
    assert state.snapshot() == (at(2).replace(tzinfo=None), [oid(4)])
    second = comments(spark, [(1, at(0)), (2, at(0)), (3, at(1)), (4, at(2)), (6, at(2))])
    batch = state.select_new(second)
    assert ids(batch) == [oid(6)]
    incremental_merge(store, state, second, "comments")
    assert state.snapshot() == (at(2).replace(tzinfo=None), [oid(4), oid(6)])
    assert ids(store.read("comments")) == [oid(n) for n in (1, 2, 3, 4, 6)]


def test_backfill_leaves_state_alone(spark):
    root = run_dir(spark, "test_backfill")
    store = TableStore(spark, root + "/tables")
    state = CursorState(spark, root + "/state", "c", "date")
    docs = comments(spark, [(1, at(10)), (2, at(20)), (3, at(30))])
    incremental_merge(store, state, docs, "comments")
    before = state.snapshot()
    assert ids(backfill(state, docs, at(0), at(20))) == [oid(1)]
    assert state.snapshot() == before


def test_limits():
    assert limit_value(None) is None and limit_value(0) is None and limit_value(-5) == 5 and limit_value(3) == 3


def test_resumed_runs_equal_one_full_load(spark):
    rows = [(n, at(n // 3)) for n in range(1, 31)] + [(99, None)]
    docs = comments(spark, rows)
    full_root = run_dir(spark, "test_full")
    full = TableStore(spark, full_root + "/tables")
    incremental_merge(full, CursorState(spark, full_root + "/state", "c", "date"), docs, "comments")

    root = run_dir(spark, "test_resume")
    store = TableStore(spark, root + "/tables")
    state = CursorState(spark, root + "/state", "c", "date")
    for cut in (4, 10, 11, 20, 31):
        arrived = docs.where(F.col("date").isNull() | F.col("_id").isin([oid(n) for n in range(1, cut)]))
        batch = state.select_new(arrived)
        merge_load(store, normalize(batch, "comments", load_id="x"), "comments", "x")
        if cut == 10:
            continue  # the run stops after writing, before saving its cursor
        state.advance(batch)
    final = store.read("comments").select("_id", "date")
    assert final.count() == final.select("_id").distinct().count() == 30
    assert ids(final) == ids(full.read("comments"))


def test_cursor_ordered_limited_scan_resumes(spark, sf001):
    first = cursors.cursor_ordered_limited_scan(spark, sf001, n=7).collect()
    assert [r["pos"] for r in first] == list(range(1, 8))
    keys = [(r["date"], r["_id"]) for r in first]
    assert keys == sorted(keys)
    negative = cursors.cursor_ordered_limited_scan(spark, sf001, n=-7).collect()
    assert [r["_id"] for r in negative] == [r["_id"] for r in first]
    everything = cursors.cursor_ordered_limited_scan(spark, sf001, n=0)
    assert [r["_id"] for r in everything.orderBy("pos").limit(7).collect()] == [r["_id"] for r in first]


def test_pending_count_caps(spark, sf001):
    uncapped = {r[0]: r[1] for r in cursors.pending_document_count(spark, sf001).collect()}
    capped = {r[0]: r[1] for r in cursors.pending_document_count(spark, sf001, limit=-3).collect()}
    assert capped == {k: min(v, 3) for k, v in uncapped.items()}


def test_number_rows_matches_a_sort(spark):
    from ledgerloom.operators.documents import number_rows
    rows = [(f"k{i % 37:03d}", (i * 7919) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(7)
    got = [(r["a"], r["b"], r["pos"]) for r in number_rows(df, ["a", "b"], "pos", partitions=5).orderBy("pos").collect()]
    want = sorted(rows)
    assert [g[2] for g in got] == list(range(1, 501))
    assert [(g[0], g[1]) for g in got] == want
