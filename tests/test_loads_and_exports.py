"""Extended JSON typing and validation, merges, and the merge/append/replace loads."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerloom.operators.normalize import normalize
from ledgerloom.operators.store import TableStore
from ledgerloom.plans import loads, merged_collection
from ledgerloom.plans.loads import account_tables, load_documents_into, merge_load, replace_load_tables
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table
from tests.builders import account, bucket, oid, trade, ts


def line(doc) -> str:
    return json.dumps(doc)


def test_merge_batches_last_version_wins_and_arrays_shrink(spark, tables):
    def bucket_line(n, trades):
        return line({"_id": {"$oid": oid(n)}, "account_id": 5, "transactions": [
            {"date": {"$date": "2015-01-01T00:00:00Z"}, "amount": a, "transaction_code": "buy", "symbol": "x",
             "price": "1", "total": str(a)} for a in trades]})

    data = tables(
        trade_buckets=[bucket(1, 5, [trade(ts(2015, 1, 1), a, "buy", "x") for a in (1, 2, 3)]),
                       bucket(2, 5, [trade(ts(2015, 1, 1), 9, "buy", "x")])],
        account_docs=[account(3, 5, 1000, ["A"])],
        doc_exports=[
            (1, "transactions", ts(2017, 1, 1, 1), bucket_line(1, [7])),
            (2, "transactions", ts(2017, 1, 1, 0), bucket_line(2, [])),
            (1, "transactions", ts(2017, 1, 1, 0), bucket_line(1, [8, 8])),
            (2, "accounts", ts(2017, 1, 2), line({"_id": {"$oid": oid(3)}, "account_id": 5, "limit": "x"})),
        ],
    )
    lines = [(r["_id"], r["_list_idx"], r["amount"]) for r in merged_collection.merge_trade_batches(spark, data).collect()]
    assert lines == [(oid(1), 0, 7)]
    acc = merged_collection.merge_export_batches(spark, data).first()
    assert acc["limit"] is None and acc["limit__v_text"] == "x" and acc["products"] is None and acc["last_batch_id"] == 2


def test_merge_load_replaces_children_and_is_idempotent(spark):
    store = TableStore(spark, run_dir(spark, "test_merge_load"))
    schema = "_id string, account_id bigint, `limit` bigint, products array<string>"
    first = spark.createDataFrame([(oid(1), 1, 10, ["A", "B", "C"]), (oid(2), 2, 20, ["D"])], schema)
    merge_load(store, account_tables(first, "l1"), "accounts", "l1")
    shrink = spark.createDataFrame([(oid(1), 1, 11, ["A"])], schema)
    merge_load(store, account_tables(shrink, "l2"), "accounts", "l2")
    assert sorted((r["value"], r["_list_idx"]) for r in store.read("accounts__products").collect()) == [("A", 0), ("D", 0)]
    empty = spark.createDataFrame([(oid(1), 1, 12, [])], schema)
    merge_load(store, account_tables(empty, "l3"), "accounts", "l3")
    merge_load(store, account_tables(empty, "l4"), "accounts", "l4")
    assert [r["value"] for r in store.read("accounts__products").collect()] == ["D"]
    assert sorted((r["_id"], r["limit"]) for r in store.read("accounts").collect()) == [(oid(1), 12), (oid(2), 20)]


def test_load_documents_twice_gives_same_tables(spark, sf001):
    store = TableStore(spark, run_dir(spark, "test_load_twice"))
    accounts, buckets = read_table(spark, sf001, "account_docs"), read_table(spark, sf001, "trade_buckets")
    load_documents_into(store, accounts, buckets)
    first = {r["table_name"]: r["row_count"] for r in store.row_counts(loads.LOADED_TABLES).collect()}
    load_documents_into(store, accounts, buckets)
    second = {r["table_name"]: r["row_count"] for r in store.row_counts(loads.LOADED_TABLES).collect()}
    assert first == second
    ids = store.read("transactions__transactions").select("_row_id")
    assert ids.count() == ids.distinct().count()
    load_ids = store.read("accounts").select("_load_id").distinct().collect()
    assert len(load_ids) == 1


def test_replace_load_empties_child_tables(spark):
    store = TableStore(spark, run_dir(spark, "test_replace"))
    schema = "_id string, account_id bigint, `limit` bigint, products array<string>"
    old = spark.createDataFrame([(oid(1), 1, 10, ["A", "B"])], schema)
    store.commit(account_tables(old, "a"), "a")
    new = spark.createDataFrame([(oid(2), 2, 20, None)], schema)
    replace_load_tables(store, account_tables(new, "b"), "accounts", "b")
    assert store.read("accounts__products").count() == 0
    assert [r["_id"] for r in store.read("accounts").collect()] == [oid(2)]


def test_rebuild_restores_documents(spark, sf001):
    from ledgerloom.plans.loads import rebuild_documents
    rebuilt = rebuild_documents(spark, sf001)
    original = read_table(spark, sf001, "trade_buckets").drop("exported_at").dropDuplicates(["_id"])
    original = original.withColumn("transactions", F.coalesce("transactions", F.array().cast(original.schema["transactions"].dataType)))
    rebuilt = rebuilt.withColumn("transactions", F.coalesce("transactions", F.array().cast(original.schema["transactions"].dataType)))
    assert rebuilt.exceptAll(original.select(*rebuilt.columns)).count() == 0
    assert original.count() == rebuilt.count()


def test_lineage_check_is_empty_after_load_and_finds_orphans(spark, sf001):
    assert loads.load_lineage_check(spark, sf001).count() == 0
    store = TableStore(spark, run_dir(spark, "test_lineage"))
    schema = "_id string, account_id bigint, `limit` bigint, products array<string>"
    tables = account_tables(spark.createDataFrame([(oid(1), 1, 10, ["A", "B"])], schema), "x")
    tables["accounts"] = tables["accounts"].limit(0)
    store.commit(tables, "x")
    problems = loads.lineage_problems(store, "accounts", ["accounts__products"]).collect()
    assert sorted(r["problem"] for r in problems) == ["missing_parent"] * 2 + ["missing_root"] * 2


def test_sql_over_snapshot_and_loaded_tables(spark, sf001):
    from ledgerloom.sources import register_views
    assert "trade_buckets" in register_views(spark, sf001)
    direct = spark.sql("SELECT count(DISTINCT _id) FROM trade_buckets").first()[0]
    store = TableStore(spark, run_dir(spark, "test_views"))
    load_documents_into(store, read_table(spark, sf001, "account_docs"), read_table(spark, sf001, "trade_buckets"))
    views = store.register_views(prefix="loaded_")
    assert "loaded_transactions__transactions" in views
    joined = spark.sql(
        "SELECT count(*) FROM loaded_transactions t JOIN loaded_transactions__transactions tt "
        "ON t._row_id = tt._parent_id"
    ).first()[0]
    assert spark.sql("SELECT count(*) FROM loaded_transactions").first()[0] == direct
    assert joined == store.read("transactions__transactions").count()


def test_arrays_inside_array_elements_get_tables_of_their_own(spark):
    """A made-up document with arrays three levels deep, and one of arrays."""
    schema = "_id string, desks array<struct<name: string, staff: array<struct<age: int, roles: array<string>>>>>, grid array<array<int>>"
    docs = spark.createDataFrame([("a", [("d0", [(30, ["x", "y"]), (40, None)]), ("d1", [])], [[1, 2], [3]])], schema)
    tables = {name: table.collect() for name, table in normalize(docs, "shops").items()}
    assert {name: len(rows) for name, rows in tables.items()} == {
        "shops": 1, "shops__desks": 2, "shops__desks__staff": 2, "shops__desks__staff__roles": 2, "shops__grid": 2, "shops__grid__value": 3
    }
    staff = {r["_row_id"]: r["age"] for r in tables["shops__desks__staff"]}
    assert [(r["value"], staff[r["_parent_id"]], r["_list_idx"]) for r in tables["shops__desks__staff__roles"]] == [("x", 30, 0), ("y", 30, 1)]
    assert [r["value"] for r in tables["shops__grid__value"]] == [1, 2, 3]
    assert {r["_root_id"] for name, rows in tables.items() if name != "shops" for r in rows} == {tables["shops"][0]["_row_id"]}


def test_normalised_roots_match_their_documents(spark, tables):
    data = tables(
        account_docs=[account(1, 7, 100, ["A", "B"]), account(1, 7, 100, ["A", "B"]), account(2, None, None, None)],
        trade_buckets=[bucket(5, 7, [trade(ts(2016, 1, 1), 1, "buy", "abc")], count=3), bucket(6, 8, None)],
    )
    assert {(r._id, r.account_id, r.limit) for r in loads.normalize_accounts(spark, data).collect()} == {(oid(1), 7, 100), (oid(2), None, None)}
    assert {(r._id, r.account_id, r.transaction_count) for r in loads.normalize_transactions(spark, data).collect()} == {(oid(5), 7, 3), (oid(6), 8, 0)}
