"""Jobs that write tables: what they wrote reads back, and applying the same input again changes nothing."""

import json
import os
from ledgerloom.plans.merged_collection import MergedCollection
from ledgerloom.sources import read_table
from tests.builders import DOC_EXPORTS, account, oid, ts
from tests.compare import rows_of_spark


def test_merged_accounts_keep_elements_quarantine_and_last_batch(spark, tables, tmp_path):
    """Made-up change lines: an array that shrinks, a new account, and one broken line."""
    def line(n, **fields):
        return json.dumps({"_id": {"$oid": oid(n)}, "account_id": n, **fields})

    first = [(1, "accounts", ts(2017, 1, 1), line(1, products=["C"])), (1, "accounts", ts(2017, 1, 1), "{")]
    second = [(2, "accounts", ts(2017, 1, 2), line(3, products=["D", "E"]))]
    data = tables(account_docs=[account(1, 1, 10, ["A", "B"]), account(2, 2, 20, ["A"])])
    snapshot = read_table(spark, data, "account_docs")
    target = MergedCollection(spark, str(tmp_path / "steps"), "accounts", buckets=4)
    target.start_from_snapshot(snapshot)
    target.apply_batches(spark.createDataFrame(first, DOC_EXPORTS))
    for _ in range(2):  # the second time there is nothing new
        target.apply_batches(spark.createDataFrame(first + second, DOC_EXPORTS))
    again = MergedCollection(spark, str(tmp_path / "steps"), "accounts", buckets=4)
    assert {(r._id, r._list_idx, r.value) for r in again.elements().collect()} == {
        (oid(1), 0, "C"), (oid(2), 0, "A"), (oid(3), 0, "D"), (oid(3), 1, "E")
    }
    assert again.last_applied() == 2 and [r.reason for r in again.store.read("quarantine").collect()] == ["malformed"]
    whole = MergedCollection(spark, str(tmp_path / "whole"), "accounts")
    whole.start_from_snapshot(snapshot, spark.createDataFrame(first + second, DOC_EXPORTS))
    assert rows_of_spark(again.documents()) == rows_of_spark(whole.documents())
    assert whole.last_applied() == 2
