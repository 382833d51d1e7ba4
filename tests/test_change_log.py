"""What versions of documents changed; the documents are made up."""

import json

from ledgerloom.plans.change_log import changes_from
from tests.builders import DOC_EXPORTS, oid, ts


def line(n, **fields):
    return json.dumps({"_id": {"$oid": oid(n)}, **fields})


def test_changes_between_versions(spark):
    first = line(1, size={"$numberLong": "5"}, seen={"$date": "2017-01-01T00:00:00Z"}, tags=["a", "b"], gone=1, note=None, at={"x": 1, "y": None})
    same = line(1, at={"x": {"$numberDouble": "1.0"}}, gone=1, seen={"$date": {"$numberLong": "1483228800000"}}, size=5.0, tags=["a", "b"])
    third = line(1, size="5", seen={"$date": "2017-01-01T01:00:00+01:00"}, tags=["b", "a"], note="n", at={"x": 1}, empty=[])
    feed = [
        (2, "shops", ts(2017, 1, 3), third), (1, "shops", ts(2017, 1, 2), same), (1, "shops", ts(2017, 1, 1), first),
        (1, "shops", ts(2017, 1, 1), first), (1, "shops", ts(2017, 1, 1), "{"), (1, None, ts(2017, 1, 1), first),
        (1, "rules", ts(2017, 1, 1), first),
    ]
    found = {(r.version, r.field): (r.batch_id, r.change, r.old_value, r.new_value) for r in changes_from(spark.createDataFrame(feed, DOC_EXPORTS)).collect()}
    assert found == {
        (3, "size"): (2, "changed", "5", '"5"'), (3, "tags"): (2, "changed", '["a", "b"]', '["b", "a"]'),
        (3, "gone"): (2, "removed", "1", None), (3, "note"): (2, "added", None, '"n"'), (3, "empty"): (2, "added", None, "[]"),
    }
    assert changes_from(spark.createDataFrame([], DOC_EXPORTS)).count() == 0
