"""The inbox request feed in batch and as a restartable stream, and request parsing."""

import datetime as dt
import os
from ledgerloom.session import run_dir
from tests.builders import ts

INBOX = "requests/desk-1"
REQ = '{"sensor_data": "abc"}'


def listing(poll, second, name, mtime, content=REQ, inbox=INBOX):
    polled = ts(2017, 1, 1) + dt.timedelta(seconds=second)
    return (poll, inbox, polled, f"{inbox}/{name}", mtime, len(content), content)


def scenario():
    """Made-up inbox listings for the test, including deliberately broken request files."""
    m1, m2 = ts(2016, 1, 1), ts(2016, 1, 2)
    return [
        listing(1, 0, "README.txt", m1, "notes"),
        listing(1, 0, "a.json", m1),
        listing(1, 0, "b.JSON", m1),
        listing(1, 0, "archive/c.json", m1),
        listing(2, 30, "README.txt", m1, "notes"),
        listing(2, 30, "a.json", m1),                       # unchanged: no firing
        listing(2, 30, "d.json", m2, '{"sensor_data": "x", "filename": "override.json"}'),
        listing(3, 60, "a.json", m2),                       # rewritten: fires
        listing(3, 60, "d.json", m2),
        listing(4, 90, "d.json", m1, '{"sensor_data": 5}'),  # older copy put back: fires, invalid
        listing(5, 120, "README.txt", m1, "notes"),          # everything deleted
        listing(6, 150, "a.json", m2, '{"sensor_data": "é!", "extra": 1}'),  # re-created: fires, invalid
        listing(6, 150, "e.json", m1, '{"sensor_data": '),   # made-up broken request
        listing(7, 1, "a.json", m1, inbox="requests/desk-2"),
    ]


EXPECTED = [
    (1, INBOX + "/a.json"), (2, INBOX + "/d.json"), (3, INBOX + "/a.json"), (4, INBOX + "/d.json"),
    (6, INBOX + "/a.json"), (6, INBOX + "/e.json"), (7, "requests/desk-2/a.json"),
]


def test_second_stream_merges_too_and_repeats_change_nothing(spark, tables):
    """Two exports, made up for the test, arrive by streams that both start at epoch 0."""
    from ledgerloom.sources import read_table
    from ledgerloom.streaming.merges import MergedCollection, run_merge_stream
    from tests.builders import account, oid
    root = run_dir(spark, "test_two_streams")
    data = tables(account_docs=[account(1, 1, 9000, ["Brokerage"])])
    target = MergedCollection(spark, os.path.join(root, "accounts"), "accounts", buckets=2)
    target.start_from_snapshot(read_table(spark, data, "account_docs"))
    for n in (2, 3):
        line = '{"_id": {"$oid": "%s"}, "account_id": %d, "limit": 5000, "products": ["Commodity"]}' % (oid(n), n)
        data = tables(doc_exports=[(n, "accounts", ts(2017, 2, n), line), (n, "accounts", ts(2017, 2, n), "{")])
        landing = os.path.join(root, f"landing-{n}")
        read_table(spark, data, "doc_exports").coalesce(1).write.parquet(landing)
        run_merge_stream(spark, landing, target, os.path.join(root, f"ckpt-{n}"))
    assert {r["account_id"] for r in target.documents().collect()} == {1, 2, 3}
    assert target.store.read("quarantine").count() == 2
    name = target.store.commits().where("load_id LIKE '%-0'").first()["load_id"]
    target.merge_batch(read_table(spark, data, "doc_exports"), name)  # delivered once more
    assert target.store.read("quarantine").count() == 2
