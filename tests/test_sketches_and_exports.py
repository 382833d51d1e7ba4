"""Approximate reports stay within their error bounds; the CSV report round-trips exactly."""

import math
import os

from ledgerloom.plans import monthly, sketches
from ledgerloom.session import run_dir
from tests.compare import duck


def test_distinct_account_estimates(spark, sf001):
    con = duck(sf001)
    for job, sql in ((sketches.approx_symbol_accounts, sketches.SYMBOL_ACCOUNTS_EXACT_SQL),
                     (sketches.approx_daily_active_accounts, sketches.DAILY_ACTIVE_ACCOUNTS_EXACT_SQL)):
        got = {r[0]: r[1] for r in job(spark, sf001).collect()}
        want = dict(con.execute(sql).fetchall())
        assert set(got) == set(want)
        for k, v in want.items():
            assert (got[k] == v) if v < 100 else abs(got[k] - v) <= 0.05 * v


def test_price_quantile_ranks(spark, sf001):
    ranks = {}
    for stock, typ, price, rnk, n in duck(sf001).execute(sketches.PRICE_RANKS_SQL).fetchall():
        ranks.setdefault((stock, typ), []).append((price, rnk, n))
    for r in sketches.approx_price_quantiles(spark, sf001).collect():
        group = ranks[(r["stock"], r["type"])]
        assert r["n"] == group[0][2]
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * r["n"])
            assert any(p == v and abs(k - target) <= 0.01 * r["n"] for p, k, _ in group)


def test_csv_report_keeps_text_and_nulls(spark):
    rows = [("NA", 1.0), ("null", None), ("", 2.5), (" x ", 0.1 + 0.2), ('a,"b"\n', 1e-300), ("z", float("nan"))]
    df = spark.createDataFrame(rows, "stock string, avg_price double")
    path = os.path.join(run_dir(spark, "test_csv"), "report")
    monthly.write_csv_report(df, path)
    back = monthly.read_csv_report(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
