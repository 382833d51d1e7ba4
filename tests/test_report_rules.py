"""Report rules on small hand-built collections, including repeated and NULL rows."""

from ledgerloom.plans import checks, reports
from ledgerloom.plans.regression import regression_features
from tests.builders import account, bucket, trade, ts, oid


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_shared_account_id_averages_over_rows(spark, tables):
    data = tables(account_docs=[account(1, 100, 1000, ["Brokerage"]), account(2, 100, 3000, ["Brokerage"])])
    stats = reports.product_limit_stats(spark, data).first()
    assert stats["avg_credit_limit"] == 2000.0 and stats["accounts"] == 1
    assert stats["min_limit"] == 1000 and stats["max_limit"] == 3000
    shared = checks.shared_account_ids(spark, data).first()
    assert shared["documents"] == 2 and shared["distinct_limits"] == 2 and shared["ids"] == [oid(1), oid(2)]


def test_each_branch_filters_its_own_way(spark, tables):
    data = tables(
        trade_buckets=[bucket(1, 100, [trade(ts(2015, 1, 2), 0, "buy", "abc"), trade(ts(2015, 1, 2), 5, "hold", "abc")])]
    )
    clean = rows(reports.clean_trades(spark, data), "type", "volume")
    assert clean == [("hold", 5)]
    reg = rows(regression_features(spark, data), "type", "volume")
    assert reg == [("buy", 0.0)]
    assert rows(reports.daily_trade_counts(spark, data), "y") == [(2,)]


def test_null_keys_dropped_and_all_null_values_sum_to_zero(spark, tables):
    data = tables(
        trade_buckets=[
            bucket(1, 100, [
                trade(ts(2015, 1, 2), 5, "SELL", None),
                trade(ts(2015, 1, 2), 5, "sell", "abc", price="NaN", total=""),
                trade(ts(2015, 1, 2), 7, "sell", "abc", price=None, total=None),
                None,
            ]),
        ]
    )
    summary = reports.daily_stock_summary(spark, data).collect()
    assert len(summary) == 1
    row = summary[0]
    assert (row["stock"], row["type"], row["total_volume"], row["total_value"], row["avg_price"], row["transactions"]) == (
        "abc", "sell", 12, 0.0, None, 2)


def test_top_ten_ties_break_by_name(spark, tables):
    trades = [trade(ts(2015, 1, 2), 100, "sell", f"s{i:02d}") for i in range(11, -1, -1)]
    trades.append(trade(ts(2015, 1, 3), 50, "buy", "s99"))
    data = tables(trade_buckets=[bucket(1, 100, trades)])
    top = reports.top_sold_stocks(spark, data).collect()
    assert [r["stock"] for r in top] == [f"s{i:02d}" for i in range(10)]
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert all(r["label"] == "100" for r in top)


def test_repeated_bucket_rows_count_once(spark, tables):
    b = bucket(1, 100, [trade(ts(2015, 1, 2), 10, "buy", "abc")])
    data = tables(trade_buckets=[b, b, b])
    assert rows(reports.daily_stock_summary(spark, data), "total_volume", "transactions") == [(10, 1)]


def test_orphans_and_count_checks(spark, tables):
    data = tables(
        account_docs=[account(1, 100, 5000, ["Brokerage"]), account(2, 300, 5000, ["Brokerage"])],
        trade_buckets=[
            bucket(10, 100, [trade(ts(2015, 1, 2), 10, "buy", "abc")], count=1, start=ts(2015, 1, 1), end=ts(2015, 1, 2)),
            bucket(11, 200, [trade(ts(2014, 1, 2), 10, "buy", "abc"), trade(ts(2015, 1, 3), 1, "buy", "abc")], count=5,
                   start=ts(2015, 1, 1), end=ts(2015, 1, 2)),
            bucket(12, None, None, count=None),
            bucket(13, 300, []),
        ],
    )
    assert rows(checks.orphan_buckets(spark, data), "_id", "trade_lines") == [(oid(11), 2), (oid(12), 0)]
    assert rows(checks.bucket_count_check(spark, data), "_id", "count_mismatch", "out_of_range") == [
        (oid(11), True, 2), (oid(12), True, 0)]
    assert rows(checks.accounts_without_trades(spark, data), "_id", "has_products") == [(oid(2), True)]


def test_trade_line_reasons_in_order(spark, tables):
    # made-up trade lines for the test, with deliberately unusable fields
    data = tables(trade_buckets=[bucket(1, 100, [
        trade(None, None, "BUY", None, price="x", total="1"),
        trade(ts(2015, 1, 2), 1, "Sell", "abc", price="1e1", total="10"),
        None,
    ])])
    got = rows(checks.trade_line_validation(spark, data), "_list_idx", "reasons")
    assert got == [
        (0, ["date_null", "amount_null", "symbol_null", "price_bad"]),
        (2, ["date_null", "amount_null", "code_unknown", "symbol_null", "price_bad", "total_bad"]),
    ]


