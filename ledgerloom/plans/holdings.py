"""What accounts hold and how they and the stock prices develop.

Holdings follow from the cleaned buy and sell trades: what an account bought of
a stock minus what it sold. Trades are summed per account, stock and period
inside each task before any shuffle, so a hot account or stock reaches the
joins as a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import utc_date
from ledgerloom.operators.documents import trade_lines
from ledgerloom.plans.reports import clean_lines, clean_trades_from
from ledgerloom.plans.sql_common import CLEAN_TRADES_CTE, TRADE_LINES_CTE
from ledgerloom.sources import read_table

CHURN_DAYS = 90
CHURN_SHARE = 0.5
PRICE_MOVE = 0.2


def holding_trades(clean: DataFrame) -> DataFrame:
    """Cleaned trades that change a holding, with the signed volume ``change`` and value ``cost``."""
    complete = F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("stock").isNotNull()
    sign = F.when(F.col("type") == "buy", 1).otherwise(-1)
    return clean.where(F.col("type").isin("buy", "sell") & complete).select(
        "account_id", "stock", "transaction_date", "unit_price",
        (F.col("volume") * sign).alias("change"),
        (F.coalesce("total_value", F.lit(0.0)) * sign).alias("cost"),
    )


def account_positions_from(clean: DataFrame) -> DataFrame:
    """Net holding of every account and stock, valued at the stock's latest daily mean price.

    Sold-out pairs stay with a net volume of 0. A stock that never had a price
    leaves ``last_price`` and ``market_value`` NULL.
    """
    trades = holding_trades(clean)
    held = trades.groupBy("account_id", "stock").agg(
        F.sum("change").alias("net_volume"), F.max("transaction_date").alias("last_trade_date")
    )
    daily = trades.where(F.col("unit_price").isNotNull()).groupBy("stock", "transaction_date").agg(
        F.avg("unit_price").alias("price")
    )
    latest = daily.groupBy("stock").agg(F.max_by("price", "transaction_date").alias("last_price"))
    return held.join(latest, "stock", "left").select(
        "account_id", "stock", "net_volume", "last_trade_date", "last_price",
        (F.col("net_volume") * F.col("last_price")).alias("market_value"),
    )


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_positions_from(clean_trades_from(read_table(spark, data_dir, "trade_buckets")))


HOLDING_TRADES_CTE = CLEAN_TRADES_CTE + """,
held AS (
  SELECT *, CASE WHEN type = 'buy' THEN 1 ELSE -1 END AS sign,
         CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM clean WHERE type IN ('buy', 'sell') AND account_id IS NOT NULL AND transaction_date IS NOT NULL
    AND stock IS NOT NULL)
"""

ACCOUNT_POSITIONS_SQL = "WITH " + HOLDING_TRADES_CTE + """,
price AS (
  SELECT stock, avg(unit_price) AS last_price FROM held h
  WHERE transaction_date = (SELECT max(transaction_date) FROM held x WHERE x.stock = h.stock AND x.unit_price IS NOT NULL)
  GROUP BY stock)
SELECT account_id, h.stock, CAST(sum(sign * volume) AS BIGINT) AS net_volume, max(transaction_date) AS last_trade_date,
       any_value(last_price) AS last_price, CAST(sum(sign * volume) AS BIGINT) * any_value(last_price) AS market_value
FROM held h LEFT JOIN price p ON p.stock = h.stock GROUP BY account_id, h.stock
"""


def _each_month(first: str, end: str):
    """The months from column ``first`` up to but without ``end``."""
    return F.explode(F.sequence(F.col(first), F.add_months(end, -1), F.expr("interval 1 month"))).alias("month")


def portfolio_history_from(clean: DataFrame) -> DataFrame:
    """Month-end statement of every account, from its first trade to the latest month of all trades.

    Each account and stock keeps its running totals from one month with trades
    to the next; these spans are spread over their months and valued at the
    stock's price of the month, or the latest one before it. A stock without any
    price so far counts as 0.

    All monthly sums of an account go to one task, which adds up its months as
    they are spread: a task holds the months of its own accounts only, and the
    spread rows are never shuffled. For that every task gets all prices, one row
    per stock and month.
    """
    trades = holding_trades(clean).withColumn("month", F.trunc("transaction_date", "month"))
    end = F.lit(trades.agg(F.add_months(F.max("month"), 1)).first()[0]).cast("date")

    monthly = trades.groupBy("account_id", "stock", "month").agg(
        F.sum("change").alias("change"), F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("trades")
    ).repartition("account_id")
    order = Window.partitionBy("account_id", "stock").orderBy("month")
    to_date = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = monthly.select(
        "account_id", "stock", F.col("month").alias("traded"), "trades",
        F.sum("change").over(to_date).alias("held"), F.sum("cost").over(to_date).alias("net_cost"),
        F.coalesce(F.lead("month").over(order), end).alias("until"),
    )
    states = spans.select("*", _each_month("traded", "until"))

    quoted = trades.where(F.col("unit_price").isNotNull()).groupBy("stock", F.col("month").alias("quoted")).agg(
        F.avg("unit_price").alias("price")
    )
    until = F.coalesce(F.lead("quoted").over(Window.partitionBy("stock").orderBy("quoted")), end)
    prices = quoted.withColumn("until", until).select("stock", "price", _each_month("quoted", "until"))

    return states.join(F.broadcast(prices), ["stock", "month"], "left").groupBy("account_id", "month").agg(
        F.sum(F.when(F.col("month") == F.col("traded"), F.col("trades")).otherwise(0)).alias("trades"),
        F.sum("net_cost").alias("net_cost"),
        F.sum(F.col("held") * F.coalesce("price", F.lit(0.0))).alias("value"),
    )


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return portfolio_history_from(clean_trades_from(read_table(spark, data_dir, "trade_buckets")))


PORTFOLIO_HISTORY_SQL = "WITH " + HOLDING_TRADES_CTE + """,
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM held),
pair AS (SELECT account_id, stock, month, sum(sign * volume) AS change, sum(sign * coalesce(total_value, 0)) AS cost,
                count(*) AS trades FROM held GROUP BY ALL),
quoted AS (SELECT stock, month, avg(unit_price) AS price FROM held WHERE unit_price IS NOT NULL GROUP BY ALL),
state AS (SELECT p.account_id, p.stock, m.month, sum(p.change) AS volume, sum(p.cost) AS cost,
                 coalesce(sum(p.trades) FILTER (WHERE p.month = m.month), 0) AS trades
          FROM pair p JOIN months m ON p.month <= m.month GROUP BY ALL)
SELECT account_id, s.month, CAST(sum(trades) AS BIGINT) AS trades, sum(cost) AS net_cost,
       CAST(sum(volume * coalesce(price, 0)) AS DOUBLE) AS value
FROM state s ASOF LEFT JOIN quoted q ON s.stock = q.stock AND s.month >= q.month GROUP BY account_id, s.month
"""


def account_churn(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, share: float = CHURN_SHARE
) -> DataFrame:
    """Accounts whose trades in the 90 days up to ``as_of`` fell below ``share`` of the 90 days before.

    ``as_of`` is the latest day with a trade unless given; later trades are ignored.
    """
    lines = trade_lines(read_table(spark, data_dir, "trade_buckets"), ["date"]).where(F.col("date").isNotNull())
    days = lines.select("account_id", utc_date("date").alias("day"))
    if as_of is None:
        as_of = days.agg(F.max("day")).first()[0]
    age = F.datediff(F.lit(as_of).cast("date"), "day")
    counts = days.where(F.col("account_id").isNotNull() & (age >= 0)).groupBy("account_id").agg(
        F.count_if((age >= CHURN_DAYS) & (age < 2 * CHURN_DAYS)).alias("previous_trades"),
        F.count_if(age < CHURN_DAYS).alias("recent_trades"),
        F.max("day").alias("last_trade_date"),
    )
    return counts.where(F.col("recent_trades") < F.col("previous_trades") * F.lit(share))


ACCOUNT_CHURN_SQL = "WITH " + TRADE_LINES_CTE + """,
d AS (SELECT account_id, CAST(timezone('UTC', date) AS DATE) AS day FROM lines WHERE date IS NOT NULL),
c AS (SELECT account_id, max(day) AS last_trade_date,
             count(*) FILTER (WHERE day > (SELECT max(day) FROM d) - 90) AS recent_trades,
             count(*) FILTER (WHERE day > (SELECT max(day) FROM d) - 180 AND day <= (SELECT max(day) FROM d) - 90)
               AS previous_trades
      FROM d WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT account_id, previous_trades, recent_trades, last_trade_date FROM c WHERE recent_trades < 0.5 * previous_trades
"""


def monthly_medians(clean: DataFrame) -> DataFrame:
    """Exact median unit price per stock and month.

    Equal prices are counted first; the middle is then found by running counts
    over the sorted prices, which spill to disk where one month has very many.
    """
    counts = clean.where(
        F.col("transaction_date").isNotNull() & F.col("stock").isNotNull() & F.col("unit_price").isNotNull()
    ).groupBy("stock", F.trunc("transaction_date", "month").alias("month"), "unit_price").agg(
        F.count(F.lit(1)).alias("n")
    )
    group = Window.partitionBy("stock", "month")
    placed = counts.select(
        "stock", "month", "unit_price", "n",
        F.sum("n").over(group.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"),
        F.sum("n").over(group).alias("total"),
    )

    def at(position):
        return F.max(F.when((F.col("upto") >= position) & (F.col("upto") - F.col("n") < position), F.col("unit_price")))

    lower, upper = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return placed.groupBy("stock", "month").agg(((at(lower) + at(upper)) / 2).alias("median_price"))


def symbol_price_drift(spark: SparkSession, data_dir: str, threshold: float = PRICE_MOVE) -> DataFrame:
    """Monthly median price of each stock against the calendar month before, with large moves flagged."""
    fields = ["date", "amount", "symbol", "price", "transaction_code"]
    medians = monthly_medians(clean_trades_from(read_table(spark, data_dir, "trade_buckets"), fields))
    by_month = Window.partitionBy("stock").orderBy("month")
    adjacent = F.lag("month").over(by_month) == F.add_months("month", -1)
    previous = medians.withColumn("previous_median", F.when(adjacent, F.lag("median_price").over(by_month)))
    moved = previous.withColumn(
        "change",
        F.when(F.col("previous_median") != 0, F.col("median_price") / F.col("previous_median") - 1),
    )
    return moved.withColumn("flagged", F.coalesce(F.abs("change") > F.lit(threshold), F.lit(False)))


SYMBOL_PRICE_DRIFT_SQL = "WITH " + CLEAN_TRADES_CTE + """,
m AS (SELECT stock, CAST(date_trunc('month', transaction_date) AS DATE) AS month, median(unit_price) AS median_price
      FROM clean WHERE transaction_date IS NOT NULL AND stock IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
c AS (SELECT m.*, p.median_price AS previous_median,
             CASE WHEN p.median_price <> 0 THEN m.median_price / p.median_price - 1 END AS change
      FROM m LEFT JOIN m p ON p.stock = m.stock AND p.month = m.month - INTERVAL 1 MONTH)
SELECT *, coalesce(abs(change) > 0.2, false) AS flagged FROM c
"""


# --------------------------------------------------------------------------- realised gains


def matched_shares(trades: DataFrame) -> DataFrame:
    """Buys matched with sells of the same account and stock, first in, first out.

    Both sides are laid out by share number: each trade covers the shares up to
    its running total. Between two neighbouring totals, of whichever side, the
    same buy meets the same sell. Read from the last share back, the trade that
    covers a stretch is the latest one seen of its side, so one pass per side
    and one over both finds all matches; shares that only one side has fall out.
    """
    keys = ["account_id", "stock"]
    in_order = Window.partitionBy(*keys, "type").orderBy("date", "_id", "_list_idx").rowsBetween(Window.unboundedPreceding, 0)
    covered = trades.select(
        *keys, "type", F.struct("date", "unit_price").alias("trade"), F.sum("volume").over(in_order).alias("upto")
    )
    back = Window.partitionBy(*keys).orderBy(F.desc("upto"), "type")
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    return covered.select(
        *keys, (F.col("upto") - F.lead("upto", 1, 0).over(back)).alias("shares"),
        *[F.last(F.when(F.col("type") == side, F.col("trade")), ignorenulls=True).over(seen).alias(side) for side in ("buy", "sell")],
    ).where("shares > 0 AND buy IS NOT NULL AND sell IS NOT NULL")


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, stock and year: cost, proceeds and gain of the shares both bought and sold.

    A match counts in the year of its later trade, so selling before buying works too.
    """
    trades = clean_lines(trade_lines(read_table(spark, data_dir, "trade_buckets")), keep=["date"]).where(
        F.col("type").isin("buy", "sell") & F.col("account_id").isNotNull() & F.col("date").isNotNull()
        & F.col("stock").isNotNull() & F.col("unit_price").isNotNull()
    )
    year = F.year(F.greatest("buy.date", "sell.date")).alias("year")
    cost, proceeds = (F.sum(F.col("shares") * F.col(f"{side}.unit_price")) for side in ("buy", "sell"))
    sums = matched_shares(trades).groupBy("account_id", "stock", year).agg(
        F.sum("shares").alias("volume"), cost.alias("cost"), proceeds.alias("proceeds")
    )
    return sums.withColumn("gain", F.col("proceeds") - F.col("cost"))


REALISED_GAINS_SQL = "WITH " + CLEAN_TRADES_CTE + """,
t AS (
  SELECT c.account_id, c.stock, c.type, c.unit_price, l.date, c.volume,
         sum(c.volume) OVER (PARTITION BY c.account_id, c.stock, c.type ORDER BY l.date, c._id, c._list_idx ROWS UNBOUNDED PRECEDING) AS upto
  FROM clean c JOIN lines l USING (_id, _list_idx)
  WHERE c.type IN ('buy', 'sell') AND c.account_id IS NOT NULL AND l.date IS NOT NULL AND c.stock IS NOT NULL AND c.unit_price IS NOT NULL),
m AS (
  SELECT b.account_id, b.stock, year(timezone('UTC', greatest(b.date, s.date))) AS year, b.unit_price AS paid, s.unit_price AS got,
         least(b.upto, s.upto) - greatest(b.upto - b.volume, s.upto - s.volume) AS shares
  FROM t b JOIN t s ON b.type = 'buy' AND s.type = 'sell' AND b.account_id = s.account_id AND b.stock = s.stock
    AND b.upto > s.upto - s.volume AND s.upto > b.upto - b.volume)
SELECT account_id, stock, CAST(year AS INTEGER) AS year, CAST(sum(shares) AS BIGINT) AS volume, sum(shares * paid) AS cost,
       sum(shares * got) AS proceeds, sum(shares * got) - sum(shares * paid) AS gain
FROM m GROUP BY ALL
"""
