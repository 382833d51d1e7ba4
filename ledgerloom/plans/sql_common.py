"""SQL fragments shared by the DuckDB reference queries of the reports.

These SQL statements restate, in plain SQL over the raw tables, what a job
returns; tests run them in DuckDB and compare with the Spark result.
"""

# Trade lines of distinct bucket documents: one row per array element with its
# 0-based position, the bucket's account, and the six trade fields.
TRADE_LINES_CTE = """
buckets AS (
  SELECT _id, any_value(account_id) AS account_id, any_value(transactions) AS transactions
  FROM trade_buckets GROUP BY _id),
lines AS (
  SELECT _id, account_id, _list_idx, e.date AS date, e.amount AS amount,
         e.transaction_code AS transaction_code, e.symbol AS symbol, e.price AS price, e.total AS total
  FROM (SELECT _id, account_id, UNNEST(transactions) AS e,
               CAST(generate_subscripts(transactions, 1) - 1 AS BIGINT) AS _list_idx
        FROM buckets))
"""


def decimal_sql(x: str) -> str:
    """Decimal text to DOUBLE, NULL for anything else (DuckDB dialect)."""
    return (
        f"CASE WHEN regexp_matches({x}, '^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$') "
        f"THEN CAST(regexp_extract({x}, '^\\s*(\\S+)\\s*$', 1) AS DOUBLE) END"
    )


def utc_date_sql(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


CLEAN_TRADES_CTE = TRADE_LINES_CTE + f""",
clean AS (
  SELECT _id, _list_idx, account_id, {utc_date_sql('date')} AS transaction_date,
         lower(transaction_code) AS type, symbol AS stock, amount AS volume,
         {decimal_sql('price')} AS unit_price, {decimal_sql('total')} AS total_value
  FROM lines WHERE amount > 0)
"""

SUMMARY_CTE = CLEAN_TRADES_CTE + """,
summary AS (
  SELECT transaction_date, stock, type, CAST(sum(volume) AS BIGINT) AS total_volume,
         coalesce(sum(total_value), 0) AS total_value, avg(unit_price) AS avg_price,
         count(*) AS transactions
  FROM clean
  WHERE transaction_date IS NOT NULL AND stock IS NOT NULL AND type IS NOT NULL
  GROUP BY transaction_date, stock, type)
"""


def label_sql(x: str) -> str:
    """Compact K/M/B label, half-to-even on the exact decimal value (DuckDB dialect)."""
    def scaled(unit: str, suffix: str) -> str:
        return (f"CAST(round_even(CAST({x} AS DECIMAL(38,0)) / CAST({unit} AS DECIMAL(38,0)), 1) AS DECIMAL(38,1))"
                f"::VARCHAR || '{suffix}'")
    return (f"CASE WHEN {x} >= 1000000000 THEN {scaled('1000000000', 'B')} "
            f"WHEN {x} >= 1000000 THEN {scaled('1000000', 'M')} "
            f"WHEN {x} >= 1000 THEN {scaled('1000', 'K')} ELSE CAST({x} AS VARCHAR) END")
