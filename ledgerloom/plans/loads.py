"""Load collections into linked tables: normalised views, merge, append and replace loads.

The accounts collection becomes ``accounts`` and ``accounts__products``; the
transactions collection becomes ``transactions`` and
``transactions__transactions``. Loads write into a :class:`TableStore` under
the session's shared folder. A merge replaces a re-sent document together
with all of its child rows, so running a load twice on the same input leaves
the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.documents import distinct_documents
from ledgerloom.operators.normalize import normalize, rebuild_array
from ledgerloom.operators.store import Added, Revised, TableStore, new_load_id
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table
from ledgerloom.sources.extended_json import typed_documents

# Document fields of each collection (export bookkeeping such as exported_at is not part of a document).
ACCOUNT_FIELDS = ["_id", "account_id", "limit", "products"]
BUCKET_FIELDS = ["_id", "account_id", "transaction_count", "bucket_start_date", "bucket_end_date", "transactions"]
TRADE_FIELDS = ["date", "amount", "transaction_code", "symbol", "price", "total"]
LINEAGE = ["_row_id", "_parent_id", "_root_id", "_list_idx"]


def account_tables(accounts: DataFrame, load_id: str) -> dict[str, DataFrame]:
    return normalize(distinct_documents(accounts.select(*ACCOUNT_FIELDS)), "accounts", load_id=load_id)


def bucket_tables(buckets: DataFrame, load_id: str) -> dict[str, DataFrame]:
    return normalize(distinct_documents(buckets.select(*BUCKET_FIELDS)), "transactions", load_id=load_id)


def normalize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_tables(read_table(spark, data_dir, "account_docs"), new_load_id())["accounts"]


def normalize_account_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_tables(read_table(spark, data_dir, "account_docs"), new_load_id())["accounts__products"]


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_tables(read_table(spark, data_dir, "trade_buckets"), new_load_id())["transactions"]


def normalize_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_tables(read_table(spark, data_dir, "trade_buckets"), new_load_id())["transactions__transactions"]


def rebuild_buckets(root: DataFrame, lines: DataFrame) -> DataFrame:
    """Bucket documents re-nested from the root and trade-line tables.

    The child rows are grouped by their parent key (one document's trades per
    group), then joined to the root rows on the same key.
    """
    arrays = rebuild_array(lines, TRADE_FIELDS)
    joined = root.join(arrays, root["_row_id"] == arrays["_parent_id"], "left")
    empty = F.array().cast(arrays.schema["_array"].dataType)
    return joined.select(*BUCKET_FIELDS[:-1], F.coalesce(F.col("_array"), empty).alias("transactions"))


def rebuild_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket documents re-nested from their normalised tables (a document without trades gets ``[]``)."""
    tables = bucket_tables(read_table(spark, data_dir, "trade_buckets"), new_load_id())
    return rebuild_buckets(tables["transactions"], tables["transactions__transactions"])


REBUILD_DOCUMENTS_SQL = """
SELECT _id, any_value(account_id) AS account_id, any_value(transaction_count) AS transaction_count,
       any_value(bucket_start_date) AS bucket_start_date, any_value(bucket_end_date) AS bucket_end_date,
       coalesce(any_value(transactions), []) AS transactions
FROM trade_buckets GROUP BY _id
"""

# Lineage keys as the normaliser derives them: md5 over parts joined by U+0001.
NORMALIZE_ACCOUNT_PRODUCTS_SQL = """
WITH d AS (SELECT _id, any_value(products) AS products FROM account_docs GROUP BY _id),
p AS (SELECT md5(concat_ws(chr(1), 'accounts', _id)) AS parent, UNNEST(products) AS value,
             CAST(generate_subscripts(products, 1) - 1 AS BIGINT) AS _list_idx FROM d)
SELECT value, md5(concat_ws(chr(1), parent, 'products', CAST(_list_idx AS VARCHAR))) AS _row_id,
       parent AS _parent_id, parent AS _root_id, _list_idx FROM p
"""

NORMALIZE_TRADE_LINES_SQL = """
WITH d AS (SELECT _id, any_value(transactions) AS transactions FROM trade_buckets GROUP BY _id),
t AS (SELECT md5(concat_ws(chr(1), 'transactions', _id)) AS parent, UNNEST(transactions) AS e,
             CAST(generate_subscripts(transactions, 1) - 1 AS BIGINT) AS _list_idx FROM d)
SELECT e.date AS date, e.amount AS amount, e.transaction_code AS transaction_code, e.symbol AS symbol,
       e.price AS price, e.total AS total,
       md5(concat_ws(chr(1), parent, 'transactions', CAST(_list_idx AS VARCHAR))) AS _row_id,
       parent AS _parent_id, parent AS _root_id, _list_idx FROM t
"""


# --------------------------------------------------------------------------- loads


def merge_load(store: TableStore, tables: dict[str, DataFrame], root: str, load_id: str) -> None:
    """Upsert root rows on ``_id``; every child row of a re-sent document is replaced."""
    store.commit(merged_tables(store, tables, root), load_id)


def merged_tables(store: TableStore, tables: dict[str, DataFrame], root: str) -> dict[str, Revised]:
    """What a merge load writes, not yet committed: the buckets that hold re-sent or new documents.

    All rows are replaced by the key of their document, so an array that shrank
    or emptied leaves no orphans behind.
    """
    sent = tables[root].select("_row_id")
    touched = store.touched(sent, "_row_id") if root in store.tables() else set()
    keys = {root: "_row_id"}
    return {
        name: store.merge(name, new, keys.get(name, "_root_id"), sent.toDF(keys.get(name, "_root_id")), touched)
        for name, new in tables.items()
    }


def append_load(store: TableStore, tables: dict[str, DataFrame], load_id: str) -> None:
    """Add rows to every table with no key check; what is there is neither read nor written."""
    store.commit({name: Added(new) for name, new in tables.items()}, load_id)


def replace_load_tables(store: TableStore, tables: dict[str, DataFrame], root: str, load_id: str) -> None:
    """Overwrite the root and its child tables; a child table with nothing new is emptied."""
    old = {name: store.read(name).limit(0) for name in store.tables() if name.startswith(root + "__")}
    store.commit(old | tables, load_id)


def load_documents_into(store: TableStore, accounts: DataFrame, buckets: DataFrame) -> None:
    """Merge-load both collections under one load id, committed together.

    The de-duplicated documents feed a root and a child table each, so they
    are persisted for the duration of the load instead of being shuffled once
    per table; a lost executor's blocks are recomputed from lineage. All four
    tables become visible in one commit.
    """
    load_id = new_load_id()
    tables, persisted = {}, []
    try:
        for docs, fields, root in ((accounts, ACCOUNT_FIELDS, "accounts"), (buckets, BUCKET_FIELDS, "transactions")):
            distinct = distinct_documents(docs.select(*fields)).persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(distinct)
            tables.update(merged_tables(store, normalize(distinct, root, load_id=load_id), root))
        store.commit(tables, load_id)
    finally:
        for df in persisted:
            df.unpersist()


LOADED_TABLES = ["accounts", "accounts__products", "transactions", "transactions__transactions"]


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-load both collections into a fresh store and report each table's rows."""
    store = TableStore(spark, run_dir(spark, "load_documents"))
    load_documents_into(store, read_table(spark, data_dir, "account_docs"), read_table(spark, data_dir, "trade_buckets"))
    return store.row_counts(LOADED_TABLES)


LOAD_DOCUMENTS_SQL = """
WITH a AS (SELECT _id, any_value(products) AS products FROM account_docs GROUP BY _id),
     b AS (SELECT _id, any_value(transactions) AS transactions FROM trade_buckets GROUP BY _id)
SELECT 'accounts' AS table_name, count(*) AS row_count FROM a
UNION ALL SELECT 'accounts__products', coalesce(sum(len(products)), 0) FROM a
UNION ALL SELECT 'transactions', count(*) FROM b
UNION ALL SELECT 'transactions__transactions', coalesce(sum(len(transactions)), 0) FROM b
"""


def lineage_problems(store: TableStore, root: str, children: list[str]) -> DataFrame:
    """Child rows whose parent or root row is missing from the root table."""
    roots = store.read(root).select(F.col("_row_id").alias("_key"))
    parts = []
    for name in children:
        child = store.read(name)
        for column, problem in (("_parent_id", "missing_parent"), ("_root_id", "missing_root")):
            lost = child.join(roots, child[column] == roots["_key"], "left_anti")
            parts.append(lost.select(F.lit(name).alias("table_name"), "_row_id", F.lit(problem).alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both collections, then list child rows that lost their parent (expected: none)."""
    store = TableStore(spark, run_dir(spark, "load_lineage_check"))
    load_documents_into(store, read_table(spark, data_dir, "account_docs"), read_table(spark, data_dir, "trade_buckets"))
    return lineage_problems(store, "accounts", ["accounts__products"]).unionByName(
        lineage_problems(store, "transactions", ["transactions__transactions"])
    )


# Accounts of the newest batch (usable lines, newest export of each _id) and their product elements.
REPLACE_LOAD_SQL = """
WITH b AS (SELECT max(batch_id) AS b FROM doc_exports),
lines AS (SELECT DISTINCT batch_id, collection, exported_at, line FROM doc_exports WHERE batch_id = (SELECT b FROM b)),
usable AS (
  SELECT *, json_extract_string(line, '$._id."$oid"') AS oid FROM lines
  WHERE NOT regexp_matches(line, '^\\s*$') AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$._id."$oid"') = 'VARCHAR'
    AND regexp_matches(json_extract_string(line, '$._id."$oid"'), '^[0-9a-fA-F]{24}$')
    AND collection = 'accounts'),
latest AS (SELECT oid, arg_max(line, exported_at) AS line FROM usable GROUP BY oid)
SELECT 'accounts' AS table_name, count(*) AS row_count FROM latest
UNION ALL
SELECT 'accounts__products', coalesce(sum(CASE WHEN json_type(line, '$.products') = 'ARRAY'
                                      THEN json_array_length(line, '$.products') ELSE 0 END), 0) FROM latest
"""

# A load leaves no child row without its parent and root: the check's answer is empty.
LOAD_LINEAGE_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS _row_id, CAST(NULL AS VARCHAR) AS problem
WHERE false
"""


def replace_load(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Replace the accounts tables with the account documents of one export batch.

    The store first holds the snapshot, so the replace visibly removes it.
    """
    exports = read_table(spark, data_dir, "doc_exports")
    if batch_id is None:
        batch_id = exports.agg(F.max("batch_id")).first()[0]
    docs = typed_documents(exports.where(F.col("batch_id") == F.lit(batch_id))).where(F.col("collection") == "accounts")
    latest = docs.groupBy("_id").agg(
        F.max_by(F.struct("account_id", "limit", "limit__v_text", "products", "tier"), "exported_at").alias("d")
    ).select("_id", "d.*")
    store = TableStore(spark, run_dir(spark, "replace_load"))
    first = new_load_id()
    store.commit(account_tables(read_table(spark, data_dir, "account_docs"), first), first)
    load_id = new_load_id()
    tables = normalize(latest, "accounts", load_id=load_id)
    replace_load_tables(store, tables, "accounts", load_id)
    return store.row_counts(["accounts", "accounts__products"])
