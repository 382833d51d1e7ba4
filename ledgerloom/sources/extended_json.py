"""Extended JSON change exports: validation and typed conversion.

Each export row carries one document as Extended JSON text, canonical
(``{"$numberLong": "5"}``) or relaxed (``5``) and possibly printed over
several lines. Lines are parsed once into Spark's VARIANT type and every
field is read with ``try_variant_get`` guarded by the value's JSON type, so
the conversion is columnar JVM code with no Python in the path.

Type rules, at every depth: ``{$oid}`` is its hex text; ``{$date}`` is a UTC
timestamp from ``$numberLong`` milliseconds or ISO-8601 text; ``$numberInt``,
``$numberLong`` and plain integers are BIGINT; ``{$numberDecimal}`` keeps its
text. A value whose JSON type conflicts with its column goes to a sibling
column ``<column>__v_<type>``: a credit limit sent as text lands in
``limit__v_text`` and a trade price sent as a JSON number in
``price__v_double``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLLECTIONS = ("accounts", "transactions")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Reasons an export row cannot be loaded, in the order they are tested.
QUARANTINE_REASONS = ["empty", "malformed", "not_object", "no_id", "unknown_collection"]

OBJECT_ID = r"^[0-9a-fA-F]{24}$"


def _key_path(path: str, key: str) -> str:
    return f"{path}['{key}']"


def json_type(v: Column, path: str = "$") -> Column:
    """Type name of the value at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def ej_text(v: Column, path: str) -> Column:
    """A JSON string value, NULL for any other type."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def ej_long(v: Column, path: str) -> Column:
    """Integer from a plain JSON number without a fraction (``5000`` or ``5000.0``), ``$numberInt`` or ``$numberLong``."""
    return F.coalesce(
        F.try_variant_get(v, _key_path(path, "$numberLong"), "string").try_cast("bigint"),
        F.try_variant_get(v, _key_path(path, "$numberInt"), "string").try_cast("bigint"),
        F.when(json_type(v, path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, "bigint")),
        F.when(_fraction(v, path) % 1 == 0, _fraction(v, path).try_cast("bigint")),
    )


def _fraction(v: Column, path: str) -> Column:
    """A JSON number written with a decimal point or exponent, as DOUBLE."""
    t = json_type(v, path)
    return F.when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, path, "double"))


def ej_double(v: Column, path: str) -> Column:
    """A plain JSON number or ``$numberDouble`` as DOUBLE, NULL for other types."""
    return F.coalesce(
        F.when(json_type(v, path).isin(*INTEGER_TYPES), F.try_variant_get(v, path, "double")),
        _fraction(v, path),
        F.try_variant_get(v, _key_path(path, "$numberDouble"), "string").try_cast("double"),
    )


def ej_decimal_text(v: Column, path: str) -> Column:
    """Decimal text: a JSON string or the text of ``$numberDecimal``, verbatim."""
    return F.coalesce(ej_text(v, path), ej_text(v, _key_path(path, "$numberDecimal")))


def ej_date(v: Column, path: str) -> Column:
    """UTC timestamp from ``{$date: {$numberLong: ms}}``, ``{$date: ms}`` or ``{$date: ISO text}``."""
    inner = _key_path(path, "$date")
    millis = F.coalesce(
        F.try_variant_get(v, _key_path(inner, "$numberLong"), "string").try_cast("bigint"),
        F.when(json_type(v, inner).isin(*INTEGER_TYPES), F.try_variant_get(v, inner, "bigint")),
    )
    iso = ej_text(v, inner)
    return F.coalesce(F.timestamp_millis(millis), iso.try_cast("timestamp"))


def ej_oid(v: Column, path: str) -> Column:
    return ej_text(v, _key_path(path, "$oid"))


_END = "\u241e end"  # follows the text in a list, to see where its value ends


def parsed(line: Column) -> Column:
    """VARIANT of one complete JSON value; NULL when the text is not one.

    The parser stops after the first value and ignores what follows. So the
    text is also parsed as the first element of a list that has one more: only
    if the text is a single value is that the list's second and last element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END}"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == _END
    return F.when(whole, F.try_parse_json(line))


def with_verdict(exports: DataFrame) -> DataFrame:
    """Export rows with ``_v`` (parsed document) and ``reason`` (NULL when usable)."""
    v = F.col("_v")
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("empty"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_object"))
        .when(F.coalesce(~ej_oid(v, "$['_id']").rlike(OBJECT_ID), F.lit(True)), F.lit("no_id"))
        .when(F.col("collection").isNull() | ~F.col("collection").isin(*COLLECTIONS), F.lit("unknown_collection"))
    )
    return exports.withColumn("_v", parsed(F.col("line"))).withColumn("reason", reason)


def quarantine(exports: DataFrame) -> DataFrame:
    """Unusable export rows with the first reason that applies; repeats kept."""
    return with_verdict(exports).where(F.col("reason").isNotNull()).select(
        "batch_id", "exported_at", "line", "reason"
    )


def trade_struct(x: Column) -> Column:
    return F.struct(
        ej_date(x, "$['date']").alias("date"),
        ej_long(x, "$['amount']").alias("amount"),
        ej_text(x, "$['transaction_code']").alias("transaction_code"),
        ej_text(x, "$['symbol']").alias("symbol"),
        ej_decimal_text(x, "$['price']").alias("price"),
        ej_double(x, "$['price']").alias("price__v_double"),
        ej_decimal_text(x, "$['total']").alias("total"),
    )


def typed_documents(exports: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Usable export rows (exact repeats once) as typed account and bucket documents.

    Fields of the other collection and fields missing from a line are NULL.
    ``extra`` names columns of the export rows to keep.
    """
    usable = with_verdict(exports.dropDuplicates()).where(F.col("reason").isNull())
    v = F.col("_v")
    is_accounts = F.col("collection") == "accounts"
    is_buckets = F.col("collection") == "transactions"

    def only(cond: Column, value: Column) -> Column:
        return F.when(cond, value)

    trades = F.try_variant_get(v, "$['transactions']", "array<variant>")
    return usable.select(
        "batch_id",
        "exported_at",
        "collection",
        *(extra or []),
        ej_oid(v, "$['_id']").alias("_id"),
        ej_long(v, "$['account_id']").alias("account_id"),
        only(is_accounts, ej_long(v, "$['limit']")).alias("limit"),
        only(is_accounts, ej_text(v, "$['limit']")).alias("limit__v_text"),
        only(is_accounts, F.try_variant_get(v, "$['products']", "array<string>")).alias("products"),
        only(is_accounts, ej_text(v, "$['tier']")).alias("tier"),
        only(is_buckets, ej_long(v, "$['transaction_count']")).alias("transaction_count"),
        only(is_buckets, ej_date(v, "$['bucket_start_date']")).alias("bucket_start_date"),
        only(is_buckets, ej_date(v, "$['bucket_end_date']")).alias("bucket_end_date"),
        only(is_buckets, F.transform(trades, trade_struct)).alias("transactions"),
    )


def read_export_files(
    spark, path: str, collection: str, batch_id: int, one_document_per_file: bool = False
) -> DataFrame:
    """Extended JSON export files as export rows ``(batch_id, collection, exported_at, line)``.

    JSON-lines files give one row per line (blank lines included, so the
    quarantine sees them); with ``one_document_per_file`` each file is one
    document, however it is printed. ``exported_at`` is the file's
    modification time. The rows feed :func:`quarantine` and
    :func:`typed_documents` like the change-export table does.
    """
    text = spark.read.text(path, wholetext=one_document_per_file)
    return text.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(collection).alias("collection"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("value").alias("line"),
    )
