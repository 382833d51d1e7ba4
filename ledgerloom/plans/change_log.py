"""Audit trail of a document store: what each version of a document changed."""

from __future__ import annotations

import base64
import datetime as dt
import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.operators.store import TableStore, new_load_id
from ledgerloom.plans.document_store import judged_lines
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table
from ledgerloom.sources.extended_json import ej_oid

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _instant(moment: Any) -> dict | None:
    """A date sent as ISO text or as milliseconds, in one form; NULL for anything else."""
    moment = moment.get("$numberLong") if isinstance(moment, dict) else moment
    try:
        if isinstance(moment, str) and not moment.lstrip("-").isdigit():
            when = dt.datetime.fromisoformat(moment)
            when = when if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)
        else:
            when = EPOCH + dt.timedelta(milliseconds=int(moment))
    except (TypeError, ValueError, OverflowError):
        return None
    return {"$date": when.astimezone(dt.timezone.utc).isoformat()}


def plain(value: Any) -> Any:
    """A value of Extended JSON such that equal ones are equal here: canonical or relaxed, whole numbers with or without a fraction."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, list):
        return [plain(x) for x in value]
    if not isinstance(value, dict):
        return value
    for key in ("$oid", "$numberDecimal", "$code"):
        if key in value:
            return str(value[key])
    for key in ("$numberInt", "$numberLong", "$numberDouble"):
        if key in value:
            return int(value[key]) if key != "$numberDouble" else plain(float(value[key]))
    if "$date" in value:
        return _instant(value["$date"])
    if "$timestamp" in value:
        return _instant(int(value["$timestamp"]["t"]) * 1000)
    if "$regularExpression" in value:
        return value["$regularExpression"].get("pattern")
    if "$binary" in value:
        return {"$binary": base64.b64encode(base64.b64decode(value["$binary"]["base64"])).decode()}
    fields = {k: plain(v) for k, v in value.items()}
    return {k: v for k, v in fields.items() if v is not None} or None


@F.pandas_udf(MapType(StringType(), StringType()))
def field_values(lines: pd.Series) -> pd.Series:
    """Every top-level field of a document but its ``_id``, with its value as JSON text; fields without a value are left out."""

    def values(line: str) -> dict[str, str]:
        found = {k: plain(v) for k, v in json.loads(line, strict=False).items() if k != "_id"}
        return {k: json.dumps(v, ensure_ascii=False, sort_keys=True) for k, v in found.items() if v is not None}

    return lines.map(values)


def changes_from(exports: DataFrame) -> DataFrame:
    """A row for every field that a version of a document added, removed or changed.

    Versions of a document are its distinct usable lines by batch, time and
    text, numbered from 1; the first one has nothing to differ from.
    """
    lines = judged_lines(exports.select("batch_id", "collection", "exported_at", "line").distinct()).where("usable")
    versions = lines.select(
        "collection", ej_oid(F.col("_v"), "$['_id']").alias("_id"), "batch_id", "exported_at", "line", field_values("line").alias("now")
    )
    in_order = Window.partitionBy("collection", "_id").orderBy("batch_id", "exported_at", "line")
    both = versions.select(
        "collection", "_id", "batch_id", "now", F.lag("now").over(in_order).alias("before"),
        F.row_number().over(in_order).cast("bigint").alias("version"),
    ).where("version > 1")
    fields = F.explode(F.array_union(F.map_keys("now"), F.map_keys("before"))).alias("field")
    changed = both.select("*", fields).select(
        "collection", "_id", "version", "field", "batch_id",
        F.col("before")[F.col("field")].alias("old_value"), F.col("now")[F.col("field")].alias("new_value"),
    ).where("NOT old_value <=> new_value")
    kind = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return changed.select("collection", "_id", "version", "field", "batch_id", kind.alias("change"), "old_value", "new_value")


def document_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log of the whole store beside a quarantine of unusable lines; return the log."""
    exports = read_table(spark, data_dir, "store_exports")
    unusable = judged_lines(exports).where("NOT usable").select("batch_id", "collection", "exported_at", "line", "reason")
    store = TableStore(spark, run_dir(spark, "document_change_log"))
    store.commit({"change_log": changes_from(exports), "quarantine": unusable.distinct()}, new_load_id())
    return store.read("change_log")


ship_by_value(__name__)
