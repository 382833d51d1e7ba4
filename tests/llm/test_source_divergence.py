"""Source comparison against SQL that joins every group with every term. The texts are made up."""

import random

import duckdb
import pytest

from ledgerloom.llm import source_divergence
from tests.compare import rows_of_duck, rows_of_spark

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, n bigint"


def rows():
    out = []
    for i in range(300):
        draw = random.Random(i)
        words = [f"{'W' if draw.random() < 0.2 else 'w'}{'abcdefgh'[min(draw.randrange(8), draw.randrange(8))]}é" for _ in range(draw.randrange(40))]
        out.append((i, " ".join(words), draw.choice(["xx", "yy", None]), draw.choice(["a", "b", "B", "ü", None]), "t", 1))
    out += [(900, None, None, None, "t", 1), (901, "", "zz", "a", "t", 1), (902, "rare", "zz", "b", "t", 1)]
    return out + [(903, "WÉ wé Ünder " * 50_000, "xx", "long", "t", 1)] + out[:5]


@pytest.mark.parametrize("slice_size, block", [(1 << 20, 256), (10, 2)])
def test_comparison_equals_sql(spark, monkeypatch, slice_size, block):
    monkeypatch.setattr(source_divergence, "POSTINGS_A_SLICE", slice_size)
    monkeypatch.setattr(source_divergence, "ROWS_A_BLOCK", block)
    monkeypatch.setattr(source_divergence, "COUNTS_HELD", slice_size)
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(4)
    con = duckdb.connect()
    documents = docs.toPandas()
    con.register("documents", documents)
    want = rows_of_duck(con, source_divergence.SOURCE_DIVERGENCE_SQL)
    assert rows_of_spark(source_divergence.compare_sources(docs)) == want
    assert {r[2] for r in want} == {"pair", "term"} and any(r[0] == "zz" for r in want)


def test_empty_table(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0
