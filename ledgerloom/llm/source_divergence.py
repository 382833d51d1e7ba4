"""How the word use of each source differs from that of its language and of every other source.

Each language keeps the terms that enough of its documents hold. A group (a
language and source) gives every kept term a smoothed share of a billion, and
groups are compared by the sum of absolute differences of these shares.

The comparison works like a row-wise sparse matrix product. Terms are dealt into
slices of a term-major index. For each group, its terms are looked up in the
index of the slice, and what each posting contributes is added into one dense
array with a place for each peer, so no pair of postings is ever a row. A group
without a term still has a small share of it; that baseline is counted for all
terms at once, and postings only add their difference from it.
All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batching import use_small_batches
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

TERM = rb"[a-z\x80-\xFF]+"  # runs of ASCII letters and of anything beyond ASCII, in lower-cased UTF-8
COUNTS_HELD = 1 << 19
LEAST_DOCUMENTS = 30
SMOOTHING = 5
WHOLE = 1_000_000_000
TOP_TERMS = 50
POSTINGS_A_SLICE = 1 << 14  # at least; a slice gives a row for each pair of groups, so many groups make it larger
COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("documents", pa.int64())])
ROWS_A_BLOCK = 256  # groups that one task compares with all their peers


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of ``count`` in ``total``, in parts of :data:`WHOLE`; decimals keep large counts exact."""
    most = f"greatest({total} + {SMOOTHING} * {terms}, 1)"  # at least 1 where a language keeps no term
    return F.expr(f"1 + CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * {WHOLE} DIV {most}")


def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of :func:`term_counts` over the documents of one task, in parts of about :data:`COUNTS_HELD` terms."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> pa.RecordBatch:
        found = [(*group, t.decode(), n, docs[t]) for group, (counts, docs) in held.items() for t, n in counts.items()]
        held.clear()
        return pa.RecordBatch.from_pylist([dict(zip(COUNTED.names, r)) for r in found], COUNTED)

    for batch in batches:
        for lang, source, text in zip(*[c.to_pylist() for c in batch.columns]):
            terms = re.findall(TERM, text.lower())  # of bytes, which lowers A to Z alone
            counts, docs = held.setdefault((lang, source), (Counter(), Counter()))
            counts.update(terms)
            docs.update(set(terms))
        if sum(len(counts) for counts, _ in held.values()) > COUNTS_HELD:
            yield rows()
    yield rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` there, and the ``documents`` that hold it."""
    use_small_batches(docs.sparkSession)
    parts = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count_terms, "lang string, source string, term string, n bigint, documents bigint"
    )
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def compare_slice(key: tuple, index: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
    """What one slice of terms adds to the differences between a block of groups and all groups.

    Half of the values for (a, b) and (b, a) together are the sum over the
    slice's terms of the absolute differences.
    """
    peers = peers.sort_values("place")
    names, zero = peers["source"].to_numpy(), peers["zero"].to_numpy().astype(np.int64)
    index = index.sort_values("term", kind="stable")
    term = pd.factorize(index["term"])[0]
    place, part = index["place"].to_numpy().astype(np.int64), index["part"].to_numpy().astype(np.int64)
    terms = int(term.max()) + 1 if len(term) else 0
    starts = np.searchsorted(term, np.arange(terms + 1))
    by_group = np.argsort(place, kind="stable")
    bounds = np.searchsorted(place[by_group], np.arange(len(names) + 1))
    rows = []
    for a in range(key[2] * ROWS_A_BLOCK, min((key[2] + 1) * ROWS_A_BLOCK, len(names))):
        own = by_group[bounds[a] : bounds[a + 1]]
        apart = np.abs(zero[a] - zero)
        # The group's own terms against the baseline of every peer, from sums over the sorted shares.
        sorted_part = np.sort(part[own])
        sums = np.append(0, np.cumsum(sorted_part))
        below = np.searchsorted(sorted_part, zero)
        against_zero = sums[-1] - 2 * sums[below] + zero * (2 * below - len(own))
        total = terms * apart + 2 * (against_zero - len(own) * apart)
        # Terms that both hold: walk the index and replace the baselines counted above.
        widths = starts[term[own] + 1] - starts[term[own]]
        shift = np.repeat(starts[term[own]] - (np.cumsum(widths) - widths), widths)
        met = shift + np.arange(len(shift))
        b, mine = place[met], np.repeat(part[own], widths)
        change = np.abs(mine - part[met]) - np.abs(mine - zero[b]) - np.abs(zero[a] - part[met]) + apart[b]
        total += np.bincount(b, change, len(names)).astype(np.int64)  # shares sum to about WHOLE, so doubles are exact
        others = np.arange(len(names)) != a
        rows.append(pd.DataFrame({"source": names[a], "item": names[others], "value": total[others]}))
    found = pd.concat(rows)
    found.insert(0, "lang", key[0])
    return found


def _differences(index: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (every other source) and their difference as ``value``."""
    order = Window.partitionBy("lang").orderBy("source")
    placed = groups.select(
        "*", (F.row_number().over(order) - 1).alias("place"), F.count("source").over(Window.partitionBy("lang")).alias("peers")
    ).select(
        "*", F.expr(f"(peers - 1) DIV {ROWS_A_BLOCK}").alias("blocks"),
        F.expr(f"postings DIV greatest({POSTINGS_A_SLICE}, peers * peers) + 1").alias("slices"),
    )
    block = F.explode(F.sequence(F.lit(0).cast("bigint"), "blocks")).alias("block")
    peers = placed.select(
        "lang", "source", "place", share("0", "total", "terms").alias("zero"), "blocks",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"),
    ).select("lang", "slice", block, "source", "place", "zero")
    peers = peers.toDF(*peers.columns)  # new columns, so that Spark can tell the two sides apart
    postings = index.join(placed.drop("lang_total"), ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), "slices").alias("slice"), block, "term", "place",
        share("n", "total", "terms").alias("part"),
    )
    keys = ["lang", "slice", "block"]
    halves = postings.groupBy(*keys).cogroup(peers.groupBy(*keys)).applyInPandas(
        compare_slice, "lang string, source string, item string, value bigint"
    )
    pairs = halves.groupBy("lang", F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b")).agg(
        F.expr("sum(value) DIV 2").alias("value")
    )
    return pairs.select("lang", F.expr("stack(2, a, b, b, a)").alias("source", "item"), "value")


def compare_sources(docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (from 1, largest value first, equal values by item). Part ``pair`` has a
    row for every other source of the language; part ``term`` has the
    :data:`TOP_TERMS` terms whose share exceeds that in the language most.
    Null texts, languages and sources count as empty. A group whose documents
    hold no kept term still has its pairs; an empty table gives no rows.
    """
    whole = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    docs = docs.select(*whole)
    same_term = Window.partitionBy("lang", "term")
    index = (
        term_counts(docs)
        .withColumn("lang_n", F.sum("n").over(same_term))
        .withColumn("held", F.sum("documents").over(same_term))
        .where(f"held >= {LEAST_DOCUMENTS}")
        .select("lang", "source", "term", "n", "lang_n")
        .checkpoint()
    )
    langs = index.groupBy("lang").agg(
        F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"),
        F.count(F.lit(1)).alias("postings"),
    )
    groups = (
        docs.select("lang", "source").distinct()
        .join(index.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total", "postings"])
        .checkpoint()
    )
    pairs = _differences(index, groups)
    marks = (
        index.join(groups, ["lang", "source"])
        .withColumn("value", share("n", "total", "terms") - share("lang_n", "lang_total", "terms"))
        .where("value > 0")
        .select("lang", "source", F.col("term").alias("item"), "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.withColumn("rank", rank).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    return ranked(pairs, "pair").unionByName(ranked(marks, "term").where(f"rank <= {TOP_TERMS}"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of all sources of the documents."""
    return compare_sources(read_table(spark, data_dir, "documents"))


# The same comparison by joining every group with every kept term of its language.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
), words AS (
  SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 30
), sizes AS (
  SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY ALL
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT g.lang, g.source, k.term, count(w.id) AS n FROM groups g JOIN kept k USING (lang)
  LEFT JOIN words w ON w.lang = g.lang AND w.source = g.source AND w.term = k.term GROUP BY ALL
), shares AS (
  SELECT lang, source, term, c.n, 1 + 1000000000 * (c.n + 5)::HUGEINT // (sum(c.n) OVER (PARTITION BY lang, source) + 5 * v)::HUGEINT AS p,
    1 + 1000000000 * (k.n + 5)::HUGEINT // (total + 5 * v)::HUGEINT AS q
  FROM counts c JOIN kept k USING (lang, term) JOIN sizes USING (lang)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
    FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL) d
    ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 50
"""

ship_by_value(__name__)
