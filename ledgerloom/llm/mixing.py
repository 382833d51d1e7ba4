"""A training mix in which every source has its target share of the words.

The words of each source, its documents in a shuffled order, form one stream
that is cut into blocks of equal length. A pseudorandom permutation of its block
numbers gives each block its slot among those that the source has to offer; the
mix takes slots from the first on until the target is met, the last block in
part, and runs through a source once before any block comes a second time. How
many slots each output shard takes from each source is a multinomial draw.

Each block works out its own slot, so no table of slots exists, and sources are
rows of a Spark table like any other: there may be as many as there are documents.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from ledgerloom.llm.positions import even_hash, running_totals
from ledgerloom.llm.rows import keyed_rows, never_null, repeat_number, row_key
from ledgerloom.llm.shingles import mix
from ledgerloom.operators.documents import number_rows
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

WEIGHTS = (3, 1, 2)  # of the sources in order of their names, over and over
SHARE = 1.5  # words of the mix for each word of the input
MOST_PASSES = 2  # how often a text may be used
BLOCK_WORDS = 128
SHARDS = 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (``name``, ``source_size``) with the ``target`` of each source in words.

    Sources share by weight; none gives more than :data:`MOST_PASSES` times its
    size, and what it cannot give is shared again among the others. All sources
    below their limit thus have the same ratio of target to weight. A few sums
    over the sources find it: each raises the level by what full sources left over.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    limits = (
        number_rows(sizes, [F.asc_nulls_last("name")], "place")
        .select("name", "source_size", weight.alias("weight"), (F.col("source_size") * float(MOST_PASSES)).alias("limit"))
        .checkpoint()
    )
    wanted = SHARE * (limits.agg(F.sum("source_size")).first()[0] or 0)
    level, known = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * level
        n, held, open_ = limits.agg(
            F.count_if(full), F.sum(F.when(full, F.col("limit")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == known or not open_:
            return limits.select("name", "source_size", F.least("limit", F.col("weight") * level).alias("target"))
        level, known = max(level, (wanted - held) / open_), n


@F.pandas_udf(LongType())
def permuted(index: pd.Series, size: pd.Series, seed: pd.Series) -> pd.Series:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``seed``, moves each index."""
    x, n = index.to_numpy().astype(np.uint64), size.to_numpy().astype(np.uint64)
    key = seed.to_numpy().astype(np.int64).view(np.uint64)
    half = np.ceil(np.log2(np.maximum(n, 2).astype(float) + 1) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(x))
    while len(todo):  # a Feistel network over a power of two; results beyond the size go round again
        left, right = x[todo] >> half[todo], x[todo] & mask[todo]
        for step in range(4):
            left, right = right, left ^ (mix(right + key[todo] + np.uint64(step)) & mask[todo])
        x[todo] = (left << half[todo]) | right
        todo = todo[x[todo] >= n[todo]]
    return pd.Series(x.astype(np.int64))


@F.pandas_udf(ArrayType(LongType()))
def drawn_ends(slots: pd.Series, seed: pd.Series) -> pd.Series:
    """Where each shard's slots of a source end; their numbers are a multinomial draw."""
    even = [1 / SHARDS] * SHARDS
    return pd.Series([
        np.random.Generator(np.random.PCG64(s & (2**63 - 1))).multinomial(n, even).cumsum().tolist() for n, s in zip(slots, seed)
    ])


def _source_plans(slim: DataFrame, seed: int) -> DataFrame:
    """For each source its target, the ``words`` to take, its ``blocks``, and the slot of the last and shorter one."""
    targets = source_targets(slim.groupBy(F.col("source").alias("name")).agg(F.sum("size").alias("source_size")))
    known = targets.select(
        never_null("name").alias("stream"), "source_size", "target", F.round("target").cast("bigint").alias("words"),
        F.expr(f"greatest((source_size + {BLOCK_WORDS - 1}) DIV {BLOCK_WORDS}, 1)").alias("blocks"),
        F.xxhash64(F.lit(seed), "name").alias("seed"),
    ).withColumn("missing", F.expr(f"blocks * {BLOCK_WORDS} - source_size"))  # words by which the last block is shorter
    known = known.withColumn("last_slot", permuted(F.col("blocks") - 1, "blocks", "seed"))
    rest = "(words % greatest(source_size, 1))"
    slots = f"({rest} + {BLOCK_WORDS - 1}) DIV {BLOCK_WORDS}"
    slots = f"IF(last_slot < {slots}, ({rest} + missing + {BLOCK_WORDS - 1}) DIV {BLOCK_WORDS}, {slots})"
    used = F.expr(f"words DIV greatest(source_size, 1) * blocks + {slots}")
    return known.withColumn("ends", drawn_ends(used, "seed"))


def mix_spans(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Which words of each document the mix takes, a row for each document, block and pass.

    Columns: ``row_key`` and ``repeat`` (which name the row), ``doc_id``,
    ``size`` (the document's words), ``stream`` (names the source), ``source_size``,
    ``target``, ``block``, and for words taken their ``shard``, ``pass`` (0 for the
    first use of a block), ``first`` and ``last`` word, counted from 0; these are
    null where nothing is taken. Each source gives its target, rounded to a whole word. A
    null text has no words; null is a source like any other, last in order.
    Equal data and seed give equal mixes.
    """
    slim = docs.select(
        "doc_id", row_key().alias("row_key"), F.col("source").cast("string").alias("source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
        even_hash("doc_id", F.xxhash64("text"), seed=seed).alias("draw"),
    ).withColumn("repeat", repeat_number()).checkpoint()
    placed = running_totals(slim.withColumn("stream", never_null("source")), "stream", "draw", ["row_key", "repeat"], "size", "start")
    numbers = F.expr(f"sequence(start DIV {BLOCK_WORDS}, greatest(start + size - 1, start) DIV {BLOCK_WORDS})")
    pieces = (
        placed.join(_source_plans(slim, seed), "stream")
        .select("*", F.explode(numbers).alias("block"))
        .withColumn("slot", permuted(F.least("block", F.col("blocks") - 1), "blocks", "seed"))
        .select("*", F.explode(F.array(*[F.lit(i) for i in range(MOST_PASSES)])).alias("pass"))
    )
    before = f"(pass * source_size + slot * {BLOCK_WORDS} - IF(last_slot < slot, missing, 0))"  # words in earlier slots
    found = pieces.select(
        "row_key", "repeat", "doc_id", "size", "stream", "source_size", "target", "block", "pass",
        F.size(F.filter("ends", lambda end: end <= F.col("pass") * F.col("blocks") + F.col("slot"))).alias("shard"),
        F.expr(f"greatest(block * {BLOCK_WORDS} - start, 0)").alias("first"),
        F.expr(f"least(size, (block + 1) * {BLOCK_WORDS} - start, block * {BLOCK_WORDS} - start + words - {before}) - 1").alias("last"),
    )
    taken = F.col("last") >= F.col("first")
    return found.withColumns({c: F.when(taken, F.col(c)) for c in ("shard", "pass", "first", "last")})


def mixed_words(docs: DataFrame) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    words = F.coalesce(F.sum(F.col("last") - F.col("first") + 1), F.lit(0))
    keys = ["row_key", "repeat", "doc_id", "size", "source_size", "target"]
    return mix_spans(docs).groupBy(*keys).agg(words.alias("taken")).drop("row_key", "repeat")


def _cut(text: str, spans: list[tuple[int, int]]) -> list[str]:
    """The words of ``text`` in each span, with the white space between them; one that is all of it is the text as it is."""
    words = [m.span() for m in re.finditer(WORD, text)]
    return [text if (a, b) == (0, len(words) - 1) else text[words[a][0] : words[b][1]] for a, b in spans]


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch made one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and out[-1][1] + 1 == first:
            out[-1] = out[-1][0], last
        else:
            out.append((first, last))
    return out


@F.pandas_udf(StringType())
def cut_words(text: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    return pd.Series(["\n".join(_cut(t, _joined(list(zip(a, b))))) for t, a, b in zip(text, firsts, lasts)])


@F.pandas_udf(ArrayType(StringType()))
def cut_parts(text: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    return pd.Series([_cut(t, list(zip(a, b))) for t, a, b in zip(text, firsts, lasts)])


def pack_blocks(docs: DataFrame) -> DataFrame:
    """The mix as training blocks: ``shard``, ``stream``, ``pass``, ``block``, ``words`` and ``text``.

    A block has :data:`BLOCK_WORDS` words, but for each source's last one and
    the one cut to meet its target. Texts of several documents are joined by a line break.
    """
    spans = mix_spans(docs).where("pass IS NOT NULL").groupBy("row_key", "repeat").agg(
        F.collect_list(F.struct("first", "last", "shard", "stream", "pass", "block", "size")).alias("spans")
    )
    rows = keyed_rows(docs).withColumn("repeat", repeat_number()).join(spans, ["row_key", "repeat"])
    parts = rows.select(
        F.posexplode(cut_parts(F.col("row.text"), F.col("spans.first"), F.col("spans.last"))).alias("at", "text"), "spans", "row_key"
    ).select("text", "row_key", F.get("spans", F.col("at")).alias("span"))
    keys = [F.col(f"span.{c}").alias(c) for c in ("shard", "stream", "pass", "block")]
    texts = F.array_sort(F.collect_list(F.struct("row_key", "text")))["text"]
    return parts.groupBy(*keys).agg(
        F.sum(F.col("span.last") - F.col("span.first") + 1).alias("words"), F.array_join(texts, "\n").alias("text")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for each document and pass, with the words that the pass takes.

    Columns are those of ``docs``; ``n_chars``, if there, is counted anew.
    """
    spans = mix_spans(docs).where("pass IS NOT NULL").groupBy("row_key", "repeat", "pass").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")
    )
    mixed = keyed_rows(docs).withColumn("repeat", repeat_number()).join(spans, ["row_key", "repeat"]).select(
        "row", cut_words(F.col("row.text"), F.col("spans.first"), F.col("spans.last")).alias("taken")
    )
    changed = {"text": F.col("taken"), "n_chars": F.length("taken").cast("bigint")}
    return mixed.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document, target of its source, and words that the mix takes from it."""
    return mixed_words(read_table(spark, data_dir, "documents"))


ship_by_value(__name__)
