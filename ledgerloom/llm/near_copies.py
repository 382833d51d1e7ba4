"""Near duplicates among documents: BagMinHash signatures, banding, and a check of the real overlap.

Two documents are near copies if the bags of their five-word shingles overlap
by 0.8 or more (shared occurrences over all occurrences). Near copies of near
copies form one class.

Equal bags are one node from the start. Nodes that agree on a band of their
signatures share a bucket. Two looks compare every node with one leader of each
of its buckets, which joins most copies at one comparison for each member. What
then is still outside the main class of a bucket is compared with all nodes of
that bucket, so no pair that shares a bucket is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerloom.llm.bag_minhash import sign_bags
from ledgerloom.llm.batching import release_memory, slices_by_length, use_small_batches
from ledgerloom.llm.components import least_labels
from ledgerloom.llm.positions import even_hash
from ledgerloom.llm.rows import keep_rows, repeat_number, row_key, written
from ledgerloom.llm.shingles import mix, shingle_counts
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

LIKENESS = 0.8
BANDS, BAND_PLACES = 25, 5  # two texts of likeness 0.8 meet in some band with a probability of 0.99995
SECOND_LOOK = (1, 2, 3, 4)  # how far apart the two bands are that nodes are shared out by again
FIRST_TURN, NEXT_TURNS = 64, 16  # nodes of a bucket that outsiders meet first; how many times as many each turn adds
BLOCK_BYTES = 1 << 20  # bags are compared in blocks of about this size


def occurrences(terms: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit name for every single occurrence of a term, so that bags compare as sets; and where bags start."""
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    names = mix(np.repeat(terms, counts) + number.astype(np.uint64)) >> np.uint64(32)
    return names.astype("<u4"), np.concatenate([[0], np.cumsum(counts)])[starts]


@F.pandas_udf(DoubleType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shared occurrences of two bags over all their occurrences."""
    out = []
    for x, y in zip(a, b):
        both = np.sort(np.concatenate([np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")]))
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / max(len(both) - shared, 1))
    return pd.Series(out)


def sign_documents(docs: DataFrame) -> DataFrame:
    """For every text a name of its ``bag``, the hashed ``bands`` of its signature and its ``occurrences``."""
    use_small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in slices_by_length(texts):
                terms, counts, starts = shingle_counts(texts[part])
                signs = sign_bags(terms, counts, starts, BANDS * BAND_PLACES).astype(np.uint64)
                bands = np.zeros((len(signs), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_PLACES):
                    bands = mix(bands + signs[:, i::BAND_PLACES])
                names, begins = occurrences(terms, counts, starts)
                held = [np.unique(names[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:])]
                out = batch[["row_key", "doc_id"]].iloc[part].reset_index(drop=True)
                out["bag"] = [
                    hashlib.blake2b(terms[a:b].tobytes() + counts[a:b].tobytes(), digest_size=16).digest()
                    for a, b in zip(starts[:-1], starts[1:])
                ]
                out["bands"] = list(bands.view(np.int64))
                out["occurrences"] = held
                yield out
        release_memory()

    texts = docs.select(row_key().alias("row_key"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(
        sign, f"row_key string, doc_id {id_type}, bag binary, bands array<bigint>, occurrences binary"
    )


def _alike(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose bags overlap by :data:`LIKENESS` or more."""
    return (
        pairs.join(held.toDF("a", "bag_a"), "a").join(held.toDF("b", "bag_b"), "b")
        .where(overlap("bag_a", "bag_b") >= LIKENESS).select("a", "b").checkpoint()
    )


def _compared(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs of a member and its bucket's leader that are in different classes and near in size."""
    near_size = F.least("node.size", "leader.size") >= LIKENESS * F.greatest("node.size", "leader.size")
    return (
        members.join(leaders, "bucket").where(near_size & (F.col("label") != F.col("leader_label")))
        .select(F.col("node.bag").alias("a"), F.col("leader.bag").alias("b")).distinct()
    )


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``bag``, ``label``) after the classes that ``links`` lead between have become one."""
    ends = links.join(labels.toDF("a", "from"), "a").join(labels.toDF("b", "to"), "b")
    joined = least_labels(ends.where("from <> to").select(F.col("from").alias("a"), F.col("to").alias("b")))
    return written(labels.join(joined.toDF("label", "least"), "label", "left").select(
        "bag", F.coalesce("least", "label").alias("label")
    ))


def links_across(
    bags: list[bytes], labels: list[bytes], held: list[bytes],
    other_bags: list[bytes], other_labels: list[bytes], other_held: list[bytes],
) -> list[tuple[bytes, bytes]]:
    """Pairs of a bag and another that overlap by :data:`LIKENESS` or more, one for each bag and other class."""
    sizes = np.array([len(x) // 4 for x in other_held])
    names = np.frombuffer(b"".join(other_held), "<u4")
    order = np.argsort(names, kind="stable")
    names, owners = names[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    out = []
    for bag, label, own in zip(bags, labels, held):
        own = np.frombuffer(own, "<u4")
        begin, end = np.searchsorted(names, own), np.searchsorted(names, own, side="right")
        found = end - begin
        at = np.arange(found.sum()) + np.repeat(begin - np.cumsum(found) + found, found)
        shared = np.bincount(owners[at], minlength=len(sizes))
        near = np.flatnonzero(shared / np.maximum(len(own) + sizes - shared, 1) >= LIKENESS)
        out += [(bag, other) for to, other in {other_labels[i]: other_bags[i] for i in near}.items() if to != label]
    return out


def _links_outside(outside: DataFrame, others: DataFrame, held: DataFrame) -> DataFrame:
    """Links from each node ``outside`` to the ``others`` of its bucket, all of them compared.

    Either side of a bucket is cut into blocks, and each two blocks are a row
    of their own, so that a large bucket is spread over many tasks.
    """
    parts = F.ceil(F.sum("size") / BLOCK_BYTES).cast("int")
    cuts = outside.groupBy("bucket").agg(F.greatest(parts, F.lit(1)).alias("parts_a")).join(
        others.groupBy("bucket").agg(F.greatest(parts, F.lit(1)).alias("parts_b")), "bucket"
    )

    def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("bag"), F.col(f"parts_{own}")).alias(f"part_{own}")
        return (
            side.join(cuts, "bucket").join(held, "bag").groupBy("bucket", block, f"parts_{other}")
            .agg(F.collect_list(F.struct("bag", "label", "occurrences")).alias(own))
            .select("bucket", f"part_{own}", own, F.explode(F.expr(f"sequence(0, parts_{other} - 1)")).alias(f"part_{other}"))
        )

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for row in batch.itertuples(index=False) for link in links_across(*row)]
            yield pd.DataFrame(found, columns=["a", "b"])
        release_memory()

    columns = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("bag", "label", "occurrences")]
    met = blocks(outside, "a", "b").join(blocks(others, "b", "a"), ["bucket", "part_a", "part_b"]).select(*columns)
    return written(met.mapInPandas(compare, "a binary, b binary").distinct())


def _settled(labels: DataFrame, members: DataFrame, held: DataFrame) -> DataFrame:
    """``labels`` after all pairs of ``members`` (``bucket``, ``bag``, ``size``) that share a bucket are settled.

    A pair is settled if it is in one class or was compared. Each bucket has
    an anchor in its largest class; nodes outside the anchor's class meet all
    others, in turns of growing numbers. Most outsiders of a large family join
    it in the first turn, so that few are left to meet the many of later turns.
    A node that has joined the anchor's class stays in it, and whatever is
    outside to the end has met every node of the bucket.
    """
    classes = members.join(labels, "bag").groupBy("bucket", "label").agg(F.count("*").alias("n"), F.min("bag").alias("bag"))
    mixed = classes.groupBy("bucket").agg(
        F.sum("n").alias("n"), F.count("*").alias("classes"), F.max_by("bag", F.struct("n", "bag")).alias("anchor")
    ).where("classes > 1")
    place = even_hash("bag", "bucket", seed=3) * F.col("n") / FIRST_TURN
    turn = F.greatest(F.ceil(F.log(float(NEXT_TURNS), F.greatest(place, F.lit(1e-9)))), F.lit(0)).cast("int")
    open_ = written(members.join(mixed, "bucket").select("bucket", "bag", "size", "anchor", turn.alias("turn")))
    last = open_.agg(F.max("turn")).first()[0]
    for now in range(0 if last is None else last + 1):
        placed = open_.join(labels, "bag").join(labels.toDF("anchor", "main"), "anchor")
        outside = placed.where("label <> main")
        labels = _merged(labels, _links_outside(outside, placed.where(F.col("turn") == now), held))
    return labels


def link_classes(rows: DataFrame) -> DataFrame:
    """``bag`` and ``label`` of every bag that shares a bucket; the bags of one class have one label.

    The first leader of a bucket is the node with the most mates in all its
    buckets, which in a family of copies is the text nearest to all others.
    A second look finds copies that are not near enough to such a centre. It
    shares out the nodes by two bands at a time, which few but real near copies
    have in common, draws leaders by lot, and leaves out buckets whose nodes
    are in one class by then. Either look costs one comparison for each node
    and bucket at most. Pairs that both have left open are settled at the end.
    """
    nodes = rows.select("bag", F.octet_length("occurrences").alias("size"), "bands").dropDuplicates(["bag"])
    members = nodes.select("bag", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = members.join(shared, "bucket").checkpoint()
    mates = met.groupBy("bag").agg(F.sum("n").alias("mates"))
    held = rows.join(mates, "bag", "left_semi").select("bag", "occurrences").dropDuplicates(["bag"]).checkpoint()
    nodes = nodes.join(mates, "bag").select("bands", F.struct("mates", "bag", "size").alias("node")).checkpoint()

    placed = nodes.select("node", F.col("node.bag").alias("label"), F.explode("bands").alias("bucket"))
    leaders = placed.groupBy("bucket").agg(F.max("node").alias("leader")).withColumn("leader_label", F.col("leader.bag"))
    links = _alike(_compared(placed, leaders), held)
    labels = _merged(nodes.select("node.bag", F.col("node.bag").alias("label")), links)
    unmet = placed.join(leaders, "bucket").where("node.bag <> leader.bag").select("bucket", "node.bag", "node.size")

    two_bands = F.array(*[
        F.xxhash64(F.get("bands", F.lit(i)), F.get("bands", F.lit((i + apart) % BANDS)))
        for apart in SECOND_LOOK for i in range(BANDS)
    ])
    placed = nodes.join(labels, F.col("node.bag") == F.col("bag")).select("node", "label", F.explode(two_bands).alias("bucket"))
    lot = F.xxhash64("node.bag", "bucket")
    leaders = (
        placed.groupBy("bucket")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max_by(F.struct("node", "label"), lot).alias("drawn"))
        .where("low < high")
        .select("bucket", F.col("drawn.node").alias("leader"), F.col("drawn.label").alias("leader_label"))
    )
    return _settled(_merged(labels, _alike(_compared(placed, leaders), held)), unmet, held)


def mark_near_copies(docs: DataFrame) -> DataFrame:
    """For every document, its class of near copies and whether it stays.

    ``class_id`` is the least ``doc_id`` of the class; that document stays
    (``kept``), and one row of those that repeat both id and text. A document
    without near copies is a class of its own (``class_size`` 1). Texts with
    fewer than five words are near copies only of texts with the same words,
    texts without any word only of equal texts; null counts as empty.
    """
    rows = sign_documents(docs).checkpoint()
    labels = link_classes(rows)
    named = rows.select("row_key", "doc_id", "bag").join(labels, "bag", "left").select(
        "row_key", "doc_id", F.coalesce("label", "bag").alias("label")
    )
    classes = named.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(classes, "label").withColumn("repeat", repeat_number()).select(
        "row_key", "doc_id", "class_id", "class_size",
        (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("repeat") == 1)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near copies."""
    return keep_rows(docs, mark_near_copies(docs).where("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which of them stay."""
    return mark_near_copies(read_table(spark, data_dir, "documents")).drop("row_key")


ship_by_value(__name__)
