"""Document fingerprints by consistent weighted sampling.

Every sample of a fingerprint is one weighted term of the document. The draws
behind it (two from a gamma distribution, one uniform) depend only on the term
and the sample number, so two documents pick the same sample with a
probability equal to the generalised Jaccard similarity of their weighted
terms: the sum of the lesser weights over the sum of the greater ones. Terms
are shingles of five words, weighted by how often they occur.

The query also fingerprints an edited form of each document, whose last
quarter is replaced by the start of the next document, as a measure of how
fingerprints follow edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.llm.batching import slices_by_length
from ledgerloom.llm.shingles import mix, shingle_counts
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

SAMPLES = 64
_DRAWS = 1 << 16  # draws are taken from a table of so many, by a hash of term and sample number


class WeightedSampler:
    """Fingerprints of texts: one 16-bit value for each of ``samples`` samples."""

    def __init__(self, samples: int = SAMPLES, seed: int = 1):
        draw = np.random.Generator(np.random.PCG64(seed))
        self.r, self.c = draw.gamma(2, 1, _DRAWS), draw.gamma(2, 1, _DRAWS)
        self.beta = draw.random(_DRAWS)
        self.factors = draw.integers(1 << 62, 1 << 63, samples, np.uint64) * np.uint64(2) + np.uint64(1)
        self.single = self.ranks(np.arange(_DRAWS), np.ones(_DRAWS))[0]

    def ranks(self, draw: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each term competes with for a sample, as an ordered integer, and its quantised weight."""
        r = self.r[draw]
        level = np.floor(np.log(weight) / r + self.beta[draw])
        value = self.c[draw] * np.exp(-r * (level - self.beta[draw] + 1))
        return value.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32), level

    def sign(self, texts: list[str]) -> np.ndarray:
        """A row of samples for each text."""
        terms, counts, starts = shingle_counts(texts)
        out = np.empty((len(texts), len(self.factors)), ">u2")
        name = terms & np.uint64(0xFFFFFFFF)
        many = np.flatnonzero(counts > 1)
        weight = counts[many].astype(float)
        for i, factor in enumerate(self.factors):
            draw = (terms * factor) >> np.uint64(48)
            keys = self.single[draw] | name
            if len(many):
                rank, level = self.ranks(draw[many], weight)
                other = mix(terms[many] + level.astype(np.int64).astype(np.uint64)) >> np.uint64(32)
                keys[many] = rank | np.where(level == 0, name[many], other)  # level 0 is that of weight 1
            out[:, i] = np.minimum.reduceat(keys, starts[:-1]) & np.uint64(0xFFFF)
        return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples: an estimate of the similarity, with a standard error of at most 0.0625."""
    return (a == b).mean(axis=1)


def fingerprint_texts(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and the ``fingerprint`` of each text in hexadecimal; null counts as empty."""
    schema = StructType([*docs.select(*keep).schema.fields, StructField("fingerprint", StringType())])

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        for batch in batches:
            texts = batch.pop("_text").tolist()
            batch["fingerprint"] = [x.tobytes().hex() for s in slices_by_length(texts) for x in sampler.sign(texts[s])]
            yield batch

    return docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text")).mapInPandas(sign, schema)


def in_runs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents in runs of ascending id, each run followed by the first document of the next one.

    Runs start at ids that split the table evenly, found in one pass over the
    id column alone. Each run then has a partition of its own, so that texts
    are shuffled once and every document meets its successor. The last run is
    followed by the first document of all.
    """
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.lit([i / runs for i in range(runs)])
    least, split = docs.agg(F.min(doc_id), F.percentile_approx(doc_id, shares, F.lit(100 * runs))).first()
    firsts = sorted({least, *(split or [])}) if least is not None else [0]
    starts, n = F.lit(firsts), len(firsts)

    def further(run, step):  # binary search for the last start that is not above the id
        return F.when((run + step < n) & (F.get(starts, run + step) <= F.col("id")), run + step).otherwise(run)

    steps = F.lit([1 << i for i in reversed(range(n.bit_length()))])
    run = F.aggregate(steps, F.lit(0), further)
    here = F.struct(run.alias("run"), F.lit(False).alias("follows"))
    before = F.struct(((run + n - 1) % n).alias("run"), F.lit(True).alias("follows"))
    places = F.when(F.get(starts, run) == F.col("id"), F.array(here, before)).otherwise(F.array(here))
    return (
        docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .select(F.inline(places), "id", "text")
        .repartitionById(n, "run")
        .sortWithinPartitions("run", "follows", "id", F.xxhash64("text"))
    )


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text, of its edited form, and how alike they are.

    The edited form replaces the last quarter of the characters by as many
    from the start of the next document, in ascending order of id; the last
    document is followed by the first. ``near_edited`` and ``near_next`` are
    the likeness of a text's fingerprint to those of its edited form and of
    the next document. Null texts count as empty; documents that share an id
    follow each other in a fixed order; without any id a text follows itself.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def edit(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            yield from compare(sampler, rows)
            waiting = rows.iloc[-1:]
        if waiting is not None and not waiting["follows"].iloc[0]:
            yield from compare(sampler, pd.concat([waiting, waiting], ignore_index=True))

    def compare(sampler: WeightedSampler, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        texts, ids, follows = rows["text"].tolist(), rows["id"], ~rows["follows"].to_numpy(bool)
        for part in slices_by_length(texts[:-1]):
            own = texts[part.start : part.stop + 1]
            cuts = [len(t) // 4 for t in own[:-1]]
            edited = [t[: len(t) - k] + after[:k] for t, after, k in zip(own, own[1:], cuts)]
            signs, edited_signs = sampler.sign(own), sampler.sign(edited)
            yield pd.DataFrame({
                "doc_id": ids.iloc[part].to_numpy(),
                "n_chars": [len(t) for t in own[:-1]],
                "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited],
                "fingerprint": [x.tobytes().hex() for x in signs[:-1]],
                "edited_fingerprint": [x.tobytes().hex() for x in edited_signs],
                "near_edited": likeness(signs[:-1], edited_signs),
                "near_next": likeness(signs[:-1], signs[1:]),
            })[follows[part]]

    return in_runs(docs, doc_id, text).mapInPandas(
        edit,
        f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited form."""
    return fingerprint_edits(read_table(spark, data_dir, "documents"))


ship_by_value(__name__)
