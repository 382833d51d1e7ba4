"""Text quality without hand-made labels.

A few simple labellers look at each text; each says good, bad or nothing, and
their verdicts overlap. Expectation-maximisation finds how far each one can be
trusted, from how often they agree over all documents, and with that the
probability that a text is good. A linear model on hashed word shapes learns
these probabilities on a sample and then scores every whole text.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

SLOTS = 1 << 14
TRAINING_TEXTS = 6000  # texts that the linear model is fitted on, about
KEEP = 0.5
LABELLERS = ("marks", "capitals", "variety", "runs_of_marks", "bars", "sentences", "word_length")


# Scripts that put no space between words: South-East Asian ones and Tibetan, then kana and Han characters.
PHRASED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"  # a space ends a phrase here
UNSPACED = PHRASED + "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
# Punctuation and symbols by range, since vowel signs of many scripts are neither letters nor marks.
MARK = (
    r"[!-/:-@\[-^`{-~\xa1-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7\u060c\u061b\u061f\u0964\u0965"
    "\u2010-\u2bff\u3001-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65\ufffd\U0001f000-\U0001faff]"
)
SENTENCE_END = re.compile(rf"[.!?](?=\s|$)|[\u061f\u0964\u3002\uff01\uff1f]|(?<=[{PHRASED}])\s")
ONE_MARK, MARKS = re.compile(MARK), re.compile(MARK + "{2,}")
HAS_UNSPACED, WORDS = re.compile(f"[{UNSPACED}]"), re.compile(rf"[{UNSPACED}]{{1,2}}|[^\s{UNSPACED}]+")


def words_of(text: str) -> list[str]:
    """Words by white space; in scripts that have none between words, pairs of characters stand for them."""
    return WORDS.findall(text) if HAS_UNSPACED.search(text) else text.split()


def measures(text: str) -> tuple[float, ...]:
    """What each labeller looks at, in their order; a text without words has none of it."""
    words = words_of(text)
    n = max(len(words), 1)
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    return (
        len(ONE_MARK.findall(text)) / max(len(text), 1),
        sum(map(len, re.findall(r"[A-ZÀ-ÖØ-Þ]+", text))) / max(letters, 1),
        len(set(words)) / n**0.9,
        len(MARKS.findall(text)) / n,
        text.count("|") / n,
        n / max(len(SENTENCE_END.findall(text)), 1),
        letters / n,
    )


# For each labeller: good up to the first bound (from the second, where the order is turned), bad beyond the other.
BOUNDS = ((0.05, 0.08), (0.15, 0.4), (0.45, 0.3), (0.02, 0.2), (0.02, 0.2), (40.0, 80.0), (9.0, 14.0))


def verdicts(values: tuple[float, ...]) -> list[int]:
    """1 for good, -1 for bad, 0 for no opinion, from each labeller."""
    return [
        (x <= good) - (x > bad) if good < bad else (x >= good) - (x < bad) for x, (good, bad) in zip(values, BOUNDS)
    ]


def trust_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that texts with each row of ``votes`` are good.

    Every labeller gives good, bad and no opinion with probabilities of its own
    for good and for bad texts, apart from the others. The first guess is that
    a text is bad if any labeller says so.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        log = np.log((weight.sum(axis=1) + 1) / (counts.sum() + 2))[:, None] * np.ones(len(votes))
        for vote in (-1, 0, 1):
            said = votes == vote
            share = (weight @ said + 0.5) / (weight.sum(axis=1)[:, None] + 1.5)
            log += np.log(share) @ said.T
        good = 1 / (1 + np.exp((log[0] - log[1]).clip(-50, 50)))
    return good


class Shapes(dict):
    """What each character looks like: ``A`` and ``a`` for letters (``a`` too where there is no case), ``0`` for digits."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        shape = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isalnum() else "" if unicodedata.category(c)[0] == "M" else c
        self[code] = shape
        return shape


SHAPES = Shapes()


def features(text: str) -> tuple[list[int], list[float]]:
    """Hashed word shapes with their shares, the range that each measure falls into, and the labellers' verdicts."""
    shapes = Counter(re.sub(r"(.)\1+", r"\1\1", " ".join(words_of(text)).translate(SHAPES)).split())
    n = max(sum(shapes.values()), 1)
    seen = measures(text)
    ranges = {f"{name} {round(8 * np.log1p(x))}": 0.5 for name, x in zip(LABELLERS, seen)}
    ranges |= {f"{name} says {vote}": 0.5 for name, vote in zip(LABELLERS, verdicts(seen))}  # holds beyond the ranges learnt
    held = {k: (v / n) ** 0.5 for k, v in shapes.items()} | ranges
    return [zlib.crc32(k.encode("utf-8", "surrogatepass")) % SLOTS for k in held], list(held.values())


@dataclass
class QualityModel:
    weights: np.ndarray
    offset: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        sums = [float(self.weights[slots] @ np.array(values)) for slots, values in map(features, texts)]
        return 1 / (1 + np.exp(-(np.array(sums) + self.offset).clip(-50, 50)))


def fit_scorer(texts: list[str], good: np.ndarray, rounds: int = 30, seed: int = 3) -> QualityModel:
    """Logistic regression on the probabilities ``good``, with a step size for each weight."""
    weights, offset, squares = np.zeros(SLOTS), 0.0, np.full(SLOTS, 1e-6)
    rows = [(np.array(a), np.array(b)) for a, b in map(features, texts)]
    order = np.random.Generator(np.random.PCG64(seed))
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slots, values = rows[i]
            error = good[i] - 1 / (1 + np.exp(-np.clip(weights[slots] @ values + offset, -50, 50)))
            step = error * values - 1e-5 * weights[slots]
            squares[slots] += step**2
            weights[slots] += 0.2 * step / np.sqrt(squares[slots])
            offset += 0.01 * error
    return QualityModel(weights, offset)


@F.pandas_udf(ArrayType(IntegerType()))
def votes_on(texts: pd.Series) -> pd.Series:
    return pd.Series([verdicts(measures(t or "")) for t in texts])


def fitted_scorer(docs: DataFrame, most: int = TRAINING_TEXTS) -> QualityModel:
    """Trust from the verdicts on all documents; the linear model from about ``most`` of them.

    Only the number of texts for each combination of verdicts reaches the
    driver, at most 3 to the power of the number of labellers.
    """
    patterns = docs.select(votes_on("text").alias("votes")).groupBy("votes").count().collect()
    if not patterns:
        return QualityModel(np.zeros(SLOTS), 0.0)
    votes = np.array([r["votes"] for r in patterns])
    counts = np.array([r["count"] for r in patterns], float)
    chance = {tuple(v): p for v, p in zip(votes.tolist(), trust_labellers(votes, counts))}
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / counts.sum()))
    texts = sorted(r["text"] or "" for r in docs.where(drawn).select("text").limit(2 * most).collect())
    good = np.array([chance.get(tuple(verdicts(measures(t))), 0.5) for t in texts])
    return fit_scorer(texts, good)


def quality_of(text: str, model: QualityModel) -> Column:
    """The probability that each text of a column is good; a null text counts as empty."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([t or "" for t in texts]))

    return score(F.col(text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``score`` from 0 to 1 for every document, and whether it is good enough to be ``kept``."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", quality_of("text", fitted_scorer(docs)).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= KEEP).alias("kept"))


ship_by_value(__name__)
