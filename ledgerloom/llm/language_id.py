"""Language identification with a string kernel.

Two texts are alike as far as they contain the same runs of one to four
letters, whatever their number (a blended-spectrum presence kernel, normalised
by the number of runs in each). A fitted model compares a text with a few
hundred landmark texts (the Nyström method) and weighs the results for each
language by one-versus-rest kernel ridge regression. Weighing and comparing
are both linear in the presence of runs, so they are multiplied out once, and
a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from ledgerloom.llm.batching import use_small_batches
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table

RUNS = 4  # letters in the longest run
SLOTS = 1 << 15  # runs are hashed to so many columns
LANDMARKS = 256
RIDGE = 1e-2
TRAINING_TEXTS = 4000  # texts that a model is fitted on, at most
UNKNOWN = "und"
LETTERS = r"[^\W\d_]+"
PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def letter_runs(text: str) -> np.ndarray:
    """The columns of all runs of 1 to :data:`RUNS` letters in a text; none if it has no letter.

    Case is ignored; anything between words counts as one space.
    """
    words = re.findall(LETTERS, text.lower())
    if not words:
        return np.array([], np.int64)
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    present = np.zeros(SLOTS, bool)
    value = np.zeros(len(codes), np.uint32)
    for n in range(min(RUNS, len(codes))):
        value = value[: len(codes) - n] * np.uint32(0x01000193) + codes[n:]
        present[((value + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(17)] = True
    return np.flatnonzero(present)


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text with equal entries for the runs it has, of length 1 in all (or 0)."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(out, texts):
        runs = letter_runs(text)
        row[runs] = 1 / np.sqrt(max(len(runs), 1))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a column for each language
    offsets: np.ndarray

    def score(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 without a letter."""
        rows = presence(texts)
        scores = rows @ self.weights + self.offsets
        best = scores.argmax(axis=1)
        known = rows.any(axis=1)
        names = [self.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
        return names, np.where(known, scores.max(axis=1).clip(0, 1), 0.0).astype(float)


def fit_languages(texts: list[str], languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit on labelled texts; the first ``landmarks`` texts with a letter are the landmarks."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((SLOTS, 1), np.float32), np.zeros(1, np.float32))
    marks = presence(texts[:landmarks])
    marks = marks[marks.any(axis=1)]
    near = np.concatenate([presence(texts[i : i + 256]) @ marks.T for i in range(0, len(texts), 256)]).astype(float)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    kept = values > 1e-6 * max(values.max(initial=0), 1e-12)
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = near @ whiten
    wanted = np.array([[x == n for n in names] for x in languages], float)
    mean, base = features.mean(axis=0), wanted.mean(axis=0)
    centred = features - mean
    gram = centred.T @ centred + ridge * len(texts) * np.eye(centred.shape[1]) / max(centred.shape[1], 1)
    solved = np.linalg.solve(gram, centred.T @ (wanted - base))
    return LanguageModel(
        names, (marks.T @ (whiten @ solved)).astype(np.float32), (base - mean @ solved).astype(np.float32)
    )


def training_texts(docs: DataFrame, most: int = TRAINING_TEXTS) -> list[tuple[str, str]]:
    """At most ``most`` labelled texts, drawn by a hash of their id and spread evenly over the languages."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = most / len(sizes)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    part = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 0.9 * share / n))])
    rows = labelled.where(drawn < part[F.col("lang")]).select("text", "lang", drawn.alias("drawn")).limit(most).collect()
    return [(r["text"], r["lang"]) for r in sorted(rows, key=lambda r: (r["drawn"], r["text"]))]


def language_of(text: str, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column, from whole texts, as one struct; a null text is ``und``."""

    @F.pandas_udf(PREDICTION)
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = ["" if t is None else t for t in texts]
        scored = [model.score(texts[i : i + 128]) for i in range(0, len(texts), 128)]
        names = [name for part, _ in scored for name in part]
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate([s for _, s in scored] or [[]])})

    return predict(F.col(text))


def is_held_out() -> Column:
    """A fixed quarter of all documents, by a checksum of their id, that models never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def fitted_model(docs: DataFrame) -> LanguageModel:
    """A model of the languages that the documents outside the held-out quarter are labelled with."""
    use_small_batches(docs.sparkSession)
    found = training_texts(docs.where(~F.coalesce(is_held_out(), F.lit(False))))
    return fit_languages([t for t, _ in found], [lang for _, lang in found])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, with the quarter held out for measuring accuracy marked."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"),
                        language_of("text", fitted_model(docs)).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


@F.pandas_udf(BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    """Whether a text has any letter; a null text has none."""
    return pd.Series([t is not None and re.search(LETTERS, t) is not None for t in texts], dtype=bool)


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The documents in some language; those without any letter go.

    Where no document says its language, there is none to learn, and every text with a letter stays.
    """
    model = fitted_model(docs)
    if model.languages == [UNKNOWN]:
        return docs.where(has_letters("text"))
    return docs.where(language_of("text", model)["lang_pred"] != UNKNOWN)


ship_by_value(__name__)
