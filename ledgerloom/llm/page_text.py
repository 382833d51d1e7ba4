"""The main text of web pages, found by a linear-chain conditional random field over their blocks.

Each block of a page belongs to the article or not. The model weighs what a
block looks like (the elements around it and their names, its length, links
and punctuation) and how labels follow each other. It is trained on labelled
pages by the gradient of the conditional likelihood, and decoded by the
Viterbi algorithm, which finds the best labelling of a whole page.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerloom.llm.labelled_pages import labelled_pages
from ledgerloom.llm.page_blocks import Block, page_blocks
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.sources import read_table


def block_features(blocks: list[Block]) -> list[list[str]]:
    """The features of each block of a page."""
    out = []
    longest = max((len(b.text) for b in blocks), default=0)
    for i, b in enumerate(blocks):
        own = [f"tag {b.tag}", f"words {min(len(b.text.split()), 100).bit_length()}", f"linked {round(b.linked * 3)}"]
        own += [f"in {name}" for name in b.names]
        own += ["always"] + ["sentence"] * (b.text[-1] in ".!?") + ["rights"] * ("©" in b.text)
        own += ["first"] * (i == 0) + ["last"] * (i == len(blocks) - 1)
        own += ["longest"] * (len(b.text) == longest) + ["much shorter"] * (8 * len(b.text) < longest)
        out.append(own)
    return out


@dataclass
class PageModel:
    weights: dict[str, float]  # in favour of the article
    follows: np.ndarray  # by label and next label

    def scores(self, features: list[list[str]]) -> list[float]:
        return [sum(self.weights.get(f, 0.0) for f in own) for own in features]

    def label(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks, together (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.follows.tolist()
        best0 = best1 = 0.0
        back = []
        for i, score in enumerate(self.scores(block_features(blocks))):
            if i:
                back.append((int(best1 + to0 > best0 + stay0), int(best1 + stay1 > best0 + to1)))
                best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
            best1 += score
        labels = [int(best1 > best0)] if blocks else []
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def _chances(scores: list[float], follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each block is in the article, and expected counts of each pair of labels."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    own = np.stack([np.zeros(n), np.array(scores)], axis=1)
    ahead[0] = own[0]
    for i in range(1, n):
        ahead[i] = own[i] + np.logaddexp(ahead[i - 1, 0] + follows[0], ahead[i - 1, 1] + follows[1])
        behind[n - 1 - i] = np.logaddexp(*(follows + own[n - i] + behind[n - i]).T)
    total = np.logaddexp(*ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + follows + (own[1:] + behind[1:])[:, None, :] - total).sum(axis=0)
    return np.exp(ahead[:, 1] + behind[:, 1] - total), pairs


def train_page_model(pages: list[tuple[list[Block], list[int]]], rounds: int = 10, rate: float = 0.6) -> PageModel:
    """Fit to labelled pages by gradient ascent with a step size for each weight."""
    model, squares = PageModel({}, np.zeros((2, 2))), {}
    follow_squares = np.full((2, 2), 1e-6)
    prepared = [(block_features(blocks), labels) for blocks, labels in pages if blocks]
    for _ in range(rounds):
        for features, labels in prepared:
            chance, pairs = _chances(model.scores(features), model.follows)
            gradient: dict[str, float] = {}
            for own, label, p in zip(features, labels, chance):
                for f in own:
                    gradient[f] = gradient.get(f, 0.0) + label - p
            for f, g in gradient.items():
                g -= 1e-3 * model.weights.get(f, 0.0)
                squares[f] = squares.get(f, 1e-6) + g * g
                model.weights[f] = model.weights.get(f, 0.0) + rate * g / math.sqrt(squares[f])
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            follow_squares += (seen - pairs) ** 2
            model.follows += rate * (seen - pairs) / np.sqrt(follow_squares)
    return model


def main_text(html: str, model: PageModel) -> str:
    """The article's blocks in page order, an empty line between them; empty if there are none."""
    blocks = page_blocks(html)
    return "\n\n".join(b.text for b, kept in zip(blocks, model.label(blocks)) if kept)


def text_of_page(html: str, model: PageModel) -> Column:
    """The main text of each page of a column; a null page is empty."""

    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "", model) for p in pages])

    return extract(F.col(html))


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = text_of_page("html", train_page_model(labelled_pages()))
    texts = read_table(spark, data_dir, "pages").select("page_id", "url", found.alias("text"))
    return texts.select("*", F.length("text").cast("bigint").alias("n_chars"))


ship_by_value(__name__)
