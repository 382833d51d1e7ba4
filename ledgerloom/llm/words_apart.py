"""Cutting texts where a tokenizer never joins pieces, so that repeated parts are encoded once.

In most SentencePiece models no piece reaches from one word into the next, and
a word after one space gets the pieces that it has at the start of a text. A
text is then the sum of its words, however long it is. Runs of spaces, and
spaces at either end of a text, stay with their neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from ledgerloom.llm.sentencepiece_model import MARKER, PieceModel
from ledgerloom.operators.shipping import ship_by_value


class PartTable:
    """What ``encode`` gives for each part of the texts seen so far.

    ``encode`` takes a list of parts and returns a value for each. The table
    is emptied when it holds more than ``most_parts``, so memory is bounded.
    """

    def __init__(self, model: PieceModel, encode: Callable[[list[str]], list], most_parts: int = 400_000):
        self.encode, self.most_parts = encode, most_parts
        self.separable = model.words_are_independent
        self.boundary = re.compile(f"(?<=[^ {MARKER}]) (?=[^ {MARKER}])")
        self.known: dict[str, object] = {}

    def parts(self, text: str) -> list[str]:
        if not self.separable:
            return [text]
        if "  " in text or MARKER in text or text[:1] == " " or text[-1:] == " ":
            return self.boundary.split(text)
        return text.split(" ")

    def look_up(self, texts: list[str]) -> list[list[str]]:
        """The parts of each text, all of them in ``known`` until the next call."""
        split = [self.parts(t) for t in texts]
        if len(self.known) > self.most_parts:
            self.known.clear()
        new = list(set().union(*split).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        return split


ship_by_value(__name__)
