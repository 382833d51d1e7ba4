"""Hashed word shingles of many texts at once, with their counts.

Words are runs of letters, digits and other non-ASCII characters, in lower
case; white space and ASCII punctuation separate them. A text with fewer words
than a shingle has one shingle of all its words. A text without any word has
one shingle of its own, made from the text as it stands.
"""

from __future__ import annotations

import numpy as np

from ledgerloom.operators.shipping import ship_by_value

WORDS = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and where each text's words start (one more entry at the end)."""
    is_word = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    inside = is_word[raw]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, last = change[::2], change[1::2]
    sums = np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), dtype=np.uint64)
    words = mix((sums[last - 1] - sums[first - 1]) * _powers(_INVERSE, len(raw))[first])
    begins = np.cumsum([1] + [len(t) + 1 for t in texts])
    return words, np.searchsorted(first, begins)


def shingle_counts(texts: list[str], size: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order within each text, how often each occurs, and where texts start."""
    words, starts = word_hashes([t.lower().encode("utf-8", "surrogatepass") for t in texts])
    n_words = np.diff(starts)
    end = np.repeat(starts[1:], n_words)
    at = np.arange(len(words))
    shingles = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(_powers(_BASE, size)):
        n = max(len(at) - k, 0)
        shingles[:n] += np.where(at[:n] + k < end[:n], words[k:], np.uint64(0)) * factor
    whole = (at + size <= end) | (at == np.repeat(starts[:-1], n_words))
    shingles = mix(shingles[whole])
    kept = np.concatenate([[0], np.cumsum(whole)])[starts]

    wordless = np.flatnonzero(n_words == 0)
    if len(wordless):
        own = [hash_text(texts[i]) for i in wordless]
        shingles = np.insert(shingles, kept[wordless], np.array(own, np.uint64))
        kept = kept + np.concatenate([[0], np.cumsum(n_words == 0)])
    for a, b in zip(kept[:-1], kept[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[kept[:-1]] = True
    places = np.flatnonzero(new)
    counts = np.diff(np.append(places, len(shingles)))
    return shingles[places], counts, np.searchsorted(places, kept)


def hash_text(text: str) -> int:
    import hashlib

    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


ship_by_value(__name__)
