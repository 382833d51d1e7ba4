"""Counting quotient filters: compact multisets of fingerprints that merge without loss.

A fingerprint is split into a block number, a quotient and a remainder. A
filter holds one block: its remainders in order, how many of them each
quotient has (in a small filter, the quotient of each), and counters for those
seen more than once. So its size follows the keys it holds. Two filters of a
block merge by merging their sorted remainders and adding their counters.
"""

from __future__ import annotations

import numpy as np

from ledgerloom.operators.shipping import ship_by_value

QUOTIENT_BITS, REMAINDER_BITS = 8, 32
KEY_BITS = QUOTIENT_BITS + REMAINDER_BITS
RUNS_BYTES = 4 << QUOTIENT_BITS

SCHEMA = "block bigint, runs binary, remainders binary, repeated binary, counters binary"


def pack(block: int, keys: np.ndarray, counts: np.ndarray) -> tuple:
    """One filter as a row of :data:`SCHEMA`, from its distinct keys in order and their counts."""
    quotients = keys >> np.uint64(REMAINDER_BITS)
    small = len(keys) < RUNS_BYTES
    runs = quotients.astype("u1") if small else np.bincount(quotients, minlength=1 << QUOTIENT_BITS).astype("<u4")
    repeated = np.flatnonzero(counts > 1)
    return (
        block, runs.tobytes(), (keys & np.uint64((1 << REMAINDER_BITS) - 1)).astype("<u4").tobytes(),
        repeated.astype("<u4").tobytes(), counts[repeated].astype("<i8").tobytes(),
    )


def unpack(runs: bytes, remainders: bytes, repeated: bytes, counters: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts that a filter was made from."""
    if len(runs) < RUNS_BYTES:
        quotients = np.frombuffer(runs, "u1").astype(np.uint64)
    else:
        quotients = np.repeat(np.arange(1 << QUOTIENT_BITS, dtype=np.uint64), np.frombuffer(runs, "<u4"))
    keys = (quotients << np.uint64(REMAINDER_BITS)) | np.frombuffer(remainders, "<u4").astype(np.uint64)
    counts = np.ones(len(keys), np.int64)
    counts[np.frombuffer(repeated, "<u4")] = np.frombuffer(counters, "<i8")
    return keys, counts


def merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


ship_by_value(__name__)
