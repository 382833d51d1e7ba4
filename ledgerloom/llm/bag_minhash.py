"""Signatures of weighted sets whose agreement estimates weighted Jaccard similarity (BagMinHash).

A document is a bag of word shingles. Every shingle runs Poisson processes
over its weight axis; each point has a time, a height on that axis and one of
the signature's places. A place holds the name of the earliest point that
falls on it below the weight of its shingle, so two bags agree on a place with
a probability of exactly the weight they share over the weight of their union.

Weights are counts, so the axis is cut at 1, 2, 4, 8 and so on, with a process
for each stretch: a shingle that occurs a thousand times needs ten of them.
Points are made in order of time, and only up to the time by which a bag has
filled all places; most shingles of a long document never make one.
"""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.shingles import mix
from ledgerloom.operators.shipping import ship_by_value

PLACES = 128


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def sign_bags(terms: np.ndarray, counts: np.ndarray, starts: np.ndarray, places: int = PLACES) -> np.ndarray:
    """A row of ``places`` 32-bit values for each bag; bag ``i`` holds terms ``starts[i]`` to ``starts[i + 1]``."""
    bags = len(starts) - 1
    first = np.full(bags * places, np.inf)
    names = np.zeros(bags * places, np.uint32)

    levels = np.frexp(counts - 0.5)[1].clip(0)  # stretches above the first one that the weight reaches into
    term = np.repeat(np.arange(len(terms)), levels + 1)
    level = np.arange(len(term)) - np.repeat(np.cumsum(levels + 1) - levels - 1, levels + 1)
    bag = np.repeat(np.arange(bags), np.diff(starts))[term]
    rate = np.exp2(np.maximum(level - 1, 0))  # also the length and, but for the first stretch, the lower end
    state = mix(terms[term] + level.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    weight = counts[term]
    time = -np.log(_uniform(state)) / rate

    total = np.maximum(np.add.reduceat(counts, starts[:-1]), 1)
    until = places * (np.log(places) + 1.5) / total
    while len(state):
        now = time <= until[bag]
        live = np.flatnonzero(now)
        while len(live):
            s = mix(state[live] + np.uint64(0xA0761D6478BD642F))
            place = (s % np.uint64(places)).astype(np.int64)
            height = np.where(level[live] > 0, rate[live], 0) + _uniform(mix(s)) * rate[live]
            hit = np.flatnonzero(height <= weight[live])
            slot, when = bag[live[hit]] * places + place[hit], time[live[hit]]
            np.minimum.at(first, slot, when)
            won = first[slot] == when
            names[slot[won]] = (s[hit[won]] >> np.uint64(32)).astype(np.uint32)
            state[live] = mix(s + np.uint64(0xE7037ED1A0B428DB))
            time[live] -= np.log(_uniform(state[live])) / rate[live]
            live = live[time[live] <= until[bag[live]]]
        latest = first.reshape(bags, places).max(axis=1)
        late = latest > until
        if not late.any():
            break
        until = np.where(late, until * 2, 0)  # the few bags with an empty place go on
        left = late[bag]
        state, time, bag, rate, level, weight = (x[left] for x in (state, time, bag, rate, level, weight))
    return names.reshape(bags, places)


ship_by_value(__name__)
