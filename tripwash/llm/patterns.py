"""Which lengths to put together so that few bins are needed.

The number of bins that hold a histogram of lengths is a linear programme over
*patterns*, the sets of lengths that fit one bin: use as few patterns as
possible, but each length as often as it occurs.  There are far too many
patterns to list, so they are made on demand.  Every length has a price; a
knapsack over the prices finds the most valuable pattern that holds a given
length, and what a pattern covers loses price by a constant factor, so that
the next patterns prefer other lengths (multiplicative weights).  The fractions are
rounded to whole bins, gaps are topped up with shorter lengths, and what is
left fills further bins, longest first.

All of this works on the histogram.  It has at most ``capacity`` entries
however many pieces it counts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np

Pattern = tuple[tuple[int, int], ...]  # (length, how often) in the order of their places
PASSES = 60
NEAR_BEST = 0.995  # share of the best pattern's value that makes a pattern worth using
SHORT = 16  # lengths below capacity / SHORT fill gaps; pricing them would change nothing


def most_valuable(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For every room up to ``capacity``: the best total price of lengths that
    fit it, and the index of one length in that choice (-1 for none)."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for room in range(1, capacity + 1):
        if n := fitting[room]:
            values = best[room - lengths[:n]] + prices[:n]
            pick[room] = k = int(values.argmax())
            best[room] = values[k]
    return best, pick


def fractional_patterns(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                        passes: int = PASSES) -> tuple[dict[Pattern, float], float]:
    """Patterns with fractions of bins that cover ``counts`` about once, and a
    number of bins that no packing can go below."""
    step = min(1.0, max(0.05, len(lengths) / 500))  # share of a length that one pattern covers
    covered, used, least = np.zeros(len(lengths)), Counter(), 0.0
    rng = np.random.default_rng(12)
    for _ in range(passes if len(lengths) else 0):
        # without the jitter, equally good patterns would all hold the same few lengths
        prices = lengths * np.exp((covered.min() - covered) / 2) * (1 + 1e-4 * rng.random(len(lengths)))
        best, pick = most_valuable(lengths, prices, capacity)
        least = max(least, float(counts @ prices) / best[capacity])
        room, members = capacity - lengths, [np.arange(len(lengths))]
        while (pick[room] >= 0).any():
            members.append(pick[room])
            room = room - np.where(pick[room] >= 0, lengths[pick[room]], 0)
        value, members = prices + best[capacity - lengths], np.stack(members, 1)
        free = np.ones(len(lengths), bool)
        for k in np.argsort(-value, kind="stable"):
            if value[k] < NEAR_BEST * best[capacity]:
                break
            inside, times = np.unique(members[k][members[k] >= 0], return_counts=True)
            if free[inside].all():  # prices are out of date for lengths that this pass has used
                free[inside] = False
                bins = step * float((counts[inside] / times).min())
                covered[inside] += bins * times / counts[inside]
                used[tuple(zip(lengths[inside][::-1].tolist(), times[::-1].tolist()))] += bins
        if covered.min() >= 1:
            break
    scale = 1 / max(1.0, float(np.median(covered))) if len(lengths) else 1.0
    return {pattern: bins * scale for pattern, bins in used.items()}, least


class Histogram:
    """How many pieces of each length still wait for a bin."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: count for length, count in counts.items() if count}
        self.lengths = sorted(self.left)

    def take(self, pattern: Pattern, most: int | None = None) -> int:
        """Use a pattern for as many bins as its lengths last, ``most`` at most."""
        bins = min(self.left.get(length, 0) // times for length, times in pattern)
        bins = bins if most is None else min(bins, most)
        for length, times in pattern if bins else ():
            self.left[length] -= bins * times
            if not self.left[length]:
                del self.left[length]
                self.lengths.pop(bisect_left(self.lengths, length))
        return bins

    def topped_up(self, pattern: Pattern, capacity: int) -> Pattern:
        """The pattern with the longest waiting lengths that fit its gap."""
        inside = dict(pattern)
        room, at = capacity - sum(length * times for length, times in pattern), len(self.lengths)
        while at := bisect_right(self.lengths, room, 0, at):
            length = self.lengths[at - 1]
            times = min(room // length, self.left[length] - inside.get(length, 0))
            if times > 0:
                inside[length] = inside.get(length, 0) + times
                room -= length * times
            at -= 1
        return tuple(inside.items())


def plan_bins(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns and their numbers of bins; together they hold every length of
    ``histogram`` exactly as often as it occurs."""
    waiting, plan = Histogram(histogram), Counter()
    lengths = np.array([length for length in waiting.lengths if length * SHORT > capacity], np.int64)
    used, _ = fractional_patterns(lengths, np.array([waiting.left[x] for x in lengths.tolist()]), capacity)
    for pattern, bins in sorted(used.items(), key=lambda item: (-item[1], item[0])):
        wanted = int(bins + 0.5)
        while wanted and all(waiting.left.get(length, 0) >= times for length, times in pattern):
            full = waiting.topped_up(pattern, capacity)
            taken = waiting.take(full, wanted)
            plan[full] += taken
            wanted -= taken
    while waiting.lengths:
        full = waiting.topped_up((), capacity)
        plan[full] += waiting.take(full)
    return list(plan.items())
