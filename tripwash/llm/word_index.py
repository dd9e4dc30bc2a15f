"""A bidirectional FM-index over a vocabulary, searched with one error.

The index holds the words, each closed by a delimiter, as the suffix ranks of their text and of its
mirror image.  A search reads a word from one of its ends; what it has read
stands for an interval of suffix ranks, and reading one more letter narrows the
interval in two binary searches, however many words share the part read.
All words are searched side by side, one letter per step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class Words:
    """Words as letter codes (0 is the delimiter) in one array."""

    def __init__(self, words: pa.Array):
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(points, return_inverse=True)
        self.letters = codes + 1
        self.size = pa.compute.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.size) - self.size

    def mirrored(self) -> np.ndarray:
        """The letters with every word written backwards."""
        word = np.repeat(np.arange(len(self.size)), self.size)
        return self.letters[2 * self.start[word] + self.size[word] - 1 - np.arange(len(self.letters))]


class SuffixRanks:
    """One direction of the index.  Words are read from their last letter back;
    an index of mirrored words therefore reads them from the first."""

    def __init__(self, letters: np.ndarray, start: np.ndarray, size: np.ndarray, n_letters: int):
        self.words, self.n_letters = len(size), n_letters
        word = np.repeat(np.arange(self.words), size)
        text = np.zeros(len(letters) + self.words, np.int64)
        text[np.arange(len(letters)) + word] = letters
        self.n = n = len(text)
        ends = np.flatnonzero(text == 0)
        to_end = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
        # double the compared length until it covers the longest word; nothing is read past a delimiter
        rank, width = text.copy(), 1
        while width <= int(size.max(initial=0)):
            ahead = np.where(to_end >= width, rank[np.minimum(np.arange(n) + width, n - 1)], 0)
            rank = np.unique(rank * (n + 1 + n_letters) + ahead, return_inverse=True)[1]
            width *= 2
        order = np.argsort(rank, kind="stable")  # equal endings keep the order of their words
        before = np.where(order > 0, text[order - 1], 0)
        self.before = before
        self.ranks = np.sort(before * n + np.arange(n))
        self.word_of = np.cumsum(text == 0) - (text == 0)
        self.order = order

    def read(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; empty where no word has it."""
        return (np.searchsorted(self.ranks, letter * self.n + low), np.searchsorted(self.ranks, letter * self.n + high))

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that can be read next: interval numbers and letters.
        Narrow intervals are looked through, wide ones tried with every letter."""
        width = high - low
        narrow = np.flatnonzero(width < self.n_letters)
        at = np.repeat(narrow, width[narrow])
        rows = np.arange(len(at)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow]) + low[at]
        found = np.unique(at * (self.n_letters + 1) + self.before[rows])
        wide = np.flatnonzero(width >= self.n_letters)
        every = np.repeat(wide, self.n_letters) * (self.n_letters + 1) + np.tile(np.arange(1, self.n_letters + 1), len(wide))
        found = np.concatenate([found[found % (self.n_letters + 1) > 0], every])
        return found // (self.n_letters + 1), found % (self.n_letters + 1)

    def complete(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval numbers and words for the intervals that hold a whole word."""
        first, last = self.read(low, high, np.zeros(len(low), np.int64))
        hit = np.flatnonzero(last > first)  # words are distinct, so there is one at most
        return hit, self.word_of[self.order[self.ranks[first[hit]] % self.n]]

    def one_error(self, letters: np.ndarray, start: np.ndarray, size: np.ndarray, exact: np.ndarray,
                  stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) that differ by one inserted, deleted or replaced
        letter after the first ``exact`` and at or before the letter ``stop``.

        Query k reads ``size[k]`` letters from ``letters[start[k]]`` on.
        """
        pairs = [np.zeros((2, 0), np.int64)]
        query, step = np.arange(len(size)), 0
        low, high = np.zeros(len(size), np.int64), np.full(len(size), self.words)
        spent = [np.zeros(0, np.int64)] * 4  # searches that have had their error: query, letters read, interval
        while len(query) or len(spent[0]):
            open_ = np.flatnonzero((step >= exact[query]) & (step <= stop[query]))
            inside = open_[step < size[query[open_]]]
            at, letter = self.choices(low[open_], high[open_])
            at = open_[at]
            first, last = self.read(low[at], high[at], letter)
            own = step < size[query[at]]
            own[own] = letters[start[query[at[own]]] + step] != letter[own]
            # the word lacks this letter; it has one more; it has another one
            states = [spent, (query[inside], np.full(len(inside), step + 1), low[inside], high[inside]),
                      (query[at], np.full(len(at), step), first, last),
                      (query[at[own]], np.full(own.sum(), step + 1), first[own], last[own])]
            searched, read, *interval = (np.concatenate(x) for x in zip(*states))
            done = read >= size[searched]
            hit, word = self.complete(interval[0][done], interval[1][done])
            pairs.append(np.stack([searched[done][hit], word]))
            searched, read = searched[~done], read[~done]
            interval = self.read(interval[0][~done], interval[1][~done], letters[start[searched] + read])
            going = interval[1] > interval[0]
            spent = [searched[going], read[going] + 1, interval[0][going], interval[1][going]]

            going = np.flatnonzero((step < size[query]) & (step < stop[query]))
            query = query[going]
            low, high = self.read(low[going], high[going], letters[start[query] + step])
            going = high > low
            query, low, high = query[going], low[going], high[going]
            step += 1
        return tuple(np.concatenate(pairs, 1))


def near_words(words: pa.Array, query: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, other word) one edit apart, as numbers in ``words``.

    ``query`` names the words to search for.  Their edit is looked for behind the first ``first``
    letters and before the last ``last``; the longer of these two parts is
    read first and must match, so that few words are left when errors begin.
    """
    vocabulary = Words(words)
    size, start, pairs = vocabulary.size, vocabulary.start, []
    plain, mirrored = vocabulary.letters, vocabulary.mirrored()
    for text, reading, chosen, exact, rest in ((mirrored, plain, first >= last, first, last),
                                               (plain, mirrored, first < last, last, first)):
        own = query[chosen]
        found, word = SuffixRanks(text, start, size, len(vocabulary.alphabet)).one_error(
            reading, start[own], size[own], exact[chosen], size[own] - rest[chosen])
        pairs.append(np.stack([own[found], word]))
    return tuple(np.unique(np.concatenate(pairs, 1), axis=1))
