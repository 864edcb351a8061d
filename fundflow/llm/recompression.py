"""Anchors of word windows by recompression, on flat NumPy arrays.

A text is a row of symbols, at first its words. A round names runs of one
symbol, or names pairs of neighbours: whether a symbol opens or closes a pair
is a bit of its own hash. Names are hashes of what they stand for, so equal
passages get equal names everywhere without a shared table, except at their
ends, where the surroundings take part. For each symbol the stretch of words
that decided on it is kept. A window's anchor is chosen among the symbols
decided inside it, and so depends on the window's words alone.
"""

from __future__ import annotations

import numpy as np

from fundflow.llm.words import mixed, window_hashes

_ONE, _TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Rounds that name pairs, after one that names runs.
PAIR_ROUNDS = 2


class Symbols:
    """Symbols in order: name, text, words covered, and the first and last word that decided on them."""

    def __init__(self, names: np.ndarray, text: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.names, self.text, self.size, self.low, self.high = names, text, size, low, high

    def beside(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether a symbol's text goes on after it, and the decided stretch with its neighbours'.

        Beyond the ends of a text the stretch includes a word of no window.
        """
        goes_on = np.append(self.text[1:] == self.text[:-1], False)
        low = np.where(np.append(False, goes_on[:-1]), np.append(0, self.low[:-1]), self.low - 1)
        high = np.where(goes_on, np.append(self.high[1:], 0), self.high + 1)
        return goes_on, low, high

    def runs_named(self) -> Symbols:
        goes_on, low, high = self.beside()
        first = np.append(True, ~(goes_on[:-1] & (self.names[1:] == self.names[:-1])))
        at = np.flatnonzero(first)
        times = np.diff(np.append(at, len(first)))
        names = np.where(times > 1, mixed(self.names[at] * _ONE + times.astype(np.uint64)), self.names[at])
        last = at + times - 1
        return Symbols(names, self.text[at], np.add.reduceat(self.size, at), low[at], high[last])

    def pairs_named(self) -> Symbols:
        goes_on, low, high = self.beside()
        opens = (mixed(self.names ^ _TWO) & np.uint64(1)).astype(bool)
        pair = goes_on & opens & np.append(~opens[1:], False)
        second = np.append(False, pair[:-1])
        following = np.append(np.arange(1, len(pair)), 0)
        names = np.where(pair, mixed(self.names * _ONE + self.names[following] * _TWO), self.names)
        size = np.where(pair, self.size + self.size[following], self.size)
        low = np.where(pair | opens, self.low, low)
        high = np.where(pair, self.high[following], np.where(opens, high, self.high))
        keep = ~second
        return Symbols(names[keep], self.text[keep], size[keep], low[keep], high[keep])


def window_anchors(words: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """An anchor for the window that starts at each word.

    The anchor is the name of the longest symbol decided inside the window,
    the one with the smallest hash if several are. A window with none, as in
    a long run, is its own anchor. Windows that reach into another text have
    no meaning.
    """
    n = len(words) - width + 1
    if n <= 0:
        return words[:0]
    places = np.arange(len(words))
    symbols = Symbols(words, text, np.ones(len(words), np.int64), places, places).runs_named()
    for _ in range(PAIR_ROUNDS):
        symbols = symbols.pairs_named()
    short = np.uint64(15) - np.minimum(symbols.size, 15).astype(np.uint64)
    lowest = [(mixed(symbols.names) >> np.uint64(4)) | (short << np.uint64(60))]
    while 2 ** len(lowest) <= width:
        step = 2 ** (len(lowest) - 1)
        lowest.append(np.minimum(lowest[-1], np.append(lowest[-1][step:], np.full(step, lowest[-1][-1]))[: len(lowest[-1])]))
    lowest = np.array(lowest)
    starts = places[:n]
    first = np.searchsorted(symbols.low, starts)
    count = np.searchsorted(symbols.high, starts + width - 1, "right") - first
    has = count > 0
    level = np.zeros(n, np.int64)
    level[has] = np.log2(count[has]).astype(np.int64)
    start, end = np.where(has, first, 0), np.where(has, first + count - (1 << level), 0)
    return np.where(has, np.minimum(lowest[level, start], lowest[level, end]), window_hashes(words, width))
