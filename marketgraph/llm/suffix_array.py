"""Suffix arrays by induced sorting, and permuted longest common prefixes, on whole numpy arrays.

A suffix is S if it is smaller than the next one, else L; an S suffix after an L one is leftmost-smaller (LMS).
From the sorted LMS suffixes all L suffixes are induced in one pass over the buckets of first bytes, and from those all S
suffixes in a pass back. Within a bucket, suffixes that start with a run of its byte follow in waves, a run's length at most.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is S. The end of the text counts as smaller than any byte."""
    rises = np.append(text[:-1] < text[1:], False)
    ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)  # last place of each run of equal bytes
    return np.repeat(rises[ends], np.diff(ends, prepend=-1))


def _hand_out(places: np.ndarray, text: np.ndarray, to: list[list[np.ndarray]]) -> None:
    """Add the places to their buckets, in order."""
    if len(places):
        own = text[places]
        order = np.argsort(own, kind="stable")
        counts = np.bincount(own, minlength=256)
        at = 0
        for byte in np.flatnonzero(counts):
            to[byte].append(places[order[at:at + counts[byte]]])
            at += counts[byte]


def _induce(text: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS ones in order."""
    none = np.zeros(0, np.int64)
    starts: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(256)]
    _hand_out(lms, text, starts)
    larger[text[-1]].append(np.array([len(text) - 1]))

    def waves(first: list[np.ndarray], byte: int) -> np.ndarray:
        out = wave = np.concatenate(first) if first else none
        parts = [out]
        while len(wave):
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
            parts.append(wave)
        return np.concatenate(parts)

    rows: list[np.ndarray] = []
    for byte in range(256):
        rows.append(waves(larger[byte], byte))
        before = np.concatenate([rows[-1], *starts[byte]])
        before = before[before > 0] - 1
        _hand_out(before[text[before] > byte], text, larger)
    back: list[np.ndarray] = []
    for byte in range(255, -1, -1):
        own = waves(smaller[byte], byte)
        back += [own[::-1], rows[byte]]
        before = np.concatenate([own, rows[byte][::-1]])
        before = before[before > 0] - 1
        _hand_out(before[text[before] < byte], text, smaller)
    return np.concatenate(back[::-1])


def _names(text: np.ndarray, lms: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each LMS substring, in order of place; equal substrings have equal numbers, larger ones larger."""
    lengths = np.diff(lms, append=len(text)) + 1
    lengths[-1] = len(text) - lms[-1]
    place = np.searchsorted(lms, order)
    a, b, n = order[:-1], order[1:], lengths[place]
    same = n[:-1] == n[1:]
    same &= place[:-1] != len(lms) - 1  # the last one ends with the text
    same &= place[1:] != len(lms) - 1
    at = np.flatnonzero(same)
    if len(at):
        size = n[:-1][at]
        first = np.cumsum(size) - size
        step = np.arange(size.sum()) - np.repeat(first, size)
        equal = text[np.repeat(a[at], size) + step] == text[np.repeat(b[at], size) + step]
        same[at] = np.logical_and.reduceat(equal, first)
    out = np.empty(len(lms), np.int64)
    out[place] = np.append(0, np.cumsum(~same))
    return out


def _order_of(names: np.ndarray) -> np.ndarray:
    """The suffixes of a sequence of names in order.

    A suffix's rank is how many have smaller beginnings. Each round sorts those that still share their rank by the
    rank of what follows, which doubles the length of the beginnings.
    """
    n, span = len(names), 1
    order = np.argsort(names, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(names[order]) != 0))
    sizes = np.diff(first, append=n)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(first, sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    while len(tied):
        after = tied + span
        pair = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        place = np.argsort(pair)
        tied, pair = tied[place], pair[place]
        old = rank[tied]
        group = np.flatnonzero(np.append(True, np.diff(old) != 0))  # where each old rank begins
        first = np.flatnonzero(np.append(True, np.diff(pair) != 0))
        sizes = np.diff(first, append=len(tied))
        rank[tied] = old + np.repeat(first, sizes) - np.repeat(group, np.diff(group, append=len(tied)))
        tied, span = tied[np.repeat(sizes > 1, sizes)], span * 2
    order[rank] = np.arange(n)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of every suffix of the bytes ``text``, in the order of the suffixes."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _smaller(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(lms) > 1:
        rough = _induce(text, lms)  # sorts the LMS substrings
        mark = np.zeros(len(text), bool)
        mark[lms] = True
        lms = lms[_order_of(_names(text, lms, rough[mark[rough]]))]
    return _induce(text, lms)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the suffix just before its own in ``order`` (-1: none) and how many bytes they share.

    If the bytes before both suffixes are equal, they share one byte less than the suffixes one place to the
    left, so only the others are compared, eight bytes at a time.
    """
    n = len(text)
    before, shared = np.full(n, -1), np.zeros(n, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    own = (place == 0) | (before <= 0) | (text[place - 1] != text[np.maximum(before, 1) - 1])
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray(n + 1, "<u8", padded, strides=(1,))
    todo = np.flatnonzero(own & (before >= 0))
    limit = n - np.maximum(todo, before[todo])
    done = np.zeros(len(todo), np.int64)
    active = np.arange(len(todo))
    while len(active):
        a = todo[active]
        differ = words[np.minimum(a + done[active], n)] ^ words[np.minimum(before[a] + done[active], n)]
        low = differ & (~differ + np.uint64(1))
        done[active] += np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        active = active[(differ == 0) & (done[active] < limit[active])]
    shared[todo] = np.minimum(done, limit)
    last = np.maximum.accumulate(np.where(own, place, 0))
    return before, shared[last] - (place - last)
