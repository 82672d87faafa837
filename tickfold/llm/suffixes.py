"""Two-stage suffix sorting of one block of text, to a fixed depth.

A suffix is *rising* when it is smaller than the suffix that starts one
byte later, and *falling* otherwise.  Only rising suffixes are sorted by
comparing their text.  A falling suffix starts with a byte that is at least
as large as the next one, so its place follows from the place of its
successor: one scan over the buckets of equal first bytes, in ascending
order, puts every falling suffix where it belongs.
"""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    view = np.ndarray(len(text) - 7, dtype="<u8", buffer=text.data, strides=(1,))
    return view[at].byteswap()


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; the last one is not."""
    n = len(text)
    differs = np.flatnonzero(text[1:] != text[:-1])  # i where byte i and i + 1 differ
    up = text[differs + 1] > text[differs]
    # A run of equal bytes takes the kind of its last byte.
    run = np.searchsorted(differs, np.arange(n))
    return np.append(up, False)[run]


def sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` ordered by the ``depth`` bytes that follow each."""
    order = at[np.argsort(words_at(text, at), kind="stable")]
    tied = np.zeros(len(order), bool)
    starts = np.ones(len(order), bool)
    key = words_at(text, order)
    starts[1:] = key[1:] != key[:-1]
    for offset in range(8, depth, 8):
        # Only suffixes that still share all their bytes so far are compared on.
        tied = ~starts
        tied[:-1] |= ~starts[1:]
        open_ = np.flatnonzero(tied)
        if not len(open_):
            break
        group = np.cumsum(starts)[open_]
        key = words_at(text, order[open_] + offset)
        if depth - offset < 8:
            key >>= np.uint64(8 * (8 - depth + offset))
        by = np.lexsort((key, group))
        order[open_] = order[open_][by]
        key, group = key[by], group[by]
        new = np.ones(len(open_), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        starts[open_] = new
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text``, ordered by the ``depth`` bytes from each.

    ``text`` is an array of bytes; bytes past its end count as zero.
    Suffixes that agree in ``depth`` bytes are neighbours in any order.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    is_rising = rising(text)
    # The last suffix is falling: nothing smaller than the end follows it.
    direct = sort_directly(padded, np.flatnonzero(is_rising), depth)

    size = np.bincount(text, minlength=256)
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    n_rising = np.bincount(text[direct], minlength=256)
    out = np.empty(n, np.int64)
    taken = np.concatenate([[0], np.cumsum(n_rising)])
    free = begin.copy()  # next free place for a falling suffix, by first byte

    def induce(found: np.ndarray) -> None:
        """Place the falling predecessors of suffixes given in sorted order."""
        before = found[found > 0] - 1
        before = before[~is_rising[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        count = np.bincount(first, minlength=256)
        at = 0
        for byte in np.flatnonzero(count):
            out[free[byte] : free[byte] + count[byte]] = before[at : at + count[byte]]
            free[byte] += count[byte]
            at += count[byte]

    induce(np.array([n]))  # the empty suffix at the end comes first
    for byte in np.flatnonzero(size):
        end = begin[byte] + size[byte]
        done = begin[byte]
        while done < free[byte]:  # runs of this byte add to its own bucket
            done, now = free[byte], out[done : free[byte]].copy()
            induce(now)
        rest = direct[taken[byte] : taken[byte + 1]]
        out[end - len(rest) : end] = rest
        induce(rest)
    return out


def same_as_previous(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether the common prefix with the suffix before reaches ``depth``."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    same = np.zeros(len(order), bool)
    alive = np.arange(1, len(order))
    for offset in [*range(0, depth - 7, 8), *([max(depth - 8, 0)] if depth % 8 else [])]:
        here = words_at(padded, order[alive] + offset)
        there = words_at(padded, order[alive - 1] + offset)
        if depth < 8:
            shift = np.uint64(8 * (8 - depth))
            here, there = here >> shift, there >> shift
        alive = alive[here == there]
    same[alive] = True
    return same
