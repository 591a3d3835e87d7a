"""Suffix arrays by induced sorting, and common prefix lengths in text order.

A suffix is small if the one after it is larger, else large. The leftmost suffix of each run of small
ones is sorted first; all others follow from it in two scans of the array, one for the large suffixes
and one for the small ones. The scans go bucket by bucket (suffixes with the same first byte), so each
step moves many suffixes at once.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number, lowest byte first; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    words = np.zeros(len(text) + 9, np.uint64)
    for i in range(8):
        words |= padded[i : i + len(words)].astype(np.uint64) << np.uint64(8 * i)
    return words


def _shared(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, at most ``most``."""
    length, active = np.zeros(len(a), np.int64), np.flatnonzero(most > 0)
    while len(active):
        differ = words[a[active] + length[active]] ^ words[b[active] + length[active]]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) >> 3)
        length[active] += equal
        active = active[(differ == 0) & (length[active] < most[active])]
    return np.minimum(length, most)


def _deal(array, positions, first_bytes, ends, step) -> None:
    """Append positions to their buckets in the given order; ``step`` is 1 from the front, -1 from the back."""
    order = np.argsort(first_bytes, kind="stable")
    dealt = first_bytes[order]
    counts = np.bincount(dealt, minlength=256)
    within = np.arange(len(dealt)) - (np.cumsum(counts) - counts)[dealt]
    array[ends[dealt] + step * within] = positions[order]
    ends += step * counts


def _induce(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order."""
    n, counts = len(text), np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    starts = ends - counts
    array = np.empty(n, np.int64)
    seeds = np.empty(len(leftmost), np.int64)
    seed_ends = np.cumsum(np.bincount(text[leftmost], minlength=256))
    seed_starts = np.concatenate([[0], seed_ends[:-1]])
    _deal(seeds, leftmost, text[leftmost], seed_starts.copy(), 1)

    front = starts.copy()
    array[front[text[n - 1]]] = n - 1
    front[text[n - 1]] += 1
    used = np.flatnonzero(counts)
    for c in used:
        at = starts[c]
        while True:
            end = front[c]
            seeding = at == end
            now = seeds[seed_starts[c] : seed_ends[c]] if seeding else array[at:end]
            at = end
            before = now[now > 0] - 1
            byte = text[before]
            larger = byte >= c
            _deal(array, before[larger], byte[larger], front, 1)
            if seeding:
                break

    back = ends - 1
    for c in used[::-1]:
        at = ends[c] - 1
        while True:
            end = back[c]
            large = at == end
            now = array[starts[c] : front[c]][::-1] if large else array[end + 1 : at + 1][::-1]
            at = end
            before = now[now > 0] - 1
            byte = text[before]
            smaller = byte < c if large else byte <= c
            _deal(array, before[smaller], byte[smaller], back, -1)
            if large:
                break
    return array


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text of names, numbered from 0 without gaps.

    A suffix's rank is the place of the first suffix that is not yet told apart from it. Ranks of
    suffixes and of those ``step`` names later are joined until no two are equal.
    """
    n, step = len(names), 1
    counts = np.bincount(names)
    rank = (np.cumsum(counts) - counts)[names]
    tied = np.flatnonzero(counts[names] > 1)
    while len(tied):
        after = np.where(tied + step < n, rank[np.minimum(tied + step, n - 1)] + 1, 0)
        pairs = rank[tied] * (n + 1) + after
        order = np.argsort(pairs)
        tied, pairs = tied[order], pairs[order]
        old, at = pairs // (n + 1), np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, at, 0))
        new = np.diff(pairs, prepend=-1) != 0
        rank[tied] = old + np.maximum.accumulate(np.where(new, at, 0)) - group
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in ascending order; a shorter prefix comes first."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[run_ends[:-1] + 1] > text[run_ends[:-1]], False)
    small = np.repeat(rises, np.diff(run_ends, prepend=-1))
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        # substrings from one leftmost small suffix to the next, in order, then named by equality
        number = np.full(n, -1)
        number[leftmost] = np.arange(len(leftmost))
        found = number[_induce(text, leftmost)]
        found = found[found >= 0]
        lengths = np.append(np.diff(leftmost) + 1, 0)
        a, b = found[:-1], found[1:]
        most = np.where(lengths[a] == lengths[b], lengths[a], 0)
        equal = (_shared(_words(text), leftmost[a], leftmost[b], most) == most) & (most > 0)
        names = np.empty(len(leftmost), np.int64)
        names[found] = np.concatenate([[0], np.cumsum(~equal)])
        leftmost = leftmost[found if not equal.any() else _order_of_names(names)]
    return _induce(text, leftmost)


def prefix_lengths(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order, the suffix before it in the array and their common prefix length.

    Where both follow equal bytes, the length is one less than for the position before; only the others
    are compared. The first suffix of the array has no neighbour (-1) and length 0.
    """
    n = len(text)
    previous = np.full(n, -1)
    previous[array[1:]] = array[:-1]
    at = np.arange(n)
    inherits = (at > 0) & (previous > 0)
    inherits[inherits] = text[at[inherits] - 1] == text[previous[inherits] - 1]
    compared = np.flatnonzero(~inherits)
    other = np.maximum(previous[compared], 0)
    most = np.where(previous[compared] < 0, 0, n - np.maximum(compared, other))
    lengths = np.zeros(n, np.int64)
    lengths[compared] = _shared(_words(text), compared, other, most)
    source = np.maximum.accumulate(np.where(inherits, 0, at))
    return previous, lengths[source] - (at - source)
