"""Signature tree over sets: finds the pairs that can reach a similarity.

A leaf is one set: its size and a bitmap with one bit per hashed element. A
node above holds the OR of its children's bitmaps and their range of sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FAN = 8
CHUNK = 1 << 15


class SignatureTree:
    """Bitmaps, size ranges and spare counts of every level, leaves first."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        words = 1 << int(np.clip(np.ceil(np.log2(max(1, np.median(sizes)) / 16)), 3, 9))
        bits = np.zeros((len(sets), words), np.uint64)
        for row, s in zip(bits, sets):
            at = np.zeros(words * 64, np.uint8)
            at[s & np.uint64(words * 64 - 1)] = 1
            row[:] = np.packbits(at).view(np.uint64)
        # elements beyond the first on their bit: so many more than the bits can be shared
        spare = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, spare = self.levels[-1]
            at = np.arange(0, len(bits), FAN)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at),
            ))

    def may_match(self, level: int, p: np.ndarray, q: np.ndarray, similarity: float) -> np.ndarray:
        """Whether any set below ``p`` can reach the similarity with one below ``q``."""
        bits, low, high, spare = self.levels[level]
        most = np.minimum(high[p], high[q])
        fits = most >= similarity * np.maximum(low[p], low[q]) - 1e-9
        p, q, most = p[fits], q[fits], most[fits]
        shared = np.bitwise_count(bits[p] & bits[q]).sum(axis=1, dtype=np.int64) + np.minimum(spare[p], spare[q])
        needed = (low[p] + low[q]) * (similarity / (1 + similarity)) - 1e-9
        fits[fits] = np.minimum(shared, most) >= needed
        return fits

    def candidates(self, similarity: float, skip=None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaf pairs that the bounds can't rule out, from a dual traversal.

        ``skip(p, q)`` may drop leaf pairs that are no longer of interest.
        """
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        step = np.arange(FAN)
        while stack:
            level, p, q = stack.pop()
            if len(p) > CHUNK:
                stack += [(level, p[i : i + CHUNK], q[i : i + CHUNK]) for i in range(0, len(p), CHUNK)]
                continue
            if level == 0:
                keep = p < q
                if skip is not None:
                    keep &= ~skip(p, q)
                p, q = p[keep], q[keep]
            keep = self.may_match(level, p, q, similarity)
            p, q = p[keep], q[keep]
            if not len(p):
                continue
            if level == 0:
                yield p, q
                continue
            below = len(self.levels[level - 1][0])
            p = (p[:, None, None] * FAN + step[:, None] + np.zeros(FAN, np.int64)).ravel()
            q = (q[:, None, None] * FAN + step + np.zeros((FAN, 1), np.int64)).ravel()
            keep = (p <= q) & (q < below)
            stack.append((level - 1, p[keep], q[keep]))


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join sets with ``100 * intersection >= percent * union`` into groups.

    Returns, for each id in input order, the smallest id of its group, and
    ``ids`` again. Pairs already in one group need no further comparison.
    """
    order = np.lexsort((ids, [s[0] for s in sets], [len(s) for s in sets]))
    sets, root = [sets[i] for i in order], np.arange(len(sets))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    tree = SignatureTree(sets)
    for p, q in tree.candidates(percent / 100, lambda p, q: root[p] == root[q]):
        for i, j in zip(p.tolist(), q.tolist()):
            x, y = top(i), top(j)
            if x == y:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[max(x, y)] = min(x, y)
        root[:] = root[root]
    group = np.array([top(i) for i in range(len(sets))])
    smallest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids[order])
    out = np.empty(len(sets), np.int64)
    out[order] = smallest[group]
    return ids, out
