"""Subword lattice: a word's probability over all its segmentations."""

from __future__ import annotations

import numpy as np

from vigil.llm.words import _BYTE_CODE, _power, mix, word_spans

SHORT = 8  # bytes; longer pieces are looked up only where one's first bytes stand
SLOTS = 18  # bits of the lookup table
BUCKETS = 14  # bits of a hash that share a shift within the table
CHUNK = 20_000  # words at a time
_SPACE = int(_BYTE_CODE[32])


def _piece_hash(piece: bytes) -> np.ndarray:
    up, _ = _power(len(piece) + 1)
    return (_BYTE_CODE[np.frombuffer(piece, np.uint8)] * up[: len(piece)]).sum(keepdims=True)


class Lattice:
    """A unigram vocabulary whose weights turn words into log probabilities.

    A word is one piece that starts a word, then any number of inner pieces,
    then a stop. Weights of the starting pieces sum to one, and so do those of
    the inner pieces with the stop.
    """

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.pieces, self.hashes = pieces, mix(np.concatenate([_piece_hash(p) for p in pieces]))
        self._place()
        bare = [p.strip(b" ") for p in pieces]
        self.longest = max(map(len, bare))
        self.stems = np.zeros(1 << SLOTS, bool)
        for stem in {p[:SHORT] for p in bare if len(p) > SHORT}:
            self.stems[mix(_piece_hash(stem)) >> np.uint64(64 - SLOTS)] = True
        self.starts_word = np.array([p.startswith(b" ") for p in pieces])
        self.set_weights(np.array(weights), float(np.sum(weights)) / 3)

    def _place(self) -> None:
        """Give every piece a slot of its own: each bucket of hashes is moved to where all of it fits."""
        buckets, mask = (self.hashes >> np.uint64(64 - BUCKETS)).astype(int), (1 << SLOTS) - 1
        for self.skip in range(64 - BUCKETS - SLOTS):
            low = (self.hashes >> np.uint64(self.skip)).astype(np.int64) & mask
            if len(np.unique(buckets << SLOTS | low)) == len(low):
                break
        else:
            raise ValueError("two pieces have the same hash")
        self.moves, table = np.zeros(1 << BUCKETS, np.int64), [-1] * (mask + 1)
        members: dict[int, list[int]] = {}
        for piece, bucket in enumerate(buckets.tolist()):
            members.setdefault(bucket, []).append(piece)
        slots = low.tolist()
        for bucket, own in sorted(members.items(), key=lambda x: -len(x[1])):
            move = next(m for m in range(mask + 1) if all(table[slots[p] ^ m] < 0 for p in own))
            self.moves[bucket] = move
            for p in own:
                table[slots[p] ^ move] = p
        self.table = np.array(table, np.int32)

    def set_weights(self, weights: np.ndarray, stops: float) -> None:
        """Take expected piece counts, and how often words stopped."""
        first, inner = weights[self.starts_word].sum(), weights[~self.starts_word].sum() + stops
        with np.errstate(divide="ignore"):
            self.log = np.log(np.where(self.starts_word, weights / first, weights / inner)).astype(np.float32)
            self.stop = float(np.log(stops / inner))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        hashes = mix(hashes)
        low = (hashes >> np.uint64(self.skip)).astype(np.int64) & ((1 << SLOTS) - 1)
        at = self.table[low ^ self.moves[hashes >> np.uint64(64 - BUCKETS)]]
        return np.where(self.hashes[at] == hashes, at, -1)

    def words(self, joined: bytes, expected: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each space-separated word of ``joined``.

        With ``expected``, each piece's expected number of uses is added to it.
        """
        starts, ends = word_spans(joined)
        out = np.zeros(len(starts))
        order = np.argsort(starts - ends, kind="stable")  # longest first
        for at in range(0, len(order), CHUNK):
            rows = order[at : at + CHUNK]
            low, high = int(starts[rows].min()), int(ends[rows].max())
            out[rows] = self._chunk(joined, starts[rows], ends[rows] - starts[rows], low, high, expected)
        return out

    def _chunk(self, joined, starts, lengths, low, high, expected):
        text = b"".join(joined[s : s + n] for s, n in zip(starts.tolist(), lengths.tolist()))
        starts = np.cumsum(lengths) - lengths
        up, down = _power(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[np.frombuffer(text, np.uint8)] * up[:-1], out=sums[1:])
        log = np.append(self.log, -np.inf)  # index -1: no such piece
        active = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="right")
        alone = self._find(np.array([_SPACE], np.uint64))[0]
        forward = [np.full(len(starts), log[alone])]
        arcs, stems = [], []

        def part(i: int, j: int, rows) -> np.ndarray:
            at = starts[rows] + i
            return (sums[at + (j - i)] - sums[at]) * down[at]

        for j in range(1, lengths[0] + 1):
            n, found = active[j], []
            for i in range(max(0, j - SHORT), j):
                hashes = part(i, j, slice(n))
                found.append((i, slice(n), self._find(hashes)))
                if i == 0:  # the same letters in a piece that starts a word
                    found.append((-1, slice(n), self._find(hashes * up[1] + np.uint64(_SPACE))))
            scores = np.array([log[p] + (forward[i][:n] if i >= 0 else 0.0) for i, _, p in found])
            most = np.maximum(scores.max(axis=0), -1e30)
            forward.append(most + np.log(np.exp(scores - most).sum(axis=0)))
            if j > SHORT:  # words in which a long piece may start here
                hashes = mix(part(j - SHORT - 1, j - 1, slice(n)))
                stems.append(np.flatnonzero(self.stems[hashes >> np.uint64(64 - SLOTS)]))
            for i in range(max(0, j - self.longest), j - SHORT):
                if not len(stems[i]):
                    continue
                rows = stems[i][: np.searchsorted(stems[i], n)]
                hashes = part(i, j, rows)
                for before, pieces in [(i, self._find(hashes))] + (
                        [(-1, self._find(hashes * up[1] + np.uint64(_SPACE)))] if i == 0 else []):
                    there = pieces >= 0
                    if there.any():
                        at, pieces = rows[there], pieces[there]
                        reach = log[pieces] + (forward[i][at] if before >= 0 else 0.0)
                        forward[j][at] = np.logaddexp(forward[j][at], reach)
                        found.append((before, at, pieces))
            if expected is not None:
                arcs.append(found)
        total = np.array([forward[n][k] for k, n in enumerate(lengths.tolist())]) + self.stop
        if expected is not None:
            backward = [np.full(active[j], -np.inf) for j in range(lengths[0] + 1)]
            for j in range(lengths[0], 0, -1):
                n = active[j]
                backward[j] = np.where(lengths[:n] == j, self.stop, backward[j])
                for i, rows, piece in arcs[j - 1]:
                    reach = log[piece] + backward[j][rows]
                    before = 0.0 if i < 0 else forward[i][rows]
                    used = np.exp(np.minimum(before + reach - total[rows], 0))
                    there = piece >= 0
                    np.add.at(expected, piece[there], used[there])
                    if i >= 0:
                        backward[i][rows] = np.logaddexp(backward[i][rows], reach)
            expected[alone] += np.exp(np.minimum(log[alone] + backward[0] - total, 0)).sum()
        return total


def load_lattice(path: str) -> Lattice:
    """A lattice from a SentencePiece vocabulary; its scores order the weights.

    A score is minus the piece's rank, and weights fall as one over the rank.
    Pieces with capitals are left out, as words are lower-cased.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    weights = {bytes([i]): 1e-5 for i in range(256) if not (9 <= i <= 13 or i == 32 or 65 <= i <= 90)} | {b" ": 1e-3}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        usable = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and piece == piece.lower()
        if usable and b" " not in piece[1:]:
            weights[piece] = max(weights.get(piece, 0), 1 / (10 - model.get_score(i)))
    return Lattice(list(weights), np.array(list(weights.values())))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, for arguments of 8 or more."""
    return (x - 0.5) * np.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3)


def log_rising(x: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Logarithm of ``x * (x + 1) * ... * (x + n - 1)``."""
    out = np.where(n > 0, np.log(x), 0.0)
    for k in range(1, 8):
        more = n > k
        if not more.any():
            return out
        out[more] += np.log(x[more] + k)
    long = n > 8
    out[long] += _log_gamma(x[long] + n[long]) - _log_gamma(x[long] + 8)
    return out
