"""Token ids in compressed, independently readable blocks.

Each block starts with an empty model that learns while it codes. The
probability of the next id is a weighted sum of three predictions: the id
expected after the two ids before (order 2), the id expected after the id
before (order 1), and how often each id occurred so far (order 0). The weights
depend on how often both expectations held lately, and follow from each
prediction's share in the ids coded so far. A range coder (in its
asymmetric-numeral form) turns the sum into bits; the decoder repeats the same
steps and learns the same model. A block's ids are split into lanes that take
each step together, so numpy works on thousands of ids at once.

Blocks carry a CRC-32 of their ids, which reading checks.
"""

from __future__ import annotations

import numpy as np

from carepath.llm.texts import unsigned_crc

LANES = 4096
#: Weights sum to 2 ** WEIGHT_BITS, the order-0 shares of all ids to 2 ** SHARE_BITS.
WEIGHT_BITS, SHARE_BITS = 10, 20
BITS = np.uint64(WEIGHT_BITS + SHARE_BITS)
MIN_STATE = np.uint64(1 << 31)
WORD, LOW_WORD = np.uint64(32), np.uint64(0xFFFFFFFF)
CONTEXTS = 1 << 18
#: Most steps between two recalculations of shares and weights.
REFRESH = 16
#: An expected id's record of hits goes from 0 to 7; a miss halves it, and an id with less than KEPT left is replaced.
HIT_BITS, KEPT = 3, 2
RECORDS = np.array([[h // 2 for h in range(8)], [min(h + 1, 7) for h in range(8)]])
#: What one coded id adds to the credit of the predictions, in whole parts, so that sums are exact in any order.
CREDIT = 256


class Model:
    """Predictions shared by all lanes of one block."""

    def __init__(self, size: int, lanes: int):
        self.size = size
        self.seen = np.zeros(size, np.int64)
        #: Expected id and its record, after one id and after two.
        self.after1, self.after2 = np.zeros(size, np.int64), np.zeros(CONTEXTS, np.int64)
        self.credits = np.full((1 << 2 * HIT_BITS, 3), CREDIT, np.int64)
        self.before = self.before2 = np.zeros(lanes, np.int64)
        self.step, self.recent = 0, []

    def _refresh(self) -> None:
        if self.recent:
            ids, records, *credits = (np.concatenate(c) for c in zip(*self.recent, strict=True))
            self.seen += np.bincount(ids, minlength=self.size)
            all_credit = np.bincount(records, minlength=len(self.credits)) * CREDIT
            by_order = [np.bincount(records, c, minlength=len(self.credits)).astype(np.int64) for c in credits]
            self.credits += np.stack([all_credit - by_order[0] - by_order[1], *by_order], axis=1)
            self.recent = []
        self.shares = self.seen * ((1 << SHARE_BITS) - self.size) // max(int(self.seen.sum()), 1) + 1
        self.shares[0] += (1 << SHARE_BITS) - self.shares.sum()
        self.starts = np.concatenate([[0], np.cumsum(self.shares)])
        weights = self.credits * ((1 << WEIGHT_BITS) - 1) // self.credits.sum(axis=1, keepdims=True)
        self.weight1, self.weight2 = weights[:, 1] << SHARE_BITS, weights[:, 2] << SHARE_BITS
        self.weight0 = (1 << WEIGHT_BITS) - weights[:, 1] - weights[:, 2]
        self.id_at = None

    def predict(self) -> None:
        """Set both expected ids and all weights for the next id of every lane."""
        if self.step % REFRESH == 0 or self.step & (self.step - 1) == 0:
            self._refresh()
        self.context = (self.before2 * 40503 + self.before * 2654435761 >> 7) & (CONTEXTS - 1)
        after1, after2 = self.after1[self.before], self.after2[self.context]
        self.guess1, self.record1 = after1 >> HIT_BITS, after1 & 7
        self.guess2, self.record2 = after2 >> HIT_BITS, after2 & 7
        self.records = self.record2 << HIT_BITS | self.record1
        self.w0, self.w1, self.w2 = self.weight0[self.records], self.weight1[self.records], self.weight2[self.records]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each lane's id in the summed distribution, from which the model then learns."""
        hit1, hit2 = ids == self.guess1, ids == self.guess2
        part1, part2 = self.w1 * hit1, self.w2 * hit2
        start = self.w0 * self.starts[ids] + self.w1 * (ids > self.guess1) + self.w2 * (ids > self.guess2)
        width = self.w0 * self.shares[ids] + part1 + part2
        self.recent.append((ids, self.records, np.floor(part1 / width * CREDIT), np.floor(part2 / width * CREDIT)))
        # Of several lanes in one context the last one's id is kept.
        for table, at, guess, record, hit in ((self.after1, self.before, self.guess1, self.record1, hit1),
                                              (self.after2, self.context, self.guess2, self.record2, hit2)):
            record = RECORDS[hit.view(np.int8), record]
            table[at] = np.where(record < KEPT, ids, guess) << HIT_BITS | record
        self.before2, self.before = self.before, ids
        self.step += 1
        return start.view(np.uint64), width.view(np.uint64)

    def find(self, slot: np.ndarray) -> np.ndarray:
        """The id whose interval holds each lane's ``slot``."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(self.size, dtype=np.int32), self.shares)
        swap = self.guess1 > self.guess2
        found = np.full(len(slot), -1)
        # An expected id's weight lies behind its order-0 part; without both weights only order 0 is left.
        for guess, weight in ((np.where(swap, self.guess2, self.guess1), np.where(swap, self.w2, self.w1)),
                              (np.where(swap, self.guess1, self.guess2), np.where(swap, self.w1, self.w2))):
            beyond = slot - self.w0 * self.starts[guess + 1]
            found = np.where((beyond >= 0) & (beyond < weight), guess, found)
            slot = slot - np.clip(beyond, 0, weight)
        return np.where(found >= 0, found, self.id_at[np.minimum((slot / self.w0).astype(np.int64), len(self.id_at) - 1)])


def _lanes(n: int) -> int:
    return max(1, min(LANES, n // 64))


def encode(ids: np.ndarray, size: int) -> bytes:
    """Coded form of ids below ``size``."""
    n = len(ids)
    if not n:
        return b""
    lanes = _lanes(n)
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    model, coded = Model(size, lanes), []
    for row in np.ascontiguousarray(table.reshape(lanes, steps).T):
        model.predict()
        coded.append(model.interval(row))
    # The coder is a stack: what is read first is written last.
    state, words = np.full(lanes, MIN_STATE), []
    for start, width in reversed(coded):
        full = state >= width << np.uint64(63) - BITS
        words.append((state[full] & LOW_WORD).astype("<u4"))
        state = np.where(full, state >> WORD, state)
        whole = state // width
        state = (whole << BITS) + (state - whole * width) + start
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode(coded: bytes, n: int, size: int) -> np.ndarray:
    """The ``n`` ids below ``size`` that ``encode`` was given."""
    if not n:
        return np.empty(0, np.int64)
    lanes = _lanes(n)
    steps = -(-n // lanes)
    state = np.frombuffer(coded, "<u8", lanes).astype(np.uint64)
    words, at = np.frombuffer(coded, "<u4", offset=8 * lanes).astype(np.uint64), 0
    model, table = Model(size, lanes), np.empty((steps, lanes), np.int64)
    for step in range(steps):
        model.predict()
        slot = state & (np.uint64(1) << BITS) - np.uint64(1)
        table[step] = ids = model.find(slot.view(np.int64))
        start, width = model.interval(ids)
        state = width * (state >> BITS) + slot - start
        low = np.flatnonzero(state < MIN_STATE)
        state[low] = (state[low] << WORD) | words[at:at + len(low)]
        at += len(low)
    return np.ascontiguousarray(table.T).reshape(-1)[:n]


def checked(ids: np.ndarray, crc: int) -> np.ndarray:
    """``ids`` if their CRC-32 is ``crc``; else the block is damaged."""
    if unsigned_crc(ids) != crc:
        raise ValueError("token block is damaged: its checksum differs")
    return ids
