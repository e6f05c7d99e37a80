"""Which runs of symbols of a text also occur earlier in the corpus.

A window is a fixed number of consecutive symbols (bytes or words) of one
document. This module finds every window that also starts at an earlier place,
exactly, without sending all windows over the network:

1. **Parse.** Inside each window the short gram with the smallest rolling
   hash is its anchor; neighbouring windows mostly share one. The stretch of
   text under the windows of one anchor is a phrase. Equal windows always have
   equal anchors at equal distances, wherever they occur.
2. **Dictionary.** Phrases meet by the hash of their anchor. Equal phrases
   are one dictionary entry: every occurrence but the earliest consists of
   repeats only. A phrase whose anchor occurs with no other phrase has no
   repeats. What is left are the ends of repeated passages, where phrases agree
   in part.
3. **Order.** Only the earliest occurrences of those phrases are compared
   further. Byte phrases travel as text to the task of their anchor, which
   sorts all their suffixes of at least a window: the suffix array of its part
   of the dictionary, down to the length of a window. Equal windows are
   neighbours there, in the order in which the parse has them. Words are
   compared by the hashes of their windows instead, spread over all tasks.

Tasks combine what they hold before anything is sent: a phrase or window
common to very many documents travels once for each block of documents, and an
anchor with many different phrases sends at most ``ANCHOR_PHRASES`` of them
from a block. The phrases of such an anchor could fill a task, so they are always
compared by the hashes of their windows, and so are those of an anchor whose
phrases from all blocks together exceed ``SORTED_BYTES``. So the text sorted at
once does not grow with the number of documents. Arrays of hashes and positions
travel as packed columns.

Sums of powers tell different texts apart only while they are short, so words
over ``LONG_WORD`` bytes get a digest instead. Windows are compared by 96 bits:
with 64 alone, a corpus of many terabytes would hold unequal windows that look equal.

Ids decide which document is earlier. Rows with equal or null ids can hold
different texts, so what is found in a row is kept by a hash of its id and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carepath.functions.codes import quoted
from carepath.llm.texts import utf8
from carepath.session import run_dir, shuffle_partitions

#: Bytes of text that are parsed together.
BLOCK_BYTES = 1_000_000
ANCHOR_PHRASES = 64
LONG_WORD = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LOW = np.uint64(0xFFFFFFFF)
#: Bytes of phrases whose suffixes are sorted together, and the most that one anchor's phrases may have there.
SORTED_BYTES = 4_000_000
COMMON = np.uint16(1 << 15)
ASK, REMOVED, CHECK, SPELLED = 0, 1, 2, 3
#: shard: where rows meet; kind: a question or an answer; home: the group of documents an answer is for.
MESSAGES = "shard int, kind int, home int, n int, packed binary"
#: A null id counts as the largest.
LAST_ID = 2**63 - 1


class Texts(NamedTuple):
    """Symbols of several documents one after the other; document i has symbols bounds[i] to bounds[i + 1]."""

    symbols: np.ndarray
    bounds: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
_powers: dict[str, np.ndarray] = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2 ** 64."""
    if len(_powers["base"]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        for name, b in (("base", BASE), ("inverse", INVERSE)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["base"][:n], _powers["inverse"][:n]


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """H with (H[j] - H[i]) * inverse ** i depending on symbols i to j only."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0], out=out[1:])
    return out


def byte_texts(texts: list[bytes]) -> Texts:
    raw = np.frombuffer(b"".join(texts), np.uint8)
    return Texts(BYTE_VALUES[raw], np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)]))


WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_texts(texts: list[bytes]) -> Texts:
    """One hash for each word, a run of bytes without ASCII white space."""
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    edges = np.diff(WHITE[raw].view(np.int8))
    starts, ends = np.flatnonzero(edges == -1) + 1, np.flatnonzero(edges == 1) + 1
    hashes = prefix_hashes(BYTE_VALUES[raw])
    words = mixed((hashes[ends] - hashes[starts]) * powers(len(raw))[1][starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        words[i] = int.from_bytes(hashlib.blake2b(raw[starts[i]:ends[i]], digest_size=8).digest(), "little")
    places = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    return Texts(words, np.searchsorted(starts, places))


def second_hashes(symbols: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """32 more bits of the windows that start at ``at``, from other values of their symbols."""
    other = prefix_hashes(mixed(symbols ^ BASE))
    return (mixed((other[at + window] - other[at]) * powers(len(other))[1][at]) >> np.uint64(32)).astype("u4")


class Phrases(NamedTuple):
    anchor: np.ndarray
    phrase: np.ndarray
    doc: np.ndarray  # index of the document
    start: np.ndarray  # first window, counted within the document
    run: np.ndarray  # windows


def parse(texts: Texts, window: int, gram: int) -> Phrases:
    """The phrases of each document; every window belongs to exactly one."""
    symbols, bounds = texts
    n = len(symbols)
    if n < window:
        none = np.empty(0, np.int64)
        return Phrases(none.view(np.uint64), none.view(np.uint64), none, none, none)
    inverse, hashes = powers(n + 1)[1], prefix_hashes(symbols)
    grams = mixed((hashes[gram:] - hashes[:-gram]) * inverse[:n - gram + 1])
    # Smallest upper half first, then leftmost: the lower half holds the position.
    low = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64)
    span, width = 1, window - gram + 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if width > span:
        low = np.minimum(low[:span - width], low[width - span:])
    at = (low & LOW).astype(np.int64)
    crossing = np.zeros(n + window + 1, np.int32)  # windows that reach into the next document
    np.add.at(crossing, np.maximum(bounds[1:-1] - window + 1, bounds[:-2]), 1)
    np.add.at(crossing, bounds[1:-1], -1)
    inside = np.cumsum(crossing)[:len(at)] == 0
    change = at[1:] != at[:-1]
    first = np.flatnonzero(inside & np.concatenate([[True], change | ~inside[:-1]]))
    last = np.flatnonzero(inside & np.concatenate([change | ~inside[1:], [True]]))
    anchor = at[first]
    shape = ((anchor - first) * 4096 + last - first).astype(np.uint64)
    phrase = mixed((hashes[last + window] - hashes[first]) * inverse[first] + mixed(shape))
    doc = np.searchsorted(bounds, first, side="right") - 1
    return Phrases(grams[anchor], phrase, doc, first - bounds[doc], last - first + 1)


def pack(*columns: np.ndarray) -> bytes:
    """Columns as planes of bytes, so that the equal upper bytes of small numbers compress away."""
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)


def unpack(packed: list[bytes], counts: list[int], *kinds: str) -> list[np.ndarray]:
    out: list[list[np.ndarray]] = [[np.empty(0, k)] for k in kinds]
    for blob, n in zip(packed, counts, strict=True):
        at = 0
        for column, kind in zip(out, kinds, strict=True):
            size = np.dtype(kind).itemsize
            planes = np.frombuffer(blob, np.uint8, n * size, at).reshape(size, n)
            column.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
            at += n * size
    return [np.concatenate(c) for c in out]


class Finder(NamedTuple):
    """What counts as a window, and as earlier."""

    read: Callable[[list[bytes]], Texts]
    window: int
    gram: int
    within_document: bool  # whether an earlier start in the same document counts
    spelled: bool  # whether phrases are compared as text; symbols are bytes then
    shards: int
    homes: int
    sorted_bytes: int = SORTED_BYTES

    def later(self, doc: np.ndarray, row: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether occurrences, sorted within their groups, come after others; ``first`` is the index of the group's first one."""
        after = doc > doc[first]
        return after | (start > start[group_starts(first, doc, row)[1]]) if self.within_document else after

    def answers(self, kind: int, row: np.ndarray, start: np.ndarray, run: np.ndarray, *more: np.ndarray) -> Iterator[tuple]:
        """Messages with runs of windows for the documents' homes."""
        home = row % self.homes
        order = np.lexsort((start, row, home))  # neighbours compress best
        cuts = np.flatnonzero(np.diff(home[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            i = order[a:b]
            yield int(home[i[0]]) % self.shards, kind, int(home[i[0]]), b - a, pack(row[i], start[i].astype("u4"), run[i].astype("u2"), *[c[i] for c in more])

    def questions(self, shard_of: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
        shard = (shard_of % np.uint64(self.shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            i = order[a:b]
            yield int(shard[i[0]]), ASK, -1, b - a, pack(*[c[i] for c in columns])

    def spellings(self, raw: np.ndarray, at: np.ndarray, anchor: np.ndarray, doc: np.ndarray, row: np.ndarray, start: np.ndarray, run: np.ndarray) -> Iterator[tuple]:
        """Messages with the text of phrases, which begin at ``at``, for the tasks of their anchors."""
        shard = (anchor % np.uint64(self.shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            i = order[a:b]
            text = raw[stretches(at[i], run[i].astype(np.int64) + self.window - 1)].tobytes()
            part = (anchor[i] >> np.uint64(48)).astype("u2")
            yield int(shard[i[0]]), SPELLED, -1, b - a, pack(doc[i], row[i], start[i].astype("u4"), run[i].astype("u2"), part) + text

    def meeting(self, anchor: np.ndarray, run: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Where phrases are compared: by their anchor as text, or 0 for the hashes of their windows.

        ``common`` marks phrases of which others of the same anchor are compared by hashes already.
        """
        if not self.spelled:
            return np.zeros(len(anchor), np.uint64)
        _, own = np.unique(anchor, return_inverse=True)
        large = np.bincount(own, run.astype(np.int64) + self.window - 1) > self.sorted_bytes
        return np.where(common | large[own], np.uint64(0), anchor)

    def repeated_suffixes(self, packed: list[bytes], counts: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row and start of each window of the given spellings that also starts earlier."""
        doc, row, start, run, part = unpack(packed, counts, "i8", "i8", "u4", "u2", "u2")
        text = np.frombuffer(b"".join(p[24 * n:] for p, n in zip(packed, counts, strict=True)), np.uint8)
        size = run.astype(np.int64) + self.window - 1
        at = np.cumsum(size) - size
        order = np.argsort(part, kind="stable")  # equal windows have equal anchors, so equal parts
        ends = np.flatnonzero(np.diff(part[order].astype(np.int64), append=-1)) + 1
        filled, a = np.cumsum(size[order]), 0
        for b in ends:
            if b < len(order) and filled[b - 1] - (filled[a - 1] if a else 0) < self.sorted_bytes:
                continue
            i, a = order[a:b], b
            n = run[i].astype(np.int64)
            d, r, s = np.repeat(doc[i], n), np.repeat(row[i], n), stretches(start[i].astype(np.int64), n)
            suffixes, new = suffix_order(text, stretches(at[i], n), self.window, s, r, d)
            d, r, s = d[suffixes], r[suffixes], s[suffixes]
            later = self.later(d, r, s, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)))
            yield r[later], s[later]


def group_starts(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: whether a row begins a group, and the index of its group's first row."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new, np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def stretches(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each stretch, one stretch after the other."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - start, size)


def suffix_order(text: np.ndarray, at: np.ndarray, depth: int, *ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``text`` that start at ``at``, sorted by their first ``depth`` bytes.

    Returns their order and which of them differ from the one before. Equal
    ones are in the order of ``ties``, the last of which counts most.
    """
    words = np.ndarray(max(len(text) - 7, 0), ">u8", text, strides=(1,))
    keys = [words[at + k].astype(np.uint64) for k in [*range(0, depth - 8, 8), depth - 8]]
    order = np.lexsort((*ties, *keys[::-1]))
    return order, group_starts(*[k[order] for k in keys])[0]


def judge_phrases(f: Finder, anchor, phrase, doc, row, start) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order of the occurrences, which of them repeat a whole earlier phrase, and which agree in part with others."""
    order = np.lexsort((start, row, doc, phrase, anchor))
    anchor, phrase, doc, row, start = anchor[order], phrase[order], doc[order], row[order], start[order]
    new, first = group_starts(anchor, phrase)
    later = f.later(doc, row, start, first)
    new_anchor, first_anchor = group_starts(anchor)
    kinds = np.cumsum(new)
    several = np.flatnonzero(new_anchor)
    last = np.concatenate([several[1:], [len(anchor)]]) - 1 if len(anchor) else several
    mixed_anchor = (kinds[last] > kinds[several])[np.cumsum(new_anchor) - 1]
    return order, later, mixed_anchor & ~later


def _messages(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
    columns = list(zip(*rows, strict=True)) or [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["shard", "kind", "home", "n", "packed"])


def _parsed(f: Finder, rows: np.ndarray, texts: list[bytes]) -> Iterator[tuple]:
    """Messages of one block of documents, of which ``rows`` has the ids and keys."""
    p = parse(f.read(texts), f.window, f.gram)
    doc, row = rows[p.doc].T
    order, later, partly = judge_phrases(f, p.anchor, p.phrase, doc, row, p.start)
    anchor, phrase, doc, row, start, run = (x[order] for x in (p.anchor, p.phrase, doc, row, p.start, p.run))
    _, first = group_starts(anchor)
    many = partly & (np.arange(len(anchor)) - first >= ANCHOR_PHRASES)
    run = run.astype(np.uint16) | np.where(np.isin(anchor, anchor[many]), COMMON, np.uint16(0))
    yield from f.answers(REMOVED, row[later], start[later], run[later] & ~COMMON)
    yield from f.answers(CHECK, row[many], start[many], run[many] & ~COMMON, np.zeros(many.sum(), np.uint64))
    ask = np.flatnonzero(~later & ~many)
    ask = ask[np.lexsort((start[ask], row[ask], doc[ask]))]
    yield from f.questions(anchor[ask], anchor[ask], phrase[ask], doc[ask], row[ask], start[ask].astype("u4"), run[ask])


def _blocks(rows: np.ndarray, texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    at, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= BLOCK_BYTES or i + 1 == len(texts):
            yield rows[at:i + 1], texts[at:i + 1]
            at, size = i + 1, 0


def _rows(ids: pa.ChunkedArray | pa.Array, keys: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Id and key of each row."""
    return np.stack([np.asarray(ids.fill_null(LAST_ID)), np.asarray(keys)], axis=1)


def repeated_windows(docs: DataFrame, f: Finder) -> tuple[DataFrame, DataFrame]:
    """Documents by home, and messages with all their windows that also start earlier."""
    texts = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    path = run_dir(docs.sparkSession, "repeats")

    def ask(batches):
        held: list[tuple[np.ndarray, list[bytes]]] = []
        size = 0
        for batch in batches:
            for rows, part in _blocks(_rows(batch.column(0), batch.column(1)), utf8(batch.column(2))):
                held.append((rows, part))
                size += sum(map(len, part))
                if size >= BLOCK_BYTES:
                    yield from _messages(list(_parsed(f, np.concatenate([h[0] for h in held]), [t for h in held for t in h[1]]))).to_batches()
                    held, size = [], 0
        if held:
            yield from _messages(list(_parsed(f, np.concatenate([h[0] for h in held]), [t for h in held for t in h[1]]))).to_batches()

    def passed_on(table: pa.Table) -> tuple[list[tuple], pa.Table]:
        kind = table.column("kind").to_numpy()
        answers = table.filter(pa.array(kind != ASK))
        return list(zip(*[c.to_pylist() for c in answers.columns], strict=True)), table.filter(pa.array(kind == ASK))

    def compare_phrases(table: pa.Table) -> pa.Table:
        out, asked = passed_on(table)
        anchor, phrase, doc, row, start, run = unpack(asked.column("packed").to_pylist(), asked.column("n").to_pylist(), "u8", "u8", "i8", "i8", "u4", "u2")
        order, later, partly = judge_phrases(f, anchor, phrase, doc, row, start)
        common = np.isin(anchor, anchor[run >= COMMON])
        partly |= common[order] & ~later  # a block has sent windows of other phrases of the anchor
        run, removed, check = run & ~COMMON, order[later], order[partly]
        out += f.answers(REMOVED, row[removed], start[removed], run[removed])
        out += f.answers(CHECK, row[check], start[check], run[check], f.meeting(anchor[check], run[check], common[check]))
        return _messages(out)

    def send_windows(held: pa.Table, checks: pa.Table) -> pa.Table:
        row, start, run, meeting = unpack(checks.column("packed").to_pylist(), checks.column("n").to_pylist(), "i8", "u4", "u2", "u8")
        if not len(row) or not len(held):
            return _messages([])
        rows, out = _rows(held.column("doc_id"), held.column("row_key")), []
        wanted = np.isin(rows[:, 1], row)
        texts = [t for t, w in zip(utf8(held.column("text").combine_chunks()), wanted, strict=True) if w]
        for block, part in _blocks(rows[wanted], texts):
            symbols, bounds = f.read(part)
            hashes = prefix_hashes(symbols)
            ids, keys = block.T
            by_key = np.argsort(keys, kind="stable")
            at = np.searchsorted(keys[by_key], row)
            found = (at < len(keys)) & (keys[by_key[np.minimum(at, len(keys) - 1)]] == row)
            if f.spelled:
                whole = np.flatnonzero(found & (meeting != 0))
                i = by_key[at[whole]]
                p = bounds[i] + start[whole]
                fits = p + run[whole] + f.window - 1 <= bounds[i + 1]
                whole, i, p = whole[fits], i[fits], p[fits]
                out += f.spellings(np.frombuffer(b"".join(part), np.uint8), p, meeting[whole], ids[i], row[whole], start[whole], run[whole])
            found &= meeting == 0
            i, n = by_key[at[found]], run[found].astype(np.int64)
            s = stretches(start[found].astype(np.int64), n)
            p, d, r = np.repeat(bounds[i], n) + s, np.repeat(ids[i], n), np.repeat(row[found], n)
            fits = p + f.window <= np.repeat(bounds[i + 1], n)
            p, d, r, s = p[fits], d[fits], r[fits], s[fits]
            h, more = mixed((hashes[p + f.window] - hashes[p]) * powers(len(hashes))[1][p]), second_hashes(symbols, p, f.window)
            order = np.lexsort((s, r, d, more, h))
            h, more, d, r, s = h[order], more[order], d[order], r[order], s[order]
            later = f.later(d, r, s, group_starts(h, more)[1])
            out += f.answers(REMOVED, *_runs(r[later], s[later]))
            ask = np.flatnonzero(~later)
            ask = ask[np.lexsort((s[ask], r[ask], d[ask]))]
            out += f.questions(h[ask], h[ask], more[ask], d[ask], r[ask], s[ask].astype("u4"))
        return _messages(out)

    def compare_windows(table: pa.Table) -> pa.Table:
        spelled = table.filter(pc.equal(table.column("kind"), SPELLED))
        out, asked = passed_on(table.filter(pc.not_equal(table.column("kind"), SPELLED)))
        for row, start in f.repeated_suffixes(spelled.column("packed").to_pylist(), spelled.column("n").to_pylist()):
            out += f.answers(REMOVED, *_runs(row, start))
        h, more, doc, row, start = unpack(asked.column("packed").to_pylist(), asked.column("n").to_pylist(), "u8", "u4", "i8", "i8", "u4")
        order = np.lexsort((start, row, doc, more, h))
        h, more, doc, row, start = h[order], more[order], doc[order], row[order], start[order]
        later = f.later(doc, row, start, group_starts(h, more)[1])
        out += f.answers(REMOVED, *_runs(row[later], start[later].astype(np.int64)))
        return _messages(out)

    texts.select("doc_id", "row_key", "text").mapInArrow(ask, MESSAGES).groupBy("shard").applyInArrow(compare_phrases, MESSAGES).write.parquet(path)
    answers = docs.sparkSession.read.parquet(path)
    homes = texts.withColumn("home", F.pmod("row_key", F.lit(f.homes)).cast("int"))
    sent = homes.select("doc_id", "row_key", "text", "home").groupBy("home").cogroup(answers.where(F.col("kind") == CHECK).groupBy("home")).applyInArrow(send_windows, MESSAGES)
    removed = sent.groupBy("shard").applyInArrow(compare_windows, MESSAGES)
    return homes, answers.where(F.col("kind") == REMOVED).unionByName(removed)


def _runs(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring single windows of a row as runs."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    step = np.diff(start, prepend=-2)
    new = np.concatenate([[True], row[1:] != row[:-1]])[:len(row)] | (step > 1)
    new |= np.arange(len(row)) % 60_000 == 0  # a run's length has 16 bits
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(row)]])[:len(first)] - 1
    return row[first], start[first], start[last] - start[first] + 1


def finder(docs: DataFrame, read: Callable[[list[bytes]], Texts], window: int, gram: int, within_document: bool, spelled: bool) -> Finder:
    parts = shuffle_partitions(docs.sparkSession)
    homes = next(n for n in range(parts, 2 * parts + 9) if all(n % k for k in range(2, int(n**0.5) + 1)))
    return Finder(read, window, gram, within_document, spelled, parts, homes)


def rewritten(docs: DataFrame, f: Finder, rewrite: Callable[[bytes, list[tuple[int, int]]], tuple], schema: str) -> DataFrame:
    """The rows of ``docs`` with ``rewrite(text, removed)`` as new columns in place of ``text``.

    ``removed`` lists the disjoint symbol ranges, in order, under windows that also start earlier.
    """
    new = StructType.fromDDL(schema)
    others = [c for c in docs.columns if c not in ("doc_id", "text", *new.names)]
    # Other columns travel in one, so their names can't clash with those used here.
    packed = [F.struct(*[F.col(quoted(c)) for c in others]).alias("others")] if others else []
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *packed)
    homes, removed = repeated_windows(plain, f)

    def apply(held: pa.Table, ranges: pa.Table) -> pa.Table:
        row, start, run = unpack(ranges.column("packed").to_pylist(), ranges.column("n").to_pylist(), "i8", "u4", "u2")
        order = np.lexsort((start, row))
        row, start, end = row[order], start[order].astype(np.int64), (start.astype(np.int64) + run + f.window - 1)[order]
        rows = []
        keys = np.asarray(held.column("row_key"))
        lo, hi = np.searchsorted(row, keys), np.searchsorted(row, keys, side="right")
        for text, a, b in zip(utf8(held.column("text").combine_chunks()), lo, hi, strict=True):
            spans: list[tuple[int, int]] = []
            for s, e in zip(start[a:b].tolist(), end[a:b].tolist(), strict=True):
                if spans and s <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], max(e, spans[-1][1]))
                else:
                    spans.append((s, e))
            rows.append(rewrite(text, spans))
        columns = list(zip(*rows, strict=True)) or [[]] * len(new)
        return pa.table([*held.select(carried).columns, *columns], names=[*carried, *new.names])

    carried = [c for c in plain.columns if c != "text"]
    out = homes.groupBy("home").cogroup(removed.groupBy("home")).applyInArrow(
        apply, StructType([*[plain.schema[c] for c in carried], *new.fields]))
    return out.select("doc_id", *(["others.*"] if others else []), *new.names)
