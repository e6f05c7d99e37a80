"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model's normaliser, pieces and byte fallback are one transducer: an arc
reads the characters of a piece and writes its id, and a character without a
piece writes the ids of its UTF-8 bytes. Composed with a text, its states are
a position and the piece that ends there. A byte-pair model merges by rank, so
an arc may follow another only if merging their joined text gives back these
two pieces; such a step weighs one, any other infinity. The shortest path in
the tropical semiring is then exactly the model's own segmentation. Each
position has one reachable state, so the search is linear in the text.

The arcs are compiled into a trie of characters, so composing a position with
the text follows only arcs that can still match. No piece crosses the start of a
word, so words are composed one at a time, and each Python worker remembers the
paths of words it has met, up to a number of bytes.
"""

from __future__ import annotations

import os
import re
from array import array
from sys import getsizeof

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.tokens import ENTRY
from carepath.sources.tables import load

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Memory of a worker for paths of words, and pairs of pieces it remembers.
CACHED_BYTES = 150_000_000
CACHED_PAIRS = 1_000_000
WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


def model_bytes(name: str = MODEL, folder: str | None = None) -> bytes:
    """Content of a model file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Transducer:
    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.arcs = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: library.get_score(i) for i in plain}
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if library.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        #: By its first character, each node: the nodes after it, and the piece that ends there, if any.
        self.trie: dict[str, list] = {}
        for piece in self.arcs:
            after = self.trie
            for c in piece:
                node = after.setdefault(c, [{}, None])
                after = node[0]
            node[1] = piece
        self.follows: dict[str, dict[str, bool]] = {}
        self.pairs = 0
        self.paths: dict[str, bytes] = {}
        self.held = 0

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours first."""
        parts, score, none = list(text), self.scores.get, -float("inf")
        joined = [score(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while joined and (best := max(joined)) > none:
            i = joined.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i < len(joined):
                joined[i] = score(parts[i] + parts[i + 1], none)
            if i:
                joined[i - 1] = score(parts[i - 1] + parts[i], none)
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging two pieces' joined text gives them back."""
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def path(self, word: str) -> bytes:
        """Ids of the shortest path through the transducer composed with one word."""
        if self.pairs > CACHED_PAIRS:
            self.follows.clear()
            self.pairs = 0
        last: list[str | None] = [""] + [None] * len(word)
        for start in range(len(word)):
            before = last[start]
            known = self.follows.setdefault(before, {})
            node, end = self.trie.get(word[start]), start + 1
            while node is not None:
                after, piece = node
                if piece is not None and last[end] is None:
                    fits = known.get(piece)
                    if fits is None:
                        fits = known[piece] = self.may_follow(before, piece)
                        self.pairs += 1
                    if fits:
                        last[end] = piece
                if end == len(word):
                    break
                node = after.get(word[end])
                end += 1
            if last[start + 1] is None:  # a character without a piece of its own
                last[start + 1] = word[start]
        ids, end = [], len(word)
        while end:
            piece = last[end]
            ids += [self.arcs[piece]] if piece in self.arcs else [self.bytes[b] for b in reversed(piece.encode())]
            end -= len(piece)
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        if not text:
            return b""
        words = WORD_START.split(SPACE + text.replace(" ", SPACE))
        try:
            return b"".join([self.paths[w] for w in words])
        except KeyError:
            if self.held > CACHED_BYTES:
                self.paths.clear()
                self.held = 0
            for w in words:
                if w not in self.paths:
                    self.paths[w] = path = self.path(w)
                    self.held += getsizeof(w) + getsizeof(path) + ENTRY
            return b"".join([self.paths[w] for w in words])

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids: the transducer read from its other side."""
        out = bytearray()
        for i in array("I", ids):
            out += bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode()
        return out.decode(errors="replace").replace(SPACE, " ")[1:]


_workers: dict[int, Transducer] = {}


def worker_transducer(model: bytes) -> Transducer:
    key = hash(model)
    if key not in _workers:
        _workers.clear()
        _workers[key] = Transducer(model)
    return _workers[key]


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, the piece ``ids`` of each text, and whether decoding them gives the text back.

    Null and empty texts have no ids, repeated rows are encoded one by one, and
    an empty table gives an empty result. The placeholder for a space decodes to a
    space, so a text that holds the placeholder itself is not given back.
    """
    def encoded(batches):
        transducer = worker_transducer(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [transducer.encode(t) for t in texts]
            same = [transducer.decode(i) == t for i, t in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(same, pa.bool_())],
                                             names=["doc_id", "ids", "decodes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary, decodes boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether they decode to its text."""
    return encode_texts(load(spark, tables_dir, "documents"), model_bytes()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "decodes")
