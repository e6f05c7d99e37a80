"""Token ids of whole texts from a tokenizer file, one word at a time.

A byte-level or word-level tokenizer never joins text across a white-space
boundary, so a text's ids are its words' ids one after the other. Words recur,
so each Python worker keeps the ids of the words it has seen (a bounded
cache) and gives only new ones to the tokenizers library. Texts where the cut
could matter go to the library whole. Where tiktoken merges the same pairs in
the same order it takes over, as it is several times faster: for whole texts of
a plain byte-level vocabulary, and for new Latin words of one with word ends.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Memory for the words that a worker remembers before it starts afresh, and what each takes beside its characters and ids.
CACHED_BYTES = 250_000_000
ENTRY = 200
#: A space that belongs to a longer run of white space, or ends the text.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names.

    The content travels with the tasks, so that executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


#: How a byte-level tokenizer splits text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: How a tokenizer with word ends splits text, and the same for lower-case Latin words, one on each line.
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_LETTERS, LATIN_NUMBERS = "a-zªµºß-öø-ſ", "0-9²³¹¼½¾"
LATIN_SPLIT = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LATIN_LETTERS}]+|[{LATIN_NUMBERS}]|[^ \\t-\\r{LATIN_LETTERS}{LATIN_NUMBERS}]+|\\n")
#: Characters whose words are left to the library: NUL, other white space, İ (two characters in lower case), and all beyond ſ.
NOT_LATIN = re.compile("[\x00\x85\xa0\u0130]|[^\x00-\u017f]")
WORD_END_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
#: Stands for the end of a word.
END = "\x00"


def _merges(spec: dict, pattern: str, suffix: str = "") -> tiktoken.Encoding | None:
    """The merges of a byte-level vocabulary for tiktoken, if its ids follow the merge order.

    A ``suffix`` that marks the last piece of a word becomes the character ``END``.
    """
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    special = {t["content"] for t in spec["added_tokens"]}
    first = len(vocab.keys() - special) - len(merged)
    if merged != list(range(first, first + len(merged))) or first != (512 if suffix else 256):
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {}
    for token, i in vocab.items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix) and token != suffix
            ranks[bytes(as_byte[c] for c in (token.removesuffix(suffix) if ends else token)) + END.encode() * ends] = i
    return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def byte_merges(spec: dict) -> tiktoken.Encoding | None:
    """Merges for whole words of a plain byte-level tokenizer; None for any other."""
    split = spec["pre_tokenizer"]
    if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
        return None
    return _merges(spec, BYTE_LEVEL_SPLIT)


def word_end_merges(spec: dict) -> tiktoken.Encoding | None:
    """Merges for Latin pieces that end in ``END``, of a lower-casing tokenizer with word ends; None for any other."""
    suffix, steps = spec["model"].get("end_of_word_suffix"), spec["pre_tokenizer"].get("pretokenizers", [{}])
    if not suffix or (spec["normalizer"] or {}).get("normalizers") != WORD_END_NORMALIZERS or steps[0].get("pattern") != {"Regex": WORD_END_SPLIT}:
        return None
    return _merges(spec, f"[^{END}]+{END}", suffix)


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to ``Tokenizer.encode`` without special tokens."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(content)
        spec = json.loads(content)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        #: A special token always stands alone, so it can part words that are encoded together.
        self.parting = spec["added_tokens"][-1]
        self.merges, self.word_ends = byte_merges(spec), word_end_merges(spec)
        self.line_end = self.word_ends.encode_single_token("\n" + END) if self.word_ends else None
        #: White space is dropped when the normalizer or splitter removes it; then every space is a cut.
        self.drops_space = spec["pre_tokenizer"]["type"] != "ByteLevel"
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: list[str]) -> None:
        if self.word_ends:
            plain = words if not NOT_LATIN.search("".join(words)) else [w for w in words if not NOT_LATIN.search(w)]
            pieces = LATIN_SPLIT.findall("\n".join(plain).lower())
            self._keep(plain, self.word_ends.encode_to_numpy(END.join([*pieces, ""]), disallowed_special=()), self.line_end)
            words = [w for w in words if w not in self.known]
        if words:
            self._keep(words, self._ids(self.parting["content"].join(words)), self.parting["id"])

    def _keep(self, words: list[str], ids: np.ndarray, between: int) -> None:
        """Remember the ids of ``words``, which are parted by the id ``between``."""
        if not words:
            return
        ends = [*np.flatnonzero(ids == between).tolist(), len(ids)]
        raw = ids.astype("<u4").tobytes()
        self.known.update(zip(words, [raw[4 * a + 4:4 * b] for a, b in zip([-1, *ends[:-1]], ends, strict=True)], strict=True))

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self._ids(text).tobytes()
        if self.merges:
            return self.merges.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        if self.drops_space:
            words = text.replace("\n", " ").split(" ")
        elif LOOSE_SPACE.search(text):
            words = re.split(r"(?<=\S)(?= \S)", text)
        else:
            words = text.replace(" ", "\x00 ").split("\x00") if "\x00" not in text else re.split(r"(?<=\S)(?= \S)", text)
        known = self.known
        new = list(set(words).difference(known))
        if new:
            if self.held > CACHED_BYTES:
                known.clear()
                self.held, new = 0, list(set(words))
            self._learn(new)
            self.held += ENTRY * len(new) + 4 * sum(map(len, new)) + sum(map(len, map(known.__getitem__, new)))
        return b"".join(map(known.__getitem__, words))


_workers: dict[int, WordTokenizer] = {}


def worker_tokenizer(content: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept between its tasks."""
    key = hash(content)
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordTokenizer(content)
    return _workers[key]
