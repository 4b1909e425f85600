"""Byte-pair encoding over a trie of words, and decoding.

The last token of every prefix is enough to write out a word's encoding: it is
preceded by the encoding of the prefix without it. Distinct words are put in order,
which is the depth-first order of their trie, and the last tokens are kept along
the path. A prefix that words share is encoded once.

Which token may end a prefix follows from pairs: a row of tokens is an encoding
exactly if each two neighbours are the encoding of their joined bytes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import text_slices

#: How byte-level vocabularies cut a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of text that are encoded together: the more, the more prefixes are shared.
BATCH = 2 << 20
#: Encoded words that a worker remembers before it starts anew.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable Latin-1 as itself, others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A byte-level vocabulary with its merges, from the text of its JSON file.

    Inside, tokens go by *pieces*: 0 to 255 for bytes, then one for each merge in order.
    """

    def __init__(self, text: str):
        told = json.loads(text)
        letters, ids = byte_letters(), told["model"]["vocab"]
        spelled = lambda token: bytes(letters[c] for c in token)
        self.bytes_of = {i: spelled(token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.spelling = [bytes([b]) for b in range(256)]
        self.ids = [ids.get(letter, -1) for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.piece = {s: i for i, s in enumerate(self.spelling)}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merge: dict[tuple[int, int], int] = {}
        for pair in told["model"]["merges"]:
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            number, left, right = len(self.spelling), self.piece[spelled(a)], self.piece[spelled(b)]
            self.spelling.append(spelled(a + b))
            self.ids.append(ids[a + b])
            self.piece.setdefault(spelled(a + b), number)
            self.merge[left, right], self.halves[number] = number, (left, right)
        self.begun = {token[:n] for token in self.spelling for n in range(1, len(token) + 1)}
        self.pattern = regex.compile(PATTERN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.neighbours: dict[int, bool] = {}  # by both pieces in one number, -1 before a piece alone
        self.words: dict[str, bytes] = {}

    def _edge(self, piece: int, side: int) -> list[int]:
        """What lay at one side of a piece while it was merged, from its byte to itself."""
        steps = [piece]
        while steps[-1] in self.halves:
            steps.append(self.halves[steps[-1]][side])
        return steps[::-1]

    def _apart(self, a: int, b: int, never: int) -> bool:
        """Whether no merge before number ``never`` crosses the border between the bytes of two pieces."""
        left, right, i, j = self._edge(a, 1), self._edge(b, 0), 0, 0
        while True:
            next_left = left[i + 1] if i + 1 < len(left) else never
            next_right = right[j + 1] if j + 1 < len(right) else never
            across = self.merge.get((left[i], right[j]), never)
            if across < next_left and across <= next_right and across != never:  # of equal merges the leftmost comes first
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def follows(self, a: int, b: int) -> bool:
        """Whether ``a, b`` is the encoding of their joined bytes."""
        self.neighbours[a << 32 | b] = known = self._apart(a, b, len(self.spelling))
        return known

    def alone(self, piece: int) -> bool:
        """Whether the encoding of a piece's bytes is the piece: its halves' are, and they stay apart until merged."""
        known = self.neighbours.get(-1 << 32 | piece)
        if known is None:
            known = piece < 256
            if not known:
                a, b = self.halves[piece]
                known = self.alone(a) and self.alone(b) and self._apart(a, b, piece)
            self.neighbours[-1 << 32 | piece] = known
        return known

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its token ids."""
        last: list[int] = []  # of each prefix on the path, its last piece
        first: list[int] = []  # and where the longest suffix that may still grow into a token starts
        path, find, known, begun, spelling, final = b"", self.piece.get, self.neighbours, self.begun, self.spelling, self.ids
        for word in sorted(set(words)):
            shared = 0
            for x, y in zip(path, word):
                if x != y:
                    break
                shared += 1
            del last[shared:], first[shared:]
            begin = first[-1] if shared else 0
            for end in range(shared + 1, len(word) + 1):
                while word[begin:end] not in begun:
                    begin += 1
                first.append(begin)
                for start in range(begin, end):
                    piece = find(word[start:end])
                    if piece is not None:
                        before = last[start - 1] if start else -1
                        fits = known.get(before << 32 | piece)
                        if fits or fits is None and (self.follows(before, piece) if start else self.alone(piece)):
                            last.append(piece)
                            break
            path, ids, end = word, [], len(word)
            while end:
                piece = last[end - 1]
                ids.append(final[piece])
                end -= len(spelling[piece])
            ids.reverse()
            yield word, ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            parts = self.cut.split(text) if self.cut and any(s in text for s in self.special) else [text]
            cut.append([w for p in parts for w in ([p] if p in self.special else self.pattern.findall(p))])
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if len(self.neighbours) > REMEMBERED:
            self.neighbours.clear()
        for token, i in self.special.items():
            self.words[token] = np.array([i], "<u4").tobytes()
        fresh = set().union(*cut) - self.words.keys()
        for word, ids in self.encode_words(w.encode() for w in fresh):
            self.words[word.decode()] = np.array(ids, "<u4").tobytes()
        for words in cut:
            yield b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_LOADED: dict[str, Vocabulary] = {}


def _vocabulary(text: str) -> Vocabulary:
    """One vocabulary for each worker process, so its words are remembered between batches and tasks."""
    key = hashlib.sha256(text.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Vocabulary(text)
    return _LOADED[key]


def _mapped(docs: DataFrame, id_col: str, text_col: str, vocabulary: str, schema: str, columns) -> DataFrame:
    with open(vocabulary, encoding="utf-8") as f:
        told = docs.sparkSession.sparkContext.broadcast(f.read())  # some MB, whatever the texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(told.value)
        for part in text_slices(batches, "text", BATCH):
            texts = [t or "" for t in part.column("text").to_pylist()]
            made = list(zip(*(columns(own, ids) for ids in own.encode(texts))))
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, made)], [c.split()[0] for c in ("id", *schema.split(", "))])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {schema}")


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids``: each text's token ids as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the path of a byte-level BPE tokenizer's JSON file, read where the job is started. Strings of
    special tokens in a text become those tokens. A null text is empty and has no
    tokens; repeated rows each return a row. No other column is read.
    """
    return _mapped(docs, id_col, text_col, vocabulary, "ids binary", lambda own, ids: (ids,))


def encoding_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens, and digests of the ids and of the text decoded from them."""
    def digests(own: Vocabulary, ids: bytes) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids).encode()).hexdigest()

    return _mapped(docs, "doc_id", "text", vocabulary, "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                   digests).withColumnRenamed("id", "doc_id")
