"""Exact byte-pair encoding by backtracking over longest matches, and decoding from an offset table.

A sequence of tokens is the one that merging by rank gives exactly when every
two neighbours are compatible: merged together, they stay as they are.  So the
encoder takes the longest token at each place, checks it against the one before in
a table of compatible pairs, and steps back to shorter tokens where they don't fit.
A place from which no way leads on is tried once, which keeps the time linear.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.merges import byte_letters
from courierflow.llm.tokens import WORDS, TextEncoder

# Words, and pairs of tokens, that a worker remembers; those unused longest are forgotten and found anew.
REMEMBERED = 1 << 19


class Codec:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        import ahocorasick
        import regex

        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        letters = byte_letters()
        vocab = described["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.text = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.ids = {t: i for i, t in self.text.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.matches = ahocorasick.Automaton()
        for t, i in self.ids.items():
            self.matches.add_word(t.decode("latin-1"), (len(t), i))
        self.matches.make_automaton()
        self.words = regex.compile(WORDS)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.sizes = {i: len(t) for i, t in self.text.items()}
        self.fits = lru_cache(REMEMBERED)(self._fits)
        self.next_shorter = lru_cache(REMEMBERED)(self._next_shorter)
        self.word_ids = lru_cache(REMEMBERED)(self._word_ids)

    def merged(self, text: bytes) -> list[int]:
        """The ids that merging by rank gives; used for the short texts of the pair table."""
        ids = [self.ids[bytes([b])] for b in text]
        while len(ids) > 1:
            at = min(range(len(ids) - 1), key=lambda i: self.merges.get((ids[i], ids[i + 1]), (len(self.merges),))[0])
            if (ids[at], ids[at + 1]) not in self.merges:
                break
            ids[at : at + 2] = [self.merges[ids[at], ids[at + 1]][1]]
        return ids

    def _fits(self, before: int, token: int) -> bool:
        """Whether two tokens stay as they are side by side; before -1: whether the token stays whole on its own."""
        both = [token] if before < 0 else [before, token]
        return self.merged(b"".join(self.text[i] for i in both)) == both

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that begins this one."""
        t = self.text[token]
        return next((self.ids[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None)

    def encode_word(self, word: bytes) -> list[int]:
        whole = self.ids.get(word)
        if whole is not None and self.fits(-1, whole):
            return [whole]
        sizes, fits = self.sizes, self.fits
        longest = [0] * len(word)
        for end, (size, token) in self.matches.iter(word.decode("latin-1")):
            longest[end - size + 1] = token
        out: list[int] = []
        closed = bytearray(len(word) + 1)
        at, token = 0, longest[0]
        while True:
            if token is None:
                closed[at] = 1
                token = out.pop()
                at -= sizes[token]
            elif not closed[end := at + sizes[token]] and fits(out[-1] if out else -1, token):
                out.append(token)
                at = end
                if at == len(word):
                    return out
                token = longest[at]
                continue
            token = self.next_shorter(token)

    def _word_ids(self, word: str) -> bytes:
        return array("I", self.encode_word(word.encode())).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text as unsigned 32-bit integers."""
        found = []
        for i, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if i % 2:
                found.append(array("I", [self.special[part]]).tobytes())
            else:
                found.extend(map(self.word_ids, self.words.findall(part)))
        return b"".join(found)

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(lambda pieces: list(map(self.encode, pieces)))

    @cached_property
    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of every token in one run, and where each begins."""
        texts = self.text | {i: t.encode() for t, i in self.special.items()}
        return offset_table([texts.get(i, b"") for i in range(max(texts) + 1)])

    @cached_property
    def decimals(self) -> tuple[np.ndarray, np.ndarray]:
        return offset_table([b"%d," % i for i in range(len(self.pieces[1]) - 1)])

    def decode(self, ids: np.ndarray) -> bytes:
        return spelled(ids, *self.pieces)


def offset_table(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def spelled(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> bytes:
    """The texts of the ids one after another."""
    starts = offsets[ids]
    sizes = offsets[ids.astype(np.int64) + 1] - starts
    ends = np.cumsum(sizes)
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id_col, ids array<int>, decoded string) for every row; a null text counts as empty."""
    return _per_text(docs, id_col, text_col, "ids array<int>, decoded string", lambda: codec(tokenizer), lambda c, ids: (ids.astype(np.int32), c.decode(ids).decode("utf-8", "replace")))


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns (id_col, n_tokens, ids_sha256, decoded_sha256): digests of the decimal ids joined by commas and of the decoded text."""
    sha = lambda b: hashlib.sha256(b).hexdigest()
    return _per_text(
        docs, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda: codec(tokenizer),
        lambda c, ids: (len(ids), sha(spelled(ids, *c.decimals)[:-1]), sha(c.decode(ids))),
    )


def _per_text(docs, id_col, text_col, columns, make, row) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = make()
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                found = [row(c, ids) for ids in c.encoder(part["text"])]
                yield pa.record_batch([part["id"], *(pa.array(x) for x in zip(*found, strict=True))], ["id", *names])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
