"""Token ids of whole texts, as the tokenizers library gives them.

Byte-pair vocabularies never join text across a single space between two words, so texts are
cut there.  Pieces are looked up by their hash in numpy; only new ones are encoded, together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from courierflow.llm.merges import Merger
from courierflow.llm.words import CASED, span_hashes, text_slices

# Places for remembered pieces (14 bytes each) and their ids (4 bytes each), 60 MB together; when full, all are forgotten.
PLACES, PIECE_IDS = 1 << 21, 1 << 23
# Longer pieces, in bytes, are encoded each time.
REMEMBERED_BYTES = 64
# The words that byte-level vocabularies without a pattern of their own are split into.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters up to here are split and lower-cased alike by every Unicode version; the library encodes pieces with others.
PLAIN = 0x250
# White space in UTF-8: single bytes, and the first bytes of longer characters with the range of the last one.
_WHITE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_WIDE_WHITE = [(b"\xc2", 0x85, 0x85), (b"\xc2", 0xA0, 0xA0), (b"\xe1\x9a", 0x80, 0x80), (b"\xe2\x80", 0x80, 0x8A), (b"\xe2\x80", 0xA8, 0xAF), (b"\xe2\x81", 0x9F, 0x9F), (b"\xe3\x80", 0x80, 0x80)]


def _white_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space."""
    white = _WHITE[data]
    for lead, low, high in _WIDE_WHITE:
        at = np.flatnonzero(data[: len(data) - len(lead)] == lead[0])
        for i, byte in enumerate(lead[1:], 1):
            at = at[data[at + i] == byte]
        last = data[at + len(lead)]
        at = at[(last >= low) & (last <= high)]
        for i in range(len(lead) + 1):
            white[at + i] = True
    return white


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut without changing their ids: at their starts, and at spaces between two other characters."""
    white = _white_bytes(data)
    cut = data == 32
    cut[1:] &= ~white[:-1]
    cut[:-1] &= ~white[1:]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Ids of texts from a function that encodes a list of pieces, which are remembered in arrays of bounded size."""

    def __init__(self, encode: Callable[[list[str]], Sequence[bytes]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.count = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.uint32), np.zeros(PLACES, np.uint16)
        self.ids, self.used, self.pieces = np.zeros(1 << 16, np.uint32), 0, 0

    @staticmethod
    def _places(hashes: np.ndarray) -> Iterator[np.ndarray]:
        """The three places where a piece may be remembered."""
        for i in range(3):
            yield ((hashes >> np.uint64(21 * i + 1)) & np.uint64(PLACES - 1)).astype(np.int64)

    def _append(self, encoded: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, int]:
        """Put ids behind the remembered ones: where each piece's begin, how many there are, and where they end."""
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        count = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * end - self.used, np.uint32)])
        self.ids[self.used : end] = ids
        return self.used + np.cumsum(count) - count, count, end

    def _remember(self, hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> None:
        left = np.arange(len(hashes))
        for place in self._places(hashes):
            place = place[left]
            free = self.keys[place] == 0
            self.keys[place[free]] = hashes[left[free]]
            own = free & (self.keys[place] == hashes[left])
            self.first[place[own]], self.count[place[own]] = first[left[own]], count[left[own]]
            left = left[~own]
        self.pieces += len(hashes) - len(left)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For every text (null: empty) its ids as unsigned 32-bit integers."""
        for _, _, data, offsets in text_slices(texts):
            if 4 * self.pieces > 3 * PLACES or self.used > PIECE_IDS:
                self.forget()
            starts = piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            hashes = span_hashes(data, starts, ends, CASED) | np.uint64(1)
            first, count, left = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), np.arange(len(starts))
            for place in self._places(hashes):
                place = place[left]
                known = self.keys[place] == hashes[left]
                first[left[known]], count[left[known]] = self.first[place[known]], self.count[place[known]]
                left = left[~known]
            if len(left):
                new, at, back = np.unique(hashes[left], return_index=True, return_inverse=True)
                at = left[at]
                whole = data.tobytes()
                encoded = self.encode([whole[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
                short = ends[at] - starts[at] <= REMEMBERED_BYTES
                order = np.argsort(~short, kind="stable")
                new_first, new_count, _ = self._append([encoded[i] for i in order])
                kept = int(short.sum())
                self._remember(new[order[:kept]], new_first[:kept], new_count[:kept])
                self.used += int(new_count[:kept].sum())
                rank = np.argsort(order)[back]
                first[left], count[left] = new_first[rank], new_count[rank]
            upto = np.append(0, np.cumsum(count))
            ids = self.ids[np.repeat(first - upto[:-1], count) + np.arange(upto[-1])]
            bounds = upto[np.searchsorted(starts, offsets)].tolist()
            for a, b in zip(bounds, bounds[1:], strict=False):
                yield ids[a:b]


class LibraryRules:
    """Encodes lists of pieces by the rules of one tokenizer file of the library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        self.space_kept = described["normalizer"] is None
        self.largest = max(described["model"]["vocab"].values())
        pattern = WORDS if self.space_kept else described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        self.special = [t["content"] for t in described["added_tokens"]]
        self.merge = Merger(described["model"])
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()

    def __call__(self, pieces: list[str]) -> list[bytes]:
        words: list[bytes] = []
        bounds, odd = [0], {}
        special = any(s in piece for s in self.special for piece in [" ".join(pieces)])
        for i, piece in enumerate(pieces):
            # Most pieces are a word with marks behind it.
            word = piece.rstrip(".,;:!?")
            letters = word[1:] if self.space_kept else word[1:].lower()
            if letters.isalpha() and word[0] == " " and (word.isascii() or max(word) < chr(PLAIN)):
                words.append(word.encode() if self.space_kept else letters.encode())
                if len(word) < len(piece):
                    words.append(piece[len(word) :].encode())
            elif (not piece.isascii() and max(piece) >= chr(PLAIN)) or (special and any(s in piece for s in self.special)):
                odd[i] = np.array(self.library.encode(piece, add_special_tokens=False).ids, np.uint32).tobytes()
            else:
                text = piece if self.space_kept else normalize("NFC", piece).lower()
                words.extend(w.encode() for w in self.words(text))
            bounds.append(len(words))
        if not words:
            return [odd.get(i, b"") for i in range(len(pieces))]
        ids, starts = self.merge(words)
        data, at = ids.tobytes(), (starts[bounds] * 4).tolist()
        return [odd[i] if i in odd else data[at[i] : at[i + 1]] for i in range(len(pieces))]


@lru_cache(maxsize=2)
def library_encoder(path: str) -> TextEncoder:
    """Encodes as the tokenizers library does with this file, without added special tokens, truncation or padding."""
    return TextEncoder(LibraryRules(path))
