"""Byte-pair merging of many words at once with numpy."""

from __future__ import annotations

import numpy as np

NEVER = np.int64(1) << 30


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merger:
    """The merges of one vocabulary, given as the `model` of its description."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, b in byte_letters().items():
            self.inner[b], self.last[b] = vocab[letter], vocab[letter + suffix]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        made = np.array([vocab[a.removesuffix(suffix) + b] for a, b in pairs])
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order, made

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all (non-empty) words in a row, and where each word's ids begin, with the end.

        Each round merges in every unfinished word its lowest-ranked pair, the first if there are several.
        """
        ids = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum([len(w) for w in words])
        ids[ends - 1] = self.last[np.frombuffer(b"".join(w[-1:] for w in words), np.uint8)]
        word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
        done_ids, done_word = [], []
        rank = self._pair_ranks(ids, word)
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), starts)
            merge = best >> 32 < NEVER
            sizes = np.diff(starts, append=len(ids))
            going = np.repeat(merge, sizes)
            if not merge.all():
                done_ids.append(ids[~going])
                done_word.append(word[~going])
            at = best[merge] & 0xFFFFFFFF
            ids[at] = self.made[rank[at]]
            going[at + 1] = False
            at = (np.cumsum(going) - 1)[at]
            ids, word, rank = ids[going], word[going], rank[going]
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near] = self._pair_ranks(ids, word, near)
        ids, word = np.concatenate(done_ids), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return ids[order].astype(np.uint32), np.searchsorted(word[order], np.arange(len(words) + 1))

    def _pair_ranks(self, ids: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        at = np.arange(len(ids)) if at is None else at
        then = np.minimum(at + 1, len(ids) - 1)
        return np.where((then > at) & (word[then] == word[at]), self._rank(ids[at], ids[then]), NEVER)
