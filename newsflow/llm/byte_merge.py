"""Byte-level BPE for rank files: merges found by a segment tree over the byte positions of a word.

A leaf of the tree belongs to a byte position and holds the rank of the pair of tokens that starts
there, if the two can merge. Every inner node holds the least of its children, rank first and
position second, so the root names the leftmost pair of the lowest rank. A merge changes three
leaves: the pair itself, its live neighbour on the left, and the token that it swallowed. Only the
nodes above these are set anew.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONE_SPACE = r"(?<=\S) (?=\S)"  # the pattern always starts a new word here
NONE = np.int64(1 << 62)
WIDEST = 64  # bytes of the longest words that are merged many at a time
CHARS_AT_ONCE = 1 << 20
WORDS_KEPT = 250_000


class MergeForest:
    """Merges the bytes of many words at a time, each word by its own tree."""

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray, made: np.ndarray):
        """``merges`` has rows of two tokens and the rank of their merge; ``made`` is the token by rank."""
        self.byte_ids, self.made, self.size = byte_ids, made, int(max(byte_ids.max(), made.max(initial=0))) + 1
        # The last entry is a pair that no two tokens make, so that every search ends inside the table.
        keys, ranks = np.append(merges[:, 0] * self.size + merges[:, 1], NONE), np.append(merges[:, 2], NONE)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], ranks[order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens; ``NONE`` if they do not merge or one of them is missing (-1)."""
        key = left * self.size + right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NONE)

    def merge_all(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, packed as little-endian unsigned 32-bit integers.

        Words of more than ``WIDEST`` bytes are left to ``merge_long``.
        """
        found: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = 2
        while width <= WIDEST:
            chosen = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
            if len(chosen):
                merged = self._merge_block([words[i] for i in chosen], lengths[chosen], width)
                for i, tokens in zip(chosen.tolist(), merged, strict=True):
                    found[i] = tokens
            width *= 2
        for i in np.flatnonzero(lengths > WIDEST).tolist():
            found[i] = self.merge_long(words[i])
        return found

    def _merge_block(self, words: list[bytes], lengths: np.ndarray, width: int) -> list[bytes]:
        """Merge words of up to ``width`` bytes together, one merge a word and round.

        All arrays are flat: word ``w`` has the positions ``w * width`` and on, of which the last
        one points to a spare cell behind all words when it has no neighbour.
        """
        n, shift = len(words), width.bit_length() - 1
        spare = n * width
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        inside = np.arange(width) < lengths[:, None]
        tokens = np.append(np.where(inside.ravel(), self.byte_ids[raw], -1), -1)
        place = np.arange(spare)
        after = np.append(np.where((place + 1) % width, place + 1, spare), spare)
        before = np.append(np.where(place % width, place - 1, spare), spare)

        def leaves(at: np.ndarray) -> np.ndarray:
            rank = self._ranks(tokens[at], tokens[after[at]])
            return np.where(rank < NONE, rank << shift | (at & (width - 1)), NONE)

        levels = [np.append(leaves(place), NONE)]
        while len(levels) <= shift:
            levels.append(np.append(levels[-1][:-1].reshape(-1, 2).min(1), NONE))
        live = np.arange(n)
        while len(live := live[levels[shift][live] < NONE]):
            least = levels[shift][live]
            at = (live << shift) + (least & (width - 1))
            gone = after[at]
            tokens[at], tokens[gone] = self.made[least >> shift], -1
            after[at] = after[gone]
            before[after[at]] = at
            changed = np.concatenate([at, gone, before[at]])
            levels[0][changed] = leaves(changed)
            levels[0][spare] = NONE
            for below, level in zip(levels, levels[1:], strict=False):
                changed = changed >> 1
                level[changed] = np.minimum(below[2 * changed], below[np.minimum(2 * changed + 1, len(below) - 1)])
        kept = tokens[:-1].reshape(n, width)
        ends = 4 * np.cumsum((kept >= 0).sum(1))
        packed = kept[kept >= 0].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    def merge_long(self, word: bytes) -> bytes:
        """The same merges for one word of any length."""
        width, none = 1 << max(1, (len(word) - 1).bit_length()), (int(NONE), 0)
        ids = self.byte_ids[np.frombuffer(word, np.uint8)]
        ranks = self._ranks(ids[:-1], ids[1:]).tolist()
        tokens, after, before = ids.tolist(), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        tree = [none] * (2 * width)  # node i has the children 2i and 2i + 1; leaves start at ``width``

        def set_leaf(i: int) -> None:
            key = tokens[i] * self.size + tokens[after[i]] if tokens[i] >= 0 and after[i] < len(word) else -1
            at = self.pairs.searchsorted(key)
            node = width + i
            tree[node] = (int(self.ranks[at]), i) if self.pairs[at] == key else none
            while node := node >> 1:
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        tree[width:width + len(ranks)] = [(r, i) if r < none[0] else none for i, r in enumerate(ranks)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != none:
            rank, i = tree[1]
            gone = after[i]
            tokens[i], tokens[gone], after[i] = int(self.made[rank]), -1, after[gone]
            if after[i] < len(word):
                before[after[i]] = i
            for changed in (gone, i, before[i]):
                if changed >= 0:
                    set_leaf(changed)
        return np.array([t for t in tokens if t >= 0], "<u4").tobytes()


def rank_merges(ranks: dict[bytes, int]) -> MergeForest:
    """Merges of a rank file: any two tokens whose bytes together are a token, which is named by its rank."""
    merges = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    return MergeForest(np.array([ranks[bytes([b])] for b in range(256)], np.int64),
                       np.array(merges, np.int64).reshape(-1, 3), np.arange(max(ranks.values()) + 1))


class RankCoder:
    """Encoder and decoder for a rank file: lines of a token in base64 and its rank."""

    def __init__(self, ranks: bytes):
        import regex

        lines = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.token_bytes = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.token_bytes[rank] = token
        self.merges = rank_merges(self.ranks)
        self.pattern, self.lone_space = regex.compile(SPLIT), regex.compile(LONE_SPACE)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not known yet. A word that is a token as it stands is not merged."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > WORDS_KEPT:
            self.known, new = {}, words
        new = list(new)
        raw = [w.encode() for w in new]
        whole = [self.ranks.get(w) for w in raw]
        merged = iter(self.merges.merge_all([w for w, token in zip(raw, whole, strict=True) if token is None]))
        for word, token in zip(new, whole, strict=True):
            self.known[word] = next(merged) if token is None else token.to_bytes(4, "little")

    def _parts(self, text: str) -> Iterator[str]:
        """A text in parts of bounded length, cut only where a new word starts."""
        start = 0
        while len(text) - start > CHARS_AT_ONCE and (cut := self.lone_space.search(text, start + CHARS_AT_ONCE)):
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def _encode_words(self, texts: list[list[str]]) -> list[bytes]:
        self._learn(set().union(*texts))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed token ids of each text. Words are learnt from many texts at a time."""
        waiting, n_chars = [], 0
        for text in texts:
            text = text or ""
            n_chars += len(text)
            if len(text) <= CHARS_AT_ONCE:
                waiting.append(self.pattern.findall(text))
            if n_chars > CHARS_AT_ONCE:
                yield from self._encode_words(waiting)
                waiting, n_chars = [], 0
            if len(text) > CHARS_AT_ONCE:
                yield b"".join(self._encode_words([self.pattern.findall(p)])[0] for p in self._parts(text))
        yield from self._encode_words(waiting)

    def decode(self, tokens: bytes | None) -> bytes:
        """Bytes of packed token ids."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(tokens or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(ranks: bytes) -> RankCoder:
    return RankCoder(ranks)


class RankTokenizer:
    """Column functions that encode and decode with one rank file.

    The file is read once, where the job is planned, and travels to the executors as a broadcast
    (a vocabulary, about a MB). There are no special tokens: their strings are ordinary text.
    Encoding is row by row: repeated rows get equal ids, and an empty table gives no rows. Texts
    of any length are encoded whole, a million characters at a time.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, file: str = "byte_bpe_multi_50k.tiktoken"):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], file), "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids as binary, four little-endian bytes each. Null and empty texts have none."""
        ranks = self.ranks

        @F.pandas_udf("binary")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = _coder(ranks.value)
            for texts in batches:
                yield pd.Series(list(coder.encode(texts)), dtype=object)

        return encoded(text)

    def decode(self, tokens: Column) -> Column:
        """Bytes that binary token ids stand for. Null and empty ids give no bytes."""
        ranks = self.ranks

        @F.pandas_udf("binary")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = _coder(ranks.value)
            for ids in batches:
                yield pd.Series([coder.decode(x) for x in ids], dtype=object)

        return decoded(tokens)

    def round_trip(self, text: Column) -> Column:
        """Struct of the ``tokens`` of a text and the bytes ``decoded`` from them, in one pass."""
        ranks = self.ranks

        @F.pandas_udf("tokens binary, decoded binary")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            coder = _coder(ranks.value)
            for texts in batches:
                tokens = list(coder.encode(texts))
                yield pd.DataFrame({"tokens": tokens, "decoded": map(coder.decode, tokens)})

        return both(text)
