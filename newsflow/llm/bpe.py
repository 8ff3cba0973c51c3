"""Byte-level BPE encoding and decoding: guess tokens greedily, verify all pairs, repair the rest.

A sequence of tokens is what BPE merging produces exactly if each adjacent pair on its own is, that
is, if merging the bytes of the pair gives the same two tokens. So a word's greedy longest-match
tokens are right when all their pairs pass this check, and only the other words are merged.
"""

from __future__ import annotations

import itertools
import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.byte_merge import MergeForest

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNKS_KEPT = 500_000
CHUNKS_AT_ONCE = 200_000
NO_LIMIT = (1 << 63) - 1


def _byte_letters() -> dict[str, int]:
    """Printable letters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCoder:
    """Encoder and decoder for a tokenizer definition (JSON text) with a byte-level BPE model."""

    def __init__(self, definition: str):
        import regex

        spec, letters = json.loads(definition), _byte_letters()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.token_id = {bytes(letters[c] for c in token): i for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in self.token_id.items():
            self.token_bytes[i] = token
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.lengths = list(map(len, self.token_bytes))
        # rank: when a token is made; left and right: the two tokens it is made of (a single byte: itself)
        self.rank = np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        made = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.rank[made[:, 2]], self.left[made[:, 2]], self.right[made[:, 2]] = np.arange(len(made)), made[:, 0], made[:, 1]
        order = np.argsort(pairs := made[:, 0] << 32 | made[:, 1])
        self.made_pair, self.made_rank = pairs[order], order
        self.forest = MergeForest(np.array([self.token_id[bytes([b])] for b in range(256)], np.int64),
                                  np.column_stack([made[:, :2], np.arange(len(made))]), made[:, 2])
        # Each start of a token leads to the longest token that it begins with.
        self.starts: dict[bytes, int] = {}
        for token in sorted(self.token_id, key=len):
            for i in range(1, len(token)):
                self.starts.setdefault(token[:i], self.starts.get(token[:i - 1], -1))
            self.starts[token] = self.token_id[token]
        self.pattern = regex.compile(SPLIT)
        self.loose_space = re.compile(r" (?:\s|\Z)")
        self.special_pattern = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")")
        self.table = self._special_table()

    def _special_table(self) -> dict[str, bytes]:
        return {t: struct.pack("<I", i) for t, i in self.special.items()}

    def greedy(self, word: bytes) -> list[int]:
        """Longest vocabulary entry at each position."""
        found, at, size, starts, lengths = [], 0, len(word), self.starts, self.lengths
        while at < size:
            end = at + 1
            token = starts[word[at:end]]
            while end < size:
                end += 1
                longer = starts.get(word[at:end])
                if longer is None:
                    break
                token = longer
            found.append(token)
            at += lengths[token]
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether BPE merging of their joined bytes gives that pair.

        Undoes the merges inside both tokens from the latest to the earliest. The pair fails if the
        two pieces that touch at the border could have merged before the last undone step.
        """
        good, active = np.ones(len(a), bool), np.arange(len(a))
        a, b = a.copy(), b.copy()
        limit, from_left = np.full(len(a), NO_LIMIT), np.zeros(len(a), bool)
        while len(active):
            at = np.searchsorted(self.made_pair, key := a << 32 | b)
            at = np.minimum(at, max(len(self.made_pair) - 1, 0))
            merged = self.made_rank[at] if len(self.made_pair) else np.full(len(a), NO_LIMIT)
            known = self.made_pair[at] == key if len(self.made_pair) else np.zeros(len(a), bool)
            # Equal merges run from left to right, so at the same rank the left token's own merge wins.
            clash = known & ((merged < limit) | ((merged == limit) & ~from_left))
            good[active[clash]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~clash & ((ra >= 0) | (rb >= 0))
            undo_left = ra > rb
            limit = np.where(undo_left, ra, rb)[go]
            from_left = undo_left[go]
            a, b = np.where(undo_left, self.right[a], a)[go], np.where(undo_left, b, self.left[b])[go]
            active = active[go]
        return good

    def _words(self, chunk: str) -> list[str]:
        """Words of a chunk; a space and letters, the usual case, needs no pattern."""
        return [chunk] if chunk[1:].isalpha() and chunk[0] == " " else self.pattern.findall(chunk)

    def learn(self, chunks: set[str]) -> int:
        """Add new chunks of text to the table; returns how many words needed exact merging."""
        new = chunks - self.table.keys()
        if len(self.table) + len(new) > CHUNKS_KEPT:
            self.table = self._special_table()
            new = chunks - self.table.keys()
        if not new:
            return 0
        parts = {c: self._words(c) for c in new}
        words = list(set().union(*parts.values()))
        raw = [w.encode() for w in words]
        guesses = list(map(self.greedy, raw))
        flat = np.fromiter(itertools.chain.from_iterable(guesses), np.int64)
        owner = np.repeat(np.arange(len(words)), list(map(len, guesses)))
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        wrong = np.unique(owner[inside[~good[which]]]).tolist()
        for i, merged in zip(wrong, self.forest.merge_all([raw[i] for i in wrong]), strict=True):
            guesses[i] = np.frombuffer(merged, "<u4").tolist()
        packed = np.fromiter(itertools.chain.from_iterable(guesses), "<u4").tobytes()
        ends = (4 * np.cumsum(list(map(len, guesses)), dtype=np.int64)).tolist()
        tokens = {w: packed[start:end] for w, start, end in zip(words, [0, *ends], ends, strict=False)}
        for chunk, own in parts.items():
            self.table[chunk] = tokens[chunk] if len(own) == 1 else b"".join(map(tokens.__getitem__, own))
        return len(wrong)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        waiting, n_chunks = [], 0
        for text in texts:
            waiting.append(chunks := self.split(text or ""))
            n_chunks += len(chunks)
            if n_chunks > CHUNKS_AT_ONCE:
                yield from self._encode_chunks(waiting)
                waiting, n_chunks = [], 0
        yield from self._encode_chunks(waiting)

    def split(self, text: str) -> list[str]:
        """Chunks of a text that can be encoded apart: special tokens, words, or runs of words.

        A word always starts at a space before a non-space, so cutting there is safe, and much
        faster than matching the split pattern on all of the text.
        """
        if any(t in text for t in self.special):
            pieces = self.special_pattern.split(text)
            return [c for p in pieces if p for c in ([p] if p in self.special else self.split(p))]
        if self.loose_space.search(text):
            return self.pattern.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + c for c in rest]]

    def _encode_chunks(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.learn(set().union(*texts))
        for chunks in texts:
            yield b"".join(map(self.table.__getitem__, chunks))

    def decode(self, tokens: bytes | None) -> str:
        """Text of packed token ids; bytes that are not UTF-8 become replacement characters."""
        ids = np.frombuffer(tokens or b"", "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def _coder(definition: str) -> BytePairCoder:
    return BytePairCoder(definition)


class Tokenizer:
    """Column functions that encode and decode with one tokenizer file.

    The file is read once, where the job is planned, and travels to the executors as a broadcast of
    its text (a vocabulary file, a few MB). Encoding follows the file alone: special tokens in a
    text become their ids, none is added, nothing is cut or padded.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, file: str = "byte_bpe_50k.json"):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Token ids as binary, four little-endian bytes each. Null and empty texts have none."""
        definition = self.definition

        @F.pandas_udf("binary")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = _coder(definition.value)
            for texts in batches:
                yield pd.Series(list(coder.encode(texts)), dtype=object)

        return encoded(text)

    def decode(self, tokens: Column) -> Column:
        """Text of binary token ids. Null and empty ids give an empty text."""
        definition = self.definition

        @F.pandas_udf("string")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            coder = _coder(definition.value)
            for ids in batches:
                yield pd.Series([coder.decode(x) for x in ids], dtype=object)

        return decoded(tokens)

    def round_trip(self, text: Column) -> Column:
        """Struct of the ``tokens`` of a text and the text ``decoded`` from them."""
        definition = self.definition

        @F.pandas_udf("tokens binary, decoded string")
        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            coder = _coder(definition.value)
            for texts in batches:
                tokens = list(coder.encode(texts))
                yield pd.DataFrame({"tokens": tokens, "decoded": map(coder.decode, tokens)})

        return both(text)
