"""Byte-level BPE encoding and decoding with a public vocabulary of ranks.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary answers
whole pre-tokens that are themselves tokens, with one probe and one comparison. Others
are merged from their bytes: neighbours form a linked list, and a heap yields the
pair with the lowest rank, leftmost first, until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tierflow.llm.text_pass import with_text_results
from tierflow.sources.tables import read_table

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# regex counts U+001C to U+001F as white space in \s; the pattern's own Unicode property doesn't.
_SPLIT = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
_SPACE_IN_RUN = re.compile(r" (?!\S)(?<=\s )")
_LOW = (1 << 64) - 1
_MIX = 0x9E3779B97F4A7C15  # odd, so that multiplying mixes a hash without losing any of it
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 200_000  # space-delimited pieces in each of a Python worker's two generations


def _slot(key_hash: int, displacement: int, slots: int) -> int:
    """One of the many slot sequences that a hash gives, chosen by the displacement."""
    return (((key_hash ^ displacement) * _MIX & _LOW) >> 20) % slots


class PerfectHash:
    """Minimal perfect hash: n keys fill slots 0 to n - 1 without a gap.

    Keys fall into buckets; each bucket has a displacement, found when building,
    that sends all its keys to free slots. Buckets of one key name their slot directly
    (as a negative number)."""

    def __init__(self, keys: list[bytes]) -> None:
        n = len(keys)
        hashes = [xxh3_64_intdigest(k) for k in keys]
        buckets: list[list[int]] = [[] for _ in range(n // 3 + 1)]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        self.displacement = [0] * len(buckets)
        self.key_at = [-1] * n
        lone = []
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) < 2:
                lone += [b] * len(buckets[b])
                continue
            d = 1
            while len(slots := {_slot(hashes[i], d, n) for i in buckets[b]}) < len(buckets[b]) or any(self.key_at[s] >= 0 for s in slots):
                d += 1
            self.displacement[b] = d
            for i in buckets[b]:
                self.key_at[_slot(hashes[i], d, n)] = i
        for b, slot in zip(lone, [s for s, i in enumerate(self.key_at) if i < 0]):
            self.displacement[b] = -slot - 1
            self.key_at[slot] = buckets[b][0]

    def find(self, key: bytes) -> int:
        """Number of the only key that can equal ``key``."""
        h = xxh3_64_intdigest(key)
        d = self.displacement[h % len(self.displacement)]
        return self.key_at[-d - 1 if d < 0 else _slot(h, d, len(self.key_at))]


class _Pieces(dict):
    """Ids (as bytes of 32-bit numbers) of pieces that follow a space, worked out when
    missing. Once full, it starts anew and takes over from the generation before
    what is still in use."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            # ASCII letters are one pre-token; so are most pieces.
            word, *others = [" " + piece] if piece.isascii() and piece.isalpha() else _SPLIT.findall(" " + piece)
            # A word with marks or a line's end behind it is mostly known without them.
            ids = (self[word[1:]] if others else self.vocabulary.word_ids(word)) + b"".join(map(self.vocabulary.word_ids, others))
        if len(piece) < 64:
            self[piece] = ids
        return ids


class Vocabulary:
    """Tokens in the order of their ranks, which are their ids; every single byte is one."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.whole = PerfectHash(tokens)
        self._prepared = False

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a text file with a base64 token and its rank in each line."""
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranks[i] for i in range(len(ranks))])

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "whole": self.whole, "_prepared": False}

    def _prepare(self) -> None:
        """Build the lookups for merging, once in each Python worker."""
        ranks = {token: i for i, token in enumerate(self.tokens)}
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        # For each token: id of the one after it -> id of the joined token
        self.joined: list[dict[int, int]] = [{} for _ in self.tokens]
        for i, token in enumerate(self.tokens):
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.joined[left][right] = i
        # The same for two bytes side by side; -1 if they don't join
        self.first = [[self.joined[a].get(b, -1) for b in self.byte_ids] for a in self.byte_ids]
        self.after_space = _Pieces(self)
        self._prepared = True

    def merge(self, word: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself."""
        if not self._prepared:
            self._prepare()
        ids = list(map(self.byte_ids.__getitem__, word))
        end, joined, first = len(ids), self.joined, self.first
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        # Rank and place of a pair in one number, so that the heap sorts by rank, then place.
        bits = end.bit_length()
        places = (1 << bits) - 1
        heap = [rank << bits | i for i, (a, b) in enumerate(zip(word, word[1:])) if (rank := first[a][b]) >= 0]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            rank, i = pair >> bits, pair & places
            j = following[i]
            # A pair whose ids no longer join to its rank is outdated.
            if ids[i] < 0 or j == end or joined[ids[i]].get(ids[j]) != rank:
                continue
            k = following[i] = following[j]
            ids[i], ids[j] = rank, -1
            if k < end:
                previous[k] = i
                if (after := joined[rank].get(ids[k])) is not None:
                    heappush(heap, after << bits | i)
            h = previous[i]
            if h >= 0 and (before := joined[ids[h]].get(rank)) is not None:
                heappush(heap, before << bits | h)
        return [i for i in ids if i >= 0]

    def word_ids(self, match: str) -> bytes:
        """Ids (as bytes of 32-bit numbers) of one pre-token."""
        word = match.encode()
        found = self.whole.find(word)
        return array("i", [found] if self.tokens[found] == word else self.merge(word)).tobytes()

    def ids_of(self, text: str) -> bytes:
        return b"".join(map(self.word_ids, _SPLIT.findall(text)))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; NULL counts as empty."""
        if not self._prepared:
            self._prepare()
        text = text or ""
        if _SPACE_IN_RUN.search(text):
            return np.frombuffer(self.ids_of(text), dtype=np.int32)
        # Elsewhere a pre-token starts at every space, so pieces between spaces are independent.
        first, *rest = text.split(" ")
        return np.frombuffer(self.ids_of(first) + b"".join(map(self.after_space.__getitem__, rest)), dtype=np.int32)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with the text's token ids in ``ids`` (array<int>) and, if named,
    the bytes that these stand for in ``decoded`` (binary).

    NULL and empty texts give no ids and no bytes; texts are encoded whole. Repeated rows stay
    repeated, an empty table gives an empty result, and columns that have the names of the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    results = {ids: ("array<int>", pa.list_(pa.int32()))}
    if decoded is None:
        return with_text_results(docs, text_col, results, lambda text: (shared.value.encode(text),))

    def code(text: str | None) -> tuple[np.ndarray, bytes]:
        found = shared.value.encode(text)
        return found, shared.value.decode(found.tolist())

    return with_text_results(docs, text_col, results | {decoded: ("binary", pa.binary())}, code)


def tokenized_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to.

    ``ids_sha256`` is over the decimal ids joined by single spaces, ``decoded_sha256``
    over the decoded bytes. The vocabulary is read from ``tokenizer_dir``, by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    both = encode_texts(read_table(spark, tables, "documents").select("doc_id", "text"), vocabulary, decoded="decoded")
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
