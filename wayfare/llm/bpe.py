"""Byte-pair encoding and decoding with a pair occurrence index.

The distinct words of many texts are laid out as one row of symbols, and an index maps every
mergeable pair to all its positions. Merges run in ascending rank over the whole row: a rank
merges all positions of its pair at once, and only the pairs next to them change in the
index. The work grows with the distinct words, not with their repetitions.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import unicodedata
from pyspark.sql import Column
from pyspark.sql import functions as F

NOTHING = -1
CACHED_WORDS = 300_000
BATCH_CHARACTERS = 8_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take code points from 256.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class PairIndexTokenizer:
    """Encodes and decodes with a word-level BPE vocabulary in the public JSON format.

    Reads vocabularies that normalise to NFC, single blanks and lower case, split by a
    pattern, map bytes to symbols and mark word ends with a suffix.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, splits = stored["model"], stored["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        self.tokens = {number: token for token, number in model["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self.tokens |= {number: token for token, number in self.special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[symbol] for symbol in symbols], np.int64)
        self.last = np.array([vocabulary[symbol + suffix] for symbol in symbols], np.int64)
        left, right, merged = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]], np.int64
        ).T
        self.size = max(self.tokens) + 2
        keys = left * self.size + right
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.merged, self.left, self.right = keys[self.order], merged, left, right
        self.known: dict[str, tuple[int, ...]] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, or NOTHING."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NOTHING)

    def words(self, text: str | None) -> list[str]:
        """The words of a whole text; special tokens stay as they are."""
        found: list[str] = []
        parts = self.specials.split(text or "") if self.specials else [text or ""]
        for part in parts:
            if part in self.special:
                found.append(part)
            else:
                # Lower case by character: a final sigma is like any other.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += self.pattern.findall(part)
        return found

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words, all encoded together."""
        new = sorted(words - self.known.keys() - self.special.keys())
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = sorted(words - self.special.keys())
        self.known |= {token: (number,) for token, number in self.special.items()}
        if new:
            self.known |= zip(new, self.merge([word.encode("utf-8", "replace") for word in new]))

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of distinct words."""
        sizes = np.array([len(word) for word in words])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(words), np.uint8)
        count = len(data)
        symbol = np.append(self.inner[data], self.size - 1)  # the last cell is a border
        symbol[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        after[ends - 1], before[ends - sizes] = count, count
        alive = np.ones(count + 1, dtype=bool)
        alive[count] = False

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> np.ndarray:
            """Enter the pairs that start at these positions; returns their ranks."""
            ranks = self.ranks(symbol[positions], symbol[after[positions]])
            useful = ranks != NOTHING
            positions, found = positions[useful], ranks[useful]
            order = np.argsort(found, kind="stable")
            positions, sorted_ranks = positions[order], found[order]
            bounds = np.flatnonzero(np.diff(sorted_ranks, prepend=NOTHING))
            for rank, part in zip(sorted_ranks[bounds].tolist(), np.split(positions, bounds[1:])):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(part)
            return ranks

        add(np.arange(count))
        unordered: set[int] = set()
        while active:
            rank = heapq.heappop(active)
            start = np.unique(np.concatenate(index.pop(rank)))
            left, right = self.left[rank], self.right[rank]
            start = start[alive[start] & (symbol[start] == left) & (symbol[after[start]] == right)]
            if left == right and len(start) > 1:  # in a run such as "aaa", pairs overlap
                free, taken = [], NOTHING
                for position, following in zip(start.tolist(), after[start].tolist()):
                    if position != taken:
                        free.append(position)
                        taken = following
                start = np.array(free)
            if not len(start):
                continue
            end = after[start]
            alive[end] = False
            symbol[start] = self.merged[rank]
            after[start] = after[end]
            before[after[start]] = start
            previous = before[start]
            changed = np.concatenate([start, previous[previous != count]])
            ranks = add(changed)
            # A new pair may rank below the one just merged. If that word had several
            # positions of it, the order matters and the word is done again on its own.
            early = changed[(ranks != NOTHING) & (ranks < rank)]
            if len(early):
                repeated, times = np.unique(owner[start], return_counts=True)
                unordered.update(np.intersect1d(owner[early], repeated[times > 1]).tolist())
        left_over = symbol[:-1][alive[:-1]].tolist()
        stops = np.cumsum(np.bincount(owner[alive[:-1]], minlength=len(words))).tolist()
        ids = [tuple(left_over[a:b]) for a, b in zip([0, *stops], stops)]
        for word in unordered:
            ids[word] = self.merge_one(words[word])
        return ids

    def merge_one(self, word: bytes) -> tuple[int, ...]:
        """One merge at a time: the lowest rank, and its leftmost position, first."""
        symbols = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        while len(symbols) > 1:
            ranks = self.ranks(np.array(symbols[:-1]), np.array(symbols[1:]))
            if (ranks == NOTHING).all():
                break
            at = int(np.argmin(np.where(ranks == NOTHING, len(self.keys), ranks)))
            symbols[at : at + 2] = [int(self.merged[ranks[at]])]
        return tuple(symbols)

    def encode_batch(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of whole texts; null counts as empty."""
        split = [self.words(text) for text in texts]
        self.learn(set().union(*split))
        return [[number for word in words for number in self.known[word]] for words in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens of a text, joined by blanks as the vocabulary has no decoder of its own."""
        return " ".join(map(self.tokens.__getitem__, ids))


def blocks(texts: pd.Series) -> Iterator[list[str | None]]:
    """Consecutive texts with about BATCH_CHARACTERS together."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BATCH_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def token_digests(text: Column, tokenizer_path: str | None = None) -> Column:
    """Struct (n_tokens, ids_sha256, decoded_sha256) of each whole text.

    Digests are lower-case hex of the decimal ids joined by blanks, and of the decoded text.
    `tokenizer_path` defaults to the 49k word vocabulary in the folder TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = PairIndexTokenizer(path)
        for texts in batches:
            rows = []
            for block in blocks(texts):
                for ids in tokenizer.encode_batch(block):
                    numbers, decoded = " ".join(map(str, ids)), tokenizer.decode(ids)
                    rows.append((len(ids), sha256(numbers), sha256(decoded)))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encode(text: Column, tokenizer_path: str) -> Column:
    """Token ids of each whole text."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = PairIndexTokenizer(tokenizer_path)
        for texts in batches:
            yield pd.Series([ids for block in blocks(texts) for ids in tokenizer.encode_batch(block)])

    return ids(text)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """Text of each array of token ids; null stays null."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = PairIndexTokenizer(tokenizer_path)
        for arrays in batches:
            yield arrays.map(lambda row: None if row is None else tokenizer.decode(row))

    return texts(ids)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()
