"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

A model learns to fill gaps when it reads the text before and after a gap first. Each text is
cut at two places drawn from a hash of its key, so a rerun gives the same examples.

Cuts lie between characters, words or lines, counted over the UTF-8 bytes of a whole batch of
texts at once. Every byte has a class that tells what starts there, and a wavelet matrix over
the classes answers how many bytes of a class lie before any position. Sums of those ranks
count the units before a position, and bisection on them finds the place of a cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: What starts at a byte: nothing (inside a character), a character, also a word, also a line.
INSIDE, CHARACTER, WORD, LINE = range(4)
UNITS = {"characters": (CHARACTER, WORD, LINE), "words": (WORD, LINE), "lines": (LINE,)}


class WaveletMatrix:
    """Ranks of symbols below 2**bits: one bit vector a level, zeros before ones on the next."""

    def __init__(self, symbols: np.ndarray, bits: int = 2):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1 == 1
            words = np.zeros(len(symbols) // 64 + 1, "<u8")
            packed = np.packbits(ones, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.zeros(len(words), np.int64)
            np.cumsum(np.bitwise_count(words[:-1]), out=before[1:])
            self.levels.append((level, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    @staticmethod
    def ones(words: np.ndarray, before: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = positions >> 6
        below = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(words[word] & below)

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """How often `symbol` occurs before each position."""
        start, end = np.zeros(1, np.int64), positions
        for level, words, before, zeros in self.levels:
            ones_start, ones_end = self.ones(words, before, start), self.ones(words, before, end)
            if symbol >> level & 1:
                start, end = zeros + ones_start, zeros + ones_end
            else:
                start, end = start - ones_start, end - ones_end
        return end - start


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of texts in UTF-8 that begin at `starts`.

    A word starts after ASCII white space, a line after a line feed.
    """
    kinds = np.full(256, CHARACTER, np.uint8)
    kinds[0x80:0xC0] = INSIDE
    after = np.zeros(256, np.uint8)
    after[list(b" \t\r\v\f")] = WORD
    after[ord("\n")] = LINE
    classes = kinds[data]
    np.maximum(classes[1:], after[data[:-1]], out=classes[1:])
    classes[starts] = LINE
    return classes


class TextCutter:
    """Counts the units of a batch of texts and finds where the k-th one begins."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, unit: str):
        self.matrix = WaveletMatrix(byte_classes(data, starts[starts < ends]))
        self.symbols = UNITS[unit]
        self.starts, self.ends = starts, ends
        self.before = self.units_before(starts)
        self.counts = self.units_before(ends) - self.before

    def units_before(self, positions: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(symbol, positions) for symbol in self.symbols)

    def position(self, units: np.ndarray) -> np.ndarray:
        """The last position in each text with no more than `units` of its units before it."""
        low, high = self.starts, self.ends
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.units_before(middle) - self.before <= units
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins and ends; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds[:-1] - bounds[0], bounds[1:] - bounds[0]


def fill_in_middle(
    text: Column, key: Column, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
    unit: str = "characters",
) -> Column:
    """A struct of n, form, prefix_units, middle_units and output for each whole text.

    n counts the units of the text. The form `psm` is <P>prefix<S>suffix<M>middle, and `spm`
    <S>suffix<P>prefix<M>middle. `plain` texts stay as they are and have no cuts: about
    `plain_percent` of all, empty and null ones, and those that hold one of the three markers.
    The draws are the first four 32-bit numbers of the SHA-256 of "seed:key", with an empty key
    for null, so rows that repeat key and text repeat the result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * at, 8), 16, 10).cast("long") for at in range(4)]
    fields = "struct<n: long, form: string, prefix_units: long, middle_units: long, output: string>"

    @F.arrow_udf(fields)
    def cut(texts: pa.Array, one: pa.Array, two: pa.Array, three: pa.Array, four: pa.Array) -> pa.Array:
        data, starts, ends = text_buffers(texts)
        if not len(data):
            data = np.zeros(1, np.uint8)
        cutter = TextCutter(data, starts, ends, unit)
        n = cutter.counts
        first, second = one.to_numpy() % (n + 1), two.to_numpy() % (n + 1)
        first, second = np.minimum(first, second), np.maximum(first, second)
        cuts = cutter.position(first).tolist(), cutter.position(second).tolist()
        plain = (n == 0) | (three.to_numpy() % 100 >= 100 - plain_percent)
        suffix_first = four.to_numpy() % 100 < suffix_first_percent
        everything = memoryview(data)
        marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
        forms, outputs = [], []
        for at, (start, end, a, b) in enumerate(zip(starts.tolist(), ends.tolist(), *cuts)):
            whole = bytes(everything[start:end])
            if plain[at] or any(mark in whole for mark in marks):
                plain[at] = True
                forms.append("plain")
                outputs.append(whole)
                continue
            prefix, middle, suffix = whole[: a - start], whole[a - start : b - start], whole[b - start :]
            if suffix_first[at]:
                forms.append("spm")
                outputs.append(b"".join([marks[1], suffix, marks[0], prefix, marks[2], middle]))
            else:
                forms.append("psm")
                outputs.append(b"".join([marks[0], prefix, marks[1], suffix, marks[2], middle]))
        columns = [
            pa.array(n, pa.int64()), pa.array(forms, pa.string()), pa.array(first, pa.int64(), mask=plain),
            pa.array(second - first, pa.int64(), mask=plain), pa.array(outputs, pa.binary()).cast(pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["n", "form", "prefix_units", "middle_units", "output"])

    return cut(text, *draws)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of `fill_in_middle` was made from; null stays null."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
