"""Packing tokenised documents into training sequences of a fixed length.

Long documents are cut into full pieces and a rest. Pieces go to random groups of bounded
size, and each group is packed on its own by first-fit decreasing: a tournament tree over
the free space of the sequences finds the first one with room in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.functions.steps import kept
from wayfare.llm.bpe import byte_symbols

#: The pre-tokenisation pattern of byte-level BPE vocabularies.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose classes never changed between Unicode versions are U+0000 to U+036F.
UNUSUAL = regex.compile(r"[^\x00-\u036f]")
SEPARATOR = bytes(4)  # id 0 ends every document


class ByteTokenizer:
    """Token ids of a text as packed little-endian unsigned 32-bit integers.

    The ids are those of the `tokenizers` file. Ordinary texts go through the same vocabulary
    in `tiktoken`, which needs a third of the time; its ids must rise with the merge ranks, as
    in all public byte-level vocabularies. Texts with special tokens or with characters that
    the two might classify differently go to `tokenizers`.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.special = [token.content for token in self.exact.get_added_tokens_decoder().values()]
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        ranks = {
            bytes(byte_of[symbol] for symbol in token): number
            for token, number in self.exact.get_vocab(with_added_tokens=False).items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not UNUSUAL.search(text) and not any(token in text for token in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:
                pass  # its pattern search gives up on extremely long runs of white space
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def cut_documents(documents: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Pieces of at most `capacity` tokens: doc_id, start, length, ids_crc32, doc_tokens.

    Ids travel as text, as pandas turns whole numbers into floats where one is null.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(tokenizer_path)
        for batch in batches:
            doc_ids, starts, lengths, checks, totals = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = tokenizer.ids(text) + SEPARATOR
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    doc_ids.append(doc_id)
                    starts.append(start)
                    lengths.append(len(piece) // 4)
                    checks.append(zlib.crc32(piece))
                    totals.append(total)
            yield pd.DataFrame({
                "doc_id": pd.array(doc_ids, dtype="string"), "start": starts, "length": lengths,
                "ids_crc32": checks, "doc_tokens": totals,
            })

    schema = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long"
    return documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size, taken in the given order: the first bin that has room."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [capacity] * (2 * leaves)  # free[1] is the root; each node has its subtree's maximum
    bins = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins.append(node - leaves)
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, capacity: int = 1_024, group_size: int = 8_192
) -> DataFrame:
    """Place every token of documents(doc_id, text) in a sequence of at most `capacity`.

    One row per piece: doc_id, start (its document's tokens before it), length, ids_crc32 (of
    the little-endian 32-bit ids), doc_tokens, sequence_id and offset there. Every document
    ends with id 0, so null and empty texts are one token. `tokenizer_path` defaults to the
    50k byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = kept(cut_documents(documents, path, capacity))
    groups = max(1, round(pieces.count() / group_size))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        bins = np.array(first_fit(rows["length"].tolist(), capacity), dtype=np.int64)
        ends = rows["length"].groupby(bins).cumsum()
        rows["sequence_id"] = rows["packing_group"].astype("int64") * (1 << 32) + bins
        rows["offset"] = ends - rows["length"]
        return rows.drop(columns="packing_group")

    packed = (
        pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
        .groupBy("packing_group")
        .applyInPandas(
            pack,
            "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, "
            "sequence_id long, offset long",
        )
    )
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
