"""Exact duplicate texts, found through an extendible-hash index on shared files.

Texts are equal when identical after lower-casing A-Z. The index keeps one entry per distinct
text and says which document stays:

- the high bits of a 64-bit key choose a bucket through a directory; the directory starts
  with one bucket and doubles while a bucket holds more keys than it may;
- each bucket, a range of keys, is one file below the shared checkpoint folder, written by the
  task that owns it;
- documents find their entry by bucket and key alone. Different texts that share a key form a
  chain there, and only for those the texts themselves are compared.

Equal texts are combined where they are read before the index is built, so a text repeated in a
third of all rows travels once per task. Only DataFrame functions run on the data.
"""

from __future__ import annotations

import string
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.functions.steps import kept
from wayfare.session import shared_path


def folded(text: Column) -> Column:
    """Text with A-Z in lower case and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_key(content: Column, key_bits: int) -> Column:
    """The leading `key_bits` bits of the text's 64-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(content), 64 - key_bits)


def grow_directory(cells: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int, int]]:
    """Split buckets until each holds at most `capacity` keys; (first cell, last cell, depth).

    `cells` counts keys by their first `depth` bits. Every split looks at one more bit. A
    bucket that is still too full at the last bit keeps its keys in overflow chains.
    """
    buckets, waiting = [], [(0, 1 << depth, 0)]
    while waiting:
        start, end, local = waiting.pop()
        if local < depth and sum(cells.get(cell, 0) for cell in range(start, end)) > capacity:
            middle = (start + end) // 2
            waiting += [(middle, end, local + 1), (start, middle, local + 1)]
        else:
            buckets.append((start, end - 1, local))
    return buckets


class TextIndex(NamedTuple):
    """The stored entries, the directory that leads to them, and the texts of chained keys.

    Columns of `entries`: bucket, key, chain (place among texts with the same key), chained
    (whether there are several), text_sha256, keep_id (the largest doc_id) and group_size.
    `texts` has bucket, key, chain and content of the chained entries, None if there are none.
    """

    entries: DataFrame
    first_cells: list[int]
    key_bits: int
    depth: int
    texts: DataFrame | None

    def key(self, content: Column) -> Column:
        return text_key(content, self.key_bits)

    def bucket(self, key: Column) -> Column:
        """The bucket that the directory gives for a key."""
        return bucket_of(key_cell(key, self.key_bits, self.depth), self.first_cells)


def key_cell(key: Column, key_bits: int, depth: int) -> Column:
    """The leading `depth` bits of a key: its cell in the directory."""
    return F.shiftrightunsigned(key, max(key_bits - depth, 0)).cast("int")


def bucket_of(cell: Column, first_cells: list[int]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, first_cells)), lambda start: start <= cell)) - 1


def build_index(
    documents: DataFrame, capacity: int = 50_000, max_depth: int = 12, key_bits: int = 64
) -> TextIndex:
    """Index the distinct texts of documents(doc_id, text) in a new folder of shared files."""
    keyed = documents.select("doc_id", folded(F.col("text")).alias("content"))
    keyed = keyed.withColumn("key", text_key(F.col("content"), key_bits))
    found = kept(
        keyed.groupBy("key", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    cell = key_cell(F.col("key"), key_bits, max_depth)
    counted = found.groupBy(cell.alias("cell")).count().collect()  # at most 2 ** max_depth rows
    buckets = grow_directory({row.cell: row["count"] for row in counted}, max_depth, capacity)
    first_cells = [start for start, _, _ in buckets]

    folder = shared_path(documents.sparkSession, "text_index", uuid.uuid4().hex)
    same_key = Window.partitionBy("bucket", "key")
    (
        found.withColumn("bucket", bucket_of(cell, first_cells))
        .repartition("bucket")  # the owner of a bucket sees all of its keys
        .withColumn("chain", F.row_number().over(same_key.orderBy("text_sha256")) - 1)
        .withColumn("chained", F.count("*").over(same_key) > 1)
        .write.partitionBy("bucket").parquet(folder)
    )
    schema = "key long, text_sha256 string, keep_id long, group_size long, chain int, chained boolean, bucket int"
    schema = schema.replace("keep_id long", f"keep_id {documents.schema['doc_id'].dataType.simpleString()}")
    entries = documents.sparkSession.read.schema(schema).parquet(folder)
    chained = entries.where("chained")
    if chained.isEmpty():
        return TextIndex(entries, first_cells, key_bits, max_depth, None)
    texts = keyed.join(chained.select("key").distinct(), "key", "left_semi").select("key", "content").distinct()
    texts = texts.withColumn("text_sha256", F.sha2("content", 256)).join(chained, ["key", "text_sha256"])
    return TextIndex(entries, first_cells, key_bits, max_depth, texts.select("bucket", "key", "chain", "content"))


def exact_duplicates(
    documents: DataFrame, capacity: int = 50_000, max_depth: int = 12, key_bits: int = 64
) -> DataFrame:
    """One row per row of documents(doc_id, text): which row of its equal texts stays.

    Columns: doc_id, keep_id (largest doc_id of the group), group_size, kept, text_sha256 of
    the folded text. Null texts count as empty. Null doc_ids stay only in groups without any
    id. Rows repeated with the same doc_id are all marked as kept if theirs stays.
    """
    index = build_index(documents, capacity, max_depth, key_bits)
    rows = documents.select("doc_id", folded(F.col("text")).alias("content"))
    rows = rows.withColumn("key", index.key(F.col("content"))).withColumn("bucket", index.bucket(F.col("key")))
    # The text of a document stays where it is unless its key has a chain.
    found = rows.drop("content").join(index.entries.where("not chained"), ["bucket", "key"])
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    if index.texts is None:
        return found.select(*columns)
    placed = rows.join(index.texts, ["bucket", "key", "content"])
    return found.select(*columns).union(placed.join(index.entries, ["bucket", "key", "chain"]).select(*columns))


def drop_exact_duplicates(documents: DataFrame, capacity: int = 50_000, max_depth: int = 12, key_bits: int = 64) -> DataFrame:
    """Only the row with the largest doc_id of each group of equal texts, with all columns.

    Row order and columns other than doc_id and text do not matter for the choice; rows that
    repeat both doc_id and text leave one.
    """
    index = build_index(documents, capacity, max_depth, key_bits)
    content = folded(F.col("row.text"))
    # As a struct, a null id equals another one. Together with the id, a key is never hot.
    rows = (
        documents.select(F.struct("*").alias("row"))
        .select("row", F.struct(F.col("row.doc_id").alias("id")).alias("id"), index.key(content).alias("key"))
        .withColumn("bucket", index.bucket(F.col("key")))
    )
    stays = index.entries.withColumn("id", F.struct(F.col("keep_id").alias("id")))
    place = ["bucket", "key", "id"]
    left = rows.join(stays.where("not chained").select(*place), place, "left_semi").dropDuplicates(place)
    if index.texts is not None:
        texts = index.texts.join(stays.select(*place, "chain"), ["bucket", "key", "chain"]).drop("chain")
        left = left.union(
            rows.withColumn("content", content).join(texts, [*place, "content"], "left_semi")
            .dropDuplicates([*place, "content"]).drop("content")
        )
    return left.select("row.*")
