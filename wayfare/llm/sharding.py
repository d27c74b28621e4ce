"""Reproducible shuffles into shards, where each row's place can be computed.

Rows get a global number in the order of their key. A keyed permutation of those numbers, a
Feistel network, then says where each row goes: no random number is drawn, and the same rows,
key order and seed give the same shuffle on any cluster. The permutation runs both ways, so a
training job can also ask which row lies in a given slot of a shard.

A Feistel network permutes a grid of `height * width` numbers, slightly more than there are
rows. A number that lands outside the rows is permuted again until it comes back inside, which
leaves a permutation of exactly the rows (cycle walking).

Only DataFrame functions run on the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.steps import kept

#: Each walk that ends takes fewer steps than there are numbers outside the rows. Where those
#: are more than this, a longer walk has a chance below 1e-100.
MOST_STEPS = 64


def divide(number: Column, by: int) -> Column:
    """Whole-number division, exact over all 64 bits."""
    return F.call_function("div", number, F.lit(by).cast("long"))


def permuted(number: Column, rows: int, seed: int = 0, rounds: int = 6, inverse: bool = False) -> Column:
    """Where a permutation of the numbers 0 to `rows` - 1 sends `number`; null stays null.

    With `inverse`, the number that the permutation sends there.
    """
    rows = max(rows, 1)
    width = math.isqrt(rows - 1) + 1
    height = -(-rows // width)
    outside = height * width - rows

    def mixed(value: Column, turn: Column, size: int) -> Column:
        return F.pmod(F.xxhash64(value, turn, F.lit(seed)), F.lit(size).cast("long"))

    def turn(halves: Column, at: Column) -> Column:
        high, low = halves["high"], halves["low"]
        sign = F.lit(-1 if inverse else 1)
        new_high = F.pmod(high + sign * mixed(low, at, height), F.lit(height).cast("long"))
        new_low = F.pmod(low + sign * mixed(high, at, width), F.lit(width).cast("long"))
        return F.when(at % 2 == 0, F.struct(new_high.alias("high"), low.alias("low"))).otherwise(
            F.struct(high.alias("high"), new_low.alias("low"))
        )

    turns = list(range(rounds))
    order = F.array(*map(F.lit, reversed(turns) if inverse else turns))

    def once(value: Column) -> Column:
        start = F.struct(divide(value, width).alias("high"), (value % width).alias("low"))
        return F.aggregate(order, start, turn, lambda halves: halves["high"] * width + halves["low"])

    walk = F.sequence(F.lit(1), F.lit(min(outside, MOST_STEPS))) if outside else F.array().cast("array<int>")
    home = F.transform(
        F.array(once(number.cast("long"))),
        lambda first: F.when(first < rows, first).otherwise(
            F.aggregate(walk, first, lambda value, _: F.when(value < rows, value).otherwise(once(value)))
        ),
    )[0]
    lost = F.raise_error("a number did not return to the rows; take another seed").cast("long")
    return F.when(number.isNull(), F.lit(None)).otherwise(F.transform(F.array(home), lambda x: F.when(x < rows, x).otherwise(lost))[0])


def numbered(frame: DataFrame, key: str) -> tuple[DataFrame, int]:
    """(row, number) with the rows of `frame` as structs numbered from 0 by `key`, and their count.

    Nulls come first. Rows with the same key are ordered by a hash of their values, so only
    rows that are equal could change places. Ranges of keys are sorted in separate tasks, also
    where one key or one repeated row fills many of them.
    """
    hashed = [f"`{field.name}`" for field in frame.schema if "map<" not in field.dataType.simpleString()]
    # The last part only spreads repeated rows over tasks.
    order = F.struct(F.col(f"`{key}`").alias("key"), F.xxhash64(*hashed).alias("hash"), F.monotonically_increasing_id().alias("at"))
    ordered = (
        frame.select(F.struct("*").alias("row"), order.alias("order"))
        .repartitionByRange("order")
        .sortWithinPartitions("order")
        .select("row", F.monotonically_increasing_id().alias("place"))  # task in the high bits, position below
    )
    placed = kept(ordered.select("row", F.shiftright("place", 33).alias("task"), F.col("place").bitwiseAND((1 << 33) - 1).alias("place")))
    tasks = placed.groupBy("task").agg(F.count("*").alias("rows"))  # one row for each task
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("task", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    count = tasks.agg(F.sum("rows")).first()[0] or 0
    return placed.join(F.broadcast(starts), "task").select("row", (F.col("start") + F.col("place")).alias("number")), count


def shard_rows(frame: DataFrame, key: str = "doc_id", shards: int = 8, seed: int = 0) -> DataFrame:
    """Add `shard` (from 0) and `slot` (from 0 without gaps in each shard) to every row.

    Shards differ by one row at most. Columns of these names are replaced; all others stay as
    they are. Null and repeated keys take part like any other, and an empty table stays empty.
    """
    rows, count = numbered(frame, key)
    place = F.transform(F.array(permuted(F.col("number"), count, seed)), lambda at: F.struct(
        (at % shards).cast("int").alias("shard"), divide(at, shards).alias("slot")
    ))[0]
    kept_columns = [F.col("row")[name].alias(name) for name in frame.columns if name not in ("shard", "slot")]
    return rows.select(*kept_columns, place.alias("place")).select(
        *[f"`{name}`" for name in frame.columns if name not in ("shard", "slot")], "place.shard", "place.slot"
    )


def row_at(shard: Column, slot: Column, rows: int, shards: int = 8, seed: int = 0) -> Column:
    """Number of the row that `shard_rows` put into a slot, for tables of `rows` rows."""
    return permuted(slot.cast("long") * shards + shard, rows, seed, inverse=True)
