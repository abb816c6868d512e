"""Shards of near-equal bytes by a k-d tree over what can be said of a text.

Each node of the tree is cut at the weighted median of its widest dimension, so
a shard holds texts of similar size and script. Medians come from histograms
that all tasks fill and that are refined around the cut, never from sorted data.
Equal texts have equal coordinates and so share a shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.session import store

SCALE_BITS, TIE_BITS, BIN_BITS = 20, 40, 12
ROWS_PER_RUN = 200_000
DIMENSIONS = ("size_place", "script_place")


@dataclass
class _Node:
    """A region of the tree that is to hold ``shards`` shards, from ``first`` on."""

    first: int
    shards: int
    where: Column


def _coordinates(size: Column, characters: Column, tie: Column) -> list[Column]:
    """Coordinates of texts: a scaled measure in the upper bits, a hash of the text below to part ties."""
    top = (1 << SCALE_BITS) - 1
    measures = (F.least(F.log2(size) / 40, F.lit(1.0)), F.coalesce(1 - F.try_divide(characters, size - 1), F.lit(0.0)))
    return [(F.floor(m * top) * (1 << TIE_BITS) + tie).alias(name) for m, name in zip(measures, DIMENSIONS)]


def _cut(rows: DataFrame, nodes: list[_Node]) -> list[_Node]:
    """Cut every node at the weighted median of its widest dimension."""
    node = F.coalesce(*[F.when(n.where, F.lit(k)) for k, n in enumerate(nodes)])
    rows = rows.where(node.isNotNull()).withColumn("node", node)
    spreads = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
    seen = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *spreads).collect()}
    open_nodes = {}
    for k, row in seen.items():
        wanted = row["bytes"] * (nodes[k].shards // 2) / nodes[k].shards
        open_nodes[k] = {"dimension": max(DIMENSIONS, key=lambda d: row[d]), "low": 0, "below": 0, "wanted": wanted}
    for shift in range(SCALE_BITS + TIE_BITS - BIN_BITS, -1, -BIN_BITS):
        place = F.coalesce(*[F.when((F.col("node") == k) & (F.col(n["dimension"]) >= n["low"])
                                    & (F.col(n["dimension"]) < n["low"] + (1 << shift + BIN_BITS)),
                                    F.floor((F.col(n["dimension"]) - n["low"]) / (1 << shift)))
                             for k, n in open_nodes.items()], F.lit(None)) if open_nodes else None
        if place is None:
            break
        bins = (rows.withColumn("bin", place).where("bin is not null").groupBy("node", "bin")
                .agg(F.sum("size").alias("bytes")).collect())
        for k, n in open_nodes.items():
            for b in sorted((b for b in bins if b["node"] == k), key=lambda b: b["bin"]):
                n["at"] = n["low"] + (b["bin"] << shift)
                n["last"] = b["bytes"]
                if n["below"] + b["bytes"] > n["wanted"]:
                    break
                n["below"] += b["bytes"]
            n["low"] = n["at"]
    halves = []
    for k, parent in enumerate(nodes):
        left = parent.shards // 2
        n = open_nodes.get(k)
        if n and n["below"] + n["last"] - n["wanted"] < n["wanted"] - n["below"]:
            n["low"] += 1
        below = F.col(n["dimension"]) < n["low"] if n else F.lit(True)
        halves += [_Node(parent.first, left, parent.where & below),
                   _Node(parent.first + left, parent.shards - left, parent.where & ~below)]
    return halves


def shard_by_bytes(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal bytes.

    Returns one row per input row: key, size (UTF-8 bytes of the text plus 1),
    text_crc32, shard and slot, which numbers a shard's rows without gaps from
    0. Null texts have no bytes. Rows with equal texts share a shard, so a text
    repeated beyond a shard's share of bytes makes its shard larger. Other
    columns of ``docs`` are not read.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(value) + 1).cast("long").alias("size"),
                       F.char_length(value).alias("characters"), F.crc32(value).alias("text_crc32"),
                       F.shiftrightunsigned(F.xxhash64(value), 64 - TIE_BITS).alias("tie"))
    rows = store(rows.select("key", "size", "text_crc32",
                             *_coordinates(F.col("size"), F.col("characters"), F.col("tie"))), "shard-rows")
    leaves = [_Node(0, shards, F.lit(True))]
    while any(n.shards > 1 for n in leaves):
        leaves = [n for n in leaves if n.shards == 1] + _cut(rows, [n for n in leaves if n.shards > 1])
    shard = F.coalesce(*[F.when(n.where, F.lit(n.first)) for n in leaves])
    runs = max(16, rows.count() // ROWS_PER_RUN)
    placed = rows.select("key", "size", "text_crc32", shard.cast("int").alias("shard"),
                         F.pmod(F.xxhash64("key"), F.lit(runs)).alias("run"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key", "text_crc32"))
    # One row of three numbers per run of about ROWS_PER_RUN rows and shard: small enough to send to every task.
    return (placed.withColumn("number", number).join(F.broadcast(offsets), ["shard", "run"])
            .select(F.col("key").alias(key), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("number") - 1).alias("slot")))
