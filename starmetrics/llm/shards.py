"""Uniform random shuffle of a table into shards of exact sizes.

The number of rows that each source partition sends to each target block is
drawn first: a communication matrix with the law of a true shuffle, a
multivariate hypergeometric one (Sanders, 1998). Each partition then permutes
its own rows and sends that many to each block, and each block permutes what it
receives. Everything is DataFrame work; no row depends on where or how often a
task ran, because all randomness is a hash of the seed and the row.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows, texts included, that one task permutes in a target block; larger shards have several blocks.
BLOCK_ROWS = 1_000_000
# Counts further from the most likely one than this many standard deviations are never drawn (chance below 1e-30).
TAIL = 12


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _longs(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _uniform(*of: Column | int) -> Column:
    """A random number from 0 to 1 that depends on its arguments alone."""
    return F.shiftrightunsigned(F.xxhash64(*(F.lit(x) if isinstance(x, int) else x for x in of)), 11) / F.lit(float(2**53))


def hypergeometric(total: Column, good: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``drawn`` items are good, of ``total`` with ``good`` good ones, by inversion from the mode outwards."""

    def walk(p: Column, ks: Column, ratio: Callable[[Column], Column], before: Column, target: Column) -> Column:
        def step(acc: Column, k: Column) -> Column:
            return _let(
                acc["weight"] * ratio(k),
                lambda w: F.struct(
                    w.alias("weight"),
                    (acc["sum"] + w).alias("sum"),
                    F.when(acc["pick"].isNull() & (acc["sum"] + w > target), k).otherwise(acc["pick"]).alias("pick"),
                ),
            )

        start = F.struct(F.lit(1.0).alias("weight"), before.cast("double").alias("sum"), F.lit(None).cast("long").alias("pick"))
        return F.aggregate(ks, start, step)

    def pick(p: Column) -> Column:
        rest = p["total"] - p["good"] - p["drawn"]
        up = lambda k: (p["good"] - k + 1).cast("double") * (p["drawn"] - k + 1) / (k.cast("double") * (rest + k))
        down = lambda k: (k + 1).cast("double") * (rest + k + 1) / ((p["good"] - k).cast("double") * (p["drawn"] - k))
        empty = F.array().cast("array<bigint>")
        above = F.when(p["high"] > p["mode"], F.sequence(p["mode"] + 1, p["high"])).otherwise(empty)
        below = F.when(p["low"] < p["mode"], F.sequence(p["mode"] - 1, p["low"], F.lit(-1).cast("long"))).otherwise(empty)
        never, one = F.lit(float("inf")), F.lit(1.0)
        sums = F.struct(walk(p, above, up, one, never)["sum"].alias("up"), walk(p, below, down, F.lit(0.0), never)["sum"].alias("down"))
        return _let(
            sums,
            lambda s: _let(
                p["uniform"] * (s["up"] + s["down"]),
                lambda t: F.when(t < 1, p["mode"])
                .when(t < s["up"], walk(p, above, up, one, t)["pick"])
                .otherwise(F.coalesce(walk(p, below, down, s["up"], t)["pick"], p["mode"])),
            ),
        )

    def bounds(p: Column) -> Column:
        share = p["good"].cast("double") / F.greatest(p["total"], F.lit(1))
        spread = F.sqrt(p["drawn"] * share * (1 - share) * (p["total"] - p["drawn"]) / F.greatest(p["total"] - 1, F.lit(1)))
        least, most = F.greatest(F.lit(0).cast("long"), p["drawn"] + p["good"] - p["total"]), F.least(p["drawn"], p["good"])
        mode = F.floor((p["drawn"] + 1).cast("double") * (p["good"] + 1) / (p["total"] + 2))
        reach = F.ceil(spread * TAIL) + TAIL
        mode = F.greatest(least, F.least(most, mode))
        return F.struct(
            *(p[c].alias(c) for c in ("total", "good", "drawn", "uniform")),
            mode.alias("mode"),
            F.greatest(least, mode - reach).alias("low"),
            F.least(most, mode + reach).alias("high"),
        )

    given = F.struct(total.alias("total"), good.alias("good"), drawn.alias("drawn"), uniform.alias("uniform"))
    return _let(given, lambda p: _let(bounds(p), pick))


def communication_matrix(spark: SparkSession, sources: list[int], targets: list[int], seed: int) -> DataFrame:
    """Rows that each source sends to each target in a uniform shuffle: columns ``source`` and ``sent`` (one count a target).

    ``sources`` and ``targets`` are row counts with equal sums. Sources are
    split in halves again and again; each split draws how much of every target
    the left half fills, so a row of work depends on one other row only.
    """
    ends = [0]
    for n in sources:
        ends.append(ends[-1] + n)
    node = spark.range(1).select(F.lit(0).alias("a"), F.lit(len(sources)).alias("b"), _longs(targets).alias("sent"))
    until = _longs(ends)
    for _ in range((len(sources) - 1).bit_length()):
        middle = F.floor((F.col("a") + F.col("b")) / 2).cast("int")
        left_rows = until[middle] - until[F.col("a")]

        def draw(acc: Column, target: Column) -> Column:
            got = hypergeometric(acc["total"], target["n"], acc["drawn"], _uniform(seed, F.col("a"), F.col("b"), target["i"]))
            return _let(
                got,
                lambda x: F.struct(
                    (acc["total"] - target["n"]).alias("total"),
                    (acc["drawn"] - x).alias("drawn"),
                    F.concat(acc["left"], F.array(x)).alias("left"),
                ),
            )

        start = F.struct(
            (until[F.col("b")] - until[F.col("a")]).alias("total"), left_rows.alias("drawn"), F.array().cast("array<bigint>").alias("left")
        )
        numbered = F.transform("sent", lambda n, i: F.struct(n.alias("n"), i.alias("i")))
        left = F.when(F.col("b") - F.col("a") > 1, F.aggregate(numbered, start, draw)["left"])
        node = node.select("a", "b", "sent", middle.alias("m"), left.alias("left"))
        halves = F.array(
            F.struct(F.col("a"), F.col("m").alias("b"), F.col("left").alias("sent")),
            F.struct(F.col("m").alias("a"), F.col("b"), F.zip_with("sent", "left", lambda n, x: n - x).alias("sent")),
        )
        whole = F.array(F.struct("a", "b", "sent"))
        node = node.select(F.explode(F.when(F.col("left").isNull(), whole).otherwise(halves)).alias("n")).select("n.*")
    return node.select(F.col("a").alias("source"), "sent")


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 17, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every document a shard and a slot in it, all orders being equally likely.

    Returns the rows of ``docs`` with all their columns, and shard (from 0) and
    slot (from 0 without gaps), which replace columns of these names. Shards
    differ by one row at most.

    Rows are told apart by all their columns, so NULL values do not matter and
    repeated rows are dealt out like any other, though equal rows all start from
    one source partition. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    n_sources = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"))
    # Maps can be neither hashed nor compared; a digest of the row stands for it then.
    content = F.sha2(F.to_json("row"), 256) if "map<" in rows.schema.simpleString() else F.col("row")
    source = F.pmod(F.xxhash64(F.lit(seed), content), F.lit(n_sources)).cast("int").alias("source")
    sizes = {r["source"]: r["count"] for r in rows.groupBy(source).count().collect()}
    total = sum(sizes.values())
    per_shard = [total * (i + 1) // shards - total * i // shards for i in range(shards)]
    blocks = max(1, -(-max(per_shard) // block_rows))
    targets = [n * (i + 1) // blocks - n * i // blocks for n in per_shard for i in range(blocks)]
    begins = [n * i // blocks for n in per_shard for i in range(blocks)]
    matrix = communication_matrix(spark, [sizes.get(i, 0) for i in range(n_sources)], targets, seed)
    # Where the rows for each block end in the source's own random order.
    ends = F.aggregate(
        "sent",
        F.array(F.lit(0).cast("long")),
        lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)),
        lambda acc: F.slice(acc, 2, len(targets)),
    )
    matrix = matrix.select("source", ends.alias("ends"))
    at_source = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), content), content)
    at_target = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 2), content), content)
    rows = rows.select("row", source).withColumn("at", F.row_number().over(at_source) - 1).join(matrix, "source")
    rows = rows.select("row", F.size(F.filter("ends", lambda e: e <= F.col("at"))).alias("block"))
    slot = _longs(begins)[F.col("block")] + F.row_number().over(at_target) - 1
    return rows.select("row", F.floor(F.col("block") / blocks).cast("int").alias("shard"), slot.alias("slot")).select("row.*", "shard", "slot")
