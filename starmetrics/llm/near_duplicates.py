"""Near-duplicate documents: an exact Jaccard self-join over word shingles.

Candidates come from PartEnum signatures (Arasu, Ganti and Kaushik, 2006). The
hash range of shingles is cut into parts, and parts into thirds. Two sets whose
sizes lie in one band and that are similar enough differ in so few shingles that
in some part at most one third differs, so one of the three pairs of thirds is
equal in both and gives both the same signature. Some parts more than needed
allow each set to leave out its emptiest ones. No similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.components import connected_components
from starmetrics.llm.words import in_parts, mix, shingle_sets

# Largest set of a band over the largest of the band below.
BAND_RATIO = 1.25
# Share of its parts that each set leaves out: those with the fewest shingles,
# which many unlike sets have in common. Twice as many parts are added for it.
LEFT_OUT = 0.1
# Shingles that one comparison block holds in a task's memory.
BLOCK_SHINGLES = 1_000_000


def _set_key(s: np.ndarray) -> int:
    """One number for a whole set, as a signed 64-bit integer."""
    return int(mix(mix(s).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(s))).view(np.int64)[0])


def _int_bounds(largest: int) -> np.ndarray:
    """The largest set size of each band, up to the band that holds ``largest``."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * BAND_RATIO)))
    return np.array(bounds)


def signatures(s: np.ndarray, percent: int, bounds: np.ndarray) -> np.ndarray:
    """The signatures of one sorted shingle set for links of ``percent`` similarity or more."""
    n, out = len(s), []
    if n == 0:
        return np.empty(0, dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(s ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)))
    # A partner may be smaller by the similarity, so its band is searched too.
    for band in range(np.searchsorted(bounds, -(-percent * n // 100)), np.searchsorted(bounds, n) + 1):
        top = int(bounds[band])
        differing = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        if differing == 0:  # only equal sets link here, and those share their key already
            continue
        parts = differing // 2 + 1
        left_out = int(parts * LEFT_OUT)
        parts += 2 * left_out
        cuts = (np.arange(1, 3 * parts) * (2.0**64 / (3 * parts))).astype(np.uint64)
        at = np.concatenate(([0], np.searchsorted(s, cuts), [n]))
        third, count = (sums[at[1:]] - sums[at[:-1]]).reshape(parts, 3), np.diff(at).reshape(parts, 3)
        pair = third.sum(axis=1, keepdims=True, dtype=np.uint64) - third
        fewest = (count.sum(axis=1) - count.max(axis=1)) * (n + 1) + count.sum(axis=1)
        kept = np.argpartition(fewest, left_out)[left_out:]
        place = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(band << 40)
        out.append(mix(pair + mix(place + np.uint64(1)))[kept].ravel())
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def shingle_set_keys(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: doc_id, n_shingles and set_key, equal for equal shingle sets and NULL for empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = shingle_sets(batch.column("text"), shingle_words)
            keys = [_set_key(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "n_shingles", "set_key"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key long")


def _sharing_sets(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Sets that share a signature, as set_key and hub: the smallest key among those that share it.

    Any two similar sets meet under at least one hub. Signatures cross the
    shuffle as packed arrays, one row per bucket of the signature range, and
    equal sets of a batch send theirs once.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 8 * partitions

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = {_set_key(s): s for s in shingle_sets(batch.column("text"), shingle_words) if len(s)}
            if not sets:
                continue
            bounds = _int_bounds(max(map(len, sets.values())))
            found = [signatures(s, percent, bounds) for s in sets.values()]
            owner = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(x) for x in found])
            signature = np.concatenate(found)
            bucket = ((signature >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            low, owner = signature[order].astype(np.uint32), owner[order]
            full = np.flatnonzero(np.diff(ends))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(full, pa.int32()),
                    pa.array([low[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary()),
                    pa.array([owner[ends[i] : ends[i + 1]].tobytes() for i in full], pa.binary()),
                ],
                ["bucket", "signatures", "owners"],
            )

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[bytes, bytes]]] = {}
        for batch in batches:
            for bucket, signature, owner in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault(bucket, []).append((signature, owner))
        for rows in held.values():
            signature = np.frombuffer(b"".join(r[0] for r in rows), np.uint32)
            owner = np.frombuffer(b"".join(r[1] for r in rows), np.int64)
            order = np.argsort(signature, kind="stable")
            signature, owner = signature[order], owner[order]
            start = np.flatnonzero(np.concatenate(([True], signature[1:] != signature[:-1])))
            hub = np.repeat(np.minimum.reduceat(owner, start), np.diff(np.append(start, len(owner))))
            differs = np.add.reduceat((owner != hub).astype(np.int64), start) > 0
            shared = np.repeat(differs, np.diff(np.append(start, len(owner))))
            pairs = np.unique(np.stack((owner[shared], hub[shared])), axis=1) if shared.any() else np.empty((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["set_key", "hub"])

    packed = docs.select("text").mapInArrow(emit, "bucket int, signatures binary, owners binary")
    return packed.repartition(partitions, "bucket").mapInArrow(group, "set_key long, hub long").distinct()


def _in_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Split hubs with more shingles than a block holds: each member meets every block of its hub once."""
    size = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("n_blocks")).cast("int")
    return (
        members.join(size, "hub")
        .withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("hub", F.least("own", "with").alias("x"), F.greatest("own", "with").alias("y"), "set_key", "doc_id")
    )


def linked_rows(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the given sets as all their links of ``percent`` similarity or more would.

    Sets are compared through what sets them apart from the first one, which is
    little where they are near copies. Links inside a joined group are left out.
    """
    size = np.array([len(s) for s in sets])
    apart = [np.setxor1d(s, sets[0], assume_unique=True) for s in sets]
    n_apart = np.array([len(x) for x in apart])
    ends = np.concatenate(([0], np.cumsum(n_apart)))
    values, owner = np.concatenate(apart), np.repeat(np.arange(len(sets)), n_apart)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.empty(0, np.int64)
    first = np.repeat(start, np.diff(np.append(start, len(values))))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        at = place[ends[i] : ends[i + 1]]
        before = at - first[at]  # earlier sets that hold the same value stand right before it
        jump = np.repeat(first[at] - np.concatenate(([0], np.cumsum(before)[:-1])), before) if len(at) else at
        common = np.bincount(owner[jump + np.arange(len(jump))], minlength=i)[:i]
        both = size[i] + size[:i]
        shared = (both - (n_apart[i] + n_apart[:i] - 2 * common)) // 2
        for j in np.flatnonzero(100 * shared >= percent * (both - shared)):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _verified_links(docs: DataFrame, blocks: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compare the sets of every block and return the links that join them, as pairs of doc_id."""

    def compare(rows: dict[int, tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
        ids, sets = [r[0] for r in rows.values()], [r[1] for r in rows.values()]
        return [(ids[i], ids[j]) for i, j in linked_rows(sets, percent)] if len(rows) > 1 else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, {}
        for batch in in_parts(batches):
            links = []
            columns = [batch.column(c).to_pylist() for c in ("hub", "x", "y", "set_key", "doc_id")]
            for *here, key, doc_id, s in zip(*columns, shingle_sets(batch.column("text"), shingle_words)):
                if here != block:
                    links += compare(held)
                    block, held = here, {}
                if key == _set_key(s):  # another text under a repeated id is not the one meant
                    held[key] = doc_id, s
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
        links = compare(held)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.select("doc_id", "text")
        .join(blocks, "doc_id")
        .repartition(partitions, "hub", "x", "y")
        .sortWithinPartitions("hub", "x", "y")
        .mapInArrow(run, "a long, b long")
    )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Group documents that are linked, directly or through others, by their shingle sets.

    Two documents link when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is ``percent`` per cent or more. Words are
    runs of anything but ASCII white space, with A-Z taken as a-z; a text with
    fewer words is one shingle. Returns doc_id, n_shingles and component_id, the
    smallest doc_id of the group, for every row of ``docs`` (columns doc_id and
    text; others are ignored).

    NULL and empty texts have no shingles and stand alone. Repeated rows are
    equal sets and share a group; a row without doc_id takes the group of an
    equal set that has one, else NULL. An empty table gives an empty result.
    Equal sets are merged before anything is compared, and a hub that very many
    sets share is compared in blocks of ``block_shingles``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = shingle_set_keys(docs, shingle_words).checkpoint()
    classes = (
        sets.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"))
    )
    members = _sharing_sets(docs, shingle_words, percent).join(classes.withColumnRenamed("class_id", "doc_id"), "set_key")
    blocks = _in_blocks(members.where("doc_id is not null").checkpoint(), block_shingles)
    components = connected_components(_verified_links(docs, blocks, shingle_words, percent))
    return (
        sets.join(classes.drop("n_shingles"), "set_key", "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
    )
