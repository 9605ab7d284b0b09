"""Near-duplicate documents by SuperMinHash signatures, banding and union-find.

Two documents are linked when the Jaccard similarity of their sets of distinct
five-word shingles is 0.75 or more; a group is a connected component of links.

1. Each document gets a SuperMinHash signature: every shingle draws its own
   random permutation of the signature's slots and claims them rank by rank, so
   a slot's value is the lowest rank (plus a random fraction) any shingle
   reached it with. Ranks are handed out for all shingles at once and stop as
   soon as every slot is taken.
2. Documents with equal shingle sets are one text from here on.
3. Signatures are cut into bands; texts that agree on a band share a bucket.
   A pair at the threshold shares no bucket with a chance of 2e-5.
4. Buckets with the same smallest document are joined into one group of
   candidates. Within a group all texts are compared on their full shingle
   sets, block by block; only links that connect something new leave a task.
5. Union-find turns the links into components.

Rows: a null or empty text, or one without words, has no shingles and links
with nothing. Fewer than five words count as one shingle. Repeated texts are
linked. Extra columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.llm.components import connected_components
from ocelot.llm.tables import Workspace, small_enough
from ocelot.llm.text_arrays import chunks, mix, shingles, words

BANDS, ROWS = 40, 5
# texts in one block of a candidate group
BLOCK = 256
FRACTION = 22


def signatures(hashes: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures (one row per set) of sets of 64-bit hashes.

    A value holds the rank in its upper bits and a random fraction below. The
    permutations are Fisher-Yates shuffles, of which only the swaps are kept.
    """
    rows = len(offsets) - 1
    out = np.full((rows, slots), np.iinfo(np.uint32).max, np.uint32)
    flat = out.reshape(-1)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    swaps: list[np.ndarray] = []
    for rank in range(slots):
        if not len(row):
            break
        drawn = mix(hashes + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        swap = rank + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank) >> np.uint64(32)).astype(np.int64)
        slot = swap.copy()
        for k in range(rank - 1, -1, -1):
            slot[swaps[k] == slot] = k
        np.minimum.at(flat, row * slots + slot, (drawn >> np.uint64(64 - FRACTION)).astype(np.uint32) + np.uint32(rank << FRACTION))
        swaps.append(swap)
        if rank < 8 or rank % 8 == 0:
            open_rows = out.max(axis=1) >= (rank + 1) << FRACTION
            left = open_rows[row]
            if not left.all():
                row, hashes, swaps = row[left], hashes[left], [s[left] for s in swaps]
    return out


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band; the band's number is part of it."""
    factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    cut = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    return mix((cut * factors).sum(axis=2, dtype=np.uint64) + mix(np.arange(bands, dtype=np.uint64) + np.uint64(77)))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text"), 1 << 20):
            sets, offsets = shingles(words(chunk), chunk.last - chunk.first)
            keys = band_keys(signatures(sets, offsets, BANDS * ROWS), BANDS, ROWS).view(np.int64)
            sizes = np.diff(offsets)
            sums = [np.concatenate(([0], np.cumsum(mix(sets ^ np.uint64(salt)), dtype=np.uint64))).astype(np.uint64) for salt in (1, 2)]
            ends = [pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums]
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[chunk.first : chunk.last], pa.array(sizes), *ends, bands], ["doc_id", "n_shingles", "low", "high", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            sets, offsets = shingles(words(chunk), chunk.last - chunk.first)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets * 8), pa.py_buffer(sets)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[chunk.first : chunk.last], packed.cast(pa.binary())], ["doc_id", "shingles"])


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the smallest index it is connected to by links among ``sets``.

    Intersection sizes come from products of the set-by-shingle matrix, over
    the shingles that at least two sets hold.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner, found = np.repeat(np.arange(n), sizes), np.concatenate(sets)
    order = np.argsort(found)
    found, owner = found[order], owner[order]
    begins = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    times = np.diff(np.append(begins, len(found)))
    column = np.repeat(np.cumsum(times > 1) - 1, times)
    often = np.repeat(times > 1, times)
    column, owner = column[often], owner[often]
    shared = np.zeros((n, n), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        holds = np.zeros((n, 4096), np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        shared += holds @ holds.T
    link = 100 * shared >= 75 * (sizes[:, None] + sizes[None, :] - shared)
    np.fill_diagonal(link, True)
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label
        label = np.where(link, label[None, :], n).min(axis=1)
    return label


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, ids, sets = None, [], []

    def done() -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            members = np.array(ids)
            yield pa.RecordBatch.from_arrays([pa.array(members), pa.array(members[linked(sets)])], ["a", "b"])

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("pivot", "i", "j", "b")]
        for *key, b, held in zip(*columns, batch.column("shingles"), strict=True):
            if key != group:
                yield from done()
                group, ids, sets = key, [], []
            ids.append(b)
            sets.append(np.frombuffer(held.as_py(), np.uint64))
    yield from done()


def links_within(groups: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """Links (a, b) that connect all similar texts of each group (columns pivot, b).

    A group is cut into blocks of about ``BLOCK`` texts and every pair of
    blocks is one unit of work, so large groups spread over tasks.
    """
    blocks = groups.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    own, other = F.pmod(F.xxhash64("b"), "n").cast("int"), F.col("other")
    placed = groups.join(blocks, "pivot").select("pivot", "b", "n", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
    placed = placed.where("n = 1 or own <> other").select("pivot", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), "b")
    held = small_enough(work.keep(placed)).join(sets.withColumnRenamed("doc_id", "b"), "b")
    return held.select("pivot", "i", "j", "b", "shingles").repartition("pivot", "i", "j").sortWithinPartitions("pivot", "i", "j").mapInArrow(_links, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id of its group), kept (is it that one?)."""
    work = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = work.keep(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, low long, high long, bands array<long>"))
    same = ["n_shingles", "low", "high"]
    equal = work.keep(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")))

    entries = sketches.join(small_enough(equal.select(F.col("first").alias("doc_id"))), "doc_id", "left_semi").select(F.col("doc_id").alias("b"), F.explode("bands").alias("key"))
    buckets = entries.groupBy("key").agg(F.min("b").alias("pivot"), F.max("b").alias("last")).where("pivot <> last")
    groups = work.keep(entries.join(buckets, "key").select("pivot", "b").distinct())
    candidates = work.keep(groups.select(F.col("b").alias("doc_id")).distinct())
    sets = work.keep(texts.join(small_enough(candidates), "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary"))
    component = connected_components(links_within(groups, sets, work), work)

    found = equal.join(component.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    result = sketches.select("doc_id", *same).join(found, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return work.finish(result.withColumn("kept", F.col("doc_id") == F.col("component_id")))
