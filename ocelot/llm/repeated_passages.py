"""Removal of repeated passages with a logarithmic family of suffix arrays.

A byte goes if it lies in a passage of ``LENGTH`` bytes that also starts in a
document with a smaller id; passages never cross documents, and are judged on
the texts as given.

1. Every passage is filed under one short string inside it, the one of lowest
   hash (its anchor). Equal passages have equal anchors, and neighbouring
   passages mostly share one. Anchors that only one document has are dropped
   after an exchange of 4 bytes for each.
2. Around the other anchors, each document's text goes to the task that owns
   the anchor, equal pieces of text once for each source task.
3. There, pieces enter in the order of their first documents, in batches; in all
   later documents a piece is repeated as a whole. Each batch gets a suffix array
   of its passages, which is merge-scanned against the arrays of
   earlier batches (levels) for the first document with the same passage. Then
   it becomes a level itself, and levels of about equal size are merged, so that
   their number grows with the logarithm of the text.
4. The repeated stretches return to their documents and are cut out.

Null and empty texts have nothing to remove. Of equal texts of ``LENGTH`` bytes
and more, the first stays and the others lose everything. Extra columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.llm.packed import pack, rows, unpack
from ocelot.llm.tables import shuffle_partitions
from ocelot.llm.text_arrays import Chunk, chunks, mix, span_hashes

LENGTH, ANCHOR = 50, 16
BATCH = 1 << 18

ANCHORS = pa.schema({"part": pa.int32(), "buckets": pa.binary(), "docs": pa.binary(), "counts": pa.binary(), "labels": pa.binary()})
SHARED = pa.schema({"bucket": pa.int32(), "docs": pa.binary(), "labels": pa.binary()})
PIECES = pa.schema({"part": pa.int32(), "bucket": pa.int32(), "data": pa.binary(), "sizes": pa.binary(), "which": pa.binary(), "docs": pa.binary(), "starts": pa.binary()})
SPANS = pa.schema({"bucket": pa.int32(), "docs": pa.binary(), "begins": pa.binary(), "ends": pa.binary()})


class Runs(NamedTuple):
    """Runs of neighbouring passages with one anchor: row, first passage, end of the last one, anchor's hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def anchored_runs(chunk: Chunk) -> Runs:
    """All passages of a chunk by anchor."""
    data, n = chunk.data, len(chunk.data) - LENGTH + 1
    if n <= 0:
        return Runs(*(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64)))
    eight = np.ndarray((len(data) - 7,), np.uint64, data.tobytes(), strides=(1,))
    hashes = mix(eight[:-8] * np.uint64(0x9FB21C651E98DF25) + (eight[8:] ^ (eight[8:] >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93))
    bits = np.uint64(max(len(data).bit_length(), 1))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    width, span = LENGTH - ANCHOR + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    sizes = np.diff(chunk.offsets)
    whole = np.repeat(chunk.offsets[1:], sizes)[:n] - np.arange(n) >= LENGTH
    at = np.flatnonzero(whole)
    anchor = (least[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(first) else first
    start = at[first]
    return Runs(np.searchsorted(chunk.offsets, start, "right") - 1, start, at[last] + LENGTH, hashes[anchor[first]])


def owner(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The task of each anchor, by the lower half of its hash: anchors were chosen for a low upper half."""
    return ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def label(hashes: np.ndarray) -> np.ndarray:
    """A short name of each anchor among those of its task.

    Two anchors with one label only make a task look at text that no other document has.
    """
    return (mix(hashes) >> np.uint64(32)).astype(np.uint32)


class Levels:
    """Suffix arrays of growing size: sorted passages, each with the first document that has it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def first(self, passages: np.ndarray) -> np.ndarray:
        """The first document with each of some sorted passages, or the largest number."""
        found = np.full(len(passages), np.iinfo(np.int64).max)
        for known, docs in self.levels:
            at = np.minimum(np.searchsorted(known, passages), len(known) - 1)
            found = np.where(known[at] == passages, np.minimum(found, docs[at]), found)
        return found

    def add(self, passages: np.ndarray, docs: np.ndarray) -> None:
        """Take in sorted distinct passages; levels that are not twice as large as the next are merged."""
        while self.levels and len(self.levels[-1][0]) < 2 * len(passages):
            known, before = self.levels.pop()
            passages, docs = sorted_distinct(np.concatenate((known, passages)), np.concatenate((before, docs)))[:2]
        self.levels.append((passages, docs))


def sorted_distinct(passages: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct passages in order, the smallest document of each, and each passage's place among them."""
    order = np.argsort(passages, kind="stable")
    ordered = passages[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    begins, place = np.flatnonzero(new), np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[begins], np.minimum.reduceat(docs[order], begins), place


def repeated(data: np.ndarray, sizes: np.ndarray, which: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(occurrence, begin, end) of the stretches that an earlier document has too.

    The pieces of text are ``sizes`` long and lie one after the other in
    ``data``; occurrence k puts piece ``which[k]`` at ``starts[k]`` of ``docs[k]``.
    """
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    hashes = []
    for low in range(0, len(sizes), 1 << 14):
        own = offsets[low : low + (1 << 14) + 1]
        hashes.append(span_hashes(data[own[0] : own[-1]], own[:-1] - own[0], own[1:] - own[0]))
    _, example, same = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    piece = same[which]
    home = np.full(len(example), np.iinfo(np.int64).max)
    np.minimum.at(home, piece, docs)
    later = np.flatnonzero(docs > home[piece])
    found = [(later, starts[later], starts[later] + sizes[example[piece[later]]])]

    # only a piece's first document may have the passages of yet another piece before it
    initial = np.flatnonzero(docs == home[piece])
    initial = initial[np.argsort(piece[initial], kind="stable")]
    bounds = np.searchsorted(piece[initial], np.arange(len(example) + 1))
    by_home = np.argsort(home, kind="stable")
    load = np.cumsum(sizes[example[by_home]] - LENGTH + 1)
    levels, low = Levels(), 0
    while low < len(by_home):
        high = int(np.searchsorted(load, (load[low - 1] if low else 0) + BATCH, "right"))
        high = int(np.searchsorted(home[by_home], home[by_home[min(max(high, low + 1), len(by_home)) - 1]], "right"))
        batch, low = by_home[low:high], high
        count = sizes[example[batch]] - LENGTH + 1
        owner_of, offset = np.repeat(np.arange(len(batch)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = offsets[example[batch]][owner_of] + offset
        passages = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]).view(f"S{LENGTH}").reshape(-1)
        distinct, least, place = sorted_distinct(passages, home[batch][owner_of])
        hit = np.minimum(least, levels.first(distinct))[place] < home[batch][owner_of]
        levels.add(distinct, least)
        edge = np.ones(len(hit), bool)
        edge[1:] = (hit[1:] != hit[:-1]) | (offset[1:] == 0)
        runs = np.flatnonzero(edge)
        length = np.diff(np.append(runs, len(hit)))
        runs, length = runs[hit[runs]], length[hit[runs]]
        mine = batch[owner_of[runs]]
        times = bounds[mine + 1] - bounds[mine]
        occurrence = initial[np.arange(times.sum()) + np.repeat(bounds[mine] - (np.cumsum(times) - times), times)]
        begins = starts[occurrence] + np.repeat(offset[runs], times)
        found.append((occurrence, begins, begins + np.repeat(length, times) + LENGTH - 1))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _layout(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows by id, and where each begins if their bytes follow each other in it.

    Rows of one id go by their text, as they arrive in any order.
    """
    ids = table["doc_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    same = ids[order][1:] == ids[order][:-1]
    if same.any():
        at = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
        again = order[at]
        keys = list(zip(ids[again].tolist(), table["text"].take(pa.array(again)).fill_null("").to_pylist(), strict=True))
        order[at] = again[sorted(range(len(keys)), key=keys.__getitem__)]
    size = pc.binary_length(table["text"]).fill_null(0).to_numpy().astype(np.int64)[order]
    return order, np.cumsum(size) - size


def remove_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (stretches removed), kept (the remaining bytes).

    With ``whole_characters``, a character goes only if all of its bytes do, so
    that what is kept is valid text. Null texts are empty. Rows of one id are one
    document in several texts: each loses what documents with smaller ids have, and
    nothing to the others. A document without an id stays whole and takes nothing
    from others.
    """
    # small shares: a task holds its passages in memory
    parts = 4 * shuffle_partitions(documents.sparkSession)
    buckets = parts // 4
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"))
    nameless, texts = texts.where("doc_id is null"), texts.where("doc_id is not null")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, homes = batch.column("doc_id").to_numpy(), batch.column("bucket").to_numpy()
            row, value = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for chunk in chunks(batch.column("text"), 1 << 20):
                runs = anchored_runs(chunk)
                row.append(runs.row + chunk.first)
                value.append(runs.hash)
            row, value = np.concatenate(row), np.concatenate(value)
            order = np.lexsort((value, row))
            row, value = row[order], value[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
            row, value = row[new], value[new]
            found = []
            for part, own in pack(owner(value, parts), parts, row=row, value=value):
                mine, counts = np.unique(own["row"], return_counts=True)
                found.append({"part": part, "buckets": homes[mine].astype(np.int32), "docs": docs[mine], "counts": counts.astype(np.int32), "labels": label(own["value"])})
            yield rows(ANCHORS, found)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list] = {"buckets": [], "docs": [], "counts": [], "labels": []}
        for batch in batches:
            for name, kind in (("buckets", np.int32), ("docs", np.int64), ("counts", np.int32), ("labels", np.uint32)):
                columns[name] += unpack(batch.column(name), kind)
        if columns["docs"]:
            homes, docs, counts, labels = map(np.concatenate, columns.values())
            ordered = np.sort(labels)
            often = ordered[1:][ordered[1:] == ordered[:-1]]
            at = np.minimum(np.searchsorted(often, labels), max(len(often) - 1, 0))
            keep = often[at] == labels if len(often) else np.zeros(len(labels), bool)
            yield rows(SHARED, [{"bucket": bucket, **own} for bucket, own in pack(np.repeat(homes, counts)[keep], buckets, docs=np.repeat(docs, counts)[keep], labels=labels[keep])])

    def pieces(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = left["doc_id"].to_numpy()
        found = []
        if len(left) and len(right):
            order, position = _layout(left)
            before = np.zeros(len(ids), np.int64)  # bytes of the same id's earlier rows
            before[order] = position - position[np.searchsorted(ids[order], ids[order])]
            docs, labels = (np.concatenate(unpack(right[name], kind)) for name, kind in (("docs", np.int64), ("labels", np.uint32)))
            wanted = np.sort(labels ^ mix(docs.astype(np.uint64)))
            collected = []
            for chunk in chunks(left["text"], 1 << 20):
                runs = anchored_runs(chunk)
                own = ids[chunk.first + runs.row]
                keys = label(runs.hash) ^ mix(own.astype(np.uint64))
                keep = wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys
                start, end = runs.start[keep], runs.end[keep]
                content, which, same = np.unique(span_hashes(chunk.data, start, end), return_index=True, return_inverse=True)
                collected.append((chunk, start, end, which, same, own[keep], start - chunk.offsets[runs.row[keep]] + before[chunk.first + runs.row[keep]], owner(runs.hash[keep], parts)))
            for chunk, start, end, which, same, own, begin, part in collected:
                for number, mine in pack(part, parts, same=same, own=own, begin=begin):
                    kinds, place = np.unique(mine["same"], return_inverse=True)
                    first = which[kinds]
                    size = end[first] - start[first]
                    at = np.arange(size.sum()) + np.repeat(start[first] - (np.cumsum(size) - size), size)
                    found.append({"part": number, "bucket": left["bucket"][0].as_py(), "data": pa.compress(chunk.data[at], "zstd", asbytes=True), "sizes": size.astype(np.int32), "which": place.astype(np.int32), "docs": mine["own"], "starts": mine["begin"]})
        return pa.Table.from_batches([rows(PIECES, found)])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns: dict[str, list] = {"data": [], "sizes": [], "which": [], "docs": [], "starts": []}
        homes: list[int] = []
        for batch in batches:
            homes += batch.column("bucket").to_pylist()
            for packed, size in zip(batch.column("data"), unpack(batch.column("sizes"), np.int32), strict=True):
                columns["data"].append(np.frombuffer(pa.decompress(packed.as_py(), int(size.sum()), "zstd"), np.uint8))
            for name, kind in (("sizes", np.int32), ("which", np.int32), ("docs", np.int64), ("starts", np.int64)):
                columns[name] += unpack(batch.column(name), kind)
        if homes:
            before = np.cumsum([0, *map(len, columns["sizes"])])
            home = np.repeat(homes, list(map(len, columns["docs"])))
            columns["which"] = [own.astype(np.int64) + first for own, first in zip(columns["which"], before, strict=False)]
            data, sizes, which, docs, starts = map(np.concatenate, columns.values())
            occurrence, begin, end = repeated(data, sizes.astype(np.int64), which, docs, starts)
            yield rows(SPANS, [{"bucket": bucket, **own} for bucket, own in pack(home[occurrence], buckets, docs=docs[occurrence], begins=begin, ends=end)])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = left["doc_id"].to_numpy()
        row, begins, ends = (np.concatenate([np.zeros(0, np.int64), *unpack(right[name], np.int64)]) for name in ("docs", "begins", "ends"))
        if len(row):
            order, position = _layout(left)
            at = position[np.searchsorted(ids[order], row)] + begins
            place = np.searchsorted(position, at, "right") - 1
            row, begins, ends = order[place], at - position[place], at - position[place] + ends - begins
        order = np.argsort(row, kind="stable")
        row, begins, ends = row[order], begins[order], ends[order]
        out = []
        for chunk in chunks(left["text"], 1 << 20):
            low, high = np.searchsorted(row, (chunk.first, chunk.last))
            base = chunk.offsets[row[low:high] - chunk.first]
            size = len(chunk.data) + 1
            depth = np.bincount(base + begins[low:high], minlength=size) - np.bincount(base + ends[low:high], minlength=size)
            gone = np.cumsum(depth)[:-1] > 0
            if whole_characters and len(gone):
                leads = np.flatnonzero((chunk.data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, leads), np.diff(np.append(leads, len(gone))))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            heads = chunk.offsets[:-1][chunk.offsets[:-1] < len(gone)]
            opens[heads] = gone[heads]
            removed, spans = (np.concatenate(([0], np.cumsum(x)))[chunk.offsets] for x in (gone, opens))
            kept = chunk.data[~gone]
            bounds = chunk.offsets - removed
            texts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(kept)]).cast(pa.binary())
            out.append(pa.RecordBatch.from_arrays([pa.array(ids[chunk.first : chunk.last]), pa.array(np.diff(chunk.offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans)), texts], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]))
        return pa.Table.from_batches(out, pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}))

    def kinds(schema: pa.Schema) -> str:
        return ", ".join(f"{field.name} {'int' if field.type == pa.int32() else 'binary'}" for field in schema)

    by_home = texts.groupBy("bucket")
    common = texts.mapInArrow(anchors, kinds(ANCHORS)).repartitionById(parts, F.col("part")).mapInArrow(shared, kinds(SHARED))
    filed = by_home.cogroup(common.groupBy("bucket")).applyInArrow(pieces, kinds(PIECES))
    spans = filed.repartitionById(parts, F.col("part")).mapInArrow(searched, kinds(SPANS))
    whole = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    untouched = nameless.select("doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), whole.alias("kept"))
    return by_home.cogroup(spans.groupBy("bucket")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(untouched)
