"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

Vectors are cut into equal parts, and each part position has a codebook of its
own, refined in rounds that assign every part and then move each entry to the
mean of its parts. All of it is done in whole numbers, so the codes do not
depend on how the rows are spread.

The vectors are packed once into blocks that hold, for each dimension, a
dictionary of the distinct numbers and each row's place in it. A round tabulates
the squared difference of every dictionary number to all entries; the distance
of a part is then the sum of one gathered table row for each dimension.

Vectors that are null or hold null or non-finite components are left out. Of
different lengths, the missing components count as 0. Repeated rows are coded
each; an empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.llm.tables import Workspace, small_enough
from ocelot.llm.vectors import dimensions, usable, whole_numbers

BLOCK = 8192
# rows whose distances are summed at a time, so that they stay in the processor's cache
STRIPE = 1024
# whole numbers stay below this, so that squared distances of 1,000 components fit 64 bits
LARGEST = 2.0**25


class Coded(NamedTuple):
    """(vec_id, label, code, error), and the final codebooks as parts x entries x components."""

    vectors: DataFrame
    codebooks: np.ndarray


def _blocks(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors: their ids and labels, and their components as dictionary codes."""
    label = vectors.schema["label"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(first, BLOCK)
                matrix = whole_numbers(batch.column("embedding"), scale, width, LARGEST)
                found = [np.unique(column, return_inverse=True) for column in matrix.T]
                codes = np.array([places for _, places in found], np.uint16)
                row = [[0, batch.num_rows]]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.ListArray.from_arrays(*row, batch.column(c)) for c in ("vec_id", "label")],
                     pa.array([[len(values) for values, _ in found]], pa.list_(pa.int32())),
                     pa.array([np.concatenate([values for values, _ in found])], pa.list_(pa.int64())), pa.array([codes.tobytes()])],
                    ["vec_id", "label", "sizes", "numbers", "codes"])

    return vectors.mapInArrow(packed, f"vec_id array<long>, label array<{label}>, sizes array<int>, numbers array<long>, codes binary")


def _unpack(batch: pa.RecordBatch, row: int) -> tuple[list[np.ndarray], np.ndarray]:
    """A block's dictionary of each dimension, and dimensions x rows of places in them."""
    sizes = np.array(batch.column("sizes")[row].as_py())
    numbers = batch.column("numbers")[row].values.to_numpy(zero_copy_only=False)
    codes = np.frombuffer(batch.column("codes")[row].as_py(), np.uint16).reshape(len(sizes), -1)
    return np.split(numbers, np.cumsum(sizes)[:-1]), codes


def nearest_entries(dictionaries: list[np.ndarray], codes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry of ``book`` (entries x components) and its squared distance; ties go to the first."""
    furthest = max(max(abs(int(numbers.max()) - int(column.min())), abs(int(column.max()) - int(numbers.min()))) for numbers, column in zip(dictionaries, book.T, strict=True))
    kind = np.int32 if furthest**2 * len(dictionaries) < 2**31 else np.int64
    tables = [((numbers[:, None] - column) ** 2).astype(kind) for numbers, column in zip(dictionaries, book.T, strict=True)]
    rows = codes.shape[1]
    entry, distance = np.empty(rows, np.int64), np.empty(rows, np.int64)
    for first in range(0, rows, STRIPE):
        own = codes[:, first : first + STRIPE]
        total = tables[0][own[0]]
        gathered = np.empty_like(total)
        for table, places in zip(tables[1:], own[1:], strict=True):
            np.take(table, places, axis=0, out=gathered, mode="clip")
            total += gathered
        best = total.argmin(axis=1)
        entry[first : first + STRIPE] = best
        distance[first : first + STRIPE] = total[np.arange(len(best)), best]
    return entry, distance


def _refined(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; an entry without parts stays."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last column counts the parts of each entry
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                dictionaries, codes = _unpack(batch, row)
                for part in range(parts):
                    own = slice(part * width, (part + 1) * width)
                    entry, _ = nearest_entries(dictionaries[own], codes[own], books[part])
                    total[part, :, width] += np.bincount(entry, minlength=entries)
                    for k, (numbers, places) in enumerate(zip(dictionaries[own], codes[own], strict=True)):
                        # a block's sums stay far below 2 ** 53, where floats are exact
                        total[part, :, k] += np.bincount(entry, numbers[places], entries).astype(np.int64)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    # one number for each codebook component, however many vectors there are
    sums = blocks.select("sizes", "numbers", "codes").mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((parts, entries, width + 1), np.int64)
    total.ravel()[sums["place"].to_numpy()] = sums["total"].to_numpy()
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, work: Workspace, scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> Coded:
    """Codes of ``parts`` bytes for vectors (vec_id, embedding, label), whose components count as floor(scale * x).

    The codebooks start as the parts of the ``entries`` vectors (256 at most) with the
    smallest ids. ``error`` is the squared distance between a vector and the entries of its code.
    """
    vectors = usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    width = -(-dimensions(vectors) // parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    start = whole_numbers(first["embedding"].combine_chunks(), scale, width * parts, LARGEST)
    books = start.reshape(len(start), parts, width).transpose(1, 0, 2)
    blocks = work.keep(_blocks(vectors, scale, width * parts))
    for _ in range(rounds if books.size else 0):
        books = _refined(blocks, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dictionaries, codes = _unpack(batch, row)
                found = [nearest_entries(dictionaries[p * width : (p + 1) * width], codes[p * width : (p + 1) * width], books[p]) for p in range(parts)]
                code = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                error = np.sum([distance for _, distance in found], axis=0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id")[row].values, batch.column("label")[row].values, pa.array([x.tobytes() for x in code], pa.binary()), pa.array(error)],
                    ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return Coded(blocks.mapInArrow(coded, f"vec_id long, label {label}, code binary, error long"), books)


def with_label_error(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the summed error of all vectors with the same label; those without one count together."""
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(small_enough(totals), F.col("label").eqNullSafe(F.col("same"))).drop("same")
