"""Whitening of vectors along their main directions, each distinct vector once.

Vectors are rounded down to whole numbers and grouped, so that equal ones are
worked on once, however many rows hold them. The covariance of the distinct
vectors is a sum of centred matrix products, one for each task, in which a vector weighs
1 or as often as it occurs. Each distinct vector is projected on the covariance's
largest eigenvectors, scaled to variance 1, and joined back to its rows. The few
vectors that many rows share are broadcast, so no task gets all rows of one vector.

Vectors that are null or hold null or non-finite components are left out. Of
different lengths, the missing components count as 0. Repeated rows stay; an
empty table gives no rows. A component without variance has a null value.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.llm.tables import Workspace
from ocelot.llm.vectors import dimensions, usable, whole_numbers

# a vector held by at least one of this many rows is common; there are no more common vectors than that
COMMON = 1000


class Fit(NamedTuple):
    """The weight and sums of the fit vectors, the directions (dimensions x components) and each one's share of the variance."""

    weight: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def _packed(vectors: DataFrame, scale: int, width: int) -> DataFrame:
    """(vec_id, x): the whole-number vector as bytes, the same for equal vectors of any length.

    The first byte is the size of a number; zeros at the end are left out.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = whole_numbers(batch.column("embedding"), scale, width)
            short = np.abs(matrix).max(axis=1, initial=0) < 2**15
            keys = [b"\2" + row.tobytes().rstrip(b"\0") if fits else b"\x08" + whole.tobytes().rstrip(b"\0") for fits, row, whole in zip(short, matrix.astype("<i2"), matrix, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(keys, pa.binary())], ["vec_id", "x"])

    return vectors.mapInArrow(packed, "vec_id long, x binary")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    keys = column.to_pylist()
    matrix = np.empty((len(keys), width), np.int64)
    for row, key in zip(matrix, keys, strict=True):
        row[:] = np.frombuffer(key[1:].ljust(width * key[0], b"\0"), f"<i{key[0]}")
    return matrix


def _total(distinct: DataFrame, width: int, product) -> np.ndarray:
    """The sum over all batches of the array that ``product`` makes of a matrix and its weights."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + product(_matrix(batch.column("x"), width), batch.column("weight").to_numpy())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(np.size(total))), pa.array(np.ravel(total).astype(kind))], ["place", "total"])

    sample = product(np.zeros((1, width), np.int64), np.ones(1, np.int64))
    kind = sample.dtype
    parts = distinct.select("x", "weight").mapInArrow(summed, f"place long, total {'long' if kind == np.int64 else 'double'}")
    sums = parts.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(sample.size, kind)
    total[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return total.reshape(sample.shape)


def fit(distinct: DataFrame, width: int, components: int) -> Fit:
    """Main directions of distinct vectors (x, weight), scaled so that projections have variance 1."""
    sums = _total(distinct, width, lambda x, weight: np.append(weight @ x, weight.sum()))
    weight, sums = int(sums[-1]), sums[:-1]
    mean = sums / max(weight, 1)
    covariance = _total(distinct, width, lambda x, w: (x - mean).T @ ((x - mean) * w[:, None])) / max(weight, 1)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    whole = float(np.trace(covariance))
    flat = values <= whole * 1e-12
    return Fit(weight, sums, axes / np.sqrt(np.where(flat, np.nan, values)), np.where(flat, 0.0, values / (whole or 1.0)))


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """The largest absolute entry of the covariance of ``values`` minus the identity; components without values are left out."""
    w, each = F.col("weight"), [F.col("values")[k] for k in range(components)]
    means = whitened.agg(*[F.sum(w * x) / F.sum(w) for x in each]).first() if each else []
    kept = [(x - F.lit(mean), k) for k, (x, mean) in enumerate(zip(each, means, strict=True)) if mean is not None]
    gaps = [F.abs(F.sum(w * x * y) / F.sum(w) - float(i == j)) for x, i in kept for y, j in kept if i <= j]
    return max(whitened.agg(*gaps).first()) if gaps else None


def whiten(vectors: DataFrame, work: Workspace, scale: int = 256, components: int = 4, count_copies: bool = False) -> DataFrame:
    """Each vector's place along the main directions, for vectors (vec_id, embedding) whose components count as floor(scale * x).

    One row for each vector and component: vec_id, component (from 1), n (the
    fit's total weight), deviation (exact squared distance of n * x from the
    sum of the fit vectors, decimal), whitened, explained (the component's share
    of the variance) and identity_error (how far the covariance of the fit's
    whitened values is from the identity). With ``count_copies`` a vector weighs as
    often as it occurs, else 1.
    """
    vectors = usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    width = dimensions(vectors)
    components = min(components, width)
    packed = _packed(vectors, scale, width)
    distinct = work.keep(packed.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", F.col("copies") if count_copies else F.lit(1).cast("long")))
    # a digest stands for the whole vector from here on
    digest = F.unhex(F.sha2("x", 256)).alias("digest")
    rows = work.keep(packed.select("vec_id", digest))
    found = fit(distinct, width, components)
    n, sums = found.weight, found.sums.astype(object)
    middle = int(sums @ sums) if width else 0

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            # products that might leave 64 bits are made of Python's whole numbers
            safe = float(np.abs(x).max(initial=0)) * max(float(np.abs(found.sums).max(initial=0)), float(np.abs(x).max(initial=0))) * max(width, 1) < 2**62
            exact = x if safe else x.astype(object)
            squares, along = (exact * exact).sum(axis=1).tolist(), (exact @ (found.sums if safe else sums)).tolist()
            deviation = [str(n * n * a - 2 * n * b + middle) for a, b in zip(squares, along, strict=True)]
            values = (x - found.sums / n) @ found.directions
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * components, pa.array(values.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("copies"), batch.column("weight"), pa.array(deviation, pa.string()), lists], ["digest", "copies", "weight", "deviation", "values"])

    whitened = work.keep(distinct.select("x", "copies", "weight", digest).mapInArrow(projected, "digest binary, copies long, weight long, deviation string, values array<double>"))
    error = identity_error(whitened, components)
    common = F.col("copies") * COMMON >= rows.count()
    often = F.broadcast(whitened.where(common))
    seldom = rows.join(often.select("digest"), "digest", "left_anti").join(whitened.where(~common), "digest")
    placed = rows.join(often, "digest").unionByName(seldom)
    return placed.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("values").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*[F.lit(float(x)) for x in found.explained]).cast("array<double>"), F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))
