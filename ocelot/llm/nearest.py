"""Exact top-k search by inner product with norm-bucketed retrieval.

Vectors are grouped into buckets of similar length, cut into blocks, and each
block of queries meets each block of candidates, the longest first. From the
k-th best product found so far follows the cosine that a candidate of the block
still needs, a local threshold for each query. At a threshold above 1 the block
is skipped. At a high one, candidates are pruned by the query's largest
coordinate, which a close vector must nearly share; at a low one by length.
The products of the rest are computed in whole numbers, so nothing is lost.

Components x count as floor(256 * x). Vectors that are null or hold null or
non-finite components take no part; of different dimensions, the missing ones
count as 0. Ties go to the smaller id. Equal vectors stay apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

QUERY_BLOCK, BLOCK = 1024, 4096
COORDINATE_FROM = 0.8


def _packed(table: pa.Table) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    vectors = table["v"].to_pylist()
    matrix = np.zeros((len(ids), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector
    order = np.lexsort((ids, -np.linalg.norm(matrix.astype(np.float64), axis=1)))
    return pa.table({"bucket": table["bucket"][:1], "part": table["part"][:1], "ids": [ids[order].tobytes()], "matrix": [matrix[order].tobytes()]}, schema=pa.schema({"bucket": pa.int32(), "part": pa.int32(), "ids": pa.binary(), "matrix": pa.binary()}))


def _blocks(vectors: DataFrame, bucket: Column, size: int) -> DataFrame:
    """One row of packed ids and components for about ``size`` vectors of a bucket."""
    vectors = vectors.withColumn("bucket", bucket.cast("int"))
    parts = vectors.groupBy("bucket").agg(F.ceil(F.count("*") / size).alias("parts"))
    placed = vectors.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    return placed.select("bucket", "part", "vec_id", "v").groupBy("bucket", "part").applyInArrow(_packed, "bucket int, part int, ids binary, matrix binary")


def best_of_block(query: np.ndarray, own: int, best: np.ndarray, ids: np.ndarray, matrix: np.ndarray, lengths: np.ndarray, units: np.ndarray, k: int) -> np.ndarray:
    """The k best (score, id) rows of ``best`` and a block whose rows are ordered by falling length."""
    size = float(np.linalg.norm(query.astype(np.float64)))
    rows = np.arange(len(ids))
    if len(best) == k and best[-1, 0] > 0:
        floor = float(best[-1, 0]) * (1 - 1e-9)
        needed = floor / max(size * lengths[0], 1e-300)
        if needed > 1:
            return best
        if needed >= COORDINATE_FROM:
            axis = int(np.argmax(np.abs(query)))
            angle, spread = np.arccos(np.clip(query[axis] / size, -1, 1)), np.arccos(needed)
            low, high = np.cos(min(np.pi, angle + spread)), np.cos(max(0.0, angle - spread))
            rows = np.flatnonzero((units[:, axis] >= low - 1e-9) & (units[:, axis] <= high + 1e-9))
        else:
            rows = rows[: np.searchsorted(-lengths, -floor / size, "right")]
    rows = rows[ids[rows] != own]
    scores = matrix[rows] @ query
    if len(rows) > k:
        near = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[near], scores[near]
    found = np.concatenate((best, np.stack((scores.astype(np.int64), ids[rows]), axis=1)))
    return found[np.lexsort((found[:, 1], -found[:, 0]))[:k]]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest products of each query with all other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the rows that are queries too.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"), is_query.alias("is_query"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    candidates = _blocks(whole, F.floor(F.log2(F.greatest(length, F.lit(0.5))) * 8), BLOCK)
    asked = whole.where("is_query")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    queries = _blocks(asked, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), 1 << 40).select(F.col("bucket").alias("block"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
    pairs = candidates.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(queries, "block")
    pairs = pairs.repartition("block", "bucket", "part").sortWithinPartitions("block", F.desc("bucket"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = None, {}

        def results() -> pa.RecordBatch:
            sizes = [len(best) for best in found.values()]
            rows = np.concatenate([*found.values(), np.zeros((0, 2), np.int64)])
            return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(list(found), np.int64), sizes)), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in range(batch.num_rows):
                if batch.column("block")[row].as_py() != block:
                    yield results()
                    block, found = batch.column("block")[row].as_py(), {}
                ids, query_ids, flat, asked = (np.frombuffer(batch.column(c)[row].as_py(), np.int64) for c in ("ids", "query_ids", "matrix", "queries"))
                matrix, asked = flat.reshape(len(ids), -1), asked.reshape(len(query_ids), -1)
                width = max(matrix.shape[1], asked.shape[1])
                matrix, asked = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix, asked))
                # products of floats below 2 ** 53 are exact, and faster
                if float(np.abs(matrix).max(initial=0)) * float(np.abs(asked).max(initial=0)) * width < 2**53:
                    matrix, asked = matrix.astype(np.float64), asked.astype(np.float64)
                lengths = np.linalg.norm(matrix.astype(np.float64), axis=1)
                units = matrix / np.maximum(lengths, 1e-300)[:, None]
                for own, query in zip(query_ids.tolist(), asked, strict=True):
                    found[own] = best_of_block(query, own, found.get(own, np.zeros((0, 2), np.int64)), ids, matrix, lengths, units, k)
        yield results()

    best = pairs.select("block", "ids", "matrix", "query_ids", "queries").mapInArrow(searched, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
