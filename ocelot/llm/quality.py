"""Quality classifier: a factorisation machine over words, text structure and metadata.

A text is described by its words, hashed into ``BUCKETS``, by statistics of its
structure (length, capitals, symbols, repeated words and lines, punctuation) and
by numeric columns of its row. Besides a weight, each feature has a short vector,
and every pair of features counts with the product of their vectors: capitals may
mean little in a short text and much in a long one. The sum over all pairs is
half the difference between the square of a sum and a sum of squares, so
scoring takes time in proportion to the features a text has, not to their pairs.

The model is fitted on at most ``sample`` labelled texts, drawn by a hash of
their ids; all texts are scored, whole. A null text counts as empty and gets the score
of a text without words; a null in a metadata column counts as 0 and is a feature of its own.
Repeated rows are scored each. Without labels of both kinds every score is the share of good texts.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.llm.text_arrays import Chunk, chunks, words

SAMPLE = 10_000
BUCKETS = 1024
FACTORS = 8
THRESHOLD = 0.5
STATISTICS = 14

_KIND = np.zeros(256, np.int8)
_KIND[65:91] = 1
_KIND[97:123] = 2
_KIND[48:58] = 3
_KIND[[33, 35, 36, 37, 38, 42, 43, 47, 60, 61, 62, 64, 91, 92, 93, 94, 95, 96, 123, 124, 125, 126]] = 4
_KIND[[44, 46, 58, 59, 63]] = 5
_KIND[10] = 6


class Model(NamedTuple):
    """Means and spreads of the statistics, the constant, each feature's weight and its vector."""

    mean: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _per_row(chunk: Chunk, marks: np.ndarray) -> np.ndarray:
    """How many marked bytes each row has."""
    sums = np.concatenate(([0], np.cumsum(marks)))
    return sums[chunk.offsets[1:]] - sums[chunk.offsets[:-1]]


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of each distinct hashed word, and the statistics of each row.

    The squares of a row's word values add up to 1.
    """
    rows, found = chunk.last - chunk.first, words(chunk)
    bucket = (found.hash >> np.uint64(40)).astype(np.int64) % BUCKETS
    pair, times = np.unique(found.row * BUCKETS + bucket, return_counts=True)
    row, bucket = pair // BUCKETS, pair % BUCKETS
    value = times / np.sqrt(np.bincount(row, times**2.0, rows))[row]

    kind = _KIND[chunk.data]
    upper, lower, digit, symbol, stop, line = (_per_row(chunk, kind == k) for k in range(1, 7))
    size, count = np.diff(chunk.offsets), np.bincount(found.row, minlength=rows)
    same_row = found.row[1:] == found.row[:-1]
    again = np.bincount(found.row[1:][same_row & (found.hash[1:] == found.hash[:-1])], minlength=rows)
    distinct = np.bincount(np.unique(np.stack((found.row.astype(np.uint64), found.hash)), axis=1)[0].astype(np.int64), minlength=rows) if len(found.row) else np.zeros(rows)
    long = np.bincount(found.row[found.end - found.start > 12], minlength=rows)
    some, letters = np.maximum(count, 1), np.maximum(upper + lower, 1)
    statistics = [
        np.log1p(size), np.log1p(count), np.log1p(line), upper / letters, digit / np.maximum(size, 1), np.sqrt(symbol / np.maximum(size, 1)), symbol / some,
        stop / some, again / some, distinct / some, np.log(some / np.maximum(distinct, 1)), size / some, long / some, count / (line + 1),
    ]
    return row, bucket, value, np.stack(statistics, axis=1)


def _metadata(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Each numeric column by order of magnitude, and whether it is null."""
    out = []
    for name in names:
        column = batch.column(name)
        value = np.nan_to_num(column.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False))
        out += [np.sign(value) * np.log1p(np.abs(value)), column.is_null().to_numpy(zero_copy_only=False).astype(float)]
    return np.stack(out, axis=1) if out else np.zeros((batch.num_rows, 0))


def _scaled(statistics: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((statistics - mean) / spread, -4, 4) / 2


def fit(labelled: DataFrame, metadata: Sequence[str] = (), rounds: int = 30) -> Model:
    """A model from a bounded number of labelled texts: columns text, good (0 or 1) and ``metadata``."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extra = _metadata(batch, metadata)
            for chunk in chunks(batch.column("text"), 1 << 20):
                row, bucket, value, statistics = features(chunk)
                dense = np.zeros((chunk.last - chunk.first, BUCKETS), np.float16)
                dense[row, bucket] = value
                numbers = np.concatenate((statistics, extra[chunk.first : chunk.last]), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("good")[chunk.first : chunk.last], pa.array([x.tobytes() for x in dense], pa.binary()), pa.array([x.tobytes() for x in numbers], pa.binary())], ["good", "words", "numbers"])

    table = labelled.select("text", "good", *metadata).mapInArrow(described, "good int, words binary, numbers binary").toArrow()
    y = table["good"].to_numpy().astype(np.float32)
    width = STATISTICS + 2 * len(metadata)
    numbers = np.frombuffer(b"".join(table["numbers"].to_pylist())).reshape(-1, width)
    mean, spread = (numbers.mean(axis=0), np.maximum(numbers.std(axis=0), 1e-6)) if len(y) else (np.zeros(width), np.ones(width))
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return Model(mean, spread, bias, np.zeros(BUCKETS + width), np.zeros((BUCKETS + width, FACTORS)))
    x = np.concatenate((np.frombuffer(b"".join(table["words"].to_pylist()), np.float16).reshape(len(y), -1), _scaled(numbers, mean, spread)), axis=1, dtype=np.float32)
    # the order of the rows, and so the model, does not depend on how they were spread
    order = np.lexsort((x[:, BUCKETS], x[:, BUCKETS + 1], x @ np.arange(1, x.shape[1] + 1, dtype=np.float32), y))
    return Model(mean, spread, *_descend(x[order], y[order], bias, rounds))


def _descend(x: np.ndarray, y: np.ndarray, bias: float, rounds: int, batch: int = 256, ridge: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Constant, weights and vectors that minimise the log loss of dense rows, both kinds of label weighing the same."""
    draw = np.random.default_rng(1)
    # columns: the vectors, then the weight
    w = np.concatenate((draw.normal(0, 0.05, (x.shape[1], FACTORS)), np.zeros((x.shape[1], 1))), axis=1).astype(np.float32)
    mean, square, step = np.zeros_like(w), np.zeros_like(w), 0
    for _ in range(rounds):
        order = draw.permutation(len(y))
        for first in range(0, len(y), batch):
            step += 1
            own = x[order[first : first + batch]]
            sums, squares = own @ w[:, :-1], own**2
            total = bias + own @ w[:, -1] + 0.5 * ((sums**2).sum(axis=1) - squares @ (w[:, :-1] ** 2).sum(axis=1))
            error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - y[order[first : first + batch]]) / len(own)
            gradient = ridge * w
            gradient[:, -1] += own.T @ error
            gradient[:, :-1] += own.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * w[:, :-1]
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
            w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            bias -= 0.01 * float(error.sum())
    return bias, w[:, -1].astype(np.float64), w[:, :-1].astype(np.float64)


def probabilities(model: Model, row: np.ndarray, bucket: np.ndarray, value: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The score of each row: constant, weights, and all pairs by the sum-of-squares identity."""
    numbers = _scaled(numbers, model.mean, model.spread)
    rows, weights, vectors = len(numbers), model.weights, model.vectors
    total = model.bias + np.bincount(row, value * weights[bucket], rows) + numbers @ weights[BUCKETS:]
    for factor in vectors.T:
        part = value * factor[bucket]
        sums = np.bincount(row, part, rows) + numbers @ factor[BUCKETS:]
        total += 0.5 * (sums**2 - np.bincount(row, part**2, rows) - numbers**2 @ factor[BUCKETS:] ** 2)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(documents: DataFrame, model: Model, metadata: Sequence[str] = ()) -> DataFrame:
    """(doc_id, score) with the model's probability that a text is good."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extra = _metadata(batch, metadata)
            for chunk in chunks(batch.column("text"), 1 << 20):
                row, bucket, value, statistics = features(chunk)
                numbers = np.concatenate((statistics, extra[chunk.first : chunk.last]), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[chunk.first : chunk.last], pa.array(probabilities(model, row, bucket, value, numbers))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *metadata).mapInArrow(scored, "doc_id long, score double")


def labelled_sample(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample: int = SAMPLE) -> DataFrame:
    """(text, good) and ``metadata`` of at most ``sample`` labelled documents, drawn by a hash of their ids."""
    drawn = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return documents.select("doc_id", "text", *metadata).join(F.broadcast(drawn), "doc_id").select("text", "good", *metadata)


def classify(documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, score, predicted (1 from ``THRESHOLD`` on); learns from ``labels`` (doc_id, quality)."""
    model = fit(labelled_sample(documents, labels, metadata), metadata)
    return score(documents, model, metadata).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
