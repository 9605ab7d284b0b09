"""Toxicity classifier, regularised by counterfactual pairs.

A text is described by the words it holds and by their beginnings of 4 to 6
bytes, which also catch inflected and compound forms. A logistic model over the
``FEATURES`` most telling of them is fitted to labelled texts. For each labelled
text that mentions a group of people, a copy is made that names another group
instead, and the model pays for every difference between the two scores. So it
cannot learn that mentioning a group is toxic because toxic texts often do.

The model is fitted on at most ``sample`` labelled texts, drawn by a hash of
their ids; all texts are scored. Null and empty texts get the score of a text
without any telling word. Without labels of both kinds the model is constant.
Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ocelot.llm.text_arrays import LOWER, Chunk, chunks, span_hashes, words

SAMPLE = 20_000
FEATURES = 4096
# squared standard errors by which a feature's share of toxic texts must differ from the overall share
SURPRISE = 30
THRESHOLD = 0.7

# terms that name a group of people; each can stand in for the others of its line
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "bisexual", "straight", "transgender", "queer"],
    ["black", "white", "asian", "latino", "arab", "african", "european"],
    ["immigrants", "refugees", "foreigners", "natives"],
    ["disabled", "deaf", "blind", "elderly", "young"],
]

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Model(NamedTuple):
    """Feature hashes in ascending order, their weights, and the weight of every text."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each word and word beginning; repeated ones repeat."""
    found = words(chunk, _BETWEEN)
    rows, hashes, data = [found.row], [found.hash], LOWER[chunk.data]
    for size in (4, 5, 6):
        longer = found.end - found.start > size
        start = found.start[longer]
        rows.append(found.row[longer])
        hashes.append(span_hashes(data, start, start + size) ^ np.uint64(size))
    return np.concatenate(rows), np.concatenate(hashes)


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def known_features(chunk: Chunk, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, index into ``hashes``) of a chunk."""
    row, value = features(chunk)
    often = np.zeros(1 << 20, bool)
    often[hashes >> np.uint64(44)] = True
    maybe = often[value >> np.uint64(44)]
    row, value = row[maybe], value[maybe]
    at = np.minimum(np.searchsorted(hashes, value), max(len(hashes) - 1, 0))
    same = hashes[at] == value if len(hashes) else np.zeros(0, bool)
    return distinct(row[same], at[same])


def counterfactual(text: str, terms: list[list[str]]) -> str:
    """The text with each identity term replaced by the next one of its line."""
    other = {term: line[(k + 1) % len(line)] for line in terms for k, term in enumerate(line)}
    return re.sub(r"\b(" + "|".join(map(re.escape, other)) + r")\b", lambda m: other[m[0].lower()], text, flags=re.I) if other else text


def fit(labelled: DataFrame, terms: list[list[str]] = IDENTITY_TERMS, sample: int = SAMPLE, penalty: float = 10.0) -> Model:
    """A model from labelled texts (columns text and toxic, 0 or 1), of which there are at most ``sample``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                row, value = distinct(*features(chunk))
                every, index = np.unique(value, return_inverse=True)
                ones = np.bincount(index, toxic[chunk.first : chunk.last][row], len(every)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), pa.array(np.bincount(index, minlength=len(every))), pa.array(ones)], ["hash", "n", "ones"])

    size = labelled.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("ones")).first()
    rate = (size.ones + 0.5) / (size.n + 1)
    if not 0 < size.ones < size.n:
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    counts = labelled.mapInArrow(counted, "hash long, n long, ones long").groupBy("hash").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    share = size.ones / size.n
    gap = F.col("ones") - F.col("n") * share
    surprise = gap * gap / (F.col("n") * share * (1 - share))
    telling = counts.where(surprise >= SURPRISE).orderBy(F.desc(surprise), "hash").limit(FEATURES).select("hash")
    hashes = np.sort(np.array([r.hash for r in telling.collect()], np.int64).view(np.uint64))

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            both = pa.array([t for text in texts for t in (text, counterfactual(text, terms))])
            lists: list = []
            for chunk in chunks(both):
                row, at = known_features(chunk, hashes)
                lists += np.split(at, np.searchsorted(row, np.arange(1, chunk.last - chunk.first)))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(lists[::2], pa.list_(pa.int32())), pa.array(lists[1::2], pa.list_(pa.int32()))], ["toxic", "own", "other"])

    table = labelled.mapInArrow(held, "toxic int, own array<int>, other array<int>").toPandas()
    return Model(hashes, *_descend(table, len(hashes), penalty))


def _descend(table: pd.DataFrame, width: int, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss + penalty * squared score change + a small ridge."""
    y = table.toxic.to_numpy(np.float64)
    sides = [(np.repeat(np.arange(len(y)), lists.map(len)), np.concatenate([np.asarray(x, np.int64) for x in lists])) for lists in (table.own, table.other)]
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) / len(y)
    w, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        own, other = (np.bincount(row, w[at], len(y)) for row, at in sides)
        error = balance * (1 / (1 + np.exp(-np.clip(own + w[-1], -30, 30))) - y)
        change = penalty * balance * (own - other)
        gradient = 1e-5 * w
        gradient[:-1] += np.bincount(sides[0][1], (error + change)[sides[0][0]], width) - np.bincount(sides[1][1], change[sides[1][0]], width)
        gradient[-1] = error.sum()
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return w[:-1], float(w[-1])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) with the model's probability that a text is toxic."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                row, at = known_features(chunk, model.hashes)
                total = np.bincount(row, model.weights[at], chunk.last - chunk.first) + model.bias
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[chunk.first : chunk.last], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def labelled_sample(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(text, toxic) of at most ``sample`` labelled documents, drawn by a hash of their ids."""
    drawn = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, score, predicted (1 from ``THRESHOLD`` on); learns from ``labels`` (doc_id, toxic)."""
    model = fit(labelled_sample(documents, labels))
    return score(documents, model).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
