"""The quality classifier: scores against all pairs of features, held-out texts and odd rows. All texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ocelot.llm import quality, queries
from ocelot.llm.text_arrays import chunks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, good string"


def good_text(draw):
    return " ".join(" ".join(draw.choices(["river", "stone", "walks", "under", "green", "the", "a", "über"], k=9)) + "." for _ in range(draw.randrange(1, 9))).capitalize()


def bad_text(draw):
    text = good_text(draw)
    return draw.choice([text.upper() + "!!!", " ".join(w for w in text.split() for _ in range(6)), " | ".join(text.split()), text.replace(" ", "%%% ")])


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    return {k: (bad_text(draw), 0) if k % 5 == 0 else (good_text(draw), 1) for k in range(400)} | {400: (None, 1), 401: ("", None), 402: (" \n\t ", None), 403: ("word " * 200_000, None)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    spark.createDataFrame([(k, text, "en", "s", None if k % 9 == 0 else len(text or ""), "s", "g") for k, (text, _) in texts.items()], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, label) for k, (_, label) in texts.items()], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_held_out_texts(spark, folder, texts):
    got = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    assert got.keys() == texts.keys() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held = [(r.predicted, texts[k][1]) for k, r in got.items() if r.held_out and k < 400]
    assert len(held) > 90 and sum(a == b for a, b in held) / len(held) > 0.95
    assert got[403].predicted == 0 and got[401].score == pytest.approx(got[400].score, abs=0.5)


def test_the_identity_equals_a_sum_over_all_pairs():
    draw = np.random.default_rng(3)
    width = quality.BUCKETS + quality.STATISTICS
    model = quality.Model(np.zeros(quality.STATISTICS), np.full(quality.STATISTICS, 5.0), 0.1, draw.normal(0, 0.1, width), draw.normal(0, 0.3, (width, quality.FACTORS)))
    chunk = next(chunks(pa.array(["One two two THREE, four!", "", None, "a\nb c a"])))
    row, bucket, value, numbers = quality.features(chunk)
    got = quality.probabilities(model, row, bucket, value, numbers)
    for r in range(4):
        x = np.zeros(width)
        x[bucket[row == r]] = value[row == r]
        x[quality.BUCKETS :] = np.clip(numbers[r] / 5, -4, 4) / 2
        on = np.flatnonzero(x)
        total = 0.1 + x @ model.weights + sum(model.vectors[i] @ model.vectors[j] * x[i] * x[j] for i in on for j in on if i < j)
        assert got[r] == pytest.approx(1 / (1 + np.exp(-total)))


def test_one_kind_of_label_or_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.classify(nothing, labels, ["n_chars"]).count() == 0
    one = spark.createDataFrame([(1, "some text", "en", "s", 9, "", ""), (1, None, None, None, None, None, None)], SCHEMA)
    assert [r.score for r in quality.classify(one, labels).collect()] == pytest.approx([0.83, 0.83], abs=0.01)
    assert [r.score for r in quality.classify(one, labels.where("false")).collect()] == [0.5, 0.5]
