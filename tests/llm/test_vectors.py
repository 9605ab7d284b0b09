"""Vector codes and whitening against brute force on small made-up vectors."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ocelot.llm import queries, vector_codes, whitening
from ocelot.llm.tables import Workspace

# the extra columns have names that the operators use
SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int, x int, digest string, weight string"
ODD = [None, [], [None] * 6, [0.1, None, 0.2, 0.3, 0.1, 0.1], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [-0.0] * 6, [0.5, -0.25], [100.0, -100.0, 0.0, 3.0, 200.0, -0.5]]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    out = [[round(draw.uniform(-1, 1), 2) for _ in range(6)] for _ in range(60)]
    # copies of one vector, and near copies
    out += [out[3]] * 25 + [[x + 0.001 for x in out[4]]] * 5
    out += ODD
    draw.shuffle(out)
    return [(k, vector, None if k % 7 == 0 else k % 3, "c", 1, 2, "d", "w") for k, vector in enumerate(out)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture()
def work(spark):
    return Workspace(spark, "test-vectors")


def kept(rows, scale, width):
    out = {}
    for vec_id, vector, *_ in rows:
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            x = [math.floor(scale * float(np.float32(v))) for v in vector]
            out[vec_id] = x + [0] * (width - len(x))
    return out


def quantised(x, parts, entries, rounds):
    """Codes, errors and codebooks of whole-number vectors, one distance after the other."""
    width = len(next(iter(x.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in x.items()}
    books = [[cut[k][p] for k in sorted(x)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for k in x:
                members[nearest(cut[k][p], books[p])[1]].append(cut[k][p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[e])] if e in members else entry for e, entry in enumerate(books[p])]
    found = {k: [nearest(cut[k][p], books[p]) for p in range(parts)] for k in x}
    return {k: (bytes(e for _, e in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(2, 8, 3), (4, 256, 2), (3, 1, 1)])
def test_codes_equal_brute_force(vectors, rows, work, parts, entries, rounds):
    width = -(-6 // parts) * parts
    want, books = quantised(kept(rows, 1024, width), parts, entries, rounds)
    coded, found = vector_codes.compress(vectors, work, parts=parts, entries=entries, rounds=rounds)
    assert found.tolist() == books
    got = vector_codes.with_label_error(coded).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == want and len(got) == len(want)
    labels = {row[0]: row[2] for row in rows}
    totals = Counter()
    for k, (_, error) in want.items():
        totals[labels[k]] += error
    assert all(r.label_error == totals[labels[r.vec_id]] for r in got)


def test_components_too_large_for_exact_sums_are_an_error(spark, work):
    large = spark.createDataFrame([(1, [1e30, 0.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError, match="too large"):
        vector_codes.compress(large, work)


@pytest.mark.parametrize("count_copies", [False, True])
@pytest.mark.parametrize("common", [1000, 4])
def test_whitening_equals_numpy(vectors, rows, work, monkeypatch, count_copies, common):
    # with 4, only the vector that a quarter of the rows share is joined by broadcast
    monkeypatch.setattr(whitening, "COMMON", common)
    x = kept(rows, 256, 6)
    copies = Counter(map(tuple, x.values()))
    distinct = np.array(list(copies), np.int64)
    weight = np.array(list(copies.values())) if count_copies else np.ones(len(copies), np.int64)
    n, sums = int(weight.sum()), weight @ distinct
    centred = distinct - sums / n
    covariance = (centred * weight[:, None]).T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    got = whitening.whiten(vectors, work, components=3, count_copies=count_copies).collect()
    assert Counter(r.vec_id for r in got) == {k: 3 for k in x}
    for component in (1, 2, 3):
        own = {r.vec_id: r for r in got if r.component == component}
        want = {k: float((np.array(v) - sums / n) @ axes[:, -component] / math.sqrt(values[-component])) for k, v in x.items()}
        first = max(want, key=lambda k: abs(want[k]))
        sign = math.copysign(1, want[first] * own[first].whitened)
        for k, r in own.items():
            assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], sums, strict=True))
            assert r.whitened == pytest.approx(sign * want[k], abs=1e-9)
            assert r.explained == pytest.approx(values[-component] / np.trace(covariance)) and r.identity_error < 1e-9


def test_vectors_without_variance(spark, work):
    same = spark.createDataFrame([(k, [0.5, 0.25]) for k in range(3)], "vec_id long, embedding array<double>")
    got = whitening.whiten(same, work).collect()
    assert sorted((r.vec_id, r.component, r.n, r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in got) == [(k, c, 1, None, 0.0, None, 0) for k in range(3) for c in (1, 2)]


def test_large_deviations_are_exact(spark, work):
    rows = [(1, [3e9, 1.0]), (2, [-5e12, 2.0]), (3, [0.0, 0.0])]
    x = [[math.floor(256 * v) for v in vector] for _, vector in rows]
    sums = [sum(c) for c in zip(*x)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), work).where("component = 1").orderBy("vec_id").collect()
    assert [int(r.deviation) for r in got] == [sum((3 * a - s) ** 2 for a, s in zip(v, sums)) for v in x]


def test_empty_tables_give_no_rows(spark, work):
    nothing = spark.createDataFrame([], SCHEMA)
    coded, books = vector_codes.compress(nothing, work)
    assert vector_codes.with_label_error(coded).count() == 0 and books.size == 0
    assert whitening.whiten(nothing, work).count() == 0
    only_odd = spark.createDataFrame([(1, None, 1, "", 1, 1, "", "")], SCHEMA)
    assert whitening.whiten(only_odd, work).count() == 0 and vector_codes.compress(only_odd, work)[0].count() == 0


def test_queries_over_a_folder(spark, vectors, rows, scratch):
    vectors.write.parquet(f"{scratch}/embeddings.parquet")
    codes = queries.compressed_vectors(spark, scratch).collect()
    want, _ = quantised(kept(rows, 1024, 8), 4, 256, 4)
    assert {r.vec_id: (r.code, r.error) for r in codes} == {k: (code.hex(), error) for k, (code, error) in want.items()}
    assert len({r.codebooks_sha256 for r in codes}) == 1
    white = queries.whitened_vectors(spark, scratch)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert dict(white.dtypes)["deviation"] == "bigint" and white.select(F.countDistinct("vec_id")).first()[0] == len(want)
