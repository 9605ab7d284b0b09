"""The stages of the corpus pipeline on odd rows. All texts, labels and benchmark items are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, rest string, cut_id long, n_bytes long, score string, kept string"


@pytest.fixture(scope="module")
def words():
    draw = random.Random(4)
    return lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def texts(words):
    passage, item = words(60), words(40)
    long = words(300)
    return {"plain": words(80), "first": f"{words(50)} {passage} {words(50)}", "second": f"{words(70)} {passage}", "passage": passage,
            "long": long, "near": long + " tail", "item": item, "tested": f"{words(60)} {item} {words(60)}", "toxic": f"{words(10)} vilescum vilescum {words(10)}"}


@pytest.fixture(scope="module")
def folder(spark, texts, words, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    labelled = [(1000 + k, words(20) + (" vilescum" * 2 if k % 2 else ""), k % 2) for k in range(300)]
    rows = [(1, "plain"), (2, "first"), (3, "second"), (3, "second"), (4, "long"), (5, "near"), (6, "tested"), (7, "toxic"), (None, "plain")]
    documents = [(k, texts[name]) for k, name in rows] + [(8, None), (9, ""), (None, None)] + [row[:2] for row in labelled]
    spark.createDataFrame([(k, text, "en", len(text or ""), "a", 1, 2, "b", "c") for k, text in documents], SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(k, toxic, toxic) for k, _, toxic in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, texts["item"]), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def own(rows):
    """The ids of the documents that no label belongs to."""
    return sorted((r.doc_id is None, r.doc_id or 0) for r in rows if r.doc_id is None or r.doc_id < 1000)


def ids(*known, nameless=2):
    return [(False, k) for k in known] + [(True, 0)] * nameless


def test_each_stage_decides_and_passes_all_other_columns(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert own(clean.collect()) == ids(1, 2, 3, 3, 4, 5, 6, 8, 9)
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert {4, 6, 7, 8, 9} <= {r.doc_id for r in single.collect()} and single.where("doc_id = 5").count() == 0
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    found = {r.doc_id: r for r in cut.where("doc_id < 1000").collect()}
    assert cut.count() == docs.count() and cut.where("doc_id = 3").distinct().count() == 1
    assert found[3].text.strip() == texts["second"].removesuffix(texts["passage"]).strip() and found[3].n_chars == len(found[3].text)
    assert found[2].text == texts["first"] and found[8].text is None and found[9].text == ""
    tested = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert own(tested.collect()) == ids(1, 2, 3, 3, 4, 5, 7, 8, 9)
    for kept in (clean, single, cut, tested):
        assert kept.columns == docs.columns and kept.select("rest", "cut_id", "n_bytes", "score", "kept").distinct().count() == 1


def test_the_stages_follow_each_other(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert own(pieces.collect()) == ids(1, 2, 3, 3, 4, 8, 9) and pieces.where("not lossless").count() == 0


def test_an_empty_table_stays_empty(spark, folder):
    nothing = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
