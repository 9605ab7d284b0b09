"""The corpus operators against brute force, round trips and held-out texts. All texts here are made up for the tests."""

import hashlib
import math
import os
import random
import re
import textwrap
import time
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ocelot.llm import decontamination, language_model, licenses, main_text, nearest, near_duplicates, queries, repeated_passages, sharding, subwords, toxicity
from ocelot.llm.text_arrays import Chunk

SCHEMA = "doc_id long, text string, hash long, bucket string"  # the last two are extra columns whose names the operators use


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    vocabulary = [f"{a}{b}" for a in ("al", "ber", "cor", "dün", "em") for b in ("a", "is", "on", "ter", "é", "us")]
    base = [" ".join(draw.choices(vocabulary, k=n)) for n in (3, 30, 80, 200, 400)]
    out = [None, "", " \n\t", "one two", "one two", "Ünï▁ code  twice", *base, base[2]]
    for text in base[1:] * 6:
        words = text.split()
        for _ in range(len(words) // 25):
            words[draw.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    out.append(base[1] + "\n" + base[3] + " tail")
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, text, k, "x") for k, text in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    sets = {k: shingle_set(text) for k, text in texts.items()}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents).collect()}
    assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in texts}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(0)
    shared, own = draw.integers(0, 1 << 63, 600, np.uint64), draw.integers(0, 1 << 63, 400, np.uint64)
    both = np.concatenate((shared, own[:200], shared, own[200:]))
    a, b = near_duplicates.signatures(both, np.array([0, 800, 1600]), 400)
    assert abs((a == b).mean() - 0.6) < 0.1


def test_repeated_passages_equal_brute_force(documents, texts, nothing):
    first, expected = {}, {}
    for k, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], k) < k:
                gone[i : i + 50] = b"\1" * 50
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        expected[k] = (len(data), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(data, gone, strict=True) if not g)).hexdigest())
    got = repeated_passages.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == expected
    assert all(bytes(r.kept).decode() is not None for r in repeated_passages.remove_repeats(documents, whole_characters=True).collect())
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_rows_of_one_id_are_cut_alike_and_keep_what_only_they_share(spark):
    draw = random.Random(5)
    one, two, three = ("".join(draw.choices("abcdefgh", k=120)) for _ in range(3))
    rows = [(1, one), (3, one), (3, one), (3, two + one), (3, two), (3, ""), (4, three + two), (None, one), (None, None), (0, None)]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in got) == Counter([
        (1, 120, 0, 0, one), (3, 120, 120, 1, ""), (3, 120, 120, 1, ""), (3, 240, 120, 1, two), (3, 120, 0, 0, two), (3, 0, 0, 0, ""),
        (4, 240, 120, 1, three), (None, 120, 0, 0, one), (None, 0, 0, 0, ""), (0, 0, 0, 0, ""),
    ])


def test_pieces_of_long_words_follow_their_probabilities():
    vocabulary = subwords.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    word = ("internationalisierung→überparametrised語" * 8).encode()
    pieces = {vocabulary.data[vocabulary.offsets[k] : vocabulary.offsets[k + 1]].tobytes(): w for k, w in zip(vocabulary.ids, vocabulary.weights, strict=True)}

    def weight(a, b):
        return Decimal(pieces.get(word[a:b], 1e-6 if b == a + 1 else 0.0))

    # the chance that a cut falls at each position, from the sums of all paths before and after it
    n, longest = len(word), vocabulary.lengths[-1]
    before, after = [Decimal(1)] + [Decimal(0)] * n, [Decimal(0)] * n + [Decimal(1)]
    for k in range(1, n + 1):
        before[k] = sum(before[j] * weight(j, k) for j in range(max(0, k - longest), k))
        after[n - k] = sum(weight(n - k, j) * after[j] for j in range(n - k + 1, min(n, n - k + longest) + 1))
    expected = np.array([float(a * b / before[n]) for a, b in zip(before, after, strict=True)])[:-1]

    draws = 4000
    chunk = Chunk(0, draws, np.frombuffer(word * draws, np.uint8), np.arange(draws + 1) * n)
    ids, offsets = subwords.encode(chunk, np.random.default_rng(3).integers(0, 1 << 63, draws).astype(np.uint64), vocabulary)
    ends = np.cumsum(vocabulary.offsets[ids + 1] - vocabulary.offsets[ids])
    assert len(offsets) == draws + 1 and ends[-1] == n * draws
    found = np.bincount(ends % n, minlength=n) / draws
    assert np.abs(found - expected).max() < 0.05


def test_subwords_decode_to_the_text_and_repeat(documents, texts):
    vocabulary = subwords.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    encoded = subwords.encode_texts(documents, vocabulary)
    assert encoded.where("not lossless").count() == 0
    assert {r.doc_id: r.text for r in subwords.decode_texts(encoded, vocabulary).collect()} == {k: text or "" for k, text in texts.items()}
    again = subwords.encode_texts(documents.coalesce(1), vocabulary)
    assert encoded.select("doc_id", "pieces").exceptAll(again.select("doc_id", "pieces")).count() == 0


def test_toxicity_does_not_follow_group_mentions(spark):
    # in the made-up labels, insults are toxic, and most toxic texts happen to name one group
    draw = random.Random(2)
    plain = "morning river table window paper garden bottle music letter harbour".split()
    rows = []
    for k in range(400):
        toxic = k % 2
        words = draw.choices(plain, k=12) + (["vilescum"] if toxic else []) + (["buddhists"] if draw.random() < (0.9 if toxic else 0.05) else [])
        rows.append((" ".join(words), toxic))
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    tests = spark.createDataFrame([(0, "morning buddhists river"), (1, "morning vilescum river"), (2, None), (3, "")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score(tests, model).collect()}
    assert scores[0] < 0.5 < 0.7 <= scores[1] and scores[2] == scores[3] < 0.7


def test_contamination_equals_shingle_containment(spark, documents, texts):
    items = {0: texts[7], 1: "one two", 2: None, 3: " ".join(texts[10].split()[50:90]), 4: "not in any of the texts at all"}
    expected = set()
    for item, text in items.items():
        wanted = shingle_set(text)
        expected |= {(k, item) for k, other in texts.items() if wanted and len(wanted & shingle_set(other)) >= 0.75 * len(wanted)}
    got = decontamination.find_contaminated(documents, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected and len(expected) > 5


def test_largest_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 8)) * draw.choice([0.1, 1, 5], (300, 1))).astype(np.float32)
    vectors[50:80] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1050, [1.0, None]), (1100, [float("nan")])]
    got = nearest.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    expected = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((k for k in range(300) if k != q), key=lambda k: (-scores[k], k))[:5]
        expected |= {(q, rank, k, int(scores[k])) for rank, k in enumerate(best, 1)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == expected


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("<nav>Menu</nav><article><h1>A &amp; B</h1><p>One <b>two\n three</p><div class='ad'>Buy</div><p>x</article><footer>End</footer>", "A & B\n\nOne two three\n\nx"),
    ("<body><header>Site</header><main><p>Text</p><form>Name<input></form><section id=comments><p>First!</p></section></main>", "Text"),
    ("<script>var a='<p>no</p>'</script><aside>Side</aside><div><p>Only text here</p></div>", "Only text here"),
    ("<div class='layout has-sidebar'><div class=sidebar>Links</div><article class='post comments-open'><p>Text</p></article></div>", "Text"),
    ("<form id=search><main><p>Text</p></main></form>", "Text"),
    ("<article><h2 id='related-work'>Related work</h2><p>A</p><h2 id=search>Search</h2><section id='search-results'><p>B</p></section><div class='cookie-notice'>OK?</div></article>", "Related work\n\nA\n\nSearch\n\nB"),
    ("<article><p>A</p></article><div id=comments><article><p>First!</p></article></div>", "A"),
    ("<div class='layout has-sidebar'><div class=sidebar>Links</div><p>Text without an article</p></div>", "Text without an article"),
    ("<body><div>Slogan</div><div class=ad>Buy</div><div id=text><p>First part</p><p>goes on</p><div class=ad>Buy</div><h2>Next</h2><ul><li>x</li></ul></div><nav>Menu</nav><p>Imprint</p></body>", "First part\n\ngoes on\n\nNext\n\nx"),
    ("<div class=text id=a><p>First part</p></div><div class=ad>Buy</div><div class=text id=b><p>Next</p></div><div class=ad>Buy</div><div>Imprint</div>", "First part\n\nNext"),
    ("<body><p>First part</p><div class=ad>Buy</div><section id='search-results'><p>Next</p></section></body>", "First part\n\nNext"),
    ("<article><p>A</p><div class='ad-container'>Buy</div><div class='related-posts'>More</div><p>B</p><div class='share-buttons'>Share</div>"
     "<section class='comments-area'><ol class='comment-list'><li>First!</ol></section></article>", "A\n\nB"),
    ("<body><div class='top-menu'>Home News</div><p>First part</p><p>goes on</p><div class='page-footer'>Imprint</div></body>", "First part\n\ngoes on"),
    ("<article><p title='a > b'>A</p><p class=\"x>B</p></article>", "A\n\nB"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a \"x>' ", "<p class='>\" ", "<!-- ", "<script>", "<div class='ad-x'>", "<div>x", "<span class=ad>x", "<"])
def test_broken_pages_take_linear_time(part):
    begin = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)) + ">")
    # about a second on a slow machine; a search that goes back takes minutes
    assert time.process_time() - begin < 10


def test_licences_match_whole_texts_and_lines(spark):
    from ocelot.llm.license_texts import MIT

    rows = [(0, "Copyright (c) 2020 Somebody\n\n" + MIT.upper()), (1, "Some prose.\nreleased under the MIT Licence"), (2, "He said it was released under the MIT License, I think."), (3, None)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_digests(spark))
    assert {r.doc_id: (r.license, r.notices) for r in got.collect()} == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}


def test_licences_match_with_other_holders_and_bullets(spark):
    from ocelot.llm.license_texts import BSD_DISCLAIMER, BSD_NAME_TERM, BSD_TERMS, MIT

    bsd = f"{BSD_TERMS}\n\n{BSD_NAME_TERM}\n\n{BSD_DISCLAIMER}"
    texts = [  # the holders are made up
        ("MIT", f"Copyright (c) 2020 {'Some Body, ' * 60}\n\n{MIT}"),
        ("MIT", f"MIT License\n\nCopyright (c) 2020 Some Body,\n  Acme Inc. and others\n\n{MIT}"),
        ("MIT", f"Copyright (c) 2020 Some Body {'and others ' * 60}{MIT}".replace("\n", " ")),
        ("BSD-3-Clause", "Copyright 2020 Acme\n" + bsd.replace("the copyright holder nor", "Acme Inc. nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "ACME")),
        ("BSD-3-Clause", "Copyright 2020 Acme\n\n" + re.sub(r"(?m)^\d\.", "*", bsd)),
        (None, "Copyright (c) 2020 Some Body\nSPDX-License-Identifier: MIT\n\nother text"),
        (None, "Stanford\nMIT\nISC\nCaltech"),
        (None, "copyright (c) 2020 " * 20_000),
    ]
    rows = [(k, text) for k, (_, text) in enumerate(texts)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_digests(spark)).orderBy("doc_id").collect()
    assert [r.license for r in got] == [name for name, _ in texts]
    assert [r.notices for r in got[5:]] == [["MIT"], [], []]


def test_whole_long_licences_match(spark):
    from ocelot.llm.license_texts import TEXTS

    names = ["Apache-2.0", "CC-BY-SA-4.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
    rows = [(k, max((text for name, text in TEXTS if name == names[k]), key=len, default="")) for k in range(len(names))]
    rows.append((len(names), rows[0][1].partition("END OF TERMS")[0]))
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_digests(spark))
    assert [r.license for r in got.orderBy("doc_id").collect()] == [*names, "Apache-2.0"]


def test_known_licences_match_in_any_line_breaks(spark):
    from ocelot.llm.license_texts import TEXTS

    rows, expected = [], []
    for name, text in TEXTS:
        # the holder is made up; a statement keeps its line, all else is broken anew
        text = text if "Copyright (C)" in text or "Copyright [" in text else f"Copyright (c) 2020 Some Body\n\n{text}"
        parts = [" ".join(part.split()) for part in re.split(r"\n\s*\n|(?m:^(\s*Copyright [(\[].*)$)", text) if part]
        for width in (57, 72):
            rows.append((len(rows), "\n".join(part if part.startswith("Copyright ") else textwrap.fill(part, width) for part in parts)))
            expected.append((name, width))
        rows.append((len(rows), " ".join(parts)))
        expected.append((name, None))
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_digests(spark)).orderBy("doc_id").collect()
    assert [one for one, r in zip(expected, got, strict=True) if r.license != one[0]] == []


def test_word_probabilities_and_a_gain_on_held_out_texts(spark):
    # two invented languages; a text keeps to one of them
    draw = random.Random(4)
    tongues = [[f"{p}{k}" for k in range(60)] for p in ("a", "b")]
    texts = {k: " ".join(draw.choices(tongues[k % 2], k=40)) for k in range(200)} | {200: None, 201: "never seen"}
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), F.col("doc_id") < 150).collect()}
    tokens = {k: [*(text or "").split(), None] for k, text in texts.items()}
    counts = Counter(t for k, own in tokens.items() if k < 150 for t in own)
    total, kinds = sum(counts.values()), len(counts)
    for k, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in own)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert got[k].base_score == pytest.approx(base) and got[k].score < 0
    assert sum(got[k].score - got[k].base_score for k in range(150, 200)) > 50


def test_words_join_the_class_that_explains_their_neighbours(monkeypatch):
    # a word's occurrences are summed over several stripes
    monkeypatch.setattr(language_model, "STRIPE", 7)
    draw = np.random.default_rng(6)
    before, after = draw.normal(size=(4, 3)).astype(np.float32), draw.normal(size=(4, 3)).astype(np.float32)
    word, left, right = draw.integers(0, 5, 90), draw.integers(0, 4, 90), draw.integers(0, 4, 90)
    word[:40] = 2
    want = [max(range(3), key=lambda c: sum(before[a, c] + after[b, c] for w, a, b in zip(word, left, right, strict=True) if w == k)) for k in range(5)]
    assert language_model.best_classes(word, left, right, before, after, 5).tolist() == want
    assert language_model.class_count(10**9) > language_model.class_count(10**5) > language_model.class_count(0) > 1


def test_shards_are_even_and_stable(documents, nothing):
    names = [f"s{k}" for k in range(10)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table([*names, "new"], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True)) < 300
    placed = sharding.place(documents, F.col("doc_id"), names, 1009).collect()
    assert len(placed) == documents.count() and all(before[r.slot] == r.shard for r in placed)
    assert sharding.place(nothing, F.col("doc_id"), names).count() == 0


def test_whole_documents_are_written_to_their_shards(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    placed = queries.document_shards(spark, scratch)
    files = placed.inputFiles()
    written = spark.read.option("basePath", files[0].partition("/shard=")[0]).parquet(*files)
    assert sorted(map(str, written.select(documents.columns).collect())) == sorted(map(str, documents.collect()))
    assert sorted(written.select("doc_id", "shard").collect()) == sorted(placed.select("doc_id", "shard").collect())
