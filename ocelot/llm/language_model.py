"""Texts scored by a class-based bigram model (Brown clustering by exchange).

P(word | previous word) = P(class | previous class) * P(word | class). Words are
lower-cased and end at white space; each text ends with one end token, which is
also what precedes its first word. The model learns from the rows marked so:

1. Words are counted; the ``FREQUENT`` most frequent are clustered. Each is moved
   to the class that raises the likelihood of the class bigrams most, in sweeps
   over all words, until none moves. Their bigrams skip the words in between.
2. Every other word joins the class that best explains the classes around all of
   its occurrences, an exchange step with the classes held fixed. The number of
   classes grows with that of the words.
3. Class transitions are counted over whole texts, with 0.5 added to each, and so
   are words within classes. A word never seen takes the part that each class
   keeps for such a word, weighted by the chance of the class.

A null or empty text is one end token. Repeated texts are scored alike. Extra
columns are ignored; without any training text all words are unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ocelot.llm.packed import pack, rows, unpack
from ocelot.llm.tables import Workspace, shuffle_partitions
from ocelot.llm.text_arrays import chunks, words

FREQUENT = 1024
# occurrences whose evidence is summed at a time
STRIPE = 1 << 14
# chunks of text whose words are filed together; more take more memory, fewer make more rows
CHUNKS = 2

COUNTED = pa.schema({"part": pa.int32(), "words": pa.binary(), "counts": pa.binary()})
CONTEXTS = pa.schema({"part": pa.int32(), "homes": pa.binary(), "words": pa.binary(), "counts": pa.binary(), "around": pa.binary()})
FOUND = pa.schema({"bucket": pa.int32(), "words": pa.binary(), "counts": pa.binary(), "classes": pa.binary(), "types": pa.list_(pa.int64())})


def owner(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """The class of each word from a matrix of bigram counts, words in falling order of frequency."""

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    label = np.arange(len(bigrams)) % classes
    member = np.eye(classes)[label]
    between = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = 0
        for word, before in enumerate(label.copy()):
            own = bigrams[word, word]
            after = np.bincount(label, bigrams[word], classes)
            ahead = np.bincount(label, bigrams[:, word], classes)
            after[before] -= own
            ahead[before] -= own
            between[before] -= after
            between[:, before] -= ahead
            between[before, before] -= own
            right, left = f(between + after) - f(between), f(between + ahead[:, None]) - f(between)
            here = np.diag(between)
            gain = right.sum(1) - np.diag(right) + left.sum(0) - np.diag(left) + f(here + after + ahead + own) - f(here)
            out, into = between.sum(1), between.sum(0)
            gain -= f(out + after.sum() + own) - f(out) + f(into + ahead.sum() + own) - f(into)
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[before] + 1e-6 else int(before)
            between[best] += after
            between[:, best] += ahead
            between[best, best] += own
            moved += best != before
            label[word] = best
        if not moved:
            break
    return label


def _look_up(known: np.ndarray, values: np.ndarray, missing: int, hashes: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.full(len(hashes), missing, values.dtype)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, values[at], missing)


def _nearest(states: np.ndarray, row: np.ndarray, known: np.ndarray, end: int) -> np.ndarray:
    """For each word, the state of the last known word before it in its text, or ``end``."""
    last = np.maximum.accumulate(np.where(known, np.arange(len(states)), -1))
    last = np.concatenate(([-1], last[:-1]))
    return np.where((last >= 0) & (row[last] == row), states[last], end)


def class_count(types: int) -> int:
    """The number of classes for so many different words: it grows eightfold when they grow 500-fold."""
    return max(4, min(round(2 * types ** (1 / 3)), FREQUENT))


def best_classes(word: np.ndarray, left: np.ndarray, right: np.ndarray, before: np.ndarray, after: np.ndarray, words: int) -> np.ndarray:
    """The class of each of ``words`` words whose occurrences have the largest sum of before[left class] + after[right class]."""
    total = np.zeros((words, before.shape[1]), np.float32)
    turn = np.argsort(word, kind="stable")
    for first in range(0, len(word), STRIPE):
        own = turn[first : first + STRIPE]
        starts = np.flatnonzero(np.concatenate(([True], word[own][1:] != word[own][:-1])))
        total[word[own][starts]] += np.add.reduceat(before[left[own]] + after[right[own]], starts, axis=0)
    return total.argmax(axis=1)


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score (words alone) and score, as log10 probabilities."""
    spark = documents.sparkSession
    work, parts = Workspace(spark, "language-model"), shuffle_partitions(spark)
    buckets = 2 * parts
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"), F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"))
    training = texts.where("learn").select("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(words(chunk).hash, return_counts=True) for chunk in chunks(batch.column("text"))]
            if found:
                hashes, counts = map(np.concatenate, zip(*found, strict=True))
                yield rows(COUNTED, [{"part": part, **own} for part, own in pack(owner(hashes, parts), parts, words=hashes, counts=counts.astype(np.int64))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = [], []
        for batch in batches:
            hashes += unpack(batch.column("words"), np.uint64)
            counts += unpack(batch.column("counts"), np.int64)
        if hashes:
            every, place = np.unique(np.concatenate(hashes), return_inverse=True)
            total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
            top = np.lexsort((every, -total))[:FREQUENT]
            yield pa.RecordBatch.from_arrays([pa.array([len(every)]), pa.array([total.sum()]), pa.array([every[top].view(np.int64)]), pa.array([total[top]])], ["types", "tokens", "words", "counts"])

    packed = "part int, words binary, counts binary"
    totals = work.keep(training.mapInArrow(counted, packed).repartitionById(parts, F.col("part")).mapInArrow(summed, "types long, tokens long, words array<long>, counts array<long>"))
    size = totals.agg(F.coalesce(F.sum("types"), F.lit(0)).alias("types"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).first()
    top = totals.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.*").orderBy(F.desc("counts"), "words").limit(FREQUENT).collect()
    frequent, frequency = np.array([r.words for r in top], np.int64).view(np.uint64), np.array([r.counts for r in top], np.int64)
    classes = class_count(size.types)
    # states: the classes, the end of a text, a word never seen
    end, unseen, states_all = classes, classes + 1, classes + 2
    order = np.argsort(frequent)
    known, rank = frequent[order], order.astype(np.int64)

    def bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.zeros(len(known) ** 2, np.int64)
            for chunk in chunks(batch.column("text")):
                found = words(chunk)
                index = _look_up(known, rank, -1, found.hash)
                row, index = found.row[index >= 0], index[index >= 0]
                same = row[1:] == row[:-1]
                pairs += np.bincount(index[:-1][same] * len(known) + index[1:][same], minlength=len(pairs))
            pair = np.flatnonzero(pairs)
            yield rows(COUNTED, [{"part": part, **own} for part, own in pack(pair % parts, parts, words=pair, counts=pairs[pair])])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(len(known) ** 2, np.int64)
        for batch in batches:
            for pair, count in zip(unpack(batch.column("words"), np.int64), unpack(batch.column("counts"), np.int64), strict=True):
                pairs[pair] += count
        pair = np.flatnonzero(pairs)
        yield rows(COUNTED, [{"part": 0, "words": pair, "counts": pairs[pair]}])

    matrix = np.zeros(len(known) ** 2)
    for r in training.mapInArrow(bigrams, packed).repartitionById(parts, F.col("part")).mapInArrow(added, packed).collect() if len(known) else []:
        matrix[np.frombuffer(r.words, np.int64)] = np.frombuffer(r.counts, np.int64)
    matrix = matrix.reshape(len(known), len(known))
    label = exchange(matrix, classes)
    member = np.eye(classes)[label]
    between = member.T @ matrix @ member + 0.5
    follows, share = between / between.sum(1, keepdims=True), between.sum(0) / between.sum()
    before = np.vstack((np.log(follows / share), np.zeros((1, classes)))).astype(np.float32)
    after = np.vstack((np.log(follows.T), np.zeros((1, classes)))).astype(np.float32)
    # a word's two neighbours as one number
    code = np.int16 if (classes + 1) ** 2 < 2**15 else np.int32
    known_class, known_count = label[order].astype(np.int64), frequency[order]

    def filed_contexts(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        home, hashes, around = map(np.concatenate, zip(*found, strict=True))
        turn = np.lexsort((hashes, home))
        out = []
        for part, own in pack(owner(hashes[turn], parts), parts, homes=home[turn], words=hashes[turn], around=around[turn]):
            # one entry for each word of a bucket, with all its neighbours
            first = np.flatnonzero(np.concatenate(([True], (own["words"][1:] != own["words"][:-1]) | (own["homes"][1:] != own["homes"][:-1]))))
            learnt = own["around"] >= 0
            out.append({"part": part, "homes": own["homes"][first], "words": own["words"][first], "counts": np.add.reduceat(learnt, first, dtype=np.int32), "around": own["around"][learnt]})
        return rows(CONTEXTS, out)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, learns, homes = [], batch.column("learn").to_numpy(zero_copy_only=False), batch.column("bucket").to_numpy()
            for chunk in chunks(batch.column("text")):
                own = words(chunk)
                state = _look_up(known, known_class, -1, own.hash)
                left = _nearest(state, own.row, state >= 0, end)
                right = _nearest(state[::-1], own.row[::-1], state[::-1] >= 0, end)[::-1]
                rare, row = state < 0, chunk.first + own.row[state < 0]
                found.append((homes[row], own.hash[rare], np.where(learns[row], left[rare] * (classes + 1) + right[rare], -1).astype(code)))
                if len(found) == CHUNKS:
                    yield filed_contexts(found)
                    found = []
            if found:
                yield filed_contexts(found)

    def classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        homes, hashes, counts, around = [], [], [], []
        for batch in batches:
            homes += unpack(batch.column("homes"), np.int32)
            hashes += unpack(batch.column("words"), np.uint64)
            counts += unpack(batch.column("counts"), np.int32)
            around += unpack(batch.column("around"), code)
        if homes:
            every, place = np.unique(np.concatenate(hashes), return_inverse=True)
            times = np.concatenate(counts)
            total = np.bincount(place, times, len(every)).astype(np.int64)
            left, right = np.divmod(np.concatenate(around), classes + 1)
            chosen = best_classes(np.repeat(place, times), left, right, before, after, len(every)).astype(np.int16)
            types = np.bincount(chosen[total > 0], minlength=classes).tolist()
            pairs = np.unique(np.concatenate(homes).astype(np.int64) * len(every) + place)
            home, place = np.divmod(pairs[total[pairs % len(every)] > 0], len(every))
            out = [{"bucket": bucket, **own, "types": None} for bucket, own in pack(home, buckets, words=every[place], counts=total[place], classes=chosen[place])]
            yield rows(FOUND, [*out, {"bucket": None, "types": types}])

    by_home = texts.groupBy("bucket")
    filed = texts.select("text", "learn", "bucket").mapInArrow(contexts, "part int, homes binary, words binary, counts binary, around binary").repartitionById(parts, F.col("part"))
    dictionary = work.keep(filed.mapInArrow(classified, "bucket int, words binary, counts binary, classes binary, types array<long>"))

    def described(left: pa.Table, right: pa.Table) -> pa.Table:
        hashes, counts, labels = (np.concatenate([own, *unpack(right[name], own.dtype)]) for name, own in (("words", known), ("counts", known_count), ("classes", known_class.astype(np.int16))))
        turn = np.argsort(hashes)
        hashes, counts, labels = hashes[turn], counts[turn], labels[turn].astype(np.int64)
        out = []
        for chunk in chunks(left["text"]):
            n, own = chunk.last - chunk.first, words(chunk)
            count, state = _look_up(hashes, counts, 0, own.hash), _look_up(hashes, labels, unseen, own.hash)
            place = np.arange(len(own.row)) + own.row  # an end token after each text
            ends = np.searchsorted(own.row, np.arange(n), "right") + np.arange(n)
            states, row = np.full(len(own.row) + n, end), np.repeat(np.arange(n), np.diff(np.concatenate(([-1], ends))))
            states[place] = state
            previous = np.concatenate(([end], states[:-1]))
            step, times = np.unique(row * states_all**2 + previous * states_all + states, return_counts=True)
            lists = np.searchsorted(step, np.arange(n + 1) * states_all**2).astype(np.int32)
            columns = [left["doc_id"].combine_chunks()[chunk.first : chunk.last], left["learn"].combine_chunks()[chunk.first : chunk.last], pa.array(np.bincount(row, minlength=n)), pa.array(np.bincount(own.row[count > 0], minlength=n)), pa.array(np.bincount(own.row, np.log10(count + 0.5), n))]
            columns += [pa.ListArray.from_arrays(pa.array(lists), pa.array(values.astype(np.int32))) for values in (step % states_all**2, times)]
            out.append(pa.RecordBatch.from_arrays(columns, schema=described_schema))
        return pa.Table.from_batches(out, schema=described_schema)

    described_schema = pa.schema({"doc_id": pa.int64(), "learn": pa.bool_(), "n_tokens": pa.int64(), "n_words_known": pa.int64(), "log_counts": pa.float64(), "steps": pa.list_(pa.int32()), "times": pa.list_(pa.int32())})
    entries = dictionary.where("bucket is not null").select("bucket", "words", "counts", "classes")
    stats = work.keep(by_home.cogroup(entries.groupBy("bucket")).applyInArrow(described, "doc_id long, learn boolean, n_tokens long, n_words_known long, log_counts double, steps array<int>, times array<int>"))

    moves = np.zeros(states_all**2)
    for r in stats.where("learn").select(F.explode(F.arrays_zip("steps", "times")).alias("s")).groupBy("s.steps").agg(F.sum("s.times").alias("n")).collect():
        moves[r.steps] = r.n
    moves = moves.reshape(states_all, states_all)[:, : end + 1]
    types = np.append(np.bincount(label, minlength=classes), 1.0)
    for r in dictionary.where("types is not null").select(F.posexplode("types")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        types[r.pos] += r.n
    within, ended = moves.sum(0), float(moves[:, end].sum())
    chance = (moves + 0.5) / (moves + 0.5).sum(1, keepdims=True)
    chance[unseen] = (within + 0.5) / (within + 0.5).sum()
    # no word but the end token is in its class, and a text can't end in an unseen word's stead
    room = np.append(within[:end] + 0.5 * (types[:end] + 1), 1.0)
    steps = np.concatenate((np.log10(chance / room), np.log10((chance[:, :end] * 0.5 / room[:end]).sum(1, keepdims=True) / 0.5)), axis=1).reshape(-1)
    tokens, distinct = int(size.tokens + ended), int(size.types + (ended > 0))

    table = F.lit(steps)
    walked = F.aggregate(F.arrays_zip("steps", "times"), F.lit(0.0), lambda total, s: total + F.get(table, s["steps"]) * s["times"])
    return work.finish(
        stats.select(
            "doc_id",
            "n_tokens",
            (F.col("n_words_known") + int(ended > 0)).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("log_counts") + float(np.log10(ended + 0.5)) - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))).alias("base_score"),
            (F.col("log_counts") + walked).alias("score"),
        )
    )
