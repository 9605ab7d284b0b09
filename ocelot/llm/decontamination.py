"""Benchmark decontamination by size-partitioned MinHash containment search.

A document contains a benchmark item if it holds 75 % or more of the item's
distinct five-word shingles, wherever they stand. Documents may be thousands of
times longer than items, so that their similarity says nothing; what counts is
containment, and it is searched from the item's side:

1. Each item keeps a MinHash sketch, its k shingles of lowest hash. Each of them
   is in a containing document with a chance of at least 0.75. Items are
   partitioned by size, and k follows from the partition: up to 64 shingles a
   quarter of them and one more, so that no containing document can miss them
   all; above, 17 (a miss has a chance of 1e-10).
2. Documents that hold any shingle of a sketch are candidates for its item.
3. Candidates are verified on the full shingle sets.

Words are lower-cased and end at white space; fewer than five count as one
shingle. Null or empty texts, items included, match nothing. Repeated items are
found each for itself. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 0.75


def with_shingles(texts: DataFrame) -> DataFrame:
    """Adds shingles, the hashes of a text's five-word shingles in order; null for a text without words.

    The words are a column of their own, so that they are split once a row and
    not once a shingle. Filters on it would repeat the split.
    """
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1))))
    return texts.withColumn("words", words).withColumn("shingles", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, 5)))).drop("words", "text")


def sketches(items: DataFrame) -> DataFrame:
    """(item_id, shingles, sketch) for each item that has words."""
    sets = with_shingles(items.select("item_id", "text")).withColumn("shingles", F.array_distinct("shingles"))
    size = F.size("shingles")
    k = F.when(size <= 64, F.floor(size / 4) + 1).otherwise(17).cast("int")
    ranked = F.array_sort(F.transform("shingles", lambda h: F.struct(F.xxhash64(h, F.lit(1)).alias("rank"), h.alias("h"))))
    return sets.withColumn("sketch", F.slice(ranked, F.lit(1), k)["h"])


def find_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles) for each item that a document contains."""
    known = sketches(items)
    texts = documents.select("doc_id", "text")
    probes = known.select("item_id", F.explode_outer("sketch").alias("h"))
    candidates = with_shingles(texts).select("doc_id", F.explode_outer("shingles").alias("h")).join(probes, "h").select("doc_id", "item_id").distinct()
    sets = with_shingles(texts.join(candidates, "doc_id")).withColumnRenamed("shingles", "held")
    checked = sets.join(known, "item_id").select("doc_id", "item_id", F.size(F.array_intersect("shingles", "held")).alias("shared"), F.size("shingles").alias("item_shingles"))
    return checked.where(F.col("shared") >= SHARE * F.col("item_shingles"))
