"""Cleans a folder's documents for training a language model, stage by stage.

Each stage takes (spark, docs, folder), where docs are the documents that the
stage before kept, and returns those that it keeps, with the same columns; the
last one adds the documents' subword pieces. Columns other than doc_id, text and
n_chars pass unchanged, whatever their names. Null and empty texts are clean, and
so are documents without an id, which nothing can be found out about. Repeated
rows share their fate. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.llm import decontamination, near_duplicates, repeated_passages, subwords, toxicity
from ocelot.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that a classifier trained on the folder's labels rejects."""
    rejected = toxicity.classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("predicted = 1")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    others = near_duplicates.near_duplicates(docs).where("not kept")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has out of the texts; every document stays.

    Rows of one id and one length are taken for copies of each other.
    """
    cut = repeated_passages.remove_repeats(docs, whole_characters=True).where("n_removed > 0")
    cut = cut.groupBy(F.col("doc_id").alias("cut_id"), "n_bytes").agg(F.decode(F.first("kept"), "UTF-8").alias("rest"))
    changed = docs.join(cut, (docs["doc_id"] == cut["cut_id"]) & (F.octet_length(docs["text"]) == cut["n_bytes"]), "left")
    new = {"text": F.coalesce(cut["rest"], docs["text"]), "n_chars": F.when(cut["rest"].isNull(), docs["n_chars"]).otherwise(F.length(cut["rest"]))}
    return changed.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that contain a benchmark item."""
    found = decontamination.find_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' subword pieces, in place of their texts."""
    return subwords.encode_texts(docs, subwords.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("subword_encoding", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared folder before the next stage."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
