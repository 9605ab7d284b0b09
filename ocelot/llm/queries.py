"""The corpus operators applied to whole tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.llm import decontamination, language_model, licenses, main_text, nearest, near_duplicates, quality, repeated_passages, sharding, subwords, toxicity, vector_codes, whitening
from ocelot.llm.tables import Workspace
from ocelot.session import scratch_dir

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, base, "documents"))


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    found = repeated_passages.remove_repeats(_table(spark, base, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def subword_pieces(spark: SparkSession, base: str) -> DataFrame:
    """A sampled segmentation of each document, checked by decoding it."""
    return subwords.encode_texts(_table(spark, base, "documents"), subwords.load_vocabulary())


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's toxicity, by a model that has not seen the labels of fold 1 of 3."""
    held_out = _fold(3) == 1
    scored = toxicity.classify(_table(spark, base, "documents"), _table(spark, base, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item that a document contains."""
    return decontamination.find_contaminated(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def largest_products(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors with the largest products for every fiftieth vector."""
    return nearest.top_k(_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(_table(spark, base, "pages"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licence that each document is, and the licence notices in it."""
    return licenses.scan_licenses(_table(spark, base, "documents"), licenses.known_digests(spark))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Each document's probability by a model that has not read fold 1 of 5."""
    held_out = _fold(5) == 1
    return language_model.score_texts(_table(spark, base, "documents"), ~held_out).withColumn("held_out", held_out)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of each document, read from the shards written to the shared folder."""
    placed = sharding.place(_table(spark, base, "documents"), F.col("doc_id"), SHARDS)
    folder = f"{scratch_dir(spark, 'shards')}/documents"
    sharding.write_shards(placed, folder)
    return spark.read.schema(placed.schema).parquet(folder).select("slot", "doc_id", "shard")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's quality, by a model that has not seen the labels of fold 1 of 3."""
    held_out = _fold(3) == 1
    scored = quality.classify(_table(spark, base, "documents"), _table(spark, base, "labels").where(~held_out), metadata=["n_chars"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each vector's code of four bytes, how far it is from the vector, and a digest of the codebooks."""
    work = Workspace(spark, "vector-codes")
    coded, codebooks = vector_codes.compress(_table(spark, base, "embeddings"), work)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    found = vector_codes.with_label_error(work.keep(coded))
    return work.finish(found.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each vector along the four main directions of all distinct ones; a deviation beyond 64 bits is null."""
    work = Workspace(spark, "whitening")
    found = whitening.whiten(_table(spark, base, "embeddings"), work)
    return work.finish(found.withColumn("deviation", F.col("deviation").try_cast("long")))
