"""Corpus jobs over the ``documents``, ``embeddings``, ``benchmark`` and ``labels`` tables of a folder.

Each takes (spark, tables_dir), applies one operator to every row and whole text,
and returns ids with counts and digests of the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    byte_bpe,
    centroid_clusters,
    chat_format,
    cross_entropy,
    decontamination,
    language_id,
    line_dedup,
    quality_rules,
    sharding,
    simhash_links,
    token_attribution,
    toxicity,
)
from blotter.llm.words import read_vocabulary

N_SHARDS = 24
#: Shingle length in words and greatest distance in bits between near-duplicates.
SIMHASH_WORDS, SIMHASH_BITS = 4, 4
TOXIC_SCORE = 0.7
#: Clusters of the embeddings, rounds of their search, components of a vector and what its centroids are drawn by.
CLUSTERS, CLUSTER_ROUNDS, DIMS, CLUSTER_SEED = 40, 5, 64, 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> bytes:
    """A rank file of the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    judged = quality_rules.judged(docs, table(spark, tables_dir, "labels"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *[f"quality.{name}" for name in names], "kept", "quality.badness")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it, shards being equal in bytes."""
    placed = sharding.byte_shards(table(spark, tables_dir, "documents").select("doc_id", "text"), N_SHARDS)
    return placed.select(
        "doc_id", "size", F.col("digest").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = simhash_links.near_duplicates(docs, width=SIMHASH_WORDS, max_bits=SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from learning."""

    def third(key):
        return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 3

    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(third(F.col("doc_id")) != 1)
    score = toxicity.toxicity("text", toxicity.fit(docs, labels))
    return docs.select("doc_id", (third(F.col("doc_id")) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def document_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    counted = token_attribution.section_tokens(F.col("text"), vocabulary("byte_bpe_50k.tiktoken"))
    docs = table(spark, tables_dir, "documents").select("doc_id", counted.alias("counted"))
    return docs.select("doc_id", "counted.n_tokens", "counted.sections")


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    coded = table(spark, tables_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return decontamination.benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like the documents labelled good."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    good = table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("good")).distinct()
    # Labels grow with the documents, so they are merged by id at every size rather than sent to every task.
    marked = docs.join(good.hint("merge"), "doc_id", "left").select("doc_id", "text", F.coalesce("good", F.lit(False)).alias("target"))
    return cross_entropy.cross_entropy_difference(marked)


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many repeat an earlier document, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it is from the centroid, and a digest of that."""
    found = centroid_clusters.centroid_clusters(
        table(spark, tables_dir, "embeddings"), k=CLUSTERS, rounds=CLUSTER_ROUNDS, dims=DIMS, seed=CLUSTER_SEED
    )
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).drop("centroid")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    docs = table(spark, tables_dir, "documents")
    found = language_id.language(F.col("text"), language_id.fit(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def chat_digests(records: DataFrame) -> DataFrame:
    """Per record (``conv_id``, ``record``) counts and digests, read back from its formatted text."""
    chats = chat_format.formatted_chats(records)
    trained = chat_format.read_loss_text(F.col("formatted"), F.col("loss"))
    read = chats.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"))
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
