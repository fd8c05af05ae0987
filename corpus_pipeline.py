"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; all but the
last return the columns they were given. ``run`` stores every stage in the session's
shared folder, so a lost executor costs a part of one stage.

Documents have the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; others, whatever
their names, are passed on. Null and empty texts don't pass the quality rules. Rows equal in
id and text are one document, of which near-duplicate removal keeps one row; a null id is
an id of its own for each text. An empty table stays empty.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_bpe, decontamination, line_dedup, quality_rules, queries, simhash_links
from blotter.llm.words import utf8
from blotter.storage import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Words of the shortest benchmark items that remove a document; shorter ones are common phrases.
LEAST_ITEM_WORDS = 8


def _row_key() -> Column:
    """Tells documents apart even where ids are missing or repeated; rows with an id come first."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))


def passing_on(stage):
    """Keep the caller's other columns away from ``stage``, which may use their names, and give them back."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        names = {name: name if name in COLUMNS else f"passed_on_{i}" for i, name in enumerate(docs.columns)}
        kept = stage(spark, docs.toDF(*names.values()), tables_dir)
        return kept.select(*names.values()).toDF(*names)

    return run


@passing_on
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    judged = quality_rules.judged(docs, queries.table(spark, tables_dir, "labels"))
    return judged.where("kept").select(*docs.columns)


@passing_on
def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    reduced = line_dedup.drop_repeated_lines(docs)
    return reduced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@passing_on
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    rows = docs.select(_row_key().alias("row"), "text")
    found = simhash_links.near_duplicates(rows, key="row", width=queries.SIMHASH_WORDS, max_bits=queries.SIMHASH_BITS)
    first = stored(found.where("row = component_id").groupBy("row").count(), "kept_documents")
    keyed = docs.withColumn("row", _row_key())
    single = keyed.join(first.where("count = 1"), "row", "left_semi")
    # Only rows that share id and text are moved to pick one of them.
    repeated = keyed.join(first.where("count > 1"), "row", "left_semi").dropDuplicates(["row"])
    return single.unionByName(repeated)


@passing_on
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items of ``LEAST_ITEM_WORDS`` words or more."""
    rows = docs.select(_row_key().alias("row"), "text")
    found = decontamination.benchmark_overlaps(rows, queries.table(spark, tables_dir, "benchmark"), key="row")
    leaks = stored(found.where(F.col("item_words") >= LEAST_ITEM_WORDS).select("row").distinct(), "leaks")
    return docs.withColumn("row", _row_key()).join(leaks, "row", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    ranks = queries.vocabulary("byte_bpe_multi_50k.tiktoken")
    coded = docs.select("doc_id", "lang", "source", "text", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    exact = F.col("coded.decoded") == utf8("text")
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.ids", exact.alias("exact"))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
