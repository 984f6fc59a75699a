"""From raw documents to training sequences: five stages, each on all that the one before kept.

Every stage takes (spark, docs, sf_dir) and returns a table.  ``run`` writes each result to
the session's shared folder and reads it back for the next stage.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.llm.jobs import place_documents
from aulanet.llm.mixing import mix_sources
from aulanet.llm.near_duplicates import near_duplicates
from aulanet.llm.quality import judge_documents
from aulanet.llm.repeated_passages import remove_repeated_passages
from aulanet.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither junk nor abuse."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    return judge_documents(docs, labels).filter("keep").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of near-duplicates.  Ids may be null or repeat:
    each row has a number of its own, written so that it stays the same.  A document without an id comes last."""
    rows, _ = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    order = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"), "_row")
    first = near_duplicates(rows, key="_row").join(rows.select("_row", order.alias("order")), "_row").groupBy("class_id").agg(F.min("order").alias("order"))
    return rows.join(first.select("order._row"), "_row", "left_semi").select(*docs.columns)


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that repeat; those with nothing else go."""
    cleaned = remove_repeated_passages(docs).filter("n_words = 0 or n_removed < n_words")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes most of it.  Ids may be null or repeat, so rows are
    known by two hashes of all they hold.  Equal rows count as one that is taken as often as all of them."""
    content = F.concat(*[F.hex(F.xxhash64(F.lit(seed), *docs.columns)) for seed in range(2)])
    rows = docs.withColumn("_content", content)
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mix_sources(rows, key="_content").filter("size > 0").groupBy("_content").agg(F.sum(times).cast("int").alias("_times")).filter("_times > 0")
    return rows.dropDuplicates(["_content"]).join(taken, "_content").withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of the documents' tokens in sequences of 1024 tokens."""
    return place_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", own_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
