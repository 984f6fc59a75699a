"""Corpus jobs over a dataset folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.llm.archives import new_archive_folder, read_archives, write_archives
from aulanet.llm.collocations import collocations
from aulanet.llm.fingerprints import fingerprint_documents
from aulanet.llm.language_model import score_documents
from aulanet.llm.mixing import mix_sources
from aulanet.llm.near_duplicates import near_duplicates
from aulanet.llm.neighbours import nearest_neighbours
from aulanet.llm.packing import cut_documents, pack_pieces
from aulanet.llm.quality import judge_documents
from aulanet.llm.repeated_passages import remove_repeated_passages
from aulanet.llm.similar_vectors import near_duplicate_vectors
from aulanet.llm.url_rules import judge_urls


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words per document, words removed as repeated passages of 35 or more, and a digest of the words kept."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs, single_spaced=True)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


#: Verdict, host and path of the standing URL rules.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL; URLs that no rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(_table(spark, sf_dir, "pages"), rules)


def source_mix_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighed 5, 2, 1 in turn, takes from each document."""
    return mix_sources(_table(spark, sf_dir, "documents")).drop("finish")


def place_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document's tokens lies in training sequences of 1024 tokens.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_documents(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))
    packed = pack_pieces(pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_sequences_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in training sequences."""
    return place_documents(_table(spark, sf_dir, "documents"))


def fingerprints_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with those of an edited text and of the next document."""
    return fingerprint_documents(_table(spark, sf_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector, searched among all."""
    vectors = _table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def page_archives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives every page, reads the archives back, and reports each record's type and payload digest."""
    pages = _table(spark, sf_dir, "pages")
    records = read_archives(spark, write_archives(pages, new_archive_folder(spark)))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest id."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def quality_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's scores for junk and for abuse, and whether it is good enough to keep."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return judge_documents(docs, _table(spark, sf_dir, "labels")).drop("text")


def language_scores_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's log10 probability; every fifth document, by a checksum of its id, is held out."""
    return score_documents(_table(spark, sf_dir, "documents"), held_out="pmod(crc32(cast(doc_id as string)), 5) = 1")


def collocations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 closest phrases of two to four words in each language, among those that occur 30 times or more."""
    return collocations(_table(spark, sf_dir, "documents"))


def similar_vectors_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which vectors are near-duplicates of others, by a cosine of 0.95 or more."""
    return near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))
