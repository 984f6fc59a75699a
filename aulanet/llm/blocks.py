"""Blocks of documents: groups of bounded size that get back what the whole corpus says of their keys.

A document's block follows from its id, so a task that is run again sees the same
block.  A block sends each of its keys once, with a count.  The totals over all
blocks come back to just the blocks that hold the key.  So a word or passage that is
in every document costs one row per block, and no task holds more than some blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20


def block_count(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> int:
    """How many blocks of about ``block_bytes`` of text the table makes."""
    total = docs.agg(F.sum(F.octet_length(text)).alias("n")).first()["n"]
    return max(1, math.ceil((total or 0) / block_bytes))


def in_blocks(docs: DataFrame, blocks: int, key: str = "doc_id") -> DataFrame:
    """The table with a column ``_block``, from a hash of the key."""
    return docs.withColumn("_block", F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).cast("int"))


def with_totals(keys: DataFrame) -> DataFrame:
    """Rows (_block, key, n), one for each block and key at most a few times, with ``total``: n over all blocks."""
    return keys.withColumn("total", F.sum("n").over(Window.partitionBy("key")))
