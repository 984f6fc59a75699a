"""Verdicts on URLs by a list of canonical URL prefixes.

The list goes into a blocked Bloom filter: each entry sets up to four bits of one 64-bit
word, and a parameter bounds the number of words.  Every prefix that a URL could be listed
under is tested against the filter.  Only possible hits go on to a hash join with the list
itself, which removes the false positives.  All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_FILTER_WORDS = 1 << 18


def canonical_parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL column.  Both are empty for null and for text without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, "(?s)^.*?://(.*)$", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _word(entry: str, words: int) -> Column:
    return F.pmod(F.xxhash64(entry), F.lit(words))


def _bits(entry: str) -> Column:
    """Up to four of 64 bits, from a hash that is independent of the word's."""
    spread = F.xxhash64(F.lit("bits"), entry)
    places = [F.shiftrightunsigned(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(4)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places])


def bloom_filter(entries: DataFrame, entry: str = "entry", max_words: int = MAX_FILTER_WORDS) -> tuple[DataFrame, int]:
    """The filter's non-empty words as rows (word, bits), and the number of words it has: one per
    four entries, up to ``max_words``.  Beyond that more false positives pass, none of which lasts."""
    words = min(max_words, max(1, entries.count() // 4))
    return entries.groupBy(_word(entry, words).alias("word")).agg(F.bit_or(_bits(entry)).alias("bits")), words


def possible_members(rows: DataFrame, entry: str, entries: DataFrame, max_words: int = MAX_FILTER_WORDS) -> DataFrame:
    """The rows whose ``entry`` may be in the column of that name of ``entries``, by a filter of bounded size.
    All that are in it stay, and some others."""
    listed, words = bloom_filter(entries, entry, max_words)
    return rows.withColumn("_word", _word(entry, words)).join(F.broadcast(listed), F.col("_word") == F.col("word")).filter(F.col("bits").bitwiseAND(_bits(entry)) == _bits(entry)).select(*rows.columns)


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row (key, host, path, rule, verdict) for each row of ``urls``.

    ``rules`` has columns verdict, host and path.  A rule fits its host and all subdomains if
    the URL's path starts with the rule's.  The longest fitting rule gives the verdict, among
    equally long ones that with the longer host, then the last by verdict.  Without one, ``rule``
    is null and the verdict ``default``.  Null URLs and URLs without ``://`` have an empty host
    and path, which only a rule of that kind fits.  Rows equal in key and URL parts come back as
    often as they came in, null keys too.  An empty list gives every URL the default.
    """
    rules = rules.select("verdict", "host", "path", F.concat("host", "path").alias("entry"))
    listed, words = bloom_filter(rules)
    shapes = rules.groupBy(F.length("path").alias("n")).agg(F.max(F.size(F.split("host", "\\."))).alias("labels"))
    shapes = shapes.agg(F.sort_array(F.collect_set("n")).alias("n"), F.max("labels").alias("labels")).first()
    lengths = F.array(*map(F.lit, shapes["n"])) if shapes["n"] else F.array().cast("array<int>")
    host, path = canonical_parts(url)
    rows = urls.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    # No listed host has more labels than these, so a host of any length has few endings to look up.
    rows = rows.withColumn("labels", F.split(F.substring_index("host", ".", -(shapes["labels"] or 1)), "\\."))
    hosts = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda k: F.array_join(F.slice("labels", k, F.size("labels")), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    entries = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(h.alias("host"), p.alias("path")))))
    asked = rows.select("key", "host", "path", F.posexplode_outer(entries).alias("at", "part")).select("key", "host", "path", "at", F.concat("part.host", "part.path").alias("asked"))
    asked = asked.withColumn("word", _word("asked", words))
    possible = asked.join(F.broadcast(listed), "word", "left").withColumn(  # as many rows as the filter has words, at most
        "asked", F.when(F.col("bits").bitwiseAND(_bits("asked")) == _bits("asked"), F.col("asked"))
    )
    possible = possible.filter("asked is not null or coalesce(at, 0) = 0").drop("word", "bits")
    fitting = rules.groupBy("entry").agg(F.max(F.struct(F.length("host").alias("size"), "verdict")).alias("best")).select("entry", F.col("best.size").alias("size"), F.col("best.verdict").alias("judged"))
    hits = possible.join(fitting, F.col("asked") == F.col("entry"), "left")
    best = F.max(F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("length"), "size", "entry", "judged")))
    judged = hits.groupBy("key", "host", "path").agg(best.alias("best"), F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("times"))
    once = judged.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
    return once.select(F.col("key").alias(key), "host", "path", F.col("best.entry").alias("rule"), F.coalesce("best.judged", F.lit(default)).alias("verdict"))
