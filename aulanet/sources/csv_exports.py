"""CSV export files of flat interactions: reading, line validation and ingest.

Exports are comma-separated with a header naming the eleven interaction
columns.  A field is either text without double quotes and commas, or a
quoted field: optional spaces, a double quote, text in which every inner quote
is doubled, a closing quote and optional spaces.  A data line is valid when it
is exactly eleven such fields; empty lines are skipped; any other line is
quarantined as ``wrong_fields`` (it splits into fields, but not eleven) or
``malformed`` (it cannot be split, e.g. an unclosed quote).

Validation is a handful of regular-expression Column expressions over the
``line`` column, so it runs in the scan stage with no Python per row.  Exports
that are already files can be read with ``read_csv`` (Spark's CSV reader with
an explicit all-text schema) or turned into line rows with ``file_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.functions.text import clean_text
from aulanet.sources.tables import FLAT_SCHEMA, INTERACTION_COLUMNS

# One field: a quoted field (spaces allowed around it, inner quotes doubled) or bare text.
# The quantifiers are possessive: a valid closing quote is never followed by another
# quote, so no match needs to give characters back, and Java's matcher then loops
# instead of recursing once per character on values of several KB.
_QUOTED = r' *+"(?:[^"]++|"")*+" *+'
_BARE = r'[^",]*+'
_FIELD = f"(?:{_QUOTED}|{_BARE})"
_SPLITTABLE = f"^{_FIELD}(?:,{_FIELD})*\\z"
_ELEVEN = "^" + ",".join([f"({_QUOTED}|{_BARE})"] * len(INTERACTION_COLUMNS)) + r"\z"
_BOM = "\ufeff"


def field_value(raw) -> F.Column:
    """The value of one field: quotes and surrounding spaces removed, doubled quotes made single."""
    quoted = raw.rlike(f"^{_QUOTED}\\z")
    inner = F.regexp_replace(F.regexp_replace(raw, r'^ *+"|" *+$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(raw)


def field_count(line) -> F.Column:
    """Number of fields of a splittable line: commas outside quoted sections, plus one."""
    bare = F.regexp_replace(line, r'"(?:[^"]++|"")*+"', "")
    return F.size(F.split(bare, ",", -1)).cast("bigint")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag each line of (file_name, line_no, line) as header, empty, valid, wrong_fields or malformed.

    Valid lines also carry the eleven cleaned values under the column names.
    """
    line = F.col("line")
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.length(line) == 0, F.lit("empty"))
        .when(line.rlike(_ELEVEN), F.lit("valid"))
        .when(line.rlike(_SPLITTABLE), F.lit("wrong_fields"))
        .otherwise(F.lit("malformed"))
    )
    values = [
        F.when(F.col("kind") == "valid", clean_text(field_value(F.regexp_extract(line, _ELEVEN, i + 1)))).alias(c)
        for i, c in enumerate(INTERACTION_COLUMNS)
    ]
    tagged = lines.select("file_name", "line_no", "line", kind.alias("kind"))
    return tagged.select("file_name", "line_no", "line", "kind", *values)


def header_ok(line) -> F.Column:
    """True when a header line names the eleven columns in order (case and a leading BOM ignored)."""
    text = F.lower(F.regexp_replace(line, f"^{_BOM}", ""))
    names = F.transform(F.split(text, ",", -1), lambda f: F.btrim(field_value(f), F.lit(" ")))
    expected = F.array(*[F.lit(c) for c in INTERACTION_COLUMNS])
    return F.coalesce(names == expected, F.lit(False))


def validation_report(lines: DataFrame) -> DataFrame:
    """Per export file: header check and counts of data lines by outcome."""
    tagged = classify_lines(lines)

    def count(k):
        return F.count(F.when(F.col("kind") == k, 1)).cast("bigint")

    return tagged.groupBy("file_name").agg(
        F.max(F.when(F.col("kind") == "header", header_ok(F.col("line")))).alias("header_ok"),
        F.count(F.when(F.col("kind") != "header", 1)).cast("bigint").alias("data_lines"),
        count("empty").alias("empty"),
        count("valid").alias("valid"),
        count("wrong_fields").alias("wrong_fields"),
        count("malformed").alias("malformed"),
    ).select(
        "file_name",
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
        "data_lines", "empty", "valid", "wrong_fields", "malformed",
    )


def quarantined_lines(tagged: DataFrame) -> DataFrame:
    """Invalid data lines with file name, line number, text and reason."""
    return tagged.filter(F.col("kind").isin("wrong_fields", "malformed")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def latest_valid_rows(tagged: DataFrame) -> DataFrame:
    """One row per idinteraccion: the valid line latest by (file_name, line_no)."""
    valid = tagged.filter(F.col("kind") == "valid")
    others = INTERACTION_COLUMNS[1:]
    best = F.max(F.struct("file_name", "line_no", *others)).alias("w")
    return valid.groupBy("idinteraccion").agg(best).select(
        "idinteraccion", *[F.col(f"w.{c}").alias(c) for c in others]
    )


FILE_SCHEMA = "value string, file_name string"


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the export files landed in ``folder`` as (file_name, line_no, line).

    Each file is read whole (``wholetext``), which keeps its line order; export
    files are bounded by the exporter, and a large file still only costs one task.
    """
    files = spark.read.schema(FILE_SCHEMA).text(folder, wholetext=True)
    return lines_of_files(files)


def lines_of_files(files: DataFrame) -> DataFrame:
    """(file_name, value) rows of whole file texts to numbered lines; a final newline ends the last line."""
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        "file_name", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def write_export_files(lines: DataFrame, folder: str) -> None:
    """Write export line rows as one text file per export file, lines in order.

    Files land under ``folder/file_name=<name>/``; Spark escapes the name in the
    folder and gives it back unchanged as the ``file_name`` column on reading.
    """
    (
        lines.select("file_name", "line_no", "line")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .text(folder)
    )


def read_csv(spark: SparkSession, path: str, infer_schema: bool = False, clean: bool = True) -> DataFrame:
    """Read CSV exports with a header.

    By default every column is text with an explicit schema, leading blanks are
    ignored and the text 'null' reads as NULL.  ``infer_schema`` lets Spark
    guess types instead: ' 50' becomes 50.0 and a
    date a timestamp, which ``cast_to_strings`` then spells differently.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    if infer_schema:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(FLAT_SCHEMA)
    if clean:
        reader = reader.option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
        reader = reader.option("nullValue", "null")
    return reader.csv(path)
