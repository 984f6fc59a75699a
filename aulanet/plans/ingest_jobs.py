"""Ingest jobs: from raw write logs, correction batches and CSV exports to the keyed table.

Each job takes (spark, folder) for a dataset folder holding the raw tables,
writes what it produces under a fresh folder in the session's shared folder
(``spark.checkpoint.dir``) and returns the resulting table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aulanet.functions.pseudonyms import pseudonym
from aulanet.functions.text import is_iso_date
from aulanet.operators.edges import quarantine_invalid_ids
from aulanet.session import materialize, run_dir
from aulanet.sources import csv_exports
from aulanet.sources.history import version_history
from aulanet.sources.keyed import (
    KeyedTable,
    cast_to_strings,
    clean_columns,
    duplicate_report,
    latest_per_id,
    load_log,
    merge_updates,
    moved_interactions,
    pack_attributes,
)
from aulanet.sources.tables import FLAT_SCHEMA, INTERACTION_COLUMNS, read_table

#: What graphs of the keyed table are made of.
TIE_COLUMNS = ["idinteraccion", "idcurso", "idorigen", "iddestino", "ingest_seq"]


def keyed_before(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table of the raw log alone (not written)."""
    return load_log(read_table(spark, folder, "interaction_log"))


def keyed_after(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after all correction batches (not written)."""
    return load_log(_all_writes(spark, folder))


def _all_writes(spark: SparkSession, folder: str) -> DataFrame:
    columns = [*INTERACTION_COLUMNS, "ingest_seq"]
    log, updates = (read_table(spark, folder, name).select(columns) for name in ("interaction_log", "interaction_updates"))
    return log.unionByName(updates)


def ties_before(spark: SparkSession, folder: str) -> DataFrame:
    """Course, sender and recipient in ``keyed_before``, without the texts, which are most of its bytes."""
    return latest_per_id(clean_columns(read_table(spark, folder, "interaction_log")).select(TIE_COLUMNS))


def ties_after(spark: SparkSession, folder: str, *also: str) -> DataFrame:
    """Course, sender and recipient in ``keyed_after``, and the columns ``also``, without the texts."""
    return latest_per_id(clean_columns(_all_writes(spark, folder)).select(*TIE_COLUMNS, *also))


def load_log_to_keyed_table_job(spark, folder):
    """Create the keyed table if absent and write the log's current rows into it."""
    table = KeyedTable(spark, run_dir(spark, "keyed-interactions"))
    table.create_if_absent()
    current = table.read()
    loaded = merge_updates(current, read_table(spark, folder, "interaction_log"))
    table.write(loaded)
    return table.read()


def merge_interaction_updates_job(spark, folder):
    """Load the log, then upsert all correction batches as one new version."""
    table = KeyedTable(spark, run_dir(spark, "keyed-interactions"))
    table.write(keyed_before(spark, folder))
    table.write(merge_updates(table.read(), read_table(spark, folder, "interaction_updates")))
    return table.read()


def apply_batches(table: KeyedTable, updates: DataFrame) -> None:
    """Apply correction batches in batch_no order, one committed version per batch.

    Batches already recorded in the table's versions are skipped, so a rerun
    after a stop at any point continues where the last committed batch ended.
    The batch numbers to apply are the distinct batch_no values: one small
    aggregate, not the rows.
    """
    done = table.applied_batches()
    batches = [r.batch_no for r in updates.select("batch_no").distinct().orderBy("batch_no").collect()]
    for b in batches:
        if b in done:
            continue
        rows = updates.filter(F.col("batch_no") == b)
        table.append(clean_columns(rows), batch=int(b))


def merge_updates_with_restart_job(spark, folder, root: str | None = None):
    """Restartable batch-by-batch merge; ``root`` names an existing table to resume."""
    table = KeyedTable(spark, root or run_dir(spark, "keyed-interactions"))
    if not table.versions():
        table.write(keyed_before(spark, folder))
    apply_batches(table, read_table(spark, folder, "interaction_updates"))
    return table.read()


def interaction_history_job(spark, folder):
    """Every version of each interaction, from the log and all corrections, written to its own table."""
    return materialize(version_history(_all_writes(spark, folder)), "interaction-history")[0]


def publish_research_copy_job(spark, folder, key: bytes | None = None):
    """The merged table with pseudonyms for people and without message texts, written to its own table.

    Keep ``key`` secret, and use it again for the same pseudonyms in a later copy.  Without one, a random
    key is made and forgotten.
    """
    key = key or secrets.token_bytes(32)
    people = {"idorigen": "sender", "iddestino": "recipient"}
    columns = [pseudonym(c, key).alias(people[c]) if c in people else F.col(c) for c in INTERACTION_COLUMNS if c != "valorinteraccion"]
    return materialize(keyed_after(spark, folder).select(columns), "research-copy")[0]


def cast_to_strings_job(spark, folder):
    return cast_to_strings(read_table(spark, folder, "interaction_updates"))


def pack_interaction_attributes_job(spark, folder):
    return pack_attributes(keyed_before(spark, folder))


def duplicate_interaction_report_job(spark, folder):
    return duplicate_report(read_table(spark, folder, "interaction_log"))


def course_move_report_job(spark, folder):
    before = keyed_before(spark, folder)
    after = merge_updates(before, read_table(spark, folder, "interaction_updates"))
    return moved_interactions(before, after)


def quarantine_invalid_interactions_job(spark, folder):
    """Records that cannot become integer-id directed edges, written to their own table."""
    rows = quarantine_invalid_ids(read_table(spark, folder, "interaction_records"))
    path = run_dir(spark, "quarantine-records")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def invalid_log_rows(keyed: DataFrame) -> DataFrame:
    """Current rows lacking a course or sender, or carrying an unreadable date, with the reason."""
    reason = (
        F.when(F.col("idcurso").isNull(), F.lit("no_course"))
        .when(F.col("idorigen").isNull(), F.lit("no_sender"))
        .when(~is_iso_date("fecha"), F.lit("bad_date"))
    )
    return keyed.select("idinteraccion", "idcurso", "fecha", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def quarantine_invalid_log_rows_job(spark, folder):
    """Quarantine invalid rows of the merged table to their own table; counts per reason alongside."""
    rows = invalid_log_rows(keyed_after(spark, folder))
    path = run_dir(spark, "quarantine-log")
    rows.write.mode("errorifexists").parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    written.groupBy("reason").count().write.mode("errorifexists").parquet(path + "-counts")
    return written


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines").select("file_name", "line_no", "line")


def export_file_validation_report_job(spark, folder):
    return csv_exports.validation_report(export_lines(spark, folder))


def ingest_export_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Validate export lines, quarantine the bad ones, upsert the good ones into the table at ``root``.

    Writes ``root/quarantine`` and ``root/counts`` (lines read, valid,
    quarantined) and a new version of the keyed table under ``root/table``.
    """
    tagged = csv_exports.classify_lines(lines)
    tagged.cache()
    csv_exports.quarantined_lines(tagged).write.mode("append").parquet(os.path.join(root, "quarantine"))
    tagged.groupBy().agg(
        F.count(F.when(F.col("kind") != "header", 1)).alias("lines_read"),
        F.count(F.when(F.col("kind") == "valid", 1)).alias("valid"),
        F.count(F.when(F.col("kind").isin("wrong_fields", "malformed"), 1)).alias("quarantined"),
    ).write.mode("append").parquet(os.path.join(root, "counts"))
    table = KeyedTable(spark, os.path.join(root, "table"), schema=EXPORT_TABLE_SCHEMA)
    table.create_if_absent()
    fresh = tagged.filter(F.col("kind") == "valid").select(
        *INTERACTION_COLUMNS, "file_name", "line_no"
    )
    table.write(latest_by_position(table.read().unionByName(fresh)))
    tagged.unpersist()
    return table.read().select(*INTERACTION_COLUMNS)


def latest_by_position(rows: DataFrame) -> DataFrame:
    """One row per id: the latest by (file_name, line_no)."""
    others = [c for c in INTERACTION_COLUMNS if c != "idinteraccion"]
    best = F.max(F.struct("file_name", "line_no", *others)).alias("w")
    return rows.groupBy("idinteraccion").agg(best).select(
        "idinteraccion", *[F.col(f"w.{c}").alias(c) for c in others], "w.file_name", "w.line_no"
    ).select(*INTERACTION_COLUMNS, "file_name", "line_no")


EXPORT_TABLE_SCHEMA = T.StructType(
    FLAT_SCHEMA.fields + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)


def ingest_csv_exports_job(spark, folder):
    """Land the export lines as files, read them back, validate and upsert."""
    landing = run_dir(spark, "export-files")
    csv_exports.write_export_files(read_table(spark, folder, "export_lines"), landing)
    lines = csv_exports.file_lines(spark, landing)
    return ingest_export_lines(spark, lines, run_dir(spark, "export-ingest"))


def ingest_csv_inferred_types_job(spark, folder):
    """Typed loading: read the exports with type inference, then cast every column back to text.

    Numbers and dates change their spelling on the way (' 50' becomes '50.0'), which is why
    the all-text ingest is the default.
    """
    landing = run_dir(spark, "export-files")
    csv_exports.write_export_files(read_table(spark, folder, "export_lines"), landing)
    inferred = csv_exports.read_csv(spark, landing, infer_schema=True, clean=False)
    return cast_to_strings(inferred.select(*[c for c in inferred.columns if c != "file_name"]))



# Reference SQL (DuckDB dialect) over the dataset tables, registered as views
# under their table names.  Tests compare the jobs above with these.

def _clean_sql(column: str) -> str:
    """DuckDB expression: trim spaces, then '' or 'null' is NULL."""
    return f"CASE WHEN trim({column}, ' ') IN ('', 'null') THEN NULL ELSE trim({column}, ' ') END AS {column}"


_CLEANED_SQL = ", ".join(_clean_sql(c) for c in INTERACTION_COLUMNS)

KEYED_LOG_SQL = f"""
WITH cleaned AS (SELECT {_CLEANED_SQL}, ingest_seq FROM interaction_log)
SELECT DISTINCT ON (idinteraccion) * FROM cleaned ORDER BY idinteraccion, ingest_seq DESC"""

MERGED_KEYED_SQL = f"""
WITH cleaned AS (
    SELECT {_CLEANED_SQL}, ingest_seq FROM interaction_log
    UNION ALL
    SELECT {_CLEANED_SQL}, ingest_seq FROM interaction_updates
)
SELECT DISTINCT ON (idinteraccion) * FROM cleaned ORDER BY idinteraccion, ingest_seq DESC"""

UPDATES_AS_TEXT_SQL = """
SELECT idinteraccion, idorigen, tipoorigen, iddestino, tipodestino, tipointeraccion, valorinteraccion,
       idprecedente, idcurso, fecha, plataforma, CAST(ingest_seq AS VARCHAR) AS ingest_seq,
       CAST(batch_no AS VARCHAR) AS batch_no
FROM interaction_updates"""

DUPLICATE_WRITES_SQL = f"""
WITH c AS (SELECT idinteraccion, ingest_seq, {_clean_sql('idcurso')} FROM interaction_log)
SELECT idinteraccion, count(*)::BIGINT AS writes, count(DISTINCT ingest_seq)::BIGINT AS versions,
       (count(DISTINCT idcurso) + max(CASE WHEN idcurso IS NULL THEN 1 ELSE 0 END)) > 1 AS changed_course,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM c GROUP BY idinteraccion HAVING count(*) > 1"""

MOVED_INTERACTIONS_SQL = f"""
WITH b AS ({KEYED_LOG_SQL}), a AS ({MERGED_KEYED_SQL})
SELECT b.idinteraccion, b.idcurso AS old_course, a.idcurso AS new_course, b.idorigen AS old_sender,
       a.idorigen AS new_sender, b.iddestino AS old_recipient, a.iddestino AS new_recipient
FROM b JOIN a USING (idinteraccion)
WHERE b.idcurso IS DISTINCT FROM a.idcurso OR b.idorigen IS DISTINCT FROM a.idorigen
   OR b.iddestino IS DISTINCT FROM a.iddestino"""

INVALID_RECORDS_SQL = """
WITH r AS (
    SELECT idinteraccion, atributos['id_curso_origen'] AS course, atributos['nodo_origen'] AS s,
           atributos['nodo_destino'] AS d FROM interaction_records
),
t AS (
    SELECT idinteraccion, course,
        CASE WHEN coalesce(course, '') = '' THEN 'no_course'
             WHEN coalesce(s, '') = '' THEN 'no_sender'
             WHEN NOT regexp_full_match(s, '-?[0-9]+') OR try_cast(s AS BIGINT) IS NULL THEN 'bad_sender_id'
             WHEN coalesce(d, '') <> '' AND (NOT regexp_full_match(d, '-?[0-9]+') OR try_cast(d AS BIGINT) IS NULL)
                  THEN 'bad_recipient_id' END AS reason
    FROM r
)
SELECT * FROM t WHERE reason IS NOT NULL"""

INVALID_LOG_ROWS_SQL = f"""
WITH m AS ({MERGED_KEYED_SQL}),
t AS (
    SELECT idinteraccion, idcurso, fecha,
        CASE WHEN idcurso IS NULL THEN 'no_course'
             WHEN idorigen IS NULL THEN 'no_sender'
             WHEN fecha IS NULL OR NOT regexp_full_match(fecha, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  OR try_strptime(fecha, '%Y-%m-%d') IS NULL THEN 'bad_date' END AS reason
    FROM m
)
SELECT * FROM t WHERE reason IS NOT NULL"""

PACKED_ATTRIBUTES_SQL = f"""
WITH k AS ({KEYED_LOG_SQL})
SELECT idinteraccion, map_from_entries(list_filter([
    {{'k': 'id_curso_origen', 'v': idcurso}}, {{'k': 'nodo_origen', 'v': idorigen}},
    {{'k': 'nodo_destino', 'v': iddestino}}, {{'k': 'tipo_origen', 'v': tipoorigen}},
    {{'k': 'tipo_destino', 'v': tipodestino}}, {{'k': 'tipo_interaccion', 'v': tipointeraccion}},
    {{'k': 'valor_interaccion', 'v': valorinteraccion}}, {{'k': 'id_precedente', 'v': idprecedente}},
    {{'k': 'fecha', 'v': fecha}}, {{'k': 'plataforma', 'v': plataforma}}], lambda e: e.v IS NOT NULL)) AS atributos
FROM k"""
