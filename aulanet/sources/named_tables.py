"""Interaction tables that last and are found by name in Spark's catalog.

``LastingTable`` keeps one row per interaction for its readers, but stores every load as it came.
A load appends only its own rows, so its cost follows what is new and not what is there, and a
load that stops half-way leaves nothing behind.  Readers take each id's latest load.  The files lie
under the warehouse folder by the table's name: a session whose catalog doesn't know the table
yet enters it again, with all its rows.

``migrate_store`` moves interaction records between storage formats that can hold a map, such as
Parquet, ORC and JSON lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.sources.keyed import KEY, latest_per_id
from aulanet.sources.tables import INTERACTION_COLUMNS

RECORD_SCHEMA = "idinteraccion string, atributos map<string,string>"


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the files of the table ``name`` lie."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), name)


class LastingTable:
    """The interaction table ``name``; made empty if there is none, otherwise with all its rows."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        columns = ", ".join(f"{c} STRING" for c in INTERACTION_COLUMNS)
        folder = table_folder(spark, name).replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}, load BIGINT) USING parquet LOCATION '{folder}'")

    def upsert(self, rows: DataFrame) -> None:
        """Add ``rows``, one per id: they replace the whole rows of ids already there.  Those without an id are left out."""
        latest = self.spark.table(self.name).agg(F.max("load").alias("load")).first()["load"] or 0
        rows = rows.filter(F.col(KEY).isNotNull()).select(*INTERACTION_COLUMNS, F.lit(latest + 1).cast("bigint").alias("load"))
        rows.write.insertInto(self.name)

    def read(self) -> DataFrame:
        """The current row of each id."""
        return latest_per_id(self.spark.table(self.name), order="load").select(*INTERACTION_COLUMNS)


def migrate_store(
    spark: SparkSession,
    source: str,
    name: str,
    source_format: str = "json",
    target_format: str = "orc",
    source_options: dict | None = None,
    target_options: dict | None = None,
) -> DataFrame:
    """Copy the interaction records stored at ``source`` into the table ``name`` and read them back by name.

    Formats are names that Spark knows.  Whatever the table held before is replaced, so a migration can be repeated.
    """
    records = spark.read.format(source_format).options(**(source_options or {})).schema(RECORD_SCHEMA).load(source)
    save_records(records.write, target_format, target_options).option("path", table_folder(spark, name)).saveAsTable(name)
    return spark.table(name)


def save_records(writer, store_format: str, options: dict | None = None):
    """A writer of interaction records in this format that keeps NULL values apart from absent ones."""
    return writer.format(store_format).options(**({"ignoreNullFields": "false"} | (options or {}))).mode("overwrite")
