"""Names and schemas of the interaction tables, and how to read a dataset folder.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers select only the columns a job needs, so the scan
prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven text columns of a flat interaction row, in export order.
INTERACTION_COLUMNS = [
    "idinteraccion",
    "idorigen",
    "tipoorigen",
    "iddestino",
    "tipodestino",
    "tipointeraccion",
    "valorinteraccion",
    "idprecedente",
    "idcurso",
    "fecha",
    "plataforma",
]

# Map keys of an attribute record, by the flat column they come from.
ATTRIBUTE_KEYS = {
    "idcurso": "id_curso_origen",
    "idorigen": "nodo_origen",
    "iddestino": "nodo_destino",
    "tipoorigen": "tipo_origen",
    "tipodestino": "tipo_destino",
    "tipointeraccion": "tipo_interaccion",
    "valorinteraccion": "valor_interaccion",
    "idprecedente": "id_precedente",
    "fecha": "fecha",
    "plataforma": "plataforma",
}

COURSE_KEY = ATTRIBUTE_KEYS["idcurso"]
SENDER_KEY = ATTRIBUTE_KEYS["idorigen"]
RECIPIENT_KEY = ATTRIBUTE_KEYS["iddestino"]

FLAT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INTERACTION_COLUMNS])

KEYED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in INTERACTION_COLUMNS]
    + [T.StructField("ingest_seq", T.LongType(), False)]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("idinteraccion", T.StringType(), False),
        T.StructField("atributos", T.MapType(T.StringType(), T.StringType())),
    ]
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the dataset folder ``root``."""
    return spark.read.parquet(table_path(root, name))
