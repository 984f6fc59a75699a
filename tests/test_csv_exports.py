"""CSV export validation and ingest against a plain-Python reading of the same field rules."""

import os

import duckdb
import pytest

from aulanet.plans import ingest_jobs as I
from aulanet.sources import csv_exports as C
from aulanet.sources.tables import INTERACTION_COLUMNS
from aulanet.streaming.jobs import ingest_export_stream


def split_fields(line):
    """Fields of a line by the export rules, or None if it cannot be split."""
    fields, i, n = [], 0, len(line)
    while True:
        j = i
        while j < n and line[j] == " ":
            j += 1
        if j < n and line[j] == '"':
            k, value = j + 1, []
            while True:
                if k >= n:
                    return None
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        value.append('"')
                        k += 2
                        continue
                    k += 1
                    break
                value.append(line[k])
                k += 1
            while k < n and line[k] == " ":
                k += 1
            fields.append("".join(value))
            i = k
        else:
            k = i
            while k < n and line[k] not in ',"':
                k += 1
            if k < n and line[k] == '"':
                return None
            fields.append(line[i:k])
            i = k
        if i == n:
            return fields
        if line[i] != ",":
            return None
        i += 1


def clean(v):
    t = v.strip(" ")
    return None if t in ("", "null") else t


def expected_from(lines):
    report, latest = {}, {}
    for file_name, line_no, line in sorted(lines):
        rep = report.setdefault(file_name, dict(header_ok=False, data_lines=0, empty=0, valid=0, wrong_fields=0, malformed=0))
        if line_no == 1:
            names = [f.strip(" ").lower() for f in (split_fields(line.lstrip("\ufeff").lower()) or [])]
            rep["header_ok"] = names == INTERACTION_COLUMNS
            continue
        rep["data_lines"] += 1
        if line == "":
            rep["empty"] += 1
            continue
        fields = split_fields(line)
        if fields is None:
            rep["malformed"] += 1
        elif len(fields) != 11:
            rep["wrong_fields"] += 1
        else:
            rep["valid"] += 1
            values = [clean(f) for f in fields]
            latest[values[0]] = tuple(values)
    return report, latest


# Made-up export lines for the test, with quoting edge cases.
HEADER = "\ufeffIdInteraccion,idorigen,tipoorigen,iddestino,tipodestino,tipointeraccion,valorinteraccion,idprecedente,idcurso,fecha,plataforma"
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, '1, 10, alumno, 11, tutor, mensaje, "hola, que tal", null, 7, 2017-01-01, web'),
    ("a.csv", 3, ""),
    ("a.csv", 4, '2, 10, alumno, , , post, "dice ""si""" , null, 7, 2017-01-02, app'),
    ("a.csv", 5, '3, 10, alumno, 11, tutor, mensaje, "sin cierre, null, 7, 2017-01-02, app'),
    ("a.csv", 6, "4, 10, alumno, 11"),
    ("a.csv", 7, '1, 10, alumno, 12, tutor, mensaje, otra, null, 7, 2017-01-03, web'),
    ("b.csv", 1, HEADER.lower()),
    ("b.csv", 2, '1, 10, alumno, 13, tutor, mensaje, ultima, null, 8, 2017-01-04, web'),
    ("b.csv", 3, 'x"y, 10, alumno, 13, tutor, mensaje, mal, null, 8, 2017-01-04, web'),
    ("b.csv", 4, "   "),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_validation_report_small(lines):
    report, _ = expected_from(LINES)
    got = {r.file_name: {k: v for k, v in r.asDict().items() if k != "file_name"} for r in C.validation_report(lines).collect()}
    assert got == report


def test_ingest_small(spark, lines, tmp_path):
    _, latest = expected_from(LINES)
    rows = I.ingest_export_lines(spark, lines, str(tmp_path / "ingest")).collect()
    assert {r.idinteraccion: tuple(r) for r in rows} == latest
    quarantined = spark.read.parquet(str(tmp_path / "ingest" / "quarantine")).collect()
    assert sorted((r.file_name, r.line_no, r.reason) for r in quarantined) == [
        ("a.csv", 5, "malformed"), ("a.csv", 6, "wrong_fields"), ("b.csv", 3, "malformed"), ("b.csv", 4, "wrong_fields")]


def test_replayed_stream_batch_quarantines_once(spark, lines, tmp_path):
    landing, root = str(tmp_path / "landing"), tmp_path / "stream"
    C.write_export_files(lines, landing)
    ingest_export_stream(spark, landing, str(root))
    stored = lambda: sorted(map(tuple, spark.read.parquet(str(root / "quarantine")).collect()))
    before = stored()
    last = max(int(f.name) for f in (root / "checkpoint" / "commits").iterdir() if f.name.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the stream had stopped before it noted the batch as done
        (root / "checkpoint" / "commits" / name).unlink(missing_ok=True)
    table = ingest_export_stream(spark, landing, str(root))
    assert len(before) == 4 and stored() == before
    assert {r.idinteraccion for r in table.read().collect()} == set(expected_from(LINES)[1])


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_sample_exports(spark, data_dir, sample):
    folder = os.path.join(data_dir, sample)
    raw = duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{folder}/export_lines.parquet')").fetchall()
    report, latest = expected_from(raw)
    got = {r.file_name: {k: v for k, v in r.asDict().items() if k != "file_name"}
           for r in I.export_file_validation_report_job(spark, folder).collect()}
    assert got == report
    rows = I.ingest_csv_exports_job(spark, folder).collect()
    assert {r.idinteraccion: tuple(r) for r in rows} == latest


def test_stream_ingest_matches_batch_and_restarts(spark, data_dir, tmp_path):
    from aulanet.streaming import jobs as S
    from sqlcheck import rows_of_spark

    folder = os.path.join(data_dir, "odd")
    lines = spark.read.parquet(os.path.join(folder, "export_lines.parquet"))
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")
    half = names[: len(names) // 2]
    C.write_export_files(lines.filter(lines.file_name.isin(half)), landing)
    S.ingest_export_stream(spark, landing, root)
    C.write_export_files(lines.filter(~lines.file_name.isin(half)), landing + "-rest")
    for f in os.listdir(landing + "-rest"):
        if f.startswith("file_name="):
            os.rename(os.path.join(landing + "-rest", f), os.path.join(landing, f))
    table = S.ingest_export_stream(spark, landing, root)
    batch = I.ingest_csv_exports_job(spark, folder)
    assert rows_of_spark(table.read().select(*batch.columns)) == rows_of_spark(batch)


def test_a_stream_takes_many_small_files_at_once(spark, tmp_path):
    header = ",".join(INTERACTION_COLUMNS)
    lines = [(f"f{k}.csv", n, line) for k in range(3) for n, line in ((1, header), (2, f"{k},a,,b,,,,,1,2020-01-01,"))]
    landing = str(tmp_path / "landing")
    C.write_export_files(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"), landing)
    table = ingest_export_stream(spark, landing, str(tmp_path / "stream"))
    assert sorted(r.idinteraccion for r in table.read().collect()) == ["0", "1", "2"]
    assert len(table.versions()) == 2  # the empty table and one batch
