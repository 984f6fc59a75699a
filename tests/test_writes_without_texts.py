"""Jobs over the write log that need no texts, or only once, leave them out of their groups."""

from aulanet.plans.ingest_jobs import TIE_COLUMNS, course_move_report_job, keyed_after, keyed_before, ties_after, ties_before
from aulanet.sources.history import version_history
from aulanet.sources.keyed import duplicate_report
from aulanet.sources.tables import INTERACTION_COLUMNS
from sqlcheck import rows_of_spark


def _writes(spark, *rows):
    """Writes with the given columns, the others being NULL."""
    names = [*INTERACTION_COLUMNS, "ingest_seq"]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], ", ".join(f"{c} string" for c in names[:-1]) + ", ingest_seq bigint")


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_ties_are_those_of_the_keyed_table(spark, tmp_path):
    log = [{"idinteraccion": "1", "idorigen": " a", "iddestino": "b", "idcurso": "7", "ingest_seq": 1}, {"idinteraccion": "2", "idorigen": "a", "idcurso": "7", "ingest_seq": 2}]
    moved = {"idinteraccion": "1", "idorigen": "a", "iddestino": "c ", "idcurso": "8", "ingest_seq": 3}
    _writes(spark, *log, log[0]).write.parquet(str(tmp_path / "interaction_log.parquet"))
    _writes(spark, moved, moved).write.parquet(str(tmp_path / "interaction_updates.parquet"))
    for ties, keyed in ((ties_before, keyed_before), (ties_after, keyed_after)):
        got = ties(spark, str(tmp_path))
        assert rows_of_spark(got.select(TIE_COLUMNS)) == rows_of_spark(keyed(spark, str(tmp_path)).select(TIE_COLUMNS))
        assert "valorinteraccion" not in _plan(got).split("Relation")[0]


def test_moves_are_found_without_texts(spark, tmp_path):
    log = [{"idinteraccion": k, "idorigen": "a", "iddestino": " b", "idcurso": "7", "valorinteraccion": "hi", "ingest_seq": n} for n, k in enumerate(["1", "2", "3", "null"])]
    updates = [
        {"idinteraccion": "1", "idorigen": "a ", "iddestino": "b", "idcurso": "7", "valorinteraccion": "hello", "ingest_seq": 10},
        {"idinteraccion": " 2", "idorigen": "a", "iddestino": "null", "idcurso": "8", "ingest_seq": 12},
        {"idinteraccion": "2", "idorigen": "c", "iddestino": "b", "idcurso": "7", "ingest_seq": 11},
        {"idinteraccion": "", "idorigen": "c", "ingest_seq": 13},
        {"idinteraccion": "4", "idorigen": "c", "ingest_seq": 14},
    ]
    _writes(spark, *log, log[1]).write.parquet(str(tmp_path / "interaction_log.parquet"))
    _writes(spark, *updates, updates[1]).write.parquet(str(tmp_path / "interaction_updates.parquet"))
    moves = course_move_report_job(spark, str(tmp_path))
    assert rows_of_spark(moves) == [("2", "7", "8", "a", "a", "b", None)]
    plan = moves._jdf.queryExecution().executedPlan().toString()
    assert "valorinteraccion" not in plan
    # Only the latest write that a task has of each id is shuffled.
    assert "WindowGroupLimit" in plan


def test_duplicates_are_counted_without_copies_of_rows(spark):
    log = _writes(
        spark,
        *[{"idinteraccion": "1", "idcurso": c, "ingest_seq": 5} for c in ("7", " 7")],
        *[{"idinteraccion": "2", "idcurso": c, "ingest_seq": s} for c, s in (("null", 1), ("7", 2), ("7", 2))],
        *[{"idinteraccion": "3", "idcurso": c, "ingest_seq": s} for c, s in (("", 3), (None, 4))],
        {"idinteraccion": "4", "ingest_seq": 9},
    )
    report = duplicate_report(log)
    assert rows_of_spark(report) == [("1", 2, 1, False, 5, 5), ("2", 3, 2, True, 1, 2), ("3", 2, 2, False, 3, 4)]
    assert "Expand" not in _plan(report)


def test_history_sees_a_value_that_changes_its_column(spark):
    writes = _writes(
        spark,
        {"idinteraccion": "1", "idorigen": "a", "ingest_seq": 1},
        {"idinteraccion": "1", "iddestino": "a", "ingest_seq": 2},
        {"idinteraccion": "1", "iddestino": " a", "ingest_seq": 3},
        {"idinteraccion": "null", "iddestino": "a", "ingest_seq": 4},
    )
    history = version_history(writes)
    assert rows_of_spark(history.select("idinteraccion", "version", "idorigen", "iddestino", "valid_from", "valid_to")) == sorted(
        [("1", 1, "a", None, 1, 2), ("1", 2, None, "a", 2, None), (None, 1, None, "a", 4, None)], key=repr
    )
    # No group carries the texts.
    assert "max(struct" not in _plan(history)


def test_history_reads_its_writes_once(spark, tmp_path):
    states = {1: "a", 2: "a", 3: None, 4: None, 5: None, 8: "b", 9: "b", 12: "b", 13: "a"}
    rows = [{"idinteraccion": "1", "idorigen": state, "ingest_seq": seq} for seq, state in states.items()]
    _writes(spark, *rows, *rows[::2], {"idinteraccion": "", "ingest_seq": 6}).write.parquet(str(tmp_path / "writes"))
    history = version_history(spark.read.parquet(str(tmp_path / "writes")), span=2)
    history = history.select("idinteraccion", "version", "idorigen", "valid_from", "valid_to")
    got = [tuple(row) for row in history.collect()]
    want = [("1", 1, "a", 1, 3), ("1", 2, None, 3, 8), ("1", 3, "b", 8, 13), ("1", 4, "a", 13, None), (None, 1, None, 6, None)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    final = history._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
