"""The per-course metrics report, its variants and the summaries built on it.

Each job takes (spark, folder) for a dataset folder and returns a DataFrame;
jobs whose purpose is a stored table also write it under a fresh folder of the
session's shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.functions.text import clean_text, is_iso_date
from aulanet.operators.approx import approx_participants
from aulanet.operators.edges import extract_edges, filter_addressed, flat_edges
from aulanet.operators.graph import node_counts, simple_graph, vertices
from aulanet.operators.paths import eccentricity_and_centres, summarise_paths
from aulanet.operators.triangles import triangle_counts
from aulanet.plans.graph_jobs import EDGES_SQL_CTE
from aulanet.plans.ingest_jobs import MERGED_KEYED_SQL, keyed_after, ties_after, ties_before
from aulanet.plans.metrics import course_metrics, write_metrics
from aulanet.session import materialize, run_dir
from aulanet.sources.keyed import KEY, clean_columns
from aulanet.sources.tables import read_table


def _written(spark: SparkSession, metrics: DataFrame, label: str) -> DataFrame:
    path = run_dir(spark, label)
    write_metrics(metrics, path)
    return spark.read.schema(metrics.schema).parquet(path)


def course_metrics_job(spark, folder):
    """Scan the keyed records, compute every course's report and write it keyed by (graph_id, node)."""
    recs = read_table(spark, folder, "interaction_records")
    return _written(spark, course_metrics(extract_edges(recs)), "course-metrics")


def course_metrics_keep_blank_job(spark, folder):
    """The report with interactions without recipient kept as edges to the empty-id node."""
    recs = read_table(spark, folder, "interaction_records")
    return course_metrics(extract_edges(recs), keep_blank=True)


def course_metrics_from_log_job(spark, folder):
    """The report end to end from the raw log and its correction batches."""
    return _written(spark, course_metrics(flat_edges(ties_after(spark, folder))), "course-metrics")


def hot_course_metrics_job(spark, folder, course: str = "1"):
    """The report of one (very large) course of the merged log, computed on the whole course."""
    rows = flat_edges(ties_after(spark, folder)).filter(F.col("graph_id") == F.lit(course))
    return course_metrics(rows)


def touched_courses(before: DataFrame, after: DataFrame, updates: DataFrame) -> DataFrame:
    """Courses, before or after, of every id present in the correction rows."""
    ids = clean_columns(updates).select(KEY).distinct()
    old = before.join(ids, KEY, "left_semi").select(F.col("idcurso").alias("graph_id"))
    new = after.join(ids, KEY, "left_semi").select(F.col("idcurso").alias("graph_id"))
    return old.unionByName(new).filter(F.col("graph_id").isNotNull()).distinct()


def refresh_metrics(metrics: DataFrame, after: DataFrame, touched: DataFrame) -> tuple:
    """(fresh rows of touched courses, the metrics table with those courses replaced).

    Only touched courses are recomputed; their old rows are removed even when
    the course has no addressed interaction left.
    """
    edges = flat_edges(after).join(touched, "graph_id", "left_semi")
    fresh = course_metrics(edges)
    kept = metrics.join(touched, "graph_id", "left_anti")
    return fresh, kept.unionByName(fresh)


def refresh_metrics_for_changed_courses_job(spark, folder):
    """Merge the corrections, recompute only the touched courses and replace their rows.

    Writes the metrics of the log before corrections, then the refreshed table;
    returns the recomputed rows of the touched courses.
    """
    before, _ = materialize(ties_before(spark, folder), "keyed-before")
    updates = read_table(spark, folder, "interaction_updates")
    after, _ = materialize(ties_after(spark, folder), "keyed-after")
    touched, _ = materialize(touched_courses(before, after, updates), "touched")
    old_metrics = _written(spark, course_metrics(flat_edges(before)), "course-metrics")
    fresh, _ = refresh_metrics(old_metrics, after, touched)
    fresh, _ = materialize(fresh, "refreshed")
    _written(spark, old_metrics.join(touched, "graph_id", "left_anti").unionByName(fresh), "course-metrics")
    return fresh


def course_graph_summary_job(spark, folder):
    """One line per course graph: interactions, nodes, edges, loops, components, diameter, triangles, centres."""
    recs = read_table(spark, folder, "interaction_records")
    rows = filter_addressed(extract_edges(recs))
    graph, _ = materialize(simple_graph(rows).select("graph_id", "node_a", "node_b"), "simple-graph")
    inter = rows.groupBy("graph_id").agg(F.count(F.lit(1)).alias("interactions"))
    sizes = graph.groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("node_a") == F.col("node_b"), 1)).alias("loops"),
    )
    nodes = node_counts(vertices(graph)).withColumnRenamed("node_count", "nodes")
    paths = eccentricity_and_centres(summarise_paths(graph)).groupBy("graph_id").agg(
        F.count_distinct("component").alias("components"),
        F.max("eccentricity").alias("diameter"),
        F.count(F.when(F.col("is_center"), 1)).alias("centers"),
    )
    tri = triangle_counts(graph).groupBy("graph_id").agg((F.sum("triangles") / 3).cast("bigint").alias("triangles"))
    return (
        inter.join(nodes, "graph_id")
        .join(sizes, "graph_id")
        .join(paths, "graph_id")
        .join(tri, "graph_id")
        .select(
            "graph_id",
            F.col("interactions").cast("bigint"),
            F.col("nodes").cast("bigint"),
            F.col("edges").cast("bigint"),
            F.col("loops").cast("bigint"),
            F.col("components").cast("bigint"),
            F.col("diameter").cast("bigint"),
            "triangles",
            F.col("centers").cast("bigint"),
        )
    )


def cross_course_summary(metrics: DataFrame) -> DataFrame:
    """Per participant over all courses: courses, total degree, best PageRank, centre count, best betweenness."""
    return metrics.groupBy("node").agg(
        F.count(F.lit(1)).alias("courses"),
        F.sum("degree").cast("bigint").alias("total_degree"),
        F.max("pagerank").alias("max_pagerank"),
        F.count(F.when(F.col("is_center"), 1)).cast("bigint").alias("center_courses"),
        F.max("betweenness").alias("max_betweenness"),
    )


def participant_cross_course_summary_job(spark, folder):
    recs = read_table(spark, folder, "interaction_records")
    return cross_course_summary(course_metrics(extract_edges(recs)))


def approx_course_participant_counts_job(spark, folder):
    """Estimated distinct participants per course of the raw log, exact for small courses."""
    log = read_table(spark, folder, "interaction_log")
    course = clean_text("idcurso").alias("graph_id")
    ends = F.explode(F.array(clean_text("idorigen"), clean_text("iddestino"))).alias("participant")
    return approx_participants(log.select(course, ends))


def weekly_activity(keyed: DataFrame) -> DataFrame:
    """Per course and ISO week of the merged table: interactions and distinct active participants.

    Rows without a course or a readable yyyy-MM-dd date are left out; a
    participant is active when they send or receive in that week.
    """
    day = F.try_to_date(F.col("fecha"), "yyyy-MM-dd")
    rows = keyed.filter(F.col("idcurso").isNotNull() & is_iso_date("fecha")).select(
        F.col("idcurso").alias("graph_id"),
        F.year(F.date_sub(F.next_day(day, "Mon"), 4)).alias("iso_year"),
        F.weekofyear(day).alias("iso_week"),
        "idorigen",
        "iddestino",
    )
    counts = rows.groupBy("graph_id", "iso_year", "iso_week").agg(F.count(F.lit(1)).alias("interactions"))
    people = (
        rows.select("graph_id", "iso_year", "iso_week", F.explode(F.array("idorigen", "iddestino")).alias("p"))
        .filter(F.col("p").isNotNull())
        .distinct()
        .groupBy("graph_id", "iso_year", "iso_week")
        .agg(F.count(F.lit(1)).alias("active_participants"))
    )
    return counts.join(people, ["graph_id", "iso_year", "iso_week"], "left").select(
        "graph_id",
        F.col("iso_year").cast("bigint"),
        F.col("iso_week").cast("bigint"),
        F.col("interactions").cast("bigint"),
        F.coalesce(F.col("active_participants"), F.lit(0)).cast("bigint").alias("active_participants"),
    )


def weekly_course_activity_job(spark, folder):
    return weekly_activity(keyed_after(spark, folder))


WEEKLY_COURSE_ACTIVITY_SQL = """
WITH m AS (__MERGED__),
r AS (
    SELECT idcurso AS graph_id, strptime(fecha, '%Y-%m-%d')::DATE AS d, idorigen, iddestino FROM m
    WHERE idcurso IS NOT NULL AND regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(fecha, '%Y-%m-%d') IS NOT NULL
),
w AS (SELECT graph_id, isoyear(d) AS iso_year, week(d) AS iso_week, idorigen, iddestino FROM r),
c AS (SELECT graph_id, iso_year, iso_week, count(*) AS interactions FROM w GROUP BY ALL),
p AS (
    SELECT graph_id, iso_year, iso_week, count(DISTINCT x) AS active_participants
    FROM (SELECT graph_id, iso_year, iso_week, unnest([idorigen, iddestino]) AS x FROM w) WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT c.graph_id, c.iso_year::BIGINT AS iso_year, c.iso_week::BIGINT AS iso_week, c.interactions::BIGINT AS interactions,
       coalesce(p.active_participants, 0)::BIGINT AS active_participants
FROM c LEFT JOIN p USING (graph_id, iso_year, iso_week)""".replace("__MERGED__", MERGED_KEYED_SQL)


def density_report(records: DataFrame) -> DataFrame:
    """Per course graph: nodes, non-loop edges, density and the share of addressed interactions that are replies.

    Density is non-loop edges over n(n-1)/2 possible pairs (NULL for a single
    node).  A low density with a low reply share marks a broadcast-only course.
    """
    kind = F.lower(F.btrim(F.col("atributos").getItem("tipo_interaccion"), F.lit(" "))).alias("kind")
    rows = filter_addressed(extract_edges(records, also=(kind,)))
    share = rows.groupBy("graph_id").agg(
        (F.count(F.when(F.col("kind") == "respuesta", 1)) / F.count(F.lit(1))).alias("reply_share")
    )
    graph = simple_graph(rows)
    sizes = graph.groupBy("graph_id").agg(F.count(F.when(F.col("node_a") != F.col("node_b"), 1)).alias("edges"))
    nodes = node_counts(vertices(graph)).withColumnRenamed("node_count", "nodes")
    pairs = F.col("nodes") * (F.col("nodes") - 1) / 2
    return nodes.join(sizes, "graph_id").join(share, "graph_id").select(
        "graph_id",
        F.col("nodes").cast("bigint"),
        F.col("edges").cast("bigint"),
        F.when(F.col("nodes") > 1, F.col("edges") / pairs).alias("density"),
        "reply_share",
    )


def course_density_report_job(spark, folder):
    return density_report(read_table(spark, folder, "interaction_records"))


COURSE_DENSITY_SQL = f"""
WITH {EDGES_SQL_CTE},
kinds AS (SELECT idinteraccion AS edge_id, lower(trim(atributos['tipo_interaccion'], ' ')) AS kind FROM interaction_records),
share AS (
    SELECT a.graph_id, count(*) FILTER (WHERE kind = 'respuesta') / count(*) AS reply_share
    FROM addressed a LEFT JOIN kinds USING (edge_id) GROUP BY ALL
),
v AS (SELECT graph_id, node_a AS node FROM simple UNION SELECT graph_id, node_b FROM simple),
n AS (SELECT graph_id, count(*) AS nodes FROM v GROUP BY ALL),
e AS (SELECT graph_id, count(*) FILTER (WHERE node_a <> node_b) AS edges FROM simple GROUP BY ALL)
SELECT graph_id, nodes::BIGINT AS nodes, edges::BIGINT AS edges,
       CASE WHEN nodes > 1 THEN edges / (nodes * (nodes - 1) / 2) END AS density, reply_share
FROM n JOIN e USING (graph_id) JOIN share USING (graph_id)"""
