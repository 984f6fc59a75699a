"""Graph jobs over a dataset folder: edges, graphs, degrees, paths and rankings.

Every job takes (spark, folder), reads the attribute-map interaction records
of that folder and returns a DataFrame.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulanet.operators import approx
from aulanet.operators.betweenness import betweenness
from aulanet.operators.edges import (
    extract_edges,
    filter_addressed,
    filter_unaddressed,
    numeric_node_ids,
)
from aulanet.operators.graph import (
    directed_degrees,
    directed_graph,
    multigraph,
    node_counts,
    simple_degrees,
    simple_graph,
    undirected_degrees,
    vertices,
)
from aulanet.operators.pagerank import directed_pagerank, undirected_pagerank
from aulanet.operators.paths import (
    all_hop_distribution,
    all_pairs_hops,
    closeness_columns,
    closeness_metric,
    connected_components,
    eccentricity_and_centres,
    hops_from_sources,
    summarise_pairs,
    summarise_paths,
)
from aulanet.operators.ranking import join_vertices, top_nodes
from aulanet.operators.triangles import triangle_counts
from aulanet.plans.metrics import path_metrics
from aulanet.session import materialize
from aulanet.sources.records import scan_course, scan_interactions
from aulanet.sources.tables import read_table


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "interaction_records")


def edges(spark: SparkSession, folder: str) -> DataFrame:
    return extract_edges(records(spark, folder))


def addressed(spark: SparkSession, folder: str) -> DataFrame:
    return filter_addressed(edges(spark, folder))


def simple(spark: SparkSession, folder: str) -> DataFrame:
    """The simple graphs of all courses, written once so later loops reuse them."""
    graph, _ = materialize(simple_graph(addressed(spark, folder)), "simple-graph")
    return graph


def scan_interactions_job(spark, folder):
    """All records as (interaction_id, attributes, course_id)."""
    return scan_interactions(records(spark, folder))


def scan_course_job(spark, folder, course: str = "1"):
    """One course's records, matched on the exact course text."""
    return scan_course(records(spark, folder), course)


def extract_edges_job(spark, folder):
    return edges(spark, folder)


def filter_addressed_job(spark, folder):
    return addressed(spark, folder)


def filter_unaddressed_job(spark, folder, course: str = "1"):
    return filter_unaddressed(edges(spark, folder), course)


def numeric_node_ids_job(spark, folder, blank_id: int = 0):
    return numeric_node_ids(edges(spark, folder), blank_id)


def simple_graph_edges_job(spark, folder):
    return simple_graph(addressed(spark, folder)).select("graph_id", "node_a", "node_b", "edge_id")


def multigraph_edges_job(spark, folder):
    return multigraph(addressed(spark, folder))


def directed_graph_edges_job(spark, folder):
    return directed_graph(records(spark, folder))


def course_vertices_job(spark, folder):
    return vertices(addressed(spark, folder), "src", "dst")


def course_node_counts_job(spark, folder):
    return node_counts(vertices(addressed(spark, folder), "src", "dst"))


def simple_degrees_job(spark, folder):
    return simple_degrees(simple_graph(addressed(spark, folder)))


def multigraph_degrees_job(spark, folder):
    return undirected_degrees(multigraph(addressed(spark, folder)))


def directed_degrees_job(spark, folder):
    return directed_degrees(directed_graph(records(spark, folder)))


def all_pairs_hops_job(spark, folder):
    return all_pairs_hops(simple(spark, folder))


def hops_from_sources_job(spark, folder, per_course: int = 3):
    """Hops from each course's ``per_course`` best-connected participants (ties by id)."""
    graph = simple(spark, folder)
    hubs = top_nodes(undirected_degrees(graph), "degree", k=per_course, round_to=None)
    return hops_from_sources(graph, hubs.select("graph_id", "node"))


def betweenness_job(spark, folder):
    return betweenness(simple(spark, folder))


def eccentricity_and_centres_job(spark, folder):
    summary = eccentricity_and_centres(summarise_paths(simple(spark, folder)))
    return summary.select("graph_id", "node", "eccentricity", "is_center")


def closeness_job(spark, folder):
    return closeness_columns(summarise_paths(simple(spark, folder))).select(
        "graph_id", "node", "closeness"
    )


def normalized_closeness_job(spark, folder):
    return closeness_columns(summarise_paths(simple(spark, folder))).select(
        "graph_id", "node", "normalized_closeness"
    )


def custom_distance_metric_job(spark, folder):
    return summarise_pairs(simple(spark, folder), closeness_metric)


def course_components_job(spark, folder):
    return connected_components(simple(spark, folder))


def course_hop_distribution_job(spark, folder):
    return all_hop_distribution(simple(spark, folder))


def simple_pagerank_job(spark, folder):
    return undirected_pagerank(simple(spark, folder)).ranks


def multigraph_pagerank_job(spark, folder):
    return undirected_pagerank(multigraph(addressed(spark, folder))).ranks


def pagerank_fixed_rounds_job(spark, folder, rounds: int = 20):
    return undirected_pagerank(simple(spark, folder), rounds=rounds).ranks


def pagerank_rounds_per_course_job(spark, folder):
    graph = simple(spark, folder)
    stats = undirected_pagerank(graph).stats
    sizes = node_counts(vertices(graph)).withColumnRenamed("node_count", "nodes")
    return sizes.join(stats, "graph_id").select("graph_id", "nodes", "rounds", "last_change")


def directed_pagerank_job(spark, folder, reset_prob: float = 0.15):
    return directed_pagerank(directed_graph(records(spark, folder)), reset_prob=reset_prob).select(
        "graph_id", "node", "rank"
    )


def directed_pagerank_parity_job(spark, folder):
    return directed_pagerank(directed_graph(records(spark, folder)), reset_prob=0.85, rescale=True)


def join_rank_to_vertices_job(spark, folder):
    directed = directed_graph(records(spark, folder))
    ends = F.explode(F.array("src_id", "dst_id")).alias("node")
    verts = directed.select("graph_id", ends).distinct()
    ranks = directed_pagerank(directed, reset_prob=0.85, rescale=True)
    return join_vertices(verts, ranks, default=0.0)


def triangle_counts_job(spark, folder):
    return triangle_counts(simple(spark, folder))


def top10_pagerank_per_course_job(spark, folder, k: int = 10):
    return top_nodes(undirected_pagerank(simple(spark, folder)).ranks, "pagerank", k)


def top10_degree_per_course_job(spark, folder, k: int = 10):
    return top_nodes(undirected_degrees(simple_graph(addressed(spark, folder))), "degree", k, round_to=None)


def top10_betweenness_per_course_job(spark, folder, k: int = 10):
    return top_nodes(betweenness(simple(spark, folder)), "betweenness", k)


def integer_simple_graph(directed: DataFrame) -> DataFrame:
    """Simple undirected graph of a directed integer-id graph: one edge per node pair."""
    return directed.select(
        "graph_id", F.least("src_id", "dst_id").alias("node_a"), F.greatest("src_id", "dst_id").alias("node_b")
    ).distinct()


def single_course_star_rank_job(spark, folder, course: str = "1", k: int = 10):
    """One course's unaddressed interactions as edges onto node 0, ranked, with triangles and a top k."""
    star = numeric_node_ids(filter_unaddressed(edges(spark, folder), course), blank_id=0)
    ranks = directed_pagerank(star, reset_prob=0.85, rescale=True)
    tri = triangle_counts(integer_simple_graph(star))
    scored = ranks.join(tri, ["graph_id", "node"], "left").select(
        "node", "rank", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )
    top = top_nodes(scored, "rank", k, group=None)
    return top.join(scored.select("node", "triangles"), "node").select("position", "node", "rank", "triangles")


def directed_course_rank_report_job(spark, folder, k: int = 10):
    directed = directed_graph(records(spark, folder))
    ranks = directed_pagerank(directed, reset_prob=0.85, rescale=True).select("graph_id", "node", "rank")
    tri = triangle_counts(integer_simple_graph(directed))
    top = top_nodes(ranks, "rank", k)
    return top.join(tri, ["graph_id", "node"], "left").select(
        "graph_id", "position", "node", "rank", F.coalesce(F.col("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )


def single_course_multigraph_report_job(spark, folder, course: str = "1"):
    """The multigraph report of one course: sizes, degrees, betweenness, PageRank, eccentricity, closeness."""
    course_edges = addressed(spark, folder).filter(F.col("graph_id") == F.lit(course))
    multi = multigraph(course_edges)
    graph, _ = materialize(simple_graph(course_edges).select("graph_id", "node_a", "node_b"), "simple-graph")
    summary = path_metrics(graph).select(
        "graph_id", "node", "eccentricity", "closeness", "betweenness", F.col("closeness").alias("custom_closeness")
    )
    deg = undirected_degrees(multi)
    ranks = undirected_pagerank(multi).ranks
    counts = node_counts(vertices(graph))
    out = (
        deg.join(counts, "graph_id")
        .join(ranks, ["graph_id", "node"])
        .join(summary, ["graph_id", "node"])
    )
    return out.select(
        "node",
        "node_count",
        F.col("degree").alias("in_degree"),
        F.col("degree").alias("out_degree"),
        "betweenness",
        "pagerank",
        "eccentricity",
        "closeness",
        "custom_closeness",
    )


def course_metrics_multigraph_job(spark, folder):
    rows = addressed(spark, folder)
    multi = multigraph(rows)
    graph = simple(spark, folder)
    m_deg = undirected_degrees(multi).withColumnRenamed("degree", "multi_degree")
    m_pr = undirected_pagerank(multi).ranks.withColumnRenamed("pagerank", "multi_pagerank")
    s_deg = undirected_degrees(graph).withColumnRenamed("degree", "simple_degree")
    s_pr = undirected_pagerank(graph).ranks.withColumnRenamed("pagerank", "simple_pagerank")
    return m_deg.join(m_pr, ["graph_id", "node"]).join(s_deg, ["graph_id", "node"]).join(
        s_pr, ["graph_id", "node"]
    ).select("graph_id", "node", "multi_degree", "multi_pagerank", "simple_degree", "simple_pagerank")


def global_pagerank_job(spark, folder):
    """One simple graph over every course's addressed interactions, ranked together."""
    rows = addressed(spark, folder).withColumn("graph_id", F.lit(""))
    graph, _ = materialize(simple_graph(rows).select("graph_id", "node_a", "node_b"), "simple-graph")
    deg = undirected_degrees(graph)
    ranks = undirected_pagerank(graph, most_arcs=0).ranks  # this graph holds the whole table, so it is never one task's
    return deg.join(ranks, ["graph_id", "node"]).select("node", "degree", "pagerank")


def approx_betweenness_sampled_job(spark, folder, sources: int = approx.SOURCES, seed: int = 42):
    return approx.sampled_betweenness(simple(spark, folder), sources=sources, seed=seed)


def approx_closeness_sampled_job(spark, folder, sources: int = approx.SOURCES, seed: int = 42):
    return approx.sampled_closeness(simple(spark, folder), sources=sources, seed=seed)


# Reference SQL (DuckDB dialect) over the dataset tables, registered as views
# under their table names.  Tests compare the jobs above with these.

EDGES_SQL_CTE = """
edges AS (
    SELECT atributos['id_curso_origen'] AS graph_id, idinteraccion AS edge_id,
           atributos['nodo_origen'] AS src, coalesce(atributos['nodo_destino'], '') AS dst
    FROM interaction_records
    WHERE coalesce(atributos['id_curso_origen'], '') <> '' AND coalesce(atributos['nodo_origen'], '') <> ''
),
addressed AS (SELECT * FROM edges WHERE dst <> ''),
simple AS (
    SELECT graph_id, least(src, dst) AS node_a, greatest(src, dst) AS node_b, min(edge_id) AS edge_id
    FROM addressed GROUP BY ALL
)"""

SCAN_INTERACTIONS_SQL = """
SELECT idinteraccion AS interaction_id, atributos AS attributes, atributos['id_curso_origen'] AS course_id
FROM interaction_records"""

SCAN_COURSE_SQL = """
SELECT idinteraccion AS interaction_id, atributos AS attributes
FROM interaction_records WHERE atributos['id_curso_origen'] = '1'"""

EXTRACT_EDGES_SQL = f"WITH {EDGES_SQL_CTE} SELECT * FROM edges"

ADDRESSED_EDGES_SQL = f"WITH {EDGES_SQL_CTE} SELECT * FROM addressed"

UNADDRESSED_COURSE_EDGES_SQL = f"WITH {EDGES_SQL_CTE} SELECT * FROM edges WHERE dst = '' AND graph_id = '1'"

NUMERIC_NODE_IDS_SQL = f"""
WITH {EDGES_SQL_CTE},
parsed AS (
    SELECT graph_id, edge_id,
           CASE WHEN regexp_full_match(src, '-?[0-9]+') THEN try_cast(src AS BIGINT) END AS src_id,
           CASE WHEN dst = '' THEN 0::BIGINT
                WHEN regexp_full_match(dst, '-?[0-9]+') THEN try_cast(dst AS BIGINT) END AS dst_id
    FROM edges
)
SELECT * FROM parsed WHERE src_id IS NOT NULL AND dst_id IS NOT NULL"""

SIMPLE_GRAPH_EDGES_SQL = f"WITH {EDGES_SQL_CTE} SELECT graph_id, node_a, node_b, edge_id FROM simple"

MULTIGRAPH_EDGES_SQL = f"""
WITH {EDGES_SQL_CTE}
SELECT graph_id, edge_id, least(src, dst) AS node_a, greatest(src, dst) AS node_b FROM addressed"""

COURSE_VERTICES_SQL = f"""
WITH {EDGES_SQL_CTE}
SELECT DISTINCT graph_id, src AS node FROM addressed UNION SELECT DISTINCT graph_id, dst FROM addressed"""

COURSE_NODE_COUNTS_SQL = f"""
WITH {EDGES_SQL_CTE},
v AS (SELECT graph_id, src AS node FROM addressed UNION SELECT graph_id, dst FROM addressed)
SELECT graph_id, count(*)::BIGINT AS node_count FROM v GROUP BY graph_id"""

SIMPLE_DEGREES_SQL = f"""
WITH {EDGES_SQL_CTE},
ends AS (SELECT graph_id, node_a AS node FROM simple
         UNION ALL SELECT graph_id, node_b FROM simple WHERE node_a <> node_b)
SELECT graph_id, node, count(*)::BIGINT AS degree, count(*)::BIGINT AS in_degree, count(*)::BIGINT AS out_degree
FROM ends GROUP BY ALL"""

MULTIGRAPH_DEGREES_SQL = f"""
WITH {EDGES_SQL_CTE},
ends AS (SELECT graph_id, src AS node FROM addressed
         UNION ALL SELECT graph_id, dst FROM addressed WHERE src <> dst)
SELECT graph_id, node, count(*)::BIGINT AS degree FROM ends GROUP BY ALL"""

DIRECTED_DEGREES_SQL = """
WITH d AS (
    SELECT atributos['id_curso_origen'] AS graph_id,
           CASE WHEN regexp_full_match(atributos['nodo_origen'], '-?[0-9]+')
                THEN try_cast(atributos['nodo_origen'] AS BIGINT) END AS src_id,
           CASE WHEN regexp_full_match(atributos['nodo_destino'], '-?[0-9]+')
                THEN try_cast(atributos['nodo_destino'] AS BIGINT) END AS dst_id
    FROM interaction_records
    WHERE coalesce(atributos['id_curso_origen'], '') <> '' AND coalesce(atributos['nodo_origen'], '') <> ''
      AND coalesce(atributos['nodo_destino'], '') <> ''
),
ok AS (SELECT * FROM d WHERE src_id IS NOT NULL AND dst_id IS NOT NULL),
ends AS (SELECT graph_id, src_id AS node, 0 AS i, 1 AS o FROM ok UNION ALL SELECT graph_id, dst_id, 1, 0 FROM ok)
SELECT graph_id, node, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM ends GROUP BY ALL"""

TOP10_DEGREE_PER_COURSE_SQL = f"""
WITH {EDGES_SQL_CTE},
ends AS (SELECT graph_id, node_a AS node FROM simple
         UNION ALL SELECT graph_id, node_b FROM simple WHERE node_a <> node_b),
deg AS (SELECT graph_id, node, count(*)::BIGINT AS degree FROM ends GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY graph_id ORDER BY degree DESC, node) AS position FROM deg)
SELECT graph_id, position::BIGINT AS position, node, degree FROM ranked WHERE position <= 10"""

TRIANGLE_COUNTS_SQL = f"""
WITH {EDGES_SQL_CTE},
e AS (SELECT graph_id, node_a AS a, node_b AS b FROM simple WHERE node_a <> node_b),
tri AS (
    SELECT e1.graph_id, e1.a AS x, e1.b AS y, e2.b AS z
    FROM e e1 JOIN e e2 ON e1.graph_id = e2.graph_id AND e1.b = e2.a
    JOIN e e3 ON e3.graph_id = e1.graph_id AND e3.a = e1.a AND e3.b = e2.b
),
corners AS (SELECT graph_id, x AS node FROM tri UNION ALL SELECT graph_id, y FROM tri UNION ALL SELECT graph_id, z FROM tri),
v AS (SELECT graph_id, node_a AS node FROM simple UNION SELECT graph_id, node_b FROM simple),
c AS (SELECT graph_id, node, count(*) AS n FROM corners GROUP BY ALL)
SELECT v.graph_id, v.node, coalesce(c.n, 0)::BIGINT AS triangles FROM v LEFT JOIN c USING (graph_id, node)"""
