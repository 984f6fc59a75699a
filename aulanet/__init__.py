"""Interaction-network analytics on Spark DataFrames.

The package turns logs of who interacted with whom into keyed tables, builds
one graph per course (or any other group) and computes degrees, shortest-path
distances, betweenness, closeness, eccentricity, PageRank, triangle counts and
top-k rankings.  Every operator is a plan of DataFrame joins and aggregations,
so the same code handles many small graphs and one very large graph.

Layout:
    sources/    reading and writing interaction tables, CSV exports
    functions/  column expressions (cleaning, id parsing, CSV field splitting)
    operators/  graph construction and graph metrics
    plans/      end-to-end jobs over a dataset folder
    streaming/  Structured Streaming variants of the ingest jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
