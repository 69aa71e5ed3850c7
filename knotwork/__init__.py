"""Knowledge-graph analytics on Spark DataFrames: graph construction, scoring, clustering and retrieval."""

from knotwork.graph import Graph
from knotwork.operators.components import connected_components
from knotwork.operators.louvain import Louvain
from knotwork.operators.pagerank import PageRank
from knotwork.plans.enrichment import EnrichmentJob

__all__ = ["EnrichmentJob", "Graph", "Louvain", "PageRank", "connected_components"]
