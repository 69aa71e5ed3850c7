"""Persistent vertex, edge and community tables that support batch upserts and change data capture (CDC) feeds.

Every merge is idempotent, so a batch can safely be retried if its outcome is unknown.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, min_by, when

from knotwork import schemas
from knotwork.graph import Graph, deduplicate_vertices
from knotwork.operators.changes import (
    EDGE_STATES_SCHEMA,
    changes_to_states,
    has_both_endpoints,
    edges_to_states,
    latest_states,
)
from knotwork.operators.communities import preserve_community_ids
from knotwork.operators.louvain import Louvain
from knotwork.sources.files import write_json_lines
from knotwork.sources.merge_table import MergeTable
from knotwork.sources.staging import stage


class VertexStore:
    """Vertex table keyed by ID. Later batches only insert new IDs and fill in null names."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, f"{schemas.VERTICES}, added_in int, named_in int", self._fold
        )

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            min_by("name", "named_in").alias("name"),
            min_by("type", "added_in").alias("type"),
            F.min("added_in").alias("added_in"),
            F.min("named_in").alias("named_in"),
        )

    def upsert(self, vertices: DataFrame, batch: int) -> None:
        """Upsert `vertices` as batch number `batch`."""
        audit_columns = {
            "added_in": lit(batch),
            "named_in": when(isnotnull("name"), batch),
        }
        self._table.merge(deduplicate_vertices(vertices).withColumns(audit_columns))

    def read(self, batch: int) -> DataFrame:
        """Return all vertices with their upsert `status` for `batch`, which must be the latest batch number."""
        status = when(col("added_in") == batch, "inserted").when(
            col("named_in") == batch, "updated"
        )
        return self._table.read().select(
            *schemas.VERTEX_COLUMNS, status.otherwise("kept").alias("status")
        )


class EdgeStore:
    """Table of distinct edges with non-null endpoints. Later batches only add edges."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(
            spark, path, f"{schemas.EDGES}, added_in int, seen_in int", self._fold
        )

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*schemas.EDGE_COLUMNS).agg(
            F.min("added_in").alias("added_in"), F.max("seen_in").alias("seen_in")
        )

    def upsert(self, edges: DataFrame, batch: int) -> None:
        """Upsert `edges` as batch number `batch`."""
        valid_edges = edges.filter(has_both_endpoints()).select(*schemas.EDGE_COLUMNS)
        self._table.merge(
            valid_edges.withColumns({"added_in": lit(batch), "seen_in": lit(batch)})
        )

    def read(self, batch: int) -> DataFrame:
        """Return all edges with their upsert `status` for `batch`, which must be the latest batch number."""
        status = when(col("added_in") == batch, "inserted").when(
            col("seen_in") == batch, "confirmed"
        )
        return self._table.read().select(
            *schemas.EDGE_COLUMNS, status.otherwise("kept").alias("status")
        )


class CdcEdgeStore:
    """Distinct edges maintained from a CDC feed of inserts and deletes. Rows with a null endpoint are quarantined."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = MergeTable(
            spark, f"{path}/edges", EDGE_STATES_SCHEMA, latest_states
        )

    def load(self, edges: DataFrame) -> None:
        """Load the initial snapshot of edges."""
        self._quarantine(edges)
        self._table.merge(edges_to_states(edges))

    def apply(self, changes: DataFrame) -> None:
        """Merge a CDC feed, keeping the latest change for each edge."""
        self._quarantine(changes)
        self._table.merge(changes_to_states(changes))

    def read(self) -> DataFrame:
        """Return the current edges, each with the ID and timestamp of its latest change, if any."""
        return (
            self._table.read()
            .filter("present")
            .select(*schemas.EDGE_COLUMNS, "last_change_id", "last_changed_at")
        )

    def _quarantine(self, df: DataFrame) -> None:
        write_json_lines(
            df.filter(~has_both_endpoints()),
            f"{self._path}/quarantine/version={self._table.next_version()}",
        )


class CommunityStore:
    """Table of vertex community assignments, with community IDs that stay stable across detection runs."""

    def __init__(self, spark: SparkSession, path: str, louvain: Louvain = Louvain()):
        self._louvain = louvain
        self._table = MergeTable(
            spark, path, "id string, community_id bigint, version int", self._fold
        )

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(
            max_by("community_id", "version").alias("community_id"),
            F.max("version").alias("version"),
        )

    def read(self) -> DataFrame:
        """Return the current (id, community_id) assignments."""
        return self._table.read().drop("version")

    def load(self, graph: Graph) -> None:
        """Detect communities and store the initial assignments."""
        self._store(self._louvain.run(graph))

    def refresh(self, graph: Graph) -> DataFrame:
        """Recluster the graph, upsert new or changed assignments, and return (id, old_community_id, community_id)."""
        old = (
            self.read()
            .toDF("id", "old_community_id")
            .withColumn("is_stored", lit(True))
        )
        new = self._louvain.run(graph).select("id", "community_id")
        assignments = stage(
            preserve_community_ids(
                stage(old.join(new, "id", "full").fillna(schemas.UNASSIGNED))
            )
        )
        self._store(
            assignments.filter("is_stored IS NULL OR community_id != old_community_id")
        )
        return assignments.select("id", "old_community_id").join(self.read(), "id")

    def _store(self, vertices: DataFrame) -> None:
        self._table.merge(
            vertices.select(
                "id", "community_id", lit(self._table.next_version()).alias("version")
            )
        )
