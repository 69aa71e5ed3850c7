"""Streaming jobs that incrementally maintain the graph's vertices, degrees and connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from knotwork import schemas
from knotwork.graph import Graph, with_endpoint_values
from knotwork.operators import changes, deliveries
from knotwork.operators.components import connected_components
from knotwork.operators.relational import skew_join
from knotwork.sources.files import write_json_lines
from knotwork.sources.staging import stage, stage_and_count
from knotwork.streaming.job import StreamingJob


class VertexUpsert(StreamingJob):
    """Upserts vertices, keeping the latest record by file name and line number regardless of arrival order."""

    source_table = "graph_lines"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            f"{schemas.VERTICES}, file_name string, line_no bigint, num_lines bigint"
        )
        self._vertices = self.table("vertices", schema, self._fold)

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        latest = F.max(struct("file_name", "line_no", "name", "type")).alias("last")
        return (
            df.groupBy("id")
            .agg(latest, F.sum("num_lines").alias("num_lines"))
            .select("id", "last.*", "num_lines")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deliveries.parse_lines(
            deliveries.filter_by_folder(stream, "vertices"), "vertices"
        )

    def process(self, batch: DataFrame, version: int) -> None:
        write_json_lines(
            deliveries.select_invalid_lines(batch),
            f"{self.path}/quarantine/version={version}",
        )
        valid_lines = deliveries.select_valid_lines(batch).select(
            *schemas.VERTEX_COLUMNS, "file_name", "line_no"
        )
        self._vertices.merge(valid_lines.withColumn("num_lines", lit(1)), version)

    def result(self) -> DataFrame:
        return self._vertices.read().select(*schemas.VERTEX_COLUMNS, "num_lines")


class LiveDegrees(StreamingJob):
    """Maintains the distinct active edges and the degrees of their endpoints, initialized from `edges`."""

    source_table = "edge_changes"
    fixed_tables = ("edges",)

    def __init__(self, spark: SparkSession, path: str, edges: DataFrame):
        super().__init__(spark, path)
        self._edges = self.table(
            "edges",
            changes.EDGE_STATES_SCHEMA,
            changes.latest_states,
            key="struct(src, dst)",
        )
        schema = "id string, in_degree bigint, out_degree bigint"
        self._degrees = self.table("degrees", schema, self._fold)
        if self._degrees.next_version() == 0:
            initial_states = self._edges.merge_and_read(
                changes.edges_to_states(edges), version=0
            )
            self._degrees.merge(
                changes.compute_degree_contributions(initial_states), version=0
            )

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        totals = df.groupBy("id").agg(
            F.sum("in_degree").alias("in_degree"),
            F.sum("out_degree").alias("out_degree"),
        )
        return totals.filter("in_degree != 0 OR out_degree != 0")

    def process(self, batch: DataFrame, version: int) -> None:
        updates = self._edges.merge_and_read(changes.changes_to_states(batch), version)
        self._degrees.merge(
            changes.degree_changes(
                self._edges.look_up(updates, before=version), updates
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self._degrees.read()


class LiveComponents(StreamingJob):
    """Maintains each vertex's connected component as edges are added. Removals apply at the next full recompute.

    Each batch runs connected components on the small contracted graph of the components it links, and writes only
    relabelled vertices. Labels are stored twice to support lookups by vertex and by component.
    """

    source_table = "edge_changes"
    fixed_tables = ("vertices", "edges")

    def __init__(
        self, spark: SparkSession, path: str, vertices: DataFrame, edges: DataFrame
    ):
        super().__init__(spark, path)
        self._labels = self.table(
            "components", "id string, component_id string", self._fold, key="id"
        )
        self._members = self.table(
            "members", "id string, component_id string", self._fold, key="component_id"
        )
        if self._labels.next_version() == 0:
            self._store(
                connected_components(Graph.from_tables(vertices, edges)), version=0
            )

    @staticmethod
    def _fold(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.min("component_id").alias("component_id"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            (col("op") == changes.ADD) & changes.has_both_endpoints()
        ).select("src", "dst")

    def process(self, batch: DataFrame, version: int) -> None:
        endpoints = batch.selectExpr("explode(array(src, dst)) AS id").distinct()
        labels = stage(
            self._fold(
                self._labels.look_up(endpoints, before=version).join(
                    endpoints, "id", "left_semi"
                )
            )
        )
        component_edges = with_endpoint_values(
            batch, labels, "component_id"
        ).selectExpr("src_component_id AS src", "dst_component_id AS dst")
        cross_component_edges, num_edges = stage_and_count(
            component_edges.filter("src != dst").distinct()
        )
        if num_edges == 0:
            return
        label_mapping = connected_components(
            Graph.from_edges(cross_component_edges)
        ).filter("id != component_id")
        label_mapping = stage(
            label_mapping.selectExpr("id AS component_id", "component_id AS merged_id")
        )
        # Superseded rows have component ids that are no longer in use, so they cannot match in this join.
        relabelled = skew_join(
            self._members.look_up(label_mapping, before=version),
            label_mapping,
            "component_id",
        )
        self._store(relabelled.selectExpr("id", "merged_id AS component_id"), version)

    def result(self) -> DataFrame:
        return self._labels.read()

    def _store(self, labels: DataFrame, version: int) -> None:
        labels = stage(labels.select("id", "component_id"))
        self._members.merge(labels, version)
        self._labels.merge(labels, version)
