"""A streaming job that links incoming questions to anchor vertices ranked by PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    count,
    explode,
    sort_array,
)

from knotwork.graph import Graph
from knotwork.operators.aliases import top_vertex_by_pagerank, join_aliases_to_vertices
from knotwork.operators.pagerank import PageRank
from knotwork.operators.relational import skew_join
from knotwork.sources.files import publish_parquet
from knotwork.streaming.job import StreamingJob


class QuestionAnchors(StreamingJob):
    """Links each question to the top-ranked vertex it mentions. PageRank is computed once, on the job's first start."""

    source_table = "questions"
    fixed_tables = ("vertices", "edges", "entity_lookup")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vertices: DataFrame,
        edges: DataFrame,
        lookup: DataFrame,
    ):
        super().__init__(spark, path)
        self._aliases = self.table(
            "scored_aliases",
            "raw_name string, id string, pagerank double",
            key="raw_name",
        )
        if self._aliases.next_version() == 0:
            scores = (
                PageRank(Graph.from_tables(vertices, edges))
                .run()
                .select("id", "pagerank")
            )
            self._aliases.merge(
                join_aliases_to_vertices(
                    lookup, publish_parquet(scores, f"{path}/scores")
                )
            )
        schema = "question_id bigint, asked_at timestamp, num_anchors bigint, top_id string, top_pagerank double"
        self._answers = self.table("answers", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("question_id", "asked_at", "mentions")

    def process(self, batch: DataFrame, version: int) -> None:
        # Resolve each distinct set of mentions once to limit join fan-out on highly ambiguous names.
        batch = batch.withColumn(
            "mentions", sort_array(array_distinct(array_compact("mentions")))
        )
        names = (
            batch.select("mentions")
            .distinct()
            .withColumn("raw_name", explode("mentions"))
        )
        anchors = (
            skew_join(names, self._aliases.look_up(names), "raw_name")
            .drop("raw_name")
            .distinct()
        )
        top_anchors = anchors.groupBy("mentions").agg(
            count("*").alias("num_anchors"),
            top_vertex_by_pagerank()["id"].alias("top_id"),
            top_vertex_by_pagerank()["pagerank"].alias("top_pagerank"),
        )
        answers = (
            skew_join(batch, top_anchors, "mentions", "left")
            .drop("mentions")
            .fillna({"num_anchors": 0})
        )
        self._answers.merge(answers, version)

    def result(self) -> DataFrame:
        return self._answers.read()
