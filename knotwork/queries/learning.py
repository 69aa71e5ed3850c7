"""Queries that train models on the graph and its labels and log evaluation metrics on held-out rows."""

import logging

from pyspark.sql import DataFrame, SparkSession

from knotwork.operators import calibration, labeling
from knotwork.operators.calibration import LogisticModel, compute_holdout_auc
from knotwork.operators.embeddings import embed_vertices
from knotwork.operators.labeling import held_out_accuracy
from knotwork.operators.pagerank import PageRank
from knotwork.operators.score_reports import confidence_weighted_scores
from knotwork.sources.files import publish_json_lines, publish_parquet
from knotwork.sources.staging import resolve_output_dir, stage
from knotwork.sources.tables import read_graph, read_table

log = logging.getLogger(__name__)


def refine_entity_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fine-grained type for every entity, training on the names and relations of labelled entities."""
    graph = read_graph(spark, data_dir, "name", "type")
    types = stage(
        labeling.refine_types(graph, read_table(spark, data_dir, "entity_labels"))
    )
    log.info(
        "Accuracy on %d held-out types: %s",
        *held_out_accuracy(types, "known_type", "predicted_type"),
    )
    return types


def propagate_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate topic labels to every entity connected to a labelled entity."""
    topics = stage(
        labeling.propagate_topics(
            read_graph(spark, data_dir), read_table(spark, data_dir, "entity_labels")
        )
    )
    log.info(
        "Accuracy on %d held-out topics: %s",
        *held_out_accuracy(topics, "known_topic", "predicted_topic"),
    )
    return topics


def learn_fusion_ranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a ranker on similarity and PageRank, and return each candidate's relevance probability."""
    scored = PageRank(read_graph(spark, data_dir)).run()
    examples = stage(
        calibration.build_ranker_examples(
            read_table(spark, data_dir, "candidates"), scored
        )
    )
    model = LogisticModel.fit(
        examples.filter("NOT held_out"), calibration.RANKER_FEATURES, "relevant"
    )
    model_table = publish_json_lines(
        model.to_table(spark), f"{resolve_output_dir(spark, output_dir)}/fusion_ranker"
    )
    predictions = examples.withColumn(
        "probability", LogisticModel.from_table(model_table).probability()
    )
    log.info(
        "Area under the ROC curve on held-out questions: %.3f",
        compute_holdout_auc(predictions, "probability", "relevant"),
    )
    return predictions.select(
        "question_id",
        "entity_id",
        "similarity",
        "pagerank",
        "relevant",
        "held_out",
        "probability",
    )


def learn_edge_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each extracted fact's confidence, using facts confirmed by curated edges as positive examples."""
    facts = calibration.predict_fact_confidences(read_graph(spark, data_dir, "type"))
    log.info(
        "Area under the ROC curve on held-out facts: %.3f",
        compute_holdout_auc(facts, "confidence", "confirmed"),
    )
    return facts


def pagerank_confidence_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unweighted PageRank with PageRank that weights each extracted edge by its predicted confidence."""
    graph = read_graph(spark, data_dir, "type")
    return confidence_weighted_scores(
        graph, calibration.predict_fact_confidences(graph, by_node=True)
    )


def learn_vertex_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and publish an embedding for each non-isolated entity, using only the graph structure."""
    embeddings = embed_vertices(read_graph(spark, data_dir))
    return publish_parquet(
        embeddings, f"{resolve_output_dir(spark, output_dir)}/vertex_embeddings"
    )
