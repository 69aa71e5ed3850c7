"""Logistic regression models for candidate relevance and extracted fact confidence."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    lit,
    log,
    when,
)

from knotwork.graph import Graph
from knotwork.operators.labeling import is_held_out
from knotwork.operators.relational import join_endpoints, null_safe_join
from knotwork.operators.retrieval import candidate_pairs
from knotwork.schemas import (
    SOURCE_EXTRACTED,
    NODE_ENDPOINTS,
    NODE_FACT_COLUMNS,
    SOURCE_SEED,
)
from knotwork.sources.staging import stage, stage_and_measure
from knotwork.sources.tables import literal_table

REGULARIZATION = 1e-3

# Round fitted weights to remove floating-point noise caused by the order of distributed summation.
WEIGHT_DECIMALS = 6

# One in every N questions is held out of training.
HOLDOUT_MODULUS = 4

# Pseudo-count used to smooth each group's confirmation rate towards the global rate.
PRIOR_EXAMPLES = 20

RANKER_FEATURES = ("similarity", "log_pagerank", "log1p_pagerank")
FACT_FEATURES = (
    "relation_odds",
    "types_odds",
    "log_rows",
    "is_loop",
    "log_src_facts",
    "log_dst_facts",
    "typicality",
)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression that scores rows with a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    SCHEMA = "intercept double, weights map<string,double>"

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], label_col: str
    ) -> LogisticModel:
        """Fit on rows with a non-null boolean label. Fall back to the smoothed base rate if either class is missing."""
        train_df = examples.filter(isnotnull(label_col)).select(
            *features, col(label_col).cast("double").alias("label")
        )
        train_df, counts = stage_and_measure(
            train_df, yes=expr("count_if(label = 1)"), no=expr("count_if(label = 0)")
        )
        if not (counts["yes"] and counts["no"]):
            return cls(
                math.log((counts["yes"] + 1) / (counts["no"] + 1)),
                dict.fromkeys(features, 0.0),
            )
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        model = LogisticRegression(regParam=REGULARIZATION).fit(assembled)
        weights = (
            round(float(weight), WEIGHT_DECIMALS)
            for weight in model.coefficients.toArray()
        )
        return cls(
            round(model.intercept, WEIGHT_DECIMALS), dict(zip(features, weights))
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        """Load a model serialized by `to_table`."""
        return cls(**table.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        return literal_table(spark, [(self.intercept, dict(self.weights))], self.SCHEMA)

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        log_odds = sum(
            (weight * col(name) for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def compute_holdout_auc(df: DataFrame, score_col: str, label_col: str) -> float:
    """Compute the ROC AUC on held-out rows with a non-null score and label."""
    holdout_df = (
        df.filter("held_out")
        .select(score_col, col(label_col).cast("double").alias("label"))
        .dropna()
    )
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
        holdout_df
    )


def build_ranker_examples(
    candidates: DataFrame, scored_vertices: DataFrame
) -> DataFrame:
    """Return candidate pairs with a non-null similarity, adding `RANKER_FEATURES` and a per-question holdout flag."""
    pairs = candidate_pairs(
        candidates, scored_vertices.select("id", "pagerank")
    ).filter("similarity IS NOT NULL")
    return pairs.selectExpr(
        "*",
        "ln(pagerank) AS log_pagerank",
        "log1p(pagerank) AS log1p_pagerank",
        f"question_id % {HOLDOUT_MODULUS} = 0 AS held_out",
    )


def _with_endpoint_ids(facts: DataFrame, graph: Graph) -> DataFrame:
    """Replace the endpoint node indices in `facts` with vertex ids."""
    other_cols = [name for name in facts.columns if name not in NODE_FACT_COLUMNS]
    facts_with_ids = join_endpoints(
        facts, graph.vertices.select("node", "id"), NODE_ENDPOINTS
    )
    return facts_with_ids.selectExpr(
        "src_node_id AS src", "relation", "dst_node_id AS dst", *other_cols
    )


def build_fact_examples(graph: Graph, by_node: bool = False) -> DataFrame:
    """Return distinct extracted facts with `FACT_FEATURES`, labeled `confirmed` if they match a curated edge.

    Curated edges affect the features only through the labels of facts that are not held out. If `by_node` is true,
    endpoints are returned as internal node indices instead of vertex ids.
    """
    source = col("source")
    label = when(~col("held_out"), col("confirmed").cast("int"))
    edges_by_fact = graph.edges.filter("relation IS NOT NULL").groupBy(
        *NODE_FACT_COLUMNS
    )
    facts = edges_by_fact.agg(
        count_if(source == SOURCE_EXTRACTED).alias("copies"),
        count_if(source == SOURCE_SEED).alias("curated"),
    )
    endpoints = graph.vertices.select(
        "node", "type", is_held_out("id").alias("held_out")
    )
    facts = join_endpoints(facts.filter("copies > 0"), endpoints, NODE_ENDPOINTS).drop(
        "dst_node_held_out"
    )
    facts, metrics = stage_and_measure(
        facts.withColumn("confirmed", col("curated") > 0).withColumnRenamed(
            "src_node_held_out", "held_out"
        ),
        rate=(count_if(label == 1) + 1) / (count(label) + 2),
    )
    smoothed_rate = (count_if(label == 1) + PRIOR_EXAMPLES * metrics["rate"]) / (
        count(label) + PRIOR_EXAMPLES
    )
    aggregations = {
        "relation_odds": (["relation"], log(smoothed_rate / (1 - smoothed_rate))),
        "types_odds": (
            ["src_node_type", "dst_node_type"],
            log(smoothed_rate / (1 - smoothed_rate)),
        ),
        "src_facts": (["src_node"], count("*")),
        "dst_facts": (["dst_node"], count("*")),
        "like_facts": (["dst_node", "relation"], count("*")),
    }
    examples = facts
    for name, (keys, agg_expr) in aggregations.items():
        examples = null_safe_join(
            examples, facts.groupBy(*keys).agg(agg_expr.alias(name)), keys
        )
    examples = examples.selectExpr(
        *NODE_FACT_COLUMNS,
        "confirmed",
        "held_out",
        "relation_odds",
        "types_odds",
        "ln(copies) AS log_rows",
        "double(src_node = dst_node) AS is_loop",
        "ln(src_facts) AS log_src_facts",
        "ln(dst_facts) AS log_dst_facts",
        "like_facts / (dst_facts + 2) AS typicality",
    )
    return examples if by_node else _with_endpoint_ids(examples, graph)


def predict_fact_confidences(graph: Graph, by_node: bool = False) -> DataFrame:
    """Return distinct extracted facts with `confidence`, the predicted probability of matching a curated edge.

    If `by_node` is true, endpoints are returned as node indices instead of vertex ids.
    """
    examples = stage(build_fact_examples(graph, by_node=True))
    model = LogisticModel.fit(
        examples.filter("NOT held_out"), FACT_FEATURES, "confirmed"
    )
    facts = examples.select(
        *NODE_FACT_COLUMNS,
        "confirmed",
        "held_out",
        model.probability().alias("confidence"),
    )
    return facts if by_node else _with_endpoint_ids(facts, graph)
