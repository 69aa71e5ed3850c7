"""Predict labels for the whole graph from manually labelled entities.

Ids are hashes, so those starting with 0 to 3 form a random 25% sample. Their labels are held out of all training and
used to measure accuracy.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    IndexToString,
    StringIndexer,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    xxhash64,
)

from knotwork.functions.text import WORD_PATTERN
from knotwork.graph import Graph
from knotwork.operators.relational import (
    symmetrize_pairs,
    join_endpoints,
    number_rows,
    skew_join,
)
from knotwork.sources.staging import (
    discard,
    stage,
    stage_and_count,
    stage_and_measure,
    temporary_stages,
)

# Size of the hashed feature space. Feature hashing bounds the model size without dropping any tokens.
HASHED_FEATURES = 2**18

# Additive smoothing must be small because most hashed features are never observed.
SMOOTHING = 0.02

# Rare features are down-weighted because their correlation with a type is mostly noise. A feature that occurs in this
# many training examples has weight 0.5.
HALF_TRUST_EXAMPLES = 10

# Number of label spreading iterations. Vertices further from a seed take their topic from the nearest labelled ones.
PROPAGATION_STEPS = 4

# Maximum number of topic strengths packed into one row. They are fixed-point, so sums are exact and order-independent.
TOPICS_PER_ROW = 16
_STRENGTH_SCALE = 2**30


def is_held_out(id_col: str) -> Column:
    """Return whether the id in `id_col` belongs to the 25% holdout set."""
    return F.col(id_col).rlike("^[0-3]")


def held_out_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> tuple[int, float | None]:
    """Return the number of held-out rows with both a label and a prediction, and the accuracy on those rows."""
    is_correct = (F.col(label_col) == F.col(prediction_col)).cast("double")
    return tuple(
        predictions.filter("held_out").agg(count(is_correct), avg(is_correct)).first()
    )


def _with_known_labels(
    graph: Graph, labels: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    known_labels = labels.select(
        F.col("entity_id").alias("id"), F.col(label_col).alias(output_col)
    )
    return graph.vertices.join(known_labels, "id", "left").withColumn(
        "held_out", is_held_out("id")
    )


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))


def _with_type_features(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `tokens`: the name's words, punctuation and shape, the coarse type, and incoming and outgoing relations."""
    roles = edges.filter("relation IS NOT NULL").selectExpr(
        "stack(2, src_node, 'out', dst_node, 'in') AS (node, direction)", "relation"
    )
    # Hashing bounds the size of collect_set for hubs with many distinct relations.
    role_hash = pmod(xxhash64("direction", "relation"), lit(HASHED_FEATURES)).cast(
        "string"
    )
    relations = roles.groupBy("node").agg(collect_set(role_hash).alias("roles"))
    name = trim(coalesce("name", lit("")))
    tokens = concat(
        _prefix_tokens(
            "word", regexp_extract_all(lower(name), lit(rf"{WORD_PATTERN}|\p{{P}}"), 0)
        ),
        _prefix_tokens("shape", array(regexp_replace(name, WORD_PATTERN, "w"))),
        _prefix_tokens("type", array(coalesce("type", lit("")))),
        _prefix_tokens("role", coalesce("roles", array())),
        array(lit("vertex")),
    )
    return (
        vertices.join(relations, "node", "left")
        .withColumn("tokens", array_distinct(tokens))
        .drop("roles")
    )


def refine_types(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return (id, known_type, held_out, predicted_type) using naive Bayes, trained in one pass over exact counts."""
    vertices = stage(
        _with_type_features(
            _with_known_labels(graph, labels, "fine_type", "known_type"), graph.edges
        )
    )
    training, num_examples = stage_and_count(
        vertices.filter("known_type IS NOT NULL AND NOT held_out")
    )
    columns = ["id", "known_type", "held_out", "predicted_type"]
    if num_examples == 0:
        return vertices.withColumn("predicted_type", lit(None).cast("string")).select(
            *columns
        )
    indexer = StringIndexer(
        inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=HASHED_FEATURES, binary=True
    )
    feature_counts = (
        hashing_tf.transform(training)
        .agg(Summarizer.sum(F.col("hashed")))
        .first()[0]
        .toArray()
    )
    weights = Vectors.dense(feature_counts / (feature_counts + HALF_TRUST_EXAMPLES))
    featurizer = PipelineModel(
        [
            hashing_tf,
            ElementwiseProduct(
                scalingVec=weights, inputCol="hashed", outputCol="features"
            ),
        ]
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(
        featurizer.transform(indexer.transform(training))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return label_decoder.transform(
        model.transform(featurizer.transform(vertices))
    ).select(*columns)


def _select_top_topic(votes: DataFrame, key: str, output_col: str) -> DataFrame:
    return votes.groupBy(key).agg(
        min_by("topic", struct(-F.col("strength"), "topic")).alias(output_col)
    )


def _degree_normalized_arcs(links: DataFrame) -> DataFrame:
    """Return (node, neighbor, weight) with symmetric normalization: 1 / sqrt(node degree * neighbour degree)."""
    links = links.filter("a != b")
    degrees = symmetrize_pairs(links).groupBy("node").agg(count("*").alias("degree"))
    return join_endpoints(links, degrees).selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbor)",
        "1 / sqrt(a_degree) / sqrt(b_degree) AS weight",
    )


def _spread_labels(seeds: DataFrame, arcs: DataFrame, steps: int) -> DataFrame:
    """Return (node, topic, strength) for every topic that reaches a node within `steps` hops of the `seeds`."""
    topics = number_rows(seeds.select("topic").distinct(), ["topic"], "number")
    block_size = max(1, min(topics.count(), TOPICS_PER_ROW))
    slot_cols = [f"strength{slot}" for slot in range(block_size)]
    one_hot_exprs = (
        f"if(number % {block_size} = {i}, {_STRENGTH_SCALE}D, 0D) AS {col}"
        for i, col in enumerate(slot_cols)
    )
    seed_scores = skew_join(seeds, topics, "topic").selectExpr(
        "node", f"number DIV {block_size} AS block", *one_hot_exprs
    )
    with temporary_stages() as keep:
        scores, seed_scores = seed_scores, stage(seed_scores)
        for _ in range(steps):
            weighted_exprs = (f"rint({col} * weight)" for col in slot_cols)
            messages = skew_join(arcs, scores, "node").selectExpr(
                "neighbor", "block", *weighted_exprs
            )
            summed = (
                seed_scores.union(messages)
                .groupBy("node", "block")
                .agg(*(F.sum(col).alias(col) for col in slot_cols))
            )
            previous, scores = scores, stage(summed)
            discard(previous)
        keep(scores)
    strengths = scores.select(
        "node", "block", posexplode(array(*slot_cols)).alias("slot", "strength")
    )
    reached = strengths.filter("strength > 0").withColumn(
        "number", F.col("block") * block_size + F.col("slot")
    )
    return skew_join(reached, topics, "number").select("node", "topic", "strength")


def _label_remaining_nodes(labelled: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return (node, topic) for unlabelled nodes reachable from `labelled`, using BFS with a majority vote per hop."""
    with temporary_stages() as keep:
        arcs_to_unlabelled, num_pending = stage_and_count(
            skew_join(arcs, labelled.toDF("neighbor", "known"), "neighbor", "left_anti")
        )
        frontier, visited = labelled, labelled.limit(0)
        while num_pending:
            votes = skew_join(arcs_to_unlabelled, frontier, "node").groupBy(
                F.col("neighbor").alias("node"), "topic"
            )
            candidates = _select_top_topic(
                votes.agg(count("*").alias("strength")), "node", "topic"
            )
            new_nodes = candidates.join(visited, "node", "left_anti").withColumn(
                "is_new", lit(True)
            )
            previous, updated = visited, visited.withColumn(
                "is_new", lit(False)
            ).unionByName(new_nodes)
            visited, metrics = stage_and_measure(updated, new=count_if("is_new"))
            discard(previous)
            frontier, num_pending = visited.filter("is_new"), metrics["new"]
        return keep(visited).select("node", "topic")


def propagate_topics(
    graph: Graph, labels: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Return (id, known_topic, held_out, predicted_topic) using label spreading (Zhou et al., 2004).

    Topics propagate from the training labels over degree-normalized edges so that hubs do not dominate. After `steps`
    iterations, each vertex reached takes its strongest topic, which then propagates to all remaining reachable vertices.
    """
    vertices = stage(_with_known_labels(graph, labels, "topic", "known_topic"))
    arcs = stage(_degree_normalized_arcs(stage(graph.links())))
    seeds = (
        vertices.filter("NOT held_out")
        .selectExpr("node", "known_topic AS topic")
        .dropna()
    )
    labelled = stage(
        _select_top_topic(_spread_labels(seeds, arcs, steps), "node", "topic")
    )
    inferred = vertices.join(
        labelled.union(_label_remaining_nodes(labelled, arcs)), "node", "left"
    )
    prediction = "coalesce(if(held_out, NULL, known_topic), topic) AS predicted_topic"
    return inferred.selectExpr("id", "known_topic", "held_out", prediction)
