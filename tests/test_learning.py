import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from knotwork.graph import Graph
from knotwork.operators import calibration, labeling
from knotwork.operators.calibration import LogisticModel
from knotwork.operators.extraction import extract_triples
from knotwork.queries import learning, text
from knotwork.queries.shared_sql import GRAPH_CTE
from knotwork.sources.files import read_json_lines
from knotwork.sources.tables import read_graph, read_table, read_tables
from tests.support import brute_force
from tests.support.brute_force import group_by_key
from tests.support.compare import assert_rows_equal, sql_rows
from tests.support.datasets import create_graph, table, write_tables

EXTRACTED_FACTS = f"""
WITH {GRAPH_CTE} SELECT src, relation, dst, count(*) FILTER (source = 'seed') > 0, src < '4' FROM e
WHERE relation NOTNULL GROUP BY ALL HAVING bool_or(source = 'extracted')"""


def compute_holdout_auc(rows, score_col: str, label_col: str) -> float:
    class_scores = (
        [row[score_col] for row in rows if row.held_out and row[label_col] is label]
        for label in (True, False)
    )
    return brute_force.roc_auc(*class_scores)


def compute_holdout_accuracy(rows) -> float:
    return np.mean(
        [
            label == predicted
            for _, label, held_out, predicted in rows
            if held_out and label and predicted
        ]
    )


@pytest.fixture(scope="module")
def falsified_labels(spark, data_dir):
    """Return the entity labels with every holdout label replaced by a dummy value."""
    columns = ("fine_type", "topic")
    masked_cols = {
        name: when(labeling.is_held_out("entity_id"), "nonsense").otherwise(F.col(name))
        for name in columns
    }
    return read_table(spark, data_dir, "entity_labels").withColumns(masked_cols)


def test_type_prediction_is_accurate_without_holdout_leakage(
    spark, data_dir, falsified_labels
):
    rows = learning.refine_entity_types(spark, data_dir).collect()
    assert sorted(row.id for row in rows) == brute_force.read_vertex_ids(data_dir)
    assert (
        all(row.predicted_type for row in rows)
        and compute_holdout_accuracy(rows) >= 0.7
    )
    rerun_df = labeling.refine_types(
        read_graph(spark, data_dir, "name", "type"), falsified_labels
    )
    assert_rows_equal(
        rerun_df.select("id", "predicted_type"),
        [(row.id, row.predicted_type) for row in rows],
    )


@pytest.mark.parametrize(
    "labels, expected",
    [([], None), ([("a", "work", None)], "work")],
    ids=["none", "one"],
)
def test_type_prediction_with_zero_or_one_label(spark, labels, expected):
    types_df = labeling.refine_types(
        create_graph(spark, [("a", "b")], isolated="0"),
        table(spark, "entity_labels", labels),
    )
    assert [row.predicted_type for row in types_df.collect()] == [expected] * 3


def test_type_prediction_uses_rare_tokens_in_large_vocabulary(spark):
    filler = " ".join(f"common{n}" for n in range(70_000))
    names = {"a": filler, "b": filler, "c": "Zyx", "d": "Qwv", "e": "Zyx", "f": "Qwv"}
    vertices_df = table(spark, "vertices", [(*item, None) for item in names.items()])
    graph = Graph.from_tables(vertices_df, table(spark, "edges", []))
    labels_df = table(
        spark,
        "entity_labels",
        [(key, label, None) for key, label in zip("abcd", ["work", "person"] * 2)],
    )
    predictions = dict(
        labeling.refine_types(graph, labels_df).select("id", "predicted_type").collect()
    )
    assert (predictions["e"], predictions["f"]) == ("work", "person")


def test_distant_vertex_gets_topic_of_nearest_labeled_vertex(spark):
    chain = [(f"step{n}", f"step{n + 1}") for n in range(21)]
    labels_df = table(
        spark,
        "entity_labels",
        [("step0", None, "rare"), ("step21", None, "usual"), ("x", None, "usual")],
    )
    topics_df = labeling.propagate_topics(
        create_graph(spark, [*chain, ("step21", "x")]), labels_df
    )
    predictions = dict(topics_df.select("id", "predicted_topic").collect())
    assert [predictions[f"step{n}"] for n in range(22)] == ["rare"] * 11 + [
        "usual"
    ] * 11


def test_topics_propagate_within_components_without_holdout_leakage(
    spark, data_dir, falsified_labels
):
    rows = learning.propagate_topics(spark, data_dir).collect()
    components = brute_force.components(
        brute_force.read_vertex_ids(data_dir), brute_force.read_edge_pairs(data_dir)
    )
    train_labels = {
        row.id: row.known_topic
        for row in rows
        if row.known_topic is not None and not row.held_out
    }
    topics_by_component = group_by_key(
        (components[vertex], topic) for vertex, topic in train_labels.items()
    )
    assert len(rows) == len(components) and compute_holdout_accuracy(rows) >= 0.6
    assert all(
        row.predicted_topic in (topics_by_component[components[row.id]] or {None})
        for row in rows
    )
    assert all(
        row.predicted_topic == train_labels.get(row.id, row.predicted_topic)
        for row in rows
    )
    rerun_df = labeling.propagate_topics(read_graph(spark, data_dir), falsified_labels)
    assert_rows_equal(
        rerun_df.select("id", "predicted_topic"),
        [(row.id, row.predicted_topic) for row in rows],
    )


def test_topic_propagation_handles_many_topics_and_distant_vertices(spark):
    stars = [
        pair
        for n in range(40)
        for pair in ((f"known{n}", f"leaf{n}"), (f"known{n}", "hub"))
    ]
    chain = [(f"step{n}", f"step{n + 1}") for n in range(12)]
    labels = [
        *((f"known{n}", None, f"topic{n}") for n in range(40)),
        ("step0", None, ""),
    ]
    graph = create_graph(spark, [*stars, *chain, ("x", "y")])
    topics_df = labeling.propagate_topics(graph, table(spark, "entity_labels", labels))
    predictions = dict(topics_df.select("id", "predicted_topic").collect())
    assert [predictions[f"leaf{n}"] for n in range(40)] == [
        f"topic{n}" for n in range(40)
    ]
    assert predictions["step12"] == "" and predictions["x"] is None


def test_ranker_meets_holdout_auc_and_saved_model_reproduces_scores(
    spark, data_dir, tmp_path
):
    ranked_df = learning.learn_fusion_ranker(spark, data_dir, str(tmp_path))
    rows = ranked_df.collect()
    assert all(
        0 <= row.probability <= 1 and row.held_out == (row.question_id % 4 == 0)
        for row in rows
    )
    assert compute_holdout_auc(rows, "probability", "relevant") >= 0.65
    model = LogisticModel.from_table(
        read_json_lines(spark, f"{tmp_path}/fusion_ranker", LogisticModel.SCHEMA)
    )
    scores_df = ranked_df.selectExpr("entity_id AS id", "pagerank").distinct()
    examples_df = calibration.build_ranker_examples(
        read_table(spark, data_dir, "candidates"), scores_df
    )
    assert_rows_equal(
        examples_df.select("question_id", "entity_id", model.probability()),
        [(*row[:2], row[6]) for row in rows],
    )


def test_ranker_outperforms_each_feature_without_holdout_leakage(
    spark, data_dir, tmp_path
):
    rows = learning.learn_fusion_ranker(spark, data_dir).collect()
    auc, *baseline_aucs = (
        compute_holdout_auc(rows, col, "relevant")
        for col in ("probability", "similarity", "pagerank")
    )
    assert auc > max(baseline_aucs)
    flipped_rows = sql_rows(
        data_dir,
        "SELECT * REPLACE (relevant <> (question_id % 4 = 0) AS relevant) FROM candidates",
    )
    graph_tables = {
        name: sql_rows(data_dir, f"FROM {name}") for name in ("vertices", "edges")
    }
    rerun_df = learning.learn_fusion_ranker(
        spark, write_tables(tmp_path, candidates=flipped_rows, **graph_tables)
    )
    assert_rows_equal(
        rerun_df.select("question_id", "entity_id", "probability"),
        [(*row[:2], row[6]) for row in rows],
    )


def test_weighted_pagerank_uses_learned_edge_confidence(spark, small_dir):
    confidence = {
        row[:3]: row.confidence
        for row in learning.learn_edge_confidence(spark, small_dir).collect()
    }
    ids = brute_force.read_vertex_ids(small_dir)
    mean_confidence = np.mean(list(confidence.values()))
    weights = np.zeros((len(ids), len(ids)))
    ranks = np.ones(len(ids))
    for src, dst, relation, source in sql_rows(small_dir, f"WITH {GRAPH_CTE} FROM e"):
        weights[ids.index(src), ids.index(dst)] += source == "seed" or confidence.get(
            (src, relation, dst), mean_confidence
        )
    for _ in range(10):
        ranks = (
            0.15
            + 0.85
            * (ranks / np.where(weights.any(axis=1), weights.sum(axis=1), 1))
            @ weights
        )
    actual_df = learning.pagerank_confidence_weighted(spark, small_dir).select(
        "id", "pagerank_trusted"
    )
    assert_rows_equal(actual_df, list(zip(ids, (ranks / ranks.mean()).tolist())))


def test_confirmed_facts_have_higher_confidence(spark, data_dir):
    rows = learning.learn_edge_confidence(spark, data_dir).collect()
    assert_rows_equal([row[:5] for row in rows], sql_rows(data_dir, EXTRACTED_FACTS))
    assert compute_holdout_auc(rows, "confidence", "confirmed") >= 0.65


def test_holdout_seed_edges_do_not_leak_into_fact_features(spark, data_dir):
    graph = read_graph(spark, data_dir, "type")
    edges_df = read_table(spark, data_dir, "edges")
    filtered_graph = graph.with_edges(
        edges_df.filter(
            ~(F.col("source").eqNullSafe("seed") & labeling.is_held_out("src"))
        )
    )
    features = [
        calibration.build_fact_examples(variant).drop("confirmed").collect()
        for variant in (graph, filtered_graph)
    ]
    assert sorted(features[0]) == sorted(features[1])


def test_dirty_input_yields_one_valid_prediction_per_key(spark, scrambled_dir):
    ids = brute_force.read_vertex_ids(scrambled_dir)
    types = sorted(learning.refine_entity_types(spark, scrambled_dir).collect())
    assert [row.id for row in types] == ids and {
        row.predicted_type for row in types
    } <= {"work", "person"}

    ranked = learning.learn_fusion_ranker(spark, scrambled_dir).collect()
    query = f"""WITH {GRAPH_CTE} SELECT question_id, entity_id, max(similarity) FILTER (isfinite(similarity)) AS best,
                bool_or(relevant), question_id % 4 = 0 FROM candidates JOIN v ON id = entity_id
                GROUP BY question_id, entity_id HAVING best NOTNULL"""
    assert_rows_equal(
        [row[:3] + row[4:6] for row in ranked if 0 < row.probability < 1],
        sql_rows(scrambled_dir, query),
    )

    facts = learning.learn_edge_confidence(spark, scrambled_dir).collect()
    assert_rows_equal(
        [row[:5] for row in facts if 0 < row.confidence < 1],
        sql_rows(scrambled_dir, EXTRACTED_FACTS),
    )


def test_extraction_recall_on_unlabeled_articles(spark, data_dir):
    articles_df, examples_df, lookup_df = read_tables(
        spark, data_dir, "articles", "extracted_triples", "entity_lookup"
    )
    triples = extract_triples(
        articles_df, examples_df.filter("doc_id % 2 = 0"), lookup_df
    ).collect()
    predicates = group_by_key(
        ((row.doc_id, row.subject, row.object), row.predicate) for row in triples
    )
    holdout_query = """SELECT DISTINCT doc_id, s.canonical_name, o.canonical_name, predicate FROM extracted_triples
                JOIN entity_lookup s ON s.raw_name = subject JOIN entity_lookup o ON o.raw_name = object
                JOIN edges ON src = s.entity_id AND dst = o.entity_id AND relation = predicate
                WHERE doc_id % 2 = 1 AND doc_id IN (SELECT doc_id FROM articles WHERE trim(text) <> '')"""
    facts = sql_rows(data_dir, holdout_query)
    assert (
        len(facts) > 100
        and np.mean([fact[3] in predicates[fact[:3]] for fact in facts]) >= 0.8
    )


def test_extraction_tolerates_label_noise_and_learns_passive_voice(spark):
    # Synthetic sentences and labels; article 4 is intentionally mislabeled and article 5 is unlabeled.
    articles = [
        (
            n,
            None,
            f"Book {n} was written by Old Author {n}. Book {n} sits near Author {n}.",
        )
        for n in range(6)
    ]
    names = [
        name
        for n in range(6)
        for name in (f"Book {n}", f"Old Author {n}", f"Author {n}")
    ]
    labels = [
        (
            n,
            f"Old Author {n}",
            "spouse" if n == 4 else "wrote",
            f"Book {n}",
            "extracted",
        )
        for n in range(5)
    ]
    triples_df = extract_triples(
        table(spark, "articles", [*articles, (9, None, None)]),
        table(spark, "extracted_triples", labels),
        table(spark, "entity_lookup", [(name, name, name) for name in names]),
    )
    assert_rows_equal(
        triples_df,
        [
            (n, f"Old Author {n}", "wrote", f"Book {n}", "extracted", 4 / 6)
            for n in range(6)
        ],
    )


def test_extraction_leaves_ambiguous_names_unresolved_and_respects_sentence_boundaries(
    spark, tmp_path
):
    # Synthetic articles. The first four are training examples; "Smith" is an alias of two entities.
    train_articles = [
        (n, None, f"Book {n} was written by Author {n}.") for n in range(4)
    ]
    edge_case_articles = [
        (5, None, "Zed Smith is a poet. Book 9 was written by Smith."),
        (6, "Zed Smith", "Book 6 was written by Smith."),
        (7, None, "Abe Smith met Zed Smith. Book 7 was written by Smith."),
        (8, None, "Nobody read Book 8. Was written by Author 9? No."),
    ]
    names = [
        *(f"{kind} {n}" for n in range(10) for kind in ("Book", "Author")),
        "Abe Smith",
        "Zed Smith",
    ]
    input_dir = write_tables(
        tmp_path,
        articles=[*train_articles, *edge_case_articles],
        extracted_triples=[
            (n, f"Author {n}", "wrote", f"Book {n}", "extracted") for n in range(4)
        ],
        entity_lookup=[
            *((name, name, name) for name in names),
            *((name, name, "Smith") for name in names[-2:]),
        ],
    )
    expected = [
        (5, "Zed Smith", "Book 9"),
        (6, "Zed Smith", "Book 6"),
        (7, "Smith", "Book 7"),
    ]
    assert_rows_equal(
        text.extract_triples(spark, input_dir)
        .filter("doc_id > 4")
        .select("doc_id", "subject", "object"),
        expected,
    )
