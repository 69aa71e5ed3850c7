"""Reference SQL for the retrieval queries that have an exact expected result."""

from knotwork.queries.shared_sql import (
    ADJACENCY_CTE,
    ANCHORS_CTE,
    GRAPH_CTE,
    SCORED_CTE,
    rank_by,
)

_FUSED_CTE = """
pairs AS (
    SELECT question_id, entity_id, max(similarity) FILTER (isfinite(similarity)) AS similarity,
           bool_or(relevant) AS relevant
    FROM candidates GROUP BY ALL),
fused AS (
    SELECT *, 0.7 * similarity + 0.3 * ln(1 + pagerank) / (SELECT ln(1 + max(pagerank)) FROM scored) AS fused_score
    FROM pairs JOIN scored ON id = entity_id WHERE similarity IS NOT NULL)"""

CANDIDATES_BY_IMPORTANCE = f"""
WITH {SCORED_CTE}
SELECT question_id, {rank_by("pagerank", "id", "question_id")} AS rank, entity_id, name, pagerank
FROM (SELECT DISTINCT question_id, entity_id FROM candidates) JOIN scored ON id = entity_id QUALIFY rank <= 10"""

CANDIDATES_BY_FUSION = f"""
WITH {SCORED_CTE}, {_FUSED_CTE}
SELECT question_id, {rank_by("fused_score", "id", "question_id")} AS rank, entity_id, similarity, pagerank, fused_score
FROM fused QUALIFY rank <= 10"""

RANKING_QUALITY = f"""
WITH {SCORED_CTE}, {_FUSED_CTE},
scores AS (
    SELECT question_id, id, relevant, unnest(['similarity', 'pagerank', 'fusion']) AS method,
           unnest([similarity, pagerank, fused_score]) AS score
    FROM fused WHERE relevant IS NOT NULL),
per_question AS (
    SELECT method, question_id, 1 / min(rank) AS reciprocal, avg((rank <= 3)::INT) AS recall
    FROM (SELECT *, {rank_by("score", "id", "method, question_id")} AS rank FROM scores) WHERE relevant GROUP BY ALL)
SELECT method, count(question_id) AS num_questions, avg(reciprocal) AS mrr, avg(recall) AS recall_at_3
FROM (VALUES ('similarity'), ('pagerank'), ('fusion')) methods(method) LEFT JOIN per_question USING (method)
GROUP BY method"""

FACTS_AROUND_ANCHORS = f"""
WITH {SCORED_CTE}, {ANCHORS_CTE},
facts AS (
    SELECT question_id, src, relation, dst FROM anchors JOIN e ON src = id
    UNION SELECT question_id, src, relation, dst FROM anchors JOIN e ON dst = id),
weighed AS (
    SELECT facts.*, s.pagerank + d.pagerank AS edge_score
    FROM facts JOIN scored s ON s.id = src JOIN scored d ON d.id = dst WHERE relation IS NOT NULL)
SELECT question_id, {rank_by("edge_score", "src, relation, dst", "question_id")} AS rank, src, relation, dst, edge_score
FROM weighed QUALIFY rank <= 20"""

ENTITIES_WITHIN_TWO_HOPS = f"""
WITH {SCORED_CTE}, {ADJACENCY_CTE}, {ANCHORS_CTE},
one_hop AS MATERIALIZED (SELECT DISTINCT question_id, b AS id FROM anchors JOIN adjacent ON a = id),
reached AS (
    SELECT question_id, id, min(hops) AS hops FROM (
        SELECT *, 0 AS hops FROM anchors
        UNION ALL SELECT *, 1 FROM one_hop
        UNION ALL SELECT question_id, b, 2 FROM one_hop JOIN adjacent ON a = id)
    GROUP BY ALL)
SELECT question_id, {rank_by("pagerank", "id", "question_id")} AS rank, id AS entity_id, hops, pagerank
FROM reached JOIN scored USING (id) WHERE hops > 0 QUALIFY rank <= 20"""

PATHS_BETWEEN_ANCHORS = f"""
WITH {GRAPH_CTE}, {ADJACENCY_CTE}, {ANCHORS_CTE},
asked AS (
    SELECT question_id, x.id AS id_a, y.id AS id_b
    FROM anchors x JOIN anchors y USING (question_id) WHERE x.id < y.id),
pairs AS MATERIALIZED (SELECT DISTINCT id_a, id_b FROM asked),
leaving AS MATERIALIZED (SELECT id_a, id_b, b AS x FROM pairs JOIN adjacent ON a = id_a),
arriving AS MATERIALIZED (SELECT id_a, id_b, b AS y FROM pairs JOIN adjacent ON a = id_b),
walks AS (
    SELECT id_a, id_b, [id_a, id_b] AS path FROM leaving WHERE x = id_b
    UNION ALL SELECT id_a, id_b, [id_a, x, id_b] FROM leaving JOIN arriving USING (id_a, id_b) WHERE x = y
    UNION ALL SELECT id_a, id_b, [id_a, x, y, id_b]
              FROM leaving JOIN adjacent ON a = x JOIN arriving USING (id_a, id_b) WHERE b = y),
shortest AS (FROM walks QUALIFY row_number() OVER (PARTITION BY id_a, id_b ORDER BY len(path), path) = 1)
SELECT question_id, id_a, id_b, (len(path) - 1)::INT AS hops, path FROM asked LEFT JOIN shortest USING (id_a, id_b)"""
