"""Reference SQL for the structure queries that have exact, deterministic results."""

from knotwork.queries.shared_sql import ADJACENCY_CTE, GRAPH_CTE

_FLAGGED_EDGES_CTE = """
marked AS (
    SELECT *, NOT EXISTS (FROM vertices WHERE id = src) AS no_src, NOT EXISTS (FROM vertices WHERE id = dst) AS no_dst
    FROM edges)"""

_DEGREES_CTE = """
degrees AS (
    SELECT *, (SELECT count(*) FROM e WHERE src = id) AS out_edges, (SELECT count(*) FROM e WHERE dst = id) AS in_edges
    FROM v)"""

INPUT_CHECKS = f"""
WITH {_FLAGGED_EDGES_CTE},
on_vertices AS (
    SELECT count(*) AS checked_rows, count(*) - count(id) AS null_id, count(id) - count(DISTINCT id) AS repeated_id,
           count(*) - count(name) AS null_name, count(*) - count(type) AS null_type
    FROM vertices),
on_edges AS (
    SELECT count(*) AS checked_rows, count(*) FILTER (src IS NULL OR dst IS NULL) AS null_end,
           count(*) FILTER (no_src OR no_dst) AS dangling, count(*) FILTER (src = dst) AS self_loop,
           count(*) - count(DISTINCT (src, dst, relation, source)) AS repeated_edge,
           count(*) - count(relation) AS null_relation,
           count(*) FILTER (source IS NULL OR source NOT IN ('seed', 'extracted')) AS unknown_source
    FROM marked)
SELECT check_name, checked_rows, violations, violations = 0 AS passed FROM (
    (UNPIVOT on_vertices ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE violations)
    UNION ALL (UNPIVOT on_edges ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE violations))"""

DANGLING_EDGES = f"""
WITH {_FLAGGED_EDGES_CTE}
SELECT src, dst, relation, source,
       CASE WHEN no_src AND no_dst THEN 'both' WHEN no_src THEN 'src' ELSE 'dst' END AS missing_end, count(*) AS copies
FROM marked WHERE no_src OR no_dst GROUP BY ALL"""

REPEATED_VERTEX_IDS = """
SELECT id, count(*) AS copies, list_sort(list_distinct(list(name))) AS names,
       list_sort(list_distinct(list(type))) AS types, count(DISTINCT (name, type)) > 1 AS conflicting
FROM vertices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

PARALLEL_EDGES_AND_LOOPS = """
SELECT src, dst, src = dst AS is_loop, count(*) AS edge_rows, count(DISTINCT (relation, source)) AS distinct_rows,
       list_sort(list_distinct(list(relation))) AS relations
FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst HAVING src = dst OR count(*) > 1"""

MISMATCHED_VERTEX_IDS = """
SELECT DISTINCT id, name, sha256(name) AS expected_id,
       EXISTS (FROM vertices o WHERE o.id = x.id AND sha256(o.name) = o.id) AS has_matching_row
FROM vertices x WHERE id <> sha256(name)"""

UNDIRECTED_EDGES = f"""
WITH {GRAPH_CTE}
SELECT least(src, dst) AS id_a, greatest(src, dst) AS id_b, count(*) AS edge_rows, count(DISTINCT src) = 2 AS both_ways
FROM e GROUP BY ALL"""

VERTEX_DEGREES = f"""
WITH {GRAPH_CTE}, {ADJACENCY_CTE}, {_DEGREES_CTE}
SELECT id, in_edges AS in_degree, out_edges AS out_degree, in_edges + out_edges AS degree,
       (SELECT count(*) FROM adjacent WHERE a = id) AS neighbors
FROM degrees"""

TRIANGLE_COUNTS = f"""
WITH {GRAPH_CTE}, {ADJACENCY_CTE},
corners AS (SELECT x.a FROM adjacent x JOIN adjacent y ON x.b = y.a JOIN adjacent z ON y.b = z.a AND z.b = x.a),
counted AS (SELECT id, (SELECT count(*) FROM adjacent WHERE a = id) AS neighbors,
                   (SELECT count(*) // 2 FROM corners WHERE a = id) AS triangles FROM v)
SELECT *, 2 * triangles / nullif(neighbors * (neighbors - 1), 0) AS clustering FROM counted"""

DEGREE_DISTRIBUTION = f"""
WITH {GRAPH_CTE}, {_DEGREES_CTE}
SELECT direction, degree, count(*) AS num_vertices,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM v) AS share_at_least
FROM (SELECT unnest(['in', 'out', 'total']) AS direction, unnest([in_edges, out_edges, in_edges + out_edges]) AS degree
      FROM degrees)
GROUP BY direction, degree"""

RELATION_PROFILE = f"""
WITH {GRAPH_CTE}
SELECT s.type AS src_type, relation, d.type AS dst_type, count(*) AS edge_rows,
       count(DISTINCT src) AS distinct_src, count(DISTINCT dst) AS distinct_dst
FROM e JOIN v s ON s.id = src JOIN v d ON d.id = dst GROUP BY ALL"""

SOURCE_AGREEMENT = """
WITH facts AS (
    SELECT relation, string_agg(DISTINCT source, '+' ORDER BY source) AS sources FROM edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND relation IS NOT NULL AND source IN ('seed', 'extracted')
    GROUP BY src, relation, dst)
SELECT relation, count(*) FILTER (sources = 'seed') AS seed_only,
       count(*) FILTER (sources = 'extracted') AS extracted_only,
       count(*) FILTER (sources = 'extracted+seed') AS in_both,
       in_both / nullif(in_both + extracted_only, 0) AS confirmed_share
FROM facts GROUP BY relation"""

NODES_WITH_EDGE_COUNTS = f"WITH {GRAPH_CTE}, {_DEGREES_CTE} SELECT id, name, type, out_edges, in_edges FROM degrees"

TYPE_SHARES = """
WITH typed AS (SELECT id, min(nullif(type, '')) AS type FROM vertices WHERE id IS NOT NULL GROUP BY id),
leaving AS (SELECT src, type AS dst_type FROM edges JOIN typed ON id = dst)
SELECT type, count(DISTINCT id) AS num_vertices, count(src) AS num_edges,
       count(src) FILTER (dst_type IS DISTINCT FROM type) AS crossing_edges
FROM typed LEFT JOIN leaving ON src = id GROUP BY type"""

CONFLICTING_FACTS = """
WITH facts AS (SELECT DISTINCT * FROM edges WHERE src NOTNULL AND dst NOTNULL AND relation NOTNULL),
curated AS (
    SELECT src, relation, min(dst) AS curated_dst, count(*) = 1 AS single,
           avg((count(*) = 1)::INT) OVER (PARTITION BY relation) AS single_share
    FROM facts WHERE source = 'seed' GROUP BY src, relation)
SELECT src, relation, dst, curated_dst, single_share FROM facts JOIN curated USING (src, relation)
WHERE source = 'extracted' AND single AND dst <> curated_dst AND single_share >= 0.9"""
