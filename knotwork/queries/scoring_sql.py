"""Reference SQL for the scoring queries that have an exact expected result."""

from knotwork.queries.shared_sql import GRAPH_CTE, SCORED_CTE, pagerank, rank_by

SCORES_AFTER_TWENTY_ITERATIONS = f"WITH {GRAPH_CTE}, {pagerank('scored', iterations=20)} SELECT id, pagerank FROM scored"

SCORE_STATISTICS = f"""
WITH {SCORED_CTE},
placed AS (
    SELECT pagerank, row_number() OVER (ORDER BY pagerank DESC) <= ceil(count(*) OVER () / 100) AS top FROM scored)
SELECT count(*) AS num_vertices, (SELECT count(*) FROM e) AS num_edges, min(pagerank) AS min_pagerank,
       median(pagerank) AS median_pagerank, max(pagerank) AS max_pagerank,
       sum(pagerank) FILTER (top) / sum(pagerank) AS top_percent_share
FROM placed"""

ITERATION_DIFFERENCES = f"""
WITH {GRAPH_CTE}, {pagerank("few", iterations=5)}, {pagerank("usual")}, {pagerank("many", iterations=20)},
runs AS (SELECT 5 AS n, * FROM few UNION ALL SELECT 10, * FROM usual UNION ALL SELECT 20, * FROM many),
ranked AS MATERIALIZED (SELECT n, id, pagerank, {rank_by("pagerank", "id", "n")} <= 100 AS top FROM runs)
SELECT rounds_a, rounds_b, sum(abs(a.pagerank - b.pagerank)) AS sum_abs_diff,
       max(abs(a.pagerank - b.pagerank)) AS max_abs_diff, count(*) FILTER (a.top AND b.top) AS top100_overlap
FROM (VALUES (5, 10), (5, 20), (10, 20)) pairs(rounds_a, rounds_b)
LEFT JOIN ranked a ON a.n = rounds_a
LEFT JOIN ranked b ON b.n = rounds_b AND b.id = a.id
GROUP BY ALL"""

SCORES_BY_SOURCE = f"""
WITH {GRAPH_CTE},
curated_edges AS (FROM e WHERE source = 'seed'), {pagerank("curated", "curated_edges")},
extracted_edges AS (FROM e WHERE source = 'extracted'), {pagerank("extracted", "extracted_edges")}
SELECT id, c.pagerank AS pagerank_seed, x.pagerank AS pagerank_extracted, x.pagerank / c.pagerank AS extracted_ratio
FROM curated c JOIN extracted x USING (id)"""

SOURCE_WEIGHTED_SCORES = f"""
WITH {GRAPH_CTE}, {pagerank("scored", weight="CASE source WHEN 'seed' THEN 1 ELSE 0.5 END")}
SELECT id, pagerank FROM scored"""

SELF_LOOP_EFFECT = f"""
WITH {SCORED_CTE}, {pagerank("loopless", "e WHERE src <> dst")}
SELECT id, loop_rows, scored.pagerank, loopless.pagerank AS pagerank_no_loops
FROM (SELECT src AS id, count(*) AS loop_rows FROM e WHERE src = dst GROUP BY src)
JOIN scored USING (id) JOIN loopless USING (id)"""

SOURCES_OF_TOP_VERTICES = f"""
WITH {SCORED_CTE}, top AS (SELECT {rank_by("pagerank", "id")} AS rank, * FROM scored QUALIFY rank <= 100)
SELECT rank, id, name, pagerank,
       count(dst) FILTER (source = 'seed') AS seed_edges,
       count(dst) FILTER (source = 'extracted') AS extracted_edges,
       count(dst) FILTER (source IS NULL OR source NOT IN ('seed', 'extracted')) AS other_edges,
       count(dst) FILTER (source = 'extracted') / nullif(count(dst), 0) AS extracted_share
FROM top LEFT JOIN e ON dst = id GROUP BY ALL"""

CONTRIBUTORS_OF_TOP_VERTICES = f"""
WITH {SCORED_CTE},
top AS (SELECT id FROM scored QUALIFY {rank_by("pagerank", "id")} <= 100),
flows AS (
    SELECT dst, src, name, sum(pagerank * share) AS flow FROM scored_shares JOIN scored ON id = src
    WHERE dst IN (FROM top) GROUP BY ALL)
SELECT dst AS id, {rank_by("flow", "src", "dst")} AS rank, src AS contributor_id, name AS contributor_name,
       flow / sum(flow) OVER (PARTITION BY dst) AS inflow_share
FROM flows QUALIFY rank <= 5"""

CORE_VERTICES = f"""
WITH {SCORED_CTE},
core AS (FROM scored WHERE round(pagerank, 6) >= 0.5),
kept AS (FROM e WHERE src IN (SELECT id FROM core) AND dst IN (SELECT id FROM core))
SELECT id, pagerank, (SELECT count(*) FROM kept WHERE src = id) AS out_edges,
       (SELECT count(*) FROM kept WHERE dst = id) AS in_edges
FROM core"""
