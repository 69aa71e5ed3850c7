"""Reference SQL for the final results of the update and streaming queries."""

from knotwork.queries.shared_sql import (
    ANCHORS_CTE,
    COMPONENTS_CTE,
    JSON_LINES_CTE,
    SCORED_CTE,
    VERTICES_CTE,
    pagerank,
    rank_by,
)

_LATEST_CHANGES_CTE = """
latest AS MATERIALIZED (
    FROM edge_changes WHERE src IS NOT NULL AND dst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY src, dst, relation, source ORDER BY changed_at DESC, change_id DESC) = 1),
untouched AS (
    SELECT x.* FROM edges x ANTI JOIN latest c ON x.src = c.src AND x.dst = c.dst
        AND x.relation IS NOT DISTINCT FROM c.relation AND x.source IS NOT DISTINCT FROM c.source
    WHERE src IS NOT NULL AND dst IS NOT NULL),
present AS MATERIALIZED (
    SELECT src, dst, relation, source, change_id AS last_change_id, changed_at AS last_changed_at
    FROM latest WHERE op = 'add'
    UNION ALL SELECT *, NULL, NULL FROM untouched)"""

EDGES_AFTER_CHANGES = f"WITH {_LATEST_CHANGES_CTE} SELECT DISTINCT * FROM present"

SCORES_BEFORE_AND_AFTER = f"""
WITH {SCORED_CTE}, {_LATEST_CHANGES_CTE},
changed AS (FROM present WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
{pagerank("rescored", "changed")}
SELECT id, scored.pagerank AS pagerank_before, rescored.pagerank AS pagerank_after,
       pagerank_after / pagerank_before AS change_ratio
FROM scored JOIN rescored USING (id)"""

LATEST_VERTICES = f"""
WITH {JSON_LINES_CTE}
SELECT id, name, type, count(*) OVER (PARTITION BY id) AS num_lines
FROM records WHERE folder = 'vertices' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1"""

DEGREES_AFTER_CHANGES = f"""
WITH {_LATEST_CHANGES_CTE}
SELECT id, count(*) FILTER (entering) AS in_degree, count(*) FILTER (NOT entering) AS out_degree
FROM (SELECT unnest([src, dst]) AS id, unnest([false, true]) AS entering FROM (SELECT DISTINCT * FROM present))
GROUP BY id"""

COMPONENTS_AFTER_ADDITIONS = f"""
WITH RECURSIVE {VERTICES_CTE},
added AS (
    FROM (SELECT src, dst FROM edges UNION SELECT src, dst FROM edge_changes WHERE op = 'add')
    WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
adjacent AS MATERIALIZED (SELECT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM added), {COMPONENTS_CTE}
SELECT id, component_id FROM components"""

INLINK_BURSTS = """
WITH added AS (
    SELECT DISTINCT change_id, dst, changed_at FROM edge_changes
    WHERE op = 'add' AND source = 'extracted' AND src IS NOT NULL AND dst IS NOT NULL),
marked AS (
    SELECT *, changed_at - lag(changed_at) OVER (PARTITION BY dst ORDER BY changed_at) > INTERVAL 10 MINUTE AS opens
    FROM added)
SELECT dst, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS num_changes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY dst ORDER BY changed_at) AS burst FROM marked)
GROUP BY dst, burst HAVING count(*) >= 5"""

FEED_HEALTH = """
WITH changes AS (
    SELECT DISTINCT *, EXISTS (FROM vertices WHERE id = src) AND EXISTS (FROM vertices WHERE id = dst) AS attached
    FROM edge_changes)
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, count(*) AS num_changes,
       count(*) FILTER (op = 'add') AS num_adds, count(*) FILTER (NOT attached) AS num_dangling,
       count(*) FILTER (src = dst) AS num_loops, count(*) FILTER (logged_at > changed_at + INTERVAL 1 HOUR) AS num_late
FROM changes GROUP BY hour_start"""

TOP_ANCHORS = f"""
WITH {SCORED_CTE}, {ANCHORS_CTE},
best AS (
    SELECT question_id, count(*) OVER (PARTITION BY question_id) AS found, id, pagerank
    FROM anchors JOIN scored USING (id) QUALIFY {rank_by("pagerank", "id", "question_id")} = 1)
SELECT question_id, asked_at, coalesce(found, 0) AS num_anchors, id AS top_id, pagerank AS top_pagerank
FROM questions LEFT JOIN best USING (question_id)"""
