"""Reference SQL for the community and component queries that have a unique correct result."""

from knotwork.queries.shared_sql import (
    ADJACENCY_CTE,
    COMPONENTS_CTE,
    GRAPH_CTE,
    SCORED_CTE,
    rank_by,
)

GROUPING_MODULARITY = f"""
WITH {GRAPH_CTE},
links AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e),
members AS (
    SELECT 'type' AS grouped_by, type AS group_name, id FROM v
    UNION ALL SELECT 'topic', topic, id FROM v LEFT JOIN entity_labels ON entity_id = id),
per_vertex AS (
    SELECT *, (SELECT count(*) FROM links WHERE a = m.id) + (SELECT count(*) FROM links WHERE b = m.id) AS degree,
           (SELECT count(*) FROM links JOIN members o ON o.id = b
            WHERE a = m.id AND o.grouped_by = m.grouped_by AND o.group_name IS NOT DISTINCT FROM m.group_name) AS inside
    FROM members m)
SELECT grouped_by, group_name, count(*) AS num_vertices, sum(inside)::BIGINT AS inner_links,
       sum(degree)::BIGINT AS degree_sum,
       inner_links / (SELECT nullif(count(*), 0) FROM links)
           - pow(degree_sum / (SELECT 2 * nullif(count(*), 0) FROM links), 2) AS contribution
FROM per_vertex GROUP BY grouped_by, group_name"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {GRAPH_CTE}, {ADJACENCY_CTE}, {COMPONENTS_CTE}
SELECT id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM components"""

COMPONENT_SUMMARY = f"""
WITH RECURSIVE {SCORED_CTE}, {ADJACENCY_CTE}, {COMPONENTS_CTE}
SELECT component_id, count(*) AS size, coalesce(sum(out_edges), 0)::BIGINT AS edge_rows,
       count(*) / (SELECT count(*) FROM v) AS vertex_share,
       coalesce((list(name ORDER BY rank) FILTER (name IS NOT NULL))[:5], []) AS top_members
FROM components JOIN (SELECT *, {rank_by("pagerank", "id")} AS rank FROM scored) USING (id)
LEFT JOIN (SELECT src AS id, count(*) AS out_edges FROM e GROUP BY src) USING (id)
GROUP BY component_id"""
