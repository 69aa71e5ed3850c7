"""Reference SQL for the enrichment queries that have an exact expected result."""

from knotwork.queries.shared_sql import GRAPH_CTE, SCORED_CTE, pagerank, rank_by

SCORED_VERTICES = f"WITH {SCORED_CTE} SELECT id, name, type, pagerank FROM scored"

TOP_VERTICES = f"""
WITH {SCORED_CTE} SELECT {rank_by("pagerank", "id")} AS rank, id, name, type, pagerank FROM scored QUALIFY rank <= 100"""

RESCORED_VERTICES = f"""
WITH {GRAPH_CTE}, {pagerank("scored", iterations=20, reset=0.1)}
SELECT id, pagerank, {rank_by("pagerank", "id")} <= 100 AS in_top100 FROM scored"""

SCORE_HISTOGRAM = f"""
WITH {SCORED_CTE},
scores AS MATERIALIZED (SELECT round(pagerank, 6) AS x FROM scored),
span AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM scores HAVING count(*) > 0),
bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * (high - low) / 100 AS bin_low,
           if(bin = 100, high, low + bin * (high - low) / 100) AS bin_high
    FROM (SELECT *, unnest(range(1, 101)) AS bin FROM span))
SELECT bin, bin_low, bin_high, count(x) AS num_vertices, log10(nullif(count(x), 0)) AS log10_vertices
FROM bins LEFT JOIN scores ON x >= bin_low AND (x < bin_high OR bin = 100)
GROUP BY ALL"""
