"""DuckDB common table expressions (CTEs) shared by the reference SQL statements."""

VERTICES_CTE = """
v AS MATERIALIZED (SELECT id, min(name) AS name, min(type) AS type FROM vertices WHERE id IS NOT NULL GROUP BY id)"""

GRAPH_CTE = f"""{VERTICES_CTE},
e AS MATERIALIZED (SELECT * FROM edges WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v))"""

ADJACENCY_CTE = """
adjacent AS MATERIALIZED (
    SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst)"""

COMPONENTS_CTE = """
components(id, component_id) USING KEY (id) AS (
    SELECT id, id FROM v
    UNION ALL
    SELECT b, min(fresh.component_id)
    FROM components fresh JOIN adjacent ON a = fresh.id JOIN recurring.components known ON known.id = b
    WHERE fresh.component_id < known.component_id GROUP BY b)"""

ANCHORS_CTE = """
anchors AS MATERIALIZED (
    SELECT DISTINCT question_id, entity_id AS id
    FROM (SELECT question_id, unnest(mentions) AS mention FROM questions)
    JOIN entity_lookup ON raw_name = mention
    WHERE entity_id IN (SELECT id FROM v))"""

JSON_LINES_CTE = r"""
lines AS MATERIALIZED (
    SELECT *, trim(line_text, E' \t\r\n') = '' AS blank,
           CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' ELSE false END AS well_formed
    FROM graph_lines WHERE folder IN ('vertices', 'edges')),
objects AS MATERIALIZED (SELECT * FROM lines WHERE well_formed),
records AS MATERIALIZED (
    SELECT *, line_text ->> 'id' AS id, line_text ->> 'name' AS name, line_text ->> 'type' AS type,
           line_text ->> 'src' AS src, line_text ->> 'dst' AS dst,
           line_text ->> 'relation' AS relation, line_text ->> 'source' AS source
    FROM objects)"""


def pagerank(
    cte_name: str,
    edges: str = "e",
    iterations: int = 10,
    reset: float = 0.15,
    weight: str = "1",
) -> str:
    """Build CTEs that compute PageRank over `edges`; the last, `cte_name`, is `v` with a `pagerank` column."""
    iteration_ctes = (
        f"""{cte_name}_{i + 1} AS MATERIALIZED (
            SELECT id, {reset}::DOUBLE + (1 - {reset}::DOUBLE) * coalesce(inflow, 0) AS r
            FROM v LEFT JOIN (SELECT dst, sum(r * share) AS inflow
                              FROM {cte_name}_shares JOIN {cte_name}_{i} ON id = src GROUP BY dst) ON dst = id)"""
        for i in range(iterations)
    )
    return f"""
{cte_name}_shares AS MATERIALIZED (
    SELECT src, dst, ({weight})::DOUBLE / sum({weight}) OVER (PARTITION BY src) AS share FROM {edges}),
{cte_name}_0 AS (SELECT id, 1::DOUBLE AS r FROM v),
{", ".join(iteration_ctes)},
{cte_name} AS MATERIALIZED (SELECT v.*, r / avg(r) OVER () AS pagerank FROM v JOIN {cte_name}_{iterations} USING (id))"""


def rank_by(score: str, tiebreakers: str, partition_by: str = "") -> str:
    """Build a 1-based rank expression ordered by `score` descending (rounded to six decimals), then `tiebreakers`."""
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"(row_number() OVER ({partition_clause} ORDER BY round({score}, 6) DESC, {tiebreakers}))::INT"


SCORED_CTE = f"{GRAPH_CTE}, {pagerank('scored')}"
