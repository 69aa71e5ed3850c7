"""Reference SQL for the ingestion queries. Assumes no duplicate JSON keys, since DuckDB reads only the first."""

from knotwork.queries.shared_sql import JSON_LINES_CTE, VERTICES_CTE

_BATCH_CTE = """
canonical AS (SELECT raw_name, min(canonical_name) AS name FROM entity_lookup GROUP BY raw_name),
stripped AS (
    SELECT trim(subject, ' ') AS subject, trim(predicate, ' ') AS relation, trim(object, ' ') AS object, source
    FROM (FROM seed_triples UNION ALL BY NAME FROM extracted_triples)),
batch AS MATERIALIZED (
    SELECT coalesce(s.name, subject) AS src_name, coalesce(o.name, object) AS dst_name,
           sha256(src_name) AS src, sha256(dst_name) AS dst, relation, source
    FROM stripped LEFT JOIN canonical s ON s.raw_name = subject LEFT JOIN canonical o ON o.raw_name = object
    WHERE subject <> '' AND relation <> '' AND object <> '')"""

LOADED_VERTICES = f"""
WITH {JSON_LINES_CTE}
SELECT id, name, type, count(*) AS copies FROM records WHERE folder = 'vertices' AND id IS NOT NULL GROUP BY ALL"""

LOADED_EDGES = f"""
WITH {JSON_LINES_CTE}, ids AS (SELECT id FROM records WHERE folder = 'vertices' AND id IS NOT NULL)
SELECT *, src NOT IN (FROM ids) OR dst NOT IN (FROM ids) AS dangling FROM (
    SELECT src, dst, relation, source, count(*) AS copies FROM records
    WHERE folder = 'edges' AND src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL)"""

FILE_AUDIT = f"""
WITH {JSON_LINES_CTE},
good AS (SELECT line_id FROM records WHERE if(folder = 'vertices', id, src || dst) IS NOT NULL),
kinds AS (
    SELECT *, CASE WHEN blank THEN 'blank' WHEN NOT well_formed THEN 'malformed'
                   WHEN line_id IN (FROM good) THEN 'good' ELSE 'keyless' END AS kind
    FROM lines)
SELECT folder, file_name, count(*) AS total_lines, count(*) FILTER (kind = 'blank') AS blank_lines,
       count(*) FILTER (kind = 'malformed') AS malformed_lines, count(*) FILTER (kind = 'keyless') AS keyless_lines,
       count(*) FILTER (kind = 'good') AS good_lines,
       min(line_no) FILTER (kind IN ('malformed', 'keyless')) AS first_bad_line, first_bad_line IS NULL AS loadable
FROM kinds GROUP BY folder, file_name"""

SCHEMA_DRIFT = f"""
WITH {JSON_LINES_CTE},
seen AS (
    SELECT folder, field, json_type(line_text -> field) AS kind
    FROM (SELECT folder, line_text, unnest(json_keys(line_text)) AS field FROM objects)
    UNION ALL SELECT 'vertices', unnest(['id', 'name', 'type']), 'expected'
    UNION ALL SELECT 'edges', unnest(['src', 'dst', 'relation', 'source']), 'expected'),
counts AS (
    SELECT folder, field, bool_or(kind = 'expected') AS expected, count(*) FILTER (kind = 'VARCHAR') AS string_lines,
           count(*) FILTER (kind = 'NULL') AS null_lines,
           count(*) FILTER (kind NOT IN ('expected', 'VARCHAR', 'NULL')) AS other_lines
    FROM seen GROUP BY ALL)
SELECT *, (SELECT count(*) FROM objects WHERE folder = counts.folder) - string_lines - null_lines - other_lines
          AS absent_lines
FROM counts"""

MERGED_LINES = r"""
WITH chosen AS (
    SELECT folder, file_name, line_no, trim(line_text, E' \t\r\n') AS line_text FROM graph_lines
    WHERE ends_with(file_name, '.json')
    QUALIFY starts_with(file_name, 'part-') OR NOT bool_or(starts_with(file_name, 'part-')) OVER (PARTITION BY folder))
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_name, line_no, line_text) AS merged_no, line_text
FROM chosen WHERE line_text <> ''"""

EDGES_FROM_TRIPLES = f"""
WITH {_BATCH_CTE} SELECT src, dst, relation, source, src_name, dst_name, count(*) AS num_triples FROM batch GROUP BY ALL"""

UPSERTED_VERTICES = f"""
WITH {VERTICES_CTE}, {_BATCH_CTE},
arriving AS (SELECT src AS id, src_name AS name FROM batch UNION SELECT dst, dst_name FROM batch)
SELECT coalesce(v.id, a.id) AS id, coalesce(v.name, a.name) AS name, if(v.id IS NULL, 'entity', type) AS type,
       CASE WHEN v.id IS NULL THEN 'inserted' WHEN v.name IS NULL AND a.id IS NOT NULL THEN 'updated' ELSE 'kept' END
       AS status
FROM v FULL JOIN arriving a ON a.id = v.id"""

UPSERTED_EDGES = f"""
WITH {_BATCH_CTE}
SELECT src, dst, relation, source, if(count(*) = 2, 'confirmed', min(status)) AS status FROM (
    SELECT src, dst, relation, source, 'kept' AS status FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL
    UNION SELECT src, dst, relation, source, 'inserted' FROM batch)
GROUP BY ALL"""
