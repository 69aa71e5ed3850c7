"""Reference DuckDB SQL for the corpus queries that have a single correct result and can be expressed in SQL."""

from knotwork.llm.columns import WORD_PATTERN
from knotwork.llm.quality_rules import BULLET_LINE_PATTERN, STOP_WORDS, SYMBOL_PATTERN

_STOP_WORD_VARIANTS = sorted(
    {variant for word in STOP_WORDS for variant in (word, word.capitalize())}
)

QUALITY_VERDICTS = f"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, t, regexp_extract_all(t, '{WORD_PATTERN}') AS words,
           [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)),
tokens AS MATERIALIZED (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT n, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM tokens WINDOW text AS (PARTITION BY n ORDER BY place)),
repeated AS (SELECT n, place FROM windows WHERE phrase NOTNULL QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1),
covered AS (SELECT DISTINCT n, place + unnest([0, 1, 2]) FROM repeated),
counted AS (
    SELECT *, len(words) AS n_words, coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars,
           len(regexp_extract_all(t, '{SYMBOL_PATTERN}')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered WHERE covered.n = split.n) AS n_repeat_words,
           (SELECT count(*) FROM tokens WHERE tokens.n = split.n AND word IN {_STOP_WORD_VARIANTS}) AS n_stop_words,
           length(array_to_string(lines, '')) AS line_chars
    FROM split)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 10 * n_symbols <= n_words
           AND 25 * n_stop_words >= n_words
           AND 10 * length(array_to_string(list_distinct(lines), '')) >= 7 * line_chars
           AND 10 * len([1 FOR line IN lines IF regexp_matches(line, '{BULLET_LINE_PATTERN}')]) <= 9 * len(lines)
           AND 10 * len([1 FOR line IN lines IF line LIKE '%...' OR line LIKE '%…']) <= 3 * len(lines) AS kept
FROM counted"""

ARCHIVED_PAGES = """
WITH ranked AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           row_number() OVER copies > 1 AND payload_bytes >= 1000 AS is_revisit, first(page_id) OVER copies AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST))
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM ranked"""
