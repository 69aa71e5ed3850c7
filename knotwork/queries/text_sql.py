"""Reference SQL for the text queries that have exact, deterministic results."""

from knotwork.queries.shared_sql import SCORED_CTE, VERTICES_CTE, rank_by


def _tokenize(text: str) -> str:
    return rf"regexp_extract_all(lower(nfc_normalize({text})), '[\p{{L}}\p{{Nd}}]+')"


def _clean_text(text: str) -> str:
    return rf"nullif(trim(regexp_replace(nfc_normalize({text}), '[\t-\r\x85\p{{Z}}]+', ' ', 'g'), ' '), '')"


def _normalize_name(name: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({name})), '[ _]+', ' ', 'g'), ' ')"


_DOCUMENTS_CTE = f"""
documents AS MATERIALIZED (
    SELECT doc_id, {_tokenize("text")} AS words FROM articles WHERE text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length(text) DESC, text) = 1)"""

CLEAN_ARTICLES = f"""
FROM (SELECT doc_id, {_clean_text("title")} AS title, {_clean_text("text")} AS text FROM articles) WHERE text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length(text) DESC, text, title NULLS LAST) = 1"""

FACT_EVIDENCE = """
WITH supported AS (
    SELECT src, relation, dst, count(DISTINCT doc_id) AS num_articles, min(doc_id) AS first_doc_id
    FROM extracted_triples
    JOIN entity_lookup s ON s.raw_name = subject JOIN entity_lookup o ON o.raw_name = object
    JOIN edges ON src = s.entity_id AND relation = predicate AND dst = o.entity_id
    WHERE doc_id IN (SELECT doc_id FROM articles) GROUP BY ALL)
SELECT *, (SELECT min(title) FROM articles WHERE doc_id = first_doc_id) AS first_title FROM supported"""

ARTICLE_MENTIONS = f"""
WITH {_DOCUMENTS_CTE},
spelled AS (SELECT DISTINCT entity_id, {_tokenize("raw_name")} AS name FROM entity_lookup),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM documents)
SELECT doc_id, entity_id, count(DISTINCT place + len(name)) AS num_mentions, min(place) AS first_word
FROM tokens JOIN spelled ON name[1] = word JOIN documents USING (doc_id)
WHERE list_slice(words, place, place + len(name) - 1) = name GROUP BY ALL"""

BEST_PASSAGES = f"""
WITH texts AS (SELECT doc_id, string_split(text, ' ') AS tokens FROM ({CLEAN_ARTICLES})),
passages AS MATERIALIZED (
    SELECT doc_id, (n // 80 + 1)::INT AS passage_no, array_to_string(tokens[n + 1 : n + 100], ' ') AS passage
    FROM (SELECT *, unnest(range(0, greatest(len(tokens) - 20, 1), 80)) AS n FROM texts)),
worded AS MATERIALIZED (SELECT *, ' ' || array_to_string({_tokenize("passage")}, ' ') || ' ' AS words FROM passages),
spelled AS MATERIALIZED (SELECT entity_id, array_to_string({_tokenize("raw_name")}, ' ') AS name FROM entity_lookup),
named AS (SELECT DISTINCT doc_id, passage_no, passage, entity_id
          FROM worded JOIN spelled ON name <> '' AND contains(words, ' ' || name || ' ')),
weighed AS (SELECT *, ln(1 + (SELECT count(*) FROM passages) / count(*) OVER (PARTITION BY entity_id)) AS w FROM named),
asked AS (SELECT DISTINCT question_id, entity_id FROM questions JOIN entity_lookup ON list_contains(mentions, raw_name))
SELECT question_id, {rank_by("sum(w)", "doc_id, passage_no", "question_id")} AS rank,
       doc_id, passage_no, passage, sum(w) AS score
FROM asked JOIN weighed USING (entity_id) GROUP BY question_id, doc_id, passage_no, passage QUALIFY rank <= 5"""

KEYWORD_MATCHES = f"""
WITH {_DOCUMENTS_CTE},
postings AS (
    SELECT doc_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df, (SELECT count(*) FROM documents) AS n
    FROM (SELECT doc_id, unnest(words) AS word FROM documents) GROUP BY doc_id, word),
asked AS (SELECT DISTINCT question_id, unnest({_tokenize("question")}) AS word FROM questions),
scores AS (
    SELECT question_id, doc_id, sum((1 + ln(tf)) * ln(n / df)) AS score
    FROM asked JOIN postings USING (word) WHERE df <= n / 10 GROUP BY ALL)
SELECT question_id, {rank_by("score", "doc_id", "question_id")} AS rank, doc_id, score FROM scores QUALIFY rank <= 5"""

ENTITY_ALIASES = f"""
WITH {VERTICES_CTE},
pairs AS (
    SELECT entity_id, raw_name, count(*) OVER (PARTITION BY raw_name) > 1 AS shared
    FROM entity_lookup WHERE raw_name IS NOT NULL GROUP BY entity_id, raw_name)
SELECT id, name, list_sort(list_distinct(list(raw_name))) AS aliases, count(*) FILTER (shared) AS shared_aliases
FROM v LEFT JOIN pairs ON entity_id = id GROUP BY ALL"""

DISAMBIGUATED_ALIASES = f"""
WITH {SCORED_CTE}
SELECT raw_name, count(*) OVER name_group AS num_entities, entity_id,
       pagerank / sum(pagerank) OVER name_group AS score_share
FROM (SELECT DISTINCT raw_name, entity_id FROM entity_lookup WHERE raw_name IS NOT NULL) JOIN scored ON id = entity_id
WINDOW name_group AS (PARTITION BY raw_name)
QUALIFY num_entities > 1 AND {rank_by("pagerank", "id", "raw_name")} = 1"""

SUGGESTED_ALIASES = """
WITH unseen AS MATERIALIZED (
    SELECT name FROM (SELECT subject AS name FROM extracted_triples UNION SELECT object FROM extracted_triples)
    WHERE trim(name, ' ') <> '' AND NOT EXISTS (FROM entity_lookup WHERE raw_name = name)),
spellings AS (SELECT lower(name) AS text FROM unseen UNION SELECT lower(raw_name) FROM entity_lookup),
cuts AS MATERIALIZED (
    SELECT text, place, left(text, place - 1) || substr(text, place + 1) AS rest
    FROM (SELECT text, unnest(range(1, length(text) + 1)) AS place FROM spellings)),
near AS (
    SELECT text AS a, text AS b FROM spellings
    UNION SELECT text, rest FROM cuts
    UNION SELECT rest, text FROM cuts
    UNION SELECT x.text, y.text FROM cuts x JOIN cuts y USING (place, rest))
SELECT name AS unknown_name, entity_id, min((a <> b)::INT) AS distance
FROM unseen JOIN near ON a = lower(name) JOIN entity_lookup ON b = lower(raw_name) GROUP BY ALL"""

RESOLVED_MENTIONS = f"""
WITH {VERTICES_CTE},
asked AS (
    SELECT DISTINCT * FROM (SELECT question_id, unnest(mentions) AS mention FROM questions) WHERE mention NOTNULL),
known AS (SELECT entity_id, raw_name, {_normalize_name("raw_name")} AS loose FROM entity_lookup JOIN v ON id = entity_id),
matches AS (
    SELECT question_id, mention,
           CASE WHEN raw_name = mention THEN 'exact' WHEN raw_name IS NULL THEN 'none' ELSE 'loose' END AS match_kind,
           count(DISTINCT entity_id) AS num_entities, min(entity_id) AS entity_id
    FROM asked LEFT JOIN known ON loose = {_normalize_name("mention")} GROUP BY ALL)
SELECT matches.*, name FROM matches LEFT JOIN v ON id = entity_id
QUALIFY match_kind = min(match_kind) OVER (PARTITION BY question_id, mention)"""
