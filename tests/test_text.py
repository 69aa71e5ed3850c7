import random
import re

import pytest

from knotwork.operators import keyword_search
from knotwork.operators.aliases import suggest_aliases
from knotwork.operators.articles import link_mentions
from knotwork.operators.evidence import find_fact_evidence
from knotwork.operators.keyword_search import search_articles
from knotwork.queries import text_sql
from knotwork.sources.tables import read_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.datasets import timestamp_at, table, write_tables


@pytest.mark.parametrize(
    "shared_depth", [25, 10_000], ids=["shared reading", "own reading"]
)
def test_keyword_search_is_exact_when_top_articles_rank_first_for_no_single_term(
    spark, tmp_path, shared_depth
):
    rng = random.Random(12)
    vocabulary = [f"w{n}" for n in range(120)]

    def generate_text(num_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / (n + 8) for n in range(120)], k=num_words)
        )

    articles = [(n, None, generate_text(rng.randrange(8))) for n in range(1500)]
    questions = [
        (n, timestamp_at(0), generate_text(rng.randrange(6)), None, None)
        for n in range(600)
    ]
    input_dir = write_tables(tmp_path, articles=articles, questions=questions)
    actual = search_articles(
        *read_tables(spark, input_dir, "articles", "questions"),
        shared_depth=shared_depth,
    )
    assert_matches_sql(actual, input_dir, text_sql.KEYWORD_MATCHES)


def test_keyword_search_is_exact_across_many_shards_and_query_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyword_search, "SHARD_POSTINGS", 400)
    monkeypatch.setattr(keyword_search, "BLOCK_SEARCHES", 50)
    rng = random.Random(15)
    vocabulary = [f"w{n}" for n in range(40)]
    articles = [
        (n, None, " ".join(rng.choices(vocabulary, k=rng.randrange(7))))
        for n in range(-300, 300)
    ]
    questions = [
        (
            n,
            timestamp_at(0),
            " ".join(rng.sample(vocabulary, rng.randrange(6))),
            None,
            None,
        )
        for n in range(200)
    ]
    input_dir = write_tables(tmp_path, articles=articles, questions=questions)
    actual = search_articles(*read_tables(spark, input_dir, "articles", "questions"))
    assert_matches_sql(actual, input_dir, text_sql.KEYWORD_MATCHES)


def test_suggests_all_aliases_within_one_edit_with_multibyte_characters(spark):
    rng, alphabet = random.Random(13), "aé東😀"
    names = sorted(
        {"".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(400)}
    )
    known, unknown = names[::2], names[1::2]

    def generate_single_edits(name: str) -> set:
        positions = range(len(name) + 1)
        return {
            name[:i] + char + name[i + skip :]
            for i in positions
            for char in ["", *alphabet]
            for skip in (0, 1)
        }

    triples = table(
        spark,
        "extracted_triples",
        [(1, name, "related_to", None, "extracted") for name in unknown],
    )
    actual = suggest_aliases(
        triples, table(spark, "entity_lookup", [(name, None, name) for name in known])
    )
    assert_rows_equal(
        actual,
        [
            (name, match, 1)
            for name in unknown
            for match in generate_single_edits(name).intersection(known)
        ],
    )


@pytest.mark.parametrize("spelled_out_entities", [0, 3, 100])
def test_evidence_counts_each_article_once_with_ambiguous_names(
    spark, tmp_path, spelled_out_entities
):
    rng = random.Random(14)
    ids = [f"v{n}" for n in range(12)]
    names = [f"v{n}" for n in range(5, 15)]
    input_dir = write_tables(
        tmp_path,
        edges=[(*rng.choices(ids, k=2), rng.choice("ab"), "seed") for _ in range(100)],
        extracted_triples=[
            (n % 40, rng.choice(names), "a", rng.choice(names), "extracted")
            for n in range(150)
        ],
        entity_lookup=[(rng.choice(ids), None, rng.choice(names)) for _ in range(35)],
        articles=[(n, rng.choice([None, f"Title {n}"]), None) for n in range(3, 40)],
    )
    tables = read_tables(
        spark, input_dir, "edges", "extracted_triples", "entity_lookup", "articles"
    )
    assert_matches_sql(
        find_fact_evidence(*tables, spelled_out_entities),
        input_dir,
        text_sql.FACT_EVIDENCE,
    )


def test_link_mentions_is_exact_despite_prefix_hash_collisions(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr("knotwork.operators.articles.HASHES_PER_NAME", 1)
    actual = link_mentions(*read_tables(spark, data_dir, "articles", "entity_lookup"))
    assert_matches_sql(actual, data_dir, text_sql.ARTICLE_MENTIONS)


def test_link_mentions_handles_nulls_duplicates_overlaps_and_names_without_tokens(
    spark,
):
    # Synthetic articles and names; some are intentionally empty or incomplete.
    texts = [
        (1, "Ada Vale met Vale, then ADA-vale"),
        (1, "Bo"),
        (2, None),
        (3, ""),
        (4, "?!"),
        (5, "Bo"),
        (6, "Ada"),
    ]
    texts += [(7, "la la la la"), (None, "Ada Vale")]
    names = [
        ("ada", "Ada Vale"),
        ("ada", "ada_vale"),
        ("ada", "Vale"),
        ("valley", "Vale"),
        ("junior", "Ada Vale Jr."),
    ]
    names += [
        ("bo", "Bo"),
        ("song", "La La La"),
        ("blank", ""),
        ("blank", "?!"),
        ("blank", None),
        (None, "met"),
    ]
    articles = table(
        spark, "articles", [(doc_id, None, text) for doc_id, text in texts] * 2
    )
    lookup = table(
        spark, "entity_lookup", [(entity, None, name) for entity, name in names] * 2
    )
    expected = [
        (1, "ada", 3, 1),
        (1, "valley", 3, 2),
        (5, "bo", 1, 1),
        (7, "song", 2, 1),
    ]
    assert_rows_equal(link_mentions(articles, lookup), expected)


def test_link_mentions_aggregates_matches_in_one_shuffle(
    spark, awkward_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    link_mentions(
        *read_tables(spark, awkward_dir, "articles", "entity_lookup")
    ).explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(doc_id#\w+, id#", capsys.readouterr().out
            )
        )
        == 1
    )
