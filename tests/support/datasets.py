"""Small input tables for tests. All names, text and malformed lines are synthetic."""

import hashlib
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from knotwork import schemas
from knotwork.graph import Graph
from knotwork.sources.tables import literal_table, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def sha(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def table(spark: SparkSession, name: str, rows):
    return literal_table(spark, rows, schemas.TABLES[name])


def create_graph(spark: SparkSession, pairs, isolated=()) -> Graph:
    """Create a graph with one edge per (src, dst) pair, using each vertex's id as its name."""
    pairs = [(str(src), str(dst)) for src, dst in pairs]
    ids = sorted({endpoint for pair in pairs for endpoint in pair} | set(isolated))
    vertices = table(spark, "vertices", [(vertex, vertex, "entity") for vertex in ids])
    return Graph.from_tables(
        vertices,
        table(spark, "edges", [(*pair, "related_to", "seed") for pair in pairs]),
    )


def read_records(path: str | Path) -> list[dict]:
    """Read records from a JSON Lines file, or a directory of part files in name order, without Spark."""
    part_files = (
        [Path(path)] if Path(path).is_file() else sorted(Path(path).glob("*.json"))
    )
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def write_tables(output_dir: Path, **rows) -> str:
    """Write every input table to `output_dir` as Parquet. Tables omitted from `rows` are written empty."""
    for name, ddl in schemas.TABLES.items():
        schema = pa.schema(
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(", "))
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    hub, ada, cafe, quoted, cjk, unnamed, isolated, self_loop = map(
        sha,
        [
            "Hub Land",
            "Ada Vale",
            "Café Noir",
            ' Say "hi", \\ ',
            "東京😀",
            "Nameless",
            "Loner",
            "Looper",
        ],
    )
    vertices = [
        (hub, "Hub Land", "location"),
        (hub, "Hub Land", "location"),
        (hub, "hub_land", None),
        (ada, "Ada Vale", "person_or_work"),
        (ada, None, ""),
        (cafe, "Cafe\u0301 Noir", "Entity"),
        (quoted, ' Say "hi", \\ ', "entity"),
        (cjk, "東京😀", "a/b=c 東"),
        (unnamed, None, None),
        (isolated, "", "007"),
        (self_loop, "two\nlines\r\nhere", "entity"),
        ("", "Empty id", "entity"),
        (None, "No id", "entity"),
    ]
    edges = [
        *[(ada, hub, "country", "seed")] * 2,
        (ada, hub, "country", "extracted"),
        (ada, hub, "lived_in", None),
        (hub, ada, "led_by", "Seed"),
        (cafe, hub, "country", "extracted"),
        (cafe, ada, None, "extracted"),
        (quoted, cafe, "set_in", "seed"),
        (cjk, quoted, "", "extracted"),
        (unnamed, cjk, "related_to", "seed"),
        (hub, "", "includes", "seed"),
        (hub, hub, "borders", "extracted"),
        *[(self_loop, self_loop, "related_to", "seed")] * 2,
        (ada.upper(), hub, "country", "seed"),
        (ada, "unknown", "wrote", "seed"),
        *[("nowhere", "unknown", None, None)] * 2,
        (None, hub, "country", "seed"),
        (None, None, None, None),
    ]
    lookup = [
        *[(hub, "Hub Land", "Hub Land")] * 2,
        (hub, "Hub Land", "Land"),
        (hub, None, "Vale"),
        (ada, "Ada Vale", "Ada Vale"),
        (ada, "Ada Vale", "Vale"),
        (ada, "Ada Vale", None),
        (cafe, "Café Noir", "Café Noir"),
        (cafe, "Café Noir", "the very very long name"),
        (cjk, "東京😀", "東京😀"),
        (unnamed, "Nameless", "Nameless"),
        (isolated, "Loner", "Loner"),
        (self_loop, "Looper", "la la"),
        (quoted, None, "..."),
        ("no vertex", "Ghost", "Land"),
    ]
    seed_triples = [
        *[(" Ada Vale ", "country ", "Hub Land", "seed")] * 2,
        ("Nameless", "spouse", "Newcomer", "seed"),
        ("Newcomer", "related_to", "Newcomer", "seed"),
        ("\tTabbed", "country", "Land", "seed"),
        (None, "country", "Land", "seed"),
        ("Vale", "  ", "Land", "seed"),
    ]
    extracted = [
        (2, "Vale", "country", "Land"),
        *[(1, "Ada Vale", "country", "Hub Land")] * 2,
        (99, "Café Noir", "country", "Hub Land"),
        (1, "ADA VALE", "wrote", "Cafe Noir"),
        (1, "Hub Lan", "", "Hub Lands"),
        (3, "東京😁", None, "xLand"),
        (3, "Lnad", "set_in", " "),
    ]
    articles = [
        (
            1,
            "Ada Vale",
            "Ada  Vale has the country Hub\u00a0Land.\nADA-VALE likes Cafe\u0301 Noir.",
        ),
        (1, None, "Ada Vale has the country Hub Land. ADA-VALE likes Café Noir."),
        (1, "Ada", "Ada Vale has"),
        (
            2,
            None,
            "\tVale has the country Land, la la la; the very very long name, the very very long",
        ),
        (3, " \u2003", "東京 hub"),
        (4, "Blank", " \u00a0\n"),
        (5, "Null", None),
        *[
            (
                10 + n,
                f"Filler {n}",
                f"plain filler {'rare ' * (n % 9 == 0) * (n + 1)}w{n % 12}",
            )
            for n in range(40)
        ],
    ]
    files = {
        ("vertices", "part-00000.json"): [
            '{"id": "a", "name": "Caf\\u00e9", "type": "entity"}',
            ' {"type":"entity","name":"Café","id":"a"}\t',
            " \t",
            '{"id": "b", "name": 1984, "meta": {"id": "inner"}}',
        ],
        ("vertices", "part-00001.json"): [
            '{"id": "a", "name": null}',
            '{"ID": "c"}',
            '{"id": "c"',
            "null",
            "[1]",
        ],
        ("vertices", "retry-00002.json"): [
            '{"id": "d"}{"id": "e"}',
            "{'id': 'f'}",
            '{"id": "g"} ok',
            '{"id": null}',
        ],
        ("edges", "retry-00000.json"): [
            '{"src": "a", "dst": "b"}',
            "",
            '{"src": "a", "dst": "z", "source": true}',
        ],
        ("edges", "notes.txt"): ['{"src": "a"}', "INFO done"],
        ("other", "README"): ["nothing to merge"],
    }
    lines = [
        (*file, line_number, text)
        for file, texts in files.items()
        for line_number, text in enumerate(texts, 1)
    ]
    changes = [
        *[(1, timestamp_at(5), timestamp_at(6), "remove", ada, hub, "country", "seed")]
        * 2,
        (2, timestamp_at(1), timestamp_at(900), "add", ada, hub, "country", "seed"),
        (
            3,
            timestamp_at(60),
            timestamp_at(120),
            "remove",
            cafe,
            ada,
            None,
            "extracted",
        ),
        (4, timestamp_at(60), timestamp_at(121), "add", cafe, ada, None, "extracted"),
        (
            5,
            timestamp_at(70),
            timestamp_at(71),
            "remove",
            isolated,
            hub,
            "country",
            "seed",
        ),
        (
            6,
            timestamp_at(80),
            timestamp_at(81),
            "add",
            isolated,
            self_loop,
            "related_to",
            None,
        ),
        (
            7,
            timestamp_at(400),
            timestamp_at(401),
            "add",
            self_loop,
            cjk,
            "related_to",
            "seed",
        ),
        (
            8,
            timestamp_at(410),
            timestamp_at(411),
            "add",
            None,
            hub,
            "country",
            "extracted",
        ),
        (
            9,
            timestamp_at(420),
            timestamp_at(421),
            "ADD",
            hub,
            hub,
            "borders",
            "extracted",
        ),
        *[
            (
                20 + n,
                timestamp_at(10 * n),
                timestamp_at(800 if n == 2 else 10 * n),
                "add",
                "x",
                hub,
                "r",
                "extracted",
            )
            for n in range(5)
        ],
        (30, timestamp_at(50.001), timestamp_at(51), "add", "x", hub, "r", "extracted"),
    ]
    basis_vectors = [[float(i == j) for j in range(32)] for i in range(32)]
    questions = [
        (
            1,
            timestamp_at(1),
            "Rare, rare w1 or w2: plain?",
            ["Ada Vale", "Vale", "Vale", None, "東京😀"],
            basis_vectors[0],
        ),
        (
            2,
            timestamp_at(2),
            "café noir w3",
            ["cafe\u0301__NOIR ", "Nameless", "Café Noir", "Land", "Loner"],
            [3.0] * 32,
        ),
        (3, timestamp_at(0), None, None, None),
        (4, timestamp_at(4), "", [], [0.0] * 32),
        (5, timestamp_at(5), "unheard of", ["Nobody"], [1.0] * 5),
        (6, timestamp_at(6), "la la", ["la la"], [float("nan")] * 32),
    ]
    candidates = [
        (1, hub, 0.2, False),
        (1, hub, 0.4, True),
        (1, ada, float("nan"), None),
        (1, ada, 0.4, False),
        (1, cafe, float("inf"), True),
        (1, "unknown", 0.9, True),
        (2, isolated, None, None),
        (2, cjk, 0.5, None),
        (4, unnamed, 0.1, True),
        (77, self_loop, 0.3, False),
    ]
    return write_tables(
        output_dir,
        vertices=vertices,
        edges=edges,
        entity_lookup=lookup,
        seed_triples=seed_triples,
        extracted_triples=[(*row, "extracted") for row in extracted],
        articles=articles,
        graph_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
        edge_changes=changes,
        questions=questions,
        candidates=candidates,
        entity_vectors=[
            (hub, basis_vectors[0]),
            (ada, basis_vectors[1]),
            (cafe, [0.0] * 32),
            (cjk, None),
            ("unknown", basis_vectors[0]),
        ],
        entity_labels=[
            (hub, "location", "history"),
            (ada, None, "film"),
            (cjk, "work", None),
            ("gone", "work", "x"),
        ],
    )


def write_random_tables(output_dir: Path, seed: int) -> str:
    rng = random.Random(seed)

    def generate_rows(count: int, *domains) -> list[tuple]:
        """Generate skewed random rows: the first value of each column's domain appears in about a third of them."""
        return [
            tuple(
                rng.choice([values[0], *rng.choices(values, k=2)]) for values in domains
            )
            for _ in range(count)
        ]

    def add_row_ids(records) -> list[tuple]:
        return [(row_id, *record) for row_id, record in enumerate(records, -3)]

    alphabet = ["a", "a", "b", "B", " ", "_", "é", "e\u0301", "𠃨", "ﬁ", "7"]
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(70)]
    known_ids = list(dict.fromkeys(map(sha, names)))
    endpoints = [*known_ids, "stray", None]
    aliases = [*names, "", None]
    relations = ["country", "Country", "wrote", " wrote", "", None]
    sources = ["extracted", "seed", "seed", "", None]
    texts = [
        *(" ".join(rng.choices(names, k=rng.randrange(9))) for _ in range(150)),
        None,
    ]
    timestamps = [timestamp_at(rng.randrange(-200, 400) * 2.5) for _ in range(200)]
    edges = generate_rows(260, endpoints, endpoints[1:], relations, sources)
    changes = add_row_ids(
        row[:3] + row[3]
        for row in generate_rows(
            500, timestamps, timestamps, ["add", "remove", ""], edges
        )
    )
    keys = ["id", "name", "type", "src", "dst", "relation", "source", "Id"]
    json_records = [
        {key: rng.choice([*aliases[-9:], 5, True]) for key in rng.sample(keys, 5)}
        for _ in range(80)
    ]
    lines = [
        json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in json_records
    ]
    lines += [
        *(line[: rng.randrange(len(line))] for line in lines[:15]),
        " ",
        f" {lines[0]}\t",
    ]
    file_lines = generate_rows(
        300,
        ["vertices", "edges"],
        ["part-1.json", "part-10.json", "part-é.json", "x.json"],
        lines,
    )
    mentions = [*(rng.choices(aliases, k=rng.randrange(5)) for _ in range(40)), None]
    vectors = [[float(rng.randint(-2, 2)) for _ in range(32)] for _ in range(12)]
    vectors += [
        None,
        [],
        [0.0] * 32,
        [1.0] * 31,
        [1.0] * 31 + [None],
        [1.0] * 31 + [float("inf")],
    ]
    return write_tables(
        output_dir,
        vertices=generate_rows(
            150,
            endpoints[:-2] + [None],
            aliases,
            ["entity", "Entity", "location", "", None],
        ),
        edges=edges,
        entity_lookup=generate_rows(130, endpoints[:-1], aliases, aliases),
        seed_triples=generate_rows(80, aliases, relations, aliases, ["seed"]),
        extracted_triples=generate_rows(
            300, range(80), aliases, relations, aliases, ["extracted"]
        ),
        articles=generate_rows(200, range(70), aliases, texts),
        graph_lines=[
            (n, folder, file, n + 4, line)
            for n, folder, file, line in add_row_ids(file_lines)
        ],
        edge_changes=changes + changes[::7],
        questions=add_row_ids(generate_rows(40, timestamps, texts, mentions, vectors)),
        entity_vectors=[
            (entity_id, rng.choice(vectors)) for entity_id in endpoints[:-1]
        ],
        candidates=generate_rows(
            400,
            range(-3, 45),
            endpoints[:-1],
            [0.5, 0.0, 0.25, 1.0, None, float("nan")],
            [None, True, False],
        ),
        entity_labels=[
            (
                entity_id,
                *generate_rows(1, ["work", "person", None], ["film", "Film", "", None])[
                    0
                ],
            )
            for entity_id in known_ids[::2]
        ],
    )
