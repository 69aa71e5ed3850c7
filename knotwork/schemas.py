"""Schema definitions for the input tables and published files."""

VERTEX_COLUMNS = ("id", "name", "type")
EDGE_ENDPOINTS = ("src", "dst")
EDGE_COLUMNS = ("src", "dst", "relation", "source")
FACT_COLUMNS = ("src", "relation", "dst")

# Variants of the above that identify endpoints by node number instead of vertex id.
NODE_ENDPOINTS = ("src_node", "dst_node")
NODE_EDGE_COLUMNS = ("src_node", "dst_node", "relation", "source")
NODE_FACT_COLUMNS = ("src_node", "relation", "dst_node")

# Values of an edge's `source`: a curated knowledge base, or extraction from article text.
SOURCE_SEED = "seed"
SOURCE_EXTRACTED = "extracted"

# Sentinel `community_id` for isolated vertices.
UNASSIGNED = -1

VERTICES = "id string, name string, type string"
EDGES = "src string, dst string, relation string, source string"
TRIPLES = "subject string, predicate string, object string, source string"

TABLES = {
    "vertices": VERTICES,
    "edges": EDGES,
    "seed_triples": TRIPLES,
    "extracted_triples": f"doc_id bigint, {TRIPLES}",
    "entity_lookup": "entity_id string, canonical_name string, raw_name string",
    "articles": "doc_id bigint, title string, text string",
    "graph_lines": "line_id bigint, folder string, file_name string, line_no bigint, line_text string",
    "edge_changes": f"change_id bigint, changed_at timestamp, logged_at timestamp, op string, {EDGES}",
    "questions": (
        "question_id bigint, asked_at timestamp, question string, mentions array<string>, embedding array<float>"
    ),
    "candidates": "question_id bigint, entity_id string, similarity double, relevant boolean",
    "entity_vectors": "entity_id string, embedding array<float>",
    "entity_labels": "entity_id string, fine_type string, topic string",
}

SCORED_VERTICES = f"{VERTICES}, pagerank double"
ENRICHED_VERTICES = f"{SCORED_VERTICES}, community_id bigint"
COMMUNITY_SUMMARY = "community_id bigint, size bigint, top_members array<string>"
