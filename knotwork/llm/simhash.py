"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Texts are scanned once to compute fingerprints. Fingerprints are deduplicated before comparison, so any number of
exact duplicates costs the same to compare as a single document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct

from knotwork.functions.shipping import register_module_by_value
from knotwork.llm.columns import null_to_empty, row_fingerprint, unique_column_name
from knotwork.llm.hamming_links import find_hamming_links
from knotwork.llm.scratch import scratch_space
from knotwork.operators.components import label_connected_components
from knotwork.operators.relational import skew_join
from knotwork.sources.staging import stage

register_module_by_value(__name__)

_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Texts are hashed without truncation. Null and empty texts have fingerprint 0 and therefore share a group. Grouping
    depends only on the text: ids may be duplicated or null, and duplicate rows are treated like any other duplicates.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, fingerprint, component_id) per row. `component_id` is the group's smallest non-null id."""
        members = self._members(documents)
        component_ids = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        return skew_join(members, component_ids, "component").select(
            "doc_id", "fingerprint", "component_id"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id in each group, breaking ties by the smallest row hash."""
        representative_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"]
        key_col = unique_column_name(documents, "key")
        representatives = (
            self._members(documents)
            .groupBy("component")
            .agg(representative_key.alias(key_col))
        )
        distinct_rows = documents.withColumn(
            key_col, row_fingerprint(documents)
        ).dropDuplicates([key_col])
        return distinct_rows.join(representatives, key_col, "left_semi").drop(key_col)

    def _members(self, documents: DataFrame) -> DataFrame:
        """Return (key, doc_id, fingerprint, component) for each row."""
        texts = documents.select(
            row_fingerprint(documents).alias("key"),
            "doc_id",
            null_to_empty("text").alias("text"),
        )
        schema = (
            texts.drop("text").withColumn("fingerprint", lit(0).cast("bigint")).schema
        )
        with scratch_space(documents.sparkSession) as retain:
            hashed = retain(
                stage(
                    texts.mapInArrow(
                        partial(
                            _compute_batch_simhashes, self.shingle_words, self.seed
                        ),
                        schema,
                    )
                )
            )
            labels = retain(
                label_connected_components(
                    stage(
                        find_hamming_links(
                            hashed.select("fingerprint"), self.max_distance
                        )
                    )
                )
            )
        labelled = skew_join(
            hashed, labels.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _compute_batch_simhashes(
    shingle_words: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_buffer().to_pybytes(), shingle_words, seed)
            for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    """Return the bits set in more than half of the shingles' XXH64 hashes. A short text forms a single shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(hashes)
    return int.from_bytes(np.packbits(votes > 0), signed=True)
