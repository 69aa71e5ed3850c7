"""Approximate maximum inner product search using an inverted file (IVF) index and an adaptive dimension scan.

Only the centroids and the number of lists to probe are fitted on a sample. Every vector is indexed and every query is
searched, with each task processing one shard of an inverted list and one block of queries.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from math import ceil, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from knotwork.functions.shipping import register_module_by_value
from knotwork.llm.columns import integer_array
from knotwork.llm.dimension_scan import DimensionScan, Shard, as_matrix, normalize_rows
from knotwork.llm.parameters import read_parameters, write_parameters
from knotwork.llm.scratch import scratch_space
from knotwork.operators.relational import top_per_group
from knotwork.sources.staging import stage, stage_and_measure

register_module_by_value(__name__)

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SHARDS_SCHEMA = f"list bigint, shard bigint, {Shard.SCHEMA}"

_KMEANS_ITERATIONS = 10
_SAMPLE_PER_LIST = 32
_NUM_TUNING_QUERIES = 500

# A query's nearest lists are probed first, to set the minimum score for candidates from the remaining lists.
_FIRST_PASS_FRACTION = 1 / 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    At most `sample_size` vectors are collected to fit the centroids and estimate how many lists must be probed to reach
    `target_recall` on a query's top `neighbors`. Lists and their queries are split into chunks of about `shard_rows`.
    """

    neighbors: int = 20
    target_recall: float = 0.97
    sample_size: int = 32_768
    block_width: int = 16
    significance: float = 0.001
    shard_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Sharded inverted lists of vectors and the metadata needed to search them."""

    settings: IndexSettings
    scan: DimensionScan
    centroids: np.ndarray
    probes: int
    shards: DataFrame
    shards_per_list: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index that `save` wrote to `path`. Shards are read lazily from there on each search."""
        parameters = read_parameters(spark, f"{path}/parameters")
        return cls(
            settings=IndexSettings(**parameters["settings"]),
            scan=DimensionScan(
                np.array(parameters["rotation"]),
                parameters["block_ends"],
                parameters["plausible_shares"],
            ),
            centroids=np.array(parameters["centroids"]),
            probes=parameters["probes"],
            shards=spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards"),
            shards_per_list=np.array(parameters["shards_per_list"]),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory for other applications to search. A partial write cannot be loaded."""
        self.shards.write.parquet(f"{path}/shards")
        routing = {
            "centroids": self.centroids,
            "probes": self.probes,
            "shards_per_list": self.shards_per_list,
        }
        parameters = {"settings": asdict(self.settings)} | asdict(self.scan) | routing
        write_parameters(self.shards.sparkSession, parameters, f"{path}/parameters")

    def search(self, queries: DataFrame, skip_own: bool = True) -> DataFrame:
        """Return (query_id, rank, vec_id, score) neighbours for each query that passes `select_valid_vectors`.

        The score is the double-precision inner product of the original vectors, with ties broken by lowest id.
        `skip_own` excludes the vector with the query's id. A query with too few neighbours after the first pass falls
        back to searching all lists, so it gets fewer than `neighbors` rows only if there are no more candidates.
        """
        k = self.settings.neighbors
        initial_probes = ceil(self.probes * _FIRST_PASS_FRACTION)
        with scratch_space(queries.sparkSession) as retain:
            queries = stage(select_valid_vectors(queries))
            unbounded_df = queries.withColumns(
                {"floor": lit(None).cast("double"), "probes": lit(initial_probes)}
            )
            first_pass_df = stage(
                self._best(self._search_lists(unbounded_df, 0, skip_own))
            )
            min_scores_df = first_pass_df.filter(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            probes = when(isnull("floor"), len(self.centroids)).otherwise(self.probes)
            bounded_df = queries.join(min_scores_df, "vec_id", "left").withColumn(
                "probes", probes
            )
            second_pass_df = self._search_lists(bounded_df, initial_probes, skip_own)
            return retain(
                stage(
                    self._best(second_pass_df.unionByName(first_pass_df.drop("rank")))
                )
            )

    def recall(self, queries: DataFrame) -> float | None:
        """Measure the recall of `search` against an exhaustive search of all lists with pruning disabled."""
        exact_scan = replace(self.scan, plausible_shares=[])
        ground_truth_df = replace(
            self, scan=exact_scan, probes=len(self.centroids)
        ).search(queries)
        retrieved_df = self.search(queries).select(
            "query_id", "vec_id", lit(1.0).alias("found")
        )
        return (
            ground_truth_df.join(retrieved_df, ["query_id", "vec_id"], "left")
            .agg(avg(coalesce("found", lit(0.0))))
            .first()[0]
        )

    def _best(self, hits_df: DataFrame) -> DataFrame:
        ranked_df = top_per_group(
            hits_df, "query_id", [desc("score"), asc("vec_id")], self.settings.neighbors
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _search_lists(
        self, queries: DataFrame, num_probed: int, skip_own: bool
    ) -> DataFrame:
        """Return hits scoring at least `floor` in each query's nearest `probes` lists, after the first `num_probed`."""
        routed_df = stage(_with_nearest_lists(queries, self.centroids, num_probed))
        probes_df = routed_df.select(
            "vec_id", "embedding", "floor", explode("lists").alias("list")
        )
        blocks_per_list = _compute_salt_counts(
            probes_df, len(self.centroids), self.settings.shard_rows
        )
        probes_df = probes_df.withColumns(
            {
                "block": _assign_salt(blocks_per_list),
                "shard": _explode_salts(self.shards_per_list),
            }
        )
        shards_df = self.shards.withColumn("block", _explode_salts(blocks_per_list))
        scan = partial(_scan_shard, self.scan, self.settings.neighbors, skip_own)
        cogrouped = shards_df.groupBy("list", "shard", "block").cogroup(
            probes_df.groupBy("list", "shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, query_block: scan(shard, query_block), _HITS_SCHEMA
        )


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return valid (vec_id, embedding) rows, deduplicated by id by keeping the first embedding in sort order.

    Drops null ids and embeddings that are null, empty or all zero, or that contain a null or non-finite value.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < np.inf, lit(False))
    )
    valid_df = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index the output of `select_valid_vectors`, zero-padding shorter vectors. An empty index returns no hits."""
    rng = np.random.default_rng(settings.seed)
    with scratch_space(vectors.sparkSession) as retain:
        max_length = F.max(size("embedding"))
        vectors, metrics = stage_and_measure(
            select_valid_vectors(vectors), size=F.count("*"), width=max_length
        )
        num_vectors = metrics["size"]
        dimensions = metrics["width"] or 1
        sample_key = xxhash64(lit(settings.seed), "vec_id") / 2.0**64 + 0.5
        sampled_df = (
            vectors.filter(sample_key * num_vectors <= settings.sample_size)
            .orderBy(sample_key)
            .limit(settings.sample_size)
        )
        sample = as_matrix(
            sampled_df.toArrow()["embedding"].combine_chunks(), dimensions
        )
        centroids = _fit_centroids(
            normalize_rows(sample),
            min(round(sqrt(num_vectors) / 4), len(sample) // _SAMPLE_PER_LIST),
        )
        scan = DimensionScan.create(
            dimensions, settings.block_width, settings.significance, rng
        )
        assigned_df = _with_nearest_lists(
            vectors.withColumn("probes", lit(1)), centroids, 0
        )
        assigned_df = stage(
            assigned_df.selectExpr("vec_id", "embedding", "lists[0] AS list")
        )
        shards_per_list = _compute_salt_counts(
            assigned_df, len(centroids), settings.shard_rows
        )
        groups = assigned_df.withColumn("shard", _assign_salt(shards_per_list)).groupBy(
            "list", "shard"
        )
        shards_df = retain(
            stage(
                groups.applyInArrow(
                    lambda rows: _serialize_shard(scan, rows), _SHARDS_SCHEMA
                )
            )
        )
    return VectorIndex(
        settings,
        scan,
        centroids,
        _estimate_num_probes(sample, centroids, settings),
        shards_df,
        shards_per_list,
    )


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit `count` centroids with spherical k-means. The sample must already be in random order."""
    if count < 2:
        return np.zeros((1, sample.shape[1]))
    centroids = sample[:count]
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids.copy()
        for batch in np.array_split(sample, count):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = normalize_rows(sums)
    return centroids


def _estimate_num_probes(
    sample: np.ndarray, centroids: np.ndarray, settings: IndexSettings
) -> int:
    """Estimate how many lists to probe for the target recall, using brute-force search of the sample as ground truth.

    Neighbours in the full table are closer than those in a sample, so the estimate is conservative.
    """
    required_probes = [1]
    for query_idx, query in enumerate(sample[:_NUM_TUNING_QUERIES]):
        nearest = np.argsort(-(sample @ query))[: settings.neighbors + 1]
        list_ids = (sample[nearest[nearest != query_idx]] @ centroids.T).argmax(axis=1)
        required_probes.extend(
            np.argsort(_rank_lists_by_similarity(query, centroids))[list_ids] + 1
        )
    return int(np.quantile(required_probes, settings.target_recall, method="higher"))


def _rank_lists_by_similarity(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ centroids.T), kind="stable")


def _with_nearest_lists(
    vectors: DataFrame, centroids: np.ndarray, num_probed: int
) -> DataFrame:
    """Add `lists`, the ids of each vector's nearest `probes` lists, skipping the first `num_probed`."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rankings = _rank_lists_by_similarity(
                as_matrix(batch["embedding"], centroids.shape[1]), centroids
            )
            list_ids = [
                ranking[num_probed:probes]
                for ranking, probes in zip(rankings, batch["probes"].to_pylist())
            ]
            yield batch.append_column("lists", pa.array(list_ids, pa.list_(pa.int64())))

    return vectors.mapInArrow(
        assign_lists, f"{vectors.schema.toDDL()}, lists array<bigint>"
    )


def _compute_salt_counts(
    df: DataFrame, num_lists: int, rows_per_salt: int
) -> np.ndarray:
    """Compute the number of salt buckets per list, so that a skewed list is spread across tasks."""
    salt_counts = np.zeros(num_lists, np.int64)
    for list_id, num_rows in df.groupBy("list").count().collect():
        salt_counts[list_id] = ceil(num_rows / rows_per_salt)
    return salt_counts


def _assign_salt(salt_counts: np.ndarray) -> Column:
    return pmod(xxhash64("vec_id"), integer_array(salt_counts)[col("list").cast("int")])


def _explode_salts(salt_counts: np.ndarray) -> Column:
    num_salts = integer_array(salt_counts)[col("list").cast("int")]
    return explode(when(num_salts > 0, sequence(lit(0), num_salts - 1)))


def _build_shard(scan: DimensionScan, rows: pa.Table) -> Shard:
    return scan.shard(
        rows["vec_id"].to_numpy(),
        as_matrix(rows["embedding"].combine_chunks(), len(scan.rotation)),
    )


def _serialize_shard(scan: DimensionScan, rows: pa.Table) -> pa.Table:
    (shard_key,) = rows.select(["list", "shard"]).slice(0, 1).to_pylist()
    return pa.Table.from_pylist(
        [shard_key | _build_shard(scan, rows.sort_by("vec_id")).to_row()]
    )


def _scan_shard(
    scan: DimensionScan, count: int, skip_own: bool, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    if not shard.num_rows or not queries.num_rows:
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    min_scores = queries["floor"].fill_null(-np.inf).to_numpy()
    return scan.nearest(
        Shard.from_row(shard.to_pylist()[0]),
        _build_shard(scan, queries),
        min_scores,
        count,
        skip_own,
    )
