"""A merge-on-read Parquet table that supports incremental merges without full rewrites."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from knotwork.sources.filesystem import (
    list_committed_folders,
    get_fs_and_path,
    get_size_bytes,
)
from knotwork.sources.tables import literal_table

# Number of hash buckets in a keyed table. A lookup reads only the buckets that contain its keys.
NUM_BUCKETS = 2**14


@dataclass(frozen=True)
class MergeTable:
    """A versioned table stored as folders under `path`, each covering a range of merge versions, numbered from 0.

    `fold` reduces any mix of stored and new rows to one row per key, and must give the same result however the rows
    are batched. A merge only adds a folder, which becomes visible once Spark commits it, so an interrupted merge
    leaves the table unchanged. Once `max_folders` are active, a merge also compacts the recent small folders without
    rewriting the bulk of the table. The oldest folder usually holds most of the data, so never delete folders by
    age: see `clean_up`.

    `key` is the SQL expression used for bucketing, which lets `look_up` avoid a full table scan.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    max_folders: int = 16
    key: str | None = None
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def next_version(self) -> int:
        """Return the version number of the next merge."""
        live_ranges = self._live_ranges()
        return live_ranges[-1].stop if live_ranges else 0

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        live_ranges = self._live_ranges()
        return (
            self.fold(self._scan(live_ranges))
            if len(live_ranges) > 1
            else self._scan(live_ranges)
        )

    def unfolded(self, before: int) -> DataFrame:
        """Return the rows of versions below `before` without applying `fold`. A key may appear once per folder."""
        return self._scan(self._live_ranges(before))

    def look_up(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the `unfolded` rows in the buckets that the keys of `keys_df` hash to.

        Files are sorted by bucket, so Parquet statistics let the scan skip the pages of other buckets.
        """
        buckets = [
            str(bucket)
            for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        return self._scan(
            self._live_ranges(before) if buckets else [],
            f"_bucket IN ({','.join(buckets)})",
        )

    def merge(self, df: DataFrame, version: int | None = None) -> None:
        """Merge `df` as the next version. Passing an explicit `version` makes the call idempotent."""
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        start_version = next_version
        if ranges_to_compact := self._ranges_to_absorb():
            start_version = ranges_to_compact[0].start
            df = self._scan(ranges_to_compact).unionByName(df)
        df = self.fold(df)
        folder = self._folder(range(start_version, version + 1))
        if self.key:
            df = df.withColumn("_bucket", self._bucket()).orderBy(
                "_bucket", xxhash64(*df.columns)
            )
        df.write.parquet(folder, mode="overwrite")
        self._written.add(folder)

    def merge_and_read(self, df: DataFrame, version: int) -> DataFrame:
        """Merge `df` and return it with `fold` applied, reusing the written folder unless it has older versions."""
        self.merge(df, version)
        version_range = range(version, version + 1)
        return (
            self._scan([version_range])
            if version_range in self._live_ranges()
            else self.fold(df)
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that are no longer needed by readers or by a replay of the latest merge."""
        retained = {
            *self._live_ranges(),
            *self._live_ranges(before=self.next_version() - 1),
        }
        return [
            self._folder(versions)
            for versions in self._committed_ranges()
            if versions not in retained
        ]

    def clean_up(self) -> None:
        """Delete the `superseded_folders` that were written by this instance."""
        for folder in self._written.intersection(self.superseded_folders()):
            fs, hadoop_path = get_fs_and_path(self.spark, folder)
            fs.delete(hadoop_path, True)
            self._written.remove(folder)

    def _bucket(self) -> Column:
        return pmod(F.hash(expr(self.key)), lit(NUM_BUCKETS))

    def _folder(self, versions: range) -> str:
        return f"{self.path}/{versions[0]:012d}-{versions[-1]:012d}"

    def _committed_ranges(self) -> list[range]:
        """Return the version ranges of the committed folders, in write order."""
        bounds = (
            name.split("-") for name in list_committed_folders(self.spark, self.path)
        )
        return sorted(
            (range(int(first), int(last) + 1) for first, last in bounds),
            key=lambda versions: versions.stop,
        )

    def _live_ranges(self, before: int | None = None) -> list[range]:
        """Return the ranges not superseded by compaction, oldest first. Raise unless contiguous from version 0."""
        live_ranges = []
        for versions in self._committed_ranges():
            if before is None or versions.stop <= before:
                live_ranges = [
                    *(older for older in live_ranges if older.stop <= versions.start),
                    versions,
                ]
        for previous, current in zip([range(0), *live_ranges], live_ranges):
            if previous.stop != current.start:
                raise FileNotFoundError(
                    f"{self.path} has lost its versions {previous.stop} to {current.start - 1}"
                )
        return live_ranges

    def _ranges_to_absorb(self) -> list[range]:
        """Select the version ranges to compact in the next merge, once `max_folders` is reached.

        To limit write amplification, compaction starts at the first folder that is no larger than all later folders
        combined, or at the latest folder if there is none.
        """
        live_ranges = self._live_ranges()
        if len(live_ranges) < self.max_folders:
            return []
        sizes = [
            get_size_bytes(self.spark, self._folder(versions))
            for versions in live_ranges
        ]
        candidate_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return live_ranges[next(candidate_indices, -1) :]

    def _scan(self, ranges: list[range], condition: str = "true") -> DataFrame:
        if not ranges:
            return literal_table(self.spark, [], self.schema)
        stored_df = self.spark.read.schema(f"{self.schema}, _bucket int").parquet(
            *map(self._folder, ranges)
        )
        return stored_df.filter(condition).drop("_bucket")
