"""Streaming jobs that monitor the edge change feed for anomalies and data quality issues.

The feed has at-least-once delivery and changes can be arbitrarily late, so no watermark can bound the deduplication
state. Seen ids are therefore stored in a table instead of Spark's state store. Duplicates share the same event time,
so each batch reads only the ids for the hours it covers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from knotwork.operators.changes import ADD, has_both_endpoints
from knotwork.operators.validation import with_endpoint_flags
from knotwork.schemas import SOURCE_EXTRACTED
from knotwork.sources.staging import stage
from knotwork.streaming.job import StreamingJob

BURST_GAP = timedelta(minutes=10)
BURST_MIN_CHANGES = 5
LATE_AFTER = timedelta(hours=1)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _period_start(timestamp_col: str, period: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period, regardless of the session time zone."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, lit(_to_micros(period))))


def _exceeds_duration(start: str | Column, end: str, duration: timedelta) -> Column:
    return unix_micros(end) - unix_micros(start) > _to_micros(duration)


class FeedMonitor(StreamingJob):
    """Base class for jobs that deduplicate the feed to count each change exactly once."""

    source_table = "edge_changes"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        hour_expr = "unix_seconds(changed_at) DIV 3600"
        self._seen = self.table(
            "seen", "change_id bigint, changed_at timestamp", key=hour_expr
        )

    def first_deliveries(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the distinct changes in `batch` not seen in earlier batches, and record them as seen."""
        seen = self._seen.look_up(batch, before=version)
        new_changes = stage(
            batch.dropDuplicates(["change_id"]).join(seen, "change_id", "left_anti")
        )
        self._seen.merge(new_changes.select(seen.columns), version)
        return new_changes


class InlinkBursts(FeedMonitor):
    """Detects bursts by sessionizing extracted edge additions per target, with a maximum inactivity of `gap`.

    Sessions of every size are stored, because a late change can extend or merge them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = BURST_GAP,
        min_changes: int = BURST_MIN_CHANGES,
    ):
        super().__init__(spark, path)
        self._gap = gap
        self._min_changes = min_changes
        schema = "dst string, first_at timestamp, last_at timestamp, num_changes bigint"
        self._runs = self.table("bursts", schema, self._fold)

    def _fold(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most `gap` apart.

        Sessions that start in the same `gap`-length period always merge. Pre-aggregating them limits the window
        partition to one row per period, however many changes a target receives.
        """
        bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        total = F.sum("num_changes").alias("num_changes")
        periods = sessions.groupBy(
            "dst", _period_start("first_at", self._gap).alias("period")
        ).agg(*bounds, total)
        window = Window.partitionBy("dst").orderBy("period")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = periods.withColumn(
            "after_pause", _exceeds_duration(previous_end, "first_at", self._gap)
        )
        sessionized = flagged.withColumn("run", count_if("after_pause").over(window))
        return sessionized.groupBy("dst", "run").agg(*bounds, total).drop("run")

    def prepare(self, stream: DataFrame) -> DataFrame:
        additions = stream.filter(
            (col("op") == ADD)
            & (col("source") == SOURCE_EXTRACTED)
            & has_both_endpoints()
        )
        return additions.select("change_id", "dst", "changed_at")

    def process(self, batch: DataFrame, version: int) -> None:
        new_changes = self.first_deliveries(batch, version)
        sessions = new_changes.selectExpr(
            "dst",
            "changed_at AS first_at",
            "changed_at AS last_at",
            "1L AS num_changes",
        )
        self._runs.merge(sessions, version)

    def result(self) -> DataFrame:
        return self._runs.read().filter(col("num_changes") >= self._min_changes)


class FeedHealth(FeedMonitor):
    """Counts total changes, additions, dangling edges, self-loops and late-logged changes per UTC hour."""

    fixed_tables = ("vertices",)
    COUNTS = ("num_changes", "num_adds", "num_dangling", "num_loops", "num_late")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        vertices: DataFrame,
        late_after: timedelta = LATE_AFTER,
    ):
        super().__init__(spark, path)
        self._vertices = self.table(
            "vertex_ids", "id string", lambda ids: ids.distinct(), key="id"
        )
        self._vertices.merge(vertices.select("id"), version=0)
        self._late_after = late_after
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in self.COUNTS)]
        )
        self._hours = self.table("hours", schema, self._fold)

    def _fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("relation", "source")

    def process(self, batch: DataFrame, version: int) -> None:
        new_changes = self.first_deliveries(batch, version)
        endpoints = new_changes.selectExpr("explode(array(src, dst)) AS id").distinct()
        flagged = with_endpoint_flags(
            new_changes,
            self._vertices.look_up(endpoints).join(endpoints, "id", "left_semi"),
        )
        hourly_counts = flagged.groupBy(
            _period_start("changed_at", timedelta(hours=1)).alias("hour_start")
        ).agg(
            count("*").alias("num_changes"),
            count_if(col("op") == ADD).alias("num_adds"),
            count_if("dangling").alias("num_dangling"),
            count_if(col("src") == col("dst")).alias("num_loops"),
            count_if(
                _exceeds_duration("changed_at", "logged_at", self._late_after)
            ).alias("num_late"),
        )
        self._hours.merge(hourly_counts, version)

    def result(self) -> DataFrame:
        return self._hours.read()
