"""Backfill a streaming job from a stored table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    struct,
    to_json,
    width_bucket,
    xxhash64,
)

from knotwork.operators.validation import InvalidDataError
from knotwork.sources.files import read_parquet
from knotwork.sources.filesystem import list_committed_folders, is_committed
from knotwork.sources.staging import stage
from knotwork.streaming.job import StreamingJob

NUM_DELIVERIES = 3


def replay(
    make_job: Callable[[], StreamingJob],
    df: DataFrame,
    order_col: str,
    landing: str,
    num_splits: int = NUM_DELIVERIES,
) -> DataFrame:
    """Write `df` to `landing` in equal-width ranges of the non-null `order_col`, and return the job's result.

    Each delivery is processed by a new job instance that resumes from persisted state only. Rerunning a backfill
    writes only the rows that have not landed yet, whether it was interrupted or the table has grown. It raises
    if a landed row is no longer in `df`, because a stream cannot retract rows.
    """
    landed_paths = [
        f"{landing}/{name}" for name in list_committed_folders(df.sparkSession, landing)
    ]
    if landed_paths:
        landed_df = df.sparkSession.read.schema(df.schema).parquet(*landed_paths)
        if not landed_df.exceptAll(df).isEmpty():
            raise InvalidDataError(
                f"Rows delivered to {landing} have since been changed or removed; use a new folder"
            )
        df = stage(df.exceptAll(landed_df))
    order_value = col(order_col).cast("double")
    lower, upper = df.agg(F.min(order_value), F.max(order_value) + 1).first()
    bucket = least(
        width_bucket(order_value, lit(lower), lit(upper), num_splits), lit(num_splits)
    )
    for index in range(1, num_splits + 1):
        if lower is not None or not landed_paths:
            df.filter(bucket == index).write.parquet(
                f"{landing}/delivery-{len(landed_paths) + index}", mode="overwrite"
            )
        make_job().catch_up(landing)
    return make_job().result()


def require_unchanged(tables: Mapping[str, DataFrame], checksum_dir: str) -> None:
    """Raise if a static input table's checksum differs from the one saved in `checksum_dir` on the first call."""
    for name, df in tables.items():
        spark = df.sparkSession
        path = f"{checksum_dir}/{name}"
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28, 0)")
        checksum = df.agg(F.sum(row_hash).alias("checksum"))
        if not is_committed(spark, path):
            checksum.write.parquet(path, mode="overwrite")
        elif (
            read_parquet(spark, path, checksum.schema.toDDL()).first()
            != checksum.first()
        ):
            raise InvalidDataError(
                f"The table {name} has changed since the job started from it; use a new folder"
            )
