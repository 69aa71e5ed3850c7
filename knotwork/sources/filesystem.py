"""Path utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_same_path(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths, relative or absolute, resolve to the same fully qualified path."""
    fs_path_pairs = (get_fs_and_path(spark, path) for path in (path_a, path_b))
    return (
        len(
            {
                fs.makeQualified(hadoop_path).toString()
                for fs, hadoop_path in fs_path_pairs
            }
        )
        == 1
    )


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file or a directory with a `_SUCCESS` marker."""
    fs, marker = get_fs_and_path(spark, f"{path}/{COMMIT_MARKER}")
    return fs.isFile(marker.getParent()) or fs.exists(marker)


def copy_single_part_file(spark: SparkSession, src_dir: str, path: str) -> None:
    """Copy the single part file in `src_dir` to `path`, overwriting any existing file."""
    (src_fs, pattern), (dst_fs, dst_path) = get_fs_and_path(
        spark, f"{src_dir}/part-*"
    ), get_fs_and_path(spark, path)
    (part_file,) = src_fs.globStatus(pattern)
    streams = src_fs.open(part_file.getPath()), dst_fs.create(dst_path, True)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        *streams, spark._jsc.hadoopConfiguration(), True
    )


def list_committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `path` that have a `_SUCCESS` marker."""
    fs, pattern = get_fs_and_path(spark, f"{path}/*/{COMMIT_MARKER}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
