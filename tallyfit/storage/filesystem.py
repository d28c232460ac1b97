"""Path utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()
