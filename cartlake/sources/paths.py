"""Path utilities for any Hadoop-compatible file system that Spark can access."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from cartlake.errors import CartlakeError


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob, sorted by name."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not already exist."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if exists(spark, target) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise CartlakeError(f"could not move {source} to {target}")


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path by name that matches a glob, or ``None`` if nothing matches."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def overlaps(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one contains the other, after normalization."""
    uris = [to_absolute_uri(spark, path).rstrip("/") + "/" for path in (first, second)]
    shorter, longer = sorted(uris, key=len)
    return longer.startswith(shorter)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
