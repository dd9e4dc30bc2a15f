"""File-system checks through Hadoop's ``FileSystem`` (HDFS, S3A, local).

Completeness of a written folder is judged by the ``_SUCCESS`` marker that
Spark's file committer writes only after every task of the job committed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    fs, p = _resolve(spark, path)
    fs.mkdirs(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a fully committed Spark write."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def files_below(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """All files below a folder whose name ends with ``suffix``, in order of
    their path; hidden files and those in hidden folders are left out."""
    fs, folder = _resolve(spark, path)
    prefix, found, listing = fs.getFileStatus(folder).getPath().toString(), [], fs.listFiles(folder, True)
    while listing.hasNext():
        file = listing.next().getPath().toString()
        inner = file[len(prefix):].split("/")
        if file.endswith(suffix) and not any(part.startswith(("_", ".")) for part in inner if part):
            found.append(file)
    return sorted(found)
