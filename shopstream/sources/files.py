"""Looking into folders of whatever file system a path belongs to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _located(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in the folder ``path``; none if it does not exist."""
    files, where = _located(spark, path)
    if not files.exists(where):
        return []
    return [s.getPath().getName() for s in files.listStatus(where) if s.isDirectory()]
