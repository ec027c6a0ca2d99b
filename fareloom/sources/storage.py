"""Read and write small files (reports, manifests, progress records) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join(base_dir: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_dir``, which may be a plain path or a URI."""
    return posixpath.join(str(base_dir), *parts)


def get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using the session's configuration."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    fs, path = get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write an indented JSON document, serializing timestamps and dates as strings."""
    write_text(
        spark,
        location,
        json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n",
    )


def read_json(spark: SparkSession, location: str) -> Any:
    return json.loads(read_text(spark, location))


def row_group_sizes(spark: SparkSession, uri: str) -> list[int]:
    """Read the row count of each row group from a Parquet file's footer."""
    fs, path = get_fs_and_path(spark, unquote(uri))
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return [
        row_group.getRowCount()
        for row_group in reader.readFooter(fs.getConf(), path).getBlocks()
    ]


def file_checksums(spark: SparkSession, location: str) -> DataFrame:
    """Return ``file_name``, ``byte_count`` and ``sha256`` for a file, or for every data file under a directory.

    File names are relative to the parent of ``location``, so they stay valid if the data is moved.
    """
    fs, path = get_fs_and_path(spark, location)
    parent_dir = fs.makeQualified(path).getParent().toString().rstrip("/")
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files_df.select(
        F.substr("path", F.lit(len(parent_dir) + 2)).alias("file_name"),
        F.col("length").alias("byte_count"),
        F.sha2("content", 256).alias("sha256"),
    )
