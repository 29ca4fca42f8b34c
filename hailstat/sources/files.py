"""Batch readers for cost files and console logs. File contents are read on the executors."""

import hashlib
import re
from collections.abc import Collection
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    split_part,
    timestamp_millis,
    unix_millis,
    url_decode,
    xxhash64,
)

from hailstat.session import create_literal_df

_FILE_METADATA_COLUMNS = {"uri": "string", "written_ms": "bigint", "size": "bigint"}


def read_drop_folder(
    spark: SparkSession, path: str, known_df: DataFrame | None = None
) -> DataFrame:
    """Read each file under `path` (a folder, file or glob) as one delivery, including empty files.

    `drop_id` is a hash of the file's path, modification time and size, so a rewritten or appended
    file counts as a new delivery. Files whose `drop_id` is in `known_df` are not opened.
    """
    reader = spark.read.format("binaryFile")
    raw_df = reader.load(path, recursiveFileLookup=True, ignoreMissingFiles=True)
    files_df = raw_df.select(
        col("_metadata.file_path").alias("uri"),
        unix_millis("_metadata.file_modification_time").alias("written_ms"),
        col("_metadata.file_size").alias("size"),
        col("content").cast("string"),
    )
    drop_id = xxhash64(*_FILE_METADATA_COLUMNS).alias("drop_id")
    known_df = spark.range(0).toDF("drop_id") if known_df is None else known_df
    known_df = known_df.select("drop_id", lit(True).alias("is_known"))

    # Safe to collect: this fetches only file names, which Spark's file index already holds.
    listing = (
        files_df.select("uri", drop_id).join(known_df, "drop_id", "left").collect()
    )
    if any(file.is_known for file in listing):
        files_df = files_df.filter(
            col("uri").isin([file.uri for file in listing if not file.is_known])
        )
    scanned_paths = {urlparse(file.uri).path for file in listing}
    skipped_uris = [
        uri for uri in raw_df.inputFiles() if urlparse(uri).path not in scanned_paths
    ]
    empty_files_df = (
        _find_empty_files(spark, skipped_uris)
        .select("*", drop_id)
        .join(known_df, "drop_id", "left_anti")
    )
    return files_df.unionByName(empty_files_df.drop("drop_id")).select(
        drop_id,
        _extract_path_segment(col("uri"), -2).alias("folder"),
        _extract_path_segment(col("uri"), -1).alias("file_name"),
        timestamp_millis("written_ms").alias("arrived_at"),
        "content",
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under `path` as log lines, with IDs that are unique within this read."""
    lines_df = spark.read.text(path, recursiveFileLookup=True)
    return lines_df.select(
        monotonically_increasing_id().alias("line_id"), lines_df.value.alias("line")
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check the file system for `path`, avoiding the stack trace that a failed read would log."""
    hadoop_path = _get_hadoop_fs_package(spark).Path(path)
    return _get_file_system(spark, hadoop_path).exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    hadoop_path = _get_hadoop_fs_package(spark).Path(path)
    return (
        _get_file_system(spark, hadoop_path).getContentSummary(hadoop_path).getLength()
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the `column=value` partitions in `folder`, without recursing."""
    hadoop_path = _get_hadoop_fs_package(spark).Path(folder)
    file_system = _get_file_system(spark, hadoop_path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths as one string: a single JVM call instead of three per entry.
    paths = _get_hadoop_fs_package(spark).FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        paths
    )
    return re.findall(rf"/{column}=([^/,]+)(?:,|}}$)", joined_paths)


def compute_table_version(files: Collection[str]) -> str:
    """Hash a table's file names. The result changes whenever Spark writes to the table."""
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def _find_empty_files(spark: SparkSession, uris: Collection[str]) -> DataFrame:
    """Return a row for each zero-length file in `uris`, since Spark's readers skip them."""
    rows = []
    for uri in uris:
        hadoop_path = _get_hadoop_fs_package(spark).Path(
            spark.sparkContext._jvm.java.net.URI(uri)
        )
        file_system = _get_file_system(spark, hadoop_path)
        status = (
            file_system.getFileStatus(hadoop_path)
            if file_system.exists(hadoop_path)
            else None
        )
        if status is not None and status.getLen() == 0:
            rows.append((uri, status.getModificationTime(), 0, ""))
    return create_literal_df(
        spark, _FILE_METADATA_COLUMNS | {"content": "string"}, rows
    )


def _get_hadoop_fs_package(spark: SparkSession) -> JavaObject:
    return spark.sparkContext._jvm.org.apache.hadoop.fs


def _get_file_system(spark: SparkSession, hadoop_path: JavaObject) -> JavaObject:
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _extract_path_segment(uri: Column, position: int) -> Column:
    """Return one percent-decoded URI segment, preserving `+` instead of decoding it as a space."""
    segment = split_part(uri, lit("/"), lit(position))
    return url_decode(replace(segment, lit("+"), lit("%2B")))
