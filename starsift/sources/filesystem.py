"""File operations missing from the DataFrame API, for any Hadoop file system the session can access."""

from __future__ import annotations

import posixpath
import re
import uuid
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Marks a folder as written by this library and therefore safe to overwrite.
OWNER_MARKER = "_STARSIFT"
# The only entries an empty write leaves behind, whether or not it completed.
_COMMITTER_ENTRIES = ("_SUCCESS", "_temporary")


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return posixpath.join(str(folder), *parts)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def is_within(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    resolved = (_resolve_hadoop_path(spark, path), _resolve_hadoop_path(spark, folder))
    path_uri, folder_uri = (
        fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved
    )
    return join_path(path_uri, "").startswith(join_path(folder_uri, ""))


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a locally mounted file system."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, without expanding globs."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of an optionally compressed UTF-8 file. An empty file yields an empty string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = _new_java_object(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory", fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        line = _new_java_object(spark, "org.apache.hadoop.io.Text")
        _new_java_object(
            spark, "org.apache.hadoop.util.LineReader", stream, b"\n"
        ).readLine(line)
        return line.toString()
    finally:
        stream.close()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of ``parent``. Only the subfolder is deleted on application exit."""
    folder = join_path(parent, f"transient-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def prepare_output_folder(
    spark: SparkSession, path: str, source_df: DataFrame | None = None
) -> None:
    """Create or clear the folder ``path`` and add the owner marker, ready for an append-mode write.

    To prevent data loss from a mistyped path, a folder is cleared only if it has the marker and
    ``source_df`` does not read from it. The marker is written before the data, so partial output
    from an interrupted run can also be overwritten.
    """
    entries = [
        name for name in list_names(spark, path) if name not in _COMMITTER_ENTRIES
    ]
    if entries:
        if OWNER_MARKER not in entries:
            raise FileExistsError(
                f"{path} holds {entries[0]!r}, which is not earlier output; choose another folder"
            )
        prefix = join_path(absolute_path(spark, path), "")
        if source_df and any(
            unquote(urlsplit(uri).path).startswith(prefix)
            for uri in source_df.inputFiles()
        ):
            raise FileExistsError(
                f"{path} is an input of the job that would replace it; choose another folder"
            )
        # Overwriting with an empty partitioned table clears the folder without writing any data files.
        empty_writer = (
            spark.range(0)
            .withColumn("part", F.lit(0))
            .write.option("partitionOverwriteMode", "static")
        )
        empty_writer.parquet(path, mode="overwrite", partitionBy="part")
    create_marker(spark, join_path(path, OWNER_MARKER))


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _new_java_object(spark, "org.apache.hadoop.fs.Path", path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _new_java_object(spark: SparkSession, java_class: str, *args: object) -> JavaObject:
    return getattr(spark._jvm, java_class)(*args)
