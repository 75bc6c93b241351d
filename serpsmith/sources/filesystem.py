"""Lightweight metadata operations on any file system that Spark can read."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def file_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in a directory."""
    fs, hadoop_path = resolve_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_bytes(spark: SparkSession, path: str, most_bytes: int) -> bytes:
    """Read up to ``most_bytes`` from the start of a file, decompressing it if its extension matches a codec."""
    fs, hadoop_path = resolve_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(most_bytes))


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
