"""Path, directory and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode


def child(folder: str, *names: str) -> str:
    """Join ``folder`` and ``names`` into a path."""
    return "/".join((str(folder).rstrip("/"), *names))


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would otherwise expand as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_file_name(encoded: Column) -> Column:
    """Decode a file name from ``_metadata``, which percent-encodes names but leaves plus signs unescaped."""
    return url_decode(replace(encoded, lit("+"), lit("%2B")))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_raw_fs_and_path(spark: SparkSession, path: str):
    """Like ``_get_fs_and_path``, but bypass local checksum files, which go stale after a rename or manual edit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getUri().getScheme() == "file":
        fs = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
            fs.getConf()
        ).getRawFileSystem()
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``, counted from the file system root."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its path. Raises if ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        raise NotADirectoryError(f"{path} is a file, not a folder")
    fs.mkdirs(hadoop_path)
    return str(path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files and directories directly inside ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{folder} does not exist")
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a hidden temporary path and rename it, so readers never see a partial write."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        # Some file systems need an explicit OVERWRITE option to replace an existing file.
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(fs, temp_path, hadoop_path, options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_raw_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a single JSON document in UTF-8."""
    write_bytes(
        spark, path, json.dumps(document, ensure_ascii=False, indent=2).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    return json.loads(read_bytes(spark, path))


def delete_temp_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a temporary directory created by this run. Never pass a user-supplied path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
