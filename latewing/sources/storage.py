"""Utilities for folders and small files on shared cluster storage.

Paths go through the Hadoop FileSystem API, so ``hdfs://`` and object-store URIs work like local
paths. Caller-supplied paths are never deleted: replaced output is moved to a sibling backup folder.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

join = posixpath.join

# Backup folder for replaced output. Spark's readers skip names with a leading underscore.
REPLACED_FOLDER = "_replaced"

_SCRATCH_PARENT: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="latewing-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a file name that is unique across attempts and runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new folder path on shared storage."""
    return output_dir or join(
        get_shared_folder(spark), generate_unique_name("latewing-output")
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that all readers resolve it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_fs_and_path(
        spark, join(posixpath.dirname(path), generate_unique_name("_draft"))
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or folder to a path that does not exist yet."""
    copy_args = *_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target)
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    conf = spark._jsc.hadoopConfiguration()
    if not file_util.copy(*copy_args, False, conf):
        raise OSError(f"Could not create {target}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a temporary path to write to, and rename it to ``path`` on success.

    A failed write leaves ``path`` unchanged. Any previous version is moved to the sibling
    ``REPLACED_FOLDER``, where it is retained until its owner deletes it.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    temp_path = join(parent, generate_unique_name("_draft"))
    try:
        yield temp_path
        if fs.exists(hadoop_path):
            _, backup_path = _get_fs_and_path(
                spark, join(parent, REPLACED_FOLDER, generate_unique_name(name))
            )
            fs.mkdirs(backup_path.getParent())
            if not fs.rename(hadoop_path, backup_path):
                raise OSError(f"Could not set {path} aside")
        if not fs.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path):
            raise OSError(f"Could not create {path}")
    finally:
        fs.delete(_get_fs_and_path(spark, temp_path)[1], True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    folder = join(
        _SCRATCH_PARENT.get() or get_shared_folder(spark),
        generate_unique_name("latewing-scratch"),
    )
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch folder that is deleted when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the context."""
    with temporary_folder(spark) as folder:
        token = _SCRATCH_PARENT.set(folder)
        try:
            yield
        finally:
            _SCRATCH_PARENT.reset(token)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
