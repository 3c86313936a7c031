"""Utilities for folders and small control files on any file system that Spark supports.

All operations use the Hadoop FileSystem API, so a path may be local, on HDFS or in an object
store. Existing files are never overwritten, and only paths created by this process are deleted.
"""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Glob matching names that Spark does not treat as hidden.
VISIBLE_FILE_GLOB = "[^_.]*"

# Paths returned by `allocate_temp_folder`. Only these folders may be deleted.
_managed_folders: set[str] = set()


def join(folder: str, *parts: str) -> str:
    """Join path segments onto a folder, with or without a trailing slash."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, join(folder, pattern))
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is the same on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _list_file_statuses(spark: SparkSession, path: str):
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        _glob_status(spark, path, VISIBLE_FILE_GLOB)
        if status.isDirectory()
        else [status]
    )


def list_file_sizes(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Yield the absolute path and size in bytes of a file, or of each visible file in a folder."""
    return (
        (status.getPath().toString(), status.getLen())
        for status in _list_file_statuses(spark, path)
    )


def changed_at(spark: SparkSession, path: str) -> int:
    """Return the latest modification time (epoch ms) of a file or a folder's visible entries."""
    return max(
        (status.getModificationTime() for status in _list_file_statuses(spark, path)),
        default=0,
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a short hash of the name, size and modification time of a file or a folder's files."""
    file_metadata = [
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in _list_file_statuses(spark, path)
    ]
    return hashlib.sha256(repr(file_metadata).encode()).hexdigest()[:16]


def names(
    spark: SparkSession, folder: str, pattern: str = VISIBLE_FILE_GLOB
) -> list[str]:
    """Return the sorted names in a folder that match a glob, excluding hidden ones by default.

    A multi-level glob returns relative paths of the same depth.
    """
    return [
        _relative_path(status, pattern)
        for status in _glob_status(spark, folder, pattern)
    ]


def list_subfolders(
    spark: SparkSession, folder: str, pattern: str = VISIBLE_FILE_GLOB
) -> list[str]:
    """Like `names`, but return only folders."""
    statuses = _glob_status(spark, folder, pattern)
    return [
        _relative_path(status, pattern) for status in statuses if status.isDirectory()
    ]


def _relative_path(status, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])


def last_name(
    spark: SparkSession, folder: str, pattern: str = VISIBLE_FILE_GLOB
) -> str | None:
    """Return the lexicographically last name in a folder that matches a glob, or None."""
    statuses = _glob_status(spark, folder, pattern)
    return statuses[-1].getPath().getName() if len(statuses) else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a file or a folder's first non-empty file, decompressing if needed."""
    non_empty_file = next(
        (file_path for file_path, size in list_file_sizes(spark, path) if size), None
    )
    if non_empty_file is None:
        return None
    fs, hadoop_path = _get_fs_and_path(spark, non_empty_file)
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        decompressed = codec.createInputStream(stream) if codec else stream
        reader = _get_jvm_class(spark, "java.io.InputStreamReader")(
            decompressed, "UTF-8"
        )
        return _get_jvm_class(spark, "java.io.BufferedReader")(reader).readLine()
    finally:
        stream.close()


def create_text_atomic(
    spark: SparkSession, folder: str, name: str, content: str
) -> None:
    """Atomically create a small control file, failing if it already exists.

    Only one concurrent writer succeeds on mounted file systems and wherever rename is atomic.
    """
    fs, target = _get_fs_and_path(spark, join(folder, name))
    _, temp_path = _get_fs_and_path(spark, join(folder, f".draft-{uuid4().hex}"))
    if fs.getUri().getScheme() == "file":
        _create_via_hard_link(Path(temp_path.toUri().getPath()), name, content)
        return
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        fs.delete(temp_path, False)
        error_type = FileExistsError if fs.exists(target) else OSError
        raise error_type(f"Could not create {join(folder, name)}")


def _create_via_hard_link(temp_path: Path, name: str, content: str) -> None:
    """Create a file via a hard link, which, unlike a local rename, fails if the target exists."""
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes(content.encode())
    try:
        temp_path.with_name(name).hardlink_to(temp_path)
    finally:
        temp_path.unlink()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. This is a no-op if the target exists or the source is missing."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.exists(source_path):
        return
    fs.mkdirs(target_path.getParent())
    try:
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}")
    except (OSError, Py4JJavaError):
        if fs.exists(source_path):
            raise


def allocate_temp_folder(parent: str) -> str:
    """Return a unique path under `parent` that can later be passed to `delete_temp_folder`."""
    folder = join(parent, uuid4().hex)
    _managed_folders.add(folder)
    return folder


def delete_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder from `allocate_temp_folder`. Any other path is rejected."""
    if folder not in _managed_folders:
        raise PermissionError(f"{folder} was not made by this process")
    _managed_folders.remove(folder)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a path from `allocate_temp_folder` and delete it on exit."""
    folder = allocate_temp_folder(parent)
    try:
        yield folder
    finally:
        delete_temp_folder(spark, folder)
