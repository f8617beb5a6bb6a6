"""Shared storage utilities. They use the Hadoop API to support any cluster file system."""

import re
import tempfile
import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_UNIQUE_SUFFIX_LENGTH = 20


def shared_folder(spark: SparkSession) -> str:
    """Give the folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a valid folder or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:_UNIQUE_SUFFIX_LENGTH]}"


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, glob_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    entries = fs.globStatus(glob_path) or []
    return sorted(entries[index].getPath().toString() for index in range(len(entries)))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def is_empty_or_starts_with(spark: SparkSession, path: str, prefix: str) -> bool:
    """Return whether ``path`` is missing, an empty file, or a file starting with ``prefix``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isFile(hadoop_path):
        return not fs.exists(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(len(prefix.encode()))) in (b"", prefix.encode())


def concatenate(spark: SparkSession, sources: Iterable[str], path: str) -> None:
    """Stream the source files in order into ``path``, overwriting any existing content."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    target = hadoop.fs.Path(path)
    with closing(hadoop.fs.FileSystem.newInstance(target.toUri(), hadoop_conf)) as fs:
        # A checksum sidecar would make a local file unreadable after a manual edit.
        fs.setWriteChecksum(False)
        with closing(fs.create(target, True)) as output_stream:
            for source_fs, source in (
                _get_fs_and_path(spark, source) for source in sources
            ):
                with closing(source_fs.open(source)) as input_stream:
                    input_stream.transferTo(output_stream)


class Folder:
    """A folder owned by the current run, or a path inside one.

    ``Folder.fresh`` always generates a unique name and ``/`` only resolves child paths, so moves
    and deletes never affect anything that existed before the run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    @classmethod
    def fresh(
        cls, spark: SparkSession, prefix: str, root: str | None = None
    ) -> "Folder":
        """Generate a unique folder path under ``root``, by default the cluster's shared folder."""
        return cls(
            spark, f"{(root or shared_folder(spark)).rstrip('/')}/{unique_name(prefix)}"
        )

    def __truediv__(self, name: str) -> "Folder":
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not a plain file name")
        return Folder(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def create(self) -> "Folder":
        """Create the folder if it does not exist."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        return self

    def subfolders(self) -> list["Folder"]:
        """List the immediate subfolders."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return [
            self / entry.getPath().getName() for entry in entries if entry.isDirectory()
        ]

    def move_to(self, target: "Folder") -> None:
        """Rename the folder."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        if not fs.rename(hadoop_path, _get_fs_and_path(self._spark, target.path)[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"could not remove {self.path}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path``, for which PySpark has no public API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
