"""Helpers for small files on any Hadoop-compatible file system (local, HDFS, object stores)."""

from datetime import datetime, timedelta
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # Skip local checksum files: a file and its checksum cannot be replaced together atomically.
    return (fs.getRawFileSystem() if fs.getScheme() == "file" else fs), hadoop_path


def safe_name(text: str) -> str:
    """Percent-encode text as a single path segment that Spark will not treat as a hidden file."""
    if not text:
        raise ValueError("a name must not be empty")
    name = quote(text, safe="")
    return f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return a file's modification time as a naive UTC datetime."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    since_epoch = timedelta(
        milliseconds=fs.getFileStatus(hadoop_path).getModificationTime()
    )
    return datetime(1970, 1, 1) + since_epoch


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last :func:`glob_paths` match, if any, without fetching the rest from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A newly created, uniquely named directory. These are the only directories ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        fs, self._location = _get_fs_and_path(spark, f"{parent}/tillroll-{uuid4().hex}")
        fs.mkdirs(self._location)
        self._system = self._location.getFileSystem(fs.getConf())
        self.path = fs.makeQualified(self._location).toString()

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._location, True)

    def remove_child(self, name: str) -> None:
        """Recursively delete an immediate subdirectory."""
        if "/" in name or not name.strip("."):
            raise ValueError(f"{name!r} is not the name of something in {self.path}")
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see a partial write."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers never see a partial write."""
    staged_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, staged_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move_into_place(spark, staged_path, path)


def move_into_place(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to ``path``, overwriting any existing file."""
    fs, target = _get_fs_and_path(spark, path)
    source = _get_hadoop_class(spark, "Path")(draft)
    if fs.getUri().getScheme() == "file" or not fs.exists(target):
        if not fs.rename(source, target):
            raise OSError(f"could not rename {draft} to {path}")
        return
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    context.rename(source, target, rename_options)
