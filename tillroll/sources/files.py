"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer options that force the success marker to be written even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class MissingInputError(FileNotFoundError):
    """Raised when a required job input is missing."""


def join_path(folder: str, name: str) -> str:
    """Append ``name`` to a folder path or URI."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents. Does nothing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a success marker."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a success marker."""
    fs, pattern = _get_filesystem_and_path(
        spark, join_path(folder, f"*/{SUCCESS_MARKER}")
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, based on its source files. Does not trigger a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint that changes when a file or folder is overwritten or appended to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    if is_write_complete(spark, path):
        _, hadoop_path = _get_filesystem_and_path(
            spark, join_path(path, SUCCESS_MARKER)
        )
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed at {modified_at}"


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders and overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, creating parent folders and overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, for non-Spark readers and writers."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


class ManagedFolder:
    """A folder created by the current run. These are the only folders that the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._spark = path, spark
        self._file_system, self._location = _get_filesystem_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)

    def move_to(self, path: str) -> None:
        """Rename the folder to ``path`` so that all its files become visible there at once."""
        _, destination = _get_filesystem_and_path(self._spark, path)
        if not self._file_system.rename(self._location, destination):
            raise OSError(f"{self.path} could not be moved to {path}.")
        self.path, self._location = path, destination

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._file_system.deleteOnExit(self._location)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
