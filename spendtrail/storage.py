"""File system utilities built on Spark's Hadoop FileSystem client, so they support any path Spark can read."""

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the directory `path` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to `new_path`, which must be on the same file system and must not exist."""
    file_system, source_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(source_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to the file at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match the glob `pattern`."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, glob_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    ]


def is_input_folder(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of `df` is under `folder`."""
    if not exists(df.sparkSession, folder):
        return False
    prefix = f"{qualify_path(df.sparkSession, folder)}/"
    return any(
        unquote(file).replace(":///", ":/", 1).startswith(prefix)
        for file in df.inputFiles()
    )


def fits_broadcast_threshold(spark: SparkSession, folder: str) -> bool:
    """Whether the files in `folder` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    threshold_bytes = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    return file_system.getContentSummary(hadoop_path).getLength() <= threshold_bytes


class OwnedFolder:
    """A directory created by the current run, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._file_system, self._made = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._made):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._made)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)


class TemporaryFolder(OwnedFolder):
    """A uniquely named directory that is deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{prefix}_{uuid.uuid4().hex}")
        self._file_system.deleteOnExit(self._made)

    def hand_over(self, name: str, target_path: str) -> bool:
        """Move the entry `name` to a new path on the same file system. Return False if the entry does not exist."""
        if not exists(self._spark, f"{self.path}/{name}"):
            return False
        rename(self._spark, f"{self.path}/{name}", target_path)
        return True
