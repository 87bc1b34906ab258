"""File and directory operations using the Hadoop ``FileSystem`` configured for each path."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a directory. False for files, glob patterns and missing paths."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system."""
    return resolve(spark, path)[0].getUri().getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, dir_path = resolve(spark, folder)
    if not file_system.exists(dir_path):
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(dir_path)
    )
    if len(paths) == 0:
        return []
    # Fetch as one string, "{path,path}", because a Py4J call per entry is slow for large listings.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return a file's last modification time, in epoch seconds."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime() / 1000


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, dir_path = resolve(spark, folder)
    file_system.mkdirs(dir_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic even on object stores, as no data is written."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    file_system, src_path = resolve(spark, source)
    dst_path = resolve(spark, destination)[1]
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {destination}")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
