"""Path utilities backed by the same Hadoop file systems that Spark reads and writes."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, escaped URI that resolves to the same location on every machine."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped form of ``path``, including its file system scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a folder and their total size in bytes."""
    file_system, jvm_path = hadoop_path(spark, folder)
    summary = file_system.getContentSummary(jvm_path)
    return summary.getFileCount(), summary.getLength()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is missing, so that a mistyped path is not treated as empty input."""
    if not exists(spark, path):
        raise FileNotFoundError(path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder at ``path`` if it does not exist, and return ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)
    return path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children. Intended for small listings, such as an output's versions."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path) or not (
        statuses := file_system.listStatus(jvm_path)
    ):
        return []
    # Formatting all paths as {a,b} takes one JVM call, whereas fetching the names individually takes several per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    parent = paths[0].getParent().toString().rstrip("/")
    return f",{joined_paths[1:-1]}".split(f",{parent}/")[1:]
