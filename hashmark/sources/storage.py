"""Directory operations on any Spark-supported file system, using the Hadoop API as PySpark has no equivalent."""

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


def list_subdirs(spark: SparkSession, dir_path: str, prefix: str = "") -> list[str]:
    """List non-hidden subdirectory names starting with ``prefix``, sorted; empty if ``dir_path`` is not a directory."""
    fs, path = _get_filesystem_and_path(spark, dir_path)
    if not fs.isDirectory(path):
        return []
    entries = fs.listStatus(path, _get_hadoop_class(spark, "GlobFilter")(f"{prefix}*"))
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_dir(spark: SparkSession, dir_path: str) -> None:
    fs, path = _get_filesystem_and_path(spark, dir_path)
    if not fs.mkdirs(path):
        raise OSError(f"can't create {dir_path}")


class OwnedDirectories:
    """Tracks the directories created by this run and restricts deletion to them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._created: set[str] = set()

    def create(self, dir_path: str) -> None:
        """Create and track a directory. A pre-existing directory is not marked as owned."""
        fs, path = _get_filesystem_and_path(self.spark, dir_path)
        if not fs.exists(path):
            make_dir(self.spark, dir_path)
            self._created.add(dir_path)

    def remove(self, dir_path: str) -> None:
        """Recursively delete a directory if this run created it; otherwise do nothing."""
        if dir_path in self._created:
            fs, path = _get_filesystem_and_path(self.spark, dir_path)
            fs.delete(path, True)
            self._created.remove(dir_path)


def _get_filesystem_and_path(spark: SparkSession, dir_path: str) -> tuple:
    path = _get_hadoop_class(spark, "Path")(dir_path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
