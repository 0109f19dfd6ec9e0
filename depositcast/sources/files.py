"""File helpers built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Parquet footer key for Spark's own schema, which overrides the Parquet schema on read.
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the path as Spark reports it: absolute, with a scheme and no trailing slash."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(path).toString().rstrip("/")


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def read_footer_schema(spark: SparkSession, folder: str) -> str | None:
    """Return the Parquet footer schema of a folder's first file as a string, or None if unavailable.

    Spark infers the folder's schema from the same footer, but launches a job to read it.
    """
    file_system, path = _get_filesystem_and_path(spark, folder)
    status_by_name = {
        status.getPath().getName(): status for status in file_system.listStatus(path)
    }
    visible_names = [name for name in status_by_name if not name.startswith(("_", "."))]
    if not visible_names:
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    first_file = parquet.util.HadoopInputFile.fromStatus(
        status_by_name[min(visible_names)], hadoop_conf
    )
    try:
        with closing(parquet.ParquetFileReader.open(first_file)) as reader:
            footer = reader.getFileMetaData()
    except Py4JJavaError:
        return None
    return f"{footer.getSchema()}{footer.getKeyValueMetaData().get(_SPARK_SCHEMA_KEY)}"


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Move a folder within the same file system. The target must not already exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    _, target_path = _get_filesystem_and_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(path, target_path):
        raise OSError(f"{folder} could not be moved to {target}")


def _get_filesystem_and_path(spark: SparkSession, path_str: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(path_str)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
