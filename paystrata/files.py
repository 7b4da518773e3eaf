"""File system operations missing from the DataFrame API. They work on any storage that Spark can read."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jvm_path) or ()]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether a glob pattern matches any path, without fetching the matches from the JVM."""
    fs, jvm_path = hadoop_path(spark, pattern)
    return bool(fs.globStatus(jvm_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.createNewFile(jvm_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def find_recursive(spark: SparkSession, directory: str, name_pattern: str) -> list[str]:
    """Recursively list the paths whose names match a glob pattern. Hidden subdirectories are not searched."""
    matches = []
    while glob_exists(spark, f"{directory}/*"):
        matches += glob_paths(spark, f"{directory}/{name_pattern}")
        directory += "/[^_.]*"
    return matches
