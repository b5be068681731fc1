"""Helpers for directory listings and small control files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and the fully qualified Path for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find_first_data_entry(spark: SparkSession, path: str) -> str | None:
    """Return the name of any entry Spark would read at `path`, or None if there is no data."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return next((name for name in names if not name.startswith(("_", "."))), None)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = _get_file_context(spark, file_system).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_enum = spark._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _get_file_context(spark, file_system).rename(temp_path, hadoop_path, options)


def _get_file_context(spark: SparkSession, file_system):
    file_context = spark._jvm.org.apache.hadoop.fs.FileContext
    return file_context.getFileContext(file_system.getUri(), file_system.getConf())
