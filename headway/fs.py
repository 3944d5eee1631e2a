"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Join the paths in the JVM to avoid several Py4J calls per entry on large listings.
    entries = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(entries).mkString("\n")
    )
    return [entry.rpartition("/")[2] for entry in listing.splitlines()]


def read_text(spark: SparkSession, file: str) -> str:
    """Return the content of a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a small file. Fails if the file already exists."""
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if the file already exists."""
    write_bytes(spark, file, text.encode())


def fingerprint_path(spark: SparkSession, location: str) -> str:
    """Fingerprint a file or directory by each data file's path, size and modification time, without reading data."""
    fs, path = _resolve_hadoop_path(spark, location)
    status = fs.getFileStatus(path)
    if status.isFile():
        return f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}"
    files_df = spark.read.load(location, format="binaryFile", recursiveFileLookup=True)
    coalesced_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
    return str(
        coalesced_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).collect()[0][0]
    )


def make_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subdirectory of `parent`. The subdirectory is deleted when the application exits."""
    session_dir = f"{parent.rstrip('/')}/headway-{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, session_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return session_dir
