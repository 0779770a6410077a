"""Binary file I/O on shared storage, for formats that Spark has no writer for.

Each task attempt writes to a unique file name and emits that name as a row. Only rows from attempts that Spark
commits reach a manifest or index, so files left by failed or duplicate attempts are never read.
"""

import posixpath
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, so that executors do not treat the path as local."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def upload(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a new, small file from the driver and return its URI."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return qualify_path(spark, path)


def attempt_file_name(file_number: int) -> str:
    """Return a unique file name for the current task attempt. Names sort by partition id, then ``file_number``."""
    return f"{TaskContext.get().partitionId():07d}-{file_number:07d}-{uuid4().hex[:12]}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing on an executor."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file on an executor for random access with ``read_at(length, offset)``."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def read_bytes(uri: str) -> bytes:
    """Read a small file into memory."""
    with open_random_access(uri) as file:
        return file.read()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
