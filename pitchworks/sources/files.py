"""File utilities and JSON metadata storage for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`. PySpark has no wrapper for either."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of `path`."""
    fs, folder = _locate(spark, path)
    statuses = fs.listStatus(folder)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def read_first_bytes(spark: SparkSession, url: str, max_bytes: int) -> bytes:
    """Read the first `max_bytes` of a file from `DataFrame.inputFiles`. Return empty bytes if it is compressed."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(url)
    )
    if getattr(spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory")(
        hadoop_conf
    ).getCodec(hadoop_path):
        return b""
    stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders that the caller wrote during this run."""
    fs, folder = _locate(spark, path)
    fs.delete(folder, True)


class JsonRecordStore:
    """A write-once store of small, named JSON records in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._folder = _locate(spark, path)

    def _path(self, name: str):
        return self._folder.suffix(f"/{name}.json")

    def has(self, name: str) -> bool:
        """Return whether the named record exists."""
        return self._files.exists(self._path(name))

    def read(self, name: str) -> dict:
        """Read and parse the named record."""
        stream = self._files.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, name: str, content: dict) -> None:
        """Write a record atomically. Raise FileExistsError if the name already exists."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise FileExistsError(
                f"Another job has written {self._path(name).toString()}"
            )

    def last_number(self, prefix: str, lower_bound: int = 0) -> int:
        """Return the highest sequence number of the records `prefix`-1, `prefix`-2, ..., assuming no gaps."""
        latest, step = lower_bound, 1
        while step:
            if self.has(f"{prefix}-{latest + step}"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest
