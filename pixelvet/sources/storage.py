"""Small-file I/O and directory listings through the Spark session's Hadoop file systems."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path resolved the same way as paths passed to Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_local = self._system.getUri().getScheme() == "file"
        if self._is_local:
            # Skip checksum sidecar files so that a file can be replaced atomically and edited by hand.
            self._system = self._system.getRawFileSystem()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def address(self) -> str:
        """Return the URI, qualified with the session's default file system and working directory."""
        return self._system.makeQualified(self._handle).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. A file overwrites any existing file at ``target``."""
        if not self._is_local and target.exists():
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            context.rename(self._handle, target._handle, options)
        elif not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not rename {self.path} to {target.path}.")

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(f"No such file: {self.path}")
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        folder, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{folder or '.'}/.{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._handle)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, document: Any) -> None:
        self.write_text(
            json.dumps(document, indent=2, ensure_ascii=False, allow_nan=False) + "\n"
        )
