"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace


@dataclass(frozen=True)
class Folder:
    """A path on the Hadoop file system identified by its URI scheme."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._location)

    def require(self) -> Folder:
        """Return this path if it exists, otherwise raise FileNotFoundError."""
        if not self.exists():
            raise FileNotFoundError(f"input not found: {self.path}")
        return self

    def require_replaceable(self, prefix: str) -> None:
        """Raise FileExistsError if this path holds data other than prior output named `prefix*`.

        Spark's overwrite mode clears the destination, so this guards against a mistyped path.
        """
        if not self.exists():
            return
        is_file = self._file_system.getFileStatus(self._location).isFile()
        if is_file or len(self._matches("[^_.]*")) > len(self._matches(f"{prefix}*")):
            raise FileExistsError(
                f"not replacing {self.path}: it is not an earlier output"
            )

    def require_apart(self, *input_paths: str) -> None:
        """Raise ValueError if this destination equals, contains or is inside any input path."""
        for path in input_paths:
            shorter, longer = sorted(
                (self._address, Folder(self.spark, path)._address), key=len
            )
            if longer.startswith(shorter):
                raise ValueError(
                    f"not writing to {self.path}: it overlaps the input {path}"
                )

    def require_unread(self, df: DataFrame) -> None:
        """Raise ValueError if `df` reads any files under this destination."""
        destination_uri = (
            self._file_system.makeQualified(self._location).toUri().toString()
        )
        is_inside = col("path").startswith(strip_scheme(lit(f"{destination_uri}/")))
        if conflict := list_input_files(df).filter(is_inside).first():
            raise ValueError(
                f"not writing to {self.path}: it overlaps the input {conflict.path}"
            )

    def fingerprint(self) -> tuple:
        """Return the URI, modification time, size and file count, for change detection."""
        mtime = (
            self.require()
            ._file_system.getFileStatus(self._location)
            .getModificationTime()
        )
        summary = self._file_system.getContentSummary(self._location)
        return self._address, mtime, summary.getLength(), summary.getFileCount()

    def children(self, prefix: str) -> list[str]:
        """List direct child names that start with `prefix`. Empty if the folder does not exist."""
        return [entry.getPath().getName() for entry in self._matches(f"{prefix}*")]

    def has_child(self, prefix: str) -> bool:
        """Return whether any direct child's name starts with `prefix`."""
        return len(self._matches(f"{prefix}*")) > 0

    def data_files(self) -> Iterator[str]:
        """Lazily yield the names of the files that Spark would read, recursing into subfolders."""
        entries = self._file_system.listStatusIterator(self._location)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if not name.startswith(("_", ".")):
                yield from (self / name).data_files() if entry.isDirectory() else [name]

    def hidden_files(self, pattern: str) -> list[str]:
        """Recursively list the URIs of matching files that Spark skips as hidden."""
        uris, folder_glob = [], ""
        while len(self._matches(f"{folder_glob}*")):
            hidden_entries = self._matches(f"{folder_glob}[_.]{pattern}")
            uris += [entry.getPath().toUri().toString() for entry in hidden_entries]
            folder_glob += "[^_.]*/"
        return uris

    def mark(self, name: str, text: str = "") -> None:
        """Write a small marker or metadata file in this folder, empty by default."""
        stream = self._file_system.create((self / name)._location, True)
        stream.write(text.encode())
        stream.close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _matches(self, pattern: str) -> Sequence:
        escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path.rstrip("/"))
        matches = self._file_system.globStatus(
            Folder(self.spark, f"{escaped}/{pattern}")._location
        )
        return () if matches is None else matches

    @cached_property
    def _address(self) -> str:
        return (
            self._file_system.makeQualified(self._location).toString().rstrip("/") + "/"
        )

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Folder):
    """A folder created by this application. No other folders are ever deleted."""

    @classmethod
    def make(cls, parent: Folder, prefix: str) -> TemporaryFolder:
        """Create an empty, uniquely named folder under `parent`."""
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        folder._file_system.mkdirs(folder._location)
        return folder

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file in Spark's listing for `df`, including empty files."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).select(strip_scheme("value").alias("path"))


def strip_scheme(uri: Column | str) -> Column:
    """Normalize a URI by removing its scheme, since Spark may return `file:/` or `file:///`."""
    return regexp_replace(uri, r"^\w+:/+", "/")
