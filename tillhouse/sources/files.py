"""Path utilities for any file system accessible through the Hadoop FileSystem API.

The library only deletes data written by the current process. Other obsolete files are reported
and left for the storage administrator to clean up.
"""

import json
import re
from datetime import datetime, timezone
from functools import cached_property
from itertools import accumulate
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import instr, lit, replace, substr, url_decode, when

_SPARK_OUTPUT_PATTERN = re.compile(
    r"_SUCCESS|part-\d+-[0-9a-f-]{36}[.-]c\d+\b.*\.parquet"
)

# Directories created by the current process.
_MADE: set[str] = set()


class Location:
    """A file or directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def relative(self, uri: Column) -> Column:
        """Convert a Spark file URI to a path relative to this location, URL-decoding only when needed."""
        base_uri = self.qualified()
        base_path = base_uri.partition(urlsplit(base_uri).netloc or ":")[2]
        decoded_uri = url_decode(replace(uri, lit("+"), lit("%2B")))
        decoded_suffix = substr(
            decoded_uri, instr(decoded_uri, base_path) + len(base_path) + 1
        )
        # Slice by byte offset to avoid counting the characters of the same prefix in every row.
        raw_suffix = substr(uri.cast("binary"), lit(len(base_uri.encode()) + 2)).cast(
            "string"
        )
        return when(
            uri.startswith(f"{base_uri}/") & ~raw_suffix.contains("%"), raw_suffix
        ).otherwise(decoded_suffix)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified(self) -> datetime:
        """Return the modification time. For a directory, this is when an entry was last added or removed."""
        millis = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def names(self, hidden: bool = False) -> list[str]:
        """List entry names in sorted order. Entries that Spark ignores are included only if ``hidden`` is set."""
        if not self._file_system.isDirectory(self._hadoop_path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the other matches from the JVM."""
        entries = self._file_system.globStatus((self / pattern)._hadoop_path)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def fresh(self, prefix: str) -> "Location":
        """Return a unique subdirectory path, registered as owned by this process so that it can be deleted later."""
        child = self / f"{prefix}{uuid4().hex}"
        _MADE.add(child.qualified())
        return child

    def is_own(self) -> bool:
        """Return whether this process created the directory or one of its ancestors."""
        return not _MADE.isdisjoint(
            accumulate(self.qualified().split("/"), "{}/{}".format)
        )

    def remove_if_own(self) -> bool:
        """Delete a directory owned by this process, keeping non-Spark files. Return whether it was fully removed."""
        return self.is_own() and self._remove_output()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(
                f"cannot move {self.path} to {target.path}; is another writer at work?"
            )
        if self.qualified() in _MADE:
            _MADE.add(target.qualified())

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file to this directory."""
        temp_file = self / f"_draft-{uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _remove_output(self) -> bool:
        is_empty = True
        for name in self.names(hidden=True):
            if _SPARK_OUTPUT_PATTERN.fullmatch(name):
                self._file_system.delete((self / name)._hadoop_path, False)
            else:
                is_empty &= (
                    not (self / name).is_file() and (self / name)._remove_output()
                )
        if is_empty:
            self._file_system.delete(self._hadoop_path, False)
            _MADE.discard(self.qualified())
        return is_empty


class Journal:
    """An append-only log of immutable JSON records in a directory, numbered from 1 and written atomically."""

    def __init__(self, location: Location):
        self.location = location

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if the journal is empty."""
        name = self.location.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def read(self, sequence_number: int) -> dict:
        """Read the record with the given sequence number."""
        return json.loads((self.location / _record_name(sequence_number)).read_text())

    def written(self, sequence_number: int) -> datetime:
        """Return the time at which a record was written."""
        return (self.location / _record_name(sequence_number)).modified()

    def last(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        sequence_number = self.last_number()
        return self.read(sequence_number) if sequence_number else None

    def add(self, record: dict, sequence_number: int | None = None) -> None:
        """Append a record. If ``sequence_number`` is given, fail if another writer has already used it."""
        self.location.publish_text(
            _record_name(sequence_number or self.last_number() + 1), json.dumps(record)
        )


def _record_name(sequence_number: int) -> str:
    return f"{sequence_number:012d}.json"
