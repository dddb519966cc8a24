"""Helpers for small metadata files on any file system available to the Spark session."""

import hashlib
import uuid
from collections.abc import Callable
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

EMPTY_NAME = "%"

# File systems limit names to 255 bytes.
_MAX_NAME_LENGTH = 200

# Write options for Parquet, which has its own checksums. On a mounted file system Hadoop would write a
# checksum file next to each file, and without its native library it spawns a process for every file.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def to_file_name(name: str) -> str:
    """Escape a name from the data into a single non-hidden path segment, preventing path traversal.

    Overlong names are shortened to a prefix, hash and suffix. Tables store the original names.
    """
    escaped = quote(name, safe="")
    if escaped.startswith((".", "_")):
        escaped = f"%{ord(escaped[0]):02X}{escaped[1:]}"
    if len(escaped) > _MAX_NAME_LENGTH:
        return f"{escaped[:100]}+{hashlib.sha256(name.encode()).hexdigest()}+{escaped[-16:]}"
    return escaped or EMPTY_NAME


def from_file_name(file_name: str) -> str:
    """Unescape a file name. Shortened names cannot be restored."""
    return "" if file_name == EMPTY_NAME else unquote(file_name)


class HadoopFolder:
    """A folder accessed via the Hadoop FileSystem API with the session's credentials. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._new_path(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(unqualified_path).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def matching(self, glob: str) -> list[str]:
        """Return the sorted full paths that match a Hadoop glob."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(glob)) or []
        )

    def size(self, name: str) -> int:
        return self._fs.getContentSummary(self._child(name)).getLength()

    def modified_at(self, name: str) -> float:
        return self._fs.getFileStatus(self._child(name)).getModificationTime() / 1000

    def touch(self, name: str) -> None:
        """Create or overwrite an empty file. Object stores have no other way to update its modification time."""
        self._fs.create(self._child(name), True).close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file, or raise ``FileExistsError`` if it already exists."""
        try:
            stream = self._fs.create(self._child(name), False)
        except Py4JJavaError as error:
            if self.exists(name):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, or raise ``FileExistsError`` if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def make_for_application(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted on application exit, and return its path."""
        name = self._make_new(prefix)
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def make_removable(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Create a uniquely named folder, and return its path and a callback that deletes it."""
        name = self._make_new(prefix)
        return f"{self.path}/{name}", lambda: self._fs.delete(self._child(name), True)

    def _make_new(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        return name

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")
