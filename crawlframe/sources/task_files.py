"""File access from inside Python tasks, which have no Hadoop client of their own."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(//[^/]*)?(.*)", re.DOTALL)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, authority, path = (
        match.groups()
        if (match := _URI_PATTERN.fullmatch(uri))
        else ("file", None, uri)
    )
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return filesystem, root.rstrip("/") + path


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as a raw byte stream, with no decompression regardless of its extension."""
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_stream(path, compression=None)


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random access. Local or mounted files are memory-mapped for zero-copy reads."""
    filesystem, path = resolve_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def file_exists(uri: str) -> bool:
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(path).is_file


def list_folder(uri: str) -> list[fs.FileInfo]:
    """List a folder non-recursively. Return an empty list if it does not exist."""
    filesystem, path = resolve_uri(uri)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed task leaves no partial archive at ``uri``."""
    filesystem, path = resolve_uri(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)
