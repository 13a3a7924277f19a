"""Direct file access by URI for cases Spark's data sources don't support: one file per row, and range reads."""

import posixpath
import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_BLOCK_BYTES = 8 * 2**20


class _FileSystemCache(dict):
    """File system cache keyed by scheme and authority. It is pickled as empty, so each task opens its own."""

    def __missing__(self, key: tuple[str, str]) -> tuple[fs.FileSystem, str]:
        scheme, authority = key
        self[key] = fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        )
        return self[key]

    def __reduce__(self):
        return type(self), ()


_filesystem_cache = _FileSystemCache()


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to its file system and path."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    filesystem, base_path = _filesystem_cache[scheme, authority]
    return filesystem, base_path.rstrip("/") + path


def from_spark(url: str) -> str:
    """Convert Spark's percent-encoded input file URL to a Hadoop-style URI."""
    return re.sub(r"^([a-z][a-z0-9+.-]*):///", r"\1:/", unquote(url))


def without_wildcards(uri: str) -> str:
    """Escape glob characters so Spark's readers match ``uri`` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", uri)


def describe(uri: str) -> fs.FileInfo:
    """Return the type, size and modification time of the entry at ``uri``."""
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path)


def is_file(uri: str) -> bool:
    """Return whether a file exists at ``uri``."""
    return describe(uri).is_file


def is_folder(uri: str) -> bool:
    """Return whether a folder exists at ``uri``."""
    return describe(uri).type == fs.FileType.Directory


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def read_blocks(uri: str) -> Iterator[bytes]:
    """Yield a file's contents in blocks of up to ``_BLOCK_BYTES``."""
    with open_file(uri) as source:
        yield from iter(partial(source.read, min(source.size(), _BLOCK_BYTES)), b"")


def read_text(uri: str) -> str:
    """Read a small file as text, or return an empty string if it does not exist."""
    return b"".join(read_blocks(uri)).decode() if is_file(uri) else ""


def replace_file(uri: str, blocks: Iterable[bytes]) -> None:
    """Create or overwrite a file via a hidden temporary file, so readers never see a partial write."""
    filesystem, path = locate(uri)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.{uuid4().hex}.partial"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        for block in blocks:
            sink.write(block)
    filesystem.move(temp_path, path)


def list_folder(uri: str, recursive: bool = False) -> dict[str, fs.FileInfo]:
    """Return a folder's files and subfolders, keyed by relative path. A missing folder is treated as empty."""
    filesystem, path = locate(uri)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    return {entry.path[len(path) :].lstrip("/"): entry for entry in entries}


def list_subfolders(uri: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders, excluding hidden ones."""
    return sorted(
        name
        for name, entry in list_folder(uri).items()
        if not (entry.is_file or name.startswith("."))
    )
