"""Files that tasks write and read themselves, in a folder that the whole cluster shares.

Paths are URIs of any store that pyarrow knows (file, hdfs, s3, gs). A task writes under a name
of its own and reports the name in its output rows, so that a repeated or abandoned attempt
leaves at most a file that nobody refers to.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def fresh_name(folder: str, stem: str, suffix: str) -> str:
    """A name in ``folder`` that no other attempt uses; the folder is made where it is missing."""
    store, at = located(folder)
    store.create_dir(at, recursive=True)
    return f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"


def write_file(path: str, content: bytes) -> None:
    store, at = located(path)
    with store.open_output_stream(at, compression=None) as out:
        out.write(content)


def open_file(path: str):
    """A seekable binary file."""
    store, at = located(path)
    return store.open_input_file(at)
