"""Files that tasks write and read themselves, on any store pyarrow reaches."""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def write_file(folder: str, name: str, content: bytes) -> str:
    """Write a new file in ``folder`` and return its path. The random part of
    the name keeps a repeated task from touching the first attempt's file."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    stem, dot, suffix = name.partition(".")
    name = f"{stem}-{uuid4().hex}{dot}{suffix}"
    with store.open_output_stream(f"{root}/{name}", compression=None) as out:
        out.write(content)
    return f"{folder}/{name}"


def open_file(path: str) -> pa.NativeFile:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
