"""Files that tasks write and read themselves, on any store pyarrow knows."""

from __future__ import annotations

import pyarrow.fs


def create(folder: str, name: str):
    """A new file in a shared folder, open for writing bytes."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    return store.open_output_stream(f"{path}/{name}")


def read(folder: str, name: str):
    """A stream of the bytes of a file."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    return store.open_input_stream(f"{path}/{name}")
