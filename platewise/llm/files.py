"""Files that tasks write and read themselves, on any file system that pyarrow opens.

A task that is repeated writes a new file under a new name; only the files named in the
written list of results count, so lost executors and repeated tasks leave no half files.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

import numpy as np
import pyarrow.fs as pafs


def create(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file in ``folder`` and its address."""
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = pafs.FileSystem.from_uri(address)
    system.create_dir(folder_of(path), recursive=True)
    return address, system.open_output_stream(path)


def folder_of(path: str) -> str:
    return path.rsplit("/", 1)[0]


def read_stream(address: str) -> BinaryIO:
    system, path = pafs.FileSystem.from_uri(address)
    return system.open_input_stream(path)


def mapped(address: str, dtype: str) -> np.ndarray:
    """A file as an array: memory-mapped where the file system allows it, else read whole."""
    system, path = pafs.FileSystem.from_uri(address)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if system.get_file_info(path).size else np.empty(0, dtype)
    with system.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)
