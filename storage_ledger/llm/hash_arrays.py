"""Sorted arrays of hashes with numbers, in files that tasks map into memory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs

#: Sums that a file starts with; after them stands the width of its numbers.
HEADER = 8


def packed(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress whole numbers; a list in ascending order takes least."""
    values = np.diff(values, prepend=values.dtype.type(0)) if ascending else values
    planes = np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, ascending: bool = False) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * count, "zstd"), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view("<u8").ravel()
    return np.cumsum(values, dtype=np.uint64) if ascending else values


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(folder)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), parts.path
    return fs.FileSystem.from_uri(folder)


def count_files(folder: str, name: str) -> int:
    """How many arrays ``name`` has in ``folder``."""
    system, path = _file_system(folder)
    return sum(info.base_name.startswith(f"{name}-") for info in system.get_file_info(fs.FileSelector(path)))


@dataclass
class HashArrays:
    """Ascending keys, rows of numbers for them, and ``sums`` over the whole table."""

    keys: np.ndarray
    columns: np.ndarray
    sums: np.ndarray

    def save(self, folder: str, name: str) -> None:
        """Write the file at once, so that a repeated task only replaces it by its equal."""
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        columns = self.columns.astype(np.min_scalar_type(int(self.columns.max(initial=0))))
        header = np.zeros(HEADER + 1)
        header[: len(self.sums)] = self.sums
        header[HEADER] = columns.itemsize
        unfinished = f"{path}/_{uuid.uuid4().hex}"
        with system.open_output_stream(unfinished) as file:
            for part in (header, self.keys.astype("<u8"), columns):
                file.write(np.ascontiguousarray(part).tobytes())
        system.move(unfinished, f"{path}/{name}")

    @classmethod
    def load(cls, folder: str, name: str, columns: int) -> HashArrays:
        """Map a file into memory; on a file system that can't, read it."""
        system, path = _file_system(folder)
        with system.open_input_file(f"{path}/{name}") as file:
            data = file.read_buffer()
        start = 8 * (HEADER + 1)
        header = np.frombuffer(data, "<f8", HEADER + 1)
        width = int(header[HEADER])
        count = (data.size - start) // (8 + width * columns)
        numbers = np.frombuffer(data, f"<u{width}", count * columns, start + 8 * count)
        return cls(np.frombuffer(data, "<u8", count, start), numbers.reshape(columns, count), header[:HEADER])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of each key, 0 for one that isn't there."""
        if not len(self.keys):
            return np.zeros((len(self.columns), len(keys)), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.columns[:, at], 0).astype(np.int64)
