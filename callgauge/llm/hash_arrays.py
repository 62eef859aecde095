"""Tables of 64-bit hashes and numbers as sorted arrays in files that workers map into memory.

Tasks write the files straight to the session's shared folder, one per slice of the hash
range, and tasks read them from there; nothing passes through the driver.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.session import job_dir


def make_folder(spark: SparkSession, name: str, parts: list[str]) -> str:
    """A new folder with sub-folders in the shared folder."""
    folder = job_dir(spark, f"{name}-{uuid.uuid4().hex}")
    files, path = pyarrow.fs.FileSystem.from_uri(folder)
    for part in parts:
        files.create_dir(f"{path}/{part}")
    return folder


def leading_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of each key."""
    return keys >> np.uint64(64 - bits) if bits else np.zeros(len(keys), np.uint64)


def store_arrays(uri: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write arrays one after the other; a file appears whole or not at all, and a repeated task writes the same."""
    files, path = pyarrow.fs.FileSystem.from_uri(uri)
    own = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        for x in arrays:
            out.write(np.ascontiguousarray(x).tobytes())
    files.move(own, f"{path}/{name}")


def store_table(rows: DataFrame, uri: str, bits: int, kinds: list[type]) -> int:
    """Store ``rows``, a column ``key`` of different numbers and one column per kind, in 2**bits slices; gives their number."""
    columns = [c for c in rows.columns if c != "key"]

    def run(part, group):
        keys = group["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        store_arrays(uri, f"{part[0].as_py():08d}", [keys[order], *(group[c].to_numpy()[order].astype(kind) for c, kind in zip(columns, kinds))])
        return pa.table({"n": pa.array([len(keys)], pa.int64())})

    part = F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)
    return rows.withColumn("slice", part).groupBy("slice").applyInArrow(run, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


class SortedArrays:
    """The slices of a stored table, mapped into memory: sorted keys, then the value columns."""

    def __init__(self, uri: str, bits: int, kinds: list[type]):
        files, path = pyarrow.fs.FileSystem.from_uri(uri)
        self.bits, self.kinds, self.slices = bits, kinds, {}
        width = 8 + sum(np.dtype(k).itemsize for k in kinds)
        for info in files.get_file_info(pyarrow.fs.FileSelector(path)):
            if info.base_name.startswith("."):
                continue
            if isinstance(files, pyarrow.fs.LocalFileSystem):
                raw = np.memmap(info.path, np.uint8, "r")
            else:
                with tempfile.TemporaryFile() as own, files.open_input_stream(info.path) as stored:
                    while part := stored.read(1 << 24):
                        own.write(part)
                    own.flush()
                    raw = np.memmap(own, np.uint8, "r")
            n, columns, at = len(raw) // width, [], 0
            for kind in (np.uint64, *kinds):
                size = n * np.dtype(kind).itemsize
                columns.append(raw[at : at + size].view(kind))
                at += size
            self.slices[int(info.base_name)] = columns

    def find(self, keys: np.ndarray) -> list[np.ndarray]:
        """The values of each key; zero for keys that aren't stored."""
        out = [np.zeros(len(keys), kind) for kind in self.kinds]
        order = np.argsort(keys)
        keys = keys[order]
        slices, bounds = np.unique(leading_bits(keys, self.bits), return_index=True)
        for k, a, b in zip(slices.tolist(), bounds.tolist(), [*bounds[1:].tolist(), len(keys)]):
            if k in self.slices:
                stored, *columns = self.slices[k]
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                hit = np.flatnonzero(stored[at] == keys[a:b])
                for values, column in zip(out, columns):
                    values[order[a + hit]] = column[at[hit]]
        return out
