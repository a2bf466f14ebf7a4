"""Intermediate tables and files of arrays in the folder that all executors share."""

from __future__ import annotations

import tempfile

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from telcolake.sources.work import run_folder


def work_folder(spark: SparkSession) -> str:
    """A new folder name below the session's shared checkpoint folder.

    Tables left there are scratch data: keep them until the results that read them are
    written.
    """
    return run_folder(spark, "texts")


def saved(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table below `folder` and read it back, which cuts its lineage."""
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The storage that a path or URI lies in, and the path there."""
    scheme, _, rest = path.rpartition(":")
    return fs.FileSystem.from_uri(path if scheme not in ("", "file") else "file:///" + rest.lstrip("/"))


def write_arrays(file: str, arrays: dict[str, np.ndarray]) -> None:
    """Write a directory of names, types and lengths, then each array at a multiple of 8 bytes."""
    system, path = file_system(file)
    system.create_dir(path.rpartition("/")[0])
    head = ";".join(f"{k},{v.dtype.str},{len(v)}" for k, v in arrays.items()).encode()
    with system.open_output_stream(path) as out:
        out.write(len(head).to_bytes(8, "little") + head + bytes(-len(head) % 8))
        for v in arrays.values():
            out.write(v.tobytes() + bytes(-v.nbytes % 8))


def mapped(file: str) -> dict[str, np.ndarray]:
    """Map the arrays of a file into memory; one in remote storage is copied first."""
    system, path = file_system(file)
    if system.type_name == "local":
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:  # gone once unmapped
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    size = int(data[:8].view("<i8")[0])
    at, arrays = 8 + size + -size % 8, {}
    for entry in data[8 : 8 + size].tobytes().decode().split(";"):
        name, kind, n = entry.split(",")
        width = np.dtype(kind).itemsize * int(n)
        arrays[name] = data[at : at + width].view(kind)
        at += width + -width % 8
    return arrays
