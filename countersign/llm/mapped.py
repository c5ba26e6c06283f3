"""Lookup tables of sorted hash arrays, written to shared storage by tasks and memory-mapped by workers."""

import os
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from countersign.llm.arrays import find_sorted
from countersign.llm.shuffles import assign_buckets, runs

Shard = dict[str, np.ndarray]


@dataclass(frozen=True)
class ShardedHashTable:
    """A table partitioned into ``shards`` hash ranges; ``paths`` maps each non-empty shard to its file.

    Memory-mapped pages live in the OS page cache, so workers on the same machine share one copy, and a table
    may be larger than the available memory.
    """

    shards: int
    paths: Mapping[int, str]
    _mapped: dict[int, Shard] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def find(self, keys: np.ndarray) -> Iterator[tuple[Shard, np.ndarray, np.ndarray]]:
        """Look up sorted keys. Yield each shard's arrays and the matches' indices in ``keys`` and in the shard."""
        for shard_id, key_slice in runs(assign_buckets(keys, self.shards)):
            if shard_id in self.paths:
                if shard_id not in self._mapped:
                    self._mapped[shard_id] = _memory_map_shard(self.paths[shard_id])
                matched, positions = find_sorted(
                    self._mapped[shard_id]["keys"], keys[key_slice]
                )
                yield self._mapped[shard_id], matched + key_slice.start, positions

    def __reduce__(self) -> tuple:
        return ShardedHashTable, (self.shards, self.paths)


def write_shard(directory: str, keys: np.ndarray, **arrays: np.ndarray) -> str:
    """Write sorted keys and any additional flat arrays to an Arrow file, and return its path.

    Each task attempt writes a new file, so a table never references a partially written one.
    """
    path = f"{directory}/{uuid.uuid4().hex}.arrow"
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in {"keys": keys, **arrays}.items()
    }
    batch = pa.RecordBatch.from_pydict(columns)
    filesystem, location = _locate(path)
    filesystem.create_dir(location.rpartition("/")[0])
    with filesystem.open_output_stream(location) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    return path


def _memory_map_shard(path: str) -> Shard:
    filesystem, location = _locate(path)
    if not isinstance(filesystem, fs.LocalFileSystem):
        location = _fetch_local_copy(filesystem, location)
    with pa.memory_map(location) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _fetch_local_copy(filesystem: fs.FileSystem, location: str) -> str:
    """Cache a remote file in the executor's SparkFiles directory, since only local files can be memory-mapped."""
    local_path = os.path.abspath(SparkFiles.get(location.rpartition("/")[2]))
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        fs.copy_files(location, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return local_path


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
