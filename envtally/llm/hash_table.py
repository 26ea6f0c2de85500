"""Sums by 64-bit key, aggregated by Spark and stored as sorted arrays that workers memory-map.

The key space is range-partitioned into equal shards, one file each. A file stores its full keys in
ascending order and dictionary-encodes their sums, since nearly all keys share a few small values.
Workers on the same machine share the mapped pages, and the OS keeps only those in use in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from envtally.files.location import Location
from envtally.llm.arrays import sizes_to_offsets, run_start_mask, hash_columns, runs

# Keys and a (column, key) array of their values.
Entries = tuple[np.ndarray, np.ndarray]
Lookup = Callable[[np.ndarray], np.ndarray]
_MAX_MAPPED_FILES = 4096
_MISSING_CODE = 0
# Keys per block; must be a power of two. Lookups first search the fence keys, a sparse block index.
_BLOCK_SIZE = 128


@dataclass(frozen=True)
class HashTable:
    """A sharded lookup table. ``folder`` is a path mounted on every worker, or a remote URI."""

    folder: str
    shards: int
    width: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[Entries]],
        finalize: Callable[[np.ndarray], tuple[np.ndarray, dict[str, int]]],
        folder: Location,
        n_shards: int,
        width: int,
    ) -> tuple[HashTable, dict[str, int]]:
        """Sum the entries extracted from ``df`` by key and write them to a uniquely named folder.

        ``finalize`` converts a shard's sums into the values to store and statistics, which are
        summed across shards and returned. Entries are pre-aggregated before the shuffle, so a hot
        key costs no more than a key that occurs once in every chunk.
        """
        folder.make_folder()
        table = cls(folder.display_path, n_shards, width)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys = np.empty(0, np.uint64)
            sums = np.empty((width, 0))
            for batch in batches:
                partial_sums = [
                    _decompress_entries(payload.as_buffer(), width)
                    for payload in batch["entries"]
                ]
                keys, sums = _sum_by_key([(keys, sums), *partial_sums])
            for shard, key_slice in table._by_shard(keys):
                values, stats = finalize(sums[:, key_slice])
                table._write(shard, keys[key_slice], values)
                yield pa.record_batch(
                    {"name": list(stats), "value": list(stats.values())}
                )

        totals = (
            df.mapInArrow(
                partial(table._deal, extract_entries), "shard long, entries binary"
            )
            .repartitionById(n_shards, col("shard").cast("int"))
            .mapInArrow(write_shards, "name string, value long")
            .groupBy("name")
            .agg(F.sum("value"))
            .collect()
        )
        if not table._is_mounted:
            df.sparkSession.sparkContext.addFile(table.folder, recursive=True)
        return table, dict(totals)

    def open(self) -> Lookup:
        """Return a function from keys to (column, key) values, 0 if missing. Call within a task."""
        load_shard = lru_cache(_MAX_MAPPED_FILES)(self._map)

        def look_up(keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            result = np.zeros((len(unique_keys), self.width))
            for shard, key_slice in self._by_shard(unique_keys):
                if shard_data := load_shard(shard):
                    stored_keys, codes, values, fences = shard_data
                    positions = _find_key_positions(
                        stored_keys, fences, unique_keys[key_slice]
                    )
                    is_present = stored_keys[positions] == unique_keys[key_slice]
                    result[key_slice] = values.take(
                        np.where(is_present, codes[positions], _MISSING_CODE), axis=0
                    )
            return result.take(inverse, axis=0).T

        return look_up

    @property
    def _is_mounted(self) -> bool:
        return self.folder.startswith("/")

    def _by_shard(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield (shard, key slice) pairs. The shard is the high 64 bits of ``key * shards``."""
        carry = (sorted_keys & 0xFFFFFFFF) * self.shards >> 32
        shard_ids = (sorted_keys >> 32) * self.shards + carry >> 32
        for start, size in zip(*runs(run_start_mask(shard_ids))):
            yield int(shard_ids[start]), slice(start, start + size)

    def _deal(
        self, extract_entries: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in extract_entries(batches):
            keys, sums = _sum_by_key([chunk])
            payloads = {
                shard: _compress_entries(keys[key_slice], sums[:, key_slice])
                for shard, key_slice in self._by_shard(keys)
            }
            yield pa.record_batch(
                {"shard": list(payloads), "entries": list(payloads.values())}
            )

    def _write(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard file atomically, so a task can safely fail or run twice."""
        codes, dictionary = _dictionary_encode(values)
        arrays = {"entries": keys, "codes": codes, "values": dictionary.ravel()}
        arrays["fences"] = keys[_BLOCK_SIZE::_BLOCK_SIZE].copy()
        columns = [
            pa.ListArray.from_arrays([0, len(array)], array)
            for array in arrays.values()
        ]
        batch = pa.record_batch(columns, list(arrays))

        filesystem, folder = fs.FileSystem.from_uri(self.folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, f"{folder}/{shard}.arrow")

    def _map(self, shard: int) -> tuple[np.ndarray, ...] | None:
        """Memory-map a shard's keys, codes, value dictionary and fences; return None if empty."""
        folder = (
            self.folder
            if self._is_mounted
            else SparkFiles.get(self.folder.rsplit("/")[-1])
        )
        filesystem = fs.LocalFileSystem()
        path = f"{folder}/{shard}.arrow"
        file_types = [info.type for info in filesystem.get_file_info([folder, path])]
        if file_types == [fs.FileType.Directory, fs.FileType.NotFound]:
            return None
        with pa.memory_map(path) as file:
            columns = pa.ipc.open_file(file).get_batch(0).columns
        keys, codes, values, fences = (column.values.to_numpy() for column in columns)
        return keys, codes, values.reshape(-1, self.width), fences


def _sum_by_key(chunks: list[Entries]) -> Entries:
    keys = np.concatenate([keys for keys, _ in chunks])
    keys, inverse = np.unique(keys, return_inverse=True)
    columns = zip(*(values for _, values in chunks))
    return keys, np.stack(
        [np.bincount(inverse, np.concatenate(column)) for column in columns]
    )


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a code per key and a (code, column) dictionary. ``_MISSING_CODE`` maps to zeros."""
    unique_hashes, codes = np.unique(
        hash_columns(values.view(np.uint64)), return_inverse=True
    )
    source_indices = np.empty(len(unique_hashes), np.intp)
    source_indices[codes] = np.arange(len(codes))
    codes = (codes + 1).astype(np.min_scalar_type(len(unique_hashes)))
    return codes, np.insert(values[:, source_indices].T, _MISSING_CODE, 0, axis=0)


def _find_key_positions(
    stored_keys: np.ndarray, fences: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's index in ``stored_keys`` if present, binary-searching only its block."""
    positions = np.searchsorted(fences, keys, "right") * _BLOCK_SIZE
    step = _BLOCK_SIZE
    while step := step // 2:
        positions += step * (stored_keys.take(positions + step, mode="clip") <= keys)
    return np.minimum(positions, len(stored_keys) - 1)


def _compress_entries(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Delta-encode the sorted keys, dictionary-encode the values and compress each byte plane.

    The leading zeros of the deltas compress away, and each distinct value is stored only once.
    """
    codes, dictionary = _dictionary_encode(values)
    arrays = np.diff(keys, prepend=np.uint64(0)), codes
    planes = [
        plane
        for array in arrays
        for plane in array.view(np.uint8).reshape(len(keys), -1).T
    ]
    compressor = zstandard.ZstdCompressor(1)
    frames = [compressor.compress(part.tobytes()) for part in (dictionary, *planes)]
    return b"".join(
        [np.array([len(frames), *map(len, frames)], np.uint32).tobytes(), *frames]
    )


def _decompress_entries(payload: pa.Buffer, width: int) -> Entries:
    n_frames = int(np.frombuffer(payload, np.uint32, 1)[0])
    offsets = 4 * (n_frames + 1) + sizes_to_offsets(
        np.frombuffer(payload, np.uint32, n_frames, 4)
    )
    decompress = zstandard.ZstdDecompressor().decompress
    data = memoryview(payload)
    dictionary, *planes = (
        np.frombuffer(decompress(data[start:end]), np.uint8)
        for start, end in pairwise(offsets)
    )
    deltas, codes = (
        np.stack(p, 1).view(f"u{len(p)}").ravel() for p in (planes[:8], planes[8:])
    )
    return deltas.cumsum(), dictionary.view(float).reshape(-1, width).T.take(
        codes, axis=1
    )
