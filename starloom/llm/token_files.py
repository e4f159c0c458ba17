"""Token store file format, and key lookups from a Spark task or a training process.

``shard-*.bin``
    Raw little-endian token ids, with documents concatenated in ascending key order.
``index-*.mph``
    The index of one hash partition: the byte length of a minimal perfect hash function, the
    serialized function, and one ``SLOT`` record per key. Keys are not stored; each slot holds a
    fingerprint that rejects unknown keys, with a false positive rate of 1 in 2**64.
``manifest.json``
    Lists the committed files. Every task attempt writes to unique file names, so orphaned files
    from a lost executor are never read.
"""

import json
import os
import uuid
from dataclasses import asdict, dataclass
from typing import Self
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs

from starloom.llm.batches import mix64
from starloom.llm.perfect_hash import PerfectHash

SLOT = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_MANIFEST = "manifest.json"
_LENGTH_BYTES = 8
_FINGERPRINT_SEED = 1 << 20
_SPARK_XXHASH_SEED = 42
_MAX_CACHED_FUNCTIONS = 256


@dataclass(frozen=True)
class Manifest:
    """The token id dtype, shard files with their global token offsets, and partition indexes."""

    id_type: str
    shards: list[str]
    shard_starts: list[int]
    indexes: list[str | None]

    @classmethod
    def read(cls, folder: str) -> Self:
        """Read the manifest of a committed store."""
        with open_file(folder, _MANIFEST) as file:
            return cls(**json.loads(file.read()))

    def write(self, folder: str) -> None:
        """Write the manifest, which commits the store."""
        with create_file(folder, _MANIFEST) as file:
            file.write(json.dumps(asdict(self)).encode())


class TokenReader:
    """Looks up a document's token ids in a constant number of reads, regardless of store size."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.manifest = Manifest.read(folder)
        self._functions: dict[str, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not in the store."""
        key = doc_id.to_bytes(8, "little", signed=True)
        partition = xxhash.xxh64_intdigest(key, _SPARK_XXHASH_SEED) % len(
            self.manifest.indexes
        )
        _, slots = self.locate(partition, np.array([doc_id], np.int64))
        if not len(slots):
            return None
        with self.open_shard(slots["shard"][0]) as shard:
            return self.read_ids(
                shard, int(slots["offset"][0]), int(slots["n_tokens"][0])
            )

    def locate(self, partition: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one partition and return those found, with their ``SLOT`` records."""
        name = self.manifest.indexes[partition]
        if name is None:
            return keys[:0], np.empty(0, SLOT)
        with open_file(self.folder, name) as file:
            perfect_hash, table_start = self._function(name, file)
            slots = perfect_hash.slots(keys)
            keys, slots = keys[slots >= 0], slots[slots >= 0]
            start, end = (
                (int(slots.min()), int(slots.max()) + 1) if len(slots) else (0, 0)
            )
            data = file.read_at(
                (end - start) * SLOT.itemsize, table_start + start * SLOT.itemsize
            )
        records = np.frombuffer(data, SLOT)[slots - start]
        is_match = records["fingerprint"] == mix64(keys, _FINGERPRINT_SEED)
        return keys[is_match], records[is_match]

    def open_shard(self, shard_id: int) -> pa.NativeFile:
        """Open a shard by its position in the manifest."""
        return open_file(self.folder, self.manifest.shards[shard_id])

    def read_ids(self, shard: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        """Read ``n_tokens`` ids from an open shard, starting at token position ``offset``."""
        id_type = np.dtype(self.manifest.id_type)
        data = shard.read_at(n_tokens * id_type.itemsize, offset * id_type.itemsize)
        return np.frombuffer(data, id_type, n_tokens)

    def _function(self, name: str, file: pa.NativeFile) -> tuple[PerfectHash, int]:
        if name not in self._functions:
            if len(self._functions) == _MAX_CACHED_FUNCTIONS:
                self._functions.clear()
            length = int.from_bytes(file.read_at(_LENGTH_BYTES, 0), "little")
            perfect_hash = PerfectHash.from_bytes(file.read_at(length, _LENGTH_BYTES))
            self._functions[name] = perfect_hash, _LENGTH_BYTES + length
        return self._functions[name]


def write_index(folder: str, keys: np.ndarray, **slot_fields: np.ndarray) -> str:
    """Write one partition's index from its keys and ``SLOT`` fields, and return the file name."""
    perfect_hash = PerfectHash.build(keys)
    slots = perfect_hash.slots(keys)
    table = np.zeros(len(keys), SLOT)
    for field, values in {
        "fingerprint": mix64(keys, _FINGERPRINT_SEED),
        **slot_fields,
    }.items():
        table[field][slots] = values
    name = f"index-{uuid.uuid4().hex}.mph"
    header = perfect_hash.to_bytes()
    with create_file(folder, name) as file:
        file.write(
            len(header).to_bytes(_LENGTH_BYTES, "little") + header + table.tobytes()
        )
    return name


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Create a file in ``folder``, which is a local path or a URI supported by Arrow."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_output_stream(f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in ``folder`` for random-access reads."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    uri = urlparse(folder)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.path)
    # Hadoop uses the s3a:// scheme, but Arrow expects s3://.
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
