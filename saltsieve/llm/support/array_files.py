"""Store named NumPy arrays in a single Arrow IPC file on any Arrow-supported file system."""

import posixpath
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from saltsieve.storage.files import make_staging_path

Arrays = Mapping[str, np.ndarray]


def to_bytes(arrays: Arrays, compression: str | None = None) -> pa.Buffer:
    """Serialize arrays to a buffer. They are flattened, so the reader must know their shapes."""
    sink = pa.BufferOutputStream()
    _write_to(sink, arrays, compression)
    return sink.getvalue()


def from_bytes(buffer: pa.Buffer) -> Arrays:
    """Deserialize arrays from a buffer, as zero-copy views if it is uncompressed."""
    batch = pa.ipc.open_file(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def write(uri: str, arrays: Arrays, compression: str | None = None) -> None:
    """Write arrays to a file atomically, so the task is safe to retry."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    staging_path = make_staging_path(path)
    with filesystem.open_output_stream(staging_path) as stream:
        _write_to(stream, arrays, compression)
    filesystem.move(staging_path, path)


def read(uri: str) -> Arrays:
    """Read arrays from a file, memory-mapping it if the file system is locally mounted."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        return from_bytes(source.read_buffer())


def _write_to(sink: pa.NativeFile, arrays: Arrays, compression: str | None) -> None:
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, values.size], values.ravel())
            for name, values in arrays.items()
        }
    )
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_file(sink, batch.schema, options=options) as writer:
        writer.write(batch)
