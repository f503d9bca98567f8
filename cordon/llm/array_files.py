"""Storage of named NumPy arrays in a single Arrow file that tasks can memory-map."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to a unique temporary file and rename it, so a failed or retried task leaves no partial output."""
    filesystem, path = _resolve_filesystem(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. Local files are memory-mapped; remote files are read into memory."""
    filesystem, path = _resolve_filesystem(uri)
    source = (
        pa.memory_map(path)
        if isinstance(filesystem, pafs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    with source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(
        "s3" + uri.removeprefix("s3a") if uri.startswith("s3a:") else uri
    )
