"""Read and write archives and model files on shared storage: a mounted folder or any Arrow-supported file system."""

import io
import os
import posixpath
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyarrow import fs
from pyspark import SparkFiles


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to its file system and the path within it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(
            uri.removeprefix("file://").removeprefix("file:")
        )
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_output_stream(uri: str) -> pa.NativeFile:
    """Open an uncompressed binary output stream, creating the parent folder if needed."""
    file_system, path = locate(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def write_atomically(uri: str, content: bytes | pa.Buffer) -> None:
    """Write a file atomically. A retried task overwrites it, and readers never see a partial write."""
    temp_suffix = f".{uuid.uuid4().hex}.draft"
    with open_output_stream(uri + temp_suffix) as stream:
        stream.write(content)
    file_system, path = locate(uri)
    file_system.move(path + temp_suffix, path)


def save_arrays(uri: str, arrays: Mapping[str, ArrayLike]) -> None:
    """Save named arrays to a new NumPy archive. Raises ``FileExistsError`` rather than overwriting an existing path."""
    file_system, path = locate(uri)
    if file_system.get_file_info(path).type != fs.FileType.NotFound:
        raise FileExistsError(uri)
    content = io.BytesIO()
    np.savez_compressed(content, **arrays)
    write_atomically(uri, content.getvalue())


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays``. Pickle is disabled to prevent arbitrary code execution."""
    file_system, path = locate(uri)
    with file_system.open_input_file(path) as file:
        return dict(np.load(io.BytesIO(file.read()), allow_pickle=False))


def memory_map(uri: str) -> pa.Buffer:
    """Memory-map an immutable file so that all workers on a host share its pages.

    Mounted files are mapped in place. Remote files are first downloaded to the executor's
    ``SparkFiles`` root directory; a new executor downloads its own copy.
    """
    file_system, path = locate(uri)
    if not isinstance(file_system, fs.LocalFileSystem):
        cache_path = os.path.join(
            SparkFiles.getRootDirectory(), uuid.uuid5(uuid.NAMESPACE_URL, uri).hex
        )
        if not os.path.exists(cache_path):
            with file_system.open_input_file(path) as remote_file:
                write_atomically(cache_path, remote_file.read_buffer())
        path = cache_path
    with pa.memory_map(path) as file:
        return file.read_buffer()
