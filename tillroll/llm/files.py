"""Direct binary file I/O from Spark tasks, on any shared file system that Arrow supports."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tillroll.sources.files import HadoopFolder

_WRITE_BUFFER_BYTES = 1 << 20


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, including its scheme, so it resolves identically on every node."""
    return HadoopFolder(spark, location).location


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def read_ranges(
    directory: str, requests: Iterable[tuple]
) -> Iterator[tuple[tuple, bytes]]:
    """Yield ``(request, bytes)`` for each byte-range request.

    Each request starts with (file name, offset, length). Sort requests by file so each is opened only once.
    """
    for file_name, file_requests in groupby(requests, itemgetter(0)):
        with open_file(f"{directory}/{file_name}") as source:
            for request in file_requests:
                yield request, source.read_at(request[2], request[1])


def write_file(location: str, content: bytes) -> None:
    with _open_output_stream(location) as stream:
        stream.write(content)


class AtomicFileWriter:
    """Write to a temporary file, then publish it under a content-addressed name once it is complete.

    A retried or speculative task therefore never changes a file that another attempt has reported. A
    dataset's files are defined by the manifest that Spark commits, not by a directory listing.
    """

    def __init__(self, directory: str):
        self.size = 0
        self._folder = directory
        self._draft = f"{directory}/.{uuid.uuid4().hex}.draft"
        self._stream = _open_output_stream(self._draft)
        self._digest = xxhash.xxh3_128()

    def append(self, content: bytes) -> int:
        """Write ``content`` and return its start offset."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)
        return self.size - len(content)

    def publish(self, suffix: str, prefix: str = "") -> str:
        """Close the file, move it to its final name and return that name."""
        self._stream.close()
        file_name = f"{prefix}{self._digest.hexdigest()}{suffix}"
        file_system, temp_path = _resolve_filesystem(self._draft)
        file_system.move(
            temp_path, _resolve_filesystem(f"{self._folder}/{file_name}")[1]
        )
        return file_name


def _open_output_stream(location: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(location)
    file_system.create_dir(dirname(path))
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop location to an Arrow file system and path.

    Hadoop locations are not URL-encoded, and use the ``s3a`` scheme where Arrow expects ``s3``.
    """
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
