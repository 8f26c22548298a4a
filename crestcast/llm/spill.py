"""Per-task spill files in the shared scratch directory, deleted by the task after use."""

import io
import logging
import tempfile
import uuid
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

log = logging.getLogger(__name__)


def open_store(folder: str) -> tuple[FileSystem, str] | None:
    """Resolve a Hadoop URI to an Arrow filesystem and path, or return None on failure.

    Supports mounted directories, HDFS and object stores.
    """
    try:
        return FileSystem.from_uri(
            folder.replace("s3a://", "s3://", 1).replace(" ", "%20")
        )
    except (pa.ArrowException, OSError) as error:
        log.warning(
            "tasks cannot open %s, so they keep their files in memory: %s",
            folder,
            error,
        )
        return None


def open_spill_file(folder: str | None) -> BinaryIO:
    """Create a temporary file in ``folder`` for sequential writes and reads, deleted on close.

    Falls back to an in-memory buffer if ``folder`` is unset or tasks cannot open it.
    """
    store = open_store(folder) if folder else None
    if store is None:
        return io.BytesIO()
    filesystem, path = store
    if isinstance(filesystem, LocalFileSystem):
        return tempfile.TemporaryFile(dir=path)
    return _RemoteSpillFile(filesystem, f"{path}/rows-{uuid.uuid4().hex}")


class _RemoteSpillFile(io.RawIOBase):
    """A spill file for storage without in-place writes. Each pass opens a new stream."""

    def __init__(self, files: FileSystem, path: str):
        self._files = files
        self._path = path
        self._stream = None
        self._exists = False

    def seek(self, position: int) -> int:
        if position:
            raise io.UnsupportedOperation("a stored file can only be rewound")
        if self._stream is not None:
            self._stream.close()
        self._stream = None
        return 0

    def write(self, data: bytes) -> int:
        if self._stream is None:
            self._stream, self._exists = (
                self._files.open_output_stream(self._path),
                True,
            )
        return self._stream.write(data)

    def read(self, size: int) -> bytes:
        if self._stream is None:
            self._stream = self._files.open_input_stream(self._path)
        return self._stream.read(size)

    def close(self) -> None:
        self.seek(0)
        if self._exists:
            self._exists = False
            self._files.delete_file(self._path)
        super().close()


class PageStack:
    """A LIFO stack of byte pages. All but the top page are compressed and spilled to ``folder``.

    A single-page stack does no file I/O. File names are unique, so retried or speculative task
    attempts never collide.
    """

    def __init__(self, folder: str):
        self._folder = folder
        self._top = None
        self._below = []

    def __enter__(self) -> "PageStack":
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._below and self._store:
            self._store[0].delete_file(self._below.pop())

    def push(self, page: bytes) -> None:
        """Push a page onto the stack, spilling the previous top page."""
        if self._top is not None:
            self._below.append(self._put_away(zlib.compress(self._top, 1)))
        self._top = page

    def drain(self) -> Iterator[bytes]:
        """Pop and yield all pages in LIFO order."""
        top, self._top = self._top, None
        if top is not None:
            yield top
        while self._below:
            yield zlib.decompress(self._fetch(self._below.pop()))

    @cached_property
    def _store(self) -> tuple[FileSystem, str] | None:
        return open_store(self._folder)

    def _put_away(self, data: bytes) -> str | bytes:
        if self._store is None:
            return data
        filesystem, folder = self._store
        with filesystem.open_output_stream(
            path := f"{folder}/page-{uuid.uuid4().hex}"
        ) as file:
            file.write(data)
        return path

    def _fetch(self, path_or_data: str | bytes) -> bytes:
        if self._store is None:
            return path_or_data
        filesystem, _ = self._store
        with filesystem.open_input_stream(path_or_data) as file:
            data = file.read()
        filesystem.delete_file(path_or_data)
        return data
