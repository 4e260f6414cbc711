"""Binary files in shared storage, written and read by Python tasks."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that serves ``path`` and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


@contextmanager
def new_file(path: str):
    """A stream whose content appears as ``path`` once it is complete.

    A task that fails leaves no half-written file under that name, and a
    repeated task replaces the file with the same content.
    """
    system, name = located(path)
    system.create_dir(name.rsplit("/", 1)[0])
    unfinished = f"{name}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(unfinished) as stream:
        yield stream
    system.move(unfinished, name)


class Reader:
    """Reads ranges of files and keeps the last file open."""

    def __init__(self):
        self.path = self.file = None

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path != self.path:
            self.close()
            system, name = located(path)
            self.path, self.file = path, system.open_input_file(name)
        return self.file.read_at(length, offset)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
        self.path = self.file = None
