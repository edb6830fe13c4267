"""Binary files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def create(folder: str, name: str) -> tuple[str, object]:
    """A new file in ``folder`` and its path.

    Every attempt of a task gets a name of its own. Only files named in the rows
    that the successful attempt returns are read later.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
    system, local = located(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local)


def read_range(path: str, start: int, length: int) -> bytes:
    system, local = located(path)
    with system.open_input_file(local) as file:
        return file.read_at(length, start)
