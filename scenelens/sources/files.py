"""Files read in parts by the tasks that need them.

They are opened with pyarrow's file systems, which every executor must have
access to.
"""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """A file that can be read from any place, by its path as Spark writes it."""
    scheme, _, rest = path.rpartition(":/")
    if scheme in ("", "file"):
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    system, inner = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return system.open_input_file(inner)


def ends_of(path: str, size: int) -> tuple[bytes, bytes]:
    """The first and last `size` bytes of a file; of a shorter file both are all of it."""
    with open_file(path) as file:
        start = file.read(size)
        file.seek(max(0, file.size() - size))
        return start, file.read(size)
