"""Binary files that tasks write to and read from a folder all of them share.

Spark has no writer for formats of our own, so tasks open files through Arrow's
file systems (local or mounted folders, HDFS, S3, GCS, by the folder's URI).
Each file is written under a temporary name of its own and moved into place when
it is complete.  A repeated task writes the same file again.  Readers go by the
manifest, a table of the complete files, and never list the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri, safe=":/?&=@%+,;~"))


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    """An open file that appears as ``folder/name`` once the block has ended well."""
    where, path = _at(folder)
    where.create_dir(path, recursive=True)
    temporary = f"{path}/_{name}.{uuid.uuid4().hex}"
    with where.open_output_stream(temporary) as out:
        yield out
    where.move(temporary, f"{path}/{name}")


def open_file(folder: str, name: str):
    where, path = _at(folder)
    return where.open_input_file(f"{path}/{name}")


def remove_own(folder: str) -> None:
    """Remove a folder that the caller has made in this run and needs no more."""
    where, path = _at(folder)
    where.delete_dir(path)
