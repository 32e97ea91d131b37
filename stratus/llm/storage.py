"""Binary files in the shared folder, written and range-read by executors."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location such as /a/b, file:///a/b or hdfs://host/a/b."""
    return fs.FileSystem.from_uri(uri) if ":" in uri.split("/")[0] else (fs.LocalFileSystem(), uri)


def new_file(folder: str, suffix: str) -> tuple[str, fs.FileSystem, str]:
    """(uri, file system, path) of a file name that no other attempt of a task uses.

    Only files named in a job's result count, so what a lost or repeated attempt leaves
    behind is never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = locate(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, system, path
