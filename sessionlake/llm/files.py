"""Binary files in a folder that the whole cluster shares, written and read by tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def shared_file(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", uri) if uri.startswith("file:") or "://" in uri
                                  else f"file://{uri}")


def new_file(folder: str, suffix: str) -> str:
    """A name that no other attempt of a task uses."""
    filesystem, path = shared_file(folder)
    filesystem.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
