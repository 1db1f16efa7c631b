"""Files that tasks write and read themselves, in any store that pyarrow can open."""

from __future__ import annotations

import re

from pyarrow import fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_whole(path: str, attempt: str, write) -> None:
    """Let ``write(stream)`` fill a file that appears under ``path`` only when it is complete.

    ``attempt`` names this try.  A task that is run again writes the same bytes under
    another temporary name, and the last rename wins, so a lost executor leaves no part of a file.
    """
    store, target = opened(path)
    folder, _, name = target.rpartition("/")
    store.create_dir(f"{folder}/_unfinished", recursive=True)
    partial = f"{folder}/_unfinished/{name}.{attempt}"
    with store.open_output_stream(partial, compression=None) as stream:
        write(stream)
    try:
        store.move(partial, target)
    except OSError:
        if store.get_file_info(target).type != fs.FileType.File:
            raise
