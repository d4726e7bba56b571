"""A data source that reads only the first line of each file of a landing folder.

Register it with ``spark.dataSource.register(FirstLines)`` and load a folder with
the format ``first_lines``. Tasks list the folder's sub-folders, each a share of
the names, and read the beginning of each file. Neither the paths nor any line
passes through the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

_BLOCK = 1 << 14


def _files(folder: str) -> tuple[pafs.FileSystem, list[pafs.FileInfo]]:
    """A folder's file system and what lies directly in the folder."""
    local = "://" not in folder and not folder.startswith("file:")
    system, inner = (pafs.LocalFileSystem(), folder) if local else pafs.FileSystem.from_uri(folder)
    return system, system.get_file_info(pafs.FileSelector(inner, allow_not_found=True))


@dataclass
class Share(InputPartition):
    """The names in one folder whose checksum leaves ``number`` when divided by ``of``."""

    folder: str
    number: int
    of: int


class FirstLines(DataSource):
    """(path, line): the first line, without its line end, of every matching file.

    Options: ``path``, a folder whose last parts may be ``*`` for any sub-folder;
    ``pattern`` for file names (default ``*``); ``shares``, the tasks per folder
    (default 8). An empty file has an empty line. Files in deeper folders are not read.
    """

    @classmethod
    def name(cls) -> str:
        return "first_lines"

    def schema(self) -> str:
        return "path string, line string"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.pattern = options.get("pattern", "*")
        self.shares = int(options.get("shares", 8))

    def partitions(self) -> list[Share]:
        """Shares of every folder; only folder names are listed here."""
        parts = self.path.split("/")
        depth = next((i for i, p in enumerate(parts) if "*" in p), len(parts))
        folders = ["/".join(parts[:depth]) or "/"]
        for part in parts[depth:]:
            below = []
            for folder in folders:
                below += [f"{folder}/{f.base_name}" for f in _files(folder)[1]
                          if f.type == pafs.FileType.Directory and fnmatchcase(f.base_name, part)]
            folders = below
        return [Share(f, n, self.shares) for f in folders for n in range(self.shares)]

    def read(self, partition: Share) -> Iterator[tuple[str, str]]:
        system, listed = _files(partition.folder)
        for found in listed:
            name = found.base_name
            if (found.type == pafs.FileType.File and fnmatchcase(name, self.pattern)
                    and zlib.crc32(name.encode()) % partition.of == partition.number):
                yield f"{partition.folder}/{name}", _first_line(system.open_input_stream(found.path))


def _first_line(stream: pa.NativeFile) -> str:
    with stream:
        line = b""
        while b"\n" not in line and (more := stream.read(_BLOCK)):
            line += more
    return line.split(b"\n", 1)[0].removesuffix(b"\r").decode("utf-8", "replace") \
        .removeprefix("﻿")
