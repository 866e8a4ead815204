"""A data source for folders of files that reads every file in them.

Spark's own file source leaves out empty files and those whose name starts
with ``_`` or ``.``. This one lists a folder itself and reads the files in
parallel, a bounded number of bytes per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

TASK_BYTES = 1 << 26
OPEN_BYTES = 1 << 18  # what opening a file counts for


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it. The path is taken as it
    stands: spaces, ``%`` and ``#`` have no meaning of their own."""
    scheme, authority, rest = re.fullmatch(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/]*))?(.*)", path, re.S).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), rest
    files, root = fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return files, f"{root.rstrip('/')}{rest}"


class Group(InputPartition):
    def __init__(self, files: list[tuple[str, object, int]]) -> None:
        self.files = files


class FolderReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"].rstrip("/")
        self.suffix = options.get("suffix", "")

    def partitions(self) -> list[Group]:
        """The folder's files, dealt into groups of about TASK_BYTES."""
        files, root = file_system(self.folder)
        groups: list[Group] = []
        room = 0
        for info in sorted(files.get_file_info(fs.FileSelector(root)), key=lambda f: f.base_name):
            if info.type != fs.FileType.File or not info.base_name.endswith(self.suffix):
                continue
            if room <= 0:
                groups.append(Group([]))
                room = TASK_BYTES
            groups[-1].files.append((info.base_name, info.mtime, info.size))
            room -= info.size + OPEN_BYTES
        return groups or [Group([])]

    def read(self, partition: Group) -> Iterator[tuple]:
        files, root = file_system(self.folder)
        for name, changed, size in partition.files:
            with files.open_input_stream(f"{root}/{name}", compression=None) as f:
                yield f"{self.folder}/{name}", changed, size, f.read()


class FolderFiles(DataSource):
    """``spark.read.format("folder_files").load(folder)``: the columns of
    Spark's ``binaryFile`` for all files directly in the folder, or those
    whose name ends in option ``suffix``."""

    @classmethod
    def name(cls) -> str:
        return "folder_files"

    def schema(self) -> str:
        return "path string, modification_time timestamp, length long, content binary"

    def reader(self, schema) -> FolderReader:
        return FolderReader(self.options)
