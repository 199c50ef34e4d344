"""Text files that carry exactly the names that the rows state.

Spark's own file formats choose the names of their files. This data source writes one file per
name into a folder: tasks write to a hidden subfolder, and only when all have succeeded does
the commit step move the files into place, each whole. A failed or repeated task, or a failed
job, leaves no part of a file behind. Files of other names stay as they are, and a file of the
same name is replaced.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as filesystems
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

# Tasks get this module's code with the query: executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes that common file systems allow in a file name.
LONGEST_NAME = 255


def open_folder(path: str) -> tuple[filesystems.FileSystem, str]:
    """The file system of a path or URI as Spark takes it, and the path within."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return filesystems.FileSystem.from_uri(path)


def name_on_disk(name: str) -> str:
    """``name`` as a file can bear it.

    Slashes and control characters become ``%`` and their code; of a name that is too long, a
    digest replaces the end before the last 20 characters.
    """
    safe = "".join(f"%{ord(c):02X}" if c in "/\\%" or ord(c) < 32 else c for c in name)
    if len(safe.encode()) <= LONGEST_NAME:
        return safe
    digest, end = hashlib.sha256(name.encode()).hexdigest()[:16], safe[-20:]
    start = safe.encode()[:LONGEST_NAME - len(digest) - len(end.encode()) - 2]
    return f"{start.decode(errors='ignore')}~{digest}~{end}"


@dataclass
class Written(WriterCommitMessage):
    """What one task wrote: its own folder and the names in it."""

    folder: str
    names: list[str]


class NamedTextWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.path, self.header = options["path"], options.get("header", "")
        self.run = f"_writing-{uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = open_folder(self.path)
        folder = f"{root}/{self.run}/{uuid4().hex}"
        fs.create_dir(folder)
        names, current, out = [], None, None
        try:
            for batch in iterator:
                for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    if name != current:
                        if out:
                            out.close()
                        current = name
                        names.append(name_on_disk(name))
                        out = fs.open_output_stream(f"{folder}/{names[-1]}")
                        out.write(self.header.encode())
                    out.write(line.encode() + b"\n")
        finally:
            if out:
                out.close()
        return Written(folder, names)

    def commit(self, messages: list[Written | None]) -> None:
        fs, root = open_folder(self.path)
        for message in filter(None, messages):
            for name in message.names:
                fs.move(f"{message.folder}/{name}", f"{root}/{name}")
        self._remove_run(fs, root)

    def abort(self, messages: list[Written | None]) -> None:
        self._remove_run(*open_folder(self.path))

    def _remove_run(self, fs: filesystems.FileSystem, root: str) -> None:
        """Remove the folder that this run's tasks made."""
        if fs.get_file_info(f"{root}/{self.run}").type == filesystems.FileType.Directory:
            fs.delete_dir(f"{root}/{self.run}")


class NamedTextFiles(DataSource):
    """Write-only format ``named_text``: rows of a file name and a line."""

    @classmethod
    def name(cls) -> str:
        return "named_text"

    def writer(self, schema: StructType, overwrite: bool) -> NamedTextWriter:
        return NamedTextWriter(dict(self.options))


def write_named_files(df: DataFrame, name: str, line: str, order: list[str], path: str, header: str = "") -> None:
    """Write column ``line`` to one file per value of column ``name`` in folder ``path``.

    Lines go by ``order``, after ``header`` (with its line end). All lines of a file pass
    through one task, one after the other.
    """
    df.sparkSession.dataSource.register(NamedTextFiles)
    rows = df.repartition(name).sortWithinPartitions(name, *order).select(F.col(name), F.col(line))
    rows.write.format("named_text").option("header", header).mode("append").save(path)
