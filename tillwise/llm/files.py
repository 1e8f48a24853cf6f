"""Binary file writes and byte-range reads on storage shared by all executors."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Folder:
    """A directory resolved with Spark's Hadoop configuration and accessed by tasks via PyArrow."""

    def __init__(self, spark: SparkSession, path: str, new: bool = False):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if (
            new
            and filesystem.exists(hadoop_path)
            and len(filesystem.listStatus(hadoop_path))
        ):
            raise FileExistsError(f"{path} is not empty")
        self.path = filesystem.makeQualified(hadoop_path).toString()

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it to ``name`` on success."""
        filesystem, path = self._resolve(name)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, path)

    def open(self, name: str) -> pa.NativeFile:
        filesystem, path = self._resolve(name)
        return filesystem.open_input_file(path)

    def read(self, name: str) -> bytes:
        with self.open(name) as stream:
            return stream.read()

    def read_ranges(self, ranges: pa.RecordBatch) -> Iterator[tuple[dict, bytes]]:
        """Yield each row of ``ranges`` with the bytes at its ``file``, ``offset`` and ``length``."""
        for name, rows in groupby(ranges.to_pylist(), itemgetter("file")):
            with self.open(name) as stream:
                for row in rows:
                    yield row, stream.read_at(row["length"], row["offset"])

    def _resolve(self, name: str) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(quote(f"{self.path}/{name}", safe="/:@"))
