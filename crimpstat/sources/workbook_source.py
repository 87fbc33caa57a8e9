"""Spark data source for folders of workbook files: ``spark.read.format("workbook").load(folder)``.

Files are opened where they lie and read by seeking, so neither Spark nor a
Python worker holds a whole file. Small files share a partition. Folders can be
anything pyarrow reaches (a shared mount, ``s3``, ``hdfs``).

Options: ``sheets``, a JSON list of the sheet names wanted (default: all), and
``suffixes``, a comma-separated list of file endings.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from crimpstat.sources.workbook_files import MISSING_TEXTS, OUTPUT_SCHEMA, file_rows

#: Bytes of workbook files that one partition reads, unless a single file has more.
PARTITION_BYTES = 16 << 20


@dataclass
class WorkbookFiles(InputPartition):
    paths: list[str]


class WorkbookSource(DataSource):
    """Cell rows of all workbook files below a folder, and a row without a sheet at the end of each file."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return OUTPUT_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WorkbookReader(dict(self.options))


class WorkbookReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.sheets = json.loads(options["sheets"]) if options.get("sheets") else None
        self.suffixes = tuple(options.get("suffixes", ".xlsx,.xlsm").lower().split(","))

    def partitions(self) -> list[InputPartition]:
        """Files in order of their paths, as many together as PARTITION_BYTES holds."""
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(self.folder)
        files = sorted((f.path, f.size) for f in system.get_file_info(fs.FileSelector(root, recursive=True))
                       if f.is_file and f.path.lower().endswith(self.suffixes))
        parts, size = [], PARTITION_BYTES
        for path, n in files:
            if size + n > PARTITION_BYTES:
                parts.append(WorkbookFiles([]))
                size = 0
            parts[-1].paths.append(path)
            size += n
        return parts or [WorkbookFiles([])]

    def read(self, partition: WorkbookFiles):
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(self.folder)
        for path in partition.paths:
            with system.open_input_file(path) as file:
                yield from file_rows(path[len(root):].lstrip("/"), file, self.sheets, MISSING_TEXTS)


def scan_folder(spark: SparkSession, folder: str, sheets=None) -> DataFrame:
    """The workbook files below ``folder``, as :func:`crimpstat.sources.workbook_files.whole_files` takes them."""
    spark.dataSource.register(WorkbookSource)
    reader = spark.read.format("workbook")
    if sheets is not None:
        reader = reader.option("sheets", json.dumps(list(sheets)))
    return reader.load(folder)
