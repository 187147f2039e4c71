"""CSV deliveries as tables of text: files, folders of files, and members of a zip archive.

Every file is read by its own header line, so neither the order of files nor that of their
columns matters.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from io import TextIOWrapper
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.csv
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType


def _header(stream) -> list[str]:
    with TextIOWrapper(stream, encoding="utf-8-sig", newline="") as lines:
        return next(csv.reader(lines), [])


def _same_columns(headers: dict[str, list[str]], path: str) -> None:
    if len({frozenset(columns) for columns in headers.values()}) != 1:
        raise ValueError(f"{path}: {', '.join(sorted(headers)) or 'nothing'} can't be read as one table")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All cells of a CSV file, compressed or not, or of a folder of them, as text.

    Files of one folder need the same columns, in any order.
    """
    files, at = FileSystem.from_uri(path)
    infos = files.get_file_info(FileSelector(at)) if files.get_file_info(at).type == FileType.Directory else [files.get_file_info(at)]
    names = sorted(i.path for i in infos if i.type == FileType.File and i.base_name[0] not in "._")
    headers = {name: _header(files.open_input_stream(name)) for name in names}
    _same_columns(headers, path)
    alike = defaultdict(list)
    for name, columns in headers.items():
        alike[tuple(columns)].append(path.removesuffix(at) + name)
    return reduce(DataFrame.unionByName, [
        spark.read.csv(same, StructType([StructField(c, StringType()) for c in columns]), header=True, multiLine=True, quote='"', escape='"')
        for columns, same in alike.items()])


class ArchivedCsv(DataSource):
    """The members of a zip archive whose names contain the option ``member``, one partition each."""

    @classmethod
    def name(cls) -> str:
        return "archived_csv"

    def archive(self) -> ZipFile:
        files, at = FileSystem.from_uri(self.options["path"])
        return ZipFile(files.open_input_file(at))

    def members(self) -> list[str]:
        with self.archive() as archive:
            return [m.filename for m in archive.infolist() if not m.is_dir() and self.options["member"] in m.filename.rpartition("/")[2]]

    def schema(self) -> StructType:
        with self.archive() as archive:
            headers = {name: _header(archive.open(name)) for name in self.members()}
        _same_columns(headers, self.options["path"])
        return StructType([StructField(c, StringType()) for c in next(iter(headers.values()))])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Members(self, schema.names)


class _Members(DataSourceReader):
    def __init__(self, source: ArchivedCsv, columns: list[str]):
        self.source, self.columns = source, columns

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(name) for name in self.source.members()]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        text = pyarrow.csv.ConvertOptions(column_types=dict.fromkeys(self.columns, pa.string()), include_columns=self.columns)
        with self.source.archive() as archive, archive.open(partition.value) as lines:
            yield from pyarrow.csv.open_csv(lines, parse_options=pyarrow.csv.ParseOptions(newlines_in_values=True), convert_options=text)


def read_archived_csv(spark: SparkSession, archive: str, member: str) -> DataFrame:
    """All cells of the archive's CSV files whose names contain ``member``, as text.

    Several such files are read as one table if they have the same columns; none, or files
    of different tables, are an error that names them.  The archive isn't unpacked.
    """
    spark.dataSource.register(ArchivedCsv)
    return spark.read.format("archived_csv").option("member", member).load(archive)
