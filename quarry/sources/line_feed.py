"""Numbered lines in a shared folder, served as a stream by a source of our own.

``append_lines`` adds lines to a feed: Parquet files in order of their numbers, and an index
that names the numbers in each file. The source's offset is the number of the last line
served. Spark keeps it in the query's checkpoint with every batch, so a query that was
stopped asks again for exactly the lines that it hasn't stored.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from quarry.sources.tables import child_names

FORMAT = "line_feed"
SCHEMA = "line_id long, line string"
#: Lines of one file, which one task reads.
FILE_LINES = 1_000_000


def append_lines(lines: DataFrame, folder: str, file_lines: int = FILE_LINES) -> None:
    """Add lines to a feed. Their numbers must be greater than all in it, as served lines aren't served again."""
    spark = lines.sparkSession
    parts = [int(name) for name in child_names(spark, f"{folder}/index")]
    n, first = lines.agg(F.count(F.lit(1)), F.min("line_id")).first()
    if not n:
        return
    if parts and first <= (last := spark.read.parquet(f"{folder}/index/*").agg(F.max("last")).first()[0]):
        raise ValueError(f"line {first} comes after line {last}")
    part = max(parts, default=-1) + 1
    files = lines.select("line_id", "line").repartitionByRange(n // file_lines + 1, "line_id").sortWithinPartitions("line_id")
    files.write.mode("overwrite").parquet(f"{folder}/lines/{part}")
    written = spark.read.parquet(f"{folder}/lines/{part}").groupBy(F.input_file_name().alias("path"))
    # The index is written last: lines whose part has no index aren't served.
    written.agg(F.min("line_id").alias("first"), F.max("line_id").alias("last")).coalesce(1).write.parquet(f"{folder}/index/{part}")


def _index(folder: str) -> list[dict]:
    import pyarrow.parquet as pq
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(folder)
    found = system.get_file_info(fs.FileSelector(posixpath.join(path, "index"), allow_not_found=True, recursive=True))
    whole = {posixpath.dirname(f.path) for f in found if f.base_name == "_SUCCESS"}
    files = [f.path for f in found if f.path.endswith(".parquet") and posixpath.dirname(f.path) in whole]
    return sorted((row for f in files for row in pq.read_table(f, filesystem=system).to_pylist()), key=lambda r: r["first"])


@dataclass
class LineRange(InputPartition):
    """Lines of one file after ``after``, up to ``last``."""

    path: str
    after: int
    last: int


class LineFeedReader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"line_id": -(2**63)}

    def latestOffset(self) -> dict:
        return {"line_id": max((r["last"] for r in _index(self.folder)), default=self.initialOffset()["line_id"])}

    def partitions(self, start: dict, end: dict) -> list[LineRange]:
        after, last = start["line_id"], end["line_id"]
        return [LineRange(r["path"], after, last) for r in _index(self.folder) if r["last"] > after and r["first"] <= last]

    def read(self, partition: LineRange):
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(partition.path)
        with system.open_input_file(path) as f:
            for batch in pq.ParquetFile(f).iter_batches(columns=["line_id", "line"]):
                ids = batch.column("line_id")
                yield batch.filter(pc.and_(pc.greater(ids, partition.after), pc.less_equal(ids, partition.last)))


class LineFeed(DataSource):
    """The ``line_feed`` format: a stream of the lines in the folder given as its path."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> LineFeedReader:
        return LineFeedReader(self.options["path"])


def read_line_feed(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of all lines in a feed, each once."""
    spark.dataSource.register(LineFeed)
    return spark.readStream.format(FORMAT).load(folder)
