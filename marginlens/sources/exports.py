"""Export file sources: a table of file contents or a directory of files."""

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    expr,
    get,
    inline,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from marginlens.sources import filesystem, scratch
from marginlens.sources.csv_records import optimizer_barrier, parse_header
from marginlens.sources.schemas import FEEDS, Feed
from marginlens.sources.tables import (
    estimated_bytes,
    literal_table,
    read_table,
    table_path,
)

LINES_PER_BLOCK = 2_000
MAX_BROADCAST_SPLITS = 1_000_000

_SPLIT_BYTES = 128 * 2**20
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class Exports(Protocol):
    """A source of unparsed export files. Within a feed, file names sort in export order."""

    def file_counts(self) -> DataFrame:
        """Return `feed, file_count` for each feed that has files."""

    def lines(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return `file_name, feed, width, positions, split, record_no, text` for each line."""

    def numbered(self, records: DataFrame, stored: bool) -> DataFrame:
        """Return the records parsed from `lines`, without headers and numbered from 1 per file."""

    def documents(self, feed: Feed) -> DataFrame:
        """Return `file_name, body` for each file of a feed whose format is not splittable."""


def open_exports(spark: SparkSession, location: str) -> Exports:
    """Open a directory's `raw_files` table if it exists, otherwise the files in the directory."""
    if filesystem.exists(spark, table_path(location, "raw_files")):
        return ExportTable(read_table(spark, location, "raw_files"))
    return ExportFolder(spark, location)


class ExportTable:
    """Many small export files stored in one table with columns `file_name, feed, body`."""

    def __init__(self, files: DataFrame):
        self.files = files

    def file_counts(self) -> DataFrame:
        feed_files = self.files.filter(col("feed").isin(*FEEDS))
        return feed_files.groupBy("feed").agg(F.count("*").alias("file_count"))

    def lines(self, feeds: Sequence[Feed]) -> DataFrame:
        body = col("body")
        text = when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(
            body
        )
        lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
        files = (
            self.files.filter(col("feed").isin([feed.name for feed in feeds]))
            .select("file_name", "feed", optimizer_barrier(lines).alias("lines"))
            .filter(size("lines") > 1)
        )
        starts = sequence(lit(1), size("lines") - 1, lit(LINES_PER_BLOCK))
        blocks = transform(
            starts,
            lambda start: struct(start, F.slice("lines", start + 1, LINES_PER_BLOCK)),
        )
        blocks_df = files.select(
            "file_name",
            "feed",
            get("lines", 0).alias("header"),
            inline(blocks).alias("start", "block"),
        )
        record_no = (col("start") + col("offset")).cast("bigint")
        return (
            parse_header(self._on_all_cores(blocks_df), feeds)
            .select("*", posexplode("block").alias("offset", "text"))
            .select(
                "file_name",
                "feed",
                "width",
                "positions",
                record_no.alias("record_no"),
                "text",
            )
            .withColumn("split", lit(None).cast("bigint"))
        )

    def numbered(self, records: DataFrame, stored: bool) -> DataFrame:
        return scratch.stage(records, "feed") if stored else records

    def documents(self, feed: Feed) -> DataFrame:
        return self.files.filter(col("feed") == feed.name).select("file_name", "body")

    def _on_all_cores(self, blocks_df: DataFrame) -> DataFrame:
        """Repartition the line blocks if the table is too small for its scan to use all cores."""
        parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
        if estimated_bytes(self.files) > parallelism * _SPLIT_BYTES:
            return blocks_df
        return blocks_df.repartition(parallelism, "file_name", "start")


class ExportFolder:
    """Files named `<feed>*.csv` or `<feed>*.json`, or `<feed>*` directories of such files.

    CSV files can be any size: Spark reads them in splits, and record numbers are derived from
    per-split line counts. The text is scanned once for headers and once for parsing. It is never
    copied, and is only shuffled when there are more than `MAX_BROADCAST_SPLITS` splits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def file_counts(self) -> DataFrame:
        counts = {
            name: len(self._read(feed).inputFiles()) for name, feed in FEEDS.items()
        }
        rows = [
            {"feed": name, "file_count": count}
            for name, count in counts.items()
            if count
        ]
        return literal_table(self.spark, rows, "feed string, file_count bigint")

    def lines(self, feeds: Sequence[Feed]) -> DataFrame:
        lines = (
            reduce(DataFrame.union, [self._read(feed, lineSep="\n") for feed in feeds])
            .withColumn("text", _strip_carriage_return(col("text")))
            .filter(col("text") != "")
            .withColumn("record_no", monotonically_increasing_id())
        )
        # Each file has one feed; collect_set forces hash aggregation to avoid sorting the text.
        headers = lines.groupBy("file_name").agg(
            collect_set("feed")[0].alias("feed"),
            min_by("text", struct("split", "record_no")).alias("header"),
        )
        layouts = scratch.stage_lookup(
            parse_header(headers, feeds).drop("feed"), MAX_BROADCAST_SPLITS
        )
        return lines.join(layouts, "file_name")

    def numbered(self, records: DataFrame, stored: bool) -> DataFrame:
        # Line IDs are consecutive within a split but can change between scans, so materialize them.
        records = scratch.stage(records, "feed")
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split")
        )
        offsets = (
            records.dropna(subset="split")
            .groupBy("file_name", "split")
            .agg(F.count("*").alias("lines"), F.max("record_no").alias("last"))
            .select(
                "file_name",
                "split",
                (cumulative_lines - 1 - col("last")).alias("shift"),
            )
        )
        return (
            records.join(
                scratch.stage_lookup(offsets, MAX_BROADCAST_SPLITS),
                offsets.columns[:2],
                "left",
            )
            .withColumn("record_no", expr("record_no + coalesce(shift, 0)"))
            .filter("split IS NULL OR record_no > 0")
            .select(*records.columns)
        )

    def documents(self, feed: Feed) -> DataFrame:
        return self._read(feed, wholetext=True).select(
            "file_name", col("text").alias("body")
        )

    def _read(self, feed: Feed, **options) -> DataFrame:
        reader = self.spark.read.format("text").options(
            recursiveFileLookup=True,
            pathGlobFilter=f"*.{feed.file_format}{{,.gz,.bz2}}",
            **options,
        )
        try:
            text_df = reader.load(f"{self.folder}/{feed.name}*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return literal_table(
                self.spark,
                [],
                "file_name string, feed string, split bigint, text string",
            )
        return text_df.select(
            col("_metadata.file_path").alias("file_name"),
            lit(feed.name).alias("feed"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("text"),
        )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
