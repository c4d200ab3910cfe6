"""Readers for CSV files with headers: trip extracts, stations and weather. All columns are read as strings."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalflow.functions.csv_text import parse_header_names
from pedalflow.schemas import ARCHIVE_SCHEMAS, TRIP_HEADERS, string_schema
from pedalflow.sources.files import file_stream, is_file
from pedalflow.sources.uploads import header_positions, missing_headers, parse_uploads

# Quotes are escaped by doubling. With enforceSchema off, a file whose header differs from the schema fails the
# read instead of having its columns silently swapped. That validation also fails on unnamed columns, so it is
# skipped where headers cannot differ.
CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
NO_HEADER_REASON = "has no readable header"
# Incoming uncompressed files up to this size are read whole. Others are scanned, and split where possible.
WHOLE_FILE_BYTES = 2 * 1024 * 1024
COMPRESSED_NAME_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing a required column."""


@dataclass(frozen=True)
class Extracts:
    """Trip extracts in a file, directory or glob, read as the nine raw columns plus ``source_file``.

    Attributes:
        path: Location of the extracts. Subdirectories are included.
        in_parts: Each extract is a ``source_file=<name>`` directory of part files in the standard layout,
            which is how Spark exports an extract too large for one task. Otherwise each file is one extract,
            identified by its URI.
        multiline: Allow line breaks inside quoted fields. Spark then cannot split a file between tasks.
        mixed_layouts: Let ``read`` map columns by each file's own header, at the cost of an extra pass.
    """

    path: str
    in_parts: bool = False
    multiline: bool = False
    mixed_layouts: bool = False

    def __post_init__(self) -> None:
        if self.in_parts and self.mixed_layouts:
            raise ValueError("Extracts in parts must all have the usual layout.")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all extracts. Columns are matched by header name, ignoring case, order and extra columns."""
        if self.mixed_layouts:
            raw_df, missing_by_uri = self._read_by_header(spark, [self.path])
            for uri, missing in missing_by_uri.items():
                if missing:
                    raise MissingColumnsError(f"The header of {uri} lacks {missing}.")
            return raw_df
        schema = self._usual_schema() if self.in_parts else None
        reader = spark.read.options(**self._options())
        df = reader.csv(self.path, schema, enforceSchema=is_file(spark, self.path))
        _require_columns(df, TRIP_HEADERS, self.path)
        return self._raw_trips(df)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream extracts as they arrive. They must have the nine standard columns in the standard order."""
        reader = file_stream(spark).options(**self._options())
        return self._raw_trips(reader.csv(self.path, self._usual_schema()))

    def arriving_files(
        self,
        spark: SparkSession,
        files_per_batch: int | None,
        bytes_per_batch: int | None,
    ) -> DataFrame:
        """Return a stream with the ``uri`` of each new non-empty file.

        Small files include their ``content``, for ``parse_file_contents``. It is null for files that need
        ``read_files``: large or compressed files, and all files when ``multiline`` is set.
        """
        reader = file_stream(spark, files_per_batch, bytes_per_batch)
        files = reader.load(
            self.path, "binaryFile", FILE_SCHEMA, recursiveFileLookup=True
        )
        uri = F.col("_metadata.file_path")
        # Only a filter on length prevents Spark from loading a file's content.
        is_small = F.col("length") <= (0 if self.multiline else WHOLE_FILE_BYTES)
        text = F.when(
            ~uri.rlike(COMPRESSED_NAME_PATTERN), F.col("content").cast("string")
        )
        small_files = files.filter(is_small).select(
            uri.alias("uri"), text.alias("content")
        )
        return small_files.unionByName(
            files.filter(~is_small).select(uri.alias("uri")), allowMissingColumns=True
        )

    def read_files(
        self, spark: SparkSession, uris: list[str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Read each file by its own header. Return the valid files' records and rejection reasons by URI."""
        raw_df, missing_by_uri = self._read_by_header(spark, list(map(_glob_of, uris)))
        headerless = {
            uri: NO_HEADER_REASON for uri in uris if uri not in missing_by_uri
        }
        return raw_df, headerless | {
            uri: f"lacks {missing}"
            for uri, missing in missing_by_uri.items()
            if missing
        }

    def _read_by_header(
        self, spark: SparkSession, paths: list[str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return the records, scanned once per column layout, and the missing columns per readable header."""
        files_by_layout = defaultdict(list)
        missing_by_uri = {}
        for uri, positions, missing in (
            _read_headers(spark, paths).toLocalIterator() if paths else ()
        ):
            missing_by_uri[uri] = missing
            if not missing:
                files_by_layout[tuple(positions)].append(_glob_of(uri))
        raw_df = spark.createDataFrame([], ARCHIVE_SCHEMAS["hires"]).limit(0)
        for positions, files in files_by_layout.items():
            names = dict(zip(positions, TRIP_HEADERS))
            schema = string_schema(
                *(names.get(pos, f"unused_{pos}") for pos in range(1, max(names) + 1))
            )
            raw_df = raw_df.unionByName(
                self._raw_trips(self._read_by_position(spark, files, schema))
            )
        return raw_df, missing_by_uri

    def _read_by_position(
        self, spark: SparkSession, files: list[str], schema: StructType
    ) -> DataFrame:
        reader = spark.read.options(**self._options()).option("enforceSchema", True)
        if self.multiline:
            return reader.csv(files, schema)
        # By default, Spark also treats a carriage return inside a field as a line separator.
        df = reader.option("lineSep", "\n").csv(files, schema)
        return df.withColumns(
            {name: _strip_carriage_return(F.col(name)) for name in TRIP_HEADERS}
        )

    def _options(self) -> dict:
        return {
            **CSV_OPTIONS,
            "multiLine": self.multiline,
            "recursiveFileLookup": not self.in_parts,
        }

    def _usual_schema(self) -> StructType:
        return string_schema(*TRIP_HEADERS, *(["source_file"] if self.in_parts else []))

    def _raw_trips(self, rows: DataFrame) -> DataFrame:
        source_file = (
            F.coalesce("source_file", F.lit(""))
            if self.in_parts
            else F.col("_metadata.file_path")
        )
        return rows.select(*TRIP_HEADERS, source_file).toDF(
            *TRIP_HEADERS.values(), "source_file"
        )


def parse_file_contents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``uri`` and ``content`` rows. Return the records and each file's rejection ``reason``, if any.

    Headers are resolved on the executors, so the files are neither collected nor listed again.
    """
    files = files.withColumnRenamed("uri", "source_file")
    names = F.col("names")
    missing_columns_reason = F.concat(
        F.lit("lacks "), F.nullif(missing_headers(names), F.lit(""))
    )
    reason = (
        F.when(names.isNull(), NO_HEADER_REASON)
        .otherwise(missing_columns_reason)
        .alias("reason")
    )
    reasons_df = files.withColumn("names", parse_header_names("content")).select(
        "source_file", reason
    )
    return (
        parse_uploads(files, ["source_file"]).select(*ARCHIVE_SCHEMAS["hires"].names),
        reasons_df,
    )


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read the id and coordinates of every listed station."""
    columns = ("id", "latitude", "longitude")
    return _read_dimension(spark, path, columns).select(*columns)


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns of the daily weather. ``date``, ``prcp`` and ``tavg`` are required."""
    return _read_dimension(spark, path, ("date", "prcp", "tavg"))


def _read_dimension(
    spark: SparkSession, path: str, required: Iterable[str]
) -> DataFrame:
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, multiLine=True, enforceSchema=is_file(spark, path)
    )
    _require_columns(df, required, path)
    return df


def _require_columns(rows: DataFrame, required: Iterable[str], path: str) -> None:
    present = {name.lower() for name in rows.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"The header of {path} lacks {', '.join(missing)}; it has {rows.columns}."
        )


def _read_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the required column positions and missing columns for each file with a readable header.

    Only the header is parsed. One row per file is no larger than the file listing Spark keeps to plan a scan.
    """
    return (
        spark.read.option("ignoreCorruptFiles", True)
        .text(paths, lineSep="\n", recursiveFileLookup=True)
        .withColumn("value", _strip_carriage_return(F.col("value")))
        .filter("_metadata.file_block_start = 0 AND value != ''")
        .selectExpr(
            "_metadata.file_path AS uri",
            "value",
            "monotonically_increasing_id() AS position",
        )
        .groupBy("uri")
        .agg(parse_header_names(F.min_by("value", "position")).alias("names"))
        .select(
            "uri", header_positions(F.col("names")), missing_headers(F.col("names"))
        )
    )


def _strip_carriage_return(text: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF. Return null if it was the only character."""
    return F.when(
        text.endswith("\r"), F.nullif(F.left(text, F.length(text) - 1), F.lit(""))
    ).otherwise(text)


def _glob_of(uri: str) -> str:
    """Decode a URI and escape its glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
