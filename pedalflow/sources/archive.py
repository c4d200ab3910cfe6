"""The raw archive: a directory with one Parquet table per input dataset."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pedalflow.schemas import ARCHIVE_SCHEMAS
from pedalflow.sources.files import file_stream


@dataclass
class Archive:
    """Lazy access to ``<folder>/<name>.parquet``. Explicit schemas avoid a schema inference job.

    With ``bytes_per_batch``, streams process a backlog in micro-batches of that size, so only one batch is
    replayed after a failure.
    """

    spark: SparkSession
    folder: str
    bytes_per_batch: int | None = field(default=None, kw_only=True)

    @cached_property
    def hires(self) -> DataFrame:
        """Raw trip records as string columns, each with its ``source_file``."""
        return self.read("hires")

    @cached_property
    def hire_files(self) -> DataFrame:
        """Every uploaded version of the depot extracts, as unparsed CSV text."""
        return self.read("hire_files")

    @cached_property
    def upload_events(self) -> DataFrame:
        """Object store notifications, one row per delivery."""
        return self.read("upload_events")

    @cached_property
    def stations(self) -> DataFrame:
        """The station list as string columns."""
        return self.read("stations")

    @cached_property
    def weather(self) -> DataFrame:
        """City-wide daily weather as string columns."""
        return self.read("weather")

    @cached_property
    def bank_holidays(self) -> DataFrame:
        """The public holiday calendar, one row per day."""
        return self.read("bank_holidays")

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table as a batch DataFrame."""
        return self.spark.read.schema(ARCHIVE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def read_stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly added files as a stream."""
        # The file source rejects a single file path, but accepts a glob that matches a file or a directory.
        glob = f"{self.folder}/{{{name}.parquet}}"
        reader = file_stream(self.spark, bytes_per_batch=self.bytes_per_batch)
        return reader.schema(ARCHIVE_SCHEMAS[name]).parquet(glob)
