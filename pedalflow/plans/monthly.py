"""The trip table partitioned by start month, so that reads and writes touch only the relevant partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.dates import format_month
from pedalflow.operators.merge import replace_groups
from pedalflow.schemas import TRIP_SCHEMA
from pedalflow.sources.tables import Table

MONTH_COLUMN = "start_month"
MONTHLY_SCHEMA = f"{TRIP_SCHEMA}, source_file string, {MONTH_COLUMN} string"


def add_extracts(trips_df: DataFrame, table: Table) -> None:
    """Write the trips of complete extracts partitioned by start month, using 'unknown' for null start dates.

    A new extract only appends files to the partitions it has trips in. A previously loaded extract replaces
    its own rows in those partitions, so reloading it is idempotent.
    """
    monthly_df = trips_df.withColumn(
        MONTH_COLUMN, F.coalesce(format_month("start_date"), F.lit("unknown"))
    )
    replace_groups(
        table,
        monthly_df,
        monthly_df.select(MONTH_COLUMN, "source_file").distinct(),
        MONTH_COLUMN,
    )
