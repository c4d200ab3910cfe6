"""Output tables backed by a directory of files, the session catalog or an external connector.

Tables support one writer at a time. Incrementally loaded tables store each load in its own partition, which
makes loads idempotent.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pedalflow.runtime import new_scratch_path, session_settings, get_checkpoint_dir
from pedalflow.sources.files import (
    count_glob_matches,
    is_file,
    create_file_if_absent,
    make_dirs,
    glob_paths,
    move_file,
    own_folder,
)

LOAD_ID = "load_id"

Schema = StructType | str


@dataclass(frozen=True)
class Table:
    """A path-based table in a self-describing file format, such as Parquet or ORC.

    Partitioned writes first shuffle by the partition column. Disable ``rebalance`` if the rows are already
    clustered by it.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = field(default=True, kw_only=True)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Table":
        """Return a new scratch table in the cluster's shared directory."""
        return cls(spark, new_scratch_path(spark, label))

    def child(self, name: str) -> "Table":
        """Return the table in a subdirectory, with the same format and options."""
        return Table(
            self.spark,
            f"{self.path}/{name}",
            self.format,
            self.options,
            rebalance=self.rebalance,
        )

    def exists(self) -> bool:
        """Return whether the table path contains committed data."""
        return self._holds("[!_.]*")

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Read the table, merging the schemas of all loads.

        If ``schema`` is given, read only its columns, and return an empty DataFrame if there is no data.
        """
        if schema is None:
            return self._load().drop(LOAD_ID)
        schema = _parse_schema(schema)
        if not self.exists():
            return self.spark.createDataFrame([], schema).limit(0)
        return self._load(schema).select(*schema.names)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of one load."""
        return self._partition_of(load_id).read()

    def read_loads(self) -> DataFrame:
        """Read the table, including the ``load_id`` column."""
        return self._load(
            StructType([*self.read().schema, StructField(LOAD_ID, StringType())])
        )

    def read_other_loads(self, schema: Schema, load_id: str) -> DataFrame:
        """Read all loads except ``load_id``, so that a retried load does not see its own earlier attempt."""
        df = self.read(
            StructType([*_parse_schema(schema), StructField(LOAD_ID, StringType())])
        )
        return df.filter(F.col(LOAD_ID) != load_id).drop(LOAD_ID)

    def append(self, rows: DataFrame, partition: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        self.recover()
        if partition != LOAD_ID and self._holds(f"{LOAD_ID}=*"):
            raise ValueError(
                f"{self.path} grows by loads; rows appended beside them would not be read."
            )
        self._writer(rows, partition).save(self.path, mode="append")

    def append_load(
        self, rows: DataFrame, load_id: str, partition: str | None = None
    ) -> DataFrame:
        """Append ``rows`` as one load, overwriting any earlier attempt, and return the stored rows."""
        self.recover()
        if self._holds("part-*"):
            raise ValueError(
                f"{self.path} holds rows outside any load, which a load would hide."
            )
        return self._partition_of(load_id).store(rows, partition)

    def replace_loads(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Overwrite the table with a single load and return the stored rows. More loads can be appended."""
        self._clear_for_load(rows, load_id)
        return self.append_load(rows, load_id)

    def replace(self, rows: DataFrame, partition: str | None = None) -> None:
        """Overwrite the table with ``rows``. Reject a path containing unrelated files, in case of a typo."""
        self.recover()
        self._overwrite(rows, partition)

    def rewrite(self, rows: DataFrame, partition: str | None = None) -> None:
        """Overwrite the table, or only the affected partitions, with rows that may be derived from it.

        The rows are first staged in full in a hidden sibling directory. If the job is killed during the
        overwrite, ``recover`` completes it from the staged copy, so no stored rows are lost.
        """
        with own_folder(self.spark, self._staging_prefix()) as staging_dir:
            staged_df = Table(self.spark, f"{staging_dir}/rows").store(rows)
            with own_folder(self.spark, f"{staging_dir}/ready-{partition or ''}"):
                self._publish(staged_df, partition)

    def recover(self) -> None:
        """Complete an interrupted ``rewrite``. Jobs must call this before reading the rows to rewrite."""
        for marker in glob_paths(self.spark, f"{self._staging_prefix()}-*/ready-*"):
            staging_dir, _, marker_name = marker.rpartition("/")
            if not count_glob_matches(self.spark, f"{staging_dir}/done"):
                self._publish(
                    self.spark.read.parquet(f"{staging_dir}/rows"),
                    marker_name.split("-")[1] or None,
                )
                make_dirs(self.spark, f"{staging_dir}/done")

    def store(self, rows: DataFrame, partition: str | None = None) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(rows, partition)
        return self._load(rows.schema)

    def require_layout(self, layout: str) -> None:
        """Record a new table's partition layout, or raise if a different layout is already recorded."""
        marker = f"_layout-{layout}"
        if self._holds(marker):
            return
        if self._holds("_layout-*"):
            raise ValueError(f"{self.path} was not created with the layout {layout}.")
        make_dirs(self.spark, f"{self.path}/{marker}")

    def _partition_of(self, load_id: str) -> "Table":
        return self.child(f"{LOAD_ID}={_validate_load_id(load_id)}")

    def _clear_for_load(self, rows: DataFrame, load_id: str) -> None:
        self.replace(
            rows.limit(0).withColumn(LOAD_ID, F.lit(_validate_load_id(load_id))),
            LOAD_ID,
        )

    def _move_in(self, staged_uris: Iterable[str]) -> None:
        """Move staged files into the table, then write ``_SUCCESS`` and refresh caches as Spark would."""
        make_dirs(self.spark, self.path)
        for uri in staged_uris:
            move_file(self.spark, unquote(uri), self.path)
        create_file_if_absent(self.spark, f"{self.path}/_SUCCESS")
        self.spark.catalog.refreshByPath(self.path)

    def _load(self, schema: StructType | None = None) -> DataFrame:
        merge_schema = schema is None and self._count(f"{LOAD_ID}=*") > 0
        reader = self.spark.read.option("mergeSchema", merge_schema)
        return reader.load(self.path, self.format, schema, **self.options)

    def _staging_prefix(self) -> str:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}.{name}.staged"

    def _publish(self, rows: DataFrame, partition: str | None) -> None:
        if partition:
            self._writer(rows, partition).save(
                self.path, mode="overwrite", partitionOverwriteMode="dynamic"
            )
        else:
            self._overwrite(rows, None)

    def _overwrite(self, rows: DataFrame, partition: str | None) -> None:
        if is_file(self.spark, self.path) or self._count("[!_.]*") > self._count(
            "{part-*,[!_.]*=*}"
        ):
            raise ValueError(
                f"{self.path} is not a table: it holds files that Spark did not write there."
            )
        self._writer(rows, partition).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )

    def _writer(self, rows: DataFrame, partition: str | None) -> DataFrameWriter:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        if partition and self.rebalance:
            rows = rows.hint("rebalance", partition)
        writer = rows.write.partitionBy(partition) if partition else rows.write
        return writer.format(self.format).options(**self.options)

    def _holds(self, pattern: str) -> bool:
        return self._count(pattern) > 0

    def _count(self, pattern: str) -> int:
        return count_glob_matches(self.spark, f"{self.path}/{pattern}")


@dataclass(frozen=True)
class CatalogTable:
    """A named table or view in the session catalog, used for loads, backfills and forecast inputs."""

    spark: SparkSession
    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the table."""
        return self.spark.table(self.name).drop(LOAD_ID)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of one load."""
        return (
            self.spark.table(self.name).filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)
        )

    def append_load(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Append ``rows`` as one load, overwriting any earlier attempt, and return the stored rows."""
        empty_df = rows.limit(0).withColumn(LOAD_ID, F.lit(load_id))
        empty_df.write.saveAsTable(
            self.name, self.format, "ignore", partitionBy=LOAD_ID, **self.options
        )
        target = (
            f"IDENTIFIER(:name) PARTITION ({LOAD_ID} = '{_validate_load_id(load_id)}')"
        )
        statement = f"INSERT OVERWRITE {target} BY NAME SELECT * FROM {{rows}}"
        rows.sparkSession.sql(statement, {"name": self.name}, rows=rows)
        self.spark.catalog.refreshTable(self.name)
        return self.read_load(load_id)

    def replace_loads(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Overwrite the table with a single load and return the stored rows. More loads can be appended."""
        load_df = rows.withColumn(LOAD_ID, F.lit(_validate_load_id(load_id)))
        load_df.write.saveAsTable(
            self.name, self.format, "overwrite", partitionBy=LOAD_ID, **self.options
        )
        return self.read_load(load_id)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        rows.write.saveAsTable(self.name, self.format, "overwrite", **self.options)


@dataclass(frozen=True)
class ConnectorTable:
    """A table in a warehouse or database, addressed by the format name and options of its Spark connector."""

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)

    def read(self) -> DataFrame:
        """Read the table."""
        return self._load().drop(LOAD_ID)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of one load."""
        return self._load().filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)

    def append_load(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Append ``rows`` as one load and return the stored rows.

        Connectors cannot overwrite part of a table, so a load that already has rows is skipped. This is
        correct if the connector commits writes atomically; otherwise delete a failed load before retrying.
        """
        load_df = rows.withColumn(LOAD_ID, F.lit(_validate_load_id(load_id)))
        # Appending an empty DataFrame creates the table if it does not exist.
        self._save(load_df.limit(0), "append")
        if self.read_load(load_id).isEmpty():
            self._save(load_df, "append")
        return self.read_load(load_id)

    def replace_loads(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Overwrite the table with a single load and return the stored rows. More loads can be appended."""
        self.replace(rows.withColumn(LOAD_ID, F.lit(_validate_load_id(load_id))))
        return self.read_load(load_id)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._save(rows, "overwrite")

    def _load(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()

    def _save(self, rows: DataFrame, mode: str) -> None:
        rows.write.format(self.format).options(**self.options).save(mode=mode)


AnyTable = Table | CatalogTable | ConnectorTable


@contextmanager
def staged_copy(
    rows: DataFrame, flag: str | None = None, bound_for: AnyTable | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in the shared directory, for reuse within the ``with`` block.

    If a boolean ``flag`` column is given, the copy is partitioned by it so each value can be read separately.
    If ``bound_for`` is a path-based table, the rows are staged next to it in its format, so the files can be
    moved into it.
    """
    spark = rows.sparkSession
    if isinstance(bound_for, Table):
        prefix = bound_for._staging_prefix()
        file_format = bound_for.format
        options = bound_for.options
    else:
        prefix = f"{get_checkpoint_dir(spark)}/staged"
        file_format = "parquet"
        options = {}
    with own_folder(spark, prefix) as staging_dir:
        # One concurrent writer per partition value avoids a sort in each task.
        with session_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": 3} if flag else {}
        ):
            rows.write.save(
                f"{staging_dir}/rows", file_format, partitionBy=flag, **options
            )
        yield spark.read.load(
            f"{staging_dir}/rows", file_format, rows.schema, **options
        )


def swap_in_load(table: AnyTable, rows: DataFrame, load_id: str) -> DataFrame:
    """Like ``replace_loads``, but the table keeps its old rows until all new ones are staged.

    For path-based tables the staged files are moved, so rows are written only once. Other tables copy them.
    """
    with staged_copy(rows, bound_for=table) as staged_df:
        if not isinstance(table, Table):
            return table.replace_loads(staged_df, load_id)
        load_partition = table._partition_of(load_id)
        table._clear_for_load(staged_df, load_id)
        load_partition._move_in(staged_df.inputFiles())
        return load_partition.read(rows.schema)


@contextmanager
def swap_in_flagged(table: AnyTable, rows: DataFrame, flag: str) -> Iterator[DataFrame]:
    """Stage ``rows``, yield those where ``flag`` is false, then overwrite the table with the flagged rows.

    For path-based tables the staged files are moved, so rows are written only once. Other tables copy them.
    """
    with staged_copy(rows, flag, bound_for=table) as staged_df:
        yield staged_df.filter(~F.col(flag)).drop(flag)
        flagged_df = staged_df.filter(F.col(flag)).drop(flag)
        if isinstance(table, Table):
            # The truncated table must not get a _SUCCESS marker until the staged files are moved in.
            with session_settings(
                table.spark,
                {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"},
            ):
                table.replace(flagged_df.limit(0))
            table._move_in(
                uri
                for uri in staged_df.inputFiles()
                if uri.split("/")[-2] == f"{flag}=true"
            )
        else:
            table.replace(flagged_df)


def _parse_schema(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", load_id):
        raise ValueError(
            f"A load id may hold only letters, digits, '_' and '-', not {load_id!r}."
        )
    return load_id
