"""Manage Parquet tables in a Spark catalog namespace."""

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from hashmark.operators.relational import literal_table, quoted, union_by_name
from hashmark.scratch import is_under_dir, new_scratch_path
from hashmark.session import run_concurrently
from hashmark.sources.storage import OwnedDirectories, list_subdirs

log = logging.getLogger(__name__)

_INVENTORY_SCHEMA = "table_id string, present boolean, row_count bigint, column_count int, description string"
_PUBLISHED = "_published"

Partitioning = str | Sequence[str]


class Namespace:
    """A database that stores each table in ``<location>/<table>``. It is created on the first write.

    Replacing a table writes a new version to its own subdirectory. The ``_published`` commit marker and the catalog
    update follow only after the write completes, so a failed write leaves the table unchanged. Old versions are
    deleted only by the run that wrote them; :meth:`superseded` lists those that remain.
    """

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        self._requested = str(location or "")
        self._location: str | None = None
        self._own = OwnedDirectories(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Namespace":
        """Return a new, empty namespace in the shared scratch directory, for trial runs."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "tables")
        )

    def create(self) -> str:
        """Create the namespace if it doesn't exist, and return its location."""
        if self._location is None:
            sql_args = {"name": self.name, "location": self._requested}
            location_clause = "LOCATION :location" if self._requested else ""
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) {location_clause}",
                args=sql_args,
            )
            metadata = dict(
                self.spark.sql(
                    "DESCRIBE NAMESPACE IDENTIFIER(:name)", args=sql_args
                ).collect()
            )
            actual_location = unquote(metadata["Location"])
            if self._requested and not is_under_dir(actual_location, self._requested):
                raise ValueError(
                    f"namespace {self.name} already exists at {actual_location}, not at {self._requested}"
                )
            self._location = actual_location
        return self._location

    def path(self, table: str) -> str:
        """Return the table's data directory, which is the latest published version for a versioned table."""
        return "/".join([self.create(), table, *self._versions(table)[-1:]])

    def superseded(self, table: str) -> list[str]:
        """List the directories of a table's earlier versions, oldest first, for retention cleanup."""
        return [
            f"{self.create()}/{table}/{version}"
            for version in self._versions(table)[:-1]
        ]

    def qualified(self, table: str) -> str:
        return f"{self.name}.{quoted(table)}"

    def table_names(self) -> list[str]:
        """List the tables in the namespace, excluding temporary views."""
        if not self.spark.catalog.databaseExists(self.name):
            return []
        tables = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", args={"name": self.name}
        ).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def read_if_exists(self, table: str) -> DataFrame | None:
        """Read the table, or return None if it doesn't exist. An empty table returns an empty DataFrame."""
        return (
            self.read(table)
            if self.spark.catalog.tableExists(self.qualified(table))
            else None
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        description: str | None = None,
        partition_by: Partitioning = (),
    ) -> int:
        """Replace a table's data, schema and description, and return the new row count."""
        return self.replace_all({table: df}, {table: description}, partition_by)[table]

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        descriptions: Mapping[str, str | None] | None = None,
        partition_by: Partitioning = (),
    ) -> dict[str, int]:
        """Write tables concurrently, publish them if all writes succeed, and return their row counts."""
        versions = {table: self._next_version(table) for table in tables}
        version_dirs = {
            table: f"{self.create()}/{table}/{version}"
            for table, version in versions.items()
        }

        def write_version(table: str) -> int:
            self._own.create(version_dirs[table])
            tables[table].write.parquet(
                version_dirs[table], "append", _partition_columns(partition_by) or None
            )
            return (
                self.spark.read.schema(tables[table].schema)
                .parquet(version_dirs[table])
                .count()
            )

        try:
            row_counts = dict(
                zip(tables, run_concurrently(self.spark, write_version, tables))
            )
        except Exception:
            log.error(
                "Left %s in %s unchanged, because one of them can't be built",
                ", ".join(tables),
                self.name,
            )
            for version_dir in version_dirs.values():
                self._own.remove(version_dir)
            raise
        for table, df in tables.items():
            self._publish(
                table,
                versions[table],
                df.schema,
                (descriptions or {}).get(table),
                partition_by,
            )
            log.info(
                "Stored %s rows in %s.%s", f"{row_counts[table]:,}", self.name, table
            )
        return row_counts

    def describe(self, table: str, description: str) -> None:
        sql_args = {"table": self.qualified(table), "text": description}
        self.spark.sql("COMMENT ON TABLE IDENTIFIER(:table) IS :text", args=sql_args)

    def description(self, table: str) -> str | None:
        return self.spark.catalog.getTable(self.qualified(table)).description

    def ensure(
        self, table: str, columns: Mapping[str, str], partition_by: Partitioning = ()
    ) -> DataFrame:
        """Create the table or add any missing columns, then read it.

        A table missing from the catalog is registered over the existing files in its directory, keeping all their
        columns. This lets incremental jobs resume when the catalog doesn't persist across sessions.
        """
        existing_df = self.read_if_exists(table)
        if existing_df is None:
            path = self.path(table)
            self.no_rows(columns).write.parquet(
                path, "append", _partition_columns(partition_by) or None
            )
            columns = {
                **columns,
                **_exclude_columns(self._columns_of_files(path), columns),
            }
            self._register(table, path, self.no_rows(columns).schema, partition_by)
        elif missing := _exclude_columns(columns, existing_df.columns):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD COLUMNS ({self.no_rows(missing).schema.toDDL()})"
            )
        self._refresh(table, partitioned=bool(partition_by))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name."""
        df.select(*map(quoted, self.read(table).columns)).write.insertInto(
            self.qualified(table)
        )

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: Partitioning
    ) -> None:
        """Dynamically overwrite only the partitions present in ``df``, which must not read from the target table.

        Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
        """
        writer = df.hint("rebalance", *_partition_columns(partition_by)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path(table), "overwrite", _partition_columns(partition_by))
        self._refresh(table, partitioned=True)

    def clear(self, table: str, partition: Mapping[str, int] | None = None) -> None:
        """Truncate a table or one of its partitions by overwriting it with an empty DataFrame."""
        empty_df = self.no_rows(dict(self.read(table).drop(*(partition or {})).dtypes))
        target = f"{self.qualified(table)} {_partition_clause(partition) if partition else ''}"
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{no_rows}}", no_rows=empty_df
        )

    def add_partition(self, table: str, partition: Mapping[str, int]) -> None:
        """Register a partition written directly to the table's directory, without listing other partitions."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS {_partition_clause(partition)}"
        )

    def forget_partition(self, table: str, partition: Mapping[str, int]) -> None:
        """Drop a partition from the catalog without deleting its files."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {_partition_clause(partition)}"
        )

    def replace_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def no_rows(self, columns: Mapping[str, str]) -> DataFrame:
        """Return an empty DataFrame with the given column names and types."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            for name, dtype in columns.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs)

    def has_partitions(self, table: str, column: str) -> bool:
        """Check whether the table has partition directories for ``column``, regardless of catalog metadata."""
        return any(
            name.startswith(f"{column}=")
            for name in list_subdirs(self.spark, self.path(table))
        )

    def recover(self) -> None:
        """Register tables that exist in storage but are missing from the catalog. Descriptions are not restored."""
        for table in sorted(
            set(list_subdirs(self.spark, self.create())) - set(self.table_names())
        ):
            try:
                self.spark.catalog.createTable(
                    self.qualified(table), self.path(table), "parquet"
                )
            except AnalysisException as error:
                log.warning(
                    "%s holds no table: %s", self.path(table), error.getCondition()
                )
            else:
                self._refresh(
                    table, partitioned=bool(list_subdirs(self.spark, self.path(table)))
                )

    def inventory(self, tables: Iterable[str] | None = None) -> DataFrame:
        """Return each table's existence, exact row count, column count and description. Defaults to all tables."""
        summaries = [literal_table(self.spark, [], _INVENTORY_SCHEMA)]
        for table in self.table_names() if tables is None else tables:
            existing_df = self.read_if_exists(table)
            if existing_df is None:
                summaries.append(
                    literal_table(
                        self.spark,
                        [{"table_id": table, "present": False}],
                        _INVENTORY_SCHEMA,
                    )
                )
                continue
            summaries.append(
                existing_df.agg(
                    lit(table).alias("table_id"),
                    lit(True).alias("present"),
                    count("*").alias("row_count"),
                    lit(len(existing_df.columns)).alias("column_count"),
                    lit(self.description(table)).cast("string").alias("description"),
                )
            )
        return union_by_name(summaries)

    def row_counts(self) -> DataFrame:
        """Return ``table_id`` and ``row_count`` for every table, to verify a refresh."""
        return self.inventory().select("table_id", "row_count")

    def _versions(self, table: str) -> list[str]:
        return list_subdirs(self.spark, f"{self.create()}/{table}/{_PUBLISHED}")

    def _next_version(self, table: str) -> str:
        """Return the next sortable version ID. Its random suffix avoids collisions with output from aborted runs."""
        latest_number = max(
            (int(version[1:].partition("-")[0]) for version in self._versions(table)),
            default=0,
        )
        return f"v{latest_number + 1:010}-{uuid.uuid4().hex[:12]}"

    def _publish(
        self,
        table: str,
        version: str,
        schema: StructType,
        description: str | None,
        partition_by: Partitioning,
    ) -> None:
        """Point the table at ``version``, retaining the previous version for in-flight reads."""
        table_dir = f"{self.create()}/{table}"
        qualified_name = self.qualified(table)
        existing_df = self.read_if_exists(table)
        can_swap_location = (
            existing_df is not None
            and existing_df.schema == schema.toNullable()
            and self.description(table) == description
            and not partition_by
            and not any(
                column.isPartition
                for column in self.spark.catalog.listColumns(qualified_name)
            )
        )
        self._own.create(f"{table_dir}/{_PUBLISHED}/{version}")
        if can_swap_location:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION :path",
                args={"path": f"{table_dir}/{version}"},
            )
        else:
            if existing_df is not None:
                self.spark.sql(f"DROP TABLE {qualified_name}")
            self._register(table, f"{table_dir}/{version}", schema, partition_by)
            if description is not None:
                self.describe(table, description)
        self._refresh(table, partitioned=bool(partition_by))
        for old_version in self._versions(table)[:-2]:
            self._own.remove(f"{table_dir}/{old_version}")
            self._own.remove(f"{table_dir}/{_PUBLISHED}/{old_version}")

    def _register(
        self, table: str, path: str, schema: StructType, partition_by: Partitioning
    ) -> None:
        clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, _partition_columns(partition_by)))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({schema.toNullable().toDDL()}) USING parquet {clause} LOCATION :at",
            args={"at": path},
        )

    def _columns_of_files(self, path: str) -> dict[str, str]:
        try:
            return dict(self.spark.read.parquet(path, mergeSchema=True).dtypes)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return {}

    def _refresh(self, table: str, partitioned: bool) -> None:
        """Refresh catalog metadata to pick up files written directly to the table's directory."""
        if partitioned:
            self.spark.sql(f"REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.qualified(table))


def _partition_columns(partition_by: Partitioning) -> list[str]:
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def _exclude_columns(
    columns: Mapping[str, str], excluded: Iterable[str]
) -> dict[str, str]:
    excluded_lower = {name.lower() for name in excluded}
    return {
        name: dtype
        for name, dtype in columns.items()
        if name.lower() not in excluded_lower
    }


def _partition_clause(partition: Mapping[str, int]) -> str:
    return f"PARTITION ({', '.join(f'{quoted(column)} = {int(value)}' for column, value in partition.items())})"
