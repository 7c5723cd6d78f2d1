"""Catalog tables over plain Parquet, replaced by repointing their location.

Without a table format, Parquet tables cannot be updated in place. A rewrite
therefore goes to a fresh directory, and only then is the catalog table
pointed at it with ``ALTER TABLE ... SET LOCATION``. Readers see the old or
the new files, never a mix, and a table can be rebuilt from a query that
reads it. Old directories are left for a retention job; nothing is deleted.

Each table carries properties: a version counter, the change log it feeds
(if any) and stream bookkeeping (the last micro-batch applied and the source
position a full load reflects).
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION
from tidemark.sinks.manifests import Manifests
from tidemark.sinks.partitioning import Partitioning

VERSION = "tidemark.version"
CHANGE_LOG = "tidemark.changeLog"
CHECKPOINT = "tidemark.checkpoint"
COLUMNS = "tidemark.columns"
PARTITIONING = "tidemark.partitioning"
#: Flags that a table carries and every writer obeys: the most rows in a file, and whether
#: small files are folded together after rows were added.
ROWS_PER_FILE = "tidemark.rowsPerFile"
FOLD_FILES = "tidemark.foldFiles"
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain table or database name: {name!r}")
    return name


class TableStore:
    """Tables of one database (a layer such as ``landing`` or ``bronze``)
    whose files live under ``root/<database>/<table>/``.

    With ``kept``, a manifest of every table is written beside the files, and tables that
    the catalog has forgotten since are declared again from it.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, *, kept: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _check_ident(database)
        self._props: dict[str, dict[str, str]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/{self.database}'"
        )
        self._manifests = Manifests(spark, f"{self.root}/manifests/{self.database}") if kept else None
        # For each table: columns, location, and the partitions that lie elsewhere or were dropped (None).
        self._states: dict[str, dict] = self._manifests.read() if kept else {}
        for table, state in self._states.items():
            if state["location"] and not self.exists(table):
                self._restore(table, state)

    # -- names and metadata -------------------------------------------------
    def ident(self, table: str) -> str:
        return f"{self.database}.{_check_ident(table)}"

    def folder(self, table: str) -> str:
        return f"{self.root}/{self.database}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.ident(table))

    def properties(self, table: str) -> dict[str, str]:
        """Table properties, read from the catalog once and then kept in step
        with the changes made through this store."""
        if table not in self._props:
            rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident(table)}").collect()
            self._props[table] = {r["key"]: r["value"] for r in rows}
        return dict(self._props[table])

    def set_properties(self, table: str, props: dict[str, str]) -> None:
        """``ALTER TABLE ... SET TBLPROPERTIES``; also how change capture is turned on."""
        if not props:
            return
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {self.ident(table)} SET TBLPROPERTIES ({pairs})")
        self._props.pop(table, None)
        self._keep(table)

    def _keep(self, table: str) -> None:
        """Write the table's manifest. Its location and properties change in it together."""
        if self._manifests is not None:
            own = {k: v for k, v in self.properties(table).items() if k.startswith("tidemark.")}
            self._manifests.write(table, {**self._states[table], "properties": own})

    def _restore(self, table: str, state: dict) -> None:
        """Declare a table again from its manifest."""
        partitioning = Partitioning.decode(state["properties"].get(PARTITIONING))
        self._declare(table, state["columns"], state["location"], state["properties"], partitioning)
        if state["partitions"]:
            self._place_partitions(table, partitioning.column, state["partitions"])

    def version(self, table: str) -> int:
        return int(self.properties(table).get(VERSION, "0")) if self.exists(table) else 0

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(table)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise KeyError(f"no location for {table}")

    def rows_per_file(self, table: str) -> int | None:
        """The most rows a file of the table may have, if it is flagged so."""
        flag = self.properties(table).get(ROWS_PER_FILE) if self.exists(table) else None
        return int(flag) if flag else None

    def partitioning(self, table: str) -> Partitioning | None:
        return Partitioning.decode(self.properties(table).get(PARTITIONING))

    # -- reading -------------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """The table, with its columns in the order they were written and
        without the hidden partition column."""
        df = self.spark.table(self.ident(table))
        order = self.properties(table).get(COLUMNS)
        return df.select(*order.split(",")) if order else df

    def read_partitions(self, table: str, values: Sequence[str]) -> DataFrame:
        """Only the rows of the listed partitions (pruned in the catalog)."""
        p = self.partitioning(table)
        df = self.spark.table(self.ident(table)).filter(F.col(p.column).cast("string").isin(list(values)))
        return df.select(*self.properties(table)[COLUMNS].split(","))

    def read_since(self, table: str, day) -> DataFrame:
        """Rows whose partitioning date is on or after ``day`` (a date column
        or value); whole older partitions are pruned before any file is read."""
        p = self.partitioning(table)
        df = self.spark.table(self.ident(table))
        day_col = day if isinstance(day, Column) else F.lit(day).cast("date")
        if p is not None:
            df = df.filter(F.col(p.column) >= p.value(day_col)).filter(F.col(p.source) >= day_col)
        order = self.properties(table).get(COLUMNS)
        return df.select(*order.split(",")) if order else df

    def read_touched(self, table: str, rows: DataFrame) -> DataFrame:
        """The table's rows in the partitions that ``rows`` fall into (all
        rows when unpartitioned): what a keyed merge of ``rows`` can meet.
        Only the distinct partition values reach the driver."""
        p = self.partitioning(table)
        if p is None:
            return self.read(table)
        values = rows.select(p.value().cast("string")).distinct().collect()
        return self.read_partitions(table, sorted(r[0] for r in values if r[0] is not None))

    def partitions(self, table: str) -> set[str]:
        """Values of the partition column that the table holds."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.ident(table)}").collect()
        return {r[0].split("=", 1)[1] for r in rows}

    # -- writing -------------------------------------------------------------
    def write_version(
        self,
        table: str,
        df: DataFrame,
        *,
        max_records_per_file: int | None = None,
        partitioning: Partitioning | None = None,
        laid_out: bool = False,
    ) -> str:
        """Write ``df`` to a new directory of ``table`` and return its path.

        The table is not changed until :meth:`publish` points it there.
        With a partitioning, rows are shuffled once on the partition value and
        adaptive execution balances the write: few files per partition, and
        large partitions split over several tasks. Rows that are ``laid_out`` already, in
        tasks that each hold few partitions, are written as they come.
        """
        path = f"{self.folder(table)}/v{self.version(table) + 1:08d}-{uuid.uuid4().hex[:8]}"
        if partitioning is not None:
            df = df.withColumn(partitioning.column, partitioning.value())
            df = df if laid_out else df.hint("rebalance", partitioning.column)
        writer = df.write.mode("errorifexists").format("parquet")
        max_records_per_file = max_records_per_file or self.rows_per_file(table)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        if partitioning is not None:
            writer = writer.partitionBy(partitioning.column)
        writer.save(path)
        return path

    def read_version(self, path: str, schema: T.StructType, partitioning: Partitioning | None) -> DataFrame:
        """A folder written by :meth:`write_version`, with the given columns."""
        full = schema
        if partitioning is not None:
            full = T.StructType(list(schema.fields) + [T.StructField(partitioning.column, T.DateType())])
        return self.spark.read.schema(full).parquet(path).select(*schema.names)

    def _create(self, table, path, schema_df: DataFrame, props: dict[str, str], partitioning) -> None:
        fields = [[f.name, f.dataType.simpleString()] for f in schema_df.schema.fields]
        self._states[table] = {"columns": fields, "location": path, "partitions": {}}
        self._declare(table, fields, path, props, partitioning)
        self._keep(table)

    def _declare(self, table: str, fields: list, path: str, props: dict[str, str], partitioning) -> None:
        ident = self.ident(table)
        fields = list(fields)
        meta = {COLUMNS: ",".join(n for n, _ in fields), **props}
        parts = ""
        if partitioning is not None:
            fields.append((partitioning.column, "date"))
            parts = f" PARTITIONED BY ({partitioning.column})"
            meta[PARTITIONING] = partitioning.encode()
        cols = ", ".join(f"`{n}` {t}" for n, t in fields)
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in meta.items())
        self.spark.sql(
            f"CREATE TABLE {ident} ({cols}) USING parquet{parts} LOCATION '{path}' TBLPROPERTIES ({pairs})"
        )
        if partitioning is not None:
            self.spark.sql(f"ALTER TABLE {ident} RECOVER PARTITIONS")
        self._props.pop(table, None)

    def publish(
        self,
        table: str,
        path: str,
        schema_df: DataFrame,
        props: dict[str, str] | None = None,
        partitioning: Partitioning | None = None,
    ) -> int:
        """Point ``table`` at ``path`` (creating it if absent); returns the new version.

        An unpartitioned table is repointed in one catalog call, and a
        partitioned one partition by partition, so readers always find it.
        Only a table whose columns or partitioning change is declared again.
        """
        version = self.version(table) + 1
        all_props = {VERSION: str(version), **(props or {})}
        ident = self.ident(table)
        if self.exists(table):
            partitioning = partitioning or self.partitioning(table)
            columns = [(f.name, f.dataType.simpleString()) for f in schema_df.schema]
            stored = [(f.name, f.dataType.simpleString()) for f in self.read(table).schema]
            if columns != stored or partitioning != self.partitioning(table):
                own = {k: v for k, v in self.properties(table).items() if k.startswith("tidemark.") and k != COLUMNS}
                self.spark.sql(f"DROP TABLE {ident}")
                self._create(table, path, schema_df, {**own, **all_props}, partitioning)
            elif partitioning is not None:
                return self.publish_partitions(table, path, None, all_props)
            else:
                self.spark.sql(f"ALTER TABLE {ident} SET LOCATION '{path}'")
                self._states.setdefault(table, {})["location"] = path
                self.set_properties(table, all_props)
        else:
            self._create(table, path, schema_df, all_props, partitioning)
        self.spark.catalog.refreshTable(ident)
        return version

    def publish_partitions(
        self,
        table: str,
        path: str,
        touched: Sequence[str] | None,
        props: dict[str, str] | None = None,
    ) -> int:
        """Swap only the ``touched`` partitions (None: all) of ``table`` for those
        written under ``path``; a touched partition that was not written is dropped.

        Each partition is repointed by itself, so other partitions are never
        rewritten; a reader may see some touched partitions before the rest.
        """
        col = self.partitioning(table).column
        ident = self.ident(table)
        files = self.spark.read.schema(self.spark.table(ident).schema).parquet(path).inputFiles()
        written = {f.split(f"/{col}=", 1)[1].split("/", 1)[0] for f in files}
        places = {
            value: f"{path}/{col}={value}" if value in written else None
            for value in (sorted(written | self.partitions(table)) if touched is None else touched)
        }
        self._place_partitions(table, col, places)
        self._states.setdefault(table, {}).setdefault("partitions", {}).update(places)
        version = self.version(table) + 1
        self.set_properties(table, {VERSION: str(version), **(props or {})})
        self.spark.catalog.refreshTable(ident)
        return version

    def _place_partitions(self, table: str, col: str, places: dict[str, str | None]) -> None:
        """Point each partition at its place, adding those that are new; a place of None drops it."""
        ident, existing = self.ident(table), self.partitions(table)
        for value in sorted(existing & places.keys()):
            if places[value]:
                self.spark.sql(f"ALTER TABLE {ident} PARTITION ({col} = '{value}') SET LOCATION '{places[value]}'")
        added = [f"PARTITION ({col} = '{v}') LOCATION '{place}'" for v, place in places.items() if place and v not in existing]
        dropped = [f"PARTITION ({col} = '{v}')" for v, place in places.items() if not place and v in existing]
        if added:
            self.spark.sql(f"ALTER TABLE {ident} ADD {' '.join(added)}")
        if dropped:
            self.spark.sql(f"ALTER TABLE {ident} DROP {', '.join(dropped)}")

    def replace(
        self,
        table: str,
        df: DataFrame,
        *,
        props: dict[str, str] | None = None,
        max_records_per_file: int | None = None,
        partitioning: Partitioning | None = None,
        laid_out: bool = False,
    ) -> int:
        """Replace the contents (and schema) of ``table`` with ``df``.

        Safe when ``df`` reads ``table`` itself: the new files are complete
        before the table is repointed.
        """
        if partitioning is None and self.exists(table):
            partitioning = self.partitioning(table)
        path = self.write_version(
            table, df, max_records_per_file=max_records_per_file, partitioning=partitioning, laid_out=laid_out
        )
        return self.publish(table, path, df, props, partitioning)

    def append(self, table: str, df: DataFrame, props: dict[str, str] | None = None) -> int:
        """Add the rows of ``df`` to ``table`` as new files, and set ``props`` on it.

        Unpartitioned tables get new files in their folder; partitioned ones
        take the rows through ``INSERT INTO``, which writes each row into its
        partition's current location and registers new partitions.
        """
        if not self.exists(table):
            return self.replace(table, df, props=props)
        rows = df.select(*self.read(table).columns)
        p = self.partitioning(table)
        if p is not None:
            catalog_order = self.spark.table(self.ident(table)).columns
            rows = rows.withColumn(p.column, p.value()).hint("rebalance", p.column)
            with self._file_limit(table):  # an insert takes no option for it
                rows.select(*catalog_order).write.insertInto(self.ident(table))
        else:
            with self._file_limit(table):
                rows.write.mode("append").format("parquet").save(self.location(table))
        version = self.version(table) + 1
        self.set_properties(table, {VERSION: str(version), **(props or {})})
        self.spark.catalog.refreshTable(self.ident(table))
        return version

    @contextmanager
    def _file_limit(self, table: str):
        """Files written meanwhile have at most the rows that the table allows."""
        setting, limit = "spark.sql.files.maxRecordsPerFile", self.rows_per_file(table)
        before = self.spark.conf.get(setting, "0")
        try:
            if limit:
                self.spark.conf.set(setting, str(limit))
            yield
        finally:
            self.spark.conf.set(setting, before)

    def drop(self, table: str) -> None:
        """Drop the catalog entry; the next run of a layer job reloads it in full.

        The files stay where they are; the table was declared with an
        explicit location, so the catalog does not own them.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.ident(table)}")
        self._props.pop(table, None)
        if self._manifests is not None and table in self._states:
            self._states[table] = {"columns": [], "location": None, "partitions": {}, "properties": {}}
            self._manifests.write(table, self._states[table])


class ChangeLog:
    """An append-only log of row changes, one ``_commit_version=N`` folder per commit.

    Writing version N again replaces only that folder (dynamic partition
    overwrite), so a retried commit never duplicates rows. The folder layout
    is what a file stream reads incrementally.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commit(self, changes: DataFrame, version: int, timestamp: dt.datetime | None = None) -> None:
        ts = timestamp or dt.datetime.now(dt.timezone.utc)
        (
            changes.withColumn(COMMIT_TIMESTAMP, F.lit(ts).cast("timestamp"))
            .withColumn(COMMIT_VERSION, F.lit(int(version)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(COMMIT_VERSION)
            .format("parquet")
            .save(self.path)
        )

    def schema_for(self, table_schema: T.StructType) -> T.StructType:
        """The schema of this log's rows for a table of ``table_schema``."""
        return T.StructType(
            list(table_schema.fields)
            + [
                T.StructField(CHANGE_TYPE, T.StringType()),
                T.StructField(COMMIT_TIMESTAMP, T.TimestampType()),
                T.StructField(COMMIT_VERSION, T.LongType()),
            ]
        )

    def commit_versions(self, changes: DataFrame) -> None:
        """Write changes that already carry their own version and timestamp
        (several commits at once, as a backfill of many runs produces)."""
        (
            changes.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(COMMIT_VERSION)
            .format("parquet")
            .save(self.path)
        )

    def head(self) -> tuple[dt.datetime, int] | None:
        """The newest ``(commit_timestamp, commit_version)`` in the log, if any."""
        if not self.exists():
            return None
        row = self.read().agg(F.max(F.struct(COMMIT_TIMESTAMP, COMMIT_VERSION)).alias("h")).first()
        if row is None or row["h"] is None:
            return None
        ts = row["h"][COMMIT_TIMESTAMP]
        if ts.tzinfo is None:
            ts = ts.astimezone(dt.timezone.utc)
        return ts, int(row["h"][COMMIT_VERSION])

    def last_version(self) -> int:
        """The highest version in the log, 0 if it is empty; read off the folders' names."""
        last = self.read().agg(F.max(COMMIT_VERSION)).first()[0] if self.exists() else None
        return last or 0

    def exists(self) -> bool:
        try:
            self.spark.read.parquet(self.path).schema
            return True
        except AnalysisException:  # no commit written yet
            return False

    def read(self) -> DataFrame:
        df = self.spark.read.parquet(self.path)
        cols = [c for c in df.columns if c not in (COMMIT_VERSION, COMMIT_TIMESTAMP)]
        return df.select(*cols, F.col(COMMIT_VERSION).cast("bigint").alias(COMMIT_VERSION), COMMIT_TIMESTAMP)
