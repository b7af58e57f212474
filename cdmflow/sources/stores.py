"""Where tables live: Parquet folders or JDBC databases.

A *store* is a named place holding schemas of tables, like one database
server. Three kinds exist:

``PathStore``
    Parquet under a root folder on any Hadoop file system (HDFS, S3A, local).
    Each table is a folder of versions; a write creates a new version and
    the newest version whose Spark commit marker (``_SUCCESS``) exists is
    the table. A failed or interrupted write therefore never shows: readers
    see the old content or the new, never a mix. Plain Parquet files or
    folders named ``<table>.parquet`` (as exporters write them) are read too.
    Views are stored as a SQL text over the same schema.

``JdbcStore``
    A database reached through Spark's JDBC source, read in parallel by a
    numeric column range when one is given.

``CatalogStore``
    Tables and views of Spark's table catalog (a metastore), one database
    per schema.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "version-"
_VIEW_FILE = "_VIEW.json"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def _children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(jpath)]


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _jvm_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _jvm_fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class TableMissing(LookupError):
    """The store holds no table of that name."""


class PathStore:
    """Tables as versioned Parquet folders under ``root``.

    ``schema`` is a sub-folder; ``None`` means tables sit directly under the
    root, which is how exported record folders are laid out.
    """

    kind = "path"

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __repr__(self) -> str:
        return f"PathStore({self.root!r})"

    def __eq__(self, other) -> bool:
        return isinstance(other, PathStore) and self.root == other.root

    def __hash__(self) -> int:
        return hash(self.root)

    # -- layout -----------------------------------------------------------
    def schema_path(self, schema: str | None) -> str:
        return self.root if not schema else f"{self.root}/{schema}"

    def full_path(self, spark: SparkSession, schema: str | None = None) -> str:
        """The schema's folder with its file system, the same however the path was written."""
        fs, jpath = _jvm_fs(spark, self.schema_path(schema))
        return fs.getUri().toString().rstrip("/") + jpath.toUri().getPath()

    def table_path(self, table: str, schema: str | None = None) -> str:
        return f"{self.schema_path(schema)}/{table}"

    def _committed_version(self, spark: SparkSession, table: str, schema: str | None) -> str | None:
        base = self.table_path(table, schema)
        versions = sorted((name for name, is_dir in _children(spark, base)
                           if is_dir and name.startswith(_VERSION_PREFIX)), reverse=True)
        for name in versions:
            if _exists(spark, f"{base}/{name}/_SUCCESS"):
                return f"{base}/{name}"
        return None

    def _location(self, spark: SparkSession, table: str, schema: str | None) -> str | None:
        version = self._committed_version(spark, table, schema)
        if version:
            return version
        plain = f"{self.table_path(table, schema)}.parquet"
        if _exists(spark, plain):
            return plain
        folder = self.table_path(table, schema)
        names = [n for n, _ in _children(spark, folder)]
        if "_SUCCESS" in names:
            return folder
        return None

    # -- tables -----------------------------------------------------------
    def has_table(self, spark: SparkSession, table: str, schema: str | None = None) -> bool:
        return self._location(spark, table, schema) is not None

    def is_view(self, spark: SparkSession, name: str, schema: str | None = None) -> bool:
        return _exists(spark, f"{self.table_path(name, schema)}/{_VIEW_FILE}")

    def read(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        if self.is_view(spark, table, schema):
            spec = json.loads(_read_text(spark, f"{self.table_path(table, schema)}/{_VIEW_FILE}"))
            for dep in spec["tables"]:
                self.read(spark, dep, schema).createOrReplaceTempView(dep)
            return spark.sql(spec["sql"])
        location = self._location(spark, table, schema)
        if location is None:
            raise TableMissing(f"{self!r} has no table {schema + '.' if schema else ''}{table}")
        return spark.read.parquet(location)

    def write(self, df: DataFrame, table: str, schema: str | None = None,
              mode: str = "overwrite") -> str:
        """Write ``df`` as a new committed version and return its folder.

        ``overwrite`` replaces the table atomically; ``append`` writes a new
        version holding the old rows and the new ones; ``ignore`` writes only
        when the table is absent; ``error`` fails when it exists.
        """
        spark = df.sparkSession
        exists = self.has_table(spark, table, schema)
        if mode == "ignore" and exists:
            return self._location(spark, table, schema)
        if mode in ("error", "errorifexists") and exists:
            raise FileExistsError(f"{table} already exists in {self!r}")
        if mode == "append" and exists:
            df = self.read(spark, table, schema).unionByName(df)
            df = df.checkpoint(eager=True)
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        target = f"{self.table_path(table, schema)}/{_VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("error").parquet(target)
        return target

    def create_view(self, spark: SparkSession, name: str, sql: str, tables: list[str],
                    schema: str | None = None) -> None:
        """Store a view: ``sql`` over ``tables`` of the same schema."""
        _write_text(spark, f"{self.table_path(name, schema)}/{_VIEW_FILE}",
                    json.dumps({"sql": sql, "tables": tables}))

    def list_tables(self, spark: SparkSession, schema: str | None = None) -> list[str]:
        """Names of the base tables (not views) in ``schema``."""
        names = []
        for name, is_dir in _children(spark, self.schema_path(schema)):
            if name.startswith(("_", ".")):
                continue
            table = name[:-len(".parquet")] if name.endswith(".parquet") else name
            if is_dir and self.is_view(spark, table, schema):
                continue
            if self.has_table(spark, table, schema):
                names.append(table)
        return sorted(set(names))

    def list_schemas(self, spark: SparkSession) -> list[str]:
        return sorted(name for name, is_dir in _children(spark, self.root)
                      if is_dir and not name.startswith(("_", ".")))

    def has_schema(self, spark: SparkSession, schema: str) -> bool:
        return _exists(spark, self.schema_path(schema))


class JdbcStore:
    """A database reached over JDBC.

    ``options`` holds ``url`` and login options; ``partition_columns`` maps a
    table to a numeric column used to split its read across tasks.
    """

    kind = "jdbc"

    def __init__(self, url: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, fetch_size: int = 10000, batch_size: int = 10000,
                 num_partitions: int = 64, partition_columns: dict[str, str] | None = None):
        self.url = url
        self.options = {"url": url, "fetchsize": str(fetch_size), "batchsize": str(batch_size)}
        if user is not None:
            self.options["user"] = user
        if password is not None:
            self.options["password"] = password
        if driver:
            self.options["driver"] = driver
        self.num_partitions = num_partitions
        self.partition_columns = partition_columns or {}

    def __repr__(self) -> str:
        return f"JdbcStore({self.url!r})"

    def __eq__(self, other) -> bool:
        return isinstance(other, JdbcStore) and self.url == other.url

    def __hash__(self) -> int:
        return hash(self.url)

    @staticmethod
    def _qualified(table: str, schema: str | None) -> str:
        return f"{schema}.{table}" if schema else table

    def _query(self, spark: SparkSession, sql: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self.options).option("query", sql).load()

    def list_tables(self, spark: SparkSession, schema: str | None = None) -> list[str]:
        sql = ("SELECT table_name FROM information_schema.tables "
               "WHERE table_type = 'BASE TABLE'")
        if schema:
            sql += f" AND table_schema = '{schema}'"
        rows = self._query(spark, sql).orderBy("table_name").collect()
        return [r[0] for r in rows]

    def has_table(self, spark: SparkSession, table: str, schema: str | None = None) -> bool:
        return table in self.list_tables(spark, schema)

    def has_schema(self, spark: SparkSession, schema: str) -> bool:
        return not self._query(spark, "SELECT schema_name FROM information_schema.schemata "
                                      f"WHERE schema_name = '{schema}'").isEmpty()

    def read(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        if not self.has_table(spark, table, schema):
            raise TableMissing(f"{self!r} has no table {self._qualified(table, schema)}")
        reader = spark.read.format("jdbc").options(**self.options).option(
            "dbtable", self._qualified(table, schema))
        column = self.partition_columns.get(table)
        if column:
            bounds = self._query(
                spark, f"SELECT min({column}) AS lo, max({column}) AS hi "
                       f"FROM {self._qualified(table, schema)}").first()
            if bounds and bounds["lo"] is not None:
                reader = (reader.option("partitionColumn", column)
                          .option("lowerBound", str(bounds["lo"]))
                          .option("upperBound", str(bounds["hi"]))
                          .option("numPartitions", str(self.num_partitions)))
        return reader.load()

    def write(self, df: DataFrame, table: str, schema: str | None = None,
              mode: str = "overwrite") -> str:
        writer = (df.write.format("jdbc").options(**self.options)
                  .option("dbtable", self._qualified(table, schema))
                  .option("truncate", "true"))
        writer.mode(mode).save()
        return self._qualified(table, schema)


class CatalogStore:
    """Tables of Spark's table catalog (a metastore), one database per schema.

    Schema ``s`` is the database ``<prefix><s>`` (``<prefix>default`` when no
    schema is given). Tables are written with ``saveAsTable`` in the
    catalog's default format, views are catalog views, and listing uses the
    catalog, so base tables and views are told apart by their type. How
    atomic an overwrite is depends on the table format the catalog uses.
    """

    kind = "catalog"

    def __init__(self, prefix: str = "", table_format: str | None = None):
        self.prefix = prefix
        self.table_format = table_format

    def __repr__(self) -> str:
        return f"CatalogStore(prefix={self.prefix!r})"

    def __eq__(self, other) -> bool:
        return isinstance(other, CatalogStore) and self.prefix == other.prefix

    def __hash__(self) -> int:
        return hash(("catalog", self.prefix))

    def database(self, schema: str | None) -> str:
        return f"{self.prefix}{schema or 'default'}"

    def _name(self, table: str, schema: str | None) -> str:
        return f"`{self.database(schema)}`.`{table}`"

    def has_schema(self, spark: SparkSession, schema: str) -> bool:
        return spark.catalog.databaseExists(self.database(schema))

    def has_table(self, spark: SparkSession, table: str, schema: str | None = None) -> bool:
        return self.has_schema(spark, schema) and table in self.list_tables(spark, schema)

    def read(self, spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
        if not (self.has_schema(spark, schema) and spark.catalog.tableExists(table, self.database(schema))):
            raise TableMissing(f"{self!r} has no table {self.database(schema)}.{table}")
        return spark.table(self._name(table, schema))

    def write(self, df: DataFrame, table: str, schema: str | None = None, mode: str = "overwrite") -> str:
        spark = df.sparkSession
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(schema)}`")
        writer = df.write.mode(mode)
        if self.table_format:
            writer = writer.format(self.table_format)
        if mode == "overwrite" and self.has_table(spark, table, schema):
            # Replace through a staged table: readers see the old table or the
            # new one (or, between drop and rename, none), never a half-written one.
            staged = f"{table}__staged"
            writer.saveAsTable(self._name(staged, schema))
            spark.sql(f"DROP TABLE {self._name(table, schema)}")
            spark.sql(f"ALTER TABLE {self._name(staged, schema)} RENAME TO {self._name(table, schema)}")
        else:
            writer.saveAsTable(self._name(table, schema))
        return f"{self.database(schema)}.{table}"

    def create_view(self, spark: SparkSession, name: str, sql: str, tables: list[str],
                    schema: str | None = None) -> None:
        """Store a view: ``sql`` over ``tables`` of the same schema."""
        database = self.database(schema)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        # Unqualified names in the view resolve in the database current at creation.
        previous = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(database)
        try:
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {sql}")
        finally:
            spark.catalog.setCurrentDatabase(previous)

    def list_tables(self, spark: SparkSession, schema: str | None = None) -> list[str]:
        """Names of the base tables (not views) in ``schema``."""
        if not self.has_schema(spark, schema):
            return []
        return sorted(t.name for t in spark.catalog.listTables(self.database(schema))
                      if t.tableType != "VIEW" and not t.isTemporary)
