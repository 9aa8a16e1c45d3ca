"""JDBC access to the fact table in a relational database."""

from __future__ import annotations

import dataclasses
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from searchtide.functions.dates import in_years
from searchtide.functions.filters import columns_equal, all_not_null
from searchtide.schemas import FACTS, MAX_TEXT_LENGTH
from searchtide.sources.folders import Folder
from searchtide.workspace import materialize, new_work_folder, temporary_steps

logger = logging.getLogger(__name__)

JDBC_CONF_PREFIX = "spark.searchtide.jdbc."

# Some databases measure length in UTF-16 code units, and a code point can take two.
_VARCHAR_TYPE = f"VARCHAR({2 * MAX_TEXT_LENGTH})"

_COLUMN_TYPES = {
    "id": "BIGINT NOT NULL PRIMARY KEY",
    "keyword": f"{_VARCHAR_TYPE} NOT NULL",
    "date": "DATE",
    "value": "INTEGER",
    "trend_type": _VARCHAR_TYPE,
}


def compute_changes(existing_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Diff facts by ID, returning the ``action``, ``old`` row and ``new`` row for each change."""
    old = F.col("old")
    new = F.col("new")
    row = F.struct(*FACTS.names)
    joined_df = existing_df.select("id", row.alias("old")).join(
        source_df.select("id", row.alias("new")), "id", "full"
    )
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        action.alias("action"), old, new
    )


@dataclass(frozen=True)
class FactDatabase:
    """A JDBC-backed fact table. ``properties`` holds Spark JDBC options, such as credentials."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "trend_facts"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_readers: int = 8
    max_writers: int = 8
    rows_per_exchange: int = 1000

    @classmethod
    def from_settings(
        cls, spark: SparkSession, table: str = "trend_facts"
    ) -> FactDatabase:
        """The database named by the settings ``spark.searchtide.jdbc.url``, ``.user`` and so on."""
        options = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        if "url" not in options:
            raise ValueError(
                f"Set {JDBC_CONF_PREFIX}url to a database that every executor can reach"
            )
        return cls(spark, options.pop("url"), table, options)

    @classmethod
    def in_process(cls, spark: SparkSession) -> FactDatabase:
        """Create an empty embedded Derby database for local testing, visible only to this process."""
        db_path = Folder(spark, new_work_folder(spark, "database")).full_path
        is_local = db_path.startswith("file:")
        db_name = (
            db_path.removeprefix("file:")
            if is_local
            else f"memory:{db_path.rpartition('/')[2]}"
        )
        # Derby would otherwise leave a log file in the working directory.
        system_properties = spark._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # Use a single writer: with concurrent writers Derby holds an in-memory lock per row and is slower.
        return cls(spark, f"jdbc:derby:{db_name};create=true", max_writers=1)

    @property
    def exists(self) -> bool:
        try:
            self._reader().option("dbtable", self.table).load()
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def create_if_absent(self) -> None:
        if not self.exists:
            self._create()

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read all or selected years, partitioned by ID, with predicate pushdown and column pruning."""
        min_id = self._id_bound("MIN")
        max_id = self._id_bound("MAX")
        reader = self._reader().option("dbtable", self.table)
        if min_id is not None:
            reader = reader.options(
                partitionColumn="id",
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=self.max_readers,
            )
        facts = reader.load().select(FACTS.names)
        return facts if years is None else facts.filter(in_years(years))

    def insert_missing(self, facts: DataFrame, max_attempts: int = 3) -> None:
        """Insert facts whose IDs are not yet in the table, creating the table if needed.

        If an ID already exists with different values, nothing is inserted and ``ValueError`` is raised.
        Each task commits independently. If an executor is lost just after a commit, the primary key
        prevents the retried task from inserting duplicates, and the next attempt writes only the
        remaining rows. This also makes an interrupted job safe to rerun.
        """
        self.create_if_absent()
        for attempt in range(1, max_attempts + 1):
            try:
                with temporary_steps():
                    self._insert(self._missing(facts.select(FACTS.names)))
                return
            except Py4JJavaError:
                if attempt == max_attempts:
                    raise
                logger.warning(
                    "Attempt %d to fill %s failed; sending the rest",
                    attempt,
                    self.table,
                )

    def replace(self, facts: DataFrame) -> None:
        """Atomically overwrite the table's rows with ``facts``, creating the table if needed."""
        self.create_if_absent()
        with self._staged(facts) as staging_table:
            self._execute(f"DELETE FROM {self.table}", self._insert_sql(staging_table))

    def sync(self, facts: DataFrame) -> DataFrame:
        """Sync the table to ``facts``, applying only the changed rows in a single transaction.

        Returns the changes from ``compute_changes``. Idempotent: a second sync finds no changes.
        """
        self.create_if_absent()
        changes = materialize(compute_changes(self.read(), facts))
        deletes_df, updates_df, inserts_df = (
            changes.filter(columns_equal(action=action)).select(f"{struct_col}.*")
            for action, struct_col in (
                ("delete", "old"),
                ("update", "new"),
                ("insert", "new"),
            )
        )
        with (
            self._staged(deletes_df) as deletes_table,
            self._staged(updates_df) as updates_table,
            self._staged(inserts_df) as inserts_table,
        ):
            delete_sql = (
                f"DELETE FROM {self.table} WHERE {self._is_listed_sql(deletes_table)}"
            )
            self._execute(
                delete_sql,
                self._update_sql(updates_table),
                self._insert_sql(inserts_table),
            )
        return changes

    def _create(self) -> None:
        columns = ", ".join(
            f"{self._quoted(name)} {sql_type}"
            for name, sql_type in _COLUMN_TYPES.items()
        )
        self._execute(f"CREATE TABLE {self.table} ({columns})")

    @contextmanager
    def _staged(self, facts: DataFrame) -> Iterator[str]:
        """Load ``facts`` into a new staging table, yield its name and drop it on exit.

        Spark tasks cannot share a transaction, so they stage rows for the database to apply atomically.
        A killed process leaves an orphaned staging table, which later runs ignore.
        """
        staging = dataclasses.replace(
            self, table=f"{self.table}_{uuid.uuid4().hex[:12]}"
        )
        staging._create()
        try:
            staging.insert_missing(facts)
            yield staging.table
        finally:
            self._execute(f"DROP TABLE {staging.table}")

    def _insert_sql(self, staging_table: str) -> str:
        columns = ", ".join(map(self._quoted, FACTS.names))
        return f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}"

    def _update_sql(self, staging_table: str) -> str:
        key, *columns = map(self._quoted, FACTS.names)
        lookup_sql = (
            f"FROM {staging_table} WHERE {staging_table}.{key} = {self.table}.{key}"
        )
        assignments = ", ".join(
            f"{column} = (SELECT {column} {lookup_sql})" for column in columns
        )
        return f"UPDATE {self.table} SET {assignments} WHERE {self._is_listed_sql(staging_table)}"

    def _is_listed_sql(self, staging_table: str) -> str:
        return f"{self._quoted('id')} IN (SELECT {self._quoted('id')} FROM {staging_table})"

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with (
            self._connection() as connection,
            closing(connection.createStatement()) as statement,
        ):
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _missing(self, facts: DataFrame) -> DataFrame:
        if self._id_bound("MIN") is None:
            return facts
        changes = materialize(
            compute_changes(self.read(), facts).filter(F.col("action") != "delete")
        )
        if conflict := changes.filter(columns_equal(action="update")).first():
            raise ValueError(
                f"{self.table} holds id {conflict.old.id} with other content; sync it instead"
            )
        return changes.select("new.*")

    def _insert(self, facts: DataFrame) -> None:
        # Spark binds null strings as CLOBs, which some databases reject for VARCHAR columns.
        # Omit the column when writing rows with a null category.
        has_category = all_not_null("trend_type")
        for df in (
            facts.filter(has_category),
            facts.filter(~has_category).drop("trend_type"),
        ):
            writer = df.write.options(
                batchsize=self.rows_per_exchange, numPartitions=self.max_writers
            )
            writer.jdbc(self.url, self.table, "append", dict(self.properties))

    def _id_bound(self, aggregate: str) -> int | None:
        sql = f"SELECT {aggregate}({self._quoted('id')}) AS id_bound FROM {self.table}"
        return self._reader().option("query", sql).load().first()[0]

    def _quoted(self, name: str) -> str:
        return f"{self._quote}{name}{self._quote}"

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": self.rows_per_exchange,
            **self.properties,
        }
        return self.spark.read.format("jdbc").options(**options)

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a driver-side JDBC connection for statements that Spark's writer cannot issue."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection
