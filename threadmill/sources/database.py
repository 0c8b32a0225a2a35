"""JDBC access to relational databases: the comments source and the serving table sink."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill import schemas
from threadmill.sources.cursor import Cursor


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties, and the maximum number of concurrent connections per job.

    Timestamps without a time zone are interpreted in the JVM's time zone, so run with `-Duser.timezone=UTC`.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table or subquery, optionally partitioned by integer column `split_by`. Filters are pushed down."""
        reader = spark.read.format("jdbc").options(
            url=self.url, dbtable=table, fetchsize=10_000, **self.properties
        )
        if split_by:
            bounds_query = f"(SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {table}) extremes"
            min_value, max_value = self.read(spark, bounds_query).first()
            if min_value is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=min_value,
                    upperBound=max_value,
                    numPartitions=self.connections,
                )
        return reader.load()

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing table. Not idempotent: a retried task can insert duplicates."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator:
        # Use Spark's connection factory, which also finds JDBC drivers added with --jars.
        jvm_sql = spark._jvm.org.apache.spark.sql
        scala_properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", scala_properties
        )
        connection = (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether a table with this unquoted name exists."""
        with self._connect(spark) as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            schema, _, name = identifier.rpartition(".")
            return metadata.getTables(None, schema or None, name, None).next()


@dataclass(frozen=True)
class DatabaseComments:
    """A JDBC source for comments. Cursor filters and pagination are pushed down to use the database's index."""

    spark: SparkSession
    database: Database
    table: str = "comments"

    def read(self) -> DataFrame:
        """Read all rows, casting the six comment columns to their declared types."""
        return self._typed(self.table)

    def between(self, start: Cursor, end: Cursor) -> DataFrame:
        """Read the rows in `(start, end]`. Partition bounds come from their ids rather than the whole table's."""
        in_range = f"{self._is_after(start)} AND created_at <= {self._timestamp(end)} AND NOT ({self._is_after(end)})"
        return self._typed(f"(SELECT * FROM {self.table} WHERE {in_range}) pending")

    def pages(
        self, start: Cursor, page_size: int | None
    ) -> Iterator[tuple[Cursor, int]]:
        """Yield the end cursor and row count of each page after `start`. A `page_size` of None means a single page."""
        while True:
            page_df = self.database.read(self.spark, self.page_query(start, page_size))
            position = F.struct(
                F.unix_micros(F.col("created_at").cast("timestamp")),
                F.col("id").cast("bigint"),
            )
            last_position, row_count = page_df.select(
                F.max(position), F.count("*")
            ).first()
            if row_count:
                yield (start := Cursor.from_micros(*last_position)), row_count
            if row_count != page_size:
                return

    def page_query(self, start: Cursor, page_size: int | None) -> str:
        """Build the subquery that selects the keys of the next page."""
        limit = (
            ""
            if page_size is None
            else f" ORDER BY created_at, id FETCH FIRST {page_size:d} ROWS ONLY"
        )
        return f"(SELECT created_at, id FROM {self.table} WHERE {self._is_after(start)}{limit}) next_page"

    def _typed(self, table: str) -> DataFrame:
        df = self.database.read(self.spark, table, split_by="id")
        schema = StructType.fromDDL(schemas.COMMENT_SCHEMA)
        return df.select(
            *(
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in schema
            )
        )

    def _is_after(self, cursor: Cursor) -> str:
        cursor_ts = self._timestamp(cursor)
        return f"created_at >= {cursor_ts} AND (created_at > {cursor_ts} OR id > {cursor.id:d})"

    def _timestamp(self, cursor: Cursor) -> str:
        """Format the cursor's timestamp as a JDBC escape literal in the time zone the JVM uses to read the column."""
        java = self.spark._jvm.java
        instant = java.time.OffsetDateTime.parse(
            cursor.created_at.isoformat()
        ).toInstant()
        return f"{{ts '{getattr(java.sql.Timestamp, 'from')(instant).toString()}'}}"


@dataclass(frozen=True)
class DatabaseServingTable:
    """A serving table in a transactional database. Embeddings are stored as JSON in a `text_type` column."""

    spark: SparkSession
    database: Database
    name: str = "comment_results"
    text_type: str = "TEXT"

    def _columns(self) -> str:
        return (
            "comment_id BIGINT NOT NULL, model_version VARCHAR(255) NOT NULL, "
            "sentiment DOUBLE PRECISION NOT NULL, toxicity DOUBLE PRECISION NOT NULL, "
            f"embedding {self.text_type} NOT NULL, processed_at TIMESTAMP NOT NULL"
        )

    def load(self, results_df: DataFrame) -> None:
        """Upsert results, which must be unique by key. Only a later `processed_at` replaces an existing row.

        Executors write to a staging table, which is then merged in a single transaction. `DISTINCT` removes
        duplicates from retried tasks, and an interrupted load leaves the serving table unchanged.
        """
        if not self.database.has_table(self.spark, self.name):
            definition = f"{self._columns()}, PRIMARY KEY (comment_id, model_version)"
            self.database.execute(
                self.spark, f"CREATE TABLE {self.name} ({definition})"
            )

        staging_table = f"{self.name}_load_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(schemas.RESULT_COLUMNS)
        join_condition = " AND ".join(
            f"staged.{key} = {self.name}.{key}" for key in schemas.RESULT_KEY
        )
        self.database.execute(
            self.spark, f"CREATE TABLE {staging_table} ({self._columns()})"
        )
        try:
            as_json = F.coalesce(F.to_json("embedding"), F.lit("null"))
            self.database.append(
                results_df.select(*schemas.RESULT_COLUMNS).withColumn(
                    "embedding", as_json
                ),
                staging_table,
            )
            self.database.execute(
                self.spark,
                f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} staged "
                f"WHERE {join_condition} AND staged.processed_at > {self.name}.processed_at)",
                f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT {columns} FROM {staging_table} staged "
                f"WHERE NOT EXISTS (SELECT 1 FROM {self.name} WHERE {join_condition})",
            )
        finally:
            self.database.execute(self.spark, f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the serving table, parsing embeddings from JSON."""
        df = self.database.read(self.spark, self.name, split_by="comment_id").select(
            *schemas.RESULT_COLUMNS
        )
        return df.withColumn("embedding", F.from_json("embedding", "array<float>"))
