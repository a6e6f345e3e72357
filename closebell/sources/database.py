"""Warehouse tables stored in a relational database and accessed over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closebell.scratch import stored
from closebell.sources.tables import conform_to_schema, create_empty_df


@dataclass(frozen=True)
class Database:
    """JDBC configuration: URL, connection properties, connection limit and batch size.

    The database must support standard double-quoted column names, as PostgreSQL does. Set ``text_type``,
    e.g. to ``VARCHAR(2000)``, for databases in which Spark's default text type doesn't support comparison.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 500
    text_type: str | None = None


class DatabaseTable:
    """A database table whose first column is a unique integer id. It is created if it doesn't exist."""

    def __init__(
        self, spark: SparkSession, database: Database, name: str, schema: StructType
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self._write(create_empty_df(spark, schema), name, mode="ignore")

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by id range."""
        id_column = self.schema.names[0]
        bounds_query = f'SELECT MIN("{id_column}") AS lowest, MAX("{id_column}") AS highest FROM {self.name}'
        min_id, max_id = self._load(query=bounds_query).first()
        if min_id is None:
            return create_empty_df(self.spark, self.schema)
        df = self._load(
            dbtable=self.name,
            partitionColumn=id_column,
            lowerBound=min_id,
            upperBound=max_id,
        )
        return conform_to_schema(df, self.schema)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` in a single transaction and return the number of rows inserted.

        Spark commits per task, so the tasks write to a temporary table that is then copied in one statement.
        A retried task writes the same rows again, so the copy deduplicates them.
        """
        columns = ", ".join(f'"{name}"' for name in self.schema.names)
        with stored(
            conform_to_schema(df, self.schema), "database-append"
        ) as materialized_df, self._draft_table() as temp_table:
            self._write(materialized_df, temp_table, mode="append")
            return self._execute(
                f"INSERT INTO {self.name} ({columns}) SELECT DISTINCT {columns} FROM {temp_table}"
            )

    @contextmanager
    def _draft_table(self) -> Iterator[str]:
        temp_table = f"{self.name}_draft_{uuid.uuid4().hex[:12]}"
        self._write(
            create_empty_df(self.spark, self.schema), temp_table, mode="errorifexists"
        )
        try:
            yield temp_table
        finally:
            self._execute(f"DROP TABLE {temp_table}")

    def _options(self) -> dict[str, str | int]:
        database = self.database
        tuning_options = {
            "numPartitions": database.connections,
            "batchsize": database.batch_size,
            "fetchsize": 10_000,
        }
        return {"url": database.url, **tuning_options, **database.properties}

    def _load(self, **read_options: str | int) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(), **read_options)
            .load()
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = (
            df.write.format("jdbc").options(**self._options(), dbtable=table).mode(mode)
        )
        text_column_types = [
            f"{name} {self.database.text_type}"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        if text_column_types and self.database.text_type:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(text_column_types)
            )
        writer.save()

    def _execute(self, statement: str) -> int:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        ) as connection:
            return connection.createStatement().executeLargeUpdate(statement)
