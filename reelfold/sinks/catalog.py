"""Register tables in the Spark catalog to store statistics and expose them to other sessions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelfold.storage import files


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Register the Parquet files at `path` as external table `name`, unless it already exists."""
    if spark.catalog.tableExists(name):
        return
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    # Qualify the path, as the catalog resolves relative paths against its warehouse directory.
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION '{location}'"
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def collect_statistics(spark: SparkSession, name: str) -> None:
    """Compute the table's size and row count statistics for the query optimizer."""
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")


def create_or_replace_views(
    spark: SparkSession, database: str, tables: Mapping[str, str]
) -> None:
    """Create or update a persistent view in `database` per table. Each view update is atomic."""
    quoted_database = f"`{database.replace('`', '``')}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_database}")
    for name, table in tables.items():
        # CREATE OR REPLACE would drop the view first, which could break concurrent readers.
        command = (
            "ALTER"
            if spark.catalog.tableExists(f"{quoted_database}.{name}")
            else "CREATE"
        )
        spark.sql(f"{command} VIEW {quoted_database}.{name} AS SELECT * FROM {table}")
