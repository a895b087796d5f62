"""Publishing merged tables to a relational database over JDBC.

Dashboards query a relational database; this writes each merged table
with Spark's JDBC writer, in parallel from ``num_partitions`` tasks, in
batched inserts. The target database and its driver jar are the caller's:
pass the JDBC URL and connection properties (user, password, driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

DEFAULT_BATCH_SIZE = 10_000


def publish_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  mode: str = "overwrite", num_partitions: int = 8,
                  batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Write one table. ``num_partitions`` caps concurrent connections."""
    (df.write.mode(mode)
     .option("batchsize", batch_size)
     .option("numPartitions", num_partitions)
     .jdbc(url, table, properties=properties or {}))


def publish_tables(tables: dict[str, DataFrame], url: str,
                   properties: dict[str, str] | None = None, mode: str = "overwrite",
                   num_partitions: int = 8) -> None:
    for name, df in tables.items():
        publish_table(df, url, name, properties, mode, num_partitions)


def published_counts(spark: SparkSession, url: str, names: list[str],
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Row count of each published table, read back over JDBC."""
    out = None
    for name in names:
        part = (spark.read.jdbc(url, name, properties=properties or {})
                .agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
        out = part if out is None else out.unionByName(part)
    return out


def read_table_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower_bound, upper_bound, num_partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Scan an existing database table in ``num_partitions`` parallel range
    queries on a numeric, date or timestamp ``partition_column``."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
            .options(**(properties or {})).load())
