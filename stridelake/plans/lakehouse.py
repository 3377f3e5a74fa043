"""SQL over the silver tables: register the tables that hold data as views, run SQL.

The views are plain temporary views over the Parquet tables with declared schemas,
so Catalyst prunes ``year``/``month`` partitions and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.plans.rebuild import TABLE_ORDER, table_path
from stridelake.schemas import SILVER_SCHEMAS
from stridelake.sinks.silver import current_version, read_table


def register_views(spark: SparkSession, silver_root: str) -> list[str]:
    """Register every silver table that has data files; drop views of tables that are
    now empty.  Raises ``FileNotFoundError`` when no table has data."""
    registered = []
    for table in TABLE_ORDER:
        path = table_path(silver_root, table)
        if current_version(spark, path).months:
            read_table(spark, path, SILVER_SCHEMAS[table]).createOrReplaceTempView(table)
            registered.append(table)
        else:
            spark.catalog.dropTempView(table)
    if not registered:
        raise FileNotFoundError(f"no silver table with data below {silver_root}")
    return registered


def query(spark: SparkSession, silver_root: str, sql: str) -> DataFrame:
    """Run Spark SQL over the silver views; errors propagate to the caller."""
    register_views(spark, silver_root)
    return spark.sql(sql)


def row_counts_by_year(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table overall (``is_total``) and per year (null year its own group).

    Each table is grouped once by year; its total is summed from that small result,
    so an empty table still reports a total of 0."""
    parts = []
    for name, table in tables.items():
        per_year = table.groupBy("year").agg(F.count(F.lit(1)).alias("n"))
        total = per_year.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
        parts.append(
            total.select(
                F.lit(name).alias("table_name"), F.lit(True).alias("is_total"), F.lit(None).cast("int").alias("year"), "n"
            )
        )
        parts.append(
            per_year.select(
                F.lit(name).alias("table_name"), F.lit(False).alias("is_total"), F.col("year").cast("int"), "n"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
