"""Reading the named Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Open one table lazily; Catalyst pushes later filters and projections into the scan.

    Also makes sure the Python workers can import this package (once per session), since the
    jobs built on the table may run Python stages.
    """
    from tessera.session import ship_package

    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv_table(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """Open a CSV extract with an explicit schema (schema inference would scan the data twice)."""
    return spark.read.csv(path, schema=schema, header=header)
