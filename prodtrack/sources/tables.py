"""Reading the input tables with their explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from prodtrack.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table read as Parquet with its declared schema (never inferred).

    A missing or unreadable table raises instead of yielding an empty frame, so
    a failed read can never pass for zero production.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The raw input tables of one plant group."""

    product_master: DataFrame
    schedule_lines: DataFrame
    schedule_files: DataFrame
    actual_rows: DataFrame
    declarations: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(**{name: read_table(spark, data_dir, name) for name in TABLES})
