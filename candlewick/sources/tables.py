"""Typed scans of the stored tables and the landed payload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlewick import schemas


class SchemaMismatch(ValueError):
    """A stored file's columns differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Names and types must match exactly and in order; nullability is not compared."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(f"{what}: found {_shape(found)}, declared {_shape(declared)}")


def load_table(spark: SparkSession, name: str, path: str, check: bool = True) -> DataFrame:
    """Scan one table with its declared schema.

    With ``check`` the file footers are compared with the declared schema first and a mismatch
    fails the job instead of being cast. The scan itself uses the declared schema, so no schema
    inference runs and column pruning and filter pushdown reach the Parquet reader.
    """
    declared = schemas.TABLES[name]
    if check:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str, check: bool = False) -> DataFrame:
    """``load_table`` for ``<data_dir>/<name>.parquet``."""
    return load_table(spark, name, table_path(data_dir, name), check=check)


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table: name, rows (repeats included) and columns, after a strict schema check.

    The counts are one aggregate per table, unioned; each reads only Parquet metadata where it can.
    """
    from pyspark.sql import functions as F

    parts = []
    for name, path in paths.items():
        df = load_table(spark, name, path, check=True)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
