"""Tables that several steps of one run read again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import new_store


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into a fresh folder of the shared work folder and read it from there.

    Later steps neither compute it again nor depend on the executors that did.
    """
    spark = df.sparkSession
    path = new_store(spark, name)
    df.write.parquet(path)
    _written.append(path)
    return spark.read.schema(df.schema).parquet(path)


_written: list[str] = []


def remove_saved(df: DataFrame) -> None:
    """Remove all tables that ``saved`` has written in this process, but for the one that ``df`` was read from.

    For the end of a run: results that still read other saved tables no longer work afterwards.
    """
    kept = {f.split("/")[-2] for f in df.inputFiles()}
    context = df.sparkSession.sparkContext
    for path in [p for p in _written if p.split("/")[-1] not in kept]:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        _written.remove(path)


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``row`` with another ``text``, and ``n_chars`` brought up to date where there is one.

    Rows travel as one struct while they are worked on, so no working column can clash with theirs.
    """
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col("row").getField(c).alias(c) for c in columns])
