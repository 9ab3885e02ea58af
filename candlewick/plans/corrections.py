"""Correction of stored candles that later chart responses revised.

A bar may be stored while it is unfinished, and the incremental load never looks at a stored key again. Candle files
are not rewritten for that: corrections are appended to a table of their own, and ``corrected`` puts them in the place
of the stored values when candles are read. A correction gives way only to one from a later response, so responses may
be handled in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import schemas
from candlewick.plans.ingest import CANDLE_COLUMNS, read_candles
from candlewick.session import shared_dir
from candlewick.sources import payloads as pl
from candlewick.sources import store

TABLE = "candle_corrections"
KEY = schemas.CANDLE_KEY
VALUES = [c for c in CANDLE_COLUMNS if c not in KEY]
#: Where a version comes from: the later response wins, then the later element of its body.
ORIGIN = ["fetched_at", "element"]
CORRECTIONS = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.CANDLES.fields)}, fetched_at timestamp, element int"
#: Smaller relative differences are rounding.
ROUNDING = 1e-6


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per candle key, the one of latest origin."""
    return versions.groupBy(*KEY).agg(F.max_by(F.struct(*VALUES, *ORIGIN), F.struct(*ORIGIN)).alias("_v")).select(*KEY, "_v.*")


def corrected(candles: DataFrame, corrections: DataFrame) -> DataFrame:
    """``candles`` with the newest correction in every row of a corrected key; other rows as they are."""
    newest = newest_versions(corrections).select(*KEY, F.struct(*VALUES).alias("_v"))
    values = [F.when(F.col("_v").isNotNull(), F.col("_v").getField(c)).otherwise(F.col(c)).alias(c) for c in VALUES]
    return candles.join(newest, KEY, "left").select(*KEY, *values)


def outdated(candles: DataFrame, versions: DataFrame) -> DataFrame:
    """The versions, one per key, from which some stored row of the key differs by more than rounding."""
    stored = candles.select(*KEY, F.struct(*VALUES).alias("_s"))
    differs = F.lit(False)
    for c in VALUES:
        old, new = F.col("_s").getField(c).cast("double"), F.col(c).cast("double")
        differs = differs | F.coalesce(F.abs(old - new) > ROUNDING * F.abs(new), F.lit(True))
    return versions.join(stored, KEY).filter(differs).drop("_s").dropDuplicates(KEY)


def correct_candles(spark: SparkSession, payloads: DataFrame, candle_paths: list[str], store_dir: str, run: str) -> DataFrame:
    """Correct the candles in ``candle_paths`` by these responses; returns the corrected rows, one per key.

    Only stored candles between the first and the last bar of the responses are read. ``run`` names the run: repeated, it
    changes nothing, and as the candles are correct by then it returns no rows.
    """
    shared_dir(spark)
    log = f"{store_dir}/{TABLE}"
    earlier = store.read_log(spark, log, CORRECTIONS)
    versions = newest_versions(pl.candle_ingest(payloads, with_position=True).withColumnRenamed("_element", "element"))
    later = earlier.select(*KEY, F.struct(*ORIGIN).alias("_o")).alias("e")
    newer = versions.alias("v").join(
        later, [F.col(f"v.{c}") == F.col(f"e.{c}") for c in KEY] + [F.col("_o") >= F.struct(*[F.col(f"v.{c}") for c in ORIGIN])], "left_anti"
    ).checkpoint(eager=True)
    first, last = newer.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    at = lambda micros: F.timestamp_micros(F.lit(micros).cast("long"))
    stored = corrected(read_candles(spark, candle_paths, at(first), at(last)), earlier)
    rows = outdated(stored, newer).checkpoint(eager=True)
    store.write_batch(rows.select(*CANDLE_COLUMNS, *ORIGIN), log, run)
    return rows.select(*CANDLE_COLUMNS)


def current_candles(spark: SparkSession, candle_paths: list[str], store_dir: str) -> DataFrame:
    """The candle table as it stands: stored rows with all corrections so far."""
    return corrected(read_candles(spark, candle_paths), store.read_log(spark, f"{store_dir}/{TABLE}", CORRECTIONS))
