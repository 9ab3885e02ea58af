"""Jobs over the archive of exchange responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import archive as oa
from candlewick.session import new_store
from candlewick.sources import store

REPAIRED = "record_id long, status string, body string"


def replica_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the archive from its replicas into a fresh store, with a report of the records that stay damaged."""
    archive, replicas = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("archive", "replicas"))
    store_dir = new_store(spark, "replica_repair")
    store.replace(oa.replica_repair(archive, replicas), f"{store_dir}/repaired")
    repaired = store.read_latest(spark, f"{store_dir}/repaired", REPAIRED)
    new = archive.drop("body").join(repaired.select("record_id", "body"), "record_id").select(*archive.columns)
    store.commit(spark, store_dir, None, {}, {"archive": new, "damaged": repaired.filter("status = 'unrepaired'").select("record_id")})
    return repaired
