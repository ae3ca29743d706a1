"""Where jobs write, and how.

Output goes under ``spark.soundcheck.output.dir`` when that setting is present, else under
``<spark.checkpoint.dir>/soundcheck`` (the shared folder the cluster names for durable
intermediate data).  A sub-folder per input data set keeps runs over different inputs
apart.  Tables are Parquet, written with overwrite so reruns are idempotent.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "spark.soundcheck.output.dir"


def output_root(spark: SparkSession, source_root: str, out: str | None = None) -> str:
    """The folder a job writes into for the data set at ``source_root``."""
    if out:
        return out.rstrip("/")
    base = spark.conf.get(OUTPUT_SETTING, None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            raise RuntimeError(f"set {OUTPUT_SETTING} or spark.checkpoint.dir to a shared folder for job output")
        base = ckpt.rstrip("/") + "/soundcheck"
    tag = hashlib.sha1(source_root.encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite table ``name`` under ``root`` with ``df`` and return it read back."""
    path = f"{root}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
