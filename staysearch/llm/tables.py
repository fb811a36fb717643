"""Intermediate tables that several steps of one operation read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staysearch.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it back.

    The written table is computed once however many steps read it, and it
    survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
