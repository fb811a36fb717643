"""Tables with one row per key, of which an update writes only the parts it changes.

Keys are hashed to buckets.  An update writes the buckets of its keys again,
under a higher version, and readers take the highest version of each bucket.
A bucket is one file, so a reader finds it either as before or as after an
update, and an update that was cut off can simply be applied again.  Files of
lower versions are left to whoever keeps the folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

#: Columns that name the folders of a table: its number of buckets, a version and a bucket.
PLACES = ["buckets", "version", "bucket"]


@dataclass
class KeyedTable:
    """The table in ``folder``, with rows of ``schema`` and one row for each value of ``key``."""

    spark: SparkSession
    folder: str
    key: str
    schema: StructType

    def create(self, rows: DataFrame, buckets: int) -> int:
        """Write the first rows; fails if the folder is in use.  Choose ``buckets`` so that a task can hold one."""
        self._write(self._placed(rows, buckets), buckets, 0, "errorifexists")
        return len(self._versions())

    def update(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], buckets: int = 1) -> int:
        """Write the buckets of ``rows`` again, as ``merge(old rows, rows)`` gives them; return how many.

        ``buckets`` counts only where the table is still empty.
        """
        versions = self._versions()
        buckets = versions[0].buckets if versions else buckets
        touched = [r.bucket for r in self._placed(rows, buckets).select("bucket").distinct().collect()]
        if touched:
            before = self._current(versions).where(F.col("bucket").isin(touched)).drop(*PLACES)
            version = max((r.version for r in versions), default=-1) + 1
            self._write(self._placed(merge(before, rows), buckets), buckets, version, "append")
        return len(touched)

    def read(self) -> DataFrame:
        return self._current(self._versions()).drop(*PLACES)

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int"))

    def _write(self, placed: DataFrame, buckets: int, version: int, mode: str) -> None:
        rows = placed.repartition("bucket").withColumns({"buckets": F.lit(buckets), "version": F.lit(version)})
        rows.write.mode(mode).partitionBy(*PLACES).parquet(self.folder)

    def _stored(self) -> DataFrame:
        schema = reduce(lambda s, name: s.add(name, IntegerType()), PLACES, StructType(list(self.schema)))
        return self.spark.read.schema(schema).parquet(self.folder)

    def _versions(self) -> list:
        """The highest version of each bucket; reads no rows, only how many each file has."""
        return self._stored().groupBy("buckets", "bucket").agg(F.max("version").alias("version")).collect()

    def _current(self, versions: list) -> DataFrame:
        by_version: dict[int, list[int]] = {}
        for r in versions:
            by_version.setdefault(r.version, []).append(r.bucket)
        wanted = [(F.col("version") == v) & F.col("bucket").isin(some) for v, some in by_version.items()]
        return self._stored().where(reduce(lambda a, b: a | b, wanted, F.lit(False)))
