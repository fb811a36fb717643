"""Collections kept up to date by writing only what an update file changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysearch.operators import collections as C
from staysearch.operators.keyed_tables import KeyedTable
from staysearch.plans.build import BuildAborted, read_source, summarize
from staysearch.plans.context import Workspace
from staysearch.session import scratch_path

#: Parts that a collection is divided into; more of them suit larger collections and smaller updates.
BUCKETS = 16


def add_rejects(current: DataFrame, incoming: DataFrame) -> DataFrame:
    return C.latest_per_key(current.unionByName(incoming), "row_no", [F.desc("load_no")])


def apply_file(
    spark: SparkSession, source, folder: str, first: bool = False, max_errors: int | None = 100, buckets: int = BUCKETS, **csv_options
) -> dict:
    """Apply a file of listings to the collections in ``folder``; return the run summary.

    ``source`` is a DataFrame of raw lines or a CSV path.  The ``first`` file
    starts the collections.  Each later one needs a higher ``load_no``, and
    writes only the buckets of its own listings, hosts and rejects.  The summary
    counts them for each table, under ``<table>_buckets``.  Applying a file
    twice changes nothing.
    """
    norm = C.normalize_lines(read_source(spark, source, **csv_options))
    summary = summarize(norm, max_errors).first().asDict()
    if summary["aborted"]:
        raise BuildAborted({**summary, "max_errors": max_errors})
    changes = {
        "properties": (C.current_properties(norm), "id", C.upsert_properties),
        "hosts": (C.current_hosts(norm), "host_id", C.upsert_hosts),
        "rejects": (C.rejected_lines(norm), "row_no", add_rejects),
    }
    for name, (rows, key, merge) in changes.items():
        table = KeyedTable(spark, f"{folder.rstrip('/')}/{name}", key, rows.schema)
        summary[f"{name}_buckets"] = table.create(rows, buckets) if first else table.update(rows, merge, buckets)
    return summary


def read_collection(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The current rows of ``properties`` or ``hosts``."""
    empty = C.normalize_lines(spark.createDataFrame([], "row_no long, load_no int"))
    rows, key = {"properties": (C.current_properties(empty), "id"), "hosts": (C.current_hosts(empty), "host_id")}[name]
    return KeyedTable(spark, f"{folder.rstrip('/')}/{name}", key, rows.schema).read()


def incremental_collections(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all files in order, each to what the one before it left; list the members and the file each comes from."""
    lines = Workspace.of(spark, root).lines
    folder = folder or scratch_path(spark, "collections")
    loads = [r.load_no for r in lines.select("load_no").distinct().orderBy("load_no").collect()]
    for load in loads:
        apply_file(spark, lines.where(F.col("load_no") == load), folder, first=load == loads[0], max_errors=None)
    source = ("source_load_no", "source_row_no")
    properties = read_collection(spark, folder, "properties").select(F.lit("property").alias("entity"), F.col("id").cast("string").alias("key"), *source)
    hosts = read_collection(spark, folder, "hosts").select(F.lit("host").alias("entity"), F.col("host_id").alias("key"), *source)
    return properties.unionByName(hosts)
