"""What every job starts from: the landed tables, cleaned lines, collections
and, when a job searches, a materialised postings table.

A ``Workspace`` is cheap to create; every attribute is a lazy DataFrame
except ``stop_words`` (a small fixed list inlined into plans) and two that are
written once to a fresh folder under the session's checkpoint root:
``property_values`` and ``index(...)``, the postings of the requested fields.
Writing cuts the lineage:
the searches that follow scan Parquet with partition pruning on the field
and row-group pruning on the sorted terms instead of re-tokenising text, and
a lost executor only costs the re-read of a file.

A ``StoredWorkspace`` opens collections and an index that ``index_store``
wrote.  Every search, filter, facet and card job takes one in place of the
folder of landed tables, and then reads no listing lines.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysearch.functions.analysis import load_stop_words
from staysearch.operators import collections as C
from staysearch.operators.postings import SearchIndex
from staysearch.session import scratch_path
from staysearch.sources.tables import read_table

#: What requests filter and count properties by, beside their text.
PROPERTY_VALUES = ("price", "latitude", "longitude", "property_type", "neighbourhood_cleansed")


class Workspace:
    """Tables of one listings workload rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._indexes: dict[tuple, SearchIndex] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str | Workspace) -> Workspace:
        """The workspace of a folder of landed tables; an open workspace stays as it is."""
        return root if isinstance(root, Workspace) else cls(spark, root)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("listing_rows")

    @cached_property
    def norm(self) -> DataFrame:
        """Cleaned listing lines (copies of a line included)."""
        return C.normalize_lines(self.lines)

    @cached_property
    def properties(self) -> DataFrame:
        return C.current_properties(self.norm)

    @cached_property
    def hosts(self) -> DataFrame:
        return C.current_hosts(self.norm)

    @cached_property
    def property_values(self) -> DataFrame:
        """What requests filter and count properties by, written once: ``(doc_key, *PROPERTY_VALUES)``."""
        path = scratch_path(self.spark, "property-values")
        self.properties.select(F.col("id").cast("string").alias("doc_key"), *PROPERTY_VALUES).write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def stop_words(self) -> list[str]:
        return load_stop_words(self.table("stop_words"))

    def index(self, fields: list[str] | None = None, corpora=("properties", "hosts")) -> SearchIndex:
        """Postings of ``fields`` (all when None) of the given collections, written once."""
        key = (tuple(sorted(fields)) if fields else None, tuple(corpora))
        if key not in self._indexes:
            built = SearchIndex.build(
                self.stop_words,
                properties=self.properties if "properties" in corpora else None,
                hosts=self.hosts if "hosts" in corpora else None,
                fields=fields,
            )
            self._indexes[key] = built.write(scratch_path(self.spark, "postings"))
        return self._indexes[key]


class StoredWorkspace(Workspace):
    """Collections, stop words and postings stored under ``root``, searched as they are."""

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}")

    @cached_property
    def properties(self) -> DataFrame:
        return self.table("properties")

    @cached_property
    def hosts(self) -> DataFrame:
        return self.table("hosts")

    @cached_property
    def layers(self) -> list[str]:
        """The folders that hold postings of this index: the first build, then its updates."""
        return [r.folder for r in self.table("layers").orderBy("layer").collect()]

    @cached_property
    def stored_index(self) -> SearchIndex:
        """Postings of every layer, without those of documents that a later layer holds."""
        newest = SearchIndex.read(self.spark, f"{self.root.rstrip('/')}/postings", with_totals=True)
        older = [SearchIndex.read(self.spark, f"{folder}/postings").postings.withColumn("layer", F.lit(n)) for n, folder in enumerate(self.layers[:-1])]
        if not older:
            return newest
        moved = self.table("doc_layers").alias("moved")
        kept = reduce(DataFrame.unionByName, older).alias("kept").join(
            moved, F.expr("kept.corpus = moved.corpus AND kept.doc_key = moved.doc_key AND kept.layer < moved.layer"), "left_anti")
        return SearchIndex(kept.drop("layer").unionByName(newest.postings), newest.field_totals())

    def index(self, fields: list[str] | None = None, corpora=("properties", "hosts")) -> SearchIndex:
        """The stored index; it holds every field of both collections."""
        return self.stored_index
