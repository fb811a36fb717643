"""Postings, document lengths and term statistics of the collections.

The postings table replaces an inverted index: one row per
``(corpus, field, term, doc_key)`` with the term frequency ``tf`` and the
sorted token positions.  Two extra columns make scoring shuffle-free:

* ``dl``: length of that document's field (number of kept terms), carried
  on every posting so BM25 needs no join to a lengths table;
* ``lead``: true on exactly one posting per document field (the one holding
  its first term), so per-field document counts and mean lengths are plain
  filtered aggregates over postings.

All fields of a document are analysed in one pass over its collection, and its
terms are grouped inside its row, so building postings shuffles documents only.
Written with ``SearchIndex.write``, the table is partitioned by corpus and
field and sorted by term, so ``term IN (...)`` filters prune folders and row
groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysearch.functions import analysis as A
from staysearch.schema import COLLECTION_KEYS, FIELD_ANALYZERS

# Documents whose postings a task builds and sorts at once, about; keeps the sort in memory.
DOCS_PER_TASK = 10_000

# Documents worth a task of their own where the cluster would otherwise be idle.
FEWEST_DOCS_PER_TASK = 200

STORED_SCHEMA = "term string, doc_key string, tf int, positions array<int>, dl int, lead boolean, corpus string, field string"

POSTINGS_COLUMNS = ("corpus", "field", "term", "doc_key", "tf", "positions")


def field_text(docs: DataFrame, field: str):
    """Text of a field; a multi-valued field is its values joined by spaces."""
    if dict(docs.dtypes).get(field, "").startswith("array"):
        return F.concat_ws(" ", F.col(field))
    return F.col(field)


def deal_documents(docs: DataFrame, corpus: str) -> DataFrame:
    """The documents of a collection in parts of about ``DOCS_PER_TASK``, or smaller ones that keep the cluster busy.

    Postings take many times the room of their documents, so the postings of
    parts that suit a shuffle of documents would not fit in memory to be sorted.
    """
    count = docs.count()
    busy = min(docs.sparkSession.sparkContext.defaultParallelism, count // FEWEST_DOCS_PER_TASK + 1)
    return docs.repartition(max(count // DOCS_PER_TASK + 1, busy), COLLECTION_KEYS[corpus])


def collection_postings(docs: DataFrame, corpus: str, fields: list[str], stop_words: list[str], kept: tuple[str, ...] = ()) -> DataFrame:
    """Postings of some fields of one collection, from one read of its documents.

    The columns ``kept`` of a document are repeated on each of its postings.
    """
    analyzers = FIELD_ANALYZERS[corpus]
    terms = docs.select(
        F.col(COLLECTION_KEYS[corpus]).cast("string").alias("doc_key"),
        *kept,
        *[A.term_positions(A.analyze(field_text(docs, f), analyzers[f], stop_words)).alias(f"_{f}") for f in fields],
    )
    per_field = terms.select(
        "doc_key", *kept, F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_{f}").alias("_terms")) for f in fields]))
    )
    measured = per_field.select(
        "doc_key",
        *kept,
        "field",
        F.aggregate("_terms", F.lit(0), lambda n, t: n + F.size(t["positions"])).alias("dl"),
        F.array_min(F.transform("_terms", lambda t: t["positions"][0])).alias("_first"),
        "_terms",
    )
    postings = measured.select("doc_key", *kept, "field", "dl", "_first", F.inline("_terms"))
    return postings.select(
        F.lit(corpus).alias("corpus"),
        "field",
        "term",
        "doc_key",
        F.size("positions").alias("tf"),
        "positions",
        "dl",
        (F.col("positions")[0] == F.col("_first")).alias("lead"),
        *kept,
    )


def totals_path(postings_path: str) -> str:
    """Folder of the per-field totals written beside a postings folder."""
    return postings_path.rstrip("/") + "-field-totals"


class SearchIndex:
    """Postings of one or both collections plus the statistics scoring needs."""

    def __init__(self, postings: DataFrame, totals: DataFrame | None = None):
        self.postings = postings
        self._totals = totals

    def field_totals(self) -> DataFrame:
        """``(corpus, field, n_docs, sum_dl)``: documents with each field and their summed lengths.

        A written index reads this one-row-per-field table; an unwritten one
        aggregates it from the ``lead`` postings.
        """
        if self._totals is not None:
            return self._totals
        return self.postings.where("lead").groupBy("corpus", "field").agg(
            F.count("*").alias("n_docs"), F.sum("dl").cast("bigint").alias("sum_dl")
        )

    def field_statistics(self, fields, corpus: str | None = None, per_corpus: bool = True) -> DataFrame:
        """``(*keys, n_docs, avg_dl)`` of the given fields for BM25, keys ``(corpus, field)`` or ``(field)``.

        With ``per_corpus`` False the statistics are over the union of both
        collections.  The result has one row per key and is safe to broadcast.
        """
        totals = self.field_totals().where(F.col("field").isin(list(fields)))
        if corpus is not None:
            totals = totals.where(F.col("corpus") == corpus)
        keys = ["corpus", "field"] if per_corpus else ["field"]
        return totals.groupBy(*keys).agg(
            F.sum("n_docs").alias("n_docs"), (F.sum("sum_dl") / F.sum("n_docs")).alias("avg_dl")
        )

    @classmethod
    def build(
        cls,
        stop_words: list[str],
        properties: DataFrame | None = None,
        hosts: DataFrame | None = None,
        fields: list[str] | None = None,
        kept: tuple[str, ...] = (),
    ) -> "SearchIndex":
        """Postings of the given collections, optionally only some fields, with the columns ``kept`` of their documents."""
        branches = []
        for corpus, docs in (("properties", properties), ("hosts", hosts)):
            if docs is None:
                continue
            wanted = [f for f in FIELD_ANALYZERS[corpus] if fields is None or f in fields]
            if wanted:
                branches.append(collection_postings(deal_documents(docs, corpus), corpus, wanted, stop_words, kept))
        if not branches:
            raise ValueError("no collection field to index")
        return cls(reduce(DataFrame.unionByName, branches))

    def write_postings(self, path: str) -> "SearchIndex":
        """Materialise postings, without totals, as Parquet partitioned by corpus and field, sorted by term.

        Every file is sorted by term, so its row groups cover narrow term
        ranges and a ``term IN (...)`` filter skips row groups by their
        min/max statistics.  Range partitioning by term would also let
        whole files be skipped, but its sampling pass runs tokenising and
        stemming a second time, about a quarter more per build here.
        """
        (
            self.postings.sortWithinPartitions("corpus", "field", "term")
            .write.mode("overwrite")
            .partitionBy("corpus", "field")
            .parquet(path)
        )
        return SearchIndex.read(self.postings.sparkSession, path)

    def write(self, path: str) -> "SearchIndex":
        """Materialise postings and their totals."""
        written = self.write_postings(path)
        # Per-field totals are written beside the postings once, so a search
        # reads one row per field instead of scanning the field's postings.
        written.field_totals().coalesce(1).write.mode("overwrite").parquet(totals_path(path))
        return SearchIndex.read(self.postings.sparkSession, path, with_totals=True)

    @classmethod
    def read(cls, spark: SparkSession, path: str, with_totals: bool = False) -> "SearchIndex":
        cols = ["corpus", "field", "term", "doc_key", "tf", "positions", "dl", "lead"]
        totals = spark.read.parquet(totals_path(path)) if with_totals else None
        # With its schema given, a folder without any posting can be read too.
        return cls(spark.read.schema(STORED_SCHEMA).parquet(path).select(*cols), totals)

    def table(self) -> DataFrame:
        """Postings with the public columns only."""
        return self.postings.select(*POSTINGS_COLUMNS)

    def doc_lengths(self) -> DataFrame:
        """(corpus, field, doc_key, dl) for every document field with a term."""
        return self.postings.where("lead").select("corpus", "field", "doc_key", F.col("dl").cast("bigint").alias("dl"))

    def term_stats(self) -> DataFrame:
        """Document and collection frequency of every term per corpus and field."""
        return self.postings.groupBy("corpus", "field", "term").agg(
            F.count("*").alias("df"), F.sum("tf").cast("bigint").alias("cf")
        )

    def field_stats(self, per_corpus: bool = True) -> DataFrame:
        """Documents with the field and their mean length, per (corpus,) field."""
        keys = ["corpus", "field"] if per_corpus else ["field"]
        return self.field_totals().groupBy(*keys).agg(
            F.sum("n_docs").alias("n_docs"), (F.sum("sum_dl") / F.sum("n_docs")).alias("avg_dl")
        )
