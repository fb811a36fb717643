"""Search with the typed query syntax over the current collections.

``parse_query`` reads the query text into a clause tree on the driver (a few
nodes).  Every leaf becomes a Spark plan yielding ``(doc_key, score)``:

* words: analysed with the field's analyser, BM25 over the postings;
* phrases: consecutive positions in the postings (on a label field the
  whole normalised label); with ``~n`` up to ``n`` positions of slack and a
  constant score;
* wildcards and text ranges: vocabulary terms of the field that match, with
  a constant score;
* fuzzy words: vocabulary terms within the allowed edits, each scored by
  BM25 and weighted down by its distance;
* numeric and date fields: typed predicates on the collection columns
  (equality for a bare value, bounds for a range), constant score;
* ``*:*``: every document, constant score.

A group unions its children's rows tagged with their clause number and
decides hits and scores in one aggregation by document (``combine_clauses``),
so a query costs one shuffle per nesting level whatever its number of
clauses.  Scores of required and optional clauses add up; a group of
excluded clauses alone matches nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysearch.operators import predicates as P
from staysearch.operators import search as S
from staysearch.operators.query_syntax import MUST_NOT, Group, Leaf, QuerySyntaxError, parse_query
from staysearch.plans.context import Workspace
from staysearch.schema import COLLECTION_KEYS, FIELD_ANALYZERS

# Typed columns a query may compare, per collection, with their kind.
TYPED_FIELDS = {
    "properties": {
        "id": "number",
        "price": "number",
        "review_scores_rating": "number",
        "number_of_reviews": "number",
        "bedrooms": "number",
        "bathrooms": "number",
    },
    "hosts": {
        "host_is_superhost": "number",
        "host_since": "date",
    },
}

# Field names users type that name an indexed field differently.
FIELD_ALIASES = {"amenities": "amenity"}

# Default query: required grouped words and amenity, a required price range,
# an excluded bedroom range, and optional phrase, wildcard and fuzzy clauses.
DEFAULT_QUERY = (
    '(pool OR beach^2) AND amenity:wifi +price:[50 TO 500] NOT bedrooms:{4 TO *] '
    'description:"ocean view" bea* beah~1'
)


class _Plan:
    """Evaluates a clause tree against one collection of a workspace."""

    def __init__(self, ws: Workspace, corpus: str, allow_leading_wildcard: bool):
        self.ws = ws
        self.corpus = corpus
        self.allow_leading = allow_leading_wildcard
        self.text_fields = FIELD_ANALYZERS[corpus]
        self.typed_fields = TYPED_FIELDS[corpus]
        self._index = None
        self._fields: set[str] = set()

    def check(self, node) -> None:
        """Validate field names and collect the text fields to index."""
        if isinstance(node, Group):
            for _, child in node.clauses:
                self.check(child)
            return
        if node.kind == "all":
            return
        node.field = FIELD_ALIASES.get(node.field, node.field)
        if node.field in self.typed_fields:
            if node.kind not in ("term", "range", "phrase"):
                raise QuerySyntaxError(f"{node.kind} search is not possible on the typed field {node.field!r}")
            return
        if node.field not in self.text_fields:
            known = sorted([*self.text_fields, *self.typed_fields])
            raise QuerySyntaxError(f"unknown field {node.field!r} of {self.corpus}; fields are {known}")
        if node.kind == "wildcard" and node.text[:1] in ("*", "?") and not self.allow_leading:
            raise QuerySyntaxError("a wildcard may not start with '*' or '?' unless leading wildcards are allowed")
        self._fields.add(node.field)

    @property
    def index(self):
        if self._index is None:
            self._index = self.ws.index(sorted(self._fields), (self.corpus,))
        return self._index

    def docs(self) -> DataFrame:
        return self.ws.properties if self.corpus == "properties" else self.ws.hosts

    def doc_key(self) -> Column:
        return F.col(COLLECTION_KEYS[self.corpus]).cast("string").alias("doc_key")

    def constant(self, df: DataFrame, boost: float) -> DataFrame:
        return df.select("doc_key", F.lit(float(boost)).alias("score"))

    def evaluate(self, node) -> DataFrame | None:
        """``(doc_key, score)`` of a node, or None when it cannot match any document."""
        if isinstance(node, Group):
            return self.group(node)
        return self.leaf(node)

    def group(self, group: Group) -> DataFrame | None:
        parts, occurs = [], {}
        for i, (occur, child) in enumerate(group.clauses):
            hits = self.evaluate(child)
            if hits is None:
                if occur == "must":
                    return None
                continue
            parts.append(hits.select("doc_key", F.lit(i).alias("clause"), "score"))
            occurs[i] = occur
        if not any(o != MUST_NOT for o in occurs.values()):
            return None
        if len(parts) == 1:
            return parts[0].select("doc_key", (F.col("score") * group.boost).alias("score"))
        combined = S.combine_clauses(reduce(DataFrame.unionByName, parts), occurs)
        return combined.select("doc_key", (F.col("score") * group.boost).alias("score"))

    def leaf(self, leaf: Leaf) -> DataFrame | None:
        if leaf.kind == "all":
            return self.constant(self.docs().select(self.doc_key()), leaf.boost)
        if leaf.field in self.typed_fields:
            return self.typed(leaf)
        analyzer = self.text_fields[leaf.field]
        if leaf.kind in ("term", "phrase") and analyzer == "keyword":
            terms = S.field_terms(leaf.field, leaf.text, self.ws.stop_words)
            return self.bm25(leaf.field, terms, leaf.boost)
        if leaf.kind == "term":
            return self.bm25(leaf.field, S.field_terms(leaf.field, leaf.text, self.ws.stop_words), leaf.boost)
        if leaf.kind == "phrase":
            slots = S.analyze_text(leaf.text, analyzer, self.ws.stop_words)
            if len(slots) <= 1:
                return self.bm25(leaf.field, S.field_terms(leaf.field, leaf.text, self.ws.stop_words), leaf.boost)
            if leaf.slop:
                near = S.near_phrase_hits(self.index, leaf.field, leaf.text, leaf.slop, self.ws.stop_words, self.corpus)
                return self.constant(near, leaf.boost)
            hits = S.phrase_hits(self.index, leaf.field, leaf.text, self.ws.stop_words, corpus=self.corpus)
            return hits.select("doc_key", (F.col("score") * leaf.boost).alias("score"))
        postings = self.index.postings.where((F.col("corpus") == self.corpus) & (F.col("field") == leaf.field))
        if leaf.kind == "wildcard":
            matched = postings.where(F.col("term").like(S.wildcard_like(leaf.text.lower())))
            return self.constant(matched.select("doc_key").distinct(), leaf.boost)
        if leaf.kind == "range":
            cond = F.lit(True)
            if leaf.low is not None:
                low = leaf.low.lower()
                cond = cond & ((F.col("term") >= low) if leaf.include_low else (F.col("term") > low))
            if leaf.high is not None:
                high = leaf.high.lower()
                cond = cond & ((F.col("term") <= high) if leaf.include_high else (F.col("term") < high))
            return self.constant(postings.where(cond).select("doc_key").distinct(), leaf.boost)
        if leaf.kind == "fuzzy":
            word = leaf.text.lower()
            near = S.fuzzy_vocabulary(self.index, self.corpus, leaf.field, word, leaf.edits)
            # A term further from the word counts less: 1 - distance / shorter length.
            shorter = F.least(F.length("term"), F.lit(len(word)))
            weight = F.greatest(F.lit(0.0), 1 - F.col("distance") / shorter) * leaf.boost
            weights = near.select("term", F.when(F.col("distance") == 0, F.lit(float(leaf.boost))).otherwise(weight).alias("qweight"))
            return S.weighted_term_hits(self.index, self.corpus, leaf.field, weights)
        raise QuerySyntaxError(f"unknown clause kind {leaf.kind!r}")

    def bm25(self, field: str, terms: dict, boost: float) -> DataFrame | None:
        if not terms:
            return None
        scored = S.scored_postings(self.index, [(0, field, terms)], corpus=self.corpus)
        return scored.groupBy("doc_key").agg((F.sum("w") * boost).alias("score"))

    def typed(self, leaf: Leaf) -> DataFrame:
        column = F.col(leaf.field)
        is_date = self.typed_fields[leaf.field] == "date"

        def value(text: str) -> Column:
            return F.lit(P.parse_day(text) if is_date else _number(text, leaf.field))

        if leaf.kind in ("term", "phrase"):
            cond = column == value(leaf.text.strip())
        else:
            cond = column.isNotNull()
            if leaf.low is not None:
                cond = cond & ((column >= value(leaf.low)) if leaf.include_low else (column > value(leaf.low)))
            if leaf.high is not None:
                cond = cond & ((column <= value(leaf.high)) if leaf.include_high else (column < value(leaf.high)))
        return self.constant(self.docs().where(cond).select(self.doc_key()), leaf.boost)


def _number(text: str, field: str) -> float:
    try:
        return float(text)
    except ValueError:
        raise QuerySyntaxError(f"{field} needs a number, not {text!r}") from None


def query_string_search(
    spark: SparkSession,
    root: str,
    query: str = DEFAULT_QUERY,
    target: str = "properties",
    default_field: str = "contents",
    k: int | None = 10,
    fuzzy_edits: int = 2,
    allow_leading_wildcard: bool = False,
) -> DataFrame:
    """Best ``k`` documents of ``target`` for a typed query (all hits when ``k`` is None).

    Returns ``(id, score)`` for properties and ``(host_id, score)`` for hosts,
    best first, ties by key.
    """
    if target not in FIELD_ANALYZERS:
        raise ValueError(f"target must be one of {tuple(FIELD_ANALYZERS)}")
    ws = Workspace.of(spark, root)
    tree = parse_query(query, default_field=default_field, fuzzy_edits=fuzzy_edits)
    plan = _Plan(ws, target, allow_leading_wildcard)
    plan.check(tree)
    hits = plan.evaluate(tree)
    if target == "properties":
        schema = "id bigint, score double"
        key = F.col("doc_key").cast("bigint").alias("id")
    else:
        schema = "host_id string, score double"
        key = F.col("doc_key").alias("host_id")
    if hits is None:
        return spark.createDataFrame([], schema)
    out = hits.select(key, "score")
    return S.top_k(out, k, [F.desc("score"), F.asc(out.columns[0])])
