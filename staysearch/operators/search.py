"""Ranked text search over postings: BM25, boolean clauses, phrases,
wildcards, fuzzy terms and boosts.

A query's text is analysed once on the driver with the same rules as the
index side (``analyze_text``); the resulting handful of terms becomes a
literal ``term IN (...)`` filter, which reaches the Parquet scan of the
postings, and a tiny broadcast table.  Everything that grows with the data
-- postings, document frequencies, per-document sums -- stays distributed:

* document frequencies are aggregated from the postings of the query terms
  only (partial aggregation, at most one row per query term);
* field statistics come from the per-field totals written with the
  postings (one row per field);
* per-document scores are one ``groupBy(doc)`` over the matching postings.

Every function returns all hits with their scores; ``top_k`` cuts a page.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysearch.functions import normalize as N
from staysearch.functions.analysis import ENGLISH_TOKEN, STANDARD_TOKEN
from staysearch.functions.porter import stem
from staysearch.operators.postings import SearchIndex
from staysearch.schema import analyzer_for

K1 = 1.2
B = 0.75

#: Most edits that a fuzzy word may be away from a term.
MOST_EDITS = 2

_STANDARD_RE = regex.compile(STANDARD_TOKEN)
_ENGLISH_RE = regex.compile(ENGLISH_TOKEN)
_WS = N.WHITESPACE


def analyze_text(text: str | None, analyzer: str, stop_words) -> list[tuple[int, str]]:
    """(position, term) pairs of a query text, exactly as the index analyses it."""
    if text is None:
        return []
    if analyzer == "keyword":
        label = text.strip(_WS).lower()
        return [(0, label)] if label else []
    lowered = text.lower()
    if analyzer == "standard":
        return list(enumerate(_STANDARD_RE.findall(lowered)))
    if analyzer == "english":
        stops = set(stop_words)
        out = []
        for pos, token in enumerate(_ENGLISH_RE.findall(lowered)):
            if token.endswith("'s"):
                token = token[:-2]
            if token not in stops:
                out.append((pos, stem(token)))
        return out
    raise ValueError(f"unknown analyser {analyzer!r}")


def field_terms(field: str, text: str | None, stop_words) -> Counter:
    """Query terms of ``text`` on ``field`` with their number of occurrences."""
    return Counter(t for _, t in analyze_text(text, analyzer_for(field), stop_words))


def idf(n_docs: Column, df: Column) -> Column:
    return F.log(1 + (n_docs - df + 0.5) / (df + 0.5))


def bm25_weight(tf: Column, dl: Column, avg_dl: Column, k1: float = K1, b: float = B) -> Column:
    return tf / (tf + k1 * (1 - b + b * dl / avg_dl))


def total_score(weights: str = "w") -> Column:
    """Sum of a document's score parts, smallest first, so that equal parts give equal scores in every run.

    A document has at most one part for each field and query term.
    """
    return F.aggregate(F.array_sort(F.collect_list(weights)), F.lit(0.0), lambda total, w: total + w)


def _clause_table(spark: SparkSession, clauses: list[tuple[int, str, dict]]) -> DataFrame:
    """Broadcastable (clause, field, term, weight) rows of parsed query clauses."""
    rows = [(c, f, t, float(w)) for c, f, terms in clauses for t, w in terms.items()]
    schema = "clause int, field string, term string, qweight double"
    return F.broadcast(spark.createDataFrame(rows, schema))


def scored_postings(
    index: SearchIndex,
    clauses: list[tuple[int, str, dict]],
    corpus: str | None = "properties",
    per_corpus_stats: bool = True,
) -> DataFrame:
    """BM25 contribution of every posting matching a clause term.

    ``clauses`` lists ``(clause_no, field, {term: weight})``; a weight is the
    term's occurrence count in the query times any boost.  Returns
    ``(clause, corpus, doc_key, term, tf, dl, positions, w)``.
    """
    spark = index.postings.sparkSession
    fields = sorted({f for _, f, terms in clauses if terms})
    terms = sorted({t for _, _, ts in clauses for t in ts})
    if not terms:
        return spark.createDataFrame(
            [], "clause int, corpus string, doc_key string, term string, tf int, dl int, positions array<int>, w double"
        )
    post = index.postings.where(F.col("field").isin(fields) & F.col("term").isin(terms))
    if corpus is not None:
        post = post.where(F.col("corpus") == corpus)
    stat_keys = ["corpus", "field"] if per_corpus_stats else ["field"]
    field_stats = index.field_statistics(fields, corpus, per_corpus_stats)
    doc_freq = post.groupBy(*stat_keys, "term").agg(F.count("*").alias("df"))
    scored = (
        post.join(_clause_table(spark, clauses), ["field", "term"])
        .join(F.broadcast(doc_freq), [*stat_keys, "term"])
        .join(F.broadcast(field_stats), stat_keys)
    )
    return scored.select(
        "clause", "corpus", "field", "doc_key", "term", "tf", "dl", "positions",
        (F.col("qweight") * idf(F.col("n_docs"), F.col("df")) * bm25_weight(F.col("tf"), F.col("dl"), F.col("avg_dl"))).alias("w"),
    )


def bm25_hits(index: SearchIndex, field: str, text: str | None, stop_words, corpus: str = "properties") -> DataFrame:
    """(doc_key, score, matched) of every document matching a query term."""
    terms = field_terms(field, text, stop_words)
    scored = scored_postings(index, [(0, field, terms)], corpus)
    return scored.groupBy("doc_key").agg(total_score().alias("score"), F.count("*").alias("matched"))


def multi_clause_hits(
    index: SearchIndex,
    clauses: list[tuple[int, str, dict]],
    corpus: str | None = "properties",
    per_corpus_stats: bool = True,
) -> DataFrame:
    """Per document and clause: summed score and number of distinct matched terms."""
    scored = scored_postings(index, clauses, corpus, per_corpus_stats)
    # A document has one posting per field and term, so only clauses over several fields can meet a term twice.
    one_field = len({clause for clause, _, _ in clauses}) == len(clauses)
    matched = F.count("*") if one_field else F.countDistinct("term")
    return scored.groupBy("corpus", "doc_key", "clause").agg(F.sum("w").alias("score"), matched.alias("matched"))


def combine_clauses(clause_hits: DataFrame, occurs: dict[int, str], keys=("doc_key",)) -> DataFrame:
    """Boolean combination of scored clauses in one aggregation.

    ``clause_hits`` holds ``(*keys, clause, score)`` rows (score null or 0 for
    unscored clauses).  ``occurs`` maps a clause to 'must', 'should',
    'must_not' or 'filter'.  A document is a hit when it matches every must
    and filter clause, no must_not clause, and -- without must or filter
    clauses -- at least one should clause.  Its score sums must and should
    clause scores.
    """
    keys = list(keys)
    aggs = [F.max(F.when(F.col("clause") == c, F.lit(1)).otherwise(F.lit(0))).alias(f"_m{c}") for c in occurs]
    scored = [c for c, o in occurs.items() if o in ("must", "should")]
    aggs.append(F.sum(F.when(F.col("clause").isin(scored), F.col("score")).otherwise(F.lit(0.0))).alias("score"))
    grouped = clause_hits.groupBy(*keys).agg(*aggs)
    cond = F.lit(True)
    required = [c for c, o in occurs.items() if o in ("must", "filter")]
    optional = [c for c, o in occurs.items() if o == "should"]
    for c in required:
        cond = cond & (F.col(f"_m{c}") == 1)
    for c, o in occurs.items():
        if o == "must_not":
            cond = cond & (F.col(f"_m{c}") == 0)
    if not required:
        if not optional:
            cond = F.lit(False)
        else:
            cond = cond & (F.greatest(*[F.col(f"_m{c}") for c in optional] + [F.lit(0)]) == 1)
    return grouped.where(cond).select(*keys, "score")


def phrase_hits(index: SearchIndex, field: str, phrase: str, stop_words, corpus: str = "properties") -> DataFrame:
    """Documents holding the analysed phrase at consecutive positions.

    Each posting of a phrase term proposes start positions (its positions
    minus the term's offset in the phrase); a start proposed by every phrase
    slot is a match, and ``freq`` counts the matching starts.  The score is
    the sum of the slots' idf times the BM25 length-normalised ``freq``.
    Returns ``(doc_key, freq, score)``.
    """
    spark = index.postings.sparkSession
    slots = analyze_text(phrase, analyzer_for(field), stop_words)
    if not slots:
        return spark.createDataFrame([], "doc_key string, freq int, score double")
    base = slots[0][0]
    slot_rows = [(i, t, p - base) for i, (p, t) in enumerate(slots)]
    slot_df = F.broadcast(spark.createDataFrame(slot_rows, "slot int, term string, offset int"))
    terms = sorted({t for _, t, _ in slot_rows})
    post = index.postings.where(
        (F.col("corpus") == corpus) & (F.col("field") == field) & F.col("term").isin(terms)
    )
    starts = (
        post.join(slot_df, "term")
        .select("field", "doc_key", "dl", "slot", F.explode(F.transform("positions", lambda p: p - F.col("offset"))).alias("start"))
        .groupBy("field", "doc_key", "dl", "start")
        .agg(F.count("*").alias("slots"))
        .where(F.col("slots") == len(slot_rows))
    )
    freq = starts.groupBy("field", "doc_key", "dl").agg(F.count("*").cast("int").alias("freq"))
    field_stats = index.field_statistics([field], corpus, per_corpus=False)
    doc_freq = post.groupBy("term").agg(F.count("*").alias("df"))
    idf_sum = (
        slot_df.join(doc_freq, "term")
        .withColumn("field", F.lit(field))
        .join(field_stats, "field")
        .groupBy("field", "avg_dl")
        .agg(F.sum(idf(F.col("n_docs"), F.col("df"))).alias("idf_sum"))
    )
    score = F.col("idf_sum") * bm25_weight(F.col("freq"), F.col("dl"), F.col("avg_dl"))
    return freq.join(F.broadcast(idf_sum), "field").select("doc_key", "freq", score.alias("score"))


def smallest_slack(slots: list[dict]) -> int | None:
    """Least slack with which a document's words can be placed as a phrase; None if they can't.

    A slot holds a ``term``, its ``offset`` in the phrase and the sorted
    ``positions`` of the term in the document.  The slack of a placement is the
    largest minus the smallest position less offset; no position is used twice.
    """
    slots = sorted(slots, key=lambda s: (s["term"], s["offset"]))
    best = None
    for start in sorted({p - s["offset"] for s in slots for p in s["positions"]}):
        latest, taken = start, {}
        for slot in slots:
            # The earliest free position from the start on; equal terms are placed in the order of their offsets.
            earliest = max(start + slot["offset"], taken.get(slot["term"], -1) + 1)
            i = bisect_left(slot["positions"], earliest)
            if i == len(slot["positions"]):
                return best  # nor can a later start place this slot
            taken[slot["term"]] = slot["positions"][i]
            latest = max(latest, slot["positions"][i] - slot["offset"])
        best = latest - start if best is None else min(best, latest - start)
    return best


def phrase_slack(post: DataFrame, slots: DataFrame, keys: list[str]) -> DataFrame:
    """Least slack of each phrase in every document that holds all its terms: (*keys, doc_key, slack).

    ``slots`` has a row per phrase term: the phrase's ``keys`` (``field`` among
    them), n_slots, term and offset.
    """

    @F.arrow_udf("int")
    def slack(found: pa.Array) -> pa.Array:
        return pa.array(map(smallest_slack, found.to_pylist()), pa.int32())

    return (
        post.join(slots, ["field", "term"])
        .groupBy(*keys, "n_slots", "doc_key").agg(F.collect_list(F.struct("term", "offset", "positions")).alias("found"))
        .where(F.size("found") == F.col("n_slots"))
        .select(*keys, "doc_key", slack("found").alias("slack")).where("slack is not null")
    )


def near_phrase_hits(index: SearchIndex, field: str, phrase: str, slack: int, stop_words, corpus: str = "properties") -> DataFrame:
    """Documents that hold the analysed phrase with at most ``slack`` positions of slack: (doc_key, slack)."""
    if slack < 0:
        raise ValueError("the slack must not be negative")
    places = analyze_text(phrase, analyzer_for(field), stop_words)
    rows = [(field, len(places), term, place - places[0][0]) for place, term in places]
    slots = index.postings.sparkSession.createDataFrame(rows, "field string, n_slots int, term string, offset int")
    terms = sorted({term for _, term in places})
    post = index.postings.where((F.col("corpus") == corpus) & (F.col("field") == field) & F.col("term").isin(terms))
    return phrase_slack(post, F.broadcast(slots), ["field"]).where(F.col("slack") <= slack).select("doc_key", "slack")


def wildcard_like(pattern: str) -> str:
    """SQL LIKE pattern of a ``*`` / ``?`` wildcard pattern, in which a backslash makes the next character plain."""
    out = []
    characters = iter(pattern)
    for ch in characters:
        if ch == "\\" and (plain := next(characters, None)):
            out.append("\\" + plain if plain in "%_\\" else plain)
        elif ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def matching_terms_like(index: SearchIndex, corpus: str, field: str, like: str) -> DataFrame:
    """Postings of a field whose term matches a LIKE pattern."""
    return index.postings.where((F.col("corpus") == corpus) & (F.col("field") == field) & F.col("term").like(like))


def edits_between(a: str, b: str) -> int:
    """Fewest edits that turn ``a`` into ``b``: insert, delete or replace a character, or swap two neighbours.

    Swapped characters may have been edited apart: ``ca`` becomes ``ac``, then ``abc``.
    """
    width = len(b) + 1
    rows = [list(range(width))]
    seen_in_a: dict[str, int] = {}
    for i, x in enumerate(a, 1):
        row, matched = [i], 0
        for j, y in enumerate(b, 1):
            best = min(rows[i - 1][j] + 1, row[j - 1] + 1, rows[i - 1][j - 1] + (x != y))
            # The last pair that a swap could cross: y earlier in a, x earlier in b.
            if matched and y in seen_in_a:
                i0, j0 = seen_in_a[y], matched
                best = min(best, rows[i0 - 1][j0 - 1] + (i - i0) + (j - j0) - 1)
            if x == y:
                matched = j
            row.append(best)
        rows.append(row)
        seen_in_a[x] = i
    return rows[-1][-1]


def deletions(word: Column) -> Column:
    """A word and what is left of it without any one or two (MOST_EDITS) of its characters."""
    without_one = lambda w: F.transform(
        F.when(F.length(w) > 0, F.sequence(F.lit(1), F.length(w))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(F.left(w, i - 1), F.substring(w, i + 1, F.length(w))))
    steps = [F.array(word)]
    for _ in range(MOST_EDITS):
        steps.append(F.array_distinct(F.flatten(F.transform(steps[-1], without_one))))
    return F.array_distinct(F.concat(*steps))


def top_k(df: DataFrame, k: int | None, order: list[Column]) -> DataFrame:
    """First ``k`` rows in ``order`` (all rows when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered


def with_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add a 1-based ``rank`` in ``order`` to an already cut, small page of rows."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))



def weighted_term_hits(index: SearchIndex, corpus: str, field: str, weights: DataFrame) -> DataFrame:
    """BM25 hits of the terms listed in a distributed ``(term, qweight)`` table.

    For term sets found in the data, such as the vocabulary terms near a fuzzy
    word, which are not known on the driver.  Returns ``(doc_key, score)``.
    """
    in_field = (F.col("corpus") == corpus) & (F.col("field") == field)
    post = index.postings.where(in_field).join(weights, "term")
    field_stats = index.field_statistics([field], corpus, per_corpus=False)
    doc_freq = post.groupBy("term").agg(F.count("*").alias("df"))
    scored = post.join(doc_freq, "term").join(F.broadcast(field_stats), "field")
    w = F.col("qweight") * idf(F.col("n_docs"), F.col("df")) * bm25_weight(F.col("tf"), F.col("dl"), F.col("avg_dl"))
    return scored.groupBy("doc_key").agg(F.sum(w).alias("score"))


def fuzzy_vocabulary(index: SearchIndex, corpus: str, field: str, word: str, max_edits: int) -> DataFrame:
    """``(term, distance)`` of the field's vocabulary within ``max_edits`` of ``word``.

    Adjacent swaps count as one edit.  A swap costs two plain edits, so a JVM
    Levenshtein bound of twice ``max_edits`` prunes the vocabulary before the
    exact distance runs in an Arrow-batched UDF on the survivors.
    """
    vocab = (
        index.postings.where((F.col("corpus") == corpus) & (F.col("field") == field))
        .select("term").distinct()
        .where(F.abs(F.length("term") - len(word)) <= max_edits)
        .where(F.levenshtein(F.col("term"), F.lit(word), 2 * max_edits) >= 0)
    )
    return vocab.select("term", edits_to(word)(F.col("term")).alias("distance")).where(F.col("distance") <= max_edits)


def edits_to(word: str):
    """Arrow-batched edit distance of every term to ``word``."""

    @F.pandas_udf("int")
    def edits(terms):
        return terms.map(lambda t: edits_between(t, word)).astype("int32")

    return edits


def edit_distance(a: Column, b: Column) -> Column:
    """Edit distance of two words, adjacent swaps counting one."""

    @F.arrow_udf("int")
    def edits(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(map(edits_between, a.to_pylist(), b.to_pylist()), pa.int32())

    return edits(a, b)
