"""Personal data in texts: fixed forms, and identifiers found by the words that introduce them.

Addresses and numbers of fixed form are the seeds.  The last one, two and
three words before a seed and the word after it are patterns; patterns that mostly introduce known values are trusted, and so in
turn are other values that they introduce.  After a few rounds the trusted
patterns mark identifiers that have no fixed form.  Everything is DataFrame
expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from staysearch.llm.tables import stored

#: The fixed forms.  Possessive repeats and the conditions at the front change no match; they keep the time in
#: proportion to the text's length.  ``\G`` is where the last match ended.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any word part with a digit or an at sign may be an identifier.
CLUE = "id"
_CLUE_FORM = r"(?<![A-Za-z0-9@._%+-])[A-Za-z._%+-]*+[0-9@][A-Za-z0-9@._%+-]*+"
KINDS = [*FORMS, CLUE]
#: Letters and digits that an identifier has at least: counts, years, hours and chapters stand beside the same words.
MIN_SIGNS = 5
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

#: Characters before and after a value in which the words around it are sought, and words before it in a pattern at most.
CONTEXT_CHARS = 80
CONTEXT_WORDS = 3
#: Rounds of scoring; distinct trusted values that a pattern needs; share of its uses that must introduce one.
ROUNDS = 3
MIN_VALUES = 5
MIN_CONFIDENCE = 0.5


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, n_email, n_ip, n_card, n_phone (fixed forms),
    n_id (found by context), base (the spans of fixed form) and spans (all),
    each a text of ``kind:start:end`` joined by commas, in order of KINDS and
    start; offsets count characters, the end is exclusive.  A null text counts
    as empty.
    """
    pieces = stored(_matches(docs), "personal-data")
    spans = _without_overlaps(pieces)
    clues = spans.where(F.col("kind") == KINDS.index(CLUE)).select("row", "start", F.explode("contexts").alias("context"))
    trusted = (clues.join(_trusted_patterns(docs, spans), "context", "left_semi").distinct()
               .select(F.col("row").alias("of_row"), F.col("start").alias("at")).distinct())
    marked = spans.join(trusted, (F.col("kind") == KINDS.index(CLUE)) & (F.col("row") == F.col("of_row"))
                        & (F.col("start") == F.col("at")), "left")
    keep = (F.col("kind") < KINDS.index(CLUE)) | F.col("at").isNotNull()
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    span = F.struct("kind", "start", F.concat_ws(":", name, "start", "end").alias("text"))
    joined = lambda some: F.array_join(F.transform(some, lambda s: s["text"]), ",")
    found = F.array_sort(F.collect_list(F.when(keep, span)))
    number = lambda i: F.size(F.filter("found", lambda s: s["kind"] == i)).cast("long")
    return (
        marked.groupBy("row", "doc_id").agg(found.alias("found"))
        .select("doc_id", *[number(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                joined(F.filter("found", lambda s: s["kind"] < KINDS.index(CLUE))).alias("base"), joined("found").alias("spans"))
    )


def _matches(docs: DataFrame) -> DataFrame:
    """All matches with their place and the patterns around them; a row of nulls for a text without any."""
    text = F.coalesce("text", F.lit(""))

    def of(kind: int, form: str) -> Column:
        # Splitting at a pattern gives the gaps between its matches, from which their places follow.
        gaps, values = F.split("text", form, -1), F.regexp_extract_all("text", F.lit(form), F.lit(0))
        following = F.slice(gaps, 2, F.size(gaps))
        return F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value"), following.alias("next")), lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.length(x["gap"]).alias("gap"), x["value"].alias("value"),
            F.right(x["gap"], F.lit(CONTEXT_CHARS)).alias("before"), F.left(x["next"], F.lit(CONTEXT_CHARS)).alias("after")))

    forms = [*FORMS.values(), _CLUE_FORM]
    every = F.concat(*[of(i, form) for i, form in enumerate(forms)])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).select(
        "row", "doc_id", F.explode_outer(F.when(F.col("text").rlike("[0-9@]"), F.filter(
            every, lambda x: x["value"].isNotNull()))).alias("x")).select("row", "doc_id", "x.*")
    before = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(before)
    return rows.select("row", "doc_id", "kind", (end - F.length("value")).alias("start"), end.alias("end"),
                       "value", _contexts("before", "after").alias("contexts"))


def _contexts(before: str, after: str) -> Column:
    """Patterns around a value; the word after it is marked by a space in front."""
    some = [F.regexp_replace(F.regexp_extract(F.lower(before), rf"(?:^|\s)(\S+(?:\s+\S+){{{n}}})\s*$", 1), r"\s+", " ")
            for n in range(CONTEXT_WORDS)]
    following = F.concat(F.lit(" "), F.regexp_extract(F.lower(after), r"^\s+(\S+)", 1))
    return F.filter(F.array(*some, following), lambda c: F.trim(c) != "")


def _word_groups(words: str) -> Column:
    """All that ``_contexts`` could give for the words of a text, which must be a column: each group reads it anew."""
    ending = lambda n: F.transform(words, lambda w, i: F.when(i >= n, F.array_join(F.slice(
        words, F.greatest(i - n + 1, F.lit(1)), n + 1), " ")))
    return F.concat(*map(ending, range(CONTEXT_WORDS)), F.transform(words, lambda w: F.concat(F.lit(" "), w)))


def _without_overlaps(pieces: DataFrame) -> DataFrame:
    """Drop matches that fail their form's test, and clues that touch a span of fixed form."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    kind = lambda name: F.col("kind") == KINDS.index(name)
    valid = (
        F.when(kind("ip"), F.col("value").rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
        .when(kind("card"), n.between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind("phone"), n.between(9, 15))
        .when(kind(CLUE), F.length(F.regexp_replace("value", "[^A-Za-z0-9]", "")) >= MIN_SIGNS).otherwise(True)
    )
    tested = pieces.withColumn("kind", F.when(valid, F.col("kind")))  # a text whose matches all fail keeps a row
    fixed = F.col("kind") < KINDS.index(CLUE)
    order = Window.partitionBy("row").orderBy("start")
    reached = F.max(F.when(fixed, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(fixed, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(following, F.col("end")) >= F.col("end"))
    return tested.select("row", "doc_id", "start", "end", "value", "contexts", F.when(fixed | free, F.col("kind")).alias("kind"))


def _trusted_patterns(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Score patterns and values in turn; return the contexts that can be trusted."""
    edges = stored(
        spans.where("kind is not null").select("kind", "value", F.explode("contexts").alias("context"))
        .groupBy("context", F.lower("value").alias("value"))
        .agg(F.max(F.when(F.col("kind") < KINDS.index(CLUE), 1.0).otherwise(0.0)).alias("seed"), F.count("*").alias("uses")),
        "patterns")
    # Patterns with fewer values are never trusted, so the others alone are counted in the texts.
    asked = stored(edges.groupBy("context").agg(F.count("*").alias("values")).where(F.col("values") >= MIN_VALUES)
                   .select("context"), "asked-patterns")
    words = (docs.select(F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != "").alias("words"))
             .select(F.explode(_word_groups("words")).alias("context"))
             .join(F.broadcast(asked) if asked.count() <= 1_000_000 else asked, "context")
             .groupBy("context").agg(F.count("*").alias("occurs")))
    # Words that also stand beside ordinary words introduce nothing in particular.
    uses = stored(edges.groupBy("context").agg(F.sum("uses").alias("uses"), F.count("*").alias("values"))
                  .join(words, "context", "left")
                  .select("context", (F.col("values") * F.greatest(F.lit(1.0), F.col("occurs") / F.col("uses"))).alias("uses")),
                  "pattern-uses")

    def patterns(trust: DataFrame) -> DataFrame:
        return (trust.groupBy("context").agg(F.sum("trust").alias("trusted")).where(F.col("trusted") >= MIN_VALUES)
                .join(uses, "context").select("context", F.least(F.lit(1.0), F.col("trusted") / F.col("uses")).alias("score")))

    trust = edges.select("context", "value", F.col("seed").alias("trust"))
    for _ in range(ROUNDS - 1):
        values = (edges.join(patterns(trust), "context").groupBy("value").agg(F.max("score").alias("score")))
        trust = edges.join(values, "value", "left").select(
            "context", "value", F.greatest("seed", F.when(F.col("score") >= MIN_CONFIDENCE, F.col("score")).otherwise(0.0)).alias("trust"))
    return patterns(trust).where(F.col("score") >= MIN_CONFIDENCE)
