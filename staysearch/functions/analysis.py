"""Text analysers as Spark column expressions.

An analyser turns a text column into an ``array<string>`` of terms in token
order.  Token positions are array indexes; a stop word that the English
analyser drops leaves a null in its slot, so positions keep their gaps and
``posexplode`` + ``term IS NOT NULL`` yields (position, term) pairs.

* ``standard``: maximal runs of Unicode letters or digits of the lower-cased
  text.
* ``english``: as standard, but an apostrophe between two letters stays
  inside the token, a final possessive ``'s`` is dropped, stop words are
  dropped and the rest is Porter-stemmed.
* ``keyword``: the whole trimmed, lower-cased value as one term.

Tokenising is a JVM regex.  Two Arrow UDFs run in Python: one stems each
distinct word of a batch once, the other groups a document's terms, which
keeps them in their row where a ``groupBy`` would shuffle every token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysearch.functions import normalize as N
from staysearch.functions.porter import stem

STANDARD_TOKEN = r"[\p{L}\p{N}]+"
ENGLISH_TOKEN = r"(?:[\p{L}\p{N}]|(?<=\p{L})'(?=\p{L}))+"

ANALYZERS = ("standard", "english", "keyword")

# Upper bound on the stop-word list that is inlined into query plans.
MAX_STOP_WORDS = 10_000

# A term of a text with its sorted positions.
TERM_POSITIONS = T.StructType().add("term", T.StringType()).add("positions", T.ArrayType(T.IntegerType()))


@F.arrow_udf(T.ArrayType(T.StringType()))
def stem_terms(terms: pa.Array) -> pa.Array:
    """Porter-stem every non-null element of each array, keeping nulls."""
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    flat = pc.list_flatten(terms)
    distinct = pc.unique(flat)
    stems = pa.array([None if w is None else stem(w) for w in distinct.to_pylist()], pa.string())
    stemmed = stems.take(pc.index_in(flat, value_set=distinct, skip_nulls=False))
    offsets = pc.subtract(terms.offsets, terms.offsets[0])
    return pa.ListArray.from_arrays(offsets, stemmed, mask=terms.is_null())


@F.arrow_udf(T.ArrayType(TERM_POSITIONS))
def term_positions(terms: pa.Array) -> pa.Array:
    """The distinct non-null terms of each array with their sorted positions in it; a null array has none."""
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(terms), 0).to_numpy(zero_copy_only=False)
    encoded = pc.list_flatten(terms).dictionary_encode()
    codes = pc.fill_null(encoded.indices, -1).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(terms)), lengths)
    positions = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = codes >= 0
    codes, rows, positions = codes[kept], rows[kept], positions[kept]
    order = np.lexsort((codes, rows))  # stable, so positions stay sorted
    codes, rows, positions = codes[order], rows[order], positions[order]
    starts = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(codes, prepend=-1) != 0))
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(codes)), pa.int32()), pa.array(positions, pa.int32()))
    words = encoded.dictionary.take(pa.array(codes[starts]))
    offsets = np.searchsorted(rows[starts], np.arange(len(terms) + 1))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([words, lists], ["term", "positions"])
    )


def standard(text) -> Column:
    return F.regexp_extract_all(F.lower(N.col(text)), F.lit(STANDARD_TOKEN), 0)


def english_tokens(text, stop_words: list[str]) -> Column:
    """English tokens before stemming; stop words become nulls."""
    tokens = F.regexp_extract_all(F.lower(N.col(text)), F.lit(ENGLISH_TOKEN), 0)
    tokens = F.transform(tokens, lambda t: F.when(t.endswith("'s"), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t))
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    return F.transform(tokens, lambda t: F.when(~F.array_contains(stops, t), t))


def english(text, stop_words: list[str]) -> Column:
    return stem_terms(english_tokens(text, stop_words))


def keyword(text) -> Column:
    label = N.category_label(text)
    return F.when(label.isNotNull(), F.array(label)).otherwise(F.array().cast("array<string>"))


def analyze(text, analyzer: str, stop_words: list[str]) -> Column:
    """Terms of ``text`` with the named analyser (nulls mark dropped words)."""
    if analyzer == "standard":
        return standard(text)
    if analyzer == "english":
        return english(text, stop_words)
    if analyzer == "keyword":
        return keyword(text)
    raise ValueError(f"unknown analyser {analyzer!r}")


def load_stop_words(stop_words_df: DataFrame) -> list[str]:
    """The stop-word table as a sorted Python list (checked to stay small)."""
    rows = stop_words_df.select("word").where(F.col("word").isNotNull()).distinct().limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop-word table holds more than {MAX_STOP_WORDS} words")
    return sorted(r.word for r in rows)
