"""Benchmark passages in training texts, found by winnowing.

Of every stretch of a text that is as long as the shortest passage to find,
the smallest hash of a few consecutive words is kept.  Two texts that share
such a stretch keep the same hash, so joining the kept hashes of documents
and benchmark items misses nothing; each joined pair is then compared word by
word to find how far the shared passages reach.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from staysearch.llm.words import words

#: Consecutive item words that count as a leak; a shorter item counts as a whole.
SPAN_WORDS = 10
#: Item fingerprints up to this number are broadcast (16 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses no bits


def winnow(tokens: list[bytes], span: int) -> np.ndarray:
    """Distinct fingerprints, at least one from every ``span`` consecutive words."""
    size = (span + 1) // 2
    window = span - size + 1
    if len(tokens) < span:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    grams = np.zeros(len(tokens) - size + 1, np.uint64)
    for i in range(size):
        grams = grams * _BASE + hashes[i : i + len(grams)]
    grams ^= grams >> np.uint64(32)
    least = grams[: len(grams) - window + 1].copy()
    for i in range(1, window):
        np.minimum(least, grams[i : i + len(least)], out=least)
    return np.unique(least)


def shared_words(text: bytes | None, items: list[dict] | None, span: int) -> tuple[int, int, list[int]]:
    """Words of a text, how many of them lie in a passage of the items, and which items those are."""
    tokens = words(text)
    passages: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    for item in items or ():
        own = words(item["text"])
        size = min(span, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            passages[size][b" ".join(own[i : i + size])].add(item["item_id"])
    hit, found = np.zeros(len(tokens), bool), set()
    for size, of in passages.items():
        for i, passage in enumerate(zip(*(islice(tokens, j, None) for j in range(size)))):
            if owners := of.get(b" ".join(passage)):
                hit[i : i + size] = True
                found |= owners
    return len(tokens), int(hit.sum()), sorted(found)


def find_leaks(docs: DataFrame, items: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Mark the words of each document that lie in a benchmark passage.

    Reads ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns one row per document row: doc_id, n_words, n_hit and items, the
    ids of the items found.  A null or empty text has no words.  Items
    without an id or without words take no part; texts that share an item_id
    count as that one item.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).where(
        "item_id is not null and text is not null")

    @F.arrow_udf("int")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(words(t.as_py())) for t in texts], pa.int32())

    shortest = items.select(count("text").alias("n")).where("n > 0").agg(F.min("n")).first()[0]
    reach = min(span, shortest or span)

    @F.arrow_udf("array<long>")
    def prints(texts: pa.Array) -> pa.Array:
        found = [winnow(words(t.as_py()), reach).view(np.int64) for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.empty(0, np.int64))

    of_items = items.select("item_id", F.explode(prints("text")).alias("print")).distinct()
    if of_items.count() <= BROADCAST_ROWS:
        of_items = F.broadcast(of_items)
    suspects = (
        docs.select("doc_id", F.explode(prints(F.col("text").cast("binary"))).alias("print"))
        .join(of_items, "print").select("doc_id", "item_id").distinct()
        .join(items, "item_id")
        .groupBy(F.col("doc_id").alias("suspect_id"))
        .agg(F.collect_list(F.struct("item_id", "text")).alias("suspects"))
    )

    @F.arrow_udf("n_words long, n_hit long, items array<long>")
    def compare(texts: pa.Array, suspects: pa.Array) -> pa.Array:
        rows = [shared_words(t.as_py(), s.as_py(), span) for t, s in zip(texts, suspects)]
        n_words, n_hit, found = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
            ["n_words", "n_hit", "items"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return (
        texts.join(suspects, texts["doc_id"].eqNullSafe(suspects["suspect_id"]), "left")
        .select("doc_id", compare("text", "suspects").alias("found")).select("doc_id", "found.*")
    )
