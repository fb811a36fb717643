"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits.

Equal fingerprints are merged first.  The distinct ones form a binary trie
that is joined with itself: two nodes are walked down together, the bits in
which their paths differ are added up, and a pair of nodes is dropped as soon
as that sum exceeds the limit.  The top levels of the walk are a Spark shuffle
(one group per surviving pair of subtrees), the lower ones run inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from staysearch.llm.components import connected_components
from staysearch.llm.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Distinct fingerprints in the largest subtree that one task should walk.
SUBTREE_ROWS = 50_000
#: Deepest level at which the trie is dealt out to tasks; its nodes are counted on the driver.
DEEPEST_CUT = 14
#: Node pairs that a task expands at once.
FRONTIER = 1_000_000

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: bit by bit, whether over half its shingles' hashes set it.

    Words are runs without ASCII white space, A-Z lower-cased.  Repeated
    shingles count each time; a text of fewer words than ``size`` is one
    shingle, and one without words has fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words]
    n = max(1, len(words) - size + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64, n)
    # Eight byte-wide counters in each 64-bit lane hold up to 255 hashes before they are widened.
    lanes = np.add.reduceat((hashes >> _SHIFTS) & _LANES, np.arange(0, n, 255), axis=1)
    counts = lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.ravel()
    return int.from_bytes(np.packbits(counts * 2 > n, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit numbers."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), size) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text.cast("binary"))


def simhash_components(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id that the document reaches, itself included.  A null or
    blank text has fingerprint zero and is linked like any other.  A row with
    a null doc_id is grouped too but never names a group, unless nothing else
    is in it (component_id is then null).
    """
    marks = stored(docs.select("doc_id", fingerprint_column(F.col("text"), size).alias("mark")), "fingerprints")
    distinct = marks.groupBy("mark").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("mark"), max_bits))
    merged = distinct.join(roots, distinct["mark"] == roots["node"], "left").select(
        "mark", "first_id", F.coalesce("root", "mark").alias("root"))
    named = merged.join(merged.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return marks.join(named.select("mark", "component_id"), "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    ``marks`` holds distinct longs in column ``mark``.  The links are enough
    to connect every such pair, not a list of all pairs: each task returns a
    spanning forest of what it found.
    """
    depth = _cut_depth(marks)
    flips = [0]
    for bits in range(1, min(max_bits, depth) + 1):
        flips += [sum(1 << i for i in c) for c in combinations(range(depth), bits)]
    node = F.shiftrightunsigned("mark", 64 - depth) if depth else F.lit(0).cast("long")
    pairs = (
        marks.select("mark", node.alias("node"))
        .select("mark", "node", F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip"))
        .select("mark", F.least("node", F.expr("node ^ flip")).alias("low"),
                F.greatest("node", F.expr("node ^ flip")).alias("high"))
    )

    def walk(key: tuple, table: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        return spanning_links(table["mark"].to_numpy().view(np.uint64), low, high, depth, max_bits)

    return pairs.groupBy("low", "high").applyInArrow(walk, "a long, b long")


def _cut_depth(marks: DataFrame) -> int:
    """The fewest top levels to deal out so that no subtree exceeds SUBTREE_ROWS, if DEEPEST_CUT allows."""
    rows = marks.groupBy(F.shiftrightunsigned("mark", 64 - DEEPEST_CUT).alias("node")).count().collect()
    if not rows:  # at most 2 ** DEEPEST_CUT rows reach the driver, whatever the input
        return 0
    nodes, counts = np.array([tuple(r) for r in rows], dtype=np.int64).T
    for depth in range(DEEPEST_CUT):
        if np.bincount(nodes >> (DEEPEST_CUT - depth), weights=counts).max() <= SUBTREE_ROWS:
            return depth
    return DEEPEST_CUT


def spanning_links(marks: np.ndarray, low: int, high: int, depth: int, max_bits: int) -> pa.Table:
    """Walk subtrees ``low`` and ``high`` (equal for one with itself) together; link what is close enough."""
    marks = np.sort(marks)
    split = int(np.searchsorted(marks, np.uint64(high << (64 - depth)))) if low != high else 0
    start = np.array([[0], [split or len(marks)], [split], [len(marks)], [(low ^ high).bit_count()]], dtype=np.int64)
    roots = np.arange(len(marks))
    if low == high or 0 < split < len(marks):
        for a, b in close_pairs(marks, start, 63 - depth, max_bits):
            join_roots(roots, a, b)
    moved = np.flatnonzero(roots != np.arange(len(marks)))
    return pa.table({"a": marks[moved].view(np.int64), "b": marks[roots[moved]].view(np.int64)})


def close_pairs(marks: np.ndarray, start: np.ndarray, top_bit: int, max_bits: int) -> Iterator[tuple]:
    """Positions of all pairs within the bit limit, in batches.

    A trie node is a range of the sorted marks, so a node pair is a column
    (first, end, first, end, differing bits) of the frontier.
    """
    stack = [(top_bit, start)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a, a_end, b, b_end, _ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = (x != y) & (np.bitwise_count(marks[x] ^ marks[y]) <= max_bits)
            yield x[near], y[near]
            pairs = pairs[:, ~single]
        if bit >= 0 and pairs.shape[1]:
            stack.append((bit - 1, _children(marks, pairs, bit, max_bits)))


def _children(marks: np.ndarray, pairs: np.ndarray, bit: int, max_bits: int) -> np.ndarray:
    """Pairs of child nodes that still have differing bits to spare."""
    a, a_end, b, b_end, differing = pairs
    one = np.uint64(1 << bit)
    high_bits = ~np.uint64((1 << (bit + 1)) - 1)
    a_cut = np.clip(np.searchsorted(marks, (marks[a] & high_bits) | one), a, a_end)
    b_cut = np.clip(np.searchsorted(marks, (marks[b] & high_bits) | one), b, b_end)
    other = a != b  # a node paired with itself has its mixed children once
    out = np.concatenate([
        np.stack([a, a_cut, b, b_cut, differing]),
        np.stack([a_cut, a_end, b_cut, b_end, differing]),
        np.stack([a, a_cut, b_cut, b_end, differing + 1]),
        np.stack([a_cut, a_end, b, b_cut, differing + 1])[:, other],
    ], axis=1)
    return out[:, (out[0] < out[1]) & (out[2] < out[3]) & (out[4] <= max_bits)]


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets that ``a`` and ``b`` link, keeping the smallest position as root."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(roots, high[apart], low[apart])
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
