"""Lines that documents repeat, word for word or up to a few edits.

Equal lines are found by their hash.  For the others, every line is cut into
one segment more than the edits allowed: two lines within that many edits
share a segment, at nearly the same place.  Segments of one line are joined
with the substrings of others that could match them, given both lengths, and
each pair that meets is checked by its edit distance.  Edits are counted in
words, more of them in longer lines, and in characters, for joined or split
words and for lines of few words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from staysearch.llm.components import connected_components
from staysearch.llm.repeated_keys import KEY_BITS, repeated_keys
from staysearch.llm.tables import stored

#: Characters that may differ in any line.
MAX_EDITS = 1
#: One word may differ for each so many words of the shorter line, and one in any line of MIN_WORDS.
WORDS_PER_EDIT = 20
MIN_WORDS = 6
#: Shorter lines must be equal: in a few words an edit makes another line.
MIN_CHARS = 30

#: Characters of text that a task handles at once.
SLICE_CHARS = 1_000_000
#: Numbers of 64 bits that tell which words a line has.
SIGNATURE = 4
#: Lines of so many words allow too many edits for that; their words are also counted, in as many groups as there are bits.
COUNTED_WORDS = 500

# Base of the rolling hash and its inverse, modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def line_hash(line: str) -> tuple[int, int]:
    """128 bits as two signed longs."""
    high, low = np.frombuffer(xxhash.xxh128_digest(line.encode()), ">i8").tolist()
    return high, low


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of ``edits + 1`` segments that cover ``length`` characters evenly."""
    cuts = [length * i // (edits + 1) for i in range(edits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=4096)
def _char_segments(length: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """First character, size and salt of a line's own segments, and of its substrings that may equal a segment of another line.

    The others are as long as this line or up to ``edits`` shorter.  Where a
    substring may start follows from the edits left before and after it.
    """
    own = [(a, size, length * (edits + 1) + i) for i, (a, size) in enumerate(segments(length, edits))]
    probes = []
    for shorter in range(edits + 1):
        other = length - shorter
        for i, (a, size) in enumerate(segments(other, edits)):
            first = max(a - i, a + shorter - (edits - i))
            last = min(a + i, a + shorter + (edits - i))
            probes += [(s, size, other * (edits + 1) + i) for s in range(first, last + 1) if shorter or s != a]
    return np.array(own, np.int64).reshape(-1, 3), np.array(probes, np.int64).reshape(-1, 3)


def word_edits(n_words: int) -> int:
    """Words that may be inserted, deleted or replaced in a line of ``n_words``."""
    return max(1, n_words // WORDS_PER_EDIT) if n_words >= MIN_WORDS else 0


@lru_cache(maxsize=4096)
def _word_segments(n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and size of the segments of a line of ``n`` words, and of its parts that may equal one of a shorter line.

    Segments have one size for all lines with the same number of edits, short
    lines apart, so that one part serves many lengths of the other line.
    """
    if n < MIN_WORDS:
        return np.zeros((0, 2), np.int64), np.zeros((0, 2), np.int64)
    layout = lambda m: (k := word_edits(m), m // 2 if m < WORDS_PER_EDIT else WORDS_PER_EDIT * k // (k + 1))
    edits, size = layout(n)
    own = np.array([(i * size, size) for i in range(edits + 1)])
    longer_by: dict[tuple[int, int], list[int]] = {}
    for m in range(n, max(MIN_WORDS, n - edits) - 1, -1):
        if n - m <= word_edits(m):
            longer_by.setdefault(layout(m), []).append(n - m)
    reached = {size: np.zeros(n, bool) for _, size in longer_by}
    for (edits, size), more in longer_by.items():
        # The first segment without an edit has as many edits before it as segments.
        for i in range(edits + 1):
            first = i * size + max(-i, more[0] - (edits - i))
            reached[size][max(first, 0) : min(i * size + min(i, more[-1] + edits - i), n - size) + 1] = True
    reached[own[0, 1]][own[:, 0]] = False
    probes = [np.column_stack([at := np.flatnonzero(some), np.full(len(at), size)]) for size, some in reached.items()]
    return own, np.concatenate(probes)


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2 ** ``bits`` powers of ``base``, modulo 2 ** 64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, base, np.uint64)]))


class Lines:
    """Some lines at once, with a rolling hash that gives the hash of any part of them."""

    def __init__(self, lines: Sequence[str]) -> None:
        chars = np.frombuffer("".join(line + " " for line in lines).encode("utf-32-le"), np.uint32)
        self.sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        room = len(chars).bit_length()
        self._back = _powers(_INVERSE, room)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(chars.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, room)[: len(chars)])])
        self.word_ends = np.flatnonzero(chars == 32)
        self.word_starts = np.concatenate([[0], self.word_ends[:-1] + 1])
        self.first_words = np.searchsorted(self.word_starts, self.starts)
        self.n_words = np.diff(self.first_words, append=len(self.word_ends))

    def hashes(self, first: np.ndarray, end: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """Hashes of the characters from ``first`` up to ``end``."""
        return _mixed((self._sums[end] - self._sums[first]) * self._back[first] + _mixed(salt.astype(np.uint64))) >> np.uint64(64 - KEY_BITS)

    def word_keys(self, lines: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Hashes of the segments of whole words of those lines, and of parts that may equal one: each as (line, hash)."""
        def keys(line: np.ndarray, parts: np.ndarray) -> np.ndarray:
            first = self.first_words[line] + parts[:, 0]
            return self.hashes(self.word_starts[first], self.word_ends[first + parts[:, 1] - 1], parts[:, 1] << 1)

        return _keys(lines, [_word_segments(n) for n in self.n_words[lines].tolist()], keys)

    def segment_keys(self, lines: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """As ``word_keys``, with segments of characters."""
        def keys(line: np.ndarray, parts: np.ndarray) -> np.ndarray:
            first = self.starts[line] + parts[:, 0]
            return self.hashes(first, first + parts[:, 1], parts[:, 2] << 1 | 1)

        return _keys(lines, [_char_segments(size, edits) for size in self.sizes[lines].tolist()], keys)

    def _groups(self) -> np.ndarray:
        """For each word the first eight bits of its hash."""
        return self.hashes(self.word_starts, self.word_ends, np.zeros(1)) >> np.uint64(KEY_BITS - 8)

    def counts(self) -> list[np.ndarray | None]:
        """For each line of COUNTED_WORDS or more how many words it has of each group; None for shorter ones."""
        if not (self.n_words >= COUNTED_WORDS).any():
            return [None] * len(self.n_words)
        groups = self._groups().astype(np.int64)
        return [np.bincount(groups[a : a + n], minlength=64 * SIGNATURE) if n >= COUNTED_WORDS else None
                for a, n in zip(self.first_words.tolist(), self.n_words.tolist())]

    def signatures(self) -> np.ndarray:
        """For each line SIGNATURE numbers whose bits tell whether the words of each hash are odd or even in number."""
        bits = self._groups()
        flags = np.where(bits % SIGNATURE == np.arange(SIGNATURE)[:, None], np.uint64(1) << bits // np.uint64(SIGNATURE), np.uint64(0))
        return np.bitwise_xor.reduceat(flags, self.first_words, axis=1).view(np.int64)


def _keys(lines: np.ndarray, segments_of: list[tuple], hashes: Callable) -> list[tuple[np.ndarray, np.ndarray]]:
    found = []
    for parts in zip(*segments_of):
        owners = np.repeat(lines, np.fromiter(map(len, parts), np.int64, len(parts)))
        found.append((owners, hashes(owners, np.concatenate(parts))))
    return found or [(np.zeros(0, np.int64), np.zeros(0, np.uint64))] * 2


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return numbers ^ numbers >> np.uint64(29)


def word_keys(line: str) -> tuple[list[int], list[int]]:
    """Hashes of a line's segments of whole words, and of its parts that may equal one of another line, for ``word_edits`` of the shorter."""
    return tuple(hashes.tolist() for _, hashes in Lines([line]).word_keys(np.zeros(1, np.int64)))


def segment_keys(line: str, edits: int) -> tuple[list[int], list[int]]:
    """As ``word_keys``, with segments of characters, for ``edits`` characters."""
    return tuple(hashes.tolist() for _, hashes in Lines([line]).segment_keys(np.zeros(1, np.int64), edits))


def is_near(a: str, b: str, edits: int) -> bool:
    """Whether two lines differ by ``edits`` characters at most, or by as many words as the shorter one allows."""
    if within_edits(*unlike(a, b), edits):
        return True
    x, y = a.split(" "), b.split(" ")
    allowed = word_edits(min(len(x), len(y)))
    return abs(len(x) - len(y)) <= allowed and distance(*unlike(x, y), allowed) <= allowed


def unlike(a: Sequence, b: Sequence) -> tuple[Sequence, Sequence]:
    """Both without what they have in common at the start and at the end, which changes no distance."""
    start = _shared(min(len(a), len(b)), lambda n: a[:n] == b[:n])
    a, b = a[start:], b[start:]
    end = _shared(min(len(a), len(b)), lambda n: a[len(a) - n :] == b[len(b) - n :])
    return a[: len(a) - end], b[: len(b) - end]


def _shared(most: int, equal: Callable[[int], bool]) -> int:
    """The greatest number up to ``most`` for which ``equal`` holds; it holds for all smaller ones."""
    least = 0
    while least < most:
        middle = (least + most + 1) // 2
        least, most = (middle, most) if equal(middle) else (least, middle - 1)
    return least


def distance(a: Sequence, b: Sequence, most: int | None = None) -> int:
    """Items to insert, delete or replace to turn ``a`` into ``b``, or some number over ``most`` if there are more than that.

    Keeps one column of the edit table, as bits that tell where it rises
    (``up``) and falls (``down``) from one row to the next.
    """
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << len(a) >> 1
    up, down, found = full, 0, len(a)
    # Each item of b lowers the last row by one at most.
    limit = len(b) + (len(a) + len(b) if most is None else most)
    for i, y in enumerate(b, 1):
        match = places.get(y, 0)
        level = ((match & up) + up ^ up) | match | down
        right, left = down | full & ~(level | up), up & level
        found += bool(right & last) - bool(left & last)
        if found + i > limit:
            return found + i - len(b)
        right, left = right << 1 | 1, left << 1
        up, down = full & (left | ~(match | down | right)), full & right & (match | down)
    return found if a else len(b)


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether inserting, deleting or replacing ``edits`` characters at most turns ``a`` into ``b``.

    Bit ``i`` of a state stands for the diagonal ``i - edits`` of the edit
    table; state ``d`` holds the diagonals that ``d`` edits reach.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    places: dict[str, int] = {}
    for i, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << i + edits
    band = (1 << 2 * edits + 1) - 1
    states = [band & ((1 << d + 1) - 1) << edits for d in range(edits + 1)]
    for i, c in enumerate(a):
        match = places.get(c, 0) >> i & band
        below, above = 0, 0
        for d, state in enumerate(states):
            # Take both characters if equal; else replace, drop one of a, or add one of b.
            new = (state & match | below | below >> 1 | above << 1) & band
            states[d], below, above = new, state, new
        if not states[-1]:
            return False
    return bool(states[-1] >> len(b) - len(a) + edits & 1)


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, others: list[str] | None = None) -> DataFrame:
    """Keep each line where it stands first, and drop its copies and near copies everywhere else.

    Reads ``doc_id`` and ``text``.  Returns one row per input row: doc_id,
    text without the dropped lines, n_lines and n_dropped, and the columns
    named in ``others`` as fields of a column of that name.  Lines end at a newline.  "First" means the smallest doc_id,
    then the earliest line.  Lines linked by steps of ``max_edits`` characters
    or ``word_edits`` words count as one; lines under MIN_CHARS only if equal.  Blank lines stay.  A
    null text stays null.  Rows that repeat a doc_id are one document; a row
    without an id loses only lines it repeats itself.
    """
    def mark_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ((doc_id.as_py(), place, line) for doc_id, text in zip(*batch.columns)
                    for line, place in first_places(text.as_py()).items())
            yield from (_marked(some, max_edits) for some in _slices(rows))
            pa.default_memory_pool().release_unused()  # the Python process outlives its task

    lines = stored(
        docs.where("doc_id is not null and text is not null").select("doc_id", "text")
        .mapInArrow(mark_lines, _MARKS), "lines")
    distinct = stored(lines.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("n"),
        *[F.first(c).alias(c) for c in (*_WORDS, "counts", "n_words", "bits", "own", "probes")]), "distinct-lines")

    later = _later_lines(docs, lines, _near_lines(docs, distinct, max_edits))
    rulings = (distinct.where("n > 1").join(later, ["high", "low"], "left_anti").select("high", "low", "first_doc")
               .unionByName(later.withColumn("first_doc", F.lit(None).cast("long"))))
    dropped = (lines.select("doc_id", "high", "low").join(rulings, ["high", "low"])
               .where("first_doc is null or doc_id <> first_doc")
               .groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("low").alias("dropped")))

    @F.arrow_udf("text string, n_lines int, n_dropped int")
    def rebuild(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kind = pa.struct({"text": pa.string(), "n_lines": pa.int32(), "n_dropped": pa.int32()})
        parts = [pa.array([keep_lines(t.as_py(), set(d.as_py() or ())) for t, d in zip(texts[i : i + 500], dropped[i : i + 500])], kind)
                 for i in range(0, len(texts), 500)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    carried = [F.struct(*others).alias("others")] if others else []
    return (docs.select("doc_id", "text", *carried).join(dropped, F.col("doc_id") == F.col("of_doc"), "left")
            .select("doc_id", rebuild("text", "dropped").alias("kept"), *["others"] * len(carried))
            .select("doc_id", "kept.*", *["others"] * len(carried)))


def first_places(text: str) -> dict[str, int]:
    """The distinct lines of a text that aren't blank, and where each stands first."""
    places: dict[str, int] = {}
    for i, line in enumerate(text.split("\n")):
        if line.strip():
            places.setdefault(line, i)
    return places


def keep_lines(text: str | None, dropped: set[int]) -> tuple[str | None, int, int]:
    """A text without the lines of those hashes and without its own repeats; lines before, and lines lost."""
    if text is None:
        return None, 0, 0
    lines = text.split("\n")
    places = first_places(text)
    kept = [line for i, line in enumerate(lines)
            if line not in places or places[line] == i and not (dropped and line_hash(line)[1] in dropped)]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


_WORDS = [f"words{i}" for i in range(SIGNATURE)]
_MARKS = f"doc_id long, place int, high long, low long, {', '.join(f'{c} long' for c in _WORDS)}, counts array<int>, n_words int, bits int, own array<long>, probes array<long>"


def _slices(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Rows by SLICE_CHARS of their lines, or one by one where lines are longer."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[2]) + 1
        if size > SLICE_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


def _marked(rows: Sequence[tuple], edits: int) -> pa.RecordBatch:
    doc_ids, places, texts = zip(*rows)
    lines = Lines(texts)
    allowed = np.array([word_edits(n) for n in lines.n_words.tolist()])
    long = lines.sizes >= MIN_CHARS
    # One edited character changes one word of the line with fewer words, though it may join or split two of the
    # other, so some segment of words stays whole.  Several may do both: they change two words each at most.
    changed = edits if edits < 2 else 2 * edits
    few = np.array([word_edits(n - edits) < changed for n in lines.n_words.tolist()], bool)
    of_words, of_chars = lines.word_keys(np.flatnonzero(long)), lines.segment_keys(np.flatnonzero(long & few), edits)
    own, probes = (_lists(len(rows), *map(np.concatenate, zip(*some))) for some in zip(of_words, of_chars))
    # An edited character changes the number of at most three words, an edited word that of two.
    bits = np.maximum(3 * edits, 2 * allowed).astype(np.int32)
    hashes = np.frombuffer(b"".join(xxhash.xxh128_digest(line.encode()) for line in texts), ">i8").astype(np.int64).reshape(-1, 2)
    columns = [pa.array(doc_ids, pa.int64()), pa.array(places, pa.int32()), *map(pa.array, hashes.T.copy()),
               *map(pa.array, lines.signatures()), pa.array(lines.counts(), pa.list_(pa.int32())), pa.array(lines.n_words.astype(np.int32)), pa.array(bits), own, probes]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "high", "low", *_WORDS, "counts", "n_words", "bits", "own", "probes"])


def _lists(n: int, lines: np.ndarray, keys: np.ndarray) -> pa.ListArray:
    """The distinct keys of each of ``n`` lines."""
    order = np.lexsort((keys, lines))
    lines, keys = lines[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (lines[1:] != lines[:-1]) | (keys[1:] != keys[:-1])
    ends = np.searchsorted(lines[new], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, keys[new].view(np.int64))


def _near_lines(docs: DataFrame, distinct: DataFrame, edits: int) -> DataFrame:
    """Lines with a near copy, and the smallest hash of each group of them: node, root.

    Lines that share a key are first compared with two of them only.  Then
    those that this did not link are compared pair by pair, so that a large
    group of near copies takes few comparisons and no link is missed.
    """
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for keys in batch.columns:
                keys = keys.flatten().to_numpy().view(np.uint64)
                yield keys, np.ones(len(keys), np.int64)

    n_keys = distinct.agg(F.sum(F.size("own") + F.size("probes"))).first()[0] or 0
    shared = _small(stored(repeated_keys(distinct.select("own", "probes"), keys_of, n_keys, 2), "shared-keys"))
    met = stored(distinct.select(F.col("low").alias("line"), "n", "own", F.explode(F.concat("own", "probes")).alias("key"))
                 .join(shared, "key").select("key", "line", "n", F.array_contains("own", F.col("key")).alias("is_own")), "shared-segments")
    # The line that stands most often is likely to be the one that others were made from.  The order
    # of others depends on the key, so that each key has another one.
    other = F.struct("n", F.xxhash64("line", "key"), "line")
    centres = met.groupBy("key").agg(F.max(other)["line"].alias("one"), F.min(other)["line"].alias("other"))
    met = stored(met.drop("n").join(centres, "key"), "segment-centres")
    stars = met.select("line", F.explode(F.array("one", "other")).alias("to")).where("line <> to")
    linked = stored(connected_components(_links(docs, distinct, stars, edits)), "linked-lines")
    rest = stored(_unlinked(met, linked, distinct), "unlinked-lines")
    return connected_components(linked.toDF("a", "b").union(_links(docs, distinct, _similar_pairs(rest, edits), edits)))


def _unlinked(met: DataFrame, linked: DataFrame, distinct: DataFrame) -> DataFrame:
    """The lines of all keys whose lines are not yet in one group, with what tells lines apart."""
    grouped = met.join(linked, met["line"] == linked["node"], "left").select("key", "line", "is_own", F.coalesce("root", "line").alias("root"))
    open_keys = grouped.groupBy("key").agg(F.min("root").alias("one"), F.max("root").alias("other")).where("one <> other")
    return grouped.join(open_keys.select("key"), "key").join(distinct.select(F.col("low").alias("line"), "n_words", "bits", "counts", *_WORDS), "line")


def _similar_pairs(rest: DataFrame, edits: int) -> DataFrame:
    """Lines that share a key, are not yet linked, and have words that near lines may have: line, to.

    Replacing a word changes the number of two words, adding or dropping one
    that of one word and the length.
    """
    a, b = rest.where("is_own").alias("a"), rest.alias("b")
    differing = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _WORDS), F.lit(0))
    allowed = F.greatest(F.lit(3 * edits), F.least("a.bits", "b.bits") - F.abs(F.col("a.n_words") - F.col("b.n_words")))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.root") != F.col("b.root")) & (differing <= allowed))
    moved = F.aggregate(F.zip_with("a.counts", "b.counts", lambda x, y: F.abs(x - y)), F.lit(0), lambda n, x: n + x)
    pairs = pairs.where(F.coalesce(moved <= allowed, F.lit(True)))
    return pairs.select("a.line", F.col("b.line").alias("to"))


def _small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it has a million rows at most."""
    return F.broadcast(df) if df.count() <= 1_000_000 else df


def _links(docs: DataFrame, distinct: DataFrame, pairs: DataFrame, edits: int) -> DataFrame:
    """The pairs of line hashes whose lines are near: a, b."""
    pairs = stored(pairs.select(F.least("line", "to").alias("a"), F.greatest("line", "to").alias("b")).distinct(), "line-pairs")
    asked = pairs.select(F.col("a").alias("low")).union(pairs.select("b")).distinct()
    wanted = stored(distinct.select("low", "first_doc").join(_small(stored(asked, "asked-lines")), "low")
                    .groupBy("first_doc").agg(F.collect_set("low").alias("wanted")), "wanted-lines")

    @F.arrow_udf("array<struct<low: long, line: string>>")
    def find(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for text, some in ((t.as_py(), set(w.as_py())) for t, w in zip(texts, wanted)):
            hashed = ((line_hash(line)[1], line) for line in first_places(text or ""))
            found.append([{"low": low, "line": line} for low, line in hashed if low in some])
        return pa.array(found, pa.list_(pa.struct({"low": pa.int64(), "line": pa.string()})))

    texts = stored(docs.select("doc_id", "text").join(_small(wanted), F.col("doc_id") == F.col("first_doc"))
                   .select(F.explode(find("text", "wanted")).alias("x")).select("x.*").dropDuplicates(["low"]), "line-texts")

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([is_near(x.as_py(), y.as_py(), edits) for x, y in zip(a, b)], pa.bool_())

    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .where(near("text_a", "text_b")).select("a", "b"))


def _later_lines(docs: DataFrame, lines: DataFrame, near: DataFrame) -> DataFrame:
    """Of each group of near lines all but the one that stands first: high, low."""
    near = stored(near, "near-lines")
    places = (lines.join(near, lines["low"] == near["node"]).groupBy("root", "high", "low")
              .agg(F.min(F.struct("doc_id", "place")).alias("first")))
    leaders = places.groupBy("root").agg(F.min(F.struct("first", "low")).alias("leader"))
    return places.join(leaders, "root").where("low <> leader.low").select("high", "low")
