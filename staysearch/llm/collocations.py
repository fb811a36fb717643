"""Phrases whose words keep together, counted over a whole corpus by prefix-free parsing.

Every text is cut where its own words say so: at each window of words whose
hash is a multiple of a fixed number.  Chunks reach to the end of the next
such window, so neighbours overlap and no phrase is cut.  Copied passages give
equal chunks.  Those are merged into a dictionary with frequencies, and
phrases are counted once in each distinct chunk and weighted.  A phrase belongs to the chunk in
which it starts before the final window, so overlaps count once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from staysearch.llm.repeated_keys import KEY_BITS, repeated_keys
from staysearch.llm.tables import stored

#: Words in the longest phrase; chunks overlap by one less.
MAX_WORDS = 4
OVERLAP = MAX_WORDS - 1
#: Words from one cut to the next, on average.
CHUNK_WORDS = 64
#: Times that a phrase must occur, and the share of them, in percent, that makes a longer phrase take its place.
MIN_TIMES, REPLACED_FROM = 30, 80
BEST = 2000
#: Numbers of 64 bits in a filter of frequent phrases; it has this size whatever the corpus.
FILTER_LONGS = 1 << 22
#: Bytes of text, and chunks, that a task takes apart at once.
SLICE_BYTES, CHUNKS_AT_ONCE = 4_000_000, 6_000

# Stands where a phrase may not go on; no word holds it.
_BREAK = b"."
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else _BREAK[0] if b in _SEPARATORS else 32 if b == 9 else b for b in range(256))
_MIX = np.random.default_rng(2).integers(0, 1 << 63, MAX_WORDS + 1, np.uint64) * np.uint64(2) + np.uint64(1)


def mine_phrases(docs: DataFrame, min_times: int = MIN_TIMES, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to four words in each language.

    Reads ``lang`` and ``text``; other columns are ignored.  A-Z are
    lower-cased; words are parted by spaces and tabs, and no phrase runs over
    punctuation or a line end.  A null lang is ``und``; a null or empty text
    has no words.  Repeated rows count as often as they stand there.

    A phrase that occurs ``min_times`` or more (a) is cut in two wherever it
    can be; the parts occur l and r times.  Its score is the smallest
    floor(2000000 a / (l + r)), of equal ones that with the shortest first
    part.  Phrases that mostly stand inside a longer one are left out.
    Returns lang, rank from 1, phrase, a, l, r, n (words of the language) and
    score; ties go to the greater a, then to the phrase first in byte order.
    """
    chunks = stored(chunk_dictionary(docs), "phrase-chunks")
    counts = stored(_phrase_counts(chunks, min_times), "phrase-counts")
    candidates = stored(counts.where("n_words > 1"), "phrases")
    return _ranked(_scored(candidates, counts).join(_replaced(candidates), ["lang", "phrase"], "left_anti"), counts, best)


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of each language and how often each stands in the texts: lang, chunk, n."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, hashes, size = Counter(), WordHashes(), 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                lang, text = lang.as_py(), text.as_py().encode()
                found.update((lang, chunk) for chunk in chunks_of(text, hashes))
                size += len(text)
                if size > SLICE_BYTES:
                    yield _counted(found)
                    found, hashes, size = Counter(), WordHashes(), 0
        yield _counted(found)

    parsed = docs.where("text <> ''").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        parse, "lang string, chunk string, n long")
    return parsed.groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def _counted(found: Counter) -> pa.RecordBatch:
    langs, chunks = zip(*found) if found else ((), ())
    return pa.record_batch({"lang": pa.array(langs, pa.string()), "chunk": pa.array(chunks, pa.binary()).cast(pa.string()),
                            "n": pa.array([*found.values()], pa.int64())})


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text in order, with a break wherever a phrase ends."""
    return text.translate(_WORD_BYTES).replace(_BREAK, b" . ").split(b" ")


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        return self.setdefault(word, xxhash.xxh64_intdigest(word))


def chunks_of(text: bytes, hashes_of: WordHashes) -> Iterator[bytes]:
    """Cut a text at its trigger windows.

    The last OVERLAP words of a chunk are the first of the next; the last
    chunk ends in as many breaks.
    """
    words = [w for w in words_of(text) if w] + [_BREAK] * OVERLAP
    hashes = np.fromiter(map(hashes_of.__getitem__, words), np.uint64, len(words))
    last = len(words) - OVERLAP
    windows = sum(hashes[i : i + last] * _MIX[i] for i in range(OVERLAP))
    cuts = np.flatnonzero((windows >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0).tolist()
    starts = [0] * (cuts[:1] != [0]) + cuts
    for start, end in zip(starts, [*starts[1:], last]):
        yield b" ".join(words[start : end + OVERLAP])


class Phrases:
    """The words of some chunks in a row, with the phrases that start in each chunk before its final window."""

    def __init__(self, langs: pa.Array, chunks: pa.Array, times: np.ndarray) -> None:
        parts = pc.split_pattern(chunks, " ")
        coded = parts.flatten().dictionary_encode()
        self.vocabulary, self.numbers = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        words = [w.encode() for w in self.vocabulary.to_pylist()]
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))[self.numbers]
        self.is_word = np.array([w != _BREAK for w in words], bool)[self.numbers]
        sizes = parts.value_lengths().to_numpy()
        inside = np.arange(len(self.numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.times = np.where(inside < np.repeat(sizes - OVERLAP, sizes), np.repeat(times, sizes), 0)
        coded = langs.dictionary_encode()
        self.langs, self.lang = coded.dictionary, np.repeat(coded.indices.to_numpy(), sizes)
        self.salts = np.array([xxhash.xxh64_intdigest(lang) for lang in self.langs.to_pylist()], np.uint64)

    def starts(self, size: int) -> np.ndarray:
        """Where phrases of ``size`` words start."""
        n = max(0, len(self.numbers) - size + 1)
        fits = self.times[:n] > 0
        for i in range(size):
            fits = fits & self.is_word[i : i + n]
        return np.flatnonzero(fits)

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of KEY_BITS for the phrases of ``size`` words at those places."""
        total = self.salts[self.lang[at]] * _MIX[size]
        for i in range(size):
            total = (total ^ self.hashes[at + i]) * _MIX[i]
            total ^= total >> np.uint64(29)
        return total >> np.uint64(64 - KEY_BITS)

    def n_words(self) -> pa.RecordBatch:
        """All words of each language, as a row without a phrase."""
        at = self.starts(1)
        totals = np.zeros(len(self.langs), np.int64)
        np.add.at(totals, self.lang[at], self.times[at])
        return _counts(self.langs, pa.nulls(len(totals), pa.string()), 0, totals)

    def counted(self, places: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Occurrences of the phrases at ``places[0]`` (one word), ``places[1]`` (two words) and so on.

        Every place of a longer phrase is one of the shorter ones too.
        """
        codes = self.lang.astype(np.int64)
        for size, at in enumerate(places, 1):
            pairs = codes[at] * len(self.vocabulary) + self.numbers[at + size - 1]
            _, first, codes_here = np.unique(pairs, return_index=True, return_inverse=True)
            codes = np.zeros(len(self.numbers), np.int64)
            codes[at] = codes_here
            times = np.zeros(len(first), np.int64)
            np.add.at(times, codes_here, self.times[at])
            words = [self.vocabulary.take(pa.array(self.numbers[at[first] + i])) for i in range(size)]
            yield _counts(self.langs.take(pa.array(self.lang[at[first]])), pc.binary_join_element_wise(*words, " "), size, times)


def _counts(langs: pa.Array, phrases: pa.Array, size: int, times: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lang": langs, "phrase": phrases, "n_words": pa.array(np.full(len(times), size, np.int32)), "n": pa.array(times)})


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        for i in range(0, len(batch), CHUNKS_AT_ONCE):
            lang, chunk, n = batch.slice(i, CHUNKS_AT_ONCE).columns
            yield Phrases(lang, chunk, n.to_numpy())


#: Tells for phrases and places whether phrases of some number of words there may be frequent.
Filter = Callable[[Phrases, np.ndarray, int], np.ndarray]


def _phrase_counts(chunks: DataFrame, min_times: int) -> DataFrame:
    """Exact frequencies of all phrases of one to four words that occur ``min_times`` or more: lang, phrase, n_words, n.

    A row without a phrase has the number of all words.  Filters decide which phrases
    are counted at all; what they let through by chance is dropped by its count.
    """
    short = _frequent_filter(chunks, min_times, (1, 2), lambda phrases, size: phrases.starts(size))

    def of_frequent_pairs(phrases: Phrases, size: int) -> np.ndarray:
        """Phrases are as rare as their rarest pair of words."""
        pairs = np.flatnonzero(phrases.is_word[:-1] & phrases.is_word[1:])
        frequent = np.zeros(len(phrases.numbers), bool)
        frequent[pairs[short(phrases, pairs, 2)]] = True
        at = phrases.starts(size)
        for i in range(size - 1):
            at = at[frequent[at + i]]
        return at

    long = _frequent_filter(chunks, min_times, (3, 4), of_frequent_pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases in _phrases(batches):
            at = phrases.starts(1)
            places = [at[short(phrases, at, 1)]]
            for size, frequent in ((2, short), (3, long), (4, long)):
                at = np.intersect1d(places[-1], phrases.starts(size), assume_unique=True)
                places.append(at[frequent(phrases, at, size)])
            yield phrases.n_words()
            yield from phrases.counted(places)

    return (chunks.mapInArrow(count, "lang string, phrase string, n_words int, n long").groupBy("lang", "phrase", "n_words")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= min_times) | F.col("phrase").isNull()))


def _frequent_filter(chunks: DataFrame, min_times: int, sizes: tuple[int, ...], places: Callable[[Phrases, int], np.ndarray]) -> Filter:
    """A filter that lets through all phrases of those sizes with ``min_times`` occurrences or more, and few others.

    ``places`` gives where phrases to be counted start.  Only hashes are
    counted.
    """
    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for phrases in _phrases(batches):
            for size in sizes:
                at = places(phrases, size)
                yield phrases.keys(at, size), phrases.times[at]

    frequent = repeated_keys(chunks, keys_of, chunks.count() * CHUNK_WORDS * len(sizes), min_times)
    # Two of 64 bits in one of FILTER_LONGS numbers stand for a hash, so the driver gets no more than that many rows.
    bit = lambda shift: F.expr(f"shiftleft(1L, cast(shiftright(key, {shift}) & 63 as int))")
    bits = (frequent.groupBy(F.col("key").bitwiseAND(FILTER_LONGS - 1).alias("at"))
            .agg(F.bit_or(bit(KEY_BITS - 12).bitwiseOR(bit(KEY_BITS - 18))).alias("bits")).toArrow())
    table = np.zeros(FILTER_LONGS, np.uint64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    shared = chunks.sparkSession.sparkContext.broadcast(table)

    def may_be_frequent(phrases: Phrases, at: np.ndarray, size: int) -> np.ndarray:
        keys, one, mask = phrases.keys(at, size), np.uint64(1), np.uint64(63)
        wanted = one << (keys >> np.uint64(KEY_BITS - 12) & mask) | one << (keys >> np.uint64(KEY_BITS - 18) & mask)
        return shared.value[keys & np.uint64(FILTER_LONGS - 1)] & wanted == wanted

    return may_be_frequent


def _part(first: Column | int, size: Column | int) -> Column:
    """Some neighbouring words of ``phrase``, from word ``first`` (counted from 1)."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """The lowest-scoring cut of every candidate: lang, phrase, a, l, r, score."""
    cuts = (candidates.select("lang", "phrase", "n_words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
            .select("*", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("n_words")).alias("rest")))
    part = lambda name, times: counts.where("phrase is not null").select("lang", F.col("phrase").alias(name), F.col("n").alias(times))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    return (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _replaced(candidates: DataFrame) -> DataFrame:
    """Candidates that a longer one takes the place of: lang, phrase."""
    places = F.expr("flatten(transform(sequence(2, n_words - 1), s -> transform(sequence(1, n_words - s + 1), at -> struct(at, s as size))))")
    inner = (candidates.where("n_words > 2").select("lang", "phrase", F.col("n").alias("longer"), F.explode(places).alias("place"))
             .select("lang", _part(F.col("place.at"), F.col("place.size")).alias("phrase"), "longer")
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    return inner.join(candidates, ["lang", "phrase"]).where(exact("longer") * 100 >= exact("n") * REPLACED_FROM).select("lang", "phrase")


def _ranked(scored: DataFrame, counts: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("n"))
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
