"""Byte-level BPE over a corpus: every distinct word is encoded once, then put back in place.

Chunks of documents keep their text as numbers of words in a list of the
chunk's distinct words.  The lists, not the texts, are shuffled by word, so
that a word common to all chunks meets itself and is encoded once; the token
ids go back to the chunks and are reassembled by position.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

#: How the vocabulary's texts are split before any bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words of text in a chunk, and documents whose words are held as Python objects at once.
CHUNK_WORDS = 6_000_000
DOCS_AT_ONCE = 500

# A space before visible text always begins a match of SPLIT_PATTERN, so texts may be cut there.
_WORD_START = re.compile(r" (?=\S)")


def ranks_file(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """Content of a rank file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def read_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of every token, at the position of its id."""
    by_id = {rank: token for token, rank in read_ranks(ranks).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id, default=-1) + 1)], pa.binary())


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every text: doc_id, ids.

    Reads ``doc_id`` and ``text`` and ignores other columns.  Rows are carried
    along, never matched by id, so null and repeated ids are fine.  A null or
    empty text has no ids.  Special tokens are plain text.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both uses below read all columns after the shuffle by chunk, so Spark shuffles the texts once for both.
    chunks = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .mapInArrow(number_words, "chunk string, texts binary, words binary").repartition(buckets, "chunk"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, _, packed in zip(*batch.columns):
                words = _unpack(packed)["word"]
                order, sizes = _dealt(words, buckets)
                for bucket, part in enumerate(np.split(order, np.cumsum(sizes)[:-1])):
                    if len(part):
                        yield pa.RecordBatch.from_pydict({
                            "chunk": [chunk.as_py()], "bucket": pa.array([bucket], pa.int32()),
                            "packed": pa.array([_pack(word=words.take(pa.array(part)))], pa.binary())})

    def encode_bucket(table: pa.Table) -> pa.Table:
        lists = [_unpack(x)["word"] for x in table["packed"]]
        merged = pa.chunked_array(lists, pa.string()).combine_chunks().dictionary_encode()
        known = encoding(ranks)
        ids = pa.array(map(known.encode_ordinary, merged.dictionary.to_pylist()), pa.list_(pa.uint16() if known.n_vocab < 2**16 else pa.uint32()))
        ids, start, packed = ids.take(merged.indices), 0, []
        for words in lists:
            packed.append(_pack(ids=ids.slice(start, len(words))))
            start += len(words)
        del merged, ids, lists
        _release_memory()
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "packed": pa.array(packed, pa.binary())})

    def reassemble(chunk: pa.Table, encoded: pa.Table) -> pa.Table:
        texts, words = _unpack(chunk["texts"][0]), _unpack(chunk["words"][0])["word"]
        order, _ = _dealt(words, buckets)
        parts = [_unpack(x)["ids"] for x in encoded.sort_by("bucket")["packed"]]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ids = pa.concat_arrays(parts).take(pa.array(place)) if parts else pa.array([], pa.list_(pa.uint16()))
        batches = []
        for start in range(0, len(texts), DOCS_AT_ONCE):
            docs = texts.slice(start, DOCS_AT_ONCE)
            found = ids.take(pa.array(_joined(docs["low"], docs["high"])))
            ends = found.offsets.to_numpy()[_ends(docs["low"])]
            lists = pa.ListArray.from_arrays(pa.array(ends), found.values.cast(pa.int32()))
            batches.append(pa.RecordBatch.from_pydict({"doc_id": docs["doc_id"], "ids": lists}))
        del texts, words, parts, ids, found
        _release_memory()
        return pa.Table.from_batches(batches)

    dealt = chunks.mapInArrow(deal, "chunk string, bucket int, packed binary")
    encoded = dealt.groupBy("bucket").applyInArrow(encode_bucket, "chunk string, bucket int, packed binary")
    return chunks.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        reassemble, f"doc_id {doc_id}, ids array<int>")


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; null for null, an error for an id outside the vocabulary."""

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        parts = [_texts(lists.slice(i, DOCS_AT_ONCE), token_bytes(ranks)) for i in range(0, len(lists), DOCS_AT_ONCE)]
        _release_memory()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return joined(ids)


def _texts(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Look up the bytes of all ids at once; the texts are stretches of the result."""
    found = tokens.take(lists.flatten())
    if found.null_count:
        raise ValueError("an id has no token")
    _, offsets, data = found.buffers()
    ends = np.frombuffer(offsets, np.int32)[_ends(lists)] if len(found) else np.zeros(len(lists) + 1, np.int32)
    texts = pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), data])
    return pc.if_else(lists.is_valid(), texts, None)


def _ends(lists: pa.Array) -> np.ndarray:
    """Where each list starts among all flattened values, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn documents into chunks: the distinct words, and each text as numbers of words."""
    ids, lengths, words, held, n = [], [], [], 0, 0
    name = lambda: f"{TaskContext.get().partitionId()}-{n}"  # the same if the task has to run again
    for batch in batches:
        for start in range(0, len(batch), DOCS_AT_ONCE):
            doc_ids, texts = batch.slice(start, DOCS_AT_ONCE).columns
            split = [cut_words(t) for t in texts.to_pylist()]
            ids.append(doc_ids)
            lengths += map(len, split)
            words.append(pa.array(chain.from_iterable(split), pa.string()).dictionary_encode())
            held += len(words[-1])
            del split
            _release_memory()
            if held >= CHUNK_WORDS:
                yield _chunk(name(), ids, lengths, words)
                ids, lengths, words, held, n = [], [], [], 0, n + 1
                _release_memory()
    if ids:
        yield _chunk(name(), ids, lengths, words)
    del ids, words
    _release_memory()


def cut_words(text: str) -> list[str]:
    """Cut a text where the split pattern always cuts it; the parts encode to the same ids as the whole."""
    first, *rest = _WORD_START.split(text)
    return [first, *(" " + word for word in rest)] if first else [" " + word for word in rest]


def _chunk(name: str, ids: list[pa.Array], lengths: list[int], words: list[pa.Array]) -> pa.RecordBatch:
    merged = pa.chunked_array(words).unify_dictionaries()
    words.clear()  # the merged array has its own copy
    distinct = merged.chunk(merged.num_chunks - 1).dictionary
    numbers = [part.indices.to_numpy() for part in merged.chunks]
    # Frequent words get small numbers, which compress well; the rare high part is kept apart.
    uses = np.zeros(len(distinct), np.int64)
    for part in numbers:
        uses += np.bincount(part, minlength=len(distinct))
    order = np.argsort(-uses, kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    low = np.concatenate([place[part].astype(np.uint16) for part in numbers])
    high = np.concatenate([(place[part] >> 16).astype(np.uint16) for part in numbers])
    ends = pa.array(np.cumsum([0, *lengths]), pa.int32())
    del merged, numbers
    texts = _pack(doc_id=pa.concat_arrays(ids),
                  low=pa.ListArray.from_arrays(ends, pa.array(low)),
                  high=pa.ListArray.from_arrays(ends, pa.array(high)))
    return pa.RecordBatch.from_pydict({
        "chunk": [name], "texts": pa.array([texts], pa.binary()),
        "words": pa.array([_pack(word=distinct.take(pa.array(order)))], pa.binary())})


def _joined(low: pa.Array, high: pa.Array) -> np.ndarray:
    return low.flatten().to_numpy().astype(np.int64) | high.flatten().to_numpy().astype(np.int64) << 16


def _dealt(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words in order of their bucket, and how many each bucket has."""
    bucket = np.fromiter(map(zlib.crc32, words.cast(pa.binary()).to_pylist()), np.int64, len(words)) % buckets
    return np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)


def _release_memory() -> None:
    """Python workers outlive their tasks; what Arrow keeps for later would count for the next ones."""
    pa.default_memory_pool().release_unused()


def _pack(**columns: pa.Array) -> bytes:
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
