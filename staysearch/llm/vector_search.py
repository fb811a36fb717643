"""Exact nearest vectors by integer inner product, with whole blocks skipped.

Vectors are stored in blocks of neighbouring ids, each with the largest and
smallest value of every component.  Their products with a query's components
add up to a score that no vector of the block can exceed.  A query takes the
blocks in falling order of that bound and stops when the next bound lies
below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F

from staysearch.llm.tables import stored

#: Vectors in a block, blocks that one task searches, queries that one task answers.
BLOCK_ROWS = 256
SHARD_BLOCKS = 32
QUERY_ROWS = 1024

_PACKED = "part string, ids array<long>, width int, components array<long>"


def quantize(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    ``vectors`` holds ``vec_id`` and ``components`` (longs); other columns are
    ignored.  ``is_query`` selects the queries among them.  Returns query_id,
    rank from 1, vec_id, score; equal scores go to the smaller vec_id, and a
    query with fewer than ``k`` others gets them all.  Rows with a null id or
    null components take no part.  Of rows that repeat an id the one with the
    smallest components stands.  Shorter vectors count as filled up with
    zeros.  Scores must fit 64 bits.
    """
    vectors = stored(
        vectors.where("vec_id is not null and components is not null")
        .groupBy("vec_id").agg(F.min("components").alias("components")), "vectors")
    blocks = stored(_packed(vectors, BLOCK_ROWS, SHARD_BLOCKS), "vector-blocks").withColumnRenamed("part", "shard")
    queries = stored(_packed(vectors.where(is_query), QUERY_ROWS, 1), "vector-queries")
    # Every shard meets every part of the queries once; only their names are crossed.
    shards, parts = blocks.select("shard").distinct(), queries.select("part").distinct()
    left = blocks.crossJoin(parts).groupBy("shard", "part")
    right = queries.crossJoin(shards).toDF("of_part", *queries.columns[1:], "of_shard").groupBy("of_shard", "of_part")

    def search(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        found = search_blocks(list(_unpacked(blocks)), next(_unpacked(queries)), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _packed(vectors: DataFrame, rows: int, blocks: int) -> DataFrame:
    """Blocks of ``rows`` vectors in order of id; ``blocks`` consecutive ones share a part."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, len(batch), rows):
                ids, vectors = batch.slice(start, rows).columns
                lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
                width = int(lengths.max())
                dense = np.zeros((len(ids), width), np.int64)
                dense[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "part": [f"{task}-{n // blocks}"], "ids": [ids.to_pylist()], "width": pa.array([width], pa.int32()),
                    "components": pa.ListArray.from_arrays([0, dense.size], dense.ravel())})
                n += 1

    return vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id").mapInArrow(pack, _PACKED)


def _unpacked(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in table.select(["ids", "width", "components"]).to_batches():
        for ids, width, components in zip(*batch.columns):
            yield ids.values.to_numpy(), components.values.to_numpy().reshape(len(ids), width.as_py())


def search_blocks(blocks: list[tuple], queries: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` of the blocks for every query: query ids, vector ids, scores."""
    query_ids, q = queries
    width = max(q.shape[1], *(b.shape[1] for _, b in blocks))
    widen = lambda x: np.pad(x, ((0, 0), (0, width - x.shape[1])))
    q, dense = widen(q), [widen(b) for _, b in blocks]
    largest = max((float(np.abs(b.astype(float)).max(initial=0)) for b in dense))
    if np.abs(q.astype(float)).max(initial=0) * largest * width < 2**53:  # then products in doubles are exact, and fast
        q, dense = q.astype(float), [b.astype(float) for b in dense]
    top, low = (np.stack([f(b, axis=0) for b in dense], axis=1) for f in (np.max, np.min))
    bounds = np.maximum(q, 0) @ top + np.minimum(q, 0) @ low
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(q), k), np.iinfo(np.int64).min)
    ids = np.full((len(q), k), np.iinfo(np.int64).max)
    active = np.arange(len(q))
    for step in range(len(blocks)):
        following = order[active, step]
        open_ = (ids[active, -1] == np.iinfo(np.int64).max) | (bounds[active, following] >= scores[active, -1])
        active, following = active[open_], following[open_]
        for block in np.unique(following):
            rows = active[following == block]
            _keep_best(scores, ids, rows, (q[rows] @ dense[block].T).astype(np.int64), blocks[block][0], query_ids)
    found = ids != np.iinfo(np.int64).max
    return np.repeat(query_ids, found.sum(axis=1)), ids[found], scores[found]


def _keep_best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, new: np.ndarray, new_ids: np.ndarray,
               query_ids: np.ndarray) -> None:
    """Merge a block's scores into the best of ``rows``; a query never finds itself."""
    k = scores.shape[1]
    own = new_ids == query_ids[rows, None]
    # Ids rise within a block, so a stable sort leaves ties to the smaller id; one more than k makes room for the query.
    first = np.argsort(-new, axis=1, kind="stable")[:, : k + 1]
    value, vec_id = np.take_along_axis(new, first, 1), new_ids[first]
    mine = np.take_along_axis(own, first, 1)
    value[mine], vec_id[mine] = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    value, vec_id = np.hstack([scores[rows], value]), np.hstack([ids[rows], vec_id])
    best = np.lexsort((vec_id, ~value), axis=1)[:, :k]  # ~x falls as x rises and can't overflow
    scores[rows], ids[rows] = np.take_along_axis(value, best, 1), np.take_along_axis(vec_id, best, 1)
