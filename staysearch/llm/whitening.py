"""Whitening of vectors: main directions of all vectors, each scaled to unit variance.

The directions are the right singular vectors of the centred vectors, taken as
the rows of a matrix X.  Golub-Kahan-Lanczos bidiagonalisation finds them: it
alternates products X v and X' u, each new direction made orthogonal to all
earlier ones.  One scan of the vectors does both products, because a row's
part of X v is all that the row adds to X' u.  So the long vectors u never
leave the tasks: a step moves one number per dimension.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staysearch.llm.tables import stored

#: Share of the largest deviation below which a direction has no variance.
RANK_TOLERANCE = 1e-7
#: Error of a singular value, as a share of the largest, at which it is settled.
SETTLED = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the fitted vectors, main directions as columns, and the variance along each and in all."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest entry by which the covariance of the whitened vectors parts from the identity.
    identity_error: float


class CentredRows:
    """The vectors less their mean, as a matrix that is read anew for every product."""

    def __init__(self, vectors: DataFrame) -> None:
        self._vectors = vectors.select("components")
        sums = self._vectors.select(F.posexplode("components")).groupBy("pos").agg(F.sum("col"), F.count("*"))
        rows = sorted(sums.collect())  # one row for each dimension
        self.n = rows[0][2] if rows else 0
        self.sums = [total for _, total, _ in rows]

    def product(self, directions: np.ndarray) -> np.ndarray:
        """X' X times the columns of ``directions``."""
        n, sums, shape = self.n, self.sums, directions.shape

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                rows = centred(batch["components"], n, sums)
                total += rows.T @ (rows @ directions)
            yield pa.record_batch({"part": pa.array([total.ravel()], pa.list_(pa.float64()))})

        parts = self._vectors.mapInArrow(multiply, "part array<double>").select(F.posexplode("part"))
        found = np.zeros(directions.size)
        for place, value in parts.groupBy("pos").agg(F.sum("col")).collect():  # one row for each entry of the product
            found[place] = value
        return found.reshape(shape)


def centred(components: pa.Array, n: int, sums: list[int]) -> np.ndarray:
    """Rows less their mean.  Whole parts are subtracted as whole numbers, so vectors far from zero lose no digits."""
    whole, rest = np.array([divmod(s, n) for s in sums], np.int64).T
    return (matrix(components, len(sums)) - whole) - rest / n


def matrix(components: pa.Array, width: int) -> np.ndarray:
    return components.flatten().to_numpy(zero_copy_only=False).reshape(len(components), width)


def fit(vectors: DataFrame, k: int = 8) -> Whitening:
    """Find the ``k`` directions of largest variance.

    ``vectors`` holds ``components``, arrays of longs of one length without
    nulls.  There are fewer directions where fewer have any variance.  A step
    reads the vectors once, and there are at most as many steps as dimensions:
    it ends once the directions are settled and the variance that is not yet
    explained is too small to hide another one.
    """
    rows = CentredRows(vectors)
    d = len(rows.sums)
    if rows.n < 2:
        return Whitening(rows.n, rows.sums, np.zeros((d, 0)), np.zeros(0), 0.0, 0.0)
    total = _total_square(vectors, rows)
    right, alphas, betas = bidiagonalise(rows.product, d, total, k)
    upper = np.diag(alphas) + np.diag(betas[:-1], 1)
    _, deviations, turned = np.linalg.svd(upper)
    k = int((deviations[:k] > RANK_TOLERANCE * np.sqrt(total)).sum())
    directions, variances = right @ turned[:k].T, deviations[:k] ** 2 / rows.n
    scaled = directions / np.sqrt(variances)
    covariance = scaled.T @ rows.product(scaled) / rows.n if k else np.zeros((0, 0))
    return Whitening(rows.n, rows.sums, directions, variances, total / rows.n, float(np.abs(covariance - np.eye(k)).max(initial=0)))


def _total_square(vectors: DataFrame, rows: CentredRows) -> float:
    n, sums = rows.n, rows.sums

    @F.arrow_udf("double")
    def square(components: pa.Array) -> pa.Array:
        return pa.array((centred(components, n, sums) ** 2).sum(axis=1))

    return vectors.agg(F.sum(square("components"))).first()[0]


def bidiagonalise(product, d: int, total: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions V and the diagonals of an upper bidiagonal B with X V = U B, U having orthogonal columns of length one.

    ``product`` gives X' X times a column; ``total`` is the sum of the squares
    of X.  Every u is kept as the p for which it is X p, next to X' u, so that
    its products with the others need no further scan.
    """
    random = np.random.default_rng(0)
    right, lefts, images = np.zeros((d, 0)), np.zeros((d, 0)), np.zeros((d, 0))
    alphas: list[float] = []
    betas: list[float] = []
    v, beta, tiny = _orthogonal(random.normal(size=d), right), 0.0, RANK_TOLERANCE * np.sqrt(total)
    while True:
        p = v - beta * lefts[:, -1] if alphas else v
        image = product(p[:, None])[:, 0]
        for _ in range(2):
            shared = lefts.T @ image
            p, image = p - lefts @ shared, image - images @ shared
        alpha = np.sqrt(max(p @ image, 0.0))
        # Without variance left in this direction there is no u, and the next v starts afresh.
        p, image, alpha = (p / alpha, image / alpha, alpha) if alpha > tiny else (0 * p, 0 * image, 0.0)
        right, lefts, images = (np.column_stack(x) for x in ((right, v), (lefts, p), (images, image)))
        alphas.append(alpha)
        if len(alphas) == d:
            return right, np.array(alphas), np.array([*betas, 0.0])
        v = image - alpha * v
        for _ in range(2):
            v = v - right @ (right.T @ v)
        beta = np.linalg.norm(v)
        v, beta = (v / beta, beta) if beta > tiny else (_orthogonal(random.normal(size=d), right), 0.0)
        betas.append(beta)
        if _is_settled(np.array(alphas), np.array(betas), total, k):
            return right, np.array(alphas), np.array(betas)


def _orthogonal(v: np.ndarray, others: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - others @ (others.T @ v)
    return v / np.linalg.norm(v)


def _is_settled(alphas: np.ndarray, betas: np.ndarray, total: float, k: int) -> bool:
    if len(alphas) < k:
        return False
    left, deviations, _ = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    unexplained = total - (alphas**2).sum() - (betas[:-1] ** 2).sum()
    return bool((betas[-1] * np.abs(left[-1, :k]) <= SETTLED * deviations[0]).all() and unexplained < deviations[k - 1] ** 2)


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Every vector along the ``k`` directions of largest variance, each scaled to unit variance.

    Reads ``vec_id`` and ``components``, arrays of longs; other columns are
    ignored.  Returns for each row and component (from 1): vec_id, component,
    n, deviation (squared length of n times the centred vector, exact; null
    beyond 64 bits), whitened, explained (share of all variance) and
    identity_error.

    Rows with null components, or a null among them, take no part.  Nor do
    vectors of another length than most have (of two such lengths the greater
    counts).  Repeated rows count as often as they stand there.  Directions
    without variance are left out, so equal vectors or a single one give no rows.
    """
    usable = vectors.where("components is not null and not exists(components, x -> x is null)").select("vec_id", "components")
    usable = stored(usable, "vectors")
    lengths = usable.groupBy(F.size("components").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.where(F.size("components") == (lengths["length"] if lengths else 0))
    model = fit(usable, k)
    explained = (model.variances / model.total_variance).tolist() if model.variances.size else []

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def apply(components: pa.Array) -> pa.Array:
        scaled = centred(components, model.n, model.sums) @ (model.directions / np.sqrt(model.variances))
        lists = pa.ListArray.from_arrays(np.arange(0, scaled.size + 1, max(1, scaled.shape[1]), dtype=np.int32)[: len(components) + 1], scaled.ravel())
        return pa.StructArray.from_arrays([deviations(components, model.n, model.sums), lists], ["deviation", "whitened"])

    if not explained:
        apply_to = F.lit(None).cast("struct<deviation: long, whitened: array<double>>")
    else:
        apply_to = apply("components")
    return (usable.select("vec_id", apply_to.alias("x"))
            .select("vec_id", F.col("x.deviation").alias("deviation"), F.posexplode("x.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.lit(explained or [0.0]), F.col("place") + 1).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def deviations(components: pa.Array, n: int, sums: list[int]) -> pa.Array:
    """Sum of (n x - S)^2 for each vector x, in whole numbers; null where it doesn't fit 64 bits."""
    whole, rest = np.array([divmod(s, n) for s in sums], np.int64).T
    near = matrix(components, len(sums)) - whole
    if n**2 * (int(np.abs(near).max(initial=0)) + 1) ** 2 * len(sums) < 1 << 63:
        return pa.array(((n * near - rest) ** 2).sum(axis=1), pa.int64())
    exact = ((n * near.astype(object) - rest) ** 2).sum(axis=1)
    return pa.array([x if x < 1 << 63 else None for x in exact], pa.int64())
