"""Whitening of embeddings by a Jacobi-Davidson eigensolver that never forms the covariance.

Vectors are quantised to whole numbers, so their sums are exact. The solver only asks for
products of the covariance with a few vectors at a time; each is one Spark job in which every
task centres its own rows and multiplies them, and the driver holds nothing larger than a few
vectors. A step takes the best eigenvectors of the present subspace (Rayleigh-Ritz), solves the
projected correction equation of each by a few inner MINRES steps, all at once, and adds the
corrections to the subspace. Pairs whose residual is down to double precision are locked, and
the rest of the search stays orthogonal to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import read, written

COMPONENTS = 8
STEP, SHIFT = 1024, 100_000  # a quantised entry is floor(STEP * entry) + SHIFT
LARGEST = float(1 << 40)  # of STEP * entry; entries beyond it count as that much
BLOCK_BYTES = 4 << 20
TOLERANCE = 1e-13  # largest residual of an eigenpair, as a share of the largest eigenvalue
INNER_STEPS = 12

Product = Callable[[np.ndarray], np.ndarray]


def quantised(vector: Column) -> Column:
    """Entries as whole numbers; null where the vector is null or holds null or non-finite entries."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = lambda c: F.floor(F.greatest(F.least(STEP * c, F.lit(LARGEST)), F.lit(-LARGEST))) + SHIFT
    return F.when(usable, F.transform(entries, whole))


class Vectors:
    """Whole-number vectors in blocks, with their count and exact sums by dimension."""

    def __init__(self, rows: DataFrame):
        """``rows``: (vec_id, x), x an array of longs. Of several lengths the most frequent counts, a tie goes to the longest."""
        lengths = rows.where("size(x) > 0").groupBy(F.size("x").alias("length")).count()
        most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
        self.size = size = most["length"] if most else 0
        most_rows = max(1, BLOCK_BYTES // (8 * max(1, size)))

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, most_rows):
                    part = batch.slice(first, most_rows)
                    ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("vec_id"))
                    data = part.column("x").flatten().to_numpy().astype(np.int64)
                    yield pa.RecordBatch.from_arrays([ids, pa.array([data.tobytes()], pa.binary())], names=["ids", "data"])

        rows = rows.where(F.size("x") == size).selectExpr("cast(vec_id AS bigint) AS vec_id", "x")
        self.blocks = written(rows.mapInArrow(blocks, "ids array<long>, data binary"), "vectors")
        sums = self.total(lambda x: np.append(x.sum(axis=0), len(x)), "long", size + 1)
        self.count, self.sums = int(sums[-1]), sums[:-1]

    def total(self, part: Callable[[np.ndarray], np.ndarray], kind: str, length: int) -> np.ndarray:
        """Sum of ``part(x)``, an array of ``length`` numbers, over all blocks; Spark adds up what the tasks find."""
        size = self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                for data in batch.column("data").to_pylist():
                    own = part(np.frombuffer(data, np.int64).reshape(-1, size)).ravel()
                    found = own if found is None else found + own
            if found is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(length, dtype=np.int32)), pa.array(found)], names=["place", "value"])

        out = np.zeros(length, np.int64 if kind == "long" else np.float64)
        parts = self.blocks.select("data").mapInArrow(run, f"place int, value {kind}")
        for place, value in parts.groupBy("place").agg(F.sum("value")).collect():  # ``length`` rows
            out[place] = value
        return out

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that takes the mean off the rows of a block, rounding once."""
        whole, rest = self.sums // self.count, self.sums % self.count / self.count
        return lambda x: (x - whole) - rest

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        centred = self.centred()

        def part(x):
            rows = centred(x)
            return rows.T @ (rows @ vectors)

        return self.total(part, "double", vectors.size).reshape(vectors.shape) / self.count

    def variance(self) -> float:
        """Trace of the covariance."""
        centred = self.centred()
        return float(self.total(lambda x: np.array([(centred(x) ** 2).sum()]), "double", 1)[0]) / self.count


def minres(times: Product, b: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Solve ``times(x) = b`` for symmetric operators, one for each column of ``b``, all columns in step."""
    norm = lambda v: np.maximum(np.linalg.norm(v, axis=0), 1e-300)
    x, before, w_before, w = (np.zeros_like(b) for _ in range(4))
    beta = start = eta = norm(b)
    v = b / beta
    cos_before = cos = np.ones(b.shape[1])
    sin_before = sin = np.zeros(b.shape[1])
    for _ in range(steps):
        image = times(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * before
        following = norm(image)
        top = cos * alpha - cos_before * sin * beta
        length = np.maximum(np.hypot(top, following), 1e-300)
        w_before, w = w, (v - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w) / length
        cos_before, cos, sin_before, sin = cos, top / length, sin, following / length
        x = x + cos * eta * w
        eta = -sin * eta
        before, v, beta = v, image / following, following
        if (np.abs(eta) <= tolerance * start).all():
            break
    return x


def _extended(basis: np.ndarray, more: np.ndarray) -> np.ndarray:
    """``basis`` with orthonormal directions of ``more`` that it lacks."""
    more = more / np.maximum(np.linalg.norm(more, axis=0), 1e-300)
    for _ in range(2):
        more = more - basis @ (basis.T @ more)
    directions, lengths, _ = np.linalg.svd(more, full_matrices=False)
    fresh = directions[:, lengths > 1e-10]
    return np.linalg.qr(np.hstack([basis, fresh]))[0]


def leading_eigenpairs(times: Product, size: int, count: int, tolerance: float = TOLERANCE, most_steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator, falling, and their unit vectors as columns.

    Residuals end below ``tolerance`` times the largest eigenvalue.
    """
    count = min(count, size)
    widest, kept = min(size, 5 * count), min(size, 2 * count)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((size, kept)))[0]
    for _ in range(most_steps):
        image = times(basis)
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = count - len(values)
        residual = image[:, :wanted] - basis[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        largest = max(np.abs(ritz[0]), values[0] if len(values) else 0.0)
        done = np.linalg.norm(residual, axis=0) <= tolerance * largest
        ready = wanted if done.all() else int(np.argmin(done))  # in order, so that no larger one is passed over
        locked, values = np.hstack([locked, basis[:, :ready]]), np.append(values, ritz[:ready])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        target, shift, residual = basis[:, ready:wanted], ritz[ready:wanted], residual[:, ready:]
        apart = np.hstack([locked, target])
        project = lambda v: v - apart @ (apart.T @ v)

        def corrected(v, project=project, shift=shift):
            v = project(v)
            return project(times(v) - v * shift)

        more = project(minres(corrected, -project(residual), INNER_STEPS, 0.01))
        rest = basis[:, ready:]
        if rest.shape[1] + more.shape[1] > widest - len(values):
            rest = rest[:, :kept]
        basis = _extended(np.hstack([locked, rest]), more)[:, len(values) :]
    raise RuntimeError(f"{count - len(values)} eigenpairs did not settle in {most_steps} steps")


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project whole-number vectors (vec_id, x) on their leading components, each scaled to unit variance.

    One row per vector and component: vec_id, component (from 1), n (vectors), deviation (squared
    distance from the mean times n squared, exact; null beyond the range of a long), whitened,
    explained (share of the variance), identity_error (largest entry by which the covariance of
    all whitened vectors differs from the identity).

    Null vectors are left out, and so are those of another length than most have. Repeated rows
    and null ids are vectors like others. Components without variance are absent, so a table
    whose vectors are all equal, like an empty one, gives no rows. Further columns are ignored.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = Vectors(rows.select("vec_id", "x").where("x IS NOT NULL"))
    variance = vectors.variance() if vectors.count else 0.0
    if variance == 0:
        return rows.sparkSession.createDataFrame([], schema)
    values, directions = leading_eigenpairs(vectors.covariance_times, vectors.size, components)
    usable = values > 1e-12 * values[0]
    explained, project = values[usable] / variance, directions[:, usable] / np.sqrt(values[usable])
    number, count, sums, centred = int(usable.sum()), vectors.count, vectors.sums, vectors.centred()

    def moments(x):
        white = centred(x) @ project
        return np.vstack([white.T @ white, white.sum(axis=0)])

    found = vectors.total(moments, "double", number * (number + 1)).reshape(number + 1, number) / count
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(number)).max())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column("ids"), batch.column("data").to_pylist(), strict=True):
                x = np.frombuffer(data, np.int64).reshape(-1, len(sums))
                rows = centred(x)
                fits = ((rows * count) ** 2).sum(axis=1) < 9.2e18
                exact = ((x - sums // count) * count - sums % count) ** 2
                each = np.repeat(np.arange(len(x)), number)
                columns = [
                    ids.values.take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), count)),
                    pa.array(exact.sum(axis=1)[each], mask=~fits[each]),
                    pa.array((rows @ project).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(each), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.blocks.mapInArrow(convert, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight leading components, whitened."""
    return whiten(read(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("x")))
