"""Whiten embeddings: project them on their leading principal axes, each scaled to variance one.

The axes are eigenvectors of the covariance, found by the Jacobi-Davidson method without
ever forming that matrix.  Spark computes products of the centred vectors with a narrow
block of directions; everything else has the size of one vector times the number of axes
and stays on the driver.  An outer step takes the best axes within a search space
(Rayleigh-Ritz), locks those whose residual is down to rounding, and widens the space by
solving a projected correction equation for each other one with a few MINRES steps.

Entries are whole numbers (fixed-point embeddings), so sums are exact and centring loses
nothing however far the vectors lie from the origin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catlogit.llm.tables import stored

#: Partial products that the driver adds up itself; more are added by Spark first.
_PARTIALS = 64
_MINRES_STEPS = 8
_EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _covariance_product(centred: DataFrame, n: int, width: int) -> Product:
    """A function that multiplies the covariance with the columns of a matrix."""
    spread = centred.rdd.getNumPartitions() > _PARTIALS

    def product(block: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for batch in batches:
                rows = _matrix(batch.column(0), width)
                total += rows.T @ (rows @ block)
            yield pa.record_batch({"part": [TaskContext.get().partitionId() % _PARTIALS], "total": [total.tobytes()]})

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(t) for t in table.column("total").to_pylist())
            return pa.table({"part": table.column("part")[:1], "total": [total.tobytes()]})

        totals = centred.select("centred").mapInArrow(partial, "part long, total binary")
        if spread:
            totals = totals.groupBy("part").applyInArrow(add, "part long, total binary")
        return sum(np.frombuffer(row.total).reshape(block.shape) for row in totals.collect()) / n

    return product


def _orthonormal(block: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to the orthonormal columns of ``against``."""
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        block = block - against @ (against.T @ block)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, sizes > 1e-10]
    left = left - against @ (against.T @ left)
    return np.linalg.qr(left)[0]


def _minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``right``."""
    ratio = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    beta = np.linalg.norm(right, axis=0)
    x, last, w1, w2 = (np.zeros_like(right) for _ in range(4))
    v, size = ratio(right, np.broadcast_to(beta, right.shape)), beta
    c0 = c1 = np.ones_like(beta)
    s0 = s1 = np.zeros_like(beta)
    for _ in range(steps):
        image = apply(v)
        alpha = np.sum(v * image, axis=0)
        image = image - alpha * v - beta * last
        following = np.linalg.norm(image, axis=0)
        turned = c1 * alpha - c0 * s1 * beta
        length = np.hypot(turned, following)
        w = ratio(v - s0 * beta * w2 - (s1 * alpha + c0 * c1 * beta) * w1, np.broadcast_to(length, v.shape))
        c0, c1, s0, s1 = c1, ratio(turned, length), s1, ratio(following, length)
        x = x + c1 * size * w
        size = -s1 * size
        last, v, beta, w1, w2 = v, ratio(image, np.broadcast_to(following, v.shape)), following, w, w1
    return x


def leading_axes(product: Product, width: int, wanted: int, most_steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, falling, and their eigenvectors as columns.

    ``product`` multiplies the matrix with a block.  Eigenvalues that are zero up to rounding are left out.
    """
    wanted = min(wanted, width)
    locked, values = np.zeros((width, 0)), np.zeros(0)
    space = _orthonormal(np.random.default_rng(0).standard_normal((width, min(width, wanted + 2))), locked)
    images = product(space)
    best, idle = np.inf, 0
    for _ in range(most_steps):
        inner = space.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        open_ = wanted - len(values)
        residuals = images[:, :open_] - space[:, :open_] * ritz[:open_]
        residuals -= locked @ (locked.T @ residuals)
        norms = np.linalg.norm(residuals, axis=0)
        top = max(ritz[0], *values[:1], 0.0)
        best, idle = (norms.max(), 0) if norms.max() < best / 2 else (best, idle + 1)
        # Rounding in long sums may keep a residual just above the bound; then no step lowers it any more.
        done = norms <= width * _EPS * top * (1 if idle < 3 else 1000)
        ready = len(done) if done.all() else int(np.argmin(done))
        locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, ritz[:ready])
        if len(values) == wanted:
            break
        near, theta, right = space[:, ready:open_], ritz[ready:open_], -residuals[:, ready:]
        space, images = space[:, ready:], images[:, ready:]

        def project(block: np.ndarray) -> np.ndarray:
            block = block - locked @ (locked.T @ block)
            return block - near * np.sum(near * block, axis=0)

        def shifted(block: np.ndarray) -> np.ndarray:
            block = project(block)
            return project(product(block) - theta * block)

        corrections = _minres(shifted, project(right), _MINRES_STEPS)
        if space.shape[1] > 3 * wanted:
            space, images = space[:, :wanted + 2], images[:, :wanted + 2]
        new = _orthonormal(corrections, np.hstack([locked, space]))
        if new.shape[1]:
            space, images = np.hstack([space, new]), np.hstack([images, product(new)])
    else:
        raise RuntimeError(f"{wanted - len(values)} axes did not settle in {most_steps} steps")
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > width * _EPS * values.max(initial=0.0)]
    return values[order], locked[:, order]


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``vector_col`` holds arrays of whole numbers.  Rows with a NULL vector, a NULL entry, or
    a length other than the commonest one are left out; equal rows each count.  Components are numbered
    from 1 by falling variance; there are fewer than ``components`` if the vectors do not
    vary in so many directions, and none (no rows) if all are equal or the table is empty.
    ``n`` counts the vectors, ``deviation`` is the exact squared distance of ``n`` times the
    vector from the sum of all, ``explained`` the component's share of the total variance,
    and ``identity_error`` how far the covariance of the result is from the identity.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x")).where("NOT exists(x, v -> v IS NULL)")
    lengths = usable.where("size(x) > 0").groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = lengths
    usable = usable.where(F.size("x") == width)
    sums = np.zeros(width, np.int64)
    for place, total in usable.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            off = n * _matrix(batch.column("x"), width) - sums
            values = pa.FixedSizeListArray.from_arrays(pa.array((off / n).ravel()), width).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("vec_id"), pa.array((off * off).sum(axis=1)), values], ["vec_id", "deviation", "centred"])

    centred = stored(usable.mapInArrow(centre, f"vec_id {id_type}, deviation long, centred array<double>"), "centred-vectors")
    product = _covariance_product(centred, n, width)
    variances, axes = leading_axes(product, width, components)
    total = float(centred.agg(F.sum(F.col("deviation").cast("decimal(38,0)"))).first()[0]) / n**3
    scaled = axes / np.sqrt(variances)
    found = len(variances)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(found)).max()) if found else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), found)
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(rows), n)), batch.column("deviation").take(pa.array(rows)),
                pa.array((_matrix(batch.column("centred"), width) @ scaled).ravel()), pa.array(np.tile(variances / total, len(batch))),
                pa.array(np.full(len(rows), error))], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return centred.mapInArrow(project, schema)
