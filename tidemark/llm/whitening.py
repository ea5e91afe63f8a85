"""Whitening of vectors along their leading principal components, found by Jacobi-Davidson.

The covariance matrix is never formed. Spark multiplies it with a few vectors at a time:
every batch of rows is centred, then multiplied, and only sums as small as the result
leave a task. The driver keeps a search space of a few dozen vectors. It takes the best
approximations in that space (Rayleigh-Ritz), corrects each by a projected equation that
MINRES solves with further products, and locks those whose residuals are down to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import saved
from tidemark.session import run_folder

#: Residuals up to this share of the largest eigenvalue are rounding errors of double precision.
ROUNDING = 2.0 ** -44
#: MINRES steps for each correction, every step one product.
INNER_STEPS = 3
#: Entries beyond this are no longer whole numbers in double precision.
LARGEST = 2.0 ** 52

WHITENED = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def quantised(vector: Column, steps: int, offset: int) -> Column:
    """Each entry c as the integer ``floor(steps * c) + offset``.

    Null for a vector that is null or empty, or has an entry that is null, not finite or
    too large for an exact integer in double precision.
    """
    most = F.lit(LARGEST / steps - abs(offset))
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < most, F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset))


def matrix(vectors: pa.Array) -> np.ndarray:
    """The rows of a list array, all of one length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum, over all batches of the column ``x``, of what ``part`` makes of each."""
    return batch_total(vectors.select("x"), lambda batch: part(matrix(batch.column(0))), shape, kind)


def batch_total(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "double",
                few: bool = False) -> np.ndarray:
    """The sum, over all batches of ``rows``, of what ``part`` makes of each.

    Spark adds up the sums of all tasks. Where ``rows`` are read by a ``few`` tasks only, the
    driver does, which saves a shuffle for every total.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if len(batch):
                own = part(batch).ravel()
                sums = own if sums is None else sums + own
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size), pa.int32()), pa.array(sums)], names=["place", "value"])

    sums = np.zeros(int(np.prod(shape)), "int64" if kind == "long" else "float64")
    found = rows.mapInArrow(add, f"place int, value {kind}")
    found = (found if few else found.groupBy("place").agg(F.sum("value").alias("value"))).toArrow()
    np.add.at(sums, found["place"].to_numpy(), found["value"].to_numpy())
    return sums.reshape(shape)


def orthonormal(new: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns of ``against``."""
    for _ in range(2):  # once more, for what rounding leaves
        lengths = np.linalg.norm(new, axis=0)
        new = new[:, lengths > 0] / lengths[lengths > 0]
        new = new - against @ (against.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-8]
    return new


def minimal_residuals(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for several right-hand sides, one column each, in step with each other."""
    length = np.linalg.norm(right, axis=0)
    basis = [right / length]
    across = np.zeros((right.shape[1], steps + 1, steps))
    for step in range(steps):
        new = apply(basis[-1])
        scale = np.linalg.norm(new, axis=0)
        for _ in range(2):
            for i, old in enumerate(basis):
                along = (old * new).sum(axis=0)
                across[:, i, step] += along
                new = new - old * along
        size = np.linalg.norm(new, axis=0)
        size[size <= 1e-12 * scale] = 0  # this column's equation is solved
        across[:, step + 1, step] = size
        basis.append(np.divide(new, size, out=np.zeros_like(new), where=size > 0))
    found = np.zeros_like(right)
    for column in range(right.shape[1]):
        weights = np.linalg.lstsq(across[column], length[column] * np.eye(steps + 1)[0], rcond=1e-14)[0]
        found[:, column] = np.stack([b[:, column] for b in basis[:-1]], axis=1) @ weights
    return found


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative eigenvalues.

    ``product`` multiplies the matrix, ``size`` wide, with the columns that it is given.
    """
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(5).standard_normal((size, min(size, 2 * wanted))), locked)
    image = product(space)
    while True:
        inner = space.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        lead = wanted - len(values)
        residual = image[:, :lead] - space[:, :lead] * ritz[:lead]
        residual -= locked @ (locked.T @ residual)
        open_ = np.linalg.norm(residual, axis=0) > ROUNDING * max([*values[:1], ritz[0]])
        done = int(np.argmax(open_)) if open_.any() else len(open_)
        leading = np.concatenate((locked, space[:, :lead]), axis=1)
        locked, values = leading[:, :locked.shape[1] + done], np.append(values, ritz[:done])
        if len(values) == wanted:
            return values, locked

        def corrected(t: np.ndarray) -> np.ndarray:
            t = product(t) - t * ritz[:lead][open_]
            return t - leading @ (leading.T @ t)

        steps = min(INNER_STEPS, size - leading.shape[1])
        new = minimal_residuals(corrected, -(residual - leading @ (leading.T @ residual))[:, open_], steps) if steps else np.zeros((size, 0))
        keep = slice(done, None if space.shape[1] < 6 * wanted else done + 2 * wanted)
        space, image = space[:, keep], image[:, keep]
        new = orthonormal(new, np.concatenate((locked, space), axis=1))
        space, image = np.concatenate((space, new), axis=1), np.concatenate((image, product(new)), axis=1)


def whiten(df: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """Every vector's place along the leading principal components, scaled to unit variance.

    ``vector_col`` holds arrays of integers (see ``quantised``); rows where it is null are
    left out, as are vectors of another length than the most common one (of equally common
    lengths, the largest). One row for each vector and component, numbered from 1 by
    falling variance: ``whitened``, the share ``explained`` of all variance, ``n`` vectors,
    and ``deviation``, the exact sum over dimensions of ``(n * x - sum of x) ** 2``, null
    beyond 64 bits. ``identity_error`` is the largest entry by which the covariance of
    ``whitened`` differs from the identity. Directions without variance are no components,
    so vectors that are all equal give no rows. Repeated rows count as often as they occur.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("x")).where("x is not null")
    rows = saved(rows, f"{run_folder(spark, 'whitening')}/vectors")
    common = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None or not common.size:
        return spark.createDataFrame([], WHITENED)
    size, n = common.size, common.n
    rows = rows.where(F.size("x") == size)

    sums = total(rows, lambda x: x.sum(axis=0), (size,), "long")
    middle = (sums + n // 2) // n
    rest = sums - n * middle  # the means are middle + rest / n; taking whole numbers off first keeps every digit
    mean = rest / n

    def product(columns: np.ndarray) -> np.ndarray:
        if not columns.shape[1]:
            return columns

        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - middle) - mean
            return centred.T @ (centred @ columns)
        return total(rows, part, columns.shape) / n

    trace = total(rows, lambda x: np.square((x - middle) - mean).sum(keepdims=True)[0], (1,))[0] / n
    if not trace:
        return spark.createDataFrame([], WHITENED)
    values, vectors = leading_eigenpairs(product, size, components)
    real = values > 1e-12 * values[0]
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        own = ((x - middle) - mean) @ scaled
        return np.concatenate((own.T @ own, own.sum(axis=0, keepdims=True)))

    k = len(values)
    moments = total(rows, spread, (k + 1, k)) / n
    error = float(np.abs(moments[:k] - np.outer(moments[k], moments[k]) - np.eye(k)).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column(1)) - middle
            whole = x.astype(object) if np.abs(x).max() >= 1 << 20 else x
            # sum (n x - rest)^2, in integers of any length
            squares, mixed = (whole * whole).sum(axis=1).astype(object), (whole * rest).sum(axis=1).astype(object)
            exact = n * n * squares - 2 * n * mixed + int((rest.astype(object) ** 2).sum())
            deviation = pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())
            repeated = pa.array(np.repeat(np.arange(len(batch)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(repeated), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(batch) * k, n)), deviation.take(repeated), pa.array(((x - mean) @ scaled).ravel()),
                 pa.array(np.tile(values / trace, len(batch))), pa.array(np.full(len(batch) * k, error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, WHITENED)
