"""Whitening of embeddings: their strongest principal components, each scaled to variance one.

The components are found by Chebyshev-filtered subspace iteration. A block of directions Q goes
through a polynomial of the covariance matrix that stays small on the unwanted part of the spectrum
and grows fast above it. Each step of the polynomial's recurrence is one distributed pass that
adds up XᵀXQ over the centred vectors; the matrix itself is never built. After each filter the block
is made orthonormal (QR) and turned to the best directions in its span (Rayleigh-Ritz), until the
residuals certify them. Only blocks of one column per direction reach the driver.

A row counts if its vector is not null, not empty and holds neither nulls nor values that aren't
finite. Vectors of another length than most (ties: the longer) are left out too. Repeated rows count
each. Directions without variance are no components, so equal vectors, a single one or an empty
table give no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values of vectors that one step holds in a Python worker.
STEP_VALUES = 1 << 20
#: Directions that the block holds for each wanted component; more of them converge in fewer passes.
BLOCK_FACTOR = 3
#: Passes of one filter, and how often it is applied at most.
DEGREE, MAX_FILTERS = 10, 60
#: A component is certified when its residual is this small a part of the largest variance.
TOLERANCE = 2e-14
#: Residuals no longer shrink when rounding is all that is left of them. They count as such below this.
ROUNDING = 1e-11


@dataclass
class Components:
    """Principal components of ``n`` vectors: ``directions`` holds one unit vector a row, by falling
    ``variances``; ``sums`` are the vectors' sums, ``total`` is the variance in all dimensions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector can be compared with the others, that vector without nulls."""
    sound = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where((F.size(vector_col) > 0) & sound)
    sizes = rows.groupBy(F.size(vector_col).alias("size")).count()
    usual = sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return rows.where(F.size(vector_col) == F.lit(usual))


def _matrices(batches, vector_col: str):
    """Vectors as matrices of bounded size, with the record batches that they come from."""
    for batch in batches:
        if batch.num_rows:
            width = len(batch.column(vector_col)[0])
            for start in range(0, batch.num_rows, step := max(1, STEP_VALUES // width)):
                part = batch.slice(start, step)
                yield part, part.column(vector_col).flatten().to_numpy().reshape(-1, width)


def _sum_over(vectors: DataFrame, vector_col: str, part_sums, shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """Add up an array that ``part_sums`` makes of each matrix of vectors. Each task sends its own
    sum once, and Spark adds them cell by cell."""

    def add(batches):
        total = 0
        for _, matrix in _matrices(batches, vector_col):
            total = total + part_sums(matrix)
        if not np.isscalar(total):
            cells = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    parts = vectors.select(vector_col).mapInArrow(add, f"cell long, value {kind}")
    table = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else float)
    out[table.column("cell").to_numpy()] = table.column("value").to_numpy()
    return out.reshape(shape)


def _centred(matrix: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean. Whole numbers are subtracted exactly, however far from zero they lie."""
    return (matrix * n - sums) / n if matrix.dtype.kind == "i" else matrix - sums / n


def principal_components(vectors: DataFrame, vector_col: str, k: int) -> Components | None:
    """The ``k`` strongest principal components of usable vectors, or fewer if there are no more
    with variance; None without vectors."""
    whole = vectors.schema[vector_col].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    size = vectors.agg(F.count("*"), F.max(F.size(vector_col))).first()
    n, width = size[0], size[1]
    if not n:
        return None
    kind = "long" if whole else "double"
    sums = _sum_over(vectors, vector_col, lambda m: m.sum(axis=0, dtype=np.int64 if whole else float), (width,), kind)

    def spread(matrix):
        return np.square(_centred(matrix, n, sums)).sum(axis=0)

    variances = _sum_over(vectors, vector_col, spread, (width,)) / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(matrix):
            centred = _centred(matrix, n, sums)
            return centred.T @ (centred @ block)

        return _sum_over(vectors, vector_col, part, block.shape) / n

    found, directions = _strongest(covariance_times, width, min(k, width))
    real = found > max(found[0], 0) * width * 1e-14
    return Components(n, sums, directions.T[real], found[real], float(variances.sum()))


def _strongest(covariance_times, width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their unit eigenvectors (columns) of a covariance matrix that is
    known by its products only."""
    count = min(width, BLOCK_FACTOR * k)
    block, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((width, count)))
    image = covariance_times(block)
    # Two blocks of the Krylov space tell where the spectrum begins and give the first directions.
    wide, _ = np.linalg.qr(np.hstack([block, image]))
    wide_image = covariance_times(wide)
    values, turns = np.linalg.eigh(wide.T @ wide_image)
    lowest = values[0] - np.linalg.norm(wide_image @ turns[:, 0] - values[0] * (wide @ turns[:, 0]))
    values, turns = values[::-1][:count], turns[:, ::-1][:, :count]
    block, image = wide @ turns, wide_image @ turns
    before = np.inf
    for _ in range(MAX_FILTERS):
        top = max(values[0], 0.0)
        residual = np.linalg.norm(image[:, :k] - block[:, :k] * values[:k], axis=0).max()
        if residual <= TOLERANCE * top or (residual <= ROUNDING * top and residual > before / 2):
            return values[:k], block[:, :k]
        before = residual
        block, _ = np.linalg.qr(_filtered(covariance_times, block, image, max(lowest, 0.0), values[-1], top))
        image = covariance_times(block)
        values, turns = np.linalg.eigh(block.T @ image)
        values, turns = values[::-1], turns[:, ::-1]
        block, image = block @ turns, image @ turns
    raise RuntimeError(f"components not certified after {MAX_FILTERS} filters: residual {residual:g}")


def _filtered(covariance_times, block, image, low: float, high: float, top: float) -> np.ndarray:
    """The block after a Chebyshev polynomial of the covariance matrix that is at most one between
    ``low`` and ``high`` and grows above, scaled to one at ``top``."""
    middle, half = (high + low) / 2, max((high - low) / 2, 1e-8 * top)
    scale = first = half / (top - middle)
    older, newer = block, (image - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        step = (covariance_times(newer) - middle * newer) * (2 * following / half)
        older, newer, scale = newer, step - scale * following * older, following
    return newer


def whitened(vectors: DataFrame, vector_col: str, components: Components) -> DataFrame:
    """Replace the vector column by ``whitened``, the vector along each component in units of its
    standard deviation, and ``deviation``: the summed squares of n times the vector less the vectors'
    sum. The latter is exact for whole numbers, and null where it exceeds 63 bits."""
    n, sums = components.n, components.sums
    scaled = (components.directions / np.sqrt(components.variances)[:, None]).T
    carried = [field for field in vectors.schema if field.name not in (vector_col, "whitened", "deviation")]
    names = [field.name for field in carried]

    def project(batches):
        for batch, matrix in _matrices(batches, vector_col):
            along = _centred(matrix, n, sums) @ scaled
            ends = pa.array(np.arange(len(along) + 1, dtype=np.int32) * along.shape[1])
            apart = matrix * n - sums
            too_large = np.square(apart.astype(float)).sum(axis=1) >= 2.0**63
            deviation = pa.array(np.square(apart).sum(axis=1).astype(np.int64), mask=too_large)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.ListArray.from_arrays(ends, pa.array(along.ravel())), deviation],
                [*names, "whitened", "deviation"],
            )

    kept = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in carried)
    return vectors.mapInArrow(project, f"{kept}, whitened array<double>, deviation long")


def identity_error(white: DataFrame) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest absolute entry of
    the difference."""
    n, k = white.agg(F.count("*"), F.max(F.size("whitened"))).first()
    sums = _sum_over(white, "whitened", lambda m: m.sum(axis=0), (k,))

    def products(matrix):
        centred = matrix - sums / n
        return centred.T @ centred

    return float(np.abs(_sum_over(white, "whitened", products, (k, k)) / n - np.eye(k)).max())


def whitened_components(rows: DataFrame, id_col: str, vector_col: str, k: int = 8) -> DataFrame:
    """Each usable vector along each of the ``k`` strongest components: the id, ``component`` (from 1 by
    falling variance), ``n`` vectors in all, ``deviation``, ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` of the whole result."""
    vectors = usable_vectors(rows.select(id_col, vector_col), vector_col)
    found = principal_components(vectors, vector_col, k)
    if found is None or not len(found.variances):
        schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.select(id_col, *(F.lit(None).cast(t).alias(c) for c, t in (f.split() for f in schema.split(", ")))).limit(0)
    white = whitened(vectors, vector_col, found)
    shares = F.array(*(F.lit(float(v / found.total)) for v in found.variances))
    long = white.select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return long.select(
        id_col,
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(identity_error(white)).alias("identity_error"),
    )
