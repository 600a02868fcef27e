"""Whitening of embedding vectors by an incremental eigendecomposition of their covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage, scratch_path

COMPONENTS = 16
STEPS = 64  # grid steps to a unit
SHIFT = 1_000_000  # makes grid values positive
LARGEST_ENTRY = 1e9  # entries beyond this have no place on the grid
ROWS_AT_ONCE = 1_024
COMBINED_AT_ONCE = 16
EPSILON = np.finfo(float).eps


def on_grid(vector: str) -> Column:
    """``vector`` in whole grid steps, so that sums are exact; null if an entry is null, not finite or too large."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST_ENTRY, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, one above each of the rising ``poles``.

    Also returns ``poles - root`` for each root (row) and pole (column). Every root is sought as the
    distance from the nearer of the poles around it, which keeps those differences accurate.
    """
    width = np.append(np.diff(poles), weights.sum())

    def rises(origin: np.ndarray, distance: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return 1 + (weights / (poles - origin[:, None] - distance[:, None])).sum(axis=1) > 0

    near_lower = rises(poles, width / 2)
    near_lower[-1] = True  # there is no pole above the last root
    origin = np.where(near_lower, poles, np.append(poles[1:], poles[-1]))
    low, high = np.where(near_lower, 0, -width / 2), np.where(near_lower, width / 2, 0)
    high[-1] = width[-1]
    for _ in range(64):
        middle = (low + high) / 2
        above = rises(origin, middle)
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    distance = np.where(near_lower, high, low)
    return origin + distance, poles - origin[:, None] - distance[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) once the outer product of ``row`` is added.

    Deflation: where eigenvalues are equal their vectors are rotated until one of them alone meets
    the row, and vectors that don't meet it stay as they are. The others follow from the secular
    equation.
    """
    vectors, met = vectors.copy(), row @ vectors
    small = 8 * EPSILON * (values[-1] + met @ met)
    for k in np.flatnonzero(np.diff(values) <= small):
        length = np.hypot(met[k], met[k + 1])
        if length > 0:
            cosine, sine = met[k + 1] / length, met[k] / length
            vectors[:, [k, k + 1]] = vectors[:, [k, k + 1]] @ np.array([[cosine, sine], [-sine, cosine]])
            met[k], met[k + 1] = 0, length
    moved = np.flatnonzero(met**2 > small * EPSILON)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    roots, gaps = _secular_roots(poles, met[moved] ** 2)
    # The row for which the computed roots are exact gives vectors at right angles to each other.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1)
    exact = np.sqrt(np.abs(np.prod(gaps / apart, axis=0))) * np.sign(met[moved])
    turned = exact / gaps
    vectors[:, moved] = vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=1, keepdims=True)).T
    values = values.copy()
    values[moved] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and centred scatter (as eigenvalues and eigenvectors) of the vectors seen so far."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` more vectors with this mean, whose centred scatter is that of ``rows``."""
        between = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))
        for row in (*rows, between):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add_vectors(self, block: np.ndarray) -> None:
        """Take in a block of vectors. A long one is first reduced to a triangle with the same scatter."""
        mean = block.mean(axis=0)
        self.add(len(block), mean, np.linalg.qr(block - mean, mode="r") if len(block) > 1 else block[:0])


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield np.asarray(batch.column("x").flatten()).reshape(-1, width)


def _combined(parts: DataFrame, merge: Callable[[pd.DataFrame], dict]) -> dict | None:
    """The one row that ``merge`` makes of all rows, a few at a time; None if there are none."""
    fields = [field for field in parts.schema.fieldNames() if field != "part"]

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"part": rows["part"].min() // COMBINED_AT_ONCE} | merge(rows)])

    parts = cut_lineage(parts)
    while parts.count() > 1:
        parts = cut_lineage(parts.groupBy(F.floor(F.col("part") / COMBINED_AT_ONCE)).applyInPandas(merged, parts.schema))
    return next(({name: row[name] for name in fields} for row in parts.collect()), None)


def incremental_spectrum(fit: DataFrame, width: int) -> tuple[Spectrum, np.ndarray]:
    """Spectrum of all vectors ``x`` of ``fit`` and their exact sums per dimension.

    Each task updates a spectrum of its own. They are combined a few at a time, each eigenvector of
    one being a rank-one update of the other.
    """

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own, sums = Spectrum.empty(width), np.zeros(width, np.int64)
        for x in _matrices(batches, width):
            sums += x.sum(axis=0)
            for at in range(0, len(x), ROWS_AT_ONCE):
                own.add_vectors(x[at : at + ROWS_AT_ONCE].astype(float))
        if own.n:
            row = {"part": TaskContext.get().partitionId(), "n": own.n, "sums": sums, "mean": own.mean, "eigenvalues": own.values, "eigenvectors": own.vectors.ravel()}
            yield pa.RecordBatch.from_pydict({name: pa.array([value]) for name, value in row.items()})

    def merge(rows: pd.DataFrame) -> dict:
        whole = Spectrum.empty(width)
        for row in rows.itertuples():
            vectors = np.reshape(row.eigenvectors, (width, width))
            whole.add(row.n, row.mean, (vectors * np.sqrt(np.maximum(row.eigenvalues, 0))).T)
        return {"n": whole.n, "sums": np.sum(list(rows["sums"]), axis=0), "mean": whole.mean, "eigenvalues": whole.values, "eigenvectors": whole.vectors.ravel()}

    schema = "part long, n long, sums array<long>, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"
    found = _combined(fit.mapInArrow(decompose, schema), merge)
    if not found:
        return Spectrum.empty(width), np.zeros(width, np.int64)
    spectrum = Spectrum(found["n"], *(np.array(found[name]) for name in ("mean", "eigenvalues")), np.reshape(found["eigenvectors"], (width, width)))
    return spectrum, np.array(found["sums"])


def projected_covariance(fit: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the ``n`` vectors of ``fit`` on ``axes``, each vector centred first."""
    width, size = axes.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros((size, size))
        for x in _matrices(batches, width):
            on_axes = ((n * x - sums) / n) @ axes
            total += on_axes.T @ on_axes
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()]), "products": pa.array([total.ravel()])})

    def merge(rows: pd.DataFrame) -> dict:
        return {"products": np.sum(list(rows["products"]), axis=0)}

    return np.reshape(_combined(fit.mapInArrow(add_up, "part long, products array<double>"), merge)["products"], (size, size)) / n


@dataclass
class Whitening:
    """Axes on which vectors have variance 1 and no correlation."""

    n: int
    sums: np.ndarray
    axes: np.ndarray  # unit eigenvectors as columns, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def scaled(self) -> np.ndarray:
        return self.axes / np.sqrt(self.eigenvalues)

    def apply(self, rows: DataFrame) -> DataFrame:
        """``id``, ``deviation`` and ``whitened`` of rows with ``id`` and ``x``.

        ``deviation`` is the exact sum of the squares of ``n * x - sums``, null where no long holds it.
        """
        n, sums, scaled = self.n, self.sums, self.scaled

        def squares(centred: np.ndarray) -> Sequence[int | None]:
            if (centred.astype(float) ** 2).sum(axis=1).max() < 2**62:
                return (centred**2).sum(axis=1)
            exact = (centred.astype(object) ** 2).sum(axis=1)
            return [value if value < 2**63 else None for value in exact]

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    centred = n * next(_matrices([batch], len(sums))) - sums
                    whitened = (centred / n) @ scaled
                    ends = np.arange(batch.num_rows + 1, dtype=np.int32) * np.int32(scaled.shape[1])
                    columns = [batch.column("id"), pa.array(squares(centred), pa.int64()), pa.ListArray.from_arrays(ends, whitened.ravel())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "deviation", "whitened"])

        schema = f"id {rows.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>"
        return rows.select("id", "x").mapInArrow(whiten, schema)


def fit_whitening(fit: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Whitening of the vectors ``x`` (whole numbers, ``width`` to a vector) of ``fit``, a stored table.

    The incremental spectrum gives the basis. One more pass projects the centred vectors on it, and
    the eigenvectors of their small covariance refine it to double precision (Rayleigh-Ritz). A
    further pass measures how far the whitened vectors are from variance 1 and no correlation.
    Directions without variance are left out, so few or equal vectors give few or no components.
    """
    spectrum, sums = incremental_spectrum(fit, width)
    if not spectrum.n:
        return Whitening(0, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0))
    basis, _ = np.linalg.qr(spectrum.vectors)
    values, turn = np.linalg.eigh(projected_covariance(fit, spectrum.n, sums, basis))
    found = [k for k in reversed(range(width)) if values[k] > 16 * width * EPSILON * values[-1]][:components]
    whitening = Whitening(spectrum.n, sums, basis @ turn[:, found], values[found], values[found] / values.sum())
    if found:
        whitened = projected_covariance(fit, spectrum.n, sums, whitening.scaled)
        whitening.identity_error = float(np.abs(whitened - np.eye(len(found))).max())
    return whitening


def whitened_vectors(rows: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """``id``, ``deviation`` and ``whitened`` of each usable vector, and the whitening behind them.

    The whitening is fitted to each distinct vector once, so copies don't weigh more. Left out are
    null vectors, those with entries that are null, not finite or beyond LARGEST_ENTRY, and those
    whose length isn't the most common one (the longer on ties).
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(id_col).alias("id"), on_grid(vector_col).alias("x")).where("size(x) > 0")
    written = scratch_path(spark, "distinct-vectors")
    usable.select("x").distinct().write.parquet(written)
    distinct = spark.read.schema("x array<long>").parquet(written)
    lengths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 0
    whitening = fit_whitening(distinct.where(F.size("x") == width), width, components)
    return whitening.apply(usable.where(F.size("x") == width)), whitening


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on its whitened components, one row for each."""
    whitened, fitted = whitened_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    explained = F.array(*map(F.lit, fitted.explained.tolist()))
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained.cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
