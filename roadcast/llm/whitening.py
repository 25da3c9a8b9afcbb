"""Whiten vectors: turn them so that their components are uncorrelated, with variance 1.

The covariance's eigenvectors come from updates of a *spectrum*, the
eigendecomposition of the rows seen so far around their mean:

1. Each partition takes its rows in blocks.  A block's centred rows are condensed
   to as many directions as there are dimensions (same sum of squares), and each
   direction, and the shift between the means, updates the spectrum by one rank.
   The new eigenvalues are the roots of a secular equation; directions that an
   update does not touch, or that share an eigenvalue, are set aside first.
2. Spectra of partitions merge by the same updates, in a tree of small groups.
3. Those sums carry rounding errors.  So all rows are projected on the merged
   eigenvectors, the small covariance of the projections is summed up over the
   cluster, and its eigenvectors correct the first ones (Rayleigh-Ritz).

Vectors that are null, hold nulls or non-finite values, or whose length is not
the most frequent one (the greater of equals) take no part.  Components without
variance cannot be scaled and are left out.  Repeated rows count each time.  The
driver holds matrices of dimensions x dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 10_000
#: Spectra that one task merges.
FAN = 16
_TINY = np.finfo(float).eps

SPECTRUM = "part bigint, n bigint, mean array<double>, squares array<double>, axes array<double>"


@dataclass
class Spectrum:
    """Sums of squares (rising) along orthonormal ``axes`` (columns) of ``n`` rows around their mean."""

    n: int
    mean: np.ndarray
    squares: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add_direction(self, direction: np.ndarray) -> None:
        """The spectrum of the old matrix plus ``direction`` times its transpose."""
        self.squares, turn = updated(self.squares, self.axes.T @ direction)
        self.axes = self.axes @ turn

    def add(self, n: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Add ``n`` rows with this mean whose centred squares are those of the rows ``directions``."""
        if not n:
            return
        shift, total = mean - self.mean, self.n + n
        for direction in (*directions, shift * np.sqrt(self.n / total * n)):
            self.add_direction(direction)
        self.mean, self.n = self.mean + shift * (n / total), total

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.mean, (other.axes * np.sqrt(np.maximum(other.squares, 0))).T)


def updated(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of diag(``d``) + z z', for rising ``d``."""
    k, z = len(d), z.astype(float).copy()
    small = 8 * _TINY * max(abs(d).max(initial=0), z @ z)
    turn = np.eye(k)
    # Deflation.  Of equal eigenvalues, turn the update into one axis; the others keep theirs.
    last = -1
    for i in np.flatnonzero(abs(z) * np.linalg.norm(z) > small):
        if last >= 0 and d[i] - d[last] <= small:
            r = np.hypot(z[last], z[i])
            c, s = z[i] / r, z[last] / r
            turn[:, [last, i]] = turn[:, [last, i]] @ np.array([[c, s], [-s, c]])
            z[last], z[i] = 0.0, r
        last = i
    live = np.flatnonzero(abs(z) * np.linalg.norm(z) > small)
    if not len(live):
        return d, turn
    values, inner = _secular(d[live], z[live])
    out = d.copy()
    out[live] = values
    turn[:, live] = turn[:, live] @ inner
    order = np.argsort(out, kind="stable")
    return out[order], turn[:, order]


def _secular(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for distinct ``d`` and no zero in ``z``: roots of 1 + sum of z^2 / (d - x), one above each ``d``."""
    square = z * z
    gap = np.append(d[1:], d[-1] + square.sum()) - d
    # Measure each root from the nearer pole, so that small distances keep their digits.
    middle = 1 + (square / (d - (d + gap / 2)[:, None])).sum(axis=1)
    nearer = np.arange(len(d)) + ((middle < 0) & (np.arange(len(d)) < len(d) - 1))
    poles = d - d[nearer][:, None]
    low = np.where(nearer > np.arange(len(d)), -gap / 2, 0.0)
    high = np.where(nearer > np.arange(len(d)), 0.0, np.where(middle < 0, gap, gap / 2))
    low = np.where((middle < 0) & (nearer == np.arange(len(d))), gap / 2, low)
    for _ in range(64):
        x = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (square / (poles - x[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, x), np.where(above, x, high)
    x = (low + high) / 2
    distance = poles - x[:, None]  # of each root (row) from each old eigenvalue
    distance[distance == 0] = _TINY * max(gap.max(), 1e-300)
    # The z for which these roots are exact (Gu and Eisenstat), so that the eigenvectors are orthogonal.
    apart = d - d[:, None]
    np.fill_diagonal(apart, 1.0)
    ratio = -distance / np.where(np.eye(len(d), dtype=bool), 1.0, apart)
    exact = np.sqrt(abs(np.prod(np.where(np.eye(len(d), dtype=bool), -distance, ratio), axis=0)))
    vectors = np.copysign(exact, z) / distance
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return d[nearer] + x, vectors.T


def _rows(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, dimensions)


def _spectra(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[pa.RecordBatch]:
    spectrum = Spectrum.empty(dimensions)
    for batch in batches:
        rows = _rows(batch, dimensions)
        for i in range(0, len(rows), BLOCK_ROWS):
            block = rows[i:i + BLOCK_ROWS]
            mean = block.mean(axis=0)
            spectrum.add(len(block), mean, np.linalg.qr(block - mean, mode="r"))
    if spectrum.n:
        yield _stored(spectrum)


def _stored(s: Spectrum, part: int = 0) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": [part], "n": [s.n], "mean": [s.mean], "squares": [s.squares], "axes": [s.axes.ravel()]})


def _read(row: dict) -> Spectrum:
    mean = np.array(row["mean"])
    return Spectrum(row["n"], mean, np.array(row["squares"]), np.array(row["axes"]).reshape(len(mean), -1))


def _merged(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    whole = Spectrum.empty(len(rows[0]["mean"]))
    for row in rows:
        whole.merge(_read(row))
    return pa.Table.from_batches([_stored(whole, rows[0]["part"] // FAN)])


@dataclass(frozen=True)
class Whitening:
    """``n`` rows with their ``mean``, total ``variance``, and falling ``values`` with their ``axes`` (columns)."""

    n: int
    mean: np.ndarray
    variance: float
    values: np.ndarray
    axes: np.ndarray

    def explained(self) -> np.ndarray:
        """Each component's share of the variance."""
        return self.values / self.variance

    def project(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ (self.axes / np.sqrt(self.values))


def usable(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """``vectors`` whose ``column`` (then an array of doubles) is whole, finite and of the most frequent length."""
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.withColumn(column, F.col(column).cast("array<double>")).filter((F.size(column) > 0) & whole)
    length = found.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.filter(F.size(column) == (length["length"] if length else 0))


def _sum_matrix(vectors: DataFrame, project, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all rows of ``project`` (``size`` columns) and of its products."""
    def run(batches):
        total = np.zeros((size + 1, size))
        for batch in batches:
            rows = project(batch)
            total += np.vstack([rows.sum(axis=0), rows.T @ rows])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int64), "value": total.ravel()})

    cells = vectors.select("vector").mapInArrow(run, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((size + 1) * size)
    for row in cells.collect():
        total[row["place"]] = row["value"]
    total = total.reshape(size + 1, size)
    return total[0], total[1:]


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` principal components of ``vectors`` (``vector``, from ``usable``); None without rows."""
    first = vectors.select(F.size("vector").alias("size")).first()
    if first is None:
        return None
    size = first["size"]
    spectra = (vectors.select("vector").mapInArrow(lambda batches: _spectra(batches, size), SPECTRUM)
               .withColumn("part", F.pmod(F.xxhash64("mean"), F.lit(FAN ** 3))))
    for _ in range(3):
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(_merged, SPECTRUM)
    merged = Spectrum.empty(size)
    for row in spectra.collect():
        merged.merge(_read(row.asDict()))
    mean, start, n = merged.mean, np.linalg.qr(merged.axes)[0], merged.n
    sums, products = _sum_matrix(vectors, lambda batch: (_rows(batch, size) - mean) @ start, size)
    covariance = products / n - np.outer(sums / n, sums / n)
    values, turn = np.linalg.eigh(covariance)
    kept = np.argsort(-values)[:components]
    kept = kept[values[kept] > size * _TINY * abs(values).max()]
    axes, _ = np.linalg.qr(start @ turn[:, kept])
    return Whitening(n, mean + start @ (sums / n), float(np.trace(covariance)), values[kept], axes)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity: its entry that is most off."""
    size, k = model.axes.shape
    if not k:
        return 0.0
    sums, products = _sum_matrix(vectors, lambda batch: model.project(_rows(batch, size)), k)
    return float(abs(products / model.n - np.outer(sums / model.n, sums / model.n) - np.eye(k)).max())


def add_components(vectors: DataFrame, model: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened components as the array ``name``, which replaces a column of that name."""
    axes = model.axes / np.sqrt(model.values)

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        rows = np.stack(column.to_numpy()) if len(column) else np.zeros((0, len(axes)))
        return pd.Series(list((rows - model.mean) @ axes))

    return vectors.withColumn(name, project("vector"))


REPORT = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def report(vectors: DataFrame, column: str, components: int) -> DataFrame:
    """One row per vector and component, for vectors of whole numbers in ``column``.

    ``deviation`` is the exact sum of (n x - S)^2 over all dimensions, S being the
    sums over all rows; it is null where it does not fit into a long.
    """
    spark = vectors.sparkSession
    whole = usable(vectors.withColumn("vector", F.col(column)))
    model = fit(whole, components)
    if model is None:
        return spark.createDataFrame([], REPORT)
    sums = whole.agg(*[F.sum(F.get(column, F.lit(i))) for i in range(len(model.mean))]).first()
    sums = np.array([int(x) for x in sums], dtype=np.int64)

    @F.pandas_udf("bigint")
    def deviation(rows: pd.Series) -> pd.Series:
        off = np.stack(rows.to_numpy()).astype(np.int64) * model.n - sums
        if abs(off).max() < (1 << 62) ** 0.5 // len(sums):
            return pd.Series((off * off).sum(axis=1))
        exact = (off.astype(object) ** 2).sum(axis=1)  # numbers without a fixed size
        return pd.Series([x if x < 1 << 63 else None for x in exact], dtype="Int64")

    explained, error = F.array(*[F.lit(float(x)) for x in model.explained()]), identity_error(whole, model)
    return (add_components(whole, model)
            .select("vec_id", F.lit(model.n).cast("bigint").alias("n"), deviation(column).alias("deviation"),
                    F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
