"""PCA whitening of quantised embeddings, using an exact covariance matrix.

Each task shifts every dimension of its vectors to a minimum of 0 and splits it into bit planes,
packing 64 rows per word. The number of rows with a bit set in two planes is the population count of
their AND, and these counts, weighted by powers of two, give the dimensions' cross-products. The
cross-products are summed and centred as integers, so neither offsets nor row counts reduce
precision, the fit is independent of partitioning, and rounding starts only at the
eigendecomposition.

Only sums are collected to the driver, one per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.sources import scratch

_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)
# Sums are split into high and low parts in this base, since one squared 64-bit value already uses
# a decimal's full precision.
_DECIMAL_BASE = 10**19
# Counts for this many adjacent bit weights share a 64-bit sum, leaving headroom for 2**33 rows.
_LIMB_BITS = 24


def quantise(embedding: Column | str, steps: int, offset: int = 0) -> Column:
    """Quantise each element to ``floor(steps * element) + offset``.

    Null and non-finite elements become null. Elements too large for 62 bits raise an error.
    """

    def quantise_element(element: Column) -> Column:
        element = element.cast("double")
        overflow_error = F.raise_error(
            F.lit("An embedding has an entry too large to quantise")
        )
        quantised = F.when(
            F.abs(element) < 2.0**62 / steps, F.floor(element * steps) + offset
        )
        return quantised.when(F.abs(element) < float("inf"), overflow_error)

    return F.transform(embedding, quantise_element)


def to_bit_planes(shifted: np.ndarray) -> np.ndarray:
    """Pack unsigned vectors into words indexed by bit plane and dimension, with one bit per row."""
    num_rows, width = shifted.shape
    planes = np.zeros(
        (int(shifted.max(initial=0)).bit_length(), width, -(-num_rows // 64) * 8), "u1"
    )
    by_dimension = np.ascontiguousarray(shifted.T)
    for bit, plane in enumerate(planes):
        plane[:, : -(-num_rows // 8)] = np.packbits(
            (by_dimension & np.uint64(1 << bit)) != 0, axis=1
        )
    return planes.view(np.uint64)


def compute_moments(vectors: np.ndarray) -> np.ndarray:
    """Compute the exact cross-product matrix of integer vectors, each prefixed with a 1.

    The first row therefore holds the vector count and the per-dimension sums.
    """
    min_values = vectors.min(axis=0)
    shifted = np.insert((vectors - min_values).view(np.uint64), 0, 1, axis=1)
    planes = to_bit_planes(shifted)
    num_planes, width, _ = planes.shape
    limbs, shifts = np.divmod(
        np.add.outer(np.arange(num_planes), np.arange(num_planes)), _LIMB_BITS
    )
    weights = np.stack(
        [(limbs == limb) << shifts for limb in range(limbs.max() + 1)], axis=1
    )
    limb_sums = np.zeros((weights.shape[1], width, width), np.int64)
    for bit, dimension in np.ndindex(num_planes, width):
        popcounts = np.bitwise_count(planes[bit, dimension] & planes[:, dimension:])
        limb_sums[:, dimension, dimension:] += weights[bit] @ popcounts.sum(
            axis=2, dtype=np.int64
        )
    limb_sums += np.triu(limb_sums, 1).swapaxes(1, 2)
    products = reduce(
        lambda high, low: (high << _LIMB_BITS) + low, limb_sums[::-1].astype(object)
    )

    shift = np.insert(min_values, 0, 0).astype(object)
    sums = products[0]
    return (
        products + np.outer(shift, sums) + np.outer(sums + len(vectors) * shift, shift)
    )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform, with components sorted by descending ``eigenvalues``.

    Attributes:
        n, sums: The number of distinct vectors, and their exact sum in each dimension.
        components: Unit eigenvectors of the covariance matrix as columns, each signed so that its
            largest-magnitude element is positive.
        explained: The explained variance ratio of each component.
        fill: The padding value for shorter vectors.
        identity_error: The maximum absolute difference between the covariance matrix of the
            whitened training vectors and the identity matrix.
    """

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    fill: int
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors, project them onto the components and scale to unit variance."""
        deltas, remainders = self._from_mean(vectors)
        centred = deltas.astype(float) - remainders / self.n
        return centred @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return, for each vector x, the exact sum over its dimensions of (n * x - sum)²."""
        deltas, remainders = self._from_mean(vectors)
        squares, cross_terms = (
            (deltas * factor).sum(axis=1).astype(object)
            for factor in (deltas, remainders)
        )
        return (
            self.n**2 * squares
            - 2 * self.n * cross_terms
            + (remainders.astype(object) ** 2).sum()
        )

    def _from_mean(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors minus the floor of the mean, and n times the mean's fractional part."""
        mean_floor = (self.sums // self.n).astype(np.int64)
        span = int(max(vectors.max(), mean_floor.max())) - int(
            min(vectors.min(), mean_floor.min())
        )
        if span * max(span, self.n) * len(mean_floor) >= 2**63:
            vectors = vectors.astype(object)
        return vectors - mean_floor, (self.sums % self.n).astype(np.int64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Without the explode, the filter would evaluate a derived embedding a second time.
    embedding = F.explode(F.array(F.col("embedding").cast("array<long>"))).alias(
        "embedding"
    )
    has_no_nulls = F.forall("embedding", lambda element: element.isNotNull())
    return vectors.select(F.col("vec_id").cast("long"), embedding).filter(has_no_nulls)


def _to_matrix(embeddings: pa.Array, width: int, fill: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    if lengths.max() > width:
        raise ValueError(f"A vector has more than the {width} dimensions of the fit")
    matrix = np.full((len(lengths), width), fill, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = embeddings.flatten().to_numpy()
    return matrix


def _to_decimal_array(integers: np.ndarray) -> pa.Array:
    return pa.array(
        [Decimal(value) if abs(value) < 10**38 else None for value in integers],
        _EXACT_DECIMAL_TYPE,
    )


def _aggregate_moments(vectors: DataFrame, width: int, fill: int) -> np.ndarray:
    upper_indices = np.triu_indices(width + 1)

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = sum(
            compute_moments(_to_matrix(batch["embedding"], width, fill))
            for batch in batches
        )
        if np.ndim(moments):
            upper = moments[np.triu_indices(width + 1)]
            columns = (
                np.arange(len(upper)),
                _to_decimal_array(upper // _DECIMAL_BASE),
                _to_decimal_array(upper % _DECIMAL_BASE),
            )
            yield pa.record_batch(list(columns), ["cell", "high", "low"])

    partial_sums = vectors.mapInArrow(
        sum_partition_moments, "cell long, high decimal(38,0), low decimal(38,0)"
    )
    moments = np.zeros((width + 1, width + 1), object)
    for cell, high, low in partial_sums.groupBy("cell").sum("high", "low").collect():
        row = upper_indices[0][cell]
        column = upper_indices[1][cell]
        moments[row, column] = moments[column, row] = int(high) * _DECIMAL_BASE + int(
            low
        )
    return moments


def _max_identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    num_components = len(model.eigenvalues)

    def compute_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = model.project(
                _to_matrix(batch["embedding"], len(model.sums), model.fill)
            )
            products = (whitened.T @ whitened).ravel()
            yield pa.record_batch(
                {
                    "cell": np.arange(num_components * num_components),
                    "product": products,
                }
            )

    products_by_cell = vectors.mapInArrow(
        compute_cross_products, "cell long, product double"
    ).groupBy("cell")
    identity = (F.col("cell") % (num_components + 1) == 0).cast("int")
    errors = products_by_cell.agg(
        F.abs(F.sum("product") / model.n - identity).alias("error")
    )
    return errors.agg(F.max("error")).first()[0]


def fit(vectors: DataFrame, components: int = 16, fill: int = 0) -> WhiteningModel:
    """Fit the top principal components of the distinct integer vectors in ``embedding``.

    Vectors are deduplicated, and those that are null or contain a null are dropped. Shorter
    vectors, including empty ones, are padded with ``fill``. Uses the population covariance
    (divisor n). Zero-variance directions can't be whitened, so the model may have fewer
    ``components`` than requested, and has none for fewer than two vectors. Repeated eigenvalues get
    an arbitrary basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("At least one component must be asked for")
    with scratch.one_job(vectors.sparkSession):
        distinct_vectors, metrics = scratch.measure(
            _filter_valid_vectors(vectors).select("embedding").distinct(),
            scratch.spool,
            width=F.max(F.size("embedding")),
        )
        width = metrics["width"] or 1
        moments = _aggregate_moments(distinct_vectors, width, fill)
        n, sums = moments[0, 0], moments[0, 1:]
        covariance = (
            (n * moments[1:, 1:] - np.outer(sums, sums)) / max(n, 1) ** 2
        ).astype(float)

        eigvals, eigvecs = np.linalg.eigh(covariance)
        top_idx = np.flatnonzero(eigvals > eigvals[-1] * width * np.finfo(float).eps)[
            ::-1
        ][:components]
        eigvals, eigvecs = eigvals[top_idx], eigvecs[:, top_idx]
        eigvecs *= np.sign(
            eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(top_idx))]
        )
        model = WhiteningModel(
            n, sums, eigvals, eigvecs, eigvals / np.trace(covariance), fill
        )
        return replace(
            model,
            identity_error=(
                _max_identity_error(distinct_vectors, model) if len(top_idx) else 0.0
            ),
        )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return each row's ``vec_id``, ``whitened`` coordinates and exact ``deviation``.

    The deviation is n² times the squared distance from the mean, or null beyond 38 digits. Rows
    whose vector is null or contains a null are dropped, as are all other columns. Duplicate rows
    and rows with a null id are kept. A model fitted on no vectors returns no rows.
    """

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["embedding"], len(model.sums), model.fill)
            whitened = model.project(matrix)
            offsets = np.arange(len(batch) + 1) * whitened.shape[1]
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel()),
                    "deviation": _to_decimal_array(model.deviations(matrix)),
                }
            )

    schema = "vec_id long, whitened array<double>, deviation decimal(38,0)"
    return (
        _filter_valid_vectors(vectors)
        .filter(F.lit(model.n > 0))
        .mapInArrow(whiten_partition, schema)
    )
