"""Cluster similar vectors into regions so that a search can prune most of them without a scan.

A vector's *sketch* is its segment statistics at one coarse resolution. Each vector is assigned to
the region with the nearest centroid, and a region's bounding box encloses the sketches of all its
members. Centroids are fitted on a sample and only affect how tight the boxes are. The boxes are
computed over every row, so the bounds derived from them always hold.

The driver and each task hold three sketches for each of up to ``MAX_REGIONS`` regions (under 1 MB).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_REGIONS = 1024
SAMPLES_PER_REGION = 32

_KMEANS_ITERATIONS = 4

# Maps a batch of vectors to a matrix with one sketch per row.
SketchFunction = Callable[[pa.RecordBatch], np.ndarray]


def assign_regions(sketches: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each sketch's nearest centroid, or 0 if there are no centroids."""
    if not len(centroids):
        return np.zeros(len(sketches), np.int32)
    return (
        (2 * sketches @ centroids.T - np.square(centroids).sum(axis=1))
        .argmax(1)
        .astype(np.int32)
    )


def fit_centroids(
    vectors: DataFrame, num_rows: int, num_regions: int, sketch_fn: SketchFunction
) -> np.ndarray:
    """Fit up to ``num_regions`` centroids with k-means on a sample of the ``num_rows`` vectors.

    The sample targets ``SAMPLES_PER_REGION`` sketches per region and is capped at twice that size.
    """
    num_regions = min(num_regions, MAX_REGIONS)
    sample_size = num_regions * SAMPLES_PER_REGION

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"outline": list(sketch_fn(batch))})

    sampled_df = vectors.sample(sample_size / max(num_rows, sample_size), seed=0)
    sketch_rows = (
        sampled_df.mapInArrow(compute_sketches, "outline array<double>")
        .repartition(1)
        .take(2 * sample_size)
    )
    if not sketch_rows:
        return np.empty((0, 0))
    sample = np.unique([row.outline for row in sketch_rows], axis=0)
    centroids = np.random.default_rng(0).permutation(sample)[:num_regions]
    for _ in range(_KMEANS_ITERATIONS):
        labels = assign_regions(sample, centroids)
        centroids = np.stack(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


@dataclass(frozen=True)
class BoundingBoxes:
    """The ids, row counts and bounding box corners of the non-empty regions."""

    regions: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(
        cls, assigned_df: DataFrame, sketch_fn: SketchFunction, sketch_size: int
    ) -> BoundingBoxes:
        """Compute the bounding box of the sketches in each ``region`` of ``assigned_df``."""

        def compute_partial_boxes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.sort_by("region")
                regions, starts = np.unique(batch["region"], return_index=True)
                sketches = sketch_fn(batch)
                yield pa.record_batch(
                    {
                        "region": regions,
                        "rows": np.diff(starts, append=len(batch)),
                        "low": list(np.minimum.reduceat(sketches, starts)),
                        "high": list(np.maximum.reduceat(sketches, starts)),
                    }
                )

        schema = "region int, rows long, low array<double>, high array<double>"
        corner_aggs = (
            F.expr(
                f"array({', '.join(template.format(dim) for dim in range(sketch_size))})"
            )
            for template in ("min(low[{}])", "max(high[{}])")
        )
        boxes_df = (
            assigned_df.mapInArrow(compute_partial_boxes, schema)
            .groupBy("region")
            .agg(F.sum("rows"), *corner_aggs)
        )
        box_rows = sorted(boxes_df.collect())
        return cls(*(np.array([row[i] for row in box_rows]) for i in range(4)))

    def ceilings(
        self, sketch: np.ndarray, by_distance: bool, tolerance: float
    ) -> np.ndarray:
        """Return each region's upper bound on the inner product or negated squared distance.

        ``tolerance`` is the fraction of the squared norms added to allow for rounding error.
        """
        if by_distance:
            dim_bounds = -np.square(np.clip(sketch, self.low, self.high) - sketch)
        else:
            dim_bounds = np.maximum(sketch * self.low, sketch * self.high)
        max_abs = np.maximum(-self.low, self.high)
        return (dim_bounds + tolerance * (np.square(max_abs) + np.square(sketch))).sum(
            axis=1
        )
