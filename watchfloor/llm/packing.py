"""Pack documents into training sequences by best-fit vector bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). A sequence has three capacities: tokens, documents, and attention cost, the sum of
its pieces' squared lengths. Pieces are placed longest first, each in the best-fitting sequence that
has enough of all three left (Panigrahy et al., "Heuristics for vector bin packing", 2011). Pieces
are hash-partitioned into shards, so every shard has the same length distribution and a fixed size,
regardless of the corpus. Only their lengths are shuffled to the shards, not their tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm import arrays, tokens
from watchfloor.operators import joins
from watchfloor.sources import scratch

PIECES_PER_SHARD = 16_384
_SHARDS_PER_TASK = 16


@dataclass(frozen=True)
class PackingLimits:
    """Sequence capacities and the heuristic that selects a sequence for each piece.

    ``attention`` defaults to the cost of one full-length piece. A lower value balances the cost of
    training steps, and a piece that exceeds it on its own gets a dedicated sequence.

    ``rule="norm"`` minimises the weighted norm of the residual capacities after placement, and
    ``"dot"`` maximises the weighted dot product of the piece's demand with the normalised residual.
    Both operate on fractions of the capacities. The default ``weights`` prioritise tokens, which
    gives the fewest sequences as long as the other limits are loose.
    """

    tokens: int = 1024
    documents: int = 128
    attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)

    def __post_init__(self) -> None:
        if (
            self.rule not in ("norm", "dot")
            or min(*self.capacities, *self.weights) <= 0
        ):
            raise ValueError(
                "The rule must be norm or dot, and capacities and weights positive"
            )

    @property
    def capacities(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention


def best_fit(
    lengths: np.ndarray, limits: PackingLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset. Ties go to the earlier piece and sequence."""
    capacities = np.array(limits.capacities)
    weights = np.array(limits.weights) / capacities.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    residuals = np.empty((3, len(lengths)), np.int64)

    def weighted_sum(terms: np.ndarray) -> np.ndarray:
        # Avoid a matrix product: its rounding varies by position and machine, which would make
        # tie-breaking nondeterministic.
        return weights[0] * terms[0] + weights[1] * terms[1] + weights[2] * terms[2]

    def select_sequence(demand: np.ndarray, num_open: int) -> int:
        feasible = np.flatnonzero(residuals[0, :num_open] >= demand[0])
        feasible = feasible[
            (residuals[1, feasible] >= demand[1])
            & (residuals[2, feasible] >= demand[2])
        ]
        if not len(feasible):
            return num_open
        remaining = residuals.take(feasible, axis=1).astype(float)
        if limits.rule == "norm":
            return feasible[np.argmin(weighted_sum((remaining - demand[:, None]) ** 2))]
        return feasible[
            np.argmax(
                weighted_sum(remaining * demand[:, None])
                / np.sqrt(weighted_sum(remaining**2))
            )
        ]

    sequences, offsets, num_open = np.zeros_like(lengths), np.zeros_like(lengths), 0
    is_full = lengths == limits.tokens
    for piece in np.argsort(-lengths, kind="stable")[is_full.sum() :]:
        selected = select_sequence(demands[piece], num_open)
        if selected == num_open:
            residuals[:, num_open], num_open = capacities, num_open + 1
        sequences[piece], offsets[piece] = (
            selected,
            limits.tokens - residuals[0, selected],
        )
        residuals[:, selected] -= demands[piece]
    sequences[is_full] = num_open + np.arange(is_full.sum())
    return sequences, offsets


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 1024
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split those over ``max_tokens``.

    Every piece except a document's first is full-length, so the document's end keeps the most
    context. A null or empty text yields one piece containing only the end token. Returns
    ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and
    the packed ``ids``.
    """
    get_encoder = tokens.broadcast_tokenizer(
        docs.sparkSession,
        tokenizer_path,
        lambda serialized: tokens.build_tokenizers_encoder(tokens.load(serialized)),
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            ids, offsets = arrays.unpack(
                get_encoder()(batch["text"]), tokens.TOKEN_ID_DTYPE
            )
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = arrays.lengths_to_offsets(
                (doc_lengths - 1) // max_tokens + 1
            )
            rows = arrays.offsets_to_row_indices(piece_offsets)
            piece_idx = np.arange(len(rows)) - piece_offsets[rows]
            ends = (doc_lengths[rows] - 1) % max_tokens + 1 + piece_idx * max_tokens
            lengths = np.minimum(ends, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": arrays.pack(ids, arrays.lengths_to_offsets(lengths)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _assign_shards(
    pieces: DataFrame, num_shards: int, pieces_per_shard: int
) -> DataFrame:
    """Assign each piece a ``shard`` by its hash (``lot``), or by its file position for hot keys."""
    shard_key = F.col("lot")
    hot_keys = (
        joins.find_hot_keys(pieces, ["lot"], pieces_per_shard // 8 + 1)
        if num_shards > 1
        else None
    )
    if hot_keys is not None:
        # Unlike a random salt, a row's file position is stable across task retries.
        pieces = pieces.join(hot_keys, "lot", "left")
        shard_key = F.when(F.col("slices").isNull(), shard_key).otherwise(
            F.xxhash64("place")
        )
    return pieces.select(
        F.pmod(shard_key, F.lit(num_shards)).alias("shard"), "lot", "length", "place"
    )


def pack(
    pieces: DataFrame,
    limits: PackingLimits = PackingLimits(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence from 0 without gaps.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns are preserved, but any existing
    ``sequence_id`` and ``offset`` are overwritten, so the output can be repacked. Duplicate rows
    and rows with a null id are packed like any other. A null length counts as 0, and a negative or
    over-limit length is an error. The result is deterministic unless the duplicates of one row
    would fill an eighth of a shard, in which case they are spread over all shards.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64(
        "doc_id", "piece", "length", *{"ids"}.intersection(pieces.columns)
    )
    length = F.col("length").cast("long")
    row = F.struct("*").alias("row")
    spooled, metrics = scratch.measure(
        pieces.select(piece_hash.alias("lot"), length, row),
        scratch.spool,
        pieces=F.count("*"),
    )
    num_shards = max(1, math.ceil(metrics["pieces"] / pieces_per_shard))
    spooled = spooled.withColumn(
        "place", F.struct("_metadata.file_name", "_metadata.row_index")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths = shard["length"].fill_null(0).to_numpy()
        if lengths.min() < 0 or lengths.max() > limits.tokens:
            raise ValueError(f"A piece must have from 0 to {limits.tokens} tokens")
        order = np.argsort(shard["lot"].to_numpy())
        sequences, offsets = np.empty((2, len(order)), np.int64)
        sequences[order], offsets[order] = best_fit(lengths[order], limits)
        sequence_ids = sequences * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"place": shard["place"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = _assign_shards(spooled, num_shards, pieces_per_shard)
    schema = (
        sharded.select("place").schema.add("sequence_id", "long").add("offset", "long")
    )
    # The lengths are small but CPU-intensive to pack, so partition by shard count, not data size.
    num_partitions = max(
        num_shards // _SHARDS_PER_TASK,
        pieces.sparkSession.sparkContext.defaultParallelism,
    )
    assignments = (
        sharded.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    packed = spooled.select("place", "row").join(
        joins.disable_broadcast(assignments), "place"
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its packed ``ids`` and ordered ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )
