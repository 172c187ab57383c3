"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. The first stage filters out null, empty and short
texts, and the second removes duplicate rows. Texts are evaluated in full regardless of length and
are only split in the last stage. Other nulls and extra columns pass through to that stage, and an
empty input produces no sequences.

Running this module calls ``publish``: ``spark-submit corpus_pipeline.py DATA ROOT [--run-id ID]``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from watchfloor.llm import (
    near_duplicates,
    packing,
    quality,
    queries,
    repeats,
    secret_scan,
    tokens,
)
from watchfloor.session import create_session
from watchfloor.sources import scratch
from watchfloor.sources.store import Snapshot, TableStore

# Shorter repeats are mostly stock phrases, which a model should see in context (Lee et al., 2022).
REPEATED_PASSAGE_WORDS = 50


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents left empty."""
    return repeats.remove_repeats(docs, REPEATED_PASSAGE_WORDS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, split them into pieces and pack the pieces into sequences."""
    tokenizer_path = tokens.tokenizer_file(queries.PACKING_TOKENIZER)
    return packing.pack(
        packing.split_into_pieces(docs, tokenizer_path, queries.END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's output is written as Parquet to the shared directory and read back, so losing an
    executor only reruns its active tasks. The output is deleted once the next stage completes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_df = None
    for _, stage in STAGES:
        docs = scratch.spooled(lambda df, transform: transform(spark, df, sf_dir))(
            docs, stage
        )
        if previous_df is not None:
            scratch.delete_spooled_table(previous_df)
        previous_df = docs
    return docs


def publish(
    spark: SparkSession, sf_dir: str, root: str, run_id: str | None = None
) -> Snapshot:
    """Like ``run``, but persist each stage's output under ``root`` as a table in one snapshot.

    The snapshot becomes visible once the last stage completes. If the application fails before
    then, restarting it with the same ``run_id`` skips the stages that already completed.
    """
    draft = TableStore(spark, root).replacement(run_id, source=sf_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in draft:
            with scratch.one_job(spark):
                draft.write(name, stage(spark, docs, sf_dir))
            if run_id is not None:
                draft.save_progress(run_id)
        docs = draft[name]
    return draft.publish()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them for training."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("root", help="the folder for the stages' results")
    parser.add_argument(
        "--run-id", help="lets a stopped run resume after its last finished stage"
    )
    args = parser.parse_args(argv)
    snapshot = publish(
        create_session("corpus-pipeline"), args.data, args.root, args.run_id
    )
    for name in snapshot:
        print(f"{name}: {snapshot.rows_written(name)} rows")


if __name__ == "__main__":
    main()
