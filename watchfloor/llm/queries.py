"""Predefined reports, each running one operator over a full table in a data directory.

Texts and token ids are reported as digests, so two runs can be compared without moving the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchfloor.llm import (
    alignment,
    bpe,
    chat,
    columns,
    fingerprints,
    licenses,
    near_duplicates,
    packing,
    quality,
    repeats,
    search,
    secret_scan,
    tokens,
    warc,
    whitening,
)
from watchfloor.sources import scratch
from watchfloor.sources.readers import resolve_table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

SIMILAR_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 100 AND page_id > first_id AS revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisit THEN first_id END AS refers_to
FROM judged
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(resolve_table_path(data_dir, name))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's sequence and offset when packed into 1,024-token sequences."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"),
        tokens.tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for every ``query_stride``-th embedding.

    Embeddings are quantised to units of 1/64.
    """

    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * 64
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % query_stride == 0), vectors, k)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license mentions and license notices found in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Report each formatted conversation's validity, with digests of its parsed turns and loss text.

    SHA-256 can't be computed from partial digests, so unlike the operator, this report collects
    each conversation's text into a single row.
    """
    parsed_turns = F.transform(
        chat.parse_turns(F.col("text")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_segments = F.transform(
        F.filter("segments", lambda segment: segment["loss"])["text"], chat.unescape
    )
    parts = chat.format_conversations(turns).withColumn(
        "written", F.explode(F.array(parsed_turns))
    )
    part_texts = F.struct(
        "part",
        F.array_join("written", "").alias("turns"),
        F.array_join(loss_segments, "").alias("loss"),
    )
    conversations = parts.groupBy("conv_id", "valid", "turns_in_order").agg(
        F.sum(F.size("written")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(part_texts)).alias("texts"),
    )
    loss_text = F.array_join("texts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("texts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
        "turns_in_order",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the generic-rule matches."""
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded text."""
    path = tokens.tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return bpe.encode(
        read_table(spark, data_dir, "documents"), path, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives under ``root``, then read them back and index them."""
    output_dir = scratch.resolve_output_dir(spark, "archives", root)
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return warc.index_pages(warc.read_archives(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the quality rules."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def repeat_report(spark: SparkSession, data_dir: str, window: int = 13) -> DataFrame:
    """Report how many words of each document repeat earlier text, with a digest of the rest."""
    remaining_text = F.array_join(
        columns.matches(F.col("text"), columns.WORD_PATTERN), " "
    )
    return repeats.find_repeats(
        read_table(spark, data_dir, "documents"), window
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token alignment between two tokenizers, with link frequency scores."""
    tokenizer_names = PACKING_TOKENIZER, PIECE_TOKENIZER
    aligner = alignment.Aligner(
        spark, *(tokens.tokenizer_file(name, tokenizer_dir) for name in tokenizer_names)
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligner.align(read_table(spark, data_dir, "documents"))
    return aligner.score(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def fingerprint_report(versions: DataFrame) -> DataFrame:
    """Report the estimated Jaccard similarity of ``text`` to ``edited_text`` and ``next_text``."""
    fingerprint_array = fingerprints.compute_fingerprints(
        "text", "edited_text", "next_text"
    ).alias("made")
    text_fp, edited_fp, next_fp = (F.col("made")[index] for index in range(3))
    fingerprinted = versions.select(
        "doc_id",
        F.length(columns.text()).cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint_array,
    )
    return fingerprinted.withColumns(
        {
            "fingerprint": fingerprints.as_hex(text_fp),
            "edited_fingerprint": fingerprints.as_hex(edited_fp),
            "near_edited": fingerprints.estimate_jaccard(text_fp, edited_fp),
            "near_next": fingerprints.estimate_jaccard(text_fp, next_fp),
        }
    ).drop("made")


def whitened_vectors(
    spark: SparkSession, data_dir: str, components: int = 16, offset: int = 1_000_000
) -> DataFrame:
    """Project each embedding onto the leading principal components, scaled to unit variance.

    Embeddings are quantised to units of 1/64. A ``deviation`` that overflows 64 bits is null.
    """
    quantised = whitening.quantise("embedding", 64, offset).alias("embedding")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised)
    model = whitening.fit(vectors, components, fill=offset)
    coordinates = whitening.whiten(vectors, model).select(
        "vec_id",
        F.col("deviation").try_cast("long"),
        F.posexplode("whitened").alias("at", "value"),
    )
    return coordinates.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "at").alias(
            "explained"
        ),
        F.lit(model.identity_error).alias("identity_error"),
    )
