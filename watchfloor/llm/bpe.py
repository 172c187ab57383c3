"""Byte-pair encoding and decoding using the vocabulary and merges of a ``tokenizers`` file.

Normalization and pre-tokenization are delegated to that library because they depend on its Unicode
tables. Merging and decoding are implemented here. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm import arrays, tokens

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def merge_symbols(
    word: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, until no merge applies.

    Symbols are stored in a doubly linked list and candidate merges in a priority queue, so a word
    of any length takes O(n log n) time. The queue uses lazy deletion: entries invalidated by a
    merge are skipped when popped.
    """
    get_rank = ranks.get
    queue = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(queue)
    # The trailing None sentinel also serves as the first symbol's left neighbor, at index -1.
    symbols = [*word, None]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 1))
    while queue:
        rank, pos = heappop(queue)
        second_pos = next_pos[pos]
        if get_rank((symbols[pos], symbols[second_pos])) != rank:
            continue
        merged = symbols[pos] = merged_ids[rank]
        symbols[second_pos] = None
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := get_rank((symbols[left], merged))) is not None:
            heappush(queue, (rank, left))
        if (rank := get_rank((merged, symbols[right]))) is not None:
            heappush(queue, (rank, pos))
    return [symbol for symbol in symbols if symbol is not None]


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map byte-level BPE's placeholder code points back to the unprintable bytes they represent."""
    unprintable_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(unprintable_bytes)}


class Codec:
    """Encodes batches of text to packed token ids and decodes them back, within a task."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._byte_level = config["decoder"] is not None
        if (
            model["type"] != "BPE"
            or config["pre_tokenizer"] is None
            or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or (self._byte_level and config["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError(
                "Only plain BPE over words, with a byte-level decoder or none, works"
            )

        vocab = self._ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocab[left + right] for left, right in merges]

        self._added = {token["content"]: token["id"] for token in added_tokens}
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split
        tokenizer = tokens.load(tokenizer_json)
        self._normalise = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._spellings = self._spell(id_to_token)
        self.encode = tokens.TextEncoder(self._encode_chunks)

    def _spell(self, names: Mapping[int, str]) -> pa.Array:
        """Build the id-to-bytes lookup table, with nulls for unused ids and a trailing sentinel."""
        unicode_to_byte = _build_unicode_to_byte_map()
        token_bytes = [None] * (max(names) + 2)
        for token_id, token in names.items():
            is_byte_level = self._byte_level and token not in self._added
            token_bytes[token_id] = (
                token.translate(unicode_to_byte).encode("latin-1")
                if is_byte_level
                else token
            )
        return pa.array(token_bytes, pa.binary())

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for chunk in chunks:
            for part in self._split_added(chunk):
                if part in self._added:
                    ids.append(self._added[part])
                else:
                    for word, _ in self._split_words(self._normalise(part)):
                        ids += self._encode_word(word)
            offsets.append(len(ids))
        return arrays.pack(np.array(ids, tokens.TOKEN_ID_DTYPE), np.array(offsets))

    def _encode_word(self, word: str) -> list[int]:
        char_ids = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
        known_ids = [symbol for symbol in char_ids if symbol is not None]
        return merge_symbols(known_ids, self._ranks, self._products)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to text."""
        ids, offsets = arrays.unpack(packed_ids, tokens.TOKEN_ID_DTYPE)
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        unknown_indices = pc.indices_nonzero(token_bytes.is_null()).to_numpy()
        token_lists = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), token_bytes.drop_null()
        )
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode(docs: DataFrame, tokenizer_path: str, *, decoded: bool = False) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, packed token ``ids`` and ``n_tokens``.

    Special tokens that appear literally in a text map to their ids, but none are inserted. Null or
    empty text produces no ids. If ``decoded`` is true, a ``decoded`` column holds the result of
    decoding the ids, which shows where tokenization is lossy. Rows are encoded independently,
    regardless of ``doc_id``.
    """
    get_codec = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer_path, Codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            result = {
                "doc_id": batch["doc_id"],
                "ids": get_codec().encode(batch["text"]),
            }
            if decoded:
                result["decoded"] = get_codec().decode(result["ids"])
            yield pa.record_batch(result)

    schema = "doc_id long, ids binary" + (", decoded string" if decoded else "")
    encoded_df = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, schema
    )
    return encoded_df.withColumn(
        "n_tokens", (F.length("ids") / tokens.TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed token ``ids``, including special tokens, returning ``doc_id`` and ``text``.

    With a byte-level decoder, tokens are concatenated as bytes and invalid UTF-8 is replaced with
    U+FFFD. Without a decoder, tokens are joined with spaces. Out-of-vocabulary ids are skipped, and
    null ``ids`` produce an empty string.
    """
    get_codec = tokens.broadcast_tokenizer(
        encoded_df.sparkSession, tokenizer_path, Codec
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    ids_df = encoded_df.select(F.col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, text string")
