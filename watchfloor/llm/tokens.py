"""Corpus tokenization with a cache that avoids re-encoding repeated words.

Token ids are packed as binary, four little-endian bytes each. Trainers read this layout, and Spark
can slice, concatenate and hash it without a loop. ``unpack_token_ids`` converts it to an array.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from watchfloor.llm import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 64 * 2**20
_CHUNKS_PER_CALL = 8192
SAMPLE_TEXT = "It's 3.14, they'd say...\n\n  Ünï,ça.\t x\u00a0 y\u3000\n<|endoftext|> (a.b), end!\n "

Source = TypeVar("Source")
Built = TypeVar("Built")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def load(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def broadcast_tokenizer(
    spark: SparkSession, path: str, build: Callable[[str], Built]
) -> Callable[[], Built]:
    """Broadcast a tokenizer file and return a getter for ``build`` applied to its contents.

    Executors do not need access to the file.
    """
    tokenizer_json = Path(path).read_text("utf-8")
    _validate_chunked_encoding(load(tokenizer_json), path)
    return broadcast_with_worker_cache(spark, tokenizer_json, build)


def broadcast_with_worker_cache(
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that runs ``build`` on it once per Python worker.

    Workers retain broadcast values between tasks, so storing the result in the broadcast value
    lets later tasks reuse its vocabulary and cache.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build


def _validate_chunked_encoding(tokenizer: Tokenizer, path: str) -> None:
    chunked_ids = arrays.unpack(
        build_tokenizers_encoder(tokenizer)(pa.array([SAMPLE_TEXT])), TOKEN_ID_DTYPE
    )[0]
    if (
        chunked_ids.tolist()
        != tokenizer.encode(SAMPLE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(f"The tokens of {path} depend on neighbouring words")


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an array of integers."""

    @F.arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        values, offsets = arrays.unpack(packed, "<i4")
        return pa.ListArray.from_arrays(offsets, values)

    return unpack(ids)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup from the last two bytes of UTF-8 text to whether it may end in whitespace."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(2**16))):
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


class TextEncoder:
    """Encodes texts chunk by chunk, using a bounded cache of encoded chunks.

    Texts are split where whitespace follows non-whitespace, and where a full stop or comma follows
    a letter. Tokens from a word-based tokenizer never span these boundaries.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], pa.Array]) -> None:
        self._encode_chunks = encode_chunks
        self._ends_in_space = _build_whitespace_suffix_table()
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = arrays.unpack(texts, np.uint8)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = arrays.pack(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = arrays.unpack(
            self._look_up(chunks.dictionary).take(chunks.indices), TOKEN_ID_DTYPE
        )
        return arrays.pack(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_boundary[space_idx] = ~self._ends_in_space[
            data.take(space_idx - 2, mode="clip"), data[space_idx - 1]
        ]
        punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev_lower = data[punct_idx - 1] | 0x20
        is_boundary[punct_idx] = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks, encoding and caching any cache misses."""
        if self._known.get_total_buffer_size() > _CACHE_BYTES:
            self._known = self._known.schema.empty_table()
        # Probe the chunks with the cache entries to avoid building a hash table of the cache.
        positions = pc.index_in(self._known["chunk"], chunks)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(chunks)), hit_idx)
        new_chunks = chunks.take(miss_idx)
        texts = new_chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = [
            self._encode_chunks(texts[start : start + _CHUNKS_PER_CALL])
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        ]
        new_ids = pa.chunked_array(encoded, pa.binary()).combine_chunks()
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        if len(new_chunks):
            new_entries = pa.table([new_chunks, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))


def encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> pa.Array:
    """Return the packed token ids of each chunk, using one call to the ``tokenizers`` library."""
    encoded = tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
    offsets = arrays.row_indices_to_offsets(np.array(encoded.word_ids), len(chunks))
    return arrays.pack(np.array(encoded.ids, TOKEN_ID_DTYPE), offsets)


def build_tokenizers_encoder(tokenizer: Tokenizer) -> TextEncoder:
    """Build an encoder that delegates uncached chunks to the ``tokenizers`` library."""
    return TextEncoder(partial(encode_chunks, tokenizer))
