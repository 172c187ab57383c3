"""Encode texts with two tokenizers at once and map each token to the bytes it represents."""

from __future__ import annotations

from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from watchfloor.llm import arrays, tokens

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# The symbol SentencePiece uses for a space.
_SPACE_MARKER = "▁"


class TokenBatch(NamedTuple):
    """Token ``ids`` for a batch of texts, with per-text token offsets and per-token byte offsets."""

    ids: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray
    vocabulary_size: int


class Vocabulary:
    """A mapping from token ids to their bytes."""

    def __init__(self, token_bytes: list[bytes]) -> None:
        self._entries = pa.array(token_bytes, pa.binary())
        self._lengths = np.array([len(token) for token in token_bytes])

    def spell(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids, offsets = arrays.unpack(packed_ids, tokens.TOKEN_ID_DTYPE)
        data, byte_offsets = arrays.unpack(self._entries.take(ids), np.uint8)
        return arrays.pack(data, byte_offsets[offsets])

    def place(self, packed_ids: pa.Array) -> TokenBatch:
        """Unpack the token ids and compute their byte offsets within the concatenated rows."""
        ids, offsets = arrays.unpack(packed_ids, tokens.TOKEN_ID_DTYPE)
        ids = ids.astype(np.int64)
        return TokenBatch(
            ids,
            offsets,
            arrays.lengths_to_offsets(self._lengths[ids]),
            len(self._lengths),
        )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    extra_code_points = count(0x100)
    byte_decoder = {
        byte if byte in _PRINTABLE_BYTES else next(extra_code_points): byte
        for byte in range(256)
    }
    token_strings = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [token.translate(byte_decoder).encode("latin-1") for token in token_strings]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    ids = list(range(len(model)))
    return [
        (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for piece, is_byte in zip(model.id_to_piece(ids), model.is_byte(ids))
    ]


class PairEncoder:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B) that share one word cache.

    Both encode the text with a leading space. Special token strings are treated as plain text.
    """

    def __init__(self, tokenizer_definition: str, model_proto: bytes) -> None:
        self._first = tokens.load(tokenizer_definition)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_proto=model_proto)
        self.sizes = self._first.get_vocab_size(), len(self._second)
        self.a = Vocabulary(_byte_level_token_bytes(self._first))
        self.b = Vocabulary(_sentencepiece_token_bytes(self._second))
        self._encode = tokens.TextEncoder(self._encode_chunks)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's packed A and B ids. Both are empty unless both round-trip exactly."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        prefixed_texts = pc.if_else(
            pc.equal(texts, b""), b"", _concat_binary(b" ", texts)
        )
        a_ids, b_ids = self._apart(self._encode(prefixed_texts))
        is_lossless = pc.and_(
            pc.equal(self.a.spell(a_ids), prefixed_texts),
            pc.equal(self.b.spell(b_ids), prefixed_texts),
        )
        return pc.if_else(is_lossless, a_ids, b""), pc.if_else(is_lossless, b_ids, b"")

    def require_separate_words(self) -> None:
        """Raise ``ValueError`` if word-by-word and whole-text encodings of a sample text differ."""
        expected_a_ids = self._first.encode(
            " " + tokens.SAMPLE_TEXT, add_special_tokens=False
        ).ids
        chunked_ids = [
            arrays.unpack(ids, tokens.TOKEN_ID_DTYPE)[0]
            for ids in self(pa.array([tokens.SAMPLE_TEXT]))
        ]
        if [ids.tolist() for ids in chunked_ids] != [
            expected_a_ids,
            self._second.encode(tokens.SAMPLE_TEXT),
        ]:
            raise ValueError(
                "The tokens of one of the tokenizers depend on neighbouring words"
            )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Return each chunk's A ids, followed by its B ids offset by A's vocabulary size."""
        # B prepends a space to its input. A newline prefix keeps that space separate from the chunk.
        prefix_length = len(self._second.encode("\n"))
        encoded = self._second.encode(["\n" + chunk for chunk in chunks], num_threads=1)
        b_ids = [ids[prefix_length:] for ids in encoded]
        shifted_ids = (
            np.fromiter(chain.from_iterable(b_ids), tokens.TOKEN_ID_DTYPE)
            + self.sizes[0]
        )
        packed_b_ids = arrays.pack(
            shifted_ids, arrays.lengths_to_offsets([len(ids) for ids in b_ids])
        )
        return _concat_binary(tokens.encode_chunks(self._first, chunks), packed_b_ids)

    def _apart(self, packed_ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids, offsets = arrays.unpack(packed_ids, tokens.TOKEN_ID_DTYPE)
        a_indices = np.flatnonzero(ids < self.sizes[0])
        b_indices = np.flatnonzero(ids >= self.sizes[0])
        return (
            arrays.pack(ids[a_indices], np.searchsorted(a_indices, offsets)),
            arrays.pack(
                ids[b_indices] - self.sizes[0], np.searchsorted(b_indices, offsets)
            ),
        )


def _concat_binary(left: pa.Array | bytes, right: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(left, right, b"")
