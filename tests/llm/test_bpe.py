from __future__ import annotations

import hashlib
import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm import corpus
from watchfloor.llm import bpe, queries, tokens

TOKENIZER_FILES = [queries.WORD_TOKENIZER, queries.PACKING_TOKENIZER]
FRAGMENTS = [
    *" \n\t\r.,'sTé\u0301\u00a0\u2003\u0085\x1cΣß7",
    "<|endoftext|>",
    "'ll",
    "the",
    "  ",
]
TEXT_STRATEGY = some.lists(
    some.sampled_from(FRAGMENTS) | some.text(max_size=3), max_size=25
).map("".join)


@cache
def both(path):
    return bpe.Codec(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_entries():
    ranks = {(2, 3): 0, (1, 2): 1, (1, 1): 2, (1, 23): 3}
    merged_ids = [23, 12, 11, 123]
    assert bpe.merge_symbols([1, 2, 3], ranks, merged_ids) == [123]
    assert bpe.merge_symbols([1, 1, 1], ranks, merged_ids) == [11, 1]
    assert bpe.merge_symbols([], ranks, merged_ids) == []


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=some.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(tokenizer_dir, name, texts):
    codec, reference = both(tokens.tokenizer_file(name, tokenizer_dir))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(packed, expected))
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


def test_encoding_is_unchanged_when_cache_is_full(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 3000)
    reference = both(tokens.tokenizer_file(TOKENIZER_FILES[1], tokenizer_dir))[1]
    encode = tokens.build_tokenizers_encoder(reference)
    for text in (corpus.generate_text(n % 3, 60) for n in range(9)):
        assert encode(pa.array([text]))[0].as_py() == packed(reference.encode(text).ids)


def test_byte_level_round_trip_preserves_edge_case_rows(spark, tokenizer_dir):
    path = tokens.tokenizer_file(TOKENIZER_FILES[1], tokenizer_dir)
    rows = corpus.make_edge_case_rows()
    encoded_df = bpe.encode(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)), path
    )
    assert_rows_equal(
        bpe.decode(encoded_df, path), [(row[0], row[1] or "") for row in rows]
    )
    assert_rows_equal(
        encoded_df.select("doc_id", tokens.unpack_token_ids("ids")),
        [(row[0], both(path)[1].encode(row[1] or "").ids) for row in rows],
    )
    assert bpe.encode(corpus.documents(spark, []), path).count() == 0


def test_decode_handles_null_unknown_ids_and_incomplete_utf8(spark, tokenizer_dir):
    path = tokens.tokenizer_file(TOKENIZER_FILES[1], tokenizer_dir)
    rows = [(1, None), (2, packed([64, 999_999, 65])), (3, packed([127]))]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids binary"), path
    )
    assert_rows_equal(decoded_df, [(1, ""), (2, "ab"), (3, "\ufffd")])


def test_rejects_tokenizer_with_cross_word_dependencies(spark, tokenizer_dir, tmp_path):
    config = json.loads(
        Path(tokens.tokenizer_file(TOKENIZER_FILES[1], tokenizer_dir)).read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="neighbouring words"):
        bpe.encode(corpus.documents(spark, []), str(tmp_path / "spaced.json"))


def test_token_report_matches_reference_tokenizer(spark, corpus_dir, tokenizer_dir):
    reference = both(tokens.tokenizer_file(TOKENIZER_FILES[0], tokenizer_dir))[1]
    expected = []
    for doc in queries.read_table(spark, corpus_dir, "documents").collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        hash_inputs = packed(ids), reference.decode(ids, False).encode()
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(x).hexdigest() for x in hash_inputs),
            )
        )
    assert_rows_equal(queries.token_report(spark, corpus_dir), expected)
