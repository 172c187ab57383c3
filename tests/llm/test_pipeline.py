from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpus
from watchfloor.llm import queries, tokens
from watchfloor.sources import scratch
from watchfloor.sources.files import StoragePath
from watchfloor.sources.store import TableStore


def run(spark, rows, data_dir):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, tokenizer_dir
):
    clean = {n: corpus.generate_text(n, 200) for n in range(60)} | {
        60: corpus.generate_text("long", 20_000)
    }
    passage = " ".join(clean[1].split()[20:80])
    unique_text = corpus.generate_text("own", 150)
    # Synthetic defects: low-quality text, duplicates, a repeated passage and a fake credential.
    rows = [
        *clean.items(),
        (0, clean[0]),
        (100, None),
        (101, "short"),
        (102, unique_text.upper()),
    ]
    rows += [
        (103, clean[2]),
        (104, f"{clean[3]} more"),
        (105, f"{unique_text} {passage}"),
    ]
    rows += [(106, f"{corpus.generate_text(106, 200)} password=madeupforthetest")]
    rows += [(None, corpus.generate_text("no id", 90), None, None)]

    scratch_dir = StoragePath(spark, scratch.get_scratch_dir(spark))
    initial_spool_count = len(scratch_dir.names("watchfloor/spool-*"))
    ids_by_doc = defaultdict(list)
    for piece in run(spark, rows, tmp_path).orderBy("piece").collect():
        ids_by_doc[piece.doc_id] += np.frombuffer(
            piece.ids, tokens.TOKEN_ID_DTYPE
        ).tolist()
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file(queries.PACKING_TOKENIZER))
    assert {
        n: tokenizer.decode(token_ids[:-1]) for n, token_ids in ids_by_doc.items()
    } == clean | {
        105: unique_text,
        106: f"{corpus.generate_text(106, 200)} [REDACTED]",
        None: corpus.generate_text("no id", 90),
    }
    assert len(scratch_dir.names("watchfloor/spool-*")) == initial_spool_count + 1


def test_empty_input_produces_no_sequences(spark, tmp_path, tokenizer_dir):
    assert run(spark, [], tmp_path).count() == 0


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    # The credential is a fake test value.
    rows = [(1, "token=madeupforthetest"), (2, "clean"), (3, None)]
    corpus.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    argv = [str(tmp_path), str(tmp_path / "out"), "--run-id", "first"]
    store = TableStore(spark, argv[1])

    def interrupt(spark, docs, sf_dir):
        raise InterruptedError

    def drop_nulls(spark, docs, sf_dir):
        return docs.dropna()

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("redacted", corpus_pipeline.redact_secrets), ("whole", interrupt)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(argv)
    assert not store.current()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("redacted", interrupt), ("whole", drop_nulls)]
    )
    corpus_pipeline.main(argv)
    assert capsys.readouterr().out == "redacted: 3 rows\nwhole: 2 rows\n"
    assert {row.text for row in store.current()["whole"].collect()} == {
        "[REDACTED]",
        "clean",
    }
