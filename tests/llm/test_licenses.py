from __future__ import annotations

import random
import re

import pytest

from tests.compare import assert_rows_equal, collect_by_key
from tests.llm import corpus
from watchfloor.llm import queries
from watchfloor.llm.licenses import PHRASES, match_templates, scan_licenses
from watchfloor.llm.notices import NOTICES

TEMPLATES = {notice.text: notice.label for notice in NOTICES}


def split(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_matches(text, templates, threshold):
    words = split(text)
    stride = max(len(split(template)) for template in templates)
    template_words = {template: set(split(template)) for template in templates}
    for start in range(0, max(1, len(words) - stride), stride):
        for template, label in templates.items():
            shared = template_words[template].intersection(
                words[start : start + 2 * stride]
            )
            if len(shared) / len(template_words[template]) >= threshold:
                yield start, label, template, len(shared) / len(
                    template_words[template]
                )


def find_license_labels_in_block(words, start):
    names = sorted((split(notice.name), notice.label) for notice in NOTICES)
    for i in range(
        start, start + 2 * max(len(split(template)) for template in TEMPLATES)
    ):
        yield from [label for name, label in names if words[i : i + len(name)] == name][
            -1:
        ]


def brute_force_report(doc_id, text):
    words, matches = split(text), brute_force_matches(text, TEMPLATES, 0.85)
    matches = [
        match
        for match in matches
        if match[1] in find_license_labels_in_block(words, match[0])
    ]
    phrase_hits = {
        i: label
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    }
    phrase_labels = set(phrase_hits.values())
    return (
        *(
            doc_id,
            len(words),
            len(phrase_hits),
            min(phrase_hits, default=None),
            max(phrase_hits, default=None),
        ),
        ",".join(sorted(phrase_labels)),
        ",".join(sorted(phrase_labels | {match[1] for match in matches})),
        max((match[3] for match in matches), default=0.0),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    vocabulary = corpus.words("vocabulary", 30)

    def random_text(length):
        return " ".join(rng.choices(vocabulary, range(30, 0, -1), k=length))

    templates = {random_text(length): f"label{length % 4}" for length in range(3, 13)}
    rows = [(n, random_text(n)) for n in range(80)]
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in brute_force_matches(text, templates, threshold)
    ]
    assert expected
    assert_rows_equal(
        match_templates(corpus.documents(spark, rows), templates, threshold), expected
    )


def test_detects_rewrapped_and_edited_notice_at_any_offset(spark):
    notice = (
        " * Redistribution and use in SOURCE and binary\n * form, with or without\n"
        " * modification, are permitted provided the following conditions are met:"
    )
    rows = [
        (n, f"{corpus.generate_text(n, n)}\n{notice}\n{corpus.generate_text(-n, 50)}")
        for n in range(50)
    ]
    labels_by_doc = collect_by_key(
        scan_licenses(corpus.documents(spark, rows)), "doc_id", "labels"
    )
    assert set(labels_by_doc.values()) == {("bsd",)}


def test_notice_matches_only_its_own_license(spark):
    expected = {
        "Licensed under the Mozilla Public License, Version 2.0": ("mpl",),
        "Licensed under the Eclipse Public License, Version 2.0": ("epl",),
        "Licensed under the GNU Lesser General Public License": ("lgpl",),
        # A fictional license that is not in the catalogue.
        "Licensed under the Walrus Public License, Version 2.0": (),
    } | {notice.text: (notice.label,) for notice in NOTICES}
    docs = corpus.documents(spark, enumerate(expected))
    labels_by_doc = collect_by_key(scan_licenses(docs, phrases={}), "doc_id", "labels")
    assert {
        text: labels_by_doc[doc_id] for doc_id, text in enumerate(expected)
    } == expected


def test_license_report_matches_brute_force_on_edge_cases(spark, tmp_path):
    rows = corpus.make_edge_case_rows(5000) + [
        (1, "MIT license; CC-BY cc by. GNU general\npublic LICENSE"),
        (1, "émit license, apache licensed, mit licenſe, cc"),
        (None, "All rights reserved."),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [brute_force_report(*row[:2]) for row in rows]
    assert_rows_equal(queries.license_report(spark, str(tmp_path)), expected)


def test_license_report_matches_brute_force_on_sample(spark, corpus_dir):
    rows = queries.read_table(spark, corpus_dir, "documents").collect()
    expected = [brute_force_report(*row[:2]) for row in rows]
    assert_rows_equal(queries.license_report(spark, corpus_dir), expected)


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(corpus.documents(spark, [])).count() == 0
