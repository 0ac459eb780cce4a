import random

import pytest

from deskmill.llm.license_templates import BASE_PHRASES, NOTICES, Template
from deskmill.llm.licenses import scan_licenses
from deskmill.llm.queries import license_scan
from deskmill.llm.words import ALPHANUMERIC_PATTERN
from tests.llm.corpora import documents, sort_rows, build_corpus_rows, words


def detect_license_spans(texts, *args):
    rows = scan_licenses(documents(enumerate(texts)), *args).orderBy("doc_id").collect()
    return [
        [
            (span.label, span.start, span.stop, round(span.coverage, 2))
            for span in row.licenses
        ]
        for row in rows
    ]


def test_report_counts_all_base_phrase_occurrences_without_python_udfs(spark, tmp_path):
    rng = random.Random(1)
    fragments = "cc by|CC-BY-NC|nc|under the|MIT|mit license,|Apache|license_version|2|2é|\n".split(
        "|"
    )
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)]
    rows = build_corpus_rows(rng, [*texts, "cc by nc " * 20_000])
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        tokens = words(text, ALPHANUMERIC_PATTERN)
        phrases = [
            (phrase.label, words(phrase.text, ALPHANUMERIC_PATTERN))
            for phrase in BASE_PHRASES
        ]
        hits = {
            i: label
            for label, ngram in phrases
            for i in range(len(tokens))
            if tokens[i : i + len(ngram)] == ngram
        }
        labels = ",".join(sorted(set(hits.values())))
        return (
            doc_id,
            len(tokens),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            labels,
        )

    report = license_scan(spark, str(tmp_path))
    assert sort_rows(report.drop("labels", "score")) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_reworded_notice_matches_as_one_span_across_neighbouring_diagonals():
    notice = next(template.text for template in NOTICES if template.label == "bsd")
    reworded = notice.replace(
        "binary forms,", "binary forms, for any purpose,"
    ).replace(" provided", "")
    with_large_gap = notice.replace("binary forms,", "binary forms," + " filler" * 30)
    assert detect_license_spans([f"Note: {notice}", reworded, with_large_gap]) == [
        [("bsd", 1, 22, 1.0)],
        [("bsd", 0, 23, 0.87)],
        [],
    ]


def test_out_of_order_ngrams_pass_voting_but_fail_verification():
    template = Template("made-up", "a b c d e f", 0.8)
    assert detect_license_spans(
        ["a b c x d e f", "d e f a b c"], [template], 3, 10
    ) == [[("made-up", 0, 7, 0.86)], []]


def test_detects_licenses_beyond_base_phrases():
    texts = [
        "Under the GNU General Public License.",
        "GNU Lesser General Public License",
        "All rights. Reserved seats",
    ]
    assert detect_license_spans(texts) == [
        [("gpl", 2, 6, 1.0)],
        [("lgpl", 0, 5, 1.0)],
        [("all-rights-reserved", 0, 3, 1.0)],
    ]


def test_rejects_template_shorter_than_ngram_size():
    with pytest.raises(ValueError, match="3 words or more"):
        scan_licenses(documents([]), [Template("mit", "MIT License")])
