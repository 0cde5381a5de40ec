"""Test the license index against brute-force matching of every template at every word offset."""

import math
import random
import re
from collections import Counter

import pytest

from tests.compare import assert_same_rows
from tests.llm.helpers import (
    LONG_TEXT,
    ascii_lower,
    documents,
    make_edge_case_rows,
    run_duckdb_query,
    with_conflicting_columns,
)
from wellbook.llm import jobs, statements
from wellbook.llm.__main__ import main
from wellbook.llm.license_templates import (
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    WORD_PATTERN,
    Template,
)
from wellbook.llm.licenses import scan_licenses


def reference_scan(doc_id, text) -> tuple:
    words, matches = re.findall(WORD_PATTERN, ascii_lower(text)), []
    for template in PHRASE_TEMPLATES:
        phrase = [word for word, _ in template.words()]
        starts = [p for p in range(len(words)) if words[p : p + len(phrase)] == phrase]
        matches += [(start, template.label) for start in starts]
    starts, labels = [start for start, _ in matches], sorted(
        {label for _, label in matches}
    )
    first_and_last = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *first_and_last, ",".join(labels)


def reference_scores(texts: list[str], min_score: float) -> list[tuple]:
    """Return each text's index, labels and best score by trying every template at every offset."""
    tokenized_docs = [
        dict(enumerate(re.findall(WORD_PATTERN, ascii_lower(text)))) for text in texts
    ]
    doc_freq = Counter(word for words in tokenized_docs for word in set(words.values()))

    def sum_idf(terms) -> float:
        return sum(
            math.log((len(texts) + 1) / (doc_freq[word] + 0.5)) for word, _ in terms
        )

    def find_matches(words: dict[int, str]):
        for template in (*PHRASE_TEMPLATES, *NOTICE_TEMPLATES):
            terms = template.words()
            for start in range(-len(terms), len(words)):
                missing = [
                    term
                    for pos, term in enumerate(terms, start)
                    if words.get(pos) != term[0]
                ]
                if not any(is_key for _, is_key in missing):
                    yield template.label, 1 - sum_idf(missing) / sum_idf(terms)

    results = []
    for doc_id, words in enumerate(tokenized_docs):
        matches = [
            (label, score) for label, score in find_matches(words) if score >= min_score
        ]
        labels = ",".join(sorted({label for label, _ in matches}))
        results.append(
            (doc_id, labels, max((score for _, score in matches), default=0.0))
        )
    return results


def test_corrupted_notice_labels_and_scores_match_sliding_window_reference(spark):
    rng = random.Random(1)

    # Synthetic data: notices truncated at either end, with words replaced or inserted.
    def corrupt_notice(template: Template) -> str:
        words = [word for word, _ in template.words()]
        edited = [
            rng.choices([word, "x", f"{word} y"], [40, 4, 1])[0] for word in words
        ]
        return " ".join(edited[rng.choice([0, 0, 2]) : rng.choice([None, None, -1])])

    texts = [
        " ".join(map(corrupt_notice, rng.choices(NOTICE_TEMPLATES, k=n % 3)))
        for n in range(240)
    ]
    expected = reference_scores(texts, min_score=0.75)
    assert sum(0 < score < 1 for *_, score in expected) > 20
    assert expected != reference_scores(texts, min_score=0)
    result_df = scan_licenses(documents(spark, enumerate(texts)), min_score=0.75)
    assert_same_rows(result_df.select("doc_id", "labels", "score"), expected)


def test_finds_all_phrase_occurrences(spark):
    rng = random.Random(0)
    fragments = [
        "under the",
        "MIT license",
        "Apache",
        "license version 2",
        "cc",
        "BY-nc",
        "mit",
        "é",
    ]
    texts = [" ".join(rng.choices(fragments, k=30)) for _ in range(60)]
    texts += [
        f"cc by nc {LONG_TEXT} CC_BY_NC",
        "cc by nc " * 2000,
        "under the MİT license",
        "cc by",
    ]
    rows = [
        *enumerate(texts, 100),
        *make_edge_case_rows(),
        (None, "cc by nc"),
        (None, "cc by nc"),
    ]
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        result_df.drop("labels", "score"), [reference_scan(*row) for row in rows]
    )


def test_detects_every_notice_embedded_in_other_text(spark):
    rows = [
        (n, f"Before. {template.wording} After.")
        for n, template in enumerate(NOTICE_TEMPLATES)
    ]
    result_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "labels", "score"
    )
    assert_same_rows(
        result_df,
        [(n, template.label, 1.0) for n, template in enumerate(NOTICE_TEMPLATES)],
    )


def test_key_phrases_are_required_and_other_missing_words_only_lower_score(spark):
    texts = [
        "GNU General Public License, version 3. Also under the MIT license.",
        "Licensed under the GNU General Private License, version 3.",
        "Licensed under the GNU General Public License, not version 3.",
        None,
    ]
    truncated, *unmatched = sorted(
        scan_licenses(documents(spark, enumerate(texts)), base=[]).collect()
    )
    assert truncated.labels == "gpl-3" and 0.5 < truncated.score < 1
    assert [(row.labels, row.score, row.first_word) for row in unmatched] == [
        ("", 0.0, None)
    ] * 3


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrase"):
        Template("vague", "some words")


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_matches_sql(spark, sample_dir):
    actual = jobs.license_scan(spark, sample_dir).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        run_duckdb_query(sample_dir, statements.LICENSE_PHRASES),
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in actual}


def test_cli_writes_report(spark, tiny_dir, tmp_path):
    main(["license_scan", tiny_dir, str(tmp_path / "report")])
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_same_rows(report_df, jobs.license_scan(spark, tiny_dir))
