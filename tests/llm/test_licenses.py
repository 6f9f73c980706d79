"""Tests for license scanning, using synthetic texts that quote or imitate license notices."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from carequeue.llm.license_templates import (
    BASE_TEMPLATES,
    TEMPLATES,
    WORD_PATTERN,
    Template,
)
from carequeue.llm.licenses import scan_licenses, compute_word_idf
from carequeue.llm.queries import license_findings
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_data_dir
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    get_executed_plan,
    read_rows,
    with_conflicting_columns,
    write_table,
)


def expected_base_findings(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, lowercase_ascii(text))
    phrases = {template.label: template.words for template in BASE_TEMPLATES}
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def get_license_matches(session, texts: list[str], templates=TEMPLATES) -> list[list]:
    documents_df = with_conflicting_columns(
        create_dataframe(session, DOCUMENTS_SCHEMA, enumerate(texts))
    )
    return [
        row.matches
        for row in scan_licenses(documents_df, templates).orderBy("doc_id").collect()
    ]


def test_finds_all_base_template_occurrences_without_false_positives(session, tmp_path):
    rng = random.Random(15)
    fragments = [
        "Under the",
        *"MIT license Apache License, version 2.0 20 CC BY-NC cc_by ncé".split(),
    ]
    texts = [
        " ".join(rng.choices(fragments, k=400)) for _ in range(60)
    ] + EDGE_CASE_TEXTS
    texts += ["cc by nc " * 20_000, "filler " * 100_000 + "under\nthe MIT-license"]
    texts += ["MIT license", "under the mİt license"]
    texts += [
        "apache license version",
        *(row["text"] for row in read_rows(get_data_dir("sf0.01"), "documents")),
    ]
    rows = [*enumerate(texts), (None, "cc by nc"), (None, "cc by nc")]

    findings_df = license_findings(
        session, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    actual = findings_df.collect()
    assert_same_rows(
        [row[:6] for row in actual], [expected_base_findings(*row) for row in rows]
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all(row.score == bool(row.labels) for row in actual) and any(
        "gpl-3" in row.labels for row in actual
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(findings_df))


def test_every_template_matches_its_own_wording(session):
    matches_by_doc = get_license_matches(
        session, [f"two words {template.wording.upper()}." for template in TEMPLATES]
    )
    assert all(
        (i, template.label, 2, 1.0) in matches_by_doc[i]
        for i, template in enumerate(TEMPLATES)
    )


def test_edited_notice_matches_once_unless_key_phrase_is_missing_or_words_are_reordered(
    session,
):
    notice = next(
        template
        for template in TEMPLATES
        if template.label == "mit" and template.key_phrases
    )
    edited = notice.wording.replace("any person", "each and every kind soul").replace(
        "associated", "related"
    )
    without_phrase = notice.wording.replace("free of charge", "for a charge")
    reordered = " x ".join([*reversed(notice.words), "under", "license", "the", "mit"])
    [match], *other_matches = get_license_matches(
        session, [edited, without_phrase, reordered]
    )
    assert match.label == "mit" and 0.6 < match.score < 1 and other_matches == [[], []]


def test_labels_common_license_names_and_ignores_ordinary_text(session):
    expected_labels = {
        "Shared as CC BY 4.0.": {"cc-by"},
        "CC BY-ND 4.0": {"cc-by-nd"},
        "CC-BY-NC-SA-3.0": {"cc-by-nc", "cc-by-nc-sa"},
        "Eclipse Public License 2.0": {"epl-2"},
        "Mozilla Public License Version 2.0": {"mpl-2"},
        "// SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3"},
        "# SPDX-License-Identifier: BSD-3-Clause": {"bsd"},
        "Put me in cc by Friday, about the public eclipse and version 2.0 of the license.": set(),
    }
    assert [
        {match.label for match in matches}
        for matches in get_license_matches(session, list(expected_labels))
    ] == list(expected_labels.values())


def test_scores_for_notices_with_replaced_words_match_brute_force(session):
    rng = random.Random(8)
    notices = [template for template in TEMPLATES if template.key_phrases]
    edited_notices = [
        [word if rng.random() > 0.07 else "zzz" for word in notice.words]
        for notice in notices * 12
    ]
    tokenized_docs = [
        ["filler"] * rng.randrange(30) + words + ["filler"] * 20
        for words in edited_notices
    ]
    doc_freq = Counter(word for words in tokenized_docs for word in set(words))

    def brute_force_score(notice: Template, words: list[str]) -> float:
        idf = {
            word: math.log((len(tokenized_docs) + 2) / (doc_freq[word] + 1))
            for word in notice.words
        }
        windows = (
            words[max(0, start - 12) : start + len(notice.words) + 12]
            for start in range(len(words))
        )
        valid_windows = [
            window
            for window in windows
            if all(
                f" {phrase} " in f" {' '.join(window)} " for phrase in notice.mandatory
            )
        ]
        return max(
            (sum(map(idf.get, idf.keys() & window)) for window in valid_windows),
            default=0,
        ) / sum(idf.values())

    matches_by_doc = get_license_matches(
        session, list(map(" ".join, tokenized_docs)), notices
    )
    actual = [
        [match.score for match in matches if match.template == i % len(notices)]
        for i, matches in enumerate(matches_by_doc)
    ]
    expected = list(map(brute_force_score, notices * 12, tokenized_docs))
    assert actual == [[pytest.approx(score)] * (score >= 0.6) for score in expected]
    assert sum(0.6 <= score < 1 for score in expected) > 30 and expected.count(0) > 30


def test_finds_overlapping_and_single_word_matches(session):
    [matches] = get_license_matches(
        session, ["la la la solo"], [Template("two", "la la"), Template("one", "solo")]
    )
    assert [(match.label, match.start) for match in matches] == [
        ("two", 0),
        ("two", 1),
        ("one", 3),
    ]


def test_idf_counts_documents_rather_than_occurrences(session):
    documents_df = create_dataframe(
        session,
        DOCUMENTS_SCHEMA,
        enumerate(["the the the mit mit mit mit mit", "The license", "the license"]),
    )
    idf = compute_word_idf(documents_df, BASE_TEMPLATES)
    assert 0 < idf["the"] < idf["license"] < idf["mit"] < idf["under"]


def test_empty_input_returns_no_findings(session, tmp_path):
    assert (
        license_findings(
            session, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
        ).collect()
        == []
    )


def test_rejects_key_phrase_missing_from_template_wording():
    with pytest.raises(ValueError, match="key phrases"):
        Template("odd", "some wording", ("other words",))
