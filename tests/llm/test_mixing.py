from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from carequeue.llm.mixing import (
    sample_copy_counts,
    fit_sampling_rates,
    resample,
    compute_tempered_weights,
    train_domain_classifier,
)
from carequeue.llm.queries import mixing_rates
from tests.building import create_dataframe
from tests.comparing import get_data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
    write_table,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
MEMBERSHIPS_SCHEMA = "doc_id long, n_tokens long, domains map<string, double>"


def create_memberships(session, shares: list[float], token_counts: list[int]):
    rows = (
        (doc_id, n_tokens, {"a": share, "b": 1 - share})
        for doc_id, (share, n_tokens) in enumerate(zip(shares, token_counts))
    )
    return create_dataframe(session, MEMBERSHIPS_SCHEMA, rows)


def get_tokens_by_group(mixture, token_column: str) -> dict[tuple[str, str], float]:
    return {
        (row.column, row.group): row[token_column] for row in mixture.groups.collect()
    }


def assert_source_rates_temperature_scaled(session, data_dir, sizes: list[int]) -> None:
    rows = [
        (doc_id, "word " * size, "en", f"s{doc_id}")
        for doc_id, size in enumerate(sizes)
    ]
    actual = sorted(
        mixing_rates(
            session, write_table(data_dir, "documents", DOCUMENTS_SCHEMA, rows)
        ).collect()
    )
    scale = sum(sizes) / sum(size**0.7 for size in sizes)
    np.testing.assert_allclose(
        [row.rate for row in actual], [scale * size**-0.3 for size in sizes], atol=1e-3
    )


def test_posteriors_are_soft_for_mixed_texts_and_equal_priors_for_edge_cases(session):
    rng = random.Random(12)
    alphabets = {"north": "abcd", "south": "wxyz"}
    domains = ["north", "north", "south"] * 20
    labeled_rows = [
        (doc_id, generate_text(rng, 300, alphabets[domain]), domain, "s")
        for doc_id, domain in enumerate(domains)
    ]
    mixed_text = f"{labeled_rows[0][1]} {labeled_rows[2][1]}"
    long_text = f"{labeled_rows[0][1]} {generate_text(rng, 30_000, 'wxyz')}"
    unlabeled_rows = [
        (100 + i, text, None, None)
        for i, text in enumerate([mixed_text, long_text, *EDGE_CASE_TEXTS])
    ]
    rows = [
        *labeled_rows,
        *unlabeled_rows,
        *labeled_rows[:5],
        (None, "aa", "north", "s"),
    ]
    documents = with_conflicting_columns(
        create_dataframe(session, DOCUMENTS_SCHEMA, rows)
    )

    actual = sorted(
        train_domain_classifier(documents, documents, "lang")
        .memberships(documents)
        .collect()
    )
    assert [row[:2] for row in actual] == [
        (doc_id, len(words(text))) for doc_id, text, *_ in labeled_rows + unlabeled_rows
    ]
    assert all(
        row.domains[domain] > 0.95 and row.sources == {"s": 1}
        for row, domain in zip(actual, domains)
    )
    assert (
        0.3 < actual[60].domains["north"] < 0.9 and actual[61].domains["south"] > 0.95
    )
    priors = pytest.approx({"north": 2 / 3, "south": 1 / 3})
    assert all(row.domains == priors and row.sources == {} for row in actual[62:])


def test_posteriors_over_many_domains_match_numpy_naive_bayes(either):
    texts = [f"own{i} " * (5 + i % 7) + f"near{i // 3} common" for i in range(150)]
    documents = create_dataframe(
        either,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, f"d{doc_id}", "s") for doc_id, text in enumerate(texts)],
    )
    actual = sorted(
        train_domain_classifier(documents, documents, "lang")
        .memberships(documents)
        .collect()
    )

    word_counts = [Counter(words(text)) for text in texts]
    counts = np.array(
        [
            [doc_counts[word] for doc_counts in word_counts]
            for word in set().union(*word_counts)
        ]
    )
    totals = counts.sum(axis=0)
    likelihoods = np.exp(
        2 * (counts / totals).T @ np.log(counts / totals + 1 / totals.max())
    )
    posteriors = [[row.domains[f"d{i}"] for i in range(150)] for row in actual]
    np.testing.assert_allclose(
        posteriors, likelihoods / likelihoods.sum(axis=1, keepdims=True)
    )
    assert [row.n_tokens for row in actual] == totals.tolist()


def test_rates_match_numpy_projected_gradient_descent(session):
    rng = np.random.default_rng(13)
    shares = rng.beta(0.4, 0.4, 200)
    token_counts = rng.integers(0, 1000, 200)
    mixture = fit_sampling_rates(
        create_memberships(session, shares.tolist(), token_counts.tolist()),
        {"domains": {"a": 0.85, "b": 0.15}},
    )

    matrix = np.array([shares, 1 - shares])
    target_tokens = np.array([0.85, 0.15]) * token_counts.sum()
    rates = np.ones(200)
    while (
        np.abs(
            residuals := (target_tokens - matrix @ (rates * token_counts))
            / (matrix @ token_counts)
        ).max()
        > 1e-3
    ):
        rates = np.maximum(rates + residuals @ matrix, 0)
    assert (rates == 0).any()
    assert [
        row.rate for row in mixture.rates.orderBy("doc_id").collect()
    ] == pytest.approx(rates)
    assert get_tokens_by_group(mixture, "expected") == pytest.approx(
        get_tokens_by_group(mixture, "wanted"), rel=0.005
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mixture.rates))


def test_rates_for_two_target_columns_match_numpy_with_bounded_scratch_dirs(
    session, scratch_folders
):
    rng = np.random.default_rng(14)
    shares = rng.beta(0.2, 0.2, 90)
    token_counts = rng.integers(1, 1000, 90)
    sources = rng.integers(0, 3, 90)
    rows = [
        (
            n,
            int(token_counts[n]),
            {"a": shares[n], "b": 1 - shares[n]},
            {str(sources[n]): 1.0},
        )
        for n in range(90)
    ]
    targets = {
        "domains": {"a": 0.6, "b": 0.4},
        "sources": {"0": 0.5, "1": 0.3, "2": 0.2},
    }
    mixture = fit_sampling_rates(
        create_dataframe(
            session, f"{MEMBERSHIPS_SCHEMA}, sources map<string, double>", rows
        ),
        targets,
    )

    matrix = np.array([shares, 1 - shares, *(sources == source for source in range(3))])
    rates = np.ones(90)
    target_tokens = np.array([0.6, 0.4, 0.5, 0.3, 0.2]) * token_counts.sum()
    while (
        np.abs(
            residuals := (target_tokens - matrix @ (rates * token_counts))
            / (matrix @ token_counts)
        ).max()
        > 1e-3
    ):
        rates = np.maximum(rates + 2 / 3 * residuals @ matrix, 0)
    assert mixture.converged and [
        row.rate for row in mixture.rates.orderBy("doc_id").collect()
    ] == pytest.approx(rates)
    assert scratch_folders.made > 10 and scratch_folders.most == 5


def test_source_containing_an_entire_language_meets_its_target(session, tmp_path):
    rng = random.Random(5)
    alphabets = {"north": "abcd", "south": "wxyz"}
    languages = ["south", *["north"] * 19] * 5
    rows = [
        (n, generate_text(rng, 100, alphabets[language]), language, f"s{n % 20}")
        for n, language in enumerate(languages)
    ]
    for row in mixing_rates(
        session, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    ).collect():
        assert row.converged and (
            row.source_wanted,
            row.source_expected,
        ) == pytest.approx((500, 500), rel=1e-3)
        assert row.domain_expected == pytest.approx(row.domain_wanted, rel=1e-3)


def test_predicts_language_of_held_out_documents(session):
    documents = session.read.parquet(f"{get_data_dir('sf0.01')}/documents.parquet")
    train_df, test_df = (
        documents.filter(f"doc_id % 2 = {parity}") for parity in (0, 1)
    )
    rows = (
        train_domain_classifier(train_df, train_df, "lang")
        .memberships(test_df)
        .join(test_df, "doc_id")
        .collect()
    )
    assert sum(
        max(row.domains, key=row.domains.get) == row.lang for row in rows
    ) > 0.85 * len(rows)


def test_resample_breaks_ties_deterministically_and_drops_null_rates(session):
    rows = [
        (1, "same", "en", "b"),
        (1, "same", "fr", "a"),
        (1, "same", "de", "b"),
        (2, "other", "en", "a"),
    ]
    copy_counts_df = sample_copy_counts(
        create_dataframe(
            session,
            "doc_id long, rate double, copies string",
            [(1, 2.0, "clash"), (2, None, None)],
        )
    )
    for ordered_rows in (rows, rows[::-1]):
        assert (
            resample(
                create_dataframe(session, DOCUMENTS_SCHEMA, ordered_rows),
                copy_counts_df,
            ).collect()
            == [rows[0]] * 2
        )
    assert sample_copy_counts(copy_counts_df.limit(0)).collect() == []


def test_infeasible_targets_warn_and_return_closest_rates(session):
    memberships = create_memberships(session, [1.0, 0.0], [10, 90])
    with pytest.warns(UserWarning, match="not met"):
        mixture = fit_sampling_rates(
            memberships,
            {"domains": {"a": 0.5, "b": 0.45, "absent": 0.05}},
            highest_rate=2,
        )
    tokens_by_group = get_tokens_by_group(mixture, "expected")
    assert not mixture.converged
    assert tokens_by_group == pytest.approx(
        {("domains", "a"): 20, ("domains", "b"): 45, ("domains", "absent"): 0}
    )


def test_tempered_weights_cover_all_groups_and_preserve_ungrouped_token_share(session):
    rows = [
        (1, 64, {"a": 1.0}),
        (2, 16, {"b": 1.0}),
        (3, 4, {"c": 1.0}),
        (4, 16, {}),
        (5, 0, {"d": 1.0}),
    ]
    weights = compute_tempered_weights(
        create_dataframe(session, MEMBERSHIPS_SCHEMA, rows), "domains", 0.5
    )
    assert dict(weights.collect()) == pytest.approx({"a": 0.48, "b": 0.24, "c": 0.12})


def test_rates_are_temperature_scaled_for_thousands_of_sources(either, tmp_path):
    assert_source_rates_temperature_scaled(
        either, tmp_path, [50_000 // rank for rank in range(1, 5001)]
    )


def test_rare_source_is_upsampled_to_its_target(session, tmp_path):
    assert_source_rates_temperature_scaled(
        session, tmp_path, [33_333, *[3508] * 19, 10]
    )


def test_copy_counts_average_to_rate_and_are_applied_by_resample(session):
    copy_counts_df = sample_copy_counts(
        session.range(4000).selectExpr("id AS doc_id", "id % 2 * 2 + 0.25D AS rate")
    )
    copies = {row.doc_id: row.copies for row in copy_counts_df.collect()}
    assert Counter(copies.values()) == pytest.approx(
        {0: 1500, 1: 500, 2: 1500, 3: 500}, abs=70
    )
    documents = with_conflicting_columns(
        create_dataframe(session, DOCUMENTS_SCHEMA, [(i % 50, None) for i in range(60)])
    )
    resampled_df = resample(documents, copy_counts_df)
    assert resampled_df.columns == documents.columns
    assert Counter(row.doc_id for row in resampled_df.collect()) == +Counter(
        {doc_id: copies[doc_id] for doc_id in range(50)}
    )


def test_sample_data_is_classified_by_language_and_temperature_scaled_by_source(
    session,
):
    data_dir = get_data_dir("sf0.01")
    languages = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    rows = mixing_rates(session, data_dir).collect()
    tokens_before = Counter()
    tokens_after = Counter()
    assert len(rows) == len(languages) and sum(
        row.domain == languages[row.doc_id] for row in rows
    ) > 0.85 * len(rows)
    for row in rows:
        tokens_before[row.source] += row.n_tokens
        tokens_after[row.source] += row.n_tokens * row.rate
    scale = tokens_before.total() / sum(
        tokens**0.7 for tokens in tokens_before.values()
    )
    assert tokens_after == pytest.approx(
        {source: scale * tokens**0.7 for source, tokens in tokens_before.items()},
        rel=0.002,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_corpus_without_tokens_or_labels_is_unchanged(session, tmp_path, rows):
    actual = mixing_rates(
        session, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    ).collect()
    assert actual == [
        (1, None, None, None, 0, 1.0, 1, None, None, None, None, True)
    ] * len(rows)
