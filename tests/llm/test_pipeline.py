from __future__ import annotations

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from carequeue.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_into_pieces,
)
from carequeue.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_CAPACITY
from carequeue.llm.rows import store
from tests.building import create_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_table,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN = range(400)
TOXIC = range(400, 480)
JUNK = range(480, 560)
COPIES = range(560, 600)
LONG = 2000


@pytest.fixture(scope="module")
def stages(session, tmp_path_factory) -> dict[str, list]:
    """Return the input rows and each stage's output for a synthetic corpus with toxic text, spam and duplicates."""
    rng = random.Random(16)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        generate_text(rng, 150, "abcdefgh" if doc_id % 4 else "stuvwxyz")
        for doc_id in range(COPIES.start)
    ]
    texts[TOXIC.start : TOXIC.stop] = [
        f"{texts[doc_id]} nimkoop ploink" for doc_id in TOXIC
    ]
    texts[JUNK.start : JUNK.stop] = [
        texts[doc_id].replace(" ", "!!! ").upper() for doc_id in JUNK
    ]
    texts += [texts[doc_id % 10] + " more" * (doc_id % 3) for doc_id in COPIES]
    rows = [
        (n, text, "x" if n % 4 else "y", "hot" if n % 10 < 7 else f"s{n % 10}")
        for n, text in enumerate(texts)
    ]
    rows += [
        *rows[20:25],
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, texts[0]),
        (LONG, generate_text(rng, 30_000), "x", None),
    ]
    write_table(data_dir, "documents", DOCUMENTS_SCHEMA, rows)
    write_table(
        data_dir,
        "labels",
        LABELS_SCHEMA,
        [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(600) if n % 3],
    )

    docs = with_conflicting_columns(
        session.read.parquet(f"{data_dir}/documents.parquet")
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = store(stage(session, docs, str(data_dir)), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    ("before", "stage", "planted"),
    [
        ("input", "toxicity", TOXIC),
        ("toxicity", "quality", JUNK),
        ("quality", "near_duplicates", COPIES),
    ],
)
def test_each_filter_drops_injected_documents_and_keeps_clean_ones(
    stages, before, stage, planted
):
    dropped_ids = {row.doc_id for row in stages[before]} - {
        row.doc_id for row in stages[stage]
    }
    assert dropped_ids & set(range(600)) == set(planted)
    assert not Counter(stages[stage]) - Counter(stages[before])


def test_deduplication_keeps_one_of_each_repeated_row(stages):
    assert_same_rows(
        [row[:1] for row in stages["near_duplicates"] if row.doc_id < 1000], zip(CLEAN)
    )


def test_long_clean_document_passes_all_filters_unchanged(stages):
    before, after = (
        [row for row in stages[stage] if row.doc_id == LONG]
        for stage in ("input", "near_duplicates")
    )
    assert before == after != []


def test_deduplication_tie_break_is_independent_of_row_order(session):
    rows = [(1, "the same five words here", "x", source) for source in "bca"]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated_df = corpus_pipeline.drop_copies(
            session, create_dataframe(session, DOCUMENTS_SCHEMA, ordered_rows), ""
        )
        assert [row.source for row in deduplicated_df.collect()] == ["c"]


def test_mixing_downsamples_dominant_source_and_upsamples_others(stages):
    before, after = (
        Counter(row.source for row in stages[stage])
        for stage in ("near_duplicates", "mixing")
    )
    assert set(stages["mixing"]) < set(stages["near_duplicates"])
    assert after["hot"] < 0.9 * before["hot"] and after["s9"] > 1.2 * before["s9"]
    assert after.total() == pytest.approx(before.total(), rel=0.06)


def test_every_mixed_row_is_packed(stages):
    assert_same_rows(
        [row[:1] for row in stages["packing"] if row.piece == 0],
        [row[:1] for row in stages["mixing"]],
    )


def test_packed_sequences_contain_all_tokens_at_correct_offsets(session):
    rng = random.Random(17)
    rows = [
        (doc_id, generate_text(rng, size))
        for doc_id, size in enumerate([3, 40, 200, 1500])
    ]
    docs = create_dataframe(
        session, DOCUMENTS_SCHEMA, [*rows, *rows[2:], (9, None), (None, "one")]
    )
    packed_df = store(corpus_pipeline.pack_sequences(session, docs, ""), "packing")

    pieces_df = tokenize_into_pieces(docs, SEQUENCE_CAPACITY.tokens, END_OF_DOCUMENT_ID)
    assert Counter(packed_df.select(pieces_df.columns).collect()) == Counter(
        pieces_df.collect()
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert (
        max(map(len, sequences.values()))
        == SEQUENCE_CAPACITY.tokens * TOKEN_ID_DTYPE.itemsize
    )
    for row in packed_df.collect():
        assert sequences[row.sequence_id].startswith(
            row.ids, row.offset * TOKEN_ID_DTYPE.itemsize
        )
        assert row.ids_crc32 == zlib.crc32(row.ids)


@pytest.mark.filterwarnings("ignore:nothing was learned", "ignore:too little")
def test_pipeline_handles_empty_tables_and_cleans_up_intermediate_output(
    session, tmp_path, scratch_folders
):
    write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    packed_df = corpus_pipeline.run(
        session, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    )
    assert (
        "sequence_id" in packed_df.columns
        and packed_df.collect() == []
        and scratch_folders.left == 1
    )
