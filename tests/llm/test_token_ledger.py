"""Test that incremental token totals match a full recount, even after replayed or interrupted batches."""

import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from swipewatch.llm import token_ledger
from swipewatch.llm.recipes import VOCABULARY_FILE
from swipewatch.llm.token_ledger import TokenLedger, build_upserts, build_deletes
from swipewatch.llm.tokenization import Vocabulary
from swipewatch.sources import files
from tests.llm.samples import generate_text, table, with_extra_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture
def ledger(spark, out_dir):
    return TokenLedger(spark, out_dir)


def collect_totals(ledger):
    return {
        (row.source, row.lang): (row.n_docs, row.n_tokens)
        for row in ledger.totals().collect()
    }


def test_totals_reflect_inserts_updates_and_deletes(spark, ledger, vocabulary):
    rng, current_docs, tokenizer = (
        random.Random(0),
        {},
        Tokenizer.from_str(vocabulary.definition),
    )
    texts = [
        None,
        "",
        generate_text(0, 20_000),
        *(generate_text(seed, seed) for seed in range(30)),
    ]
    token_counts = {
        text: len(tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts
    }
    for batch in range(3):
        ids = rng.sample(range(60), 40)
        rows = [
            (
                doc_id,
                rng.choice(texts),
                rng.choice(["hot", "hot", "", None]),
                rng.choice(["en", None]),
            )
            for doc_id in ids
        ]
        upserted_df = with_extra_columns(
            table(spark, DOCUMENTS_SCHEMA, rows[10:]), "n_tokens", "deleted"
        )
        deleted_df = with_extra_columns(
            table(spark, DOCUMENTS_SCHEMA, rows[:10]), "n_tokens", "deleted"
        )
        assert ledger.commit(
            f"batch {batch}",
            build_upserts(upserted_df, vocabulary).unionByName(
                build_deletes(deleted_df, vocabulary)
            ),
        )

        current_docs = {
            doc_id: row
            for doc_id, row in (current_docs | {row[0]: row for row in rows}).items()
            if doc_id not in ids[:10]
        }
        doc_counts = Counter(row[2:] for row in current_docs.values())
        assert collect_totals(ledger) == {
            group: (
                doc_count,
                sum(
                    token_counts[row[1]]
                    for row in current_docs.values()
                    if row[2:] == group
                ),
            )
            for group, doc_count in doc_counts.items()
        }


def test_commit_is_idempotent_and_atomic(spark, ledger, vocabulary, monkeypatch):
    first_df, second_df = (
        build_upserts(
            table(spark, DOCUMENTS_SCHEMA, [(1, text, "s", "en")]), vocabulary
        )
        for text in ("a", "a a a")
    )
    ledger.commit("first", first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_json", lambda *_: 1 / 0)
        ledger.commit("second", second_df)
    assert collect_totals(ledger) == {("s", "en"): (1, 1)}
    assert (
        ledger.commit("second", second_df)
        and not ledger.commit("first", first_df)
        and ledger.commit("restated", second_df)
    )
    assert collect_totals(ledger) == {("s", "en"): (1, 3)}
    assert sorted(ledger.journal().select("n_docs", "n_tokens").collect()) == [
        (0, 2),
        (1, 1),
    ]


def test_commit_reads_only_journals_with_overlapping_ids(
    spark, ledger, vocabulary, monkeypatch
):
    journals_read = []
    original_deltas = token_ledger._deltas

    def spy_deltas(states_df, history_df):
        journals_read.append(
            len({Path(file).parent for file in history_df.inputFiles()})
        )
        return original_deltas(states_df, history_df)

    monkeypatch.setattr(token_ledger, "_deltas", spy_deltas)
    for batch, (ids, text) in enumerate(
        [((1, 5), "a"), ((6, 9), "a"), ((9, 12), "a a"), ((5, 6), "a a a")]
    ):
        ledger.commit(
            str(batch),
            build_upserts(
                table(
                    spark,
                    DOCUMENTS_SCHEMA,
                    [(doc_id, text, "s", "en") for doc_id in ids],
                ),
                vocabulary,
            ),
        )
    assert journals_read == [0, 0, 1, 2]
    assert collect_totals(ledger) == {("s", "en"): (5, 11)}


def test_commit_handles_conflicting_duplicate_and_empty_changes(
    spark, ledger, vocabulary
):
    assert ledger.rollups().isEmpty()
    assert (
        ledger.commit(
            "empty", build_upserts(table(spark, DOCUMENTS_SCHEMA, []), vocabulary)
        )
        and ledger.totals().isEmpty()
    )
    rows = [
        (*row, "s", "en")
        for row in ((1, "a"), (1, "a a"), (1, "a a"), (2, "a"), (None, "a"))
    ]
    deletes_df = build_deletes(table(spark, "doc_id long", [(2,), (99,)]), vocabulary)
    ledger.commit(
        "mixed",
        build_upserts(table(spark, DOCUMENTS_SCHEMA, rows), vocabulary).unionByName(
            deletes_df
        ),
    )
    assert collect_totals(ledger) == {("s", "en"): (1, 2)}


def test_rollups_are_grouped_by_tokenizer_version(spark, ledger, vocabulary):
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a\n", "web", "en"), (2, "a a\n", "web", None), (3, "a\n", "books", "en")],
    )
    other_vocabulary = Vocabulary.load("byte_bpe_50k.json")
    ledger.commit(
        "both",
        build_upserts(docs_df, vocabulary).unionByName(
            build_upserts(docs_df, other_vocabulary)
        ),
    )
    rollups = ledger.rollups().collect()
    assert {
        row.tokenizer_version: row.n_tokens for row in rollups if row.level == "all"
    } == {
        vocabulary.version: 4,
        other_vocabulary.version: 7,
    }
    version_rollups = [
        row for row in rollups if row.tokenizer_version == vocabulary.version
    ]
    assert {row[:3]: row[4:] for row in version_rollups if row.source == "web"} == {
        ("source_lang", "web", "en"): (1, 1),
        ("source_lang", "web", None): (1, 2),
        ("source", "web", None): (2, 3),
    }
