"""Tests that compare phrase search and contamination detection with brute-force scans."""

import random
import re

import pytest

from swipewatch.llm.decontamination import measure_contamination, drop_contaminated
from swipewatch.llm.inverted_index import InvertedIndex
from tests.helpers import get_physical_plan, force_large_table_code_paths
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_documents,
    generate_text,
    table,
    with_extra_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "What is the boiling point of water at sea level in degrees Celsius?"


def reference_tokenise(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_contamination(text, items):
    tokens = reference_tokenise(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        n = min(len(reference_tokenise(item)), 10)
        ngrams = {
            tuple(reference_tokenise(item)[offset : offset + n])
            for offset in range(len(reference_tokenise(item)) - n + 1)
        } - {()}
        for start in range(len(tokens)):
            if tuple(tokens[start : start + n]) in ngrams:
                hit_positions |= set(range(start, start + n))
                matched_item_ids.add(item_id)
    return len(tokens), sorted(hit_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("slop", [0, 1, 2])
def test_phrase_search_finds_all_matches_within_slop(spark, out_dir, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdefg", weights=(9, 5, 3, 2, 1, 1, 1), k=rng.randrange(60))
        for _ in range(40)
    ]
    phrases = [rng.choices("abcdefg", k=size) for size in (1, 2, 2, 3, 3, 4, 5)] + [
        ["a"] * 3,
        ["a", "unseen"],
        [],
    ]
    InvertedIndex.build(make_documents(spark, map(" ".join, texts)), out_dir)
    phrases_df = table(spark, "phrase_id long, words array<string>", enumerate(phrases))

    expected = []
    for doc_id, text in enumerate(texts):
        for phrase_id, phrase in enumerate(phrases[:-1]):
            for start in range(len(text)):
                positions = [
                    [
                        pos
                        for pos, token in enumerate(text)
                        if token == word
                        and abs(pos - start - offset) <= (slop if offset else 0)
                    ]
                    for offset, word in enumerate(phrase)
                ]
                if all(positions):
                    expected.append(
                        (phrase_id, doc_id, start, max(map(max, positions)) + 1)
                    )
    assert sorted(
        InvertedIndex.open(spark, out_dir).search(phrases_df, slop).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("large", [False, True])
def test_contamination_matches_brute_force_on_edge_cases(spark, monkeypatch, large):
    if large:
        force_large_table_code_paths(monkeypatch)
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, f"Now: {QUESTION} Explain."),
        (3, "Été chaud"),
        (4, "la " * 12),
    ]
    items += [(5, None), (6, " ?! "), (None, "an item without any id")]
    texts = [
        None,
        "",
        "...",
        QUESTION.upper().replace(" ", "_\n"),
        " ".join(QUESTION.split()[:9]),
        "la " * 30,
    ]
    texts += [
        "été chaud",
        "un Été CHAUD, Été chaud",
        "Just an item without any id.",
        generate_text(1, 200),
    ]
    texts += [
        f"{generate_text(2, 30_000)} {QUESTION}",
        *[f"{QUESTION} Yes. {QUESTION} Explain"] * 6,
    ]
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [*enumerate(texts), (3, texts[3]), (None, QUESTION)]
    )
    index = InvertedIndex.build(
        with_extra_columns(docs_df, "term", "position", "word", "term_key")
    )
    report_df = measure_contamination(
        index,
        with_extra_columns(
            table(spark, BENCHMARK_SCHEMA, items), "words", "phrase_id", "doc_id"
        ),
    )

    rows = sorted(report_df.collect())
    actual = [
        (row.n_words, [pos for span in row.spans for pos in range(*span)], row.item_ids)
        for row in rows
    ]
    assert actual == [brute_force_contamination(text, items) for text in texts]
    assert [(row.n_hit, row.contaminated) for row in rows] == [
        (len(hit_positions), bool(hit_positions)) for _, hit_positions, _ in actual
    ]
    assert rows[7].spans == [(1, 5)] and rows[-1].spans == [(0, 13), (14, 28)]
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(report_df)
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, f"See: {QUESTION}"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, "no id"),
    ]
    docs_df = with_extra_columns(table(spark, DOCUMENTS_SCHEMA, rows), "start").select(
        "start", "text", "doc_id"
    )
    clean_df = drop_contaminated(
        docs_df, table(spark, BENCHMARK_SCHEMA, [(0, QUESTION)])
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in clean_df.collect()) == [0, 2, 2, 3]


def test_empty_tables(spark):
    index = InvertedIndex.build(make_documents(spark, [QUESTION]))
    assert measure_contamination(
        index, table(spark, BENCHMARK_SCHEMA, [])
    ).collect() == [(0, 13, 0, [], [], False)]
    assert measure_contamination(
        InvertedIndex.build(make_documents(spark, [])),
        table(spark, BENCHMARK_SCHEMA, [(0, QUESTION)]),
    ).isEmpty()
