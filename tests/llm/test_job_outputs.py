"""Tests that corpus job outputs can be reused by later runs and other tools. All rows are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from swipewatch.llm import jobs, recipes
from swipewatch.llm.inverted_index import InvertedIndex
from swipewatch.llm.tokenization import Vocabulary
from tests.llm.samples import table

SCHEMAS = {
    "documents": "doc_id long, text string, source string, lang string",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture
def store(spark, tmp_path):
    def write_table(table_name, rows):
        table(spark, SCHEMAS[table_name], rows).write.parquet(
            f"{tmp_path}/corpus/{table_name}.parquet", "overwrite"
        )
        return f"{tmp_path}/corpus"

    return write_table


def make_document_rows(*texts):
    return [(doc_id, text, "web", "en") for doc_id, text in enumerate(texts)]


def test_persisted_index_is_reused_for_new_benchmark_but_rejects_changed_documents(
    spark, store, out_dir, monkeypatch
):
    def count_hits(item_text):
        report_df = jobs.benchmark_contamination(
            spark, store("benchmark", [(1, item_text)]), out_dir
        )
        return dict(report_df.select("doc_id", "n_hit").collect())

    store("documents", make_document_rows("red apples fall", "green pears hang high"))
    assert count_hits("red apples") == {0: 2, 1: 0}
    monkeypatch.delattr(InvertedIndex, "build")
    assert count_hits("pears hang high") == {0: 0, 1: 3}
    store("documents", make_document_rows("other words"))
    with pytest.raises(ValueError, match="differs in documents"):
        count_hits("other words")


def test_overwritten_table_commits_new_ledger_batch(spark, store, out_dir):
    def get_total_tokens(corpus_dir):
        return (
            jobs.count_tokens(spark, corpus_dir, out_dir)
            .filter("level = 'all'")
            .first()
            .n_tokens
        )

    corpus_dir = store("documents", make_document_rows("a"))
    assert get_total_tokens(corpus_dir) == get_total_tokens(corpus_dir) == 1
    assert get_total_tokens(store("documents", make_document_rows("a a", "a"))) == 3
    assert len(list(Path(out_dir, "commits").glob("*.json"))) == 2


def test_written_sequences_match_packing_layout(spark, store, out_dir):
    texts = ["one two three " * 1_500, "a short text", None]
    layout_df = jobs.pack_sequences(
        spark,
        store("documents", make_document_rows(*texts)),
        sequences_dir=out_dir,
        pad_id=7,
    )
    tokenizer = Tokenizer.from_str(Vocabulary.load(recipes.VOCABULARY_FILE).definition)
    expected = {}
    for chunk in layout_df.collect():
        token_ids = [
            *tokenizer.encode(texts[chunk.doc_id] or "", add_special_tokens=False).ids,
            recipes.END_OF_DOCUMENT,
        ]
        sequence = expected.setdefault(chunk.sequence_id, [7] * 4096)
        sequence[chunk.offset : chunk.offset + chunk.length] = token_ids[
            chunk.start : chunk.start + chunk.length
        ]
    actual = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in spark.read.parquet(out_dir).collect()
    }
    assert len(actual) == 2 and actual == expected


def test_warc_export_round_trips_to_same_archive(spark, store, out_dir):
    html = "<p>é</p>" * 20
    corpus_dir = store(
        "pages",
        [(1, "http://a.test/", html), (2, "http://b.test/", html), (3, None, None)],
    )
    archived_rows = sorted(
        jobs.archive_pages(spark, corpus_dir, export_dir=out_dir).collect()
    )
    assert [row.refers_to for row in archived_rows] == [None, 1, None]
    assert (
        sorted(jobs.archive_pages(spark, out_dir, warc_files="*.gz").collect())
        == archived_rows
    )
