"""Test the corpus jobs on the sample tables, comparing with reference SQL where possible."""

import hashlib
import zlib
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swipewatch import cli
from swipewatch.llm import jobs, recipes
from swipewatch.llm.tokenization import Vocabulary
from tests.helpers import assert_same_rows, read_rows, run_sql
from tests.llm.samples import make_documents, table


@pytest.fixture(scope="module")
def token_ids(data_dir):
    tokenizer = Tokenizer.from_str(Vocabulary.load(recipes.VOCABULARY_FILE).definition)
    rows = read_rows(data_dir, "documents")
    return {
        row["doc_id"]: tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        for row in rows
    }


def assert_job_matches_sql(spark, job, data_dir):
    columns, expected = run_sql(
        (resources.files("swipewatch.llm") / "sql" / f"{job.__name__}.sql").read_text(),
        data_dir,
    )
    result_df = job(spark, str(data_dir))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.archive_pages, jobs.nearest_embeddings]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_job_matches_sql(spark, job, data_dir)


def test_nearest_embeddings_skips_vectors_that_cannot_be_quantized(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (-50, [1.0, 1.0]),
        (50, [np.nan, 1.0]),
        (1, [np.inf]),
        (2, None),
        (3, [None]),
    ]
    table(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    neighbors_df = jobs.nearest_embeddings(spark, str(tmp_path))
    assert sorted(neighbors_df.collect()) == [
        (-50, 1, 0, 127 * 256),
        (0, 1, -50, 127 * 256),
    ]


def test_packing_includes_each_token_once_with_little_padding(
    spark, data_dir, token_ids
):
    chunks = jobs.pack_sequences(spark, data_dir).collect()
    for chunk in chunks:
        ids = np.array([*token_ids[chunk.doc_id], 2], "<u4")
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[chunk.start :][: chunk.length]),
        )
    total_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert (
        sum(chunk.length for chunk in chunks)
        == total_tokens
        > 0.99 * 4096 * len({chunk.sequence_id for chunk in chunks})
    )


def test_count_tokens_cli_saves_totals(spark, data_dir, out_dir, token_ids):
    cli.main(["count_tokens", data_dir, "--save", out_dir], cli.discover_jobs(jobs))
    level_totals = (
        spark.read.parquet(out_dir).groupBy("level").sum("n_docs", "n_tokens").collect()
    )
    assert [row[1:] for row in level_totals] == [
        (len(token_ids), sum(map(len, token_ids.values())))
    ] * 4


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, data_dir, tmp_path
):
    scored = {row.doc_id: row for row in jobs.quality_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    holdout = [
        row for row in read_rows(data_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    assert (
        np.mean([scored[row["doc_id"]].predicted == row["quality"] for row in holdout])
        > 0.95
    )

    flipped_quality = F.when(
        recipes.is_quality_holdout(), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df, docs_df = (
        recipes.read_corpus_table(spark, data_dir, name)
        for name in ("labels", "documents")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = dict(
        jobs.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in scored.items()}, abs=1e-9
    )


def test_language_identification_is_accurate_on_holdout(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    predictions = jobs.identify_languages(spark, data_dir).collect()
    assert {row.doc_id for row in predictions if row.held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_exact_duplicates_share_a_simhash_group(spark, data_dir):
    groups = {
        row.doc_id: row.component_id
        for row in jobs.simhash_groups(spark, data_dir).collect()
    }
    rows = read_rows(data_dir, "documents")
    assert (
        len({(row["text"], groups[row["doc_id"]]) for row in rows})
        == len({row["text"] for row in rows})
        < len(rows)
    )


def test_secret_findings_are_counted_and_hashed(spark, tmp_path):
    # The keys are synthetic test data.
    texts = [None, f"é token={'0123abcd' * 4} q7Zr2LmX9vKc4TbW1nHs8YdF3gJp6AeU"]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    base_findings = "assign:2:40,hex:8:40"
    assert sorted(jobs.secret_findings(spark, str(tmp_path)).collect()) == [
        (0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_findings.encode()).hexdigest(),
            f"{base_findings},random:41:73",
        ),
    ]


def test_every_page_gets_a_verdict(spark, data_dir):
    classified = jobs.url_verdicts(spark, data_dir).collect()
    verdict_by_rule = {rule.name: rule.verdict for rule in jobs.URL_RULES}
    assert len(classified) == len(read_rows(data_dir, "pages")) and {
        row.rule for row in classified
    } == {None, *verdict_by_rule}
    for row in classified:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_probability >= 0.5 else "allow"
        )
