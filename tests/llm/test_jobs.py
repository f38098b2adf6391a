"""Test the corpus jobs and the pipeline end to end on Parquet tables."""

from __future__ import annotations

import os
import random
import re
import statistics
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from buzztape import cli
from buzztape.llm import jobs, jobs_sql, runtime
from buzztape.llm.sentence_pieces import DEFAULT_MODEL
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, table
from tests.llm.test_licenses import reference_report_row


def stored(spark, data_dir: str, table_name: str):
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    "job, name, sql",
    [
        (jobs.nearest_vectors, "embeddings", jobs_sql.NEAREST_VECTORS),
        (jobs.exact_copies, "documents", jobs_sql.EXACT_COPIES),
        (jobs.near_copies, "documents", jobs_sql.NEAR_COPIES),
        (jobs.source_divergence, "documents", jobs_sql.SOURCE_DIVERGENCE),
    ],
    ids=["nearest_vectors", "exact_copies", "near_copies", "source_divergence"],
)
def test_exact_jobs_match_reference_sql(spark, sample_dir, job, name, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        result = job(spark, sample_dir)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = jobs.document_languages(spark, sample_dir).where("held_out")
    rows = predictions.join(stored(spark, sample_dir, "documents"), "doc_id").collect()
    assert statistics.mean(row.lang_pred == row.lang for row in rows) >= 0.97


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    rng = random.Random(0)
    languages = enumerate(["en", "de"] * 20)
    docs = table(
        spark, [(i, generate_text(rng, 40, lang), lang, "a") for i, lang in languages]
    )
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    relabelled = docs.withColumn("lang", when(is_held_out, "xx").otherwise(col("lang")))
    results = []
    for name, df in (("true", docs), ("false", relabelled)):
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        results.append(jobs.document_languages(spark, f"{tmp_path}/{name}").collect())
    assert_rows(*results)


def test_token_counts_after_edits_match_full_recount(spark, tmp_path):
    def count_tokens(data_dir, text):
        table(spark, [(1, text, "en", "a")]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        return jobs.counted_documents(spark, str(data_dir))

    count_tokens(tmp_path, "one two three").write.parquet(f"{tmp_path}/counted")
    schema = "doc_id long, seq long, start long, length long, replacement string"
    spark.createDataFrame([(1, 0, 4, 3, "and a half,")], schema).write.parquet(
        f"{tmp_path}/edits.parquet"
    )
    edited = jobs.edited_documents(spark, str(tmp_path), f"{tmp_path}/counted")
    recounted = count_tokens(tmp_path / "afresh", "one and a half, three")
    assert_rows(
        edited.select("text", "n_tokens"),
        recounted.select("text", "n_tokens").collect(),
    )


def test_sample_licenses_match_reference(spark, sample_dir):
    docs = stored(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_rows(
        jobs.document_licenses(spark, sample_dir),
        [reference_report_row(*row) for row in docs],
    )


def test_piece_ids_match_sentencepiece(spark, sample_dir):
    tokenizer = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )
    docs = stored(spark, sample_dir, "documents").collect()
    encoded = [(row.doc_id, tokenizer.encode(row.text)) for row in docs]
    assert_rows(
        jobs.piece_ids(spark, sample_dir),
        [(i, ids, len(ids), True) for i, ids in encoded],
    )


def test_quality_sample_prefers_high_quality_documents(spark, sample_dir):
    labels = stored(spark, sample_dir, "labels")
    labelled = jobs.quality_sample(spark, sample_dir).join(labels, "doc_id")
    keep_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.4


@pytest.mark.parametrize("job", [jobs.fluency_scores, jobs.counted_documents])
def test_returns_one_row_per_document(spark, sample_dir, job):
    ids = stored(spark, sample_dir, "documents").select("doc_id").collect()
    assert_rows([(row.doc_id,) for row in job(spark, sample_dir).collect()], ids)


@pytest.mark.parametrize(
    "job", [jobs.clean_pages, jobs.source_mix, jobs.document_licenses]
)
def test_native_job_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, job, monkeypatch, capsys
):
    original_stage = runtime.stage
    monkeypatch.setattr(
        runtime,
        "stage",
        lambda df, /, **kwargs: df.explain() or original_stage(df, **kwargs),
    )
    result = job(spark, sample_dir)
    result.explain()
    plans = capsys.readouterr().out
    assert result.count() > 0
    assert not re.search("Python|InArrow|InPandas|RDD|Cartesian|NestedLoop", plans)


def test_cli_cleans_sample_pages(spark, sample_dir, tmp_path):
    cli.main(
        ["clean_pages", sample_dir, "--save", f"{tmp_path}/out"], [jobs], jobs.TABLES
    )
    cleaned = spark.read.parquet(f"{tmp_path}/out")
    dropped_lines, total_lines = cleaned.agg(
        F.sum("n_dropped"), F.sum("n_lines")
    ).first()
    assert 0 < dropped_lines < total_lines / 10


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    languages = ["en", "de", "ru"] * 20
    clean_rows = [
        (i, generate_text(rng, 200, x), x, "ab"[i % 2]) for i, x in enumerate(languages)
    ]
    rows_to_drop = [
        (100, clean_rows[0][1].replace(" ", ""), "en", "a"),
        (101, clean_rows[1][1] + " more", "de", "a"),
        (102, "1 2 3", "en", "b"),
    ]
    ambiguous_ids = (904, 906)
    rows = (
        clean_rows
        + rows_to_drop
        + [row for row in make_edge_case_rows() if row[0] not in ambiguous_ids]
    )
    docs, id_counts_by_stage = table(spark, rows), []
    input_dtypes = docs.dtypes
    for name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        run_stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    lang_filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert Counter(row[0] for row in rows) - lang_filtered == Counter(
        [102, 900, 901, 902, 903, None]
    )
    assert lang_filtered - exact_deduped == Counter([100, 907, None])
    assert exact_deduped - near_deduped == Counter([101])
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) > 1
    assert encoded == mixed


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
