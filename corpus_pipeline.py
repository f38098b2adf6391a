"""Build a mixed, tokenised training corpus from raw documents.

Each stage consumes the full output of the previous one. Intermediate results are written as Parquet
to shared storage, so losing an executor recomputes at most one stage.

The first stage drops texts that are null or have no letters, and the second drops duplicate rows.
Null ids, sources and languages pass through, as do extra columns, except that the last stage
replaces any named `token_ids` or `n_tokens` (case-insensitive). Texts are never truncated. An empty
table produces an empty corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from buzztape.llm import exact_dedup, language_id, mixing, near_dedup, sentence_pieces
from buzztape.llm.documents import filter_kept_documents
from buzztape.llm.jobs import SOURCE_WEIGHTS
from buzztape.llm.runtime import materialize
from buzztape.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on `lang`, and drop texts that are not mainly in a known language.

    Texts that are null or have no letters are dropped. If no row has a `lang`, all others are kept.
    The `rejected_documents` job lists the dropped documents with their rejection reasons.
    """
    return language_id.filter_identified(docs, language_id.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return filter_kept_documents(exact_dedup.deduplicate(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group. Texts with no words are all kept."""
    return filter_kept_documents(near_dedup.group_near_duplicates(docs), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, and shuffle them.

    A null source is treated as a separate source, and texts with no words are never sampled.
    """
    return mixing.plan_mix(docs, mixing.cyclic_weights(*SOURCE_WEIGHTS)).rows(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and `n_tokens`, which are null for a null text."""
    return sentence_pieces.encode(docs).withColumn("n_tokens", array_size("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` table in `sf_dir`. The caller writes the final result."""
    docs = spark.read.parquet(table_path(spark, sf_dir, "documents"))
    *upstream_stages, (_, final_stage) = STAGES
    previous_output = None
    for _, stage in upstream_stages:
        output = materialize(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs, previous_output = output.rows, output
    return final_stage(spark, docs, sf_dir)
