"""Jobs that run the corpus operators on full stored tables with production settings.

Run a job with `python -m buzztape.llm JOB DATA`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    transform,
    when,
    xxhash64,
)

from buzztape.llm import (
    backoff,
    boilerplate,
    distances,
    divergence,
    exact_dedup,
    importance,
    language_id,
    license_passages,
    licenses,
    mixing,
    near_dedup,
    prefix_trie,
    sentence_pieces,
    shared_turns,
    token_counts,
    top_k,
)
from buzztape.llm.runtime import materialize
from buzztape.operators.joins import dimension_join
from buzztape.sources.tables import table_path

TABLES = ("conversations", "documents", "edits", "embeddings", "labels", "pages")
SOURCE_WEIGHTS = (1, 2, 3)


def fluency_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff language model."""
    return backoff.score_documents(
        _read_table(spark, data_dir, "documents"), order=order
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether its text round-trips."""
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    decoded = sentence_pieces.encode(docs, model_path, spell_back=True)
    return decoded.select(
        "doc_id",
        "token_ids",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        (xxhash64("text") == col("text_hash")).alias("round_trip"),
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Return the top `k` inner products for each vector whose id is a multiple of `query_every`.

    Components are quantised to floor(`scale` * x), so scores are integers and ties are exact.
    """

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        # Very large values are already integral, and floor would make NaN and infinity finite.
        return when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)

    vectors = _read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", transform("embedding", quantise).alias("embedding")
    )
    neighbours = top_k.top_inner_products(vectors, col("vec_id") % query_every == 0, k)
    return neighbours.withColumn("score", col("score").try_cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = language_id.fit(docs.filter(~col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def rejected_documents(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Return the documents dropped for having no dominant language, with the rejection reason."""
    docs = _read_table(spark, data_dir, "documents")
    rejected_docs = language_id.rejected(docs, language_id.fit(docs), min_share)
    return rejected_docs.select(
        "document.doc_id", "reason", "lang_pred", "score", "document.text"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return exact_dedup.deduplicate(_read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def quality_sample(
    spark: SparkSession, data_dir: str, share: float | None = None
) -> DataFrame:
    """Importance-resample the documents, targeting those labelled high quality and not toxic.

    The sampling fraction `share` defaults to the fraction of labels that are high quality.
    """
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read_table(spark, data_dir, "labels")
    is_high_quality = col("quality") == 1
    if share is None:
        share = labels.agg(
            coalesce(avg(is_high_quality.cast("int")), lit(1.0))
        ).first()[0]
    target_ids = (
        labels.filter(is_high_quality & ~col("toxic").eqNullSafe(1))
        .select("doc_id")
        .distinct()
    )
    target_docs = dimension_join(
        docs, materialize(target_ids).rows, ["doc_id"], "left_semi"
    )
    return importance.resample(docs, target_docs, share).drop("text_hash")


def near_copies(
    spark: SparkSession, data_dir: str, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    docs = _read_table(spark, data_dir, "documents")
    return near_dedup.group_near_duplicates(docs, width, percent).drop("text_hash")


def clean_pages(
    spark: SparkSession, data_dir: str, max_ratio: float = boilerplate.MAX_RATIO
) -> DataFrame:
    """Extract each web page's text and remove boilerplate lines repeated across its site."""
    pages = _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return boilerplate.drop_boilerplate(
        boilerplate.extract_page_text(pages).drop("url"), max_ratio
    )


def counted_documents(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return the documents with token counts and the trees used to update them incrementally."""
    return token_counts.count_tokens(
        _read_table(spark, data_dir, "documents"), ranks_path
    )


def edited_documents(
    spark: SparkSession, data_dir: str, counted_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Apply the `edits` table to saved `counted_documents` output and update its token counts."""
    counted_docs = spark.read.parquet(counted_dir)
    return token_counts.apply_edits(
        counted_docs, _read_table(spark, data_dir, "edits"), ranks_path
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 1, 2 and 3."""
    weight = mixing.cyclic_weights(*SOURCE_WEIGHTS)
    docs = _read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, weight, trim=True, seed=seed).report()


def source_divergence(
    spark: SparkSession, data_dir: str, min_documents: int = 30, top_terms: int = 50
) -> DataFrame:
    """Report vocabulary divergence between same-language sources, with over-represented terms."""
    docs = _read_table(spark, data_dir, "documents")
    return divergence.audit_sources(docs, min_documents, top_terms=top_terms)


def source_distances(
    spark: SparkSession, data_dir: str, min_documents: int = 30
) -> DataFrame:
    """Compute four standard vocabulary distances for each pair of sources within a language."""
    return distances.compute_source_distances(
        _read_table(spark, data_dir, "documents"), min_documents
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, its last turn and the savings from sharing it."""
    numbered_turns = materialize(
        prefix_trie.number_turns(_read_table(spark, data_dir, "conversations"))
    ).rows
    trie = prefix_trie.build_trie(prefix_trie.fingerprint_turns(numbered_turns))
    return prefix_trie.with_texts(trie.nodes, numbered_turns)


def redundant_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversations that are a duplicate or a prefix of another conversation."""
    numbered_turns = prefix_trie.number_turns(
        _read_table(spark, data_dir, "conversations")
    )
    return shared_turns.find_redundant_conversations(
        prefix_trie.build_trie(prefix_trie.fingerprint_turns(numbered_turns))
    )


def training_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all non-redundant conversations, with shared prefixes flagged."""
    numbered_turns = materialize(
        prefix_trie.number_turns(_read_table(spark, data_dir, "conversations"))
    ).rows
    return shared_turns.select_training_turns(numbered_turns)


def document_licenses(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Report each document's licenses, matched by name or a notice at least `percent`% similar."""
    return licenses.scan(
        _read_table(spark, data_dir, "documents"), percent=percent
    ).report()


def license_spans(spark: SparkSession, data_dir: str, percent: int = 80) -> DataFrame:
    """Return every matched license name and notice, with its offsets and verbatim text."""
    docs = _read_table(spark, data_dir, "documents")
    spans = licenses.scan(docs, percent=percent).spans
    return license_passages.add_quotes(spans, docs).drop("row", "text_hash")


def documents_without_notices(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Remove license notices from the documents so that a model does not learn them."""
    docs = _read_table(spark, data_dir, "documents")
    return license_passages.remove_notices(
        licenses.scan(docs, percent=percent).spans, docs
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, name))
