"""Mix sources to target weights using only DataFrame operations.

Each source's documents are put in a seeded random order and repeated if the target exceeds the
source's word count. The resulting stream is split into blocks, and the block count is the source's
quota. A splitting tree distributes the quotas across the output shards. Each shard samples its own
range from a permutation of every source's blocks, then shuffles its samples. Document text is only
moved when the mix is written.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from buzztape.functions.evaluation import once
from buzztape.llm.documents import (
    WHITESPACE_CHARS,
    join_documents,
    document_key_columns,
    word_count,
)
from buzztape.llm.hypergeometric import permute_index, split_quotas
from buzztape.llm.runtime import materialize
from buzztape.operators.joins import dimension_join

SHARD_WORDS = 8 << 20
MIN_SHARDS = 16

# Approximate number of documents per range when computing running totals over the random order.
RANGE_ROWS = 100_000
MIN_RANGE_BITS = 10


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    `documents` has one row per input row. `draws` has one row each time a document is sampled, with
    its `shard`, its `shuffle_key` within the shard, and the number of `words` sampled.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `shards`.
        """
        sample_stats = self.draws.groupBy("row").agg(
            F.sum("words").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self.documents.join(sample_stats, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            coalesce("shards", array()).alias("shards"),
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return sampled rows of `docs`, including repeats, in one shuffled partition per shard."""
        sampled_docs = join_documents(self.draws, docs, ["source"])
        words = split(
            "document.text", f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])"
        )
        truncated_text = array_join(F.slice(words, 1, col("words").cast("int")), "")
        text = when(col("words") < col("size"), truncated_text).otherwise(
            col("document.text")
        )
        return (
            sampled_docs.withColumn("document", col("document").withField("text", text))
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("shard", "shuffle_key")
            .select("document.*")
        )


def cyclic_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, ordered by name with nulls last."""
    return get(array(*map(lit, weights)), (col("source_no") - 1) % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 3,
    trim: bool = False,
    shards: int | None = None,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the word count of `docs`, using `doc_id`, `text` and `source`.

    `weight` is an expression over `source`, `source_size` and `source_no`; null or negative weights
    are treated as 0. Each target is capped at `max_epochs` times the source's word count, and the
    excess is redistributed to the other sources by weight. Documents are sampled whole, so a source
    misses its target by at most half a document. With `trim`, the last document is truncated to
    meet the target exactly.

    A null source is treated as a separate source. Texts that are null or contain no words have size
    0 and are never sampled. Texts of any length are counted in full. Duplicate rows and null ids
    are treated as ordinary documents; among rows with the same id and text, the earlier row is
    sampled first. Otherwise the plan depends only on the rows and the seed. Any number of sources
    is supported. Other columns are ignored, and empty input produces an empty mix.
    """
    doc_sizes = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            *document_key_columns(),
            "source",
            word_count(col("text")).alias("size"),
        ),
        rows=count("*"),
        words=coalesce(F.sum("size"), lit(0)),
    )
    budget = share * doc_sizes.totals["words"]
    shards = shards or max(MIN_SHARDS, math.ceil(budget / SHARD_WORDS))
    sources = _allocate_source_budgets(doc_sizes.rows, weight, budget, max_epochs)
    sources = materialize(_with_quotas(sources, block_words)).rows

    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("source").alias("name")
    keyed_sources = sources.select(join_key, "*").drop("source")
    documents = dimension_join(
        doc_sizes.rows.select(join_key, "*"), keyed_sources, ["name"]
    ).drop("name")
    samples = _stream(
        _with_offsets(documents, doc_sizes.totals["rows"], seed), max_epochs, trim
    )
    samples = samples.withColumn("block", floor(col("position") / block_words))
    # Force a sort-merge join. Spark estimates the size of `blocks` from the few ranges it is
    # exploded from, and would otherwise broadcast it.
    blocks = _assign_blocks_to_shards(sources, shards, seed).hint("merge")
    draws = samples.join(blocks, ["source_no", "block"]).select(
        "row",
        "doc_id",
        "text_hash",
        "source",
        "size",
        "words",
        "shard",
        xxhash64("source_no", "position", lit(seed)).alias("shuffle_key"),
    )
    return MixPlan(documents, draws, shards)


def _allocate_source_budgets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source is over capacity."""
    weighted_sources = _index_sources(doc_sizes).withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    )
    sources = materialize(weighted_sources).rows
    capacity = col("source_size") * float(max_epochs)
    source_weight = col("weight")
    words_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = capacity <= words_per_weight * source_weight
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, source_weight)),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            break
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_capped_count = capped_count
    target = least(capacity, words_per_weight * source_weight).alias("target")
    return sources.select("source", "source_no", "source_size", target)


def _index_sources(doc_sizes: DataFrame) -> DataFrame:
    """Return each `source` with its `source_size` and 1-based `source_no` (by name, nulls last)."""
    source_order = asc_nulls_last("source")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    partitioned = materialize(
        source_sizes.repartitionByRange(source_order).withColumn(
            "range", spark_partition_id()
        )
    )
    # This global window sees only one row per partition, regardless of the number of sources.
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned.rows.groupBy("range")
        .count()
        .select("range", preceding_count.alias("before"))
    )
    source_no = col("before") + row_number().over(
        Window.partitionBy("range").orderBy(source_order)
    )
    return partitioned.rows.join(broadcast(partition_offsets), "range").select(
        "source", "source_size", source_no.cast("int").alias("source_no")
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's target as a word count (`goal`) and a block count (`quota`)."""
    target_words = F.round("target").cast("long")
    return sources.withColumns(
        {"goal": target_words, "quota": ceil(target_words / block_words)}
    )


def _with_offsets(documents: DataFrame, row_count: int, seed: int) -> DataFrame:
    """Add `offset`, the number of words preceding each document in its source's random order.

    The order is partitioned into ranges so that no single task processes all of a large source.
    """
    range_bits = max(MIN_RANGE_BITS, (row_count // RANGE_ROWS).bit_length())
    bucketed_docs = documents.filter(col("size") > 0)
    bucketed_docs = bucketed_docs.withColumn(
        "luck", xxhash64("doc_id", "text_hash", lit(seed))
    )
    bucketed_docs = bucketed_docs.withColumn(
        "range", shiftright("luck", 64 - range_bits)
    )
    source_window = Window.partitionBy("source_no").orderBy("range")
    range_offsets = (
        bucketed_docs.groupBy("source_no", "range")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_no",
            "range",
            (F.sum("size").over(source_window) - col("size")).alias("start"),
        )
    )
    range_window = Window.partitionBy("source_no", "range").orderBy("luck", "row")
    offset = col("start") + F.sum("size").over(range_window) - col("size")
    return bucketed_docs.join(range_offsets, ["source_no", "range"]).withColumn(
        "offset", offset
    )


def _stream(documents: DataFrame, max_epochs: int, trim: bool) -> DataFrame:
    """Return one row per sample, with its `position` in the source's stream and `words` count."""
    epochs = explode(sequence(lit(0), lit(max_epochs - 1)))
    samples = documents.withColumn("epoch", epochs).withColumn(
        "position", col("epoch") * col("source_size") + col("offset")
    )
    size = col("size")
    remaining_words = col("goal") - col("position")
    sampled_words = (
        least(size, remaining_words)
        if trim
        else when(2 * remaining_words >= size, size)
    )
    return samples.withColumn("words", sampled_words).filter(col("words") > 0)


def _assign_blocks_to_shards(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return the assigned `shard` for each (`source_no`, `block`) pair."""
    quotas = sources.select("source_no", "quota")
    ranges = dimension_join(split_quotas(quotas, shards, seed), quotas, ["source_no"])
    # A few small rows explode into many blocks. Repartition first, or Spark uses too few tasks.
    ranges = ranges.repartition(sources.sparkSession.sparkContext.defaultParallelism)
    indices = explode(sequence("first", col("first") + col("count") - 1))
    block = permute_index(col("turn"), col("quota"), xxhash64("source_no", lit(seed)))
    return ranges.withColumn("turn", indices).select(
        "shard", "source_no", once(block).alias("block")
    )
