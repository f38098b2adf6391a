"""The themes in each ticker's comments, found by latent Dirichlet allocation.

A comment is too short to show a theme, so all comments on a ticker form one document. It holds the
words that the ticker draws more often than the forum at large, which leaves the shared small talk
out. Words are hashed to a fixed width, so every word counts and no vocabulary is collected.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from buzztape.functions.evaluation import once
from buzztape.operators.joins import dimension_join, lookup_join
from buzztape.operators.rows import top_per_group
from buzztape.sources.sinks import create_empty_df
from buzztape.sources.workspace import stage

# Words of three letters or more, unless written in capitals like a symbol.
WORD_PATTERN = r"(?<![\p{L}\p{N}$])\p{L}\p{Ll}{2,}+(?![\p{L}\p{N}])"

HASH_BUCKETS = 2**15
ITERATIONS = 20
NUM_TOP_WORDS = 10

# A topic's prior weight over all buckets. Most are empty, and more would starve the small topics.
TOPIC_PRIOR = 100

# Every word is credited with this many uses beyond chance, so that none weighs nothing.
FOCUS_SMOOTHING = 0.1

# Lets a few telling words outweigh the prior of an even mix of topics.
WEIGHT_SCALE = 5

# The fit depends on how the documents are partitioned, so that follows their number alone.
DOCUMENTS_PER_TASK = 250

# Beside its leading topic, a ticker lists those with at least this share.
MIN_TOPIC_SHARE = 0.1

TOPIC_SCHEMA = """
    ticker string, topic_rank int, topic_id int, topic_share double, top_words array<string>,
    ticker_words array<string>
"""


def ticker_topics(mentions: DataFrame, topic_count: int, seed: int = 0) -> DataFrame:
    """Each ticker's main topics by `topic_rank`, with their share and their `top_words`.

    `ticker_words` are the ticker's own most characteristic words, however rare they are elsewhere.
    """
    weights = stage(_word_weights(stage(_word_counts(mentions)).rows)).rows
    documents = stage(_build_feature_vectors(weights), tickers=count("*"))
    if not documents.totals["tickers"]:
        return create_empty_df(mentions.sparkSession, TOPIC_SCHEMA)
    tasks = math.ceil(documents.totals["tickers"] / DOCUMENTS_PER_TASK)
    corpus = documents.rows.repartition(tasks, "ticker").sortWithinPartitions("ticker")
    model = LDA(
        k=topic_count,
        maxIter=ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        topicConcentration=TOPIC_PRIOR / HASH_BUCKETS,
        seed=seed,
    ).fit(corpus)
    mixture = posexplode(vector_to_array(col("topicDistribution")))
    shares = model.transform(corpus).select(
        "ticker", mixture.alias("topic_id", "topic_share")
    )
    shares = stage(shares).rows

    mixtures = shares.groupBy("ticker").agg(
        collect_list(struct("topic_id", "topic_share")).alias("topics")
    )
    # A word that all topics share describes none of them.
    exclusivity = col("weight") / F.sum("weight").over(Window.partitionBy("word"))
    in_topics = (
        dimension_join(weights, mixtures, ["ticker"], elements=shares)
        .select("word", "weight", inline("topics"))
        .groupBy("topic_id", "word")
        .agg(F.sum(col("weight") * col("topic_share")).alias("weight"))
        .withColumn("weight", col("weight") * exclusivity)
    )
    by_share = Window.partitionBy("ticker").orderBy(desc("topic_share"), "topic_id")
    return (
        shares.withColumn("topic_rank", row_number().over(by_share))
        .filter((col("topic_rank") == 1) | (col("topic_share") >= MIN_TOPIC_SHARE))
        .join(_top_weighted_words(in_topics, "topic_id", "top_words"), "topic_id")
        .join(_top_weighted_words(weights, "ticker", "ticker_words"), "ticker")
        .select(*StructType.fromDDL(TOPIC_SCHEMA).names)
    )


def _word_counts(mentions: DataFrame) -> DataFrame:
    """Per ticker and word, the distinct comments that use it."""
    comments = (
        mentions.select("ticker", "comment_id", "comment_body").dropna().distinct()
    )
    words = array_distinct(regexp_extract_all("comment_body", lit(WORD_PATTERN), 0))
    return (
        comments.select("ticker", explode(words).alias("word"))
        .withColumn("word", once(lower("word")))
        .filter(~col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .filter(col("word") != lower("ticker"))
        .groupBy("ticker", "word")
        .agg(count("*").alias("uses"))
    )


def _word_weights(counts: DataFrame) -> DataFrame:
    """Per ticker, the `weight` of each word that it draws more often than the forum does.

    The `excess` is the Poisson deviance of a word's uses over those expected, at most the uses. It
    is scaled by the word's `focus`: the share of all its uses that chance cannot explain, which is
    near 0 for small talk. The logarithm keeps the busiest ticker from setting all topics. A ticker
    with nothing characteristic, such as the only one, is weighed by its plain uses.
    """
    of_words = counts.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    of_tickers = stage(
        counts.groupBy("ticker").agg(F.sum("uses").alias("ticker_uses")),
        all=F.sum("ticker_uses"),
    )
    uses = col("uses")
    expected = col("word_uses") * (col("ticker_uses") / (of_tickers.totals["all"] or 1))
    deviance = uses * log(uses / expected) - (uses - expected)
    totalled = dimension_join(
        lookup_join(counts, of_words, ["word"]), of_tickers.rows, ["ticker"]
    )
    excess = when(uses > expected, least(uses, deviance)).otherwise(0.0).alias("excess")
    unexplained = greatest(uses - (sqrt(expected) + 1) ** 2, lit(0.0)).alias(
        "unexplained"
    )
    scored = stage(totalled.select("ticker", "word", "uses", excess, unexplained)).rows

    focus = (F.sum("unexplained") + FOCUS_SMOOTHING) / (F.sum(uses) + 1)
    focused = lookup_join(
        scored, scored.groupBy("word").agg(focus.alias("focus")), ["word"]
    )
    peaks = scored.groupBy("ticker").agg(F.max("excess").alias("peak"))
    strength = when(col("peak") >= 1, col("excess")).otherwise(uses)
    weight = (WEIGHT_SCALE * log1p(strength * col("focus"))).alias("weight")
    weighed = dimension_join(focused, peaks, ["ticker"]).select(
        "ticker", "word", weight
    )
    return weighed.filter(col("weight") > 0)


def _build_feature_vectors(weights: DataFrame) -> DataFrame:
    """Per ticker, the `features`: its weights summed by hash bucket."""
    bucket = pmod(F.hash("word"), lit(HASH_BUCKETS)).alias("bucket")
    cells = weights.groupBy("ticker", bucket).agg(F.sum("weight").alias("weight"))
    listed = cells.groupBy("ticker").agg(
        sort_array(collect_list(struct("bucket", "weight"))).alias("cells")
    )
    features = _sparse_vector(col("cells.bucket"), col("cells.weight"))
    return listed.select("ticker", features.alias("features"))


def _sparse_vector(indices: Column, values: Column) -> Column:
    """SQL has no constructor for MLlib vectors, but its JSON reader makes one from their fields."""
    fields = {
        "type": lit(0),
        "size": lit(HASH_BUCKETS),
        "indices": indices,
        "values": values,
    }
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def _top_weighted_words(weights: DataFrame, key: str, name: str) -> DataFrame:
    top = top_per_group(
        weights, [key], [desc("weight"), "word"], NUM_TOP_WORDS, "place"
    )
    in_order = sort_array(collect_list(struct("place", "word"))).word
    return top.groupBy(key).agg(in_order.alias(name))
