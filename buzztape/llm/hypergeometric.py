"""Randomly allocate exact quotas to shards using only Spark SQL expressions.

If all blocks were randomly shuffled and split in two, the per-source counts in the first half would
follow the multivariate hypergeometric distribution. Sampling those counts and recursing into each
half gives every shard the source mix of a global shuffle without moving any blocks.

Sampling across many sources is also hierarchical: first across groups of sources, then within each
group. The distribution is the same, and row size does not grow with the number of sources or shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from buzztape.functions.evaluation import let
from buzztape.llm.documents import deterministic_uniform
from buzztape.llm.runtime import materialize

# Outcomes beyond this many standard deviations have probabilities below double precision.
DEVIATIONS = 10

# Maximum number of sources, or source groups, sampled within one row.
FAN_OUT = 64

SHUFFLE_ROUNDS = 64

# A tree node covers `width` consecutive shards starting at `shard`.
_NODE_KEYS = ["shard", "width"]


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement.

    `total` is the population size and `successes` is its number of successes. A single pass derives
    each outcome's weight from the previous one and runs weighted reservoir sampling with a reservoir
    of size one. The result is deterministic given the arguments.
    """
    population = greatest(total, lit(1))
    mean = draws * (successes / population)
    stddev = sqrt(mean * (1 - successes / population) * (1 - draws / population))
    margin = DEVIATIONS * (stddev + 1)
    lower_bound = greatest(lit(0), draws + successes - total, floor(mean - margin))
    upper_bound = least(successes, draws, ceil(mean + margin))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        total_weight = state.mass + state.weight
        is_selected = deterministic_uniform(key, outcome) * total_weight <= state.weight
        pmf_ratio = ((successes - outcome) / (outcome + 1)) * (
            (draws - outcome) / (total - successes - draws + outcome + 1)
        )
        return _struct(
            weight=state.weight * pmf_ratio,
            mass=total_weight,
            chosen=when(is_selected, outcome).otherwise(state.chosen),
        )

    initial_state = _struct(weight=lit(1.0), mass=lit(0.0), chosen=lit(0).cast("long"))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    ).chosen


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a keyed pseudorandom permutation of 0 to `count` - 1.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway, which works for any count.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), count) - position, count)
        should_swap = xxhash64(key, round_number, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each `source_no`'s `quota` across shards so that shard totals differ by at most one.

    Returns `shard`, `source_no`, `first` and `count`. A source's ranges are disjoint and cover its
    quota exactly. Runs one Spark job per tree level.
    """
    ranges = materialize(
        quotas.filter(col("quota") > 0).select(
            lit(0).alias("shard"),
            lit(num_shards).alias("width"),
            col("source_no").alias("member"),
            lit(0).cast("long").alias("first"),
            col("quota").alias("count"),
        ),
        last=zeroifnull(F.max("member")),
    )
    tier_exprs = [_left_counts(seed, 0)]
    while FAN_OUT ** len(tier_exprs) <= ranges.totals["last"]:
        tier_exprs.append(_left_counts(seed, len(tier_exprs)))
    for _ in range((num_shards - 1).bit_length()):
        child_ranges = _with_left_counts(ranges.rows, tier_exprs).select(
            inline(_children())
        )
        parent_ranges = ranges
        ranges = materialize(child_ranges.filter(col("count") > 0))
        parent_ranges.discard()
    return ranges.rows.select(
        "shard", col("member").alias("source_no"), "first", "count"
    )


def _with_left_counts(members: DataFrame, tier_exprs: list[Column]) -> DataFrame:
    """Add `left`, the portion of each `member`'s `count` allocated to its node's left child."""
    left_counts, *higher_tiers = tier_exprs
    sorted_members = sort_array(
        collect_list(struct(*members.drop(*_NODE_KEYS).columns))
    )
    groups = members.groupBy(
        *_NODE_KEYS, floor(col("member") / FAN_OUT).alias("member")
    ).agg(F.sum("count").alias("count"), sorted_members.alias("parts"))
    if higher_tiers:
        allocations = _with_left_counts(groups.drop("parts"), higher_tiers).drop(
            "count"
        )
        groups = groups.join(allocations.hint("merge"), [*_NODE_KEYS, "member"])
    else:
        total = col("count")
        width = col("width")
        left_width = shiftright("width", 1)
        left_total = floor(total / width) * left_width + floor(
            total % width * left_width / width
        )
        groups = groups.withColumn("left", left_total)
    allocated = zip_with(
        "parts", left_counts, lambda part, left: part.withField("left", left)
    )
    return groups.select(*_NODE_KEYS, inline_outer(allocated))


def _left_counts(seed: int, tier: int) -> Column:
    """Split a group's `left` count across its parts with sequential conditional hypergeometric draws."""

    def sample_part(state: Column, part: Column) -> Column:
        key = xxhash64(lit(seed), lit(tier), *_NODE_KEYS, part.member)
        return let(
            sample_hypergeometric(state.total, part["count"], state.wanted, key),
            lambda left_count: _struct(
                total=state.total - part["count"],
                wanted=state.wanted - left_count,
                lefts=concat(state.lefts, array(left_count)),
            ),
        )

    initial_state = _struct(
        total=col("count"), wanted=col("left"), lefts=array().cast("array<long>")
    )
    return aggregate("parts", initial_state, sample_part).lefts


def _children() -> Column:
    shard, member, first, left = map(col, ("shard", "member", "first", "left"))
    left_width = shiftright("width", 1)
    return array(
        _struct(shard=shard, width=left_width, member=member, first=first, count=left),
        _struct(
            shard=shard + left_width,
            width=col("width") - left_width,
            member=member,
            first=first + left,
            count=col("count") - left,
        ),
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
