"""Sparse transfer matrices in the (max, +) semiring."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

# Maps (entry state, exit state) to the maximum path weight. Missing pairs are unreachable.
TransferMatrix = dict[tuple[int, int], float]


def multiply(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Return the max-plus product, which is the transfer matrix of two consecutive segments."""
    right_by_entry = defaultdict(list)
    for (mid_state, exit_state), weight in right.items():
        right_by_entry[mid_state].append((exit_state, weight))
    product: TransferMatrix = {}
    for (entry_state, mid_state), weight in left.items():
        for exit_state, right_weight in right_by_entry[mid_state]:
            product[entry_state, exit_state] = max(
                product.get((entry_state, exit_state), -math.inf), weight + right_weight
            )
    return product


def viterbi_decode(
    transfers: Sequence[TransferMatrix], start_state: int, end_state: int | None
) -> list[int]:
    """Return the state at each boundary on the best path from `start_state` to `end_state`.

    If `end_state` is None, the path may end in any state.
    """
    prefix_products = list(
        accumulate(transfers, multiply, initial={(start_state, start_state): 0.0})
    )
    states = [
        (
            max(prefix_products[-1], key=prefix_products[-1].get)[1]
            if end_state is None
            else end_state
        )
    ]
    for prefix, transfer in zip(prefix_products[-2::-1], transfers[::-1]):
        candidates = [
            (prefix[start_state, entry_state] + weight, entry_state)
            for (entry_state, exit_state), weight in transfer.items()
            if exit_state == states[-1] and (start_state, entry_state) in prefix
        ]
        states.append(max(candidates)[1])
    return states[::-1]
