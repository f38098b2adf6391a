"""One range shard of a prefix trie, represented as a sorted matrix of turn ids.

Each row is a conversation segment. Column 0 identifies the prefix before the segment, and the
remaining columns hold its turns, padded with 0. After sorting, a node is a run of rows that share
the same prefix up to the node's column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzztape.llm.runtime import concat_utf8_bytes, list_array

ID_BYTES = 16

# A conversation segment's contribution to the node at which the segment is rooted.
CONTRIBUTIONS_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "base", "children", "forks", "saved"], pa.int64())
)

# A node's partial aggregate within one shard. `edge` is the node's key if it may span shards, and
# `parent_edge` is the same for its parent. A `joint` repeats the last node of an earlier segment.
PARTIAL_NODES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["conv_id", "depth", "parent_conv_id", "n_convs"], pa.int64()),
        **dict.fromkeys(["children", "forks", "saved"], pa.int64()),
        "joint": pa.bool_(),
        "edge": pa.binary(),
        "parent_edge": pa.binary(),
        "ending_ids": pa.list_(pa.int64()),
    }
)


class TurnMatrix:
    """A shard's segments and their contributions to the nodes on their paths.

    The shard includes the previous shard's last path as a row with a null conv_id. As a result,
    `opens` is true only in a node's globally first row, and all sums are additive across shards.
    """

    def __init__(self, shard: pa.Table) -> None:
        ids = _padded_ids(shard["path"].combine_chunks())
        conv_ids = shard["conv_id"].fill_null(0).to_numpy()
        is_local = shard["conv_id"].is_valid().to_numpy()
        order = np.lexsort([conv_ids, is_local, *ids.T[::-1]])
        ids, is_local = ids[order], is_local[order]
        prev_ids = np.concatenate([np.zeros_like(ids[:1]), ids[:-1]])[is_local]
        ids = ids[is_local]

        self.rows = shard.take(order[is_local]).combine_chunks()
        self.present = ids > 0
        self.changed = np.logical_or.accumulate(ids != prev_ids, axis=1)
        self.opens = self.changed & self.present
        # A row that starts a sibling of an existing child adds one leaf to the trie.
        self.forks = ~self.changed & _shift_columns_left(self.opens & (prev_ids > 0))
        self.saved = np.zeros(ids.shape, np.int64)
        self.saved[:, 1:][self.present[:, 1:]] = pc.list_flatten(
            self.rows["sizes"]
        ).to_numpy()
        self.saved[self.opens] = 0

    def shares(self) -> pa.Table:
        """Return one CONTRIBUTIONS_SCHEMA row per segment."""
        sums = (
            self.opens[:, 1].astype(np.int64),
            self.forks.sum(axis=1),
            self.saved.sum(axis=1),
        )
        return pa.table(
            [self.rows["conv_id"], self.rows["base"], *sums],
            schema=CONTRIBUTIONS_SCHEMA,
        )

    def node_parts(self, max_turns: int) -> pa.Table:
        """Return one PARTIAL_NODES_SCHEMA row per node.

        Input rows must include the contributions of their later segments. The matrix is flattened
        in column-major order so that a single `reduceat` aggregates the runs at every depth. A
        conversation ends in the segment that has fewer than `max_turns` turns.
        """
        height, width = self.present.shape
        is_run_start = self.changed.copy()
        is_run_start[0] = True
        run_starts = np.flatnonzero(is_run_start.T)
        column, row = np.divmod(run_starts, height)
        run_lengths = np.diff(run_starts, append=is_run_start.size)

        def get_column(name: str) -> np.ndarray:
            return self.rows[name].fill_null(0).to_numpy()[:, None]

        def reduce_runs(values: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
            flat = np.broadcast_to(values, is_run_start.shape).T.ravel()
            return operation.reduceat(flat, run_starts, dtype=np.int64)

        def sum_subtrees(values: np.ndarray, suffix_totals: np.ndarray) -> np.ndarray:
            return reduce_runs(
                np.cumsum(values[:, ::-1], axis=1)[:, ::-1] + suffix_totals
            )

        is_full = np.arange(width) == max_turns
        is_end = self.present & ~_shift_columns_left(self.present) & ~is_full
        min_conv_ids = reduce_runs(get_column("conv_id"), np.minimum)
        parent_idx = pa.array(
            np.searchsorted(run_starts, run_starts - height, "right") - 1,
            mask=column == 0,
        )
        boundary_keys = self._edge_names(column, row == 0, row + run_lengths == height)
        partial_nodes = {
            "conv_id": min_conv_ids,
            "depth": get_column("base")[row, 0] + column,
            "parent_conv_id": pa.array(min_conv_ids).take(parent_idx),
            "n_convs": run_lengths,
            "children": reduce_runs(
                np.where(
                    is_full, get_column("children"), _shift_columns_left(self.opens)
                )
            ),
            "forks": sum_subtrees(self.forks, get_column("forks")),
            "saved": sum_subtrees(self.saved, get_column("saved")),
            "joint": (column == 0) & (get_column("base")[row, 0] > 0),
            "edge": boundary_keys,
            "parent_edge": boundary_keys.take(parent_idx),
            "ending_ids": list_array(
                get_column("conv_id")[np.nonzero(is_end.T)[1], 0], reduce_runs(is_end)
            ),
        }
        return pa.table(partial_nodes, schema=PARTIAL_NODES_SCHEMA).filter(
            self.present[row, column]
        )

    def _edge_names(
        self, column: np.ndarray, at_start: np.ndarray, at_end: np.ndarray
    ) -> pa.Array:
        """Return the path of each run containing the shard's first or last row, otherwise null."""
        width = self.present.shape[1]
        boundary_paths = (self.rows["path"][index].as_py() for index in (0, -1))
        keys = [
            path[: ID_BYTES * (depth + 1)]
            for path in boundary_paths
            for depth in range(width)
        ]
        return pa.array(keys).take(
            pa.array(column + width * at_end, mask=~(at_start | at_end))
        )


def _padded_ids(paths: pa.Array) -> np.ndarray:
    """Encode digests as 1-based dense ranks in a zero-padded matrix with at least two columns."""
    data, sizes = concat_utf8_bytes(paths)
    buffers = [None, pa.py_buffer(data)]
    digests = pa.Array.from_buffers(pa.binary(ID_BYTES), len(data) // ID_BYTES, buffers)
    lengths = sizes // ID_BYTES
    is_present = np.arange(lengths.max(initial=2)) < lengths[:, None]
    ids = np.zeros(is_present.shape, np.int32)
    ids[is_present] = pc.rank(digests, tiebreaker="dense").to_numpy()
    return ids


def _shift_columns_left(mask: np.ndarray) -> np.ndarray:
    return np.pad(mask[:, 1:], [(0, 0), (0, 1)])
