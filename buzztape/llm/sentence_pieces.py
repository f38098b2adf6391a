"""SentencePiece encoding (using a parallel max-plus scan) and decoding.

Long texts are split into chunks at fixed offsets, regardless of piece boundaries. Each chunk yields
a transfer matrix of best path weights between the states at its two boundaries. The matrices are
multiplied in groups, the best states are resolved between groups and then within each group, and
each chunk is backtraced independently. The ids match those from encoding the whole text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    flatten,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from buzztape.llm.max_plus import TransferMatrix, viterbi_decode, multiply
from buzztape.llm.piece_lattice import START, Lattice
from buzztape.llm.piece_vocabulary import Vocabulary
from buzztape.llm.runtime import materialize, read_tokenizer_file, with_arrow_columns

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 15

# Two levels with this fan-out cover Spark's maximum string length.
CHUNKS_PER_GROUP = 256

_IDS_SCHEMA = pa.schema({"token_ids": pa.list_(pa.int32())})
_TEXT_SCHEMA = pa.schema({"text": pa.string()})
_CHUNK_TYPE = pa.struct({"text": pa.string(), "start": pa.int32(), "stop": pa.int32()})
_BOUNDS_TYPE = pa.struct({"entry": pa.int32(), "leaving": pa.int32()})
_MATRIX_SCHEMA = pa.schema(
    {"matrix": pa.list_(pa.struct([*_BOUNDS_TYPE, ("weight", pa.float64())]))}
)


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    chunks_per_group: int = CHUNKS_PER_GROUP,
    spell_back: bool = False,
) -> DataFrame:
    """Replace `text` with `token_ids`. Only texts longer than one chunk are shuffled.

    Null text gives null ids, and empty text an empty list. Each input row gives one output row,
    regardless of duplicates or other column values; an existing `token_ids` column is replaced. BPE
    ties resolve to the leftmost merge, as in SentencePiece. Empty input returns no rows.

    With `spell_back`, also return `text` as `decode` would, without a second round trip to Python.
    """
    lattice = Lattice(read_tokenizer_file(model_path, DEFAULT_MODEL))
    if chunk_chars <= lattice.vocabulary.longest:
        raise ValueError("A chunk must be longer than the model's longest piece.")
    model = docs.sparkSession.sparkContext.broadcast(lattice)

    def encode_unchunked(texts: pa.Array) -> list:
        vocabulary = model.value.vocabulary
        ids = model.value.encode(vocabulary.normalise(texts))
        ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
        return [ids, vocabulary.decode(ids) if spell_back else [None] * len(ids)]

    passthrough = struct("*").withField("token_ids", lit(0)).dropFields("text")
    rows = docs.select("text", passthrough.alias("others"))
    is_long = coalesce(length("text"), lit(0)) > chunk_chars
    # Single-chunk texts have no boundary states to resolve, so encode them without a shuffle.
    short_docs = with_arrow_columns(
        rows.filter(~is_long),
        encode_unchunked,
        ["text"],
        pa.schema([*_IDS_SCHEMA, *_TEXT_SCHEMA]),
    )

    chunks = materialize(
        _split_into_chunks(rows.filter(is_long), model, chunk_chars)
    ).rows
    chunks_with_states = chunks.join(
        _scan(_compute_transfer_matrices(chunks, model), chunks_per_group),
        ["row", "chunk"],
    )
    long_docs = (
        _backtrace(chunks_with_states, model)
        .groupBy("row")
        .agg(
            first("others", ignorenulls=True).alias("others"),
            flatten(_collect_ordered("chunk", "token_ids")).alias("token_ids"),
        )
    )
    long_docs = decode(long_docs, model_path) if spell_back else long_docs
    all_docs = short_docs.unionByName(long_docs.drop("row"), allowMissingColumns=True)
    encoded = col("others").withField("token_ids", col("token_ids")).alias("encoded")
    return all_docs.select(encoded, "text").select(
        "encoded.*", *(["text"] if spell_back else [])
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add or replace `text` by decoding `token_ids`. A null id list gives null text.

    The result is the model's normalised text, with the word boundary marker U+2581 as a space.
    Out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 as U+FFFD.
    """
    vocabulary = Vocabulary(read_tokenizer_file(model_path, DEFAULT_MODEL))
    model = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> list:
        return [model.value.decode(ids)]

    return with_arrow_columns(encoded, decode_batch, ["token_ids"], _TEXT_SCHEMA)


def _split_into_chunks(
    docs: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame:
    """Split texts into overlapping chunks, one per row. The first holds the passthrough columns.

    The `row` ids are nondeterministic, so the result must be materialized before it is reused.
    """

    def iter_chunks(text: str, overlap: int) -> Iterator[tuple[str, int, int]]:
        for start in range(0, len(text) or 1, chunk_chars):
            offset = max(0, start - overlap)
            stop = min(len(text), start + chunk_chars)
            yield text[offset : stop + overlap], start - offset, stop - offset

    def split_texts(texts: pa.Array) -> list:
        vocabulary = model.value.vocabulary
        return [
            [
                list(iter_chunks(text, vocabulary.longest))
                for text in vocabulary.normalise(texts)
            ]
        ]

    docs_with_ids = docs.withColumn("row", monotonically_increasing_id())
    chunked_docs = with_arrow_columns(
        docs_with_ids,
        split_texts,
        ["text"],
        pa.schema({"chunks": pa.list_(_CHUNK_TYPE)}),
    )
    chunks = chunked_docs.select(
        "row", "others", posexplode("chunks").alias("chunk", "part")
    )
    passthrough = when(col("chunk") == 0, col("others")).alias("others")
    return chunks.select("row", "chunk", passthrough, "part.*")


def _compute_transfer_matrices(chunks: DataFrame, model: Broadcast) -> DataFrame:
    def compute_matrices(*columns: pa.Array) -> list:
        matrices = map(model.value.transfer, *(c.to_pylist() for c in columns))
        return [list(map(_matrix_to_cells, matrices))]

    repartitioned = chunks.repartition("row", "chunk")
    matrices = with_arrow_columns(
        repartitioned, compute_matrices, ["text", "start", "stop"], _MATRIX_SCHEMA
    )
    return materialize(matrices.select("row", "chunk", "matrix")).rows


def _scan(chunks: DataFrame, chunks_per_group: int) -> DataFrame:
    """Find each chunk's `entry` and `leaving` states on the best path through its text."""

    def multiply_matrices(matrix_lists: pa.Array) -> list:
        return [
            [
                _matrix_to_cells(reduce(multiply, map(_cells_to_matrix, cells)))
                for cells in matrix_lists.to_pylist()
            ]
        ]

    groups = chunks.groupBy(
        "row", floor(col("chunk") / chunks_per_group).alias("group")
    ).agg(_collect_ordered("chunk", "matrix").alias("matrices"))
    doc_matrices = (
        with_arrow_columns(groups, multiply_matrices, ["matrices"], _MATRIX_SCHEMA)
        .groupBy("row")
        .agg(_collect_ordered("group", "matrix").alias("matrices"))
        .withColumns({"entry": lit(START), "leaving": lit(None).cast("int")})
    )
    group_states = _resolve_boundary_states(doc_matrices).select(
        "row", col("place").alias("group"), "bounds.*"
    )
    chunk_states = _resolve_boundary_states(groups.join(group_states, ["row", "group"]))
    chunk_index = (col("group") * chunks_per_group + col("place")).cast("int")
    return chunk_states.select("row", chunk_index.alias("chunk"), "bounds.*")


def _resolve_boundary_states(nodes: DataFrame) -> DataFrame:
    """Return each matrix's index (`place`) and best-path `bounds`, given its node's boundary states."""

    def decode_bounds(
        matrices: list, entry_state: int, exit_state: int | None
    ) -> list[tuple[int, int]]:
        return list(
            pairwise(
                viterbi_decode(
                    list(map(_cells_to_matrix, matrices)), entry_state, exit_state
                )
            )
        )

    def decode_paths(*columns: pa.Array) -> list:
        return [list(map(decode_bounds, *(column.to_pylist() for column in columns)))]

    schema = pa.schema({"route": pa.list_(_BOUNDS_TYPE)})
    best_paths = with_arrow_columns(
        nodes, decode_paths, ["matrices", "entry", "leaving"], schema
    )
    return best_paths.select("*", posexplode("route").alias("place", "bounds"))


def _backtrace(chunks: DataFrame, model: Broadcast) -> DataFrame:
    def backtrace(*columns: pa.Array) -> list:
        lattice = model.value
        return [
            lattice.encode(
                list(map(lattice.between, *(c.to_pylist() for c in columns)))
            )
        ]

    return with_arrow_columns(
        chunks, backtrace, ["text", "start", "stop", "entry", "leaving"], _IDS_SCHEMA
    )


def _collect_ordered(order: str, value: str) -> Column:
    return sort_array(collect_list(struct(order, value)))[value]


def _matrix_to_cells(matrix: TransferMatrix) -> list[tuple[int, int, float]]:
    return [(*states, weight) for states, weight in matrix.items()]


def _cells_to_matrix(cells: list[dict]) -> TransferMatrix:
    return {(cell["entry"], cell["leaving"]): cell["weight"] for cell in cells}
