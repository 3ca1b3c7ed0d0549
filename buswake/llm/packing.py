"""Best-fit bin packing: fill training sequences without splitting any document that fits into one.

Best-fit decreasing depends only on lengths, and pieces of equal length are interchangeable. The packing is
therefore planned from a length histogram, whose size is independent of the corpus size, and each piece is
assigned a position by its rank among pieces of the same length. The result matches a single sequential run
over all pieces, with none of the efficiency loss of packing each partition separately.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from buswake.llm.ragged import Ragged, lengths_to_offsets, rebatch_by_text_size
from buswake.llm.tokens import TextEncoder
from buswake.llm.words import select_id_and_text, map_texts
from buswake.operators.joins import with_join_hint
from buswake.session import (
    repartition_if_small,
    get_target_parallelism,
    stage_to_parquet,
)

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``token_ids``. Null or empty text produces one piece containing only the EOS token. Each row is a separate
    document, even if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    encoder = TextEncoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            token_ids = encoder.encode(batch["text"], eos_id)
            piece_counts = -(-token_ids.lengths // capacity)
            pieces = Ragged(
                np.repeat(token_ids.lengths, piece_counts),
                lengths_to_offsets(piece_counts),
            )
            starts = pieces.places * capacity
            lengths = np.minimum(pieces.values - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.owners),
                    "piece": pieces.places.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "token_ids": Ragged(
                        token_ids.values, lengths_to_offsets(lengths)
                    ).to_binary(),
                }
            )

    return map_texts(
        repartition_if_small(select_id_and_text(docs)),
        tokenize_and_split,
        _PIECE_SCHEMA,
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, so that sequences are contiguous from 0.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Ties in length are broken by a hash of ``doc_id`` and ``piece``, and duplicate
    rows are placed separately. Both outputs are null if the length is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    staged = stage_to_parquet(pieces.drop("sequence_id", "offset"), "pieces")
    hashable_cols = [
        staged[i]
        for i, (_, dtype) in enumerate(staged.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    keyed_pieces = staged.select(
        struct("*").alias("row"),
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("long")
        .alias("length"),
        xxhash64("doc_id", "piece").alias("lot"),
        xxhash64(*hashable_cols).alias("content"),
    )
    plan = plan_packing(
        dict(keyed_pieces.where("length > 0").groupBy("length").count().collect()),
        capacity,
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = spark.createDataFrame(pa.table(dict(zip(Placement._fields, columns))))
    join_condition = expr(
        "length = piece_length AND rank >= first_rank AND rank < first_rank + pieces"
    )
    return (
        _rank_within_length(keyed_pieces)
        .join(with_join_hint(placements, len(plan)), join_condition, "left")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "used + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id`` with ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (so_far, ids) -> concat(so_far, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Rank rows from 0 within each length. The key is salted because full-length pieces cause heavy skew."""
    salted = df.withColumn(
        "share", pmod("lot", lit(get_target_parallelism(df.sparkSession)))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    rank_offsets = (
        salted.groupBy("length", "share")
        .count()
        .withColumn("earlier", running_total - col("count"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "share").orderBy("lot", "content")
    )
    return salted.join(rank_offsets, ["length", "share"]).withColumn(
        "rank", col("earlier") + local_rank - 1
    )


class Placement(NamedTuple):
    """An assignment of consecutively ranked pieces of one length to consecutive sequences.

    Each sequence already holds ``used`` tokens and receives ``per_sequence`` pieces.
    """

    piece_length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    used: int


class _OpenSequences:
    """Runs of consecutive sequence ids keyed by free space, indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, run: range) -> None:
        if free_space and run:
            self._runs[free_space].append(run)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a run with the least free space that still fits ``length``, in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        run = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, run

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a best-fit decreasing packing plan from a histogram of piece lengths.

    The best-fit sequence remains the best fit until it cannot hold another piece of the same length, so each
    step fills a whole run of equally full sequences. Each length adds at most three runs, so the plan size is
    bounded by ``capacity`` alone.
    """
    open_sequences = _OpenSequences(capacity)
    n_sequences = 0
    plan = []
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while n_remaining := histogram[length] - n_placed:
            if best_fit := open_sequences.take_tightest(length):
                free_space, run = best_fit
            else:
                free_space = capacity
                run = range(
                    n_sequences, n_sequences - (-n_remaining // (capacity // length))
                )
                n_sequences = run.stop
            per_sequence = min(free_space // length, n_remaining)
            filled = run[: n_remaining // per_sequence]
            plan.append(
                Placement(
                    length,
                    n_placed,
                    per_sequence * len(filled),
                    per_sequence,
                    filled.start,
                    capacity - free_space,
                )
            )
            n_placed += per_sequence * len(filled)
            open_sequences.add(free_space - per_sequence * length, filled)
            open_sequences.add(free_space, run[len(filled) :])
    return plan
