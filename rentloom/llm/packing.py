"""Pack documents into training sequences that each match the target source mixture.

The documents of each source form a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1995).
In each round a queue is credited its share of one window, emits as many whole tokens as its credit allows, and
carries the remainder over. The output stream is split into windows, so only the last one needs padding.

Because documents can be split at any token, the deficits after a round can be computed from the round number. A task
therefore needs only a document's queue offset to position its pieces, and the result matches a sequential run
regardless of how the corpus is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rentloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    expand_counts,
)
from rentloom.llm.corpus import iter_batch_slices, make_text_udf
from rentloom.llm.tokens import broadcast_encoder
from rentloom.operators.joins import lookup_join
from rentloom.session import scratch_table

# Credit uses fixed-point integers so that every task computes identical values.
CREDIT_PER_TOKEN = 1 << 16

_SHARE_PRECISION = 10**9
_RANGES_PER_PARTITION = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    shares: Mapping[str, float] | None = None,
    max_queues: int | None = None,
    seed: int = 0,
    windows_per_round: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the ids into pieces of ``window``-token sequences.

    Returns one row per piece: ``doc_id``, ``source``, ``doc_tokens``, ``start`` within the document, ``length``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit integers.

    ``shares`` sets the target proportion of tokens per ``source``, and the remainder goes to one catch-all queue for
    other sources; each of these queues gets at least one token per round. By default the targets are the corpus's own
    proportions, and a source allocated less than one token per round waits until it has enough credit. The number of
    queues is then capped at the tokens per round, or at ``max_queues`` if lower, and any remaining sources (the
    smallest) share the last queue. Once a queue is exhausted, its share is redistributed among the others. Documents
    within a queue are shuffled using ``seed``.

    Matching the mixture in every sequence splits documents into small pieces. If it only needs to hold per training
    batch, set ``windows_per_round`` to the sequences per batch, which lengthens each queue's turn by that factor.

    A null or empty text encodes to just ``end_id``, and a null source goes to the catch-all queue. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    round_size = window * windows_per_round
    if len(shares or ()) >= round_size:
        raise ValueError("A round needs room for a token of every queue.")
    encoded, id_type = _tokenize_documents(docs, tokenizer_file, end_id, seed)
    max_sources = min(max_queues or round_size, round_size) - 1
    sources = (
        sorted(shares, key=shares.get, reverse=True)
        if shares
        else _get_largest_sources(encoded, max_sources)
    )
    queued = encoded.select(
        "row", "rank", "doc_tokens", _queue_index(sources).alias("queue")
    )
    queue_offsets, tokens_by_queue = _compute_queue_offsets(queued)

    totals = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    weights = totals
    if shares:
        weights = [
            round(share * _SHARE_PRECISION)
            for share in (*map(shares.get, sources), 1 - sum(shares.values()))
        ]
    scheduler = DeficitRoundRobin(
        totals, weights, round_size, least=CREDIT_PER_TOKEN if shares else 1
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["ids"]):
                yield _pieces(batch[batch_slice], scheduler, window, id_type)

    doc_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in encoded.select("doc_id", "source", "doc_tokens").dtypes
    )
    schema = f"{doc_schema}, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
    return lookup_join(encoded, queue_offsets, ["row"], ["row"], "inner").mapInArrow(
        split_documents, schema
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    piece_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(piece_ids, lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )
    padded = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def allocate_quanta(
    weights: Mapping[int, int], round_size: int, least: int = CREDIT_PER_TOKEN
) -> dict[int, int]:
    """Allocate exactly one round's credit across queues by weight, with a minimum of ``least`` per queue."""
    weights = {queue: max(weight, 1) for queue, weight in weights.items()}
    remaining_credit = round_size * CREDIT_PER_TOKEN
    remaining_weight = sum(weights.values())
    quanta = {}
    for queue in sorted(weights, key=weights.get):
        quanta[queue] = max(
            least, remaining_credit * weights[queue] // remaining_weight
        )
        remaining_credit -= quanta[queue]
        remaining_weight -= weights[queue]
    return quanta


class DeficitRoundRobin:
    """Closed-form deficit round-robin scheduler for queues of known lengths.

    The quanta change only when a queue is exhausted, so there are at most as many phases as queues. A phase is
    defined by its first round, each queue's cumulative credit at that point, and the quanta.
    """

    def __init__(
        self,
        totals: Sequence[int],
        weights: Sequence[int],
        round_size: int,
        least: int = CREDIT_PER_TOKEN,
    ):
        self._totals = np.array(totals, np.int64)
        required_credit = self._totals * CREDIT_PER_TOKEN
        first_rounds = [0]
        credits = [np.zeros_like(required_credit)]
        phase_quanta = []
        while len(active := np.flatnonzero(credits[-1] < required_credit)):
            quanta = allocate_quanta(
                {queue: weights[queue] for queue in active.tolist()}, round_size, least
            )
            phase_quanta.append(
                np.array([quanta.get(queue, 0) for queue in range(len(totals))])
            )
            num_rounds = (
                -((credits[-1] - required_credit)[active] // phase_quanta[-1][active])
            ).min()
            first_rounds.append(first_rounds[-1] + num_rounds)
            credits.append(credits[-1] + num_rounds * phase_quanta[-1])
        self._first_rounds = np.array(first_rounds)
        self._credits = np.array(credits)
        self._quanta = np.array([*phase_quanta, np.zeros_like(required_credit)])

    def served(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before the given round."""
        phases = np.searchsorted(self._first_rounds, rounds, "right") - 1
        credit = (
            self._credits[phases, queues]
            + (rounds - self._first_rounds[phases]) * self._quanta[phases, queues]
        )
        return np.minimum(credit // CREDIT_PER_TOKEN, self._totals[queues])

    def round_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the round in which each queue emits the token at the given offset."""
        required_credit = (offsets + 1) * CREDIT_PER_TOKEN
        phases = np.empty_like(required_credit)
        for queue in np.unique(queues):
            in_queue = queues == queue
            phases[in_queue] = (
                np.searchsorted(self._credits[:, queue], required_credit[in_queue]) - 1
            )
        return (
            self._first_rounds[phases]
            + (required_credit - 1 - self._credits[phases, queues])
            // self._quanta[phases, queues]
        )

    def turns(
        self, queues: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every (document index, round) pair in which the document emits tokens, as two parallel arrays."""
        first_rounds = self.round_of(queues, offsets)
        num_rounds = self.round_of(queues, offsets + sizes - 1) - first_rounds + 1
        doc_idx, step = expand_counts(np.minimum(num_rounds, sizes))
        queue = queues[doc_idx]
        rounds = first_rounds[doc_idx] + step
        # If a document spans more rounds than it has tokens, enumerate its tokens instead of its rounds.
        is_sparse = (num_rounds > sizes)[doc_idx]
        rounds[is_sparse] = self.round_of(
            queue[is_sparse], (offsets[doc_idx] + step)[is_sparse]
        )
        is_new = (step == 0) | (np.diff(rounds, prepend=0) > 0)
        is_turn = is_new & (self.served(queue, rounds) < self.served(queue, rounds + 1))
        return doc_idx[is_turn], rounds[is_turn]

    def turn_start(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the output stream offset at which each queue's turn starts in the given round."""
        return sum(
            self.served(other, rounds + (other < queues))
            for other in range(len(self._totals))
        )


def _tokenize_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, seed: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize once into a scratch table, using the narrowest id dtype that fits the vocabulary and ``end_id``."""
    encoder = broadcast_encoder(docs, tokenizer_file, with_ids=True)
    id_type = np.promote_types(encoder.value.id_type, np.min_scalar_type(end_id))

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.value.encode(texts)
        return to_binary_array(
            offsets + np.arange(len(offsets)),
            np.insert(ids.astype(id_type), offsets[1:], end_id),
        )

    encoded = docs.select(
        "doc_id",
        "source",
        make_text_udf(docs.sparkSession, encode, "binary")("text").alias("ids"),
    )
    metadata_cols = {
        "row": monotonically_increasing_id(),
        "rank": xxhash64(lit(seed), "doc_id", "source", "ids"),
        "doc_tokens": (octet_length("ids") / id_type.itemsize).cast("bigint"),
    }
    return scratch_table(encoded.withColumns(metadata_cols)), id_type


def _get_largest_sources(encoded: DataFrame, limit: int) -> list[str]:
    """Return the top ``limit`` sources by token count."""
    sizes = (
        encoded.where(col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return [row.source for row in sizes.orderBy(desc("tokens"), "source").take(limit)]


def _queue_index(sources: Sequence[str]) -> Column:
    """Return the index of each row's source in ``sources``, or ``len(sources)`` if it is not listed."""
    position = array_position(lit(list(sources)), col("source"))
    return when(position > 0, position - 1).otherwise(len(sources)).cast("int")


def _compute_queue_offsets(queued: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Return the ``queue`` and token offset (``place``) of each ``row``, and the total tokens per queue.

    The prefix sum is split into many buckets to avoid skew: a source with a third of the corpus still uses all tasks.
    """
    num_buckets = _RANGES_PER_PARTITION * int(
        queued.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    queued = queued.withColumn("stretch", pmod("rank", lit(num_buckets)))

    def sum_preceding_tokens(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window_spec = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("doc_tokens").over(window_spec) - col("doc_tokens")

    bucket_keys = ["queue", "stretch"]
    bucket_sizes = queued.groupBy(*bucket_keys).agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    starts = bucket_sizes.select(
        *bucket_keys,
        sum_preceding_tokens(["queue"], ["stretch"]).alias("stretch_start"),
    )
    offset = col("stretch_start") + sum_preceding_tokens(bucket_keys, ["rank", "row"])
    queue_offsets = scratch_table(
        queued.join(starts, bucket_keys).select("row", "queue", offset.alias("place"))
    )
    return queue_offsets, dict(queued.groupBy("queue").sum("doc_tokens").collect())


def _pieces(
    docs: pa.RecordBatch, scheduler: DeficitRoundRobin, window: int, id_type: np.dtype
) -> pa.RecordBatch:
    """Split documents at the end of each queue turn, and again where a turn crosses a window boundary."""
    queues, offsets, sizes = (
        docs[name].to_numpy() for name in ("queue", "place", "doc_tokens")
    )
    doc_idx, rounds = scheduler.turns(queues, offsets, sizes)
    queue = queues[doc_idx]
    tokens_served = scheduler.served(queue, rounds)
    queue_start = np.maximum(tokens_served, offsets[doc_idx])
    length = (
        np.minimum(scheduler.served(queue, rounds + 1), (offsets + sizes)[doc_idx])
        - queue_start
    )
    stream_start = scheduler.turn_start(queue, rounds) + queue_start - tokens_served

    turn_idx, window_idx = expand_counts(
        (stream_start % window + length - 1) // window + 1
    )
    sequence_id = stream_start[turn_idx] // window + window_idx
    piece_start = np.maximum(stream_start[turn_idx], sequence_id * window)
    piece_length = (
        np.minimum((stream_start + length)[turn_idx], (sequence_id + 1) * window)
        - piece_start
    )
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_idx[turn_idx])
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": (queue_start - offsets[doc_idx] - stream_start)[turn_idx]
            + piece_start,
            "length": piece_length,
            "sequence_id": sequence_id,
            "offset": piece_start % window,
            "ids": to_binary_array(
                lengths_to_offsets(piece_length),
                flatten_bytes(docs["ids"])[0].view(id_type).astype("<u4"),
            ),
        }
    )
