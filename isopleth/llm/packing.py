"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a token queue, and the queues are scheduled by deficit round-robin (Shreedhar and Varghese, 1996):
in each round a queue is credited its share of a window, emits as many whole tokens as its credit covers, and
carries the remainder forward as its deficit. The resulting token stream is split into windows.

A queue's credit after any number of rounds has a closed form, so each document's rounds can be computed
independently. Documents are split and shuffled by chunk, a range of consecutive rounds (the ``stretch`` column), and
each chunk starts from the same deficits as in a sequential run. Queues are stored as table rows, so there is no limit
on their number.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from isopleth.functions import map_lookup
from isopleth.llm.arrays import (
    binary_column,
    flat,
    lengths_to_offsets,
    chunk_ranges,
    concat_ranges,
    slice_batches,
)
from isopleth.llm.documents import select_texts
from isopleth.llm.exchange import checkpoint_table
from isopleth.llm.row_keys import join_decisions, row_key
from isopleth.llm.tokens import ENCODE_BYTES, SharedTokenizer
from isopleth.scratch import materialize_lookup
from isopleth.session import repartition_for_parallelism, get_shuffle_partitions

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "source string"
)
# Credit is stored in fixed point, in units of 1/65536 of a token.
_CREDIT_BITS = 16
_SLICE_BYTES = 2 * 2**20
_STRETCH_TOKENS = 2**19
_STRETCHES_PER_TASK = 64
_STRETCHES_PER_BAND = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    window: int = 1024,
    shares: Mapping[str, float] | None = None,
    turn_tokens: int = 1,
) -> DataFrame:
    """Tokenize documents, append the EOS token to each, and pack them as pieces of ``window``-token sequences.

    Returns one row per piece with ``doc_id``, ``start`` (position in the document), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (position in the sequence) and ``source``.
    Every token belongs to exactly one piece, and only the last sequence can be incomplete.

    ``shares`` sets the fraction of each window for the listed sources; the others split the remainder in proportion to
    their size. An exhausted source's share is redistributed to the remaining ones. Without ``shares``, every window
    follows the source distribution of the corpus. Each source, including null, has its own queue. A queue accumulates
    credit until it can emit a multiple of ``turn_tokens``: longer turns produce longer pieces, and leave a source up
    to one turn ahead of or behind its share.

    Documents in a queue are ordered by a hash of id and length, so the result does not depend on the partitioning. A
    null or empty text yields only the EOS token, and a long text spans multiple sequences. Rows with a null or
    duplicate id are packed normally, with ties broken by token content. Other columns are ignored. Empty input
    produces no pieces.
    """
    shares, spark = dict(shares or {}), docs.sparkSession
    if (
        min(window, turn_tokens) < 1
        or not all(share > 0 for share in shares.values())
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "Window and turn must be positive, and so must the shares, which may add up to at most 1."
        )
    texts = select_texts(docs, "CAST(source AS string) AS source").withColumn(
        "text", make_valid_utf8("text")
    )
    schema = "doc_id bigint, source string, doc_tokens bigint, ids binary"
    helper_cols = {"number": monotonically_increasing_id(), "content": xxhash64("ids")}
    encoded = checkpoint_table(
        texts.mapInArrow(partial(_encode, tokenizer), schema).withColumns(helper_cols),
        "tokens",
    )
    encoded = encoded.select("*", row_key(encoded, col("number"), lit(0)))

    queued = checkpoint_table(_assign_queues(encoded, list(shares)), "queued")
    tokens_by_account = dict(queued.groupBy("account").sum("length").collect())
    sizes = np.array(
        [tokens_by_account.get(account, 0) for account in range(len(shares) + 1)]
    )
    # If the explicit shares sum to 1, a near-zero weight defers the other sources until the listed ones are exhausted.
    explicit_weights = np.array([*shares.values()]) * (sizes[:-1] > 0)
    schedule = RoundRobin(
        sizes,
        np.append(explicit_weights, max(1 - explicit_weights.sum(), 1e-12)),
        window,
    )
    queues_of = partial(Queues, schedule, turn_tokens)
    rounds = max(
        min(_STRETCH_TOKENS, int(sizes.sum()) // (4 * get_shuffle_partitions(spark)))
        // window,
        1,
    )

    chunk_sizes = queued.mapInArrow(
        partial(_count_chunk_tokens, queues_of, rounds), "stretch bigint, length bigint"
    )
    chunk_sizes = checkpoint_table(
        chunk_sizes.groupBy("stretch").agg(F.sum("length").alias("length")), "stretches"
    )
    banded = chunk_sizes.selectExpr(
        "*", "0 AS queue", f"stretch div {_STRETCHES_PER_BAND} AS band"
    )
    chunk_offsets = _with_queue_start(banded, "stretch").select(
        "stretch", "queue_start"
    )

    queued_docs = join_decisions(encoded.drop(*helper_cols), queued).selectExpr(
        "* EXCEPT (row_key)", "0L start", "0L stretch"
    )
    parts = queued_docs.mapInArrow(
        partial(_split_into_chunks, queues_of, rounds, tokenizer.id_type),
        queued_docs.schema.toNullable(),
    )
    min_partitions = schedule.rounds // rounds // _STRETCHES_PER_TASK
    parts, chunk_offsets = (
        repartition_for_parallelism(df, "stretch", at_least=min_partitions).groupBy(
            "stretch"
        )
        for df in (parts, chunk_offsets)
    )
    pack_chunk = partial(_pack_chunk, queues_of, window, tokenizer.id_type)
    return parts.cogroup(chunk_offsets).applyInArrow(
        lambda left, right: pack_chunk(left, right), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``offsets`` (piece start positions) and ``ids``.

    A short sequence is padded to ``window`` with id 0, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("sort_array(collect_list(struct(offset, ids))) AS parts"),
    )
    concat_expr = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    padded_expr = f"rpad({concat_expr}, 4 * CAST(if(bit_count(n_tokens) = 1, n_tokens, {window}) AS int), X'00')"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "parts.offset AS offsets", f"{padded_expr} AS ids"
    )


class RoundRobin:
    """Credit schedule for accounts of known size, each credited in proportion to its weight.

    A source with an explicit share has its own account; all others share one, in proportion to their size. The quanta
    change only when an account is exhausted, so one set of credits and quanta per phase describes the whole run.
    """

    def __init__(self, sizes: np.ndarray, weights: np.ndarray, tokens_per_round: int):
        self.sizes = sizes
        target_credit = sizes << _CREDIT_BITS
        phases = []
        first_round = 0
        credit = np.zeros_like(sizes)
        while (is_active := credit < target_credit).any():
            exact_quantum = (
                weights
                * is_active
                / weights[is_active].sum()
                * (tokens_per_round << _CREDIT_BITS)
            )
            quantum = np.maximum(np.rint(exact_quantum).astype(np.int64), is_active)
            phases.append((first_round, credit, quantum))
            rounds = -((credit - target_credit)[is_active] // quantum[is_active]).max()
            first_round = first_round + rounds
            credit = np.minimum(credit + rounds * quantum, target_credit)
        phases.append((first_round, credit, np.zeros_like(sizes)))
        self.first_rounds, self.credits, self.quanta = (
            np.array(column).T for column in zip(*phases)
        )
        self.rounds = int(first_round)

    def credit(self, accounts: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return each account's cumulative credit, in tokens, before the given round."""
        phase = np.searchsorted(self.first_rounds, rounds, "right") - 1
        credit = (
            self.credits[accounts, phase]
            + (rounds - self.first_rounds[phase]) * self.quanta[accounts, phase]
        )
        return np.minimum(credit / 2**_CREDIT_BITS, self.sizes[accounts])

    def round_reaching(self, accounts: np.ndarray, credit: np.ndarray) -> np.ndarray:
        """Return the round in which each account's cumulative credit reaches ``credit`` tokens."""
        target = np.clip(
            np.ceil(credit * 2**_CREDIT_BITS).astype(np.int64),
            1,
            self.credits[accounts, -1],
        )
        phase = sum(credits[accounts] < target for credits in self.credits.T[1:])
        return (
            self.first_rounds[phase]
            + (target - 1 - self.credits[accounts, phase])
            // self.quanta[accounts, phase]
        )


class Queues:
    """Queue state for a batch of ``rows``, where each row covers ``length`` tokens starting at ``queue_start``.

    Queues that share an account start with a deficit of a fraction of a turn, derived from the queue id. This jitter
    keeps small queues of equal size from all being scheduled in the same rounds.
    """

    def __init__(
        self, schedule: RoundRobin, turn_tokens: int, rows: pa.RecordBatch | pa.Table
    ):
        self.schedule, self.turn = schedule, turn_tokens
        columns = ("account", "queue_tokens", "queue_start", "length", "queue")
        self.account, self.size, self.head, length, queue_id = (
            rows[name].to_numpy() for name in columns
        )
        self.tail = self.head + length
        self.deficit = (self.size < schedule.sizes[self.account]) * (
            queue_id % 2**_CREDIT_BITS / 2**_CREDIT_BITS
        )
        self.turns_per_credit = (
            -(-self.size // turn_tokens) / schedule.sizes[self.account]
        )

    def served(self, rows: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens each row's queue emits before the given round: cumulative credit minus deficit."""
        credit = self.schedule.credit(self.account[rows], rounds)
        size = self.size[rows]
        turns = (credit * self.turns_per_credit[rows] + self.deficit[rows]).astype(
            np.int64
        )
        return np.where(
            credit < self.schedule.sizes[self.account[rows]],
            np.minimum(turns * self.turn, size),
            size,
        )

    def round_of(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each row's queue emits the token at the given position."""
        credit = (
            positions // self.turn + 1 - self.deficit[rows]
        ) / self.turns_per_credit[rows]
        rounds = self.schedule.round_reaching(self.account[rows], credit)
        # Correct for floating-point rounding differences between the division above and ``served``.
        while (
            correction := 1 * (self.served(rows, rounds + 1) <= positions)
            - (self.served(rows, rounds) > positions)
        ).any():
            rounds += correction
        return rounds

    def cuts(self, rounds: int) -> tuple[np.ndarray, ...]:
        """Split rows into chunks of ``rounds`` rounds. Return each segment's row index, chunk id, start and length."""
        all_rows = np.arange(len(self.head))
        first, last = (
            self.round_of(all_rows, positions) // rounds
            for positions in (self.head, self.tail - 1)
        )
        # A small queue is idle in most rounds, so enumerate its turns instead of its chunks.
        by_turn = last - first > (self.tail - self.head) // self.turn
        first[by_turn], last[by_turn] = (
            self.head[by_turn] // self.turn,
            (self.tail[by_turn] - 1) // self.turn,
        )
        row_idx, chunk_id = _expand_ranges(first, last)
        chunk_id[by_turn[row_idx]] = (
            self.round_of(
                row_idx[by_turn[row_idx]], chunk_id[by_turn[row_idx]] * self.turn
            )
            // rounds
        )
        start = np.maximum(self.served(row_idx, chunk_id * rounds), self.head[row_idx])
        length = (
            np.minimum(
                self.served(row_idx, (chunk_id + 1) * rounds), self.tail[row_idx]
            )
            - start
        )
        is_new = (length > 0) & (
            (np.diff(row_idx, prepend=-1) > 0) | (np.diff(chunk_id, prepend=-1) > 0)
        )
        return row_idx[is_new], chunk_id[is_new], start[is_new], length[is_new]


def _encode(
    tokenizer: SharedTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, ENCODE_BYTES):
        ids, offsets = tokenizer.encode(batch["text"])
        columns = [
            batch["doc_id"],
            batch["source"],
            np.diff(offsets),
            binary_column(ids, offsets),
        ]
        yield pa.record_batch(columns, names=["doc_id", "source", "doc_tokens", "ids"])


def _assign_queues(encoded: DataFrame, weighted_sources: list[str]) -> DataFrame:
    """Assign each document an ``account``, ``queue`` and offset. Hashing the length avoids skew from duplicate ids."""
    account_col = (
        map_lookup(
            {source: i for i, source in enumerate(weighted_sources)}, col("source")
        )
        if weighted_sources
        else lit(None)
    )
    banded = encoded.withColumn(
        "account", coalesce(account_col, lit(len(weighted_sources)))
    ).selectExpr(
        "row_key",
        "content",
        "account",
        "doc_tokens AS length",
        "xxhash64(source) AS queue",
        "xxhash64(doc_id, doc_tokens) AS draw",
        f"shiftright(draw, {64 - (4 * get_shuffle_partitions(encoded.sparkSession)).bit_length()}) AS band",
    )
    return _with_queue_start(banded, "draw", "content").drop("content", "draw", "band")


def _with_queue_start(rows: DataFrame, *order_cols: str) -> DataFrame:
    """Add ``queue_start`` and ``queue_tokens``, the exclusive prefix sum and the total of ``length`` per ``queue``.

    Sums are computed per ``band``, a range bucket of the sort order, so even a huge queue is spread over all tasks.
    """
    band_offsets = (
        rows.groupBy("queue", "band")
        .agg(F.sum("length").alias("tokens"))
        .selectExpr(
            "queue",
            "band",
            "sum(tokens) OVER (PARTITION BY queue ORDER BY band) - tokens AS ahead",
            "sum(tokens) OVER (PARTITION BY queue) AS queue_tokens",
        )
    )
    running_window = (
        Window.partitionBy("queue", "band")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = rows.withColumn(
        "within", F.sum("length").over(running_window) - col("length")
    )
    joined = local_offsets.join(
        materialize_lookup(band_offsets, "bands"), ["queue", "band"]
    )
    return joined.selectExpr(
        *rows.columns, "ahead + within AS queue_start", "queue_tokens"
    )


def _count_chunk_tokens(
    queues_of: Callable, rounds: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_ranges(
            lengths_to_offsets(batch["length"].to_numpy()), _STRETCH_TOKENS
        ):
            _, chunk_id, _, length = queues_of(batch[start:stop]).cuts(rounds)
            yield pa.record_batch({"stretch": chunk_id, "length": length})


def _split_into_chunks(
    queues_of: Callable,
    rounds: int,
    id_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each document into one part per chunk in which it is scheduled."""
    for docs in slice_batches(batches, _SLICE_BYTES, "ids"):
        doc_idx, chunk_id, start, length = queues_of(docs).cuts(rounds)
        overrides = {
            "stretch": chunk_id,
            "queue_start": start,
            "start": start - docs["queue_start"].to_numpy()[doc_idx],
        }
        overrides |= {
            "length": length,
            "ids": binary_column(
                flat(docs["ids"], id_type)[0], lengths_to_offsets(length)
            ),
        }
        yield pa.record_batch(
            {
                name: overrides[name] if name in overrides else docs[name].take(doc_idx)
                for name in docs.schema.names
            }
        )


def _pack_chunk(
    queues_of: Callable,
    window: int,
    id_type: np.dtype,
    parts: pa.Table,
    stretch: pa.Table,
) -> pa.Table:
    """Pack one chunk: split its parts into turns, order the turns by round, and split them at window boundaries."""
    queues = queues_of(
        parts := parts.sort_by([("queue", "ascending"), ("queue_start", "ascending")])
    )
    part_idx, rounds, queue_offset, turn_lengths = queues.cuts(1)
    order = np.argsort(rounds, kind="stable")
    global_offset = np.empty_like(queue_offset)
    global_offset[order] = (
        stretch["queue_start"][0].as_py() + lengths_to_offsets(turn_lengths[order])[:-1]
    )

    turn_idx, sequence_id = _expand_ranges(
        global_offset // window, (global_offset + turn_lengths - 1) // window
    )
    part_idx = part_idx[turn_idx]
    piece_start = np.maximum(global_offset[turn_idx], sequence_id * window)
    piece_lengths = (
        np.minimum((global_offset + turn_lengths)[turn_idx], (sequence_id + 1) * window)
        - piece_start
    )
    return pa.table(
        {
            "doc_id": parts["doc_id"].take(part_idx),
            "start": (parts["start"].to_numpy() - queues.head)[part_idx]
            + (queue_offset - global_offset)[turn_idx]
            + piece_start,
            "length": piece_lengths,
            "ids": binary_column(
                flat(parts["ids"], id_type)[0].astype("<u4"),
                lengths_to_offsets(piece_lengths),
            ),
            "doc_tokens": parts["doc_tokens"].take(part_idx),
            "sequence_id": sequence_id,
            "offset": piece_start - sequence_id * window,
            "source": parts["source"].take(part_idx),
        }
    )


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode the inclusive ranges from ``first`` to ``last`` into parallel arrays of range indices and values."""
    counts = last - first + 1
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(first, counts)
