"""Interleaves the sources of a corpus at target weights using proportionate-fair scheduling.

Based on Baruah, Cohen, Plaxton and Varvel (1996): zero-based block ``j`` of a source with share
``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each slot
goes to the released block with the earliest deadline. After any ``t`` slots, each source's block
count differs from ``w * t`` by less than one.

Sources of equal weight share one stream in round-robin order, which preserves that bound for any
number of sources. With integer weights the stream schedule is periodic, with a period equal to
their sum. At most one period is therefore computed sequentially, and blocks are mapped to slots by
arithmetic and a join, using only DataFrame functions. No source has to go through a single task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush
from itertools import accumulate, islice
from math import gcd, isfinite

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import skew_aware_join
from starloom.operators.ranking import number_rows, rank_in_group
from starloom.runtime import materialize, create_literal_df

BLOCK_SIZE = 4
MAX_PERIOD = 10_000

# Slots per period for the lowest-weight stream; limits each weight's rounding error to 0.1%.
_MIN_TICKETS = 1000
_TURNS_PER_WRITE = 200_000


@dataclass(frozen=True)
class TargetWeights:
    """Integer weights by source. Unlisted and null sources form one group weighted ``others``."""

    by_source: dict[str, int]
    others: int = 0

    def tickets(self) -> list[int]:
        """Return the slots per period for each listed source, followed by those for ``others``."""
        weights = [*self.by_source.values(), self.others]
        tickets = [weight // (gcd(*weights) or 1) for weight in weights]
        if min(tickets) < 0 or not 0 < sum(tickets) <= MAX_PERIOD:
            raise ValueError(
                f"weights must not be negative and must add up to 1 to {MAX_PERIOD}"
            )
        return tickets


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, tail_share: float = 0.1
) -> DataFrame:
    """Compute a ``weight`` per ``source`` as a power of its size, to downweight large sources.

    The smallest sources, which together hold less than ``tail_share`` of the documents, are sampled
    no faster than the next larger one, so that they do not run out and end the mixture early. Null
    is treated as a regular source. Only the distinct sizes are collected to the driver, and there
    are fewer than ``sqrt(2 * n)`` of them for ``n`` documents.
    """
    sizes = materialize(docs.groupBy("source").count())
    size_col = F.col("count")
    by_size = sorted(sizes.groupBy(size_col).agg(F.sum(size_col)).collect())
    cumulative = dict(
        zip(
            [size for size, _ in by_size],
            accumulate(n for _, n in by_size),
            strict=True,
        )
    )
    tail_threshold = tail_share * sum(n for _, n in by_size)
    cutoff_size = next(
        (size for size, n in cumulative.items() if n >= tail_threshold), 1
    )
    weight = size_col * F.greatest(size_col, F.lit(cutoff_size)) ** (exponent - 1)
    return sizes.select("source", weight.alias("weight"))


def schedule_sources(
    docs: DataFrame,
    weights: TargetWeights | DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mixture.

    Each source's documents are shuffled using ``seed`` and split into blocks of ``block_size``; the
    last block may be partial. Each document gets its source's ``target_share``, a ``block`` with
    its ``release``, ``deadline`` and ``slot``, and a ``position`` sort key. The mixture ends at the
    first slot whose source is exhausted; later documents have ``in_mix`` set to false.

    Returns one row per distinct ``doc_id`` and ``source``; rows with a null id are dropped and
    other columns are ignored. A source of weight 0 has null positions and is not in the mix. A
    weighted source with no documents ends the mixture at its first slot. If ``weights`` is a
    DataFrame, it has one ``weight`` row per ``source``, and missing sources have weight 0.
    """
    doc_keys = docs.select("doc_id", "source").dropna(subset="doc_id").distinct()
    if isinstance(weights, TargetWeights):
        assignment = _assign_streams_by_source(docs.sparkSession, weights)
    else:
        assignment = _assign_streams_by_weight(weights)
    period = sum(assignment.tickets)

    hashed = doc_keys.withColumns(
        {"owner": assignment.owner, "draw": F.xxhash64(F.lit(seed), "doc_id")}
    )
    numbered = number_rows(
        hashed, ["owner", "draw", "doc_id", "source"], "number", start=0
    )
    spans = numbered.groupBy("owner").agg(
        F.min("number").alias("first"), F.count("*").alias("n")
    )
    owners = materialize(assignment.seats.join(spans, "owner", "left").fillna({"n": 0}))

    def block_to_turn(block: Column) -> Column:
        return block * F.col("n_seats") + F.col("seat")

    exhaustion_turn = block_to_turn(
        _div(F.col("n") + block_size - 1, F.lit(block_size))
    )
    stream_ends = owners.groupBy("stream", "tickets").agg(
        F.min(exhaustion_turn).alias("first_missed"),
        F.max(exhaustion_turn).alias("last_missed"),
    )
    last_turns = dict(stream_ends.select("stream", "last_missed").collect())
    schedule = _build_period_schedule(docs.sparkSession, assignment.tickets, last_turns)

    def with_slot(df: DataFrame, turn: Column) -> DataFrame:
        keyed = df.withColumn("turn", turn % F.col("tickets"))
        slot = _div(turn, F.col("tickets")) * period + F.col("slot")
        return skew_aware_join(keyed, schedule, ["stream", "turn"], "left").withColumn(
            "slot", slot
        )

    end_slot = (
        with_slot(stream_ends, F.col("first_missed")).agg(F.min("slot")).first()[0]
    )

    rank = F.col("number") - F.col("first")
    block = F.col("block")
    blocks = skew_aware_join(numbered, owners, ["owner"], "left").withColumn(
        "block", _div(rank, F.lit(block_size))
    )
    # Use a decimal because multiplying by a block number can overflow 64 bits.
    source_period = F.col("n_seats").cast("decimal(38, 0)") * period
    return with_slot(blocks, block_to_turn(block)).select(
        "doc_id",
        "source",
        F.coalesce(F.col("tickets") / source_period.cast("double"), F.lit(0.0)).alias(
            "target_share"
        ),
        "block",
        _release_time(block, F.col("tickets"), source_period).alias("release"),
        _deadline(block, F.col("tickets"), source_period).alias("deadline"),
        "slot",
        (F.col("slot") * block_size + rank % block_size).alias("position"),
        F.coalesce(F.col("slot") < end_slot, F.lit(False)).alias("in_mix"),
    )


def mix_sources(
    docs: DataFrame,
    weights: TargetWeights | DataFrame,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the rows in the mixture, sorted by position and with all columns preserved.

    Rows with the same id and source share a position. See ``schedule_sources`` for details.
    """
    schedule = schedule_sources(docs, weights, block_size, seed).filter("in_mix")
    join_key = F.struct("doc_id", "source").alias("key")
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        join_key, F.struct("*").alias("row")
    )
    return (
        rows.join(schedule.select(join_key, "position"), "key")
        .orderBy("position")
        .select("row.*")
    )


@dataclass(frozen=True)
class _StreamAssignment:
    """Assignment of sources to streams and to round-robin positions within them.

    ``owner`` is a non-null key for the source, or group of sources, whose weight applies to a
    document. ``seats`` maps each owner to its ``stream`` and round-robin index (``seat``), along
    with the stream's owner count (``n_seats``) and slots per period (``tickets``).
    """

    owner: Column
    seats: DataFrame
    tickets: list[int]


def _assign_streams_by_source(
    spark: SparkSession, weights: TargetWeights
) -> _StreamAssignment:
    """Assign one stream to each listed source and one shared stream to all others."""
    tickets = weights.tickets()
    position = F.array_position(
        F.lit([*weights.by_source]).cast("array<string>"), F.col("source")
    )
    owner = F.when(position > 0, position - 1).otherwise(len(tickets) - 1).cast("int")
    rows = [
        (stream, stream, 0, 1, n_slots)
        for stream, n_slots in enumerate(tickets)
        if n_slots
    ]
    schema = "owner int, stream int, seat long, n_seats long, tickets long"
    return _StreamAssignment(owner, create_literal_df(spark, rows, schema), tickets)


def _assign_streams_by_weight(weights: DataFrame) -> _StreamAssignment:
    """Assign one stream per distinct weight, ascending, shared round-robin by its sources."""
    owner = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    weighted = weights.select(
        owner.alias("owner"), F.col("weight").cast("double")
    ).filter("weight != 0")
    weight_groups = sorted(weighted.groupBy("weight").count().collect())
    totals = [weight * n_sources for weight, n_sources in weight_groups]
    if not all(isfinite(total) and total > 0 for total in totals):
        raise ValueError("weights must be finite and must not be negative")
    min_total = min(totals, default=1)
    tickets = [int(round(_MIN_TICKETS * total / min_total, 6)) for total in totals]
    streams = create_literal_df(
        weights.sparkSession,
        [(stream, *row, tickets[stream]) for stream, row in enumerate(weight_groups)],
        "stream int, weight double, n_seats long, tickets long",
    )
    members = weighted.join(F.broadcast(streams), "weight").drop("weight")
    ranked = rank_in_group(members, ["stream"], [F.xxhash64("owner"), "owner"], "seat")
    return _StreamAssignment(
        owner, ranked.withColumn("seat", F.col("seat") - 1), tickets
    )


def _build_period_schedule(
    spark: SparkSession, tickets: list[int], last_turns: dict[int, int]
) -> DataFrame:
    """Build the ``(stream, turn, slot)`` lookup table for one period, materialized in batches."""
    schema = "stream int, turn long, slot long"
    turns = _schedule_earliest_deadline_first(tickets, last_turns)
    batches = iter(lambda: [*islice(turns, _TURNS_PER_WRITE)], [])
    batch_dfs = (
        materialize(create_literal_df(spark, batch, schema)) for batch in batches
    )
    return reduce(
        lambda acc, df: acc.union(df), batch_dfs, create_literal_df(spark, [], schema)
    )


def _schedule_earliest_deadline_first(
    tickets: list[int], last_turns: dict[int, int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(stream, turn, slot)`` by earliest deadline, breaking ties by lowest stream index.

    A stream is dropped after its last turn, so the block count bounds the cost of a long period.
    """
    period, slot = sum(tickets), 0
    waiting = [(0, stream, 0) for stream in sorted(last_turns)]
    released: list[tuple[int, int, int]] = []
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, stream, turn = heappop(waiting)
            heappush(
                released, (-(-(turn + 1) * period // tickets[stream]), stream, turn)
            )
        _, stream, turn = heappop(released)
        yield stream, turn, slot
        if turn < min(tickets[stream] - 1, last_turns[stream]):
            heappush(
                waiting, ((turn + 1) * period // tickets[stream], stream, turn + 1)
            )
        slot += 1


def _release_time(block: Column, tickets: Column, period: Column) -> Column:
    return _div(block * period, tickets)


def _deadline(block: Column, tickets: Column, period: Column) -> Column:
    return _div((block + 1) * period + tickets - 1, tickets)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
