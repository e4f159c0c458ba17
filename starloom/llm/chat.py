"""Render conversations as training text with a loss mask, and parse that text back."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.llm.batches import SLICE_BYTES, split_batches
from starloom.llm.chat_grammar import ChatTemplate, Turn

TURNS_PER_BLOCK = 64
SEGMENT_CHARS = 1 << 18

_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SEGMENTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "segment": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN),
        "is_whole": pa.bool_(),
    }
)
_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_escaped_turns": pa.int64(),
    }
)
_LAST_BLOCK = 2**63 - 1
_BYTES_PER_RECORD = 256


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_block: int = TURNS_PER_BLOCK,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows, validating that every turn round-trips.

    A typical conversation produces one row, flagged ``is_whole``, with its ``text`` and
    ``loss_spans``, the code point ranges of content from ``loss_roles``. A long conversation is
    split across tasks in blocks of ``turns_per_block`` turn numbers. Within a block, a segment
    ends after the turn that brings its length to at least ``segment_chars``. Concatenate the rows
    in ``block`` and ``segment`` order to get the full text.

    A null role or text is treated as empty, and null turn numbers sort last. Rows with duplicate
    turn numbers are all kept, ordered by role and text. Rows with a null ``conv_id`` form a single
    conversation. Other columns are ignored.
    """
    template = template or ChatTemplate()

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (conv_id, block), rows in groupby(
            _iter_records(batches), itemgetter("conv_id", "block")
        ):
            first_row = next(rows)
            has_other_blocks = first_row["role"] is None
            turn_rows = rows if has_other_blocks else chain([first_row], rows)
            turns = (Turn(row["role"], row["text"]) for row in turn_rows)
            segments = _render_segments(turns, template, loss_roles, segment_chars)
            for index, segment in enumerate(segments):
                is_last = not has_other_blocks and len(segment["text"]) < segment_chars
                segment_key = {"conv_id": conv_id, "block": block, "segment": index}
                yield {
                    **segment_key,
                    **segment,
                    "is_whole": block == index == 0 and is_last,
                }

    block = F.call_function("div", F.col("turn").cast("long"), F.lit(turns_per_block))
    keyed_turns_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.coalesce(block, F.lit(_LAST_BLOCK)).alias("block"),
        "turn",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")],
    )
    # A sentinel row with a null turn and role sorts first in block 0 and signals that the
    # conversation has other blocks.
    sentinels_df = (
        keyed_turns_df.where("block != 0")
        .select("conv_id", F.lit(0).alias("block"))
        .distinct()
    )
    return (
        keyed_turns_df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
        .mapInArrow(
            lambda batches: _to_record_batches(render_partition(batches), _SEGMENTS),
            from_arrow_schema(_SEGMENTS),
        )
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse the output of ``format_conversations`` and checksum each conversation for auditing.

    ``turns_sha256`` covers the role and text of each turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Conversations
    flagged ``is_whole`` need no shuffle. Hashing is sequential, so the rows of a longer
    conversation are shuffled to one partition and streamed one segment at a time.
    """
    template = template or ChatTemplate()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, segments in groupby(_iter_records(batches), itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_digest_segments(segments, template)}

    def compute_digests(segments_df: DataFrame) -> DataFrame:
        schema = from_arrow_schema(_DIGESTS)
        return segments_df.mapInArrow(
            lambda batches: _to_record_batches(digest_partition(batches), _DIGESTS),
            schema,
        )

    multipart_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    sorted_df = multipart_df.sortWithinPartitions("conv_id", "block", "segment")
    return compute_digests(formatted_df.where("is_whole")).union(
        compute_digests(sorted_df)
    )


def _render_segments(
    turns: Iterable[Turn],
    template: ChatTemplate,
    loss_roles: tuple[str, ...],
    segment_chars: int,
) -> Iterator[dict]:
    rendered_turns, spans, length = [], [], 0
    for turn in turns:
        rendered, parsed = template.render(turn)
        if turn.role in loss_roles:
            spans.append({"start": length + parsed.start, "end": length + parsed.end})
        rendered_turns.append(rendered)
        length += len(rendered)
        if length >= segment_chars:
            yield {"text": "".join(rendered_turns), "loss_spans": spans}
            rendered_turns, spans, length = [], [], 0
    if rendered_turns:
        yield {"text": "".join(rendered_turns), "loss_spans": spans}


def _digest_segments(segments: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "n_escaped_turns", "loss_chars", "formatted_chars"), 0
    )
    for segment in segments:
        counts["formatted_chars"] += len(segment["text"])
        for turn, start, end in template.parse(segment["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            counts["n_turns"] += 1
            counts["n_escaped_turns"] += end - start != len(turn.text)
        for span in segment["loss_spans"]:
            loss_text = template.unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in split_batches(batches):
        yield from batch.to_pylist()


def _to_record_batches(
    records: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, estimated_bytes = [], 0
    for record in records:
        buffer.append(record)
        estimated_bytes += _BYTES_PER_RECORD + len(record.get("text", ""))
        if estimated_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
