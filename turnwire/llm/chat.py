"""Format conversations for training with a loss mask, and validate each one with a round-trip parse."""

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.llm.batches import map_partition_rows
from turnwire.llm.chat_template import ChatTemplate
from turnwire.llm.documents import sanitize_text

_FORMATTED_SCHEMA = """conv_id bigint, block bigint, part int, formatted string,
    loss_spans array<struct<start: int, end: int>>, escaped_turns int"""
_DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    trained_roles: Collection[str] = ("assistant",),
    block_turns: int = 4096,
    part_chars: int = 4_000_000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` texts with their ``loss_spans``.

    Spans are code point offsets covering the text of the trained roles. ``escaped_turns`` counts the turns whose
    content conflicted with the template. A typical conversation produces one row. Long ones are split so that they
    need not fit in a single task: a new ``block`` starts every ``block_turns`` turn numbers, and within a block a new
    ``part`` starts at the first turn after ``part_chars`` characters. Concatenating the rows in block and part order
    gives the full rendering.

    A null role or text is treated as empty, null turns sort last, and rows with a null ``conv_id`` form one
    conversation. Rows with the same turn number are all rendered, ordered by role and text. Other columns are ignored,
    and empty input produces empty output.
    """
    template = template or ChatTemplate()

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, block_rows in groupby(rows, itemgetter(0, 1)):
            for part_index, part in enumerate(
                _render_parts(block_rows, template, part_chars)
            ):
                source_turns, rendered_turns, escaped_flags = zip(*part)
                formatted = "".join(rendered_turns)
                parsed_turns = template.parse(formatted)
                if tuple(turn[:2] for turn in parsed_turns) != source_turns:
                    raise ValueError(
                        "The template is ambiguous where one turn meets the next."
                    )
                loss_spans = [
                    (turn.start, turn.end)
                    for turn in parsed_turns
                    if turn.role in trained_roles
                ]
                yield *key, part_index, formatted, loss_spans, sum(escaped_flags)

    block = F.expr(f"coalesce(turn div {block_turns}, {2**63 - 1})").alias("block")
    sorted_df = (
        turns.select(
            F.col("conv_id").cast("bigint"),
            block,
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text().alias("text"),
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    )
    return map_partition_rows(sorted_df, render_partition, _FORMATTED_SCHEMA)


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse the output of `format_conversations` into one digest row per conversation, to audit against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text within the loss mask. Hashing is sequential, so all parts of a conversation
    are streamed through a single task, one at a time.
    """
    template = template or ChatTemplate()

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                parsed_turns = template.parse(text)
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(
                        f"{turn.role}\n{turn.text}\n" for turn in parsed_turns
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed_turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return map_partition_rows(
        sorted_df.select("conv_id", "formatted", "loss_spans"),
        digest_partition,
        _DIGESTS_SCHEMA,
    )


def _render_parts(
    rows: Iterator[tuple], template: ChatTemplate, part_chars: int
) -> Iterator[list[tuple]]:
    part, n_chars = [], 0
    for *_, role, text in rows:
        if n_chars >= part_chars:
            yield part
            part, n_chars = [], 0
        rendered, is_escaped = template.render(role, text)
        part.append(((role, text), rendered, is_escaped))
        n_chars += len(rendered)
    yield part
