"""Format conversations with a black-box chat template and compute each turn's span and the loss mask.

The template is applied to successively longer prefixes of a conversation, and the text each call appends is that
turn's span. If an output does not start with the previous one, the template rewrites history, for example by dropping
earlier reasoning or moving the system prompt. Prefix-based spans would then be wrong, so spans are located in the
final text instead.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.batches import map_rows
from brackish.llm.chat_templates import Message, Template, bracket_template

PART_TURNS = 128
FORMATTED = (
    "conv_id long, part struct<turns: long, overflow: long>, formatted string, rewrites_history boolean, "
    "spans array<struct<role: string, start: long, text_start: long, text_end: long, end: long, loss: boolean>>"
)
# The probes differ in their first and last character, so their renderings differ exactly where the message text is.
_PROBES = ("a", "b")


class Span(NamedTuple):
    """A turn's code point offsets in the formatted text, with and without its delimiters."""

    start: int
    text_start: int
    text_end: int
    end: int


class Rendering(NamedTuple):
    """A formatted conversation and the span of each turn."""

    formatted: str
    rewrites_history: bool
    spans: list[Span]


def _common_prefix_length(left: str, right: str) -> int:
    """Return the common prefix length, using binary search so that the comparisons run in native code."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _locate_text(
    template: Template, messages: Sequence[Message], index: int, formatted: str
) -> tuple[int, int] | None:
    """Return the start and end offsets of a message's text in `formatted`, or None if the template omits it."""
    probe_messages = (Message(messages[index].role, probe) for probe in _PROBES)
    probe_a, probe_b = (
        template([*messages[:index], message, *messages[index + 1 :]])
        for message in probe_messages
    )
    if probe_a == probe_b:
        return None
    start = min(
        _common_prefix_length(probe_a, probe_b),
        _common_prefix_length(probe_a, formatted),
    )
    probe_a, probe_b, actual = (
        text[start:][::-1] for text in (probe_a, probe_b, formatted)
    )
    return start, len(formatted) - min(
        _common_prefix_length(probe_a, probe_b), _common_prefix_length(probe_a, actual)
    )


def render(template: Template, messages: Sequence[Message]) -> Rendering:
    """Format one or more messages and compute their spans."""
    spans, previous = [], ""
    for i in range(len(messages)):
        formatted = template(messages[: i + 1])
        if not formatted.startswith(previous):
            return _render_rewritten(template, messages)
        text_span = _locate_text(template, messages[: i + 1], i, formatted) or (
            len(formatted),
            len(formatted),
        )
        spans.append(Span(len(previous), *text_span, len(formatted)))
        previous = formatted
    return Rendering(previous, False, spans)


def _render_rewritten(template: Template, messages: Sequence[Message]) -> Rendering:
    """Render with text-only spans, as delimiters can't be attributed to turns here. Omitted texts get empty spans."""
    formatted, spans, end = template(messages), [], 0
    for i in range(len(messages)):
        start, end = _locate_text(template, messages, i, formatted) or (end, end)
        spans.append(Span(start, start, end, end))
    return Rendering(formatted, True, spans)


def turn_chunk_start(part_turns: int = PART_TURNS) -> Column:
    """Return the first turn number of each row's chunk. All turns in a chunk are formatted by the same task."""
    turn = F.col("turn").cast("long")
    return F.coalesce(turn - F.pmod(turn, F.lit(part_turns)), F.lit(2**63 - 1))


def format_conversations(
    turns: DataFrame,
    template: Template = bracket_template,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Format rows `(conv_id, turn, role, text)` as `(conv_id, part, formatted, rewrites_history, spans)`.

    The loss mask is `text_start .. text_end` of the spans where `loss` is true. Rendering prefixes is quadratic in the
    number of turns, so conversations are split into parts: one per `part_turns` turn numbers, plus overflow parts when
    duplicate turn numbers produce more rows than that. Parts are ordered by `part`; most conversations have only one.

    Rows are sorted by `turn` (nulls last), then by role and text. A null role or text is treated as an empty string.
    Duplicate rows are separate turns, and rows with a null `conv_id` form one conversation. Text is never truncated,
    and extra columns are ignored. Empty input gives empty output.
    """

    def format_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, chunk_start), group in groupby(rows, itemgetter(0, 1)):
            messages = (Message(role, text) for _, _, role, text in group)
            for overflow, part in enumerate(
                iter(lambda: list(islice(messages, part_turns)), [])
            ):
                formatted, rewritten, spans = render(template, part)
                span_rows = [
                    (role, *span, role in loss_roles)
                    for (role, _), span in zip(part, spans)
                ]
                yield conv_id, (chunk_start, overflow), formatted, rewritten, span_rows

    sorted_turns = (
        turns.select(
            F.col("conv_id").cast("long"),
            turn_chunk_start(part_turns).alias("stretch"),
            *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
            "turn",
        )
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "text")
    )
    return map_rows(sorted_turns.drop("turn"), format_parts, FORMATTED)
