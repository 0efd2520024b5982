r"""Format chat turns as training text with a loss mask, and parse them back. Uses no UDFs.

Each turn is formatted as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.

Text is escaped to prevent turn injection: wherever ``<`` and ``|`` are separated by zero or more
backslashes, one more is inserted, so ``<|im_end|>`` becomes ``<\|im_end|>``. Escaping is reversible
and leaves all other text unchanged. Roles are percent-encoded, which does not alter typical roles.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    col,
    concat,
    flatten,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# F.aggregate copies its span array on every turn, so turns are processed in blocks of this size.
_TURNS_PER_BLOCK = 64


def format_chats(
    chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Replace each row's ``turns`` with the ``formatted`` text and its ``loss_mask``.

    The mask holds the zero-based ``start`` and the ``length``, in UTF-8 bytes, of each text whose
    role is in ``trained_roles``. Empty ``turns`` produce an empty text and mask, and null ``turns``
    produce nulls. Other columns are preserved unless they share a name with an output column.
    """
    turns = transform(
        "turns",
        lambda turn: struct(
            concat(lit(TURN_START), url_encode(turn.role), lit("\n")).alias("header"),
            _escape(turn.text).alias("body"),
            turn.role.isin(list(trained_roles)).alias("trained"),
        ),
    )
    rendered = transform(
        "turns", lambda turn: concat(turn.header, turn.body, lit(TURN_END))
    )
    output_columns = {
        "formatted": array_join(rendered, ""),
        "loss_mask": _build_loss_mask(col("turns")),
    }
    return chats.withColumn("turns", turns).withColumns(output_columns).drop("turns")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""
    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    turns = regexp_extract_all(formatted, lit(pattern))
    return transform(
        transform(turns, lambda turn: split(turn, "\n", 2)),
        lambda turn: struct(
            url_decode(turn[0]).alias("role"), _unescape(turn[1]).alias("text")
        ),
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the original, unescaped text of each span in a loss mask."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: _unescape(
                substring(data, span.start + 1, span.length).cast("string")
            ),
        )

    return _bind_once(formatted.cast("binary"), extract_spans)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` through a single-element array so that ``value`` is evaluated only once."""
    return transform(array(value), func)[0]


def _build_loss_mask(turns: Column) -> Column:
    """Concatenate the spans of all blocks, each offset by the byte length of preceding blocks."""

    def offset_spans(block: Column, preceding: Column) -> Column:
        def shift(offset: Column) -> Column:
            return transform(
                block.spans, lambda span: span.withField("start", span.start + offset)
            )

        return aggregate(
            preceding.position, lit(0), lambda total, size: total + size, shift
        )

    def merge_blocks(blocks: Column) -> Column:
        return flatten(
            transform(
                blocks, lambda block, i: offset_spans(block, F.slice(blocks, 1, i))
            )
        )

    block_starts = sequence(lit(1), array_size(turns) + 1, lit(_TURNS_PER_BLOCK))
    blocks = transform(
        block_starts,
        lambda start: _build_block_mask(F.slice(turns, start, _TURNS_PER_BLOCK)),
    )
    return _bind_once(blocks, merge_blocks)


def _build_block_mask(turns: Column) -> Column:
    """Return a block's ``spans`` and end ``position``, in bytes from the start of the block."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.position + octet_length(turn.header)
        length = octet_length(turn.body)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(turn.trained, concat(acc.spans, array(span))).otherwise(acc.spans)
        return struct(
            (start + length + len(TURN_END)).alias("position"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start:int,length:int>>")
    initial = struct(lit(0).alias("position"), empty_spans.alias("spans"))
    return aggregate(turns, initial, add_turn)


def _escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")
