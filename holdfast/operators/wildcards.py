"""Wildcard matching with equi-joins, where ``?`` matches exactly one character.

Comparing every pattern with every string of the same length would be quadratic. Instead, each
string is masked at the positions where some pattern has wildcards, which reduces matching to
equality. The two halves are masked in turn, and a string is joined only to the second-half masks
of patterns whose first half it matched. This keeps the fan-out small even when the patterns have
many distinct masks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    concat,
    left,
    lit,
    overlay,
    shiftright,
    split,
    substr,
    transform,
    when,
)

from holdfast.functions.text import CORRUPTION_MARKER
from holdfast.operators.joins import broadcast_if_small
from holdfast.sources.scratch import materialize


def add_masked_variants(
    texts: DataFrame, patterns: DataFrame, column: str
) -> DataFrame:
    """Expand each row of ``texts`` into the ``masked`` variants that could match a pattern.

    A string matches a pattern if and only if one of its masked variants equals the pattern. Each
    row's variants are distinct.
    """
    pattern_masks = patterns.withColumns(_split_halves(column)).withColumns(
        {
            "head_marks": _wildcard_positions("head"),
            "tail_marks": _wildcard_positions("tail"),
        }
    )
    head_masks = materialize(pattern_masks.select("length", "head_marks").distinct())
    return (
        texts.withColumns(_split_halves(column))
        .join(broadcast_if_small(head_masks), "length")
        .withColumn("head", _mask_positions("head", "head_marks"))
        .join(
            pattern_masks.select("length", "head", "tail_marks").distinct(),
            ["length", "head"],
        )
        .select(
            *texts.columns,
            concat("head", _mask_positions("tail", "tail_marks")).alias("masked")
        )
    )


def _split_halves(column: str) -> dict[str, Column]:
    length = F.length(column)
    midpoint = shiftright(length, 1)
    return {
        "length": length,
        "head": left(column, midpoint),
        "tail": substr(column, midpoint + 1),
    }


def _wildcard_positions(column: str) -> Column:
    """Return the one-based positions of the wildcards, counted in code points."""
    positions = transform(
        split(column, ""),
        lambda character, index: when(character == CORRUPTION_MARKER, index + 1),
    )
    return array_compact(positions)


def _mask_positions(column: str, positions: str) -> Column:
    return aggregate(
        positions,
        col(column),
        lambda masked, position: overlay(masked, lit(CORRUPTION_MARKER), position),
    )
