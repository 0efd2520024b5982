"""Normalize chat records of different layouts to a list of turns, using only built-in functions.

Prompt, instruction and dialogue datasets each have their own JSON layout and are often mixed in
one file. A record's schema *fingerprint* is the hash of the nested field paths it contains, such as
``messages[].role``. The fingerprint selects a declared layout, which defines how to extract the
turns. Paths that no layout references are ignored, so extra metadata does not affect matching.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed role. Its text joins the values at ``paths`` with blank lines."""

    role: str
    paths: tuple[str, ...]
    skip_if_empty: bool = False

    def read(self, record: Column) -> Column:
        """Extract the turn from a record as an array of at most one element."""
        parts = (
            nullif(_get_text_at_path(record, path), lit("")) for path in self.paths
        )
        turns = array(_turn_struct(lit(self.role), concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn.text != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class MessageListSpec:
    """A list of messages, each with a ``role`` path and text at the first non-null of ``texts``."""

    path: str
    role: str
    texts: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The role and text paths, relative to the record root."""
        return tuple(f"{self.path}[].{subpath}" for subpath in (self.role, *self.texts))

    def read(self, record: Column) -> Column:
        """Extract the turns from a record as an array."""
        return transform(_get_array_at_path(record, self.path), self._read_message)

    def _read_message(self, message: Column) -> Column:
        role = raw_role = _get_text_at_path(message, self.role)
        for name, canonical in self.role_names.items():
            role = when(raw_role == name, canonical).otherwise(role)
        return _turn_struct(
            role, coalesce(*(_get_text_at_path(message, path) for path in self.texts))
        )


@dataclass(frozen=True)
class ChatLayout:
    """Maps a record schema to turns. All paths are required unless listed in ``optional``."""

    name: str
    parts: tuple[TurnSpec | MessageListSpec, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        """All paths that the layout reads."""
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> Iterator[str]:
        """Yield one fingerprint for each subset of the optional paths."""
        for count in range(len(self.optional) + 1):
            for missing in combinations(self.optional, count):
                present = sorted(self.paths.difference(missing))
                yield hashlib.sha256("\n".join(present).encode()).hexdigest()


_SYSTEM_TURN = TurnSpec("system", ("system",), skip_if_empty=True)

LAYOUTS = (
    ChatLayout(
        "prompt_completion",
        (
            _SYSTEM_TURN,
            TurnSpec("user", ("prompt",)),
            TurnSpec("assistant", ("completion",)),
        ),
        optional=("system",),
    ),
    ChatLayout(
        "instruction_output",
        (
            _SYSTEM_TURN,
            TurnSpec("user", ("instruction", "input")),
            TurnSpec("assistant", ("output",)),
        ),
        optional=("system", "input"),
    ),
    ChatLayout(
        "question_answer",
        (
            TurnSpec("user", ("context", "question.text")),
            TurnSpec("assistant", ("answer.text",)),
        ),
        optional=("context",),
    ),
    ChatLayout(
        "messages",
        (
            _SYSTEM_TURN,
            MessageListSpec("messages", "role", ("content[].text", "content")),
        ),
        optional=("system", "messages[].content[].text"),
    ),
    ChatLayout(
        "messages_in_parts",
        (_SYSTEM_TURN, MessageListSpec("messages", "role", ("content[].text",))),
        optional=("system",),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
        optional=("system",),
    ),
)


def normalize_chat_records(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` into ``fingerprint``, ``layout`` and ``turns``, keeping ``conv_id``.

    Returns one row per input row, including duplicates, without a shuffle. A null role or text
    becomes an empty string. Records that are null, are invalid JSON or match no declared layout get
    a null layout and null turns; count those by fingerprint to decide which layout to add next.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    record = col("record")
    dot_prefixed_paths = _leaf_paths(record, lit(""), max_depth)
    paths = transform(dot_prefixed_paths, lambda path: substr(path, lit(2)))
    fingerprint = sha2(array_join(array_intersect(lit(known_paths), paths), "\n"), 256)
    turns = (
        when(
            col("layout") == layout.name,
            concat(*(p.read(record) for p in layout.parts)),
        )
        for layout in layouts
    )
    return (
        records.select("conv_id", try_parse_json("record").alias("record"))
        .withColumn("fingerprint", fingerprint)
        .withColumn(
            "layout",
            try_element_at(_layout_names_by_fingerprint(layouts), "fingerprint"),
        )
        .select("conv_id", "fingerprint", "layout", coalesce(*turns).alias("turns"))
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into one ``turns`` array per ``conv_id``.

    Turns are sorted by turn number (nulls last), then by role and text. A null role or text becomes
    an empty string, duplicate rows are kept as duplicate turns, and null ids form one group. Each
    conversation is one training example, so it must fit in a single row.
    """
    sortable_turn = struct(
        isnull("turn"),
        col("turn"),
        _turn_struct(col("role"), col("text")).alias("said"),
    )
    return df.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn)).said.alias("turns")
    )


def _layout_names_by_fingerprint(layouts: Sequence[ChatLayout]) -> Column:
    names = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{names[fingerprint]} and {layout.name} fit the same records."
                )
    return map_from_arrays(lit(list(names)), lit(list(names.values())))


def _leaf_paths(value: Column, path: Column, depth: int) -> Column:
    """Return the distinct paths of the leaf values in a variant, up to the given depth."""
    if depth == 0:
        return array(path)
    fields = transform(
        map_entries(try_variant_get(value, "$", "map<string,variant>")),
        lambda entry: _child_struct(concat(path, lit("."), entry.key), entry.value),
    )
    items = transform(
        try_variant_get(value, "$", "array<variant>"),
        lambda item: _child_struct(concat(path, lit("[]")), item),
    )
    child_paths = transform(
        coalesce(fields, items),
        lambda child: _leaf_paths(child.value, child.path, depth - 1),
    )
    return coalesce(array_distinct(flatten(child_paths)), array(path))


def _child_struct(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _get_array_at_path(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _get_text_at_path(value: Column, path: str) -> Column:
    """Extract the text at a path, concatenating across elements if the path traverses an array."""
    outer, _, inner = path.partition("[].")
    if not inner:
        return try_variant_get(value, f"$.{path}", "string")
    return array_join(
        transform(
            _get_array_at_path(value, outer), lambda x: _get_text_at_path(x, inner)
        ),
        "",
    )


def _turn_struct(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )
