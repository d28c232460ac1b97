"""Normalize JSON chat records with different layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. The fingerprint selects one of
the declarative layouts, each of which is compiled to a Spark expression that extracts the turns.
"""

import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    nullif,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyfit.functions.numbers import quoted
from tallyfit.llm.kernels import make_text_udf
from tallyfit.llm.words import text_bytes

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A single turn built by joining the fields at ``paths`` with blank lines. Only the first field is required.

    An optional turn has no required fields and is omitted if its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have to match this layout."""
        return set() if self.optional else {self.paths[0]}

    def read(self, record: Column) -> Column:
        """Extract an array containing at most one turn."""
        text = concat_ws(
            "\n\n",
            *(nullif(_extract_text(record, path), lit("")) for path in self.paths),
        )
        turns = array(_build_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of the array at ``path``. If ``part_text`` is set, text is concatenated from its parts."""

    path: str
    role: str
    text: str
    part_text: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        """Return the field paths a record must have to match this layout."""
        nested_paths = [
            self.role,
            self.text,
            *([f"{self.text}[].{self.part_text}"] if self.part_text else []),
        ]
        return {self.path, *(f"{self.path}[].{path}" for path in nested_paths)}

    def read(self, record: Column) -> Column:
        """Extract the turns in message order."""
        return transform(_extract_list(record, self.path), self._read_message)

    def _read_message(self, message: Column) -> Column:
        role = _extract_text(message, self.role)
        text = _extract_text(message, self.text)
        if self.role_names:
            role_map = map_from_arrays(
                lit(list(self.role_names)), lit(list(self.role_names.values()))
            )
            role = coalesce(role_map[role], role)
        if self.part_text:
            parts = transform(
                _extract_list(message, self.text),
                lambda part: _extract_text(part, self.part_text),
            )
            text = coalesce(array_join(parts, ""), text)
        return _build_turn(role, text)


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM = Turn("system", ("system", "system_prompt"), optional=True)
DEFAULT_LAYOUTS: Layouts = {
    "messages": (_SYSTEM, Messages("messages", "role", "content")),
    "message_parts": (
        _SYSTEM,
        Messages("messages", "role", "content", part_text="text"),
    ),
    "contents": (
        _SYSTEM,
        Messages("contents", "role", "parts", "text", {"model": "assistant"}),
    ),
    "speakers": (
        _SYSTEM,
        Messages(
            "conversations",
            "from",
            "value",
            role_names={"human": "user", "gpt": "assistant"},
        ),
    ),
    "instruction": (
        _SYSTEM,
        Turn("user", ("instruction", "input")),
        Turn("assistant", ("output",)),
    ),
    "instruction_context": (
        _SYSTEM,
        Turn("user", ("instruction", "context")),
        Turn("assistant", ("response",)),
    ),
    "prompt": (_SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",))),
    "question": (_SYSTEM, Turn("user", ("question",)), Turn("assistant", ("answer",))),
}


def normalize_turns(
    records: DataFrame,
    passthrough_cols: Sequence[str],
    json_col: str = "record",
    layouts: Layouts = DEFAULT_LAYOUTS,
) -> DataFrame:
    """Return ``passthrough_cols``, ``fingerprint``, ``layout`` and ``turns`` (role and text) per row, with no shuffle.

    The matching layout with the most required paths is selected, with ties broken by declaration order. Null or missing
    roles and text become empty strings. Null, malformed and unmatched records are retained with null layout and turns;
    count these rows by fingerprint to identify missing layouts.
    """
    required_paths = {
        name: set().union(*(part.required_paths() for part in parts))
        for name, parts in layouts.items()
    }

    def detect_layouts(texts: pa.Array) -> list[tuple[int, str | None]]:
        layout_cache, results = {}, []
        for paths in map(field_paths, text_bytes(texts)):
            if (key := fingerprint(paths)) not in layout_cache:
                candidates = (
                    name
                    for name, required in required_paths.items()
                    if required <= paths
                )
                layout_cache[key] = max(
                    candidates, key=lambda name: len(required_paths[name]), default=None
                )
            results.append((key, layout_cache[key]))
        return results

    def add_layout_branch(fallback: Column, name: str) -> Column:
        turns = concat(*(part.read(col("parsed")) for part in layouts[name]))
        return when(col("found.layout") == name, turns).otherwise(fallback)

    detected = make_text_udf(
        detect_layouts, "struct<fingerprint: long, layout: string>"
    )(quoted(json_col)).alias("found")
    passthrough = struct(*map(quoted, passthrough_cols)).alias("kept")
    parsed = try_parse_json(quoted(json_col)).alias("parsed")
    turns = reduce(add_layout_branch, layouts, lit(None).cast(TURNS_TYPE)).alias(
        "turns"
    )
    return records.select(passthrough, detected, parsed).select(
        "kept.*", "found.*", turns
    )


def field_paths(record: bytes | str) -> set[str]:
    """Return field paths at every depth, using ``[]`` for array elements. Returns an empty set for invalid JSON."""
    try:
        stack, paths = [("", json.loads(record))], set()
    except (ValueError, RecursionError):
        return set()
    while stack:
        path, value = stack.pop()
        if isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
        elif isinstance(value, dict):
            fields = [
                (f"{path}.{name}" if path else name, child)
                for name, child in value.items()
            ]
            paths.update(child_path for child_path, _ in fields)
            stack += fields
    return paths


def fingerprint(paths: Iterable[str]) -> int:
    """Compute a 64-bit hash of a set of paths, independent of field values, field order and array lengths."""
    digest = hashlib.blake2b(json.dumps(sorted(paths)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, signed=True)


def _extract_text(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _extract_list(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _build_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
