"""Render canonical chat turns as training text with a loss mask, and parse them back, using only Spark expressions."""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    zip_with,
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Chat format that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
    string, so ``</s>`` becomes ``<\/s>``. Escaping is lossless and prevents text from injecting a turn. Turns are
    simply concatenated, so a very long conversation can be rendered in chunks.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    also_reserved: tuple[str, ...] = ("<s>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = self.control_strings
        if len(set(controls)) < len(controls) or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "Control strings must differ, and have two or more characters and no backslash"
            )
        for first, second in product(controls, repeat=2):
            if (first != second and first in second) or any(
                map(second.startswith, _proper_suffixes(first))
            ):
                raise ValueError(
                    f"The control strings {first!r} and {second!r} can overlap"
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """Reserved strings that appear in rendered text only where the template inserts them."""
        return self.turn_start, self.role_end, self.turn_end, *self.also_reserved

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control strings in ``text``."""
        prefix_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column | str) -> Column:
        """Render turns as one string. Returns an empty string for an empty array and null for a null array."""

        def render_turn(turn: Column) -> Column:
            return concat(
                self._head(turn), self._field(turn, "text"), lit(self.turn_end)
            )

        return array_join(transform(turns, render_turn), "")

    def loss_mask(self, turns: Column | str) -> Column:
        """Return the loss mask as spans of ``n_chars`` code points. Only text from ``trained_roles`` is ``trained``."""

        def span(n_chars: Column, trained: Column) -> Column:
            return struct(n_chars.alias("n_chars"), trained.alias("trained"))

        def turn_spans(turn: Column) -> Column:
            is_trained = coalesce(turn["role"], lit("")).isin(*self.trained_roles)
            header = span(length(self._head(turn)), lit(False))
            end = span(lit(len(self.turn_end)), lit(False))
            return array(
                header, span(length(self._field(turn, "text")), is_trained), end
            )

        return flatten(transform(turns, turn_spans))

    def parse(self, formatted: Column | str) -> Column:
        """Parse rendered text back into an array of turns."""
        pattern = "(?s){}(.*?){}(.*?){}".format(
            *map(re.escape, (self.turn_start, self.role_end, self.turn_end))
        )
        roles, texts = (
            regexp_extract_all(formatted, lit(pattern), group) for group in (1, 2)
        )

        def build_turn(role: Column, text: Column) -> Column:
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return zip_with(roles, texts, build_turn)

    def _head(self, turn: Column) -> Column:
        return concat(
            lit(self.turn_start), self._field(turn, "role"), lit(self.role_end)
        )

    def _field(self, turn: Column, name: str) -> Column:
        return self.escape(coalesce(turn[name], lit("")))


def _proper_suffixes(text: str) -> list[str]:
    return [text[start:] for start in range(1, len(text))]
