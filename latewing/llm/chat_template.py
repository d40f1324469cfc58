"""A chat template that prevents control token injection and can be parsed back losslessly.

A conversation is ``begin`` followed by ``role_open role role_close text turn_end`` for each turn.
Control tokens inside roles and texts are escaped by inserting a backslash after their first
character, even if backslashes are already there. Nothing else changes, so removing one backslash
restores the original text.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A template's control tokens; ``also_reserved`` lists others that the model recognizes."""

    begin: str = "<s>"
    role_open: str = "<|role|>"
    role_close: str = "<|text|>"
    turn_end: str = "</s>"
    also_reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self):
        # Prevent the end of a text and the following delimiter from forming a control token.
        forbidden = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(c) < 2 or c[0] == "\\" or forbidden & set(c[1:]) for c in self.controls
        ):
            raise ValueError(
                "A control string's first character must occur in no other place."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role_open,
            self.role_close,
            self.turn_end,
            *self.also_reserved,
        )

    def escape(self, text: Column) -> Column:
        """Escape every control token in the text."""
        return F.regexp_replace(text, self._inside_control(), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, rf"({self._inside_control()})\\", "$1")

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return F.concat(
            F.lit(self.role_open), self.escape(role), F.lit(self.role_close)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, body = (
                F.split_part(turn, F.lit(self.role_close), F.lit(n)) for n in (1, 2)
            )
            text = F.substring_index(body, self.turn_end, 1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        parts = F.split(formatted, _literal(self.role_open))
        return F.transform(F.filter(parts, lambda _, index: index > 0), parse_turn)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Extract and unescape each (start, length) span of a formatted conversation."""

        # Spark's ``substring`` scans UTF-8 from the start, making it quadratic in the turn count.
        @F.arrow_udf("array<string>")
        def extract_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
            slices = [
                [t[s["start"] : s["start"] + s["length"]] for s in row]
                for t, row in pairs
            ]
            return pa.array(slices, pa.list_(pa.string()))

        return F.transform(extract_spans(formatted, spans), self.unescape)

    def _inside_control(self) -> str:
        """Matches the first character of a control string, however often that has been escaped."""
        # The leading character class skips ordinary text without trying every alternative.
        first_chars = "".join(
            map(_literal, sorted({control[0] for control in self.controls}))
        )
        suffixes = (
            rf"(?<={_literal(c[0])})\\*+{_literal(c[1:])}" for c in self.controls
        )
        return f"[{first_chars}](?={'|'.join(suffixes)})"


def _literal(text: str) -> str:
    return rf"\Q{text}\E"
