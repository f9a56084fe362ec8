"""Extract name-to-constant assignments from source code and configuration text.

A single lenient lexer handles every syntax, because crawled text does not declare its language and often mixes code
with prose. It supports assignments with `=`, `:`, `:=` and `=>`, typed declarations, quoted and subscripted keys,
`#define` and `ENV` directives, command-line options, setter calls, XML elements and name-value pairs.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Only a prefix of each value is kept for inspection, so repeated self-concatenation cannot exhaust memory.
_SAMPLE_LENGTH = 256

_NAME = r"[A-Za-z_$@][\w$.-]*+"
_TYPE = r"(?:str|bytes|string|String|&str|Optional\[str\]|Final(?:\[str\])?)"
_ASSIGNMENT_HINT = re.compile(r"""[=:]|\(["']|</|--|#define|ENV """)
_ASSIGNMENT_TARGET = re.compile(
    rf"""
    <(?P<element>{_NAME})>(?=[^<>]++</(?P=element)>)
    | (?<![\w$@.-])(?:
        (?:\#define|ENV)[ \t]++(?P<directive>{_NAME})[ \t]++
      | --(?P<option>{_NAME})(?:=|[ \t]++(?!-))
      | [\w.]*+\(["'](?P<argument>{_NAME})["'],\s*+
      | (?:-D|\.)?(?P<name>{_NAME})(?:
            (?P<call>\((?=["']))
          | (?:\\?["'])?(?:\[?\])?(?:(?::[ \t]*+|[ \t]++){_TYPE}(?=[ \t]*+=))?
            [ \t]*+(?P<operator>:=|=>|\+=|=(?!=)|:(?![:/]))[ \t]*+
        )
    )
    """,
    re.VERBOSE,
)
_STRING = re.compile(
    r"""(?P<prefix>[rbufRBUF@]{0,2})(?:
        (?P<triple>\"\"\"|''')(?P<long>[\s\S]*?)(?P=triple)
      | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<template>[^`\n]*+)`
      | \\"(?P<escaped>[^"\\\n]*+)\\"
    )""",
    re.VERBOSE,
)
_REFERENCE = re.compile(r"(?:\$\{?)?([A-Za-z_][\w.]*+)\}?(?![\w(\[@-])")
_BARE = re.compile(r"""(?:\$\{\w++\}|&(?!\w++=)|[^\s,;&"'`<>(){}\[\]])++""")
_ELEMENT_TEXT = re.compile(r"\s*+([^<]*[^<\s])")
_OPENING = re.compile(r"(?:\(\s*+|\\\r?\n\s*+)?")
_CONCAT_OPERATOR = re.compile(
    r"""\s*+(?:\+|\|\||\.\.?(?=[\s$"']))\s*+|[ \t]*+\\\r?\n\s*+"""
)
_ADJACENT = re.compile(r"""\s*+(?=["'])""")
_SHELL_INTERPOLATION = re.compile(r"\$\{([\w.]++)\}|\$([A-Za-z_]\w*+)")
_FORMAT_PLACEHOLDER = re.compile(r"\{([\w.]++)\}")
_SETTER = re.compile(r"(?:^|\.)(?:set|with)[A-Z_]\w*+$")


@dataclass(eq=False)
class Constant:
    """A parsed value: a prefix sample, the spans of its literals, and the earlier constants it references."""

    is_code: bool
    sample: str = ""
    spans: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Constant"] = field(default_factory=list)

    def add_literal(self, text: str, start: int, end: int) -> None:
        """Append the literal `text[start:end]`."""
        if end > start:
            self.spans.append((start, end))
            self.sample += text[
                start : min(end, start + _SAMPLE_LENGTH - len(self.sample))
            ]

    def add_constant(self, other: "Constant") -> None:
        """Append a previously defined constant."""
        self.sources.append(other)
        self.sample = (self.sample + other.sample)[:_SAMPLE_LENGTH]


class _Lexer:
    """Single-pass lexer over a span of text that tracks the latest constant assigned to each name."""

    def __init__(self, text: str, start: int, end: int):
        self.text = text
        self.position = start
        self.end = end
        self.known: dict[str, Constant] = {}
        self.strings: list[tuple[int, int]] = []

    def _take(self, pattern: re.Pattern) -> re.Match | None:
        if match := pattern.match(self.text, self.position, self.end):
            self.position = match.end()
        return match

    def _string(self, value: Constant) -> bool:
        """Consume a quoted literal, resolving any interpolated constants that are already defined."""
        if not (literal := self._take(_STRING)):
            return False
        start, end = literal.span(literal.lastgroup)
        self.strings.append((start, end))
        is_fstring = "f" in literal["prefix"].lower()
        for match in (
            _FORMAT_PLACEHOLDER if is_fstring else _SHELL_INTERPOLATION
        ).finditer(self.text, start, end):
            resolved = self.known.get(match[match.lastindex])
            if (
                resolved
                or is_fstring
                or match.span() == (start, end)
                and match[0].isupper()
            ):
                value.add_literal(self.text, start, match.start())
                start = match.end()
            if resolved:
                value.add_constant(resolved)
        value.add_literal(self.text, start, end)
        value.is_code = True
        return True

    def _reference(self, value: Constant) -> bool:
        """Consume a reference to a previously defined constant."""
        reference = _REFERENCE.match(self.text, self.position, self.end)
        if not reference or reference[1] not in self.known:
            return False
        value.add_constant(self.known[reference[1]])
        self.position = reference.end()
        return True

    def _bare(self, value: Constant) -> None:
        """Consume an unquoted value, ignoring calls, lookups and variables because they are not constants."""
        if token := self._take(_BARE):
            is_computed = self.text.startswith(("(", "["), self.position)
            if not is_computed and not re.fullmatch(
                r"\$[A-Z_]+|\$?[A-Za-z]+(?:[._][A-Za-z]+)+", token[0]
            ):
                value.add_literal(self.text, *token.span())

    def _expression(self, value: Constant) -> None:
        """Consume an unquoted value or a concatenation of literals and constant references."""
        parenthesized = self._take(_OPENING)[0].startswith("(")
        if not (self._string(value) or self._reference(value)):
            self._bare(value)
            return
        while self._take(_CONCAT_OPERATOR) or parenthesized and self._take(_ADJACENT):
            if not (self._string(value) or self._reference(value)):
                return

    def __iter__(self) -> Iterator[tuple[str, Constant]]:
        pending_name = None
        while target := _ASSIGNMENT_TARGET.search(self.text, self.position, self.end):
            self.position = target.end()
            name = next(
                filter(
                    None,
                    target.group("element", "directive", "option", "argument", "name"),
                )
            ).lstrip("$@")
            if target["call"] and not _SETTER.search(name):
                continue
            value = Constant(is_code=target["operator"] != ":")
            if target["operator"] == "+=" and name in self.known:
                value.add_constant(self.known[name])
            if not target["element"]:
                self._expression(value)
            elif content := self._take(_ELEMENT_TEXT):
                value.add_literal(self.text, *content.span(1))

            self.known[name] = value
            yield (
                pending_name if pending_name and name.lower() == "value" else name
            ), value
            raw_value = self.text[target.end() : self.position]
            pending_name = (
                raw_value.strip("\"'") if name.lower() in ("name", "key") else None
            )


def extract_bindings(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield all (name, constant) pairs, followed by those nested in string literals such as connection strings."""
    spans = [(0, len(text))]
    for start, end in spans:
        if _ASSIGNMENT_HINT.search(text, start, end):
            lexer = _Lexer(text, start, end)
            yield from lexer
            spans += lexer.strings
