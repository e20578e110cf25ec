"""Text transducers that deobfuscate identifiers and map offsets back to the source text."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

from shipmeter.llm.spans import Span

# Map Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
_HOMOGLYPH_MAP = dict(
    zip(
        "аеіјкморѕсухһԁԛԝАВЕІЈКМНОРЅСТУХ" "αεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。｡",
        "aeijkmopscyxhdqwABEIJKMHOPSCTYX" "aeikvoptuxABEZHIKMNOPTYX" "------..",
        strict=True,
    )
)

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}


@dataclass(frozen=True)
class Rewrite:
    """Rewritten `text` and its ordered edits, each `(start, end, source_start, source_end)`."""

    text: str
    edits: list[tuple[int, int, int, int]]

    def source_span(self, start: int, end: int) -> Span:
        """Return the source span that produced `text[start:end]`."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset: int) -> Span:
        n_prior_edits = bisect_right(self.edits, offset, key=lambda edit: edit[0])
        _, end, source_start, source_end = (
            self.edits[n_prior_edits - 1] if n_prior_edits else (0, 0, 0, 0)
        )
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with `output(match)`, which may be of any length.

    If `lower` is set, the text is lowercased first, which is much faster than case-insensitive
    matching.
    """

    pattern: re.Pattern
    output: Callable[[re.Match], str]
    lower: bool = False

    def __call__(self, source: str) -> Rewrite:
        if self.lower:
            # Preserve offsets: the dotted capital I is the only letter that grows when lowercased.
            source = source.replace("İ", "i").lower()
        edits: list[tuple[int, int, int, int]] = []

        def replace(match: re.Match) -> str:
            replacement = self.output(match)
            if replacement != match[0]:
                start = match.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
                edits.append((start, start + len(replacement), *match.span()))
            return replacement

        return Rewrite(self.pattern.sub(replace, source), edits)


@lru_cache(maxsize=1 << 14)
def _normalize_character(character: str) -> str:
    if character in _HOMOGLYPH_MAP:
        return _HOMOGLYPH_MAP[character]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdigit():
        return str(unicodedata.digit(character))
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


def _bracketed_pattern(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


_DIGIT_NAME = "|".join(_DIGITS)
_DOT_NAMES = "dot|punkt|punto"
_DOT = (
    rf"{_bracketed_pattern(_DOT_NAMES + '|point|[.]')}| (?:{_DOT_NAMES}) |_dot_|-dot-"
)
_AT = rf"{_bracketed_pattern('at|arroba|arobase|@')}| (?:arroba|arobase|@) |_at_"

# "un" is usually an article, so treat it as a digit only next to a digit name, a dot or a plus.
_AFTER_DIGIT_NAME = "|".join(rf"(?<=\b{name}[ -]un)" for name in _DIGITS)
_UNAMBIGUOUS_DIGIT_NAME = "|".join(name for name in _DIGITS if name != "un")
_DIGIT = rf"{_UNAMBIGUOUS_DIGIT_NAME}|un(?:(?=[ -](?:{_DIGIT_NAME})\b|\.\w)|(?<=[.+]un)|{_AFTER_DIGIT_NAME})"

# Decode HTML character references and percent-encoded "+", "." and "@".
ESCAPES = Transducer(
    re.compile(
        r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);|%(2[bBeE]|40)"
    ),
    lambda match: chr(int(match[1], 16)) if match[1] else html.unescape(match[0]),
)

# Strip invisible characters and normalize full-width, styled and lookalike characters to ASCII.
# Accented letters are preserved.
HOMOGLYPHS = Transducer(
    re.compile(r"[^\x00-\x7f\xc0-\xff]"), lambda m: _normalize_character(m[0])
)

# Collapse repeated spaces and line breaks next to an obfuscated separator into a single space.
_SPELLED_OUT = rf"\b(?:at|{_DOT_NAMES}|arroba|arobase)\b"
_BEFORE_SPACE = re.compile(rf"(?:{_SPELLED_OUT}\s*[\])}}>]?|[\[({{<][.@][\])}}>])\Z")
_AFTER_SPACE = re.compile(rf"(?:[\[({{<]\s*+)?{_SPELLED_OUT}|[\[({{<][.@][\])}}>]")


def _collapse_whitespace(match: re.Match) -> str:
    text, (start, end) = match.string, match.span()
    adjacent_separator = _AFTER_SPACE.match(text, end) or _BEFORE_SPACE.search(
        text, max(start - 12, 0), start
    )
    return " " if adjacent_separator else match[0]


EXTRA_WHITESPACE = Transducer(
    re.compile(r"[ \t\r\n](?:\s++|(?<! ))"), _collapse_whitespace, lower=True
)

# Avoid false positives on "at": determiners that follow it in ordinary prose, and extensions that
# mark a dotted word as a program or file name.
_DETERMINERS = "a|an|the|this|that|my|our|your|his|her|its|their"
_FILE_EXTENSIONS = frozenset(
    "css csv doc exe html js json md net pdf php png py ts txt zip".split()
)


def _normalize_separator(match: re.Match) -> str:
    """Return the symbol for an obfuscated separator.

    A bare "at" is common in prose, so it is replaced only when followed by an obfuscated dot or
    preceded by a likely email local part.
    """
    if match.lastgroup == "bare":
        previous_word = match.string[
            max(match.start() - 64, 0) : match.start()
        ].rpartition(" ")[2]
        is_local_part = re.search(r"[a-z][._0-9]+[a-z0-9]+\Z", previous_word)
        return (
            "@"
            if is_local_part
            and previous_word.rpartition(".")[2] not in _FILE_EXTENSIONS
            else match[0]
        )
    return {"at": "@", "dot": ".", "plus": "+"}[match.lastgroup]


SEPARATORS = Transducer(
    re.compile(
        rf"(?=[ _\[({{<p-])(?:(?P<at>{_AT}"
        rf"| at (?!(?:{_DETERMINERS}) )(?=[a-z0-9.-]{{1,63}}+(?:{_DOT}))"
        r"|-at-(?=[a-z0-9-]{1,63}-dot-))"
        rf"|(?P<dot>{_DOT}| \. (?=[a-z0-9]))"
        r"|(?P<bare> at (?=[a-z0-9-]{1,63}+\.[a-z]))"
        rf"|(?P<plus>\bplus (?=[0-9]|(?:{_DIGIT_NAME})\b)))"
    ),
    _normalize_separator,
    lower=True,
)

# Replace the letters O and l with 0 and 1 when they are adjacent to a digit.
LETTERS_AS_DIGITS = Transducer(
    re.compile(r"[ol](?<![a-z].)(?:[ol]*+(?=[0-9])|(?<=[0-9].)[ol]*+(?![a-z]))"),
    lambda match: match[0].replace("o", "0").replace("l", "1"),
    lower=True,
)

# Convert digit names and concatenate consecutive ones, so "one nine two" becomes "192".
SPELLED_DIGITS = Transducer(
    re.compile(rf"\b({_DIGIT})\b(?:(?:, |[ -])(?=(?:{_DIGIT_NAME})\b))?"),
    lambda match: _DIGITS[match[1]],
    lower=True,
)

# Expand spoken forms such as "double five", and "oh" for zero before another digit name.
_REPEATS = {"double": 2, "triple": 3}
SPOKEN_DIGITS = Transducer(
    re.compile(
        rf"\b(?:(double|triple) (oh|{_DIGIT_NAME})\b|oh(?=(?: oh)?[ -](?:{_DIGIT_NAME})\b))"
    ),
    lambda match: " ".join(
        [(match[2] or "oh").replace("oh", "zero")] * _REPEATS.get(match[1], 1)
    ),
    lower=True,
)

DEOBFUSCATORS = (
    ESCAPES,
    HOMOGLYPHS,
    EXTRA_WHITESPACE,
    SPOKEN_DIGITS,
    SEPARATORS,
    LETTERS_AS_DIGITS,
    SPELLED_DIGITS,
)
