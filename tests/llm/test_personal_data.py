"""PII detection tests. All addresses and numbers are synthetic or reserved for examples."""

import re
import time
from collections import Counter
from functools import partial
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipmeter.llm.personal_data import find_personal_data, detect_pii
from tests.llm import texts


def passes_luhn(digits):
    return (
        sum(int(d) for i, c in enumerate(digits[::-1]) for d in str(int(c) << i % 2))
        % 10
        == 0
    )


def find_regex_matches(text):
    def digits_only(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 13 <= len(digits_only(s)) <= 19 and passes_luhn(digits_only(s)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits_only(s)) <= 15),
    }
    return [
        (kind, *match.span(), False)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.-_ +()é\n",
    "a",
    "b.c",
    "1",
    "25",
    "300",
    "1.2.",
    "4111 1111 ",
    "11111111",
    " dot ",
    "two",
]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_unobfuscated_pii_matches_reference_regexes(text):
    assert [
        match for match in detect_pii(text) if not match.disguised
    ] == find_regex_matches(text)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "Jo DOT Doe AT example DOT com"),
        ("email", "jo(at)example.org"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER O}e@ex\N{CYRILLIC SMALL LETTER A}mple.org",
        ),
        ("email", "jo＠exam\N{ZERO WIDTH SPACE}ple．org"),
        ("email", "ofﬁce [dot] jo@example.ﬁ"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("email", "jo.doe at example.org"),
        ("phone", "+1 2O2 555 Ol43"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four" + " one" * 15),
        ("card", "quatre" + " un" * 15),
        ("phone", "plus one, two zero two 555 zero one four three"),
        ("phone", "+49 drei null 23125 eins zwei fünf"),
        ("phone", "plus one two oh two triple five oh one four three"),
        (
            "phone",
            "plus double four double seven double oh nine double oh one two three",
        ),
        ("email", "&#106;o&#x40;example&period;org"),
        ("email", "jo%40example%2Eorg"),
        ("email", "jo-at-example-dot-org"),
        ("email", "jo @ example . org"),
        ("ip", "192 . 0 . 2 . 7"),
    ],
)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguise):
    prefix = "İ 😀 ﬂ\N{SOFT HYPHEN} two (dot) see: "
    assert (kind, len(prefix), len(prefix + disguise), True) in detect_pii(
        f"{prefix}{disguise}; bye"
    )


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. Bring one or two dots.",
        "See us at example.org",
        "3 @ 4.50",
        "Look at the dot com years",
        "Get node.js at example.com",
        "See stay-at-home.example.org",
        "Look at this . Then go",
        "Oh one more double room, 100%40 times &#1114112; &#x1;",
        "un 111111111111117",
    ],
)
def test_ordinary_text_is_not_flagged_as_obfuscated_pii(text):
    assert not any(match.disguised for match in detect_pii(text))


def test_detects_generated_obfuscations_without_matching_surrounding_text():
    rng = Random(0)
    prose = "look at the dot com boom at noon, one or two dots (at last); see a.js at home".split()

    def obfuscate(name, symbol):
        left, right = (rng.choice([" ", "  ", "\n", " \r\n ", "\t"]) for _ in range(2))
        spelled = rng.choice([name, name.upper()])
        bracketed = rng.choice(["[{}]", "({})", "<{}>", "[ {} ]"]).format(spelled)
        return rng.choice(
            [bracketed, left + bracketed + right, f"{left}[{symbol}]{right}"]
        )

    for i in range(500):
        kind, identifier = rng.choice(
            [("email", f"jo{i}@example.org"), ("ip", "192.0.2.7")]
        )
        replacers = {
            "@": partial(obfuscate, "at", "@"),
            ".": partial(obfuscate, "dot", "."),
        }
        obfuscated = "".join(
            replacers[c]() if c in replacers else c for c in identifier
        )
        prefix, suffix = (
            " ".join(prose[rng.randrange(len(prose)) :]) for _ in range(2)
        )
        span = len(prefix) + 2, len(prefix) + 2 + len(obfuscated)
        assert detect_pii(f"{prefix}: {obfuscated}; {suffix}") == [(kind, *span, True)]


def test_avoids_catastrophic_backtracking():
    start_time = time.process_time()
    for text in (
        "a" * 200_000,
        "7" * 200_000,
        "a@" * 100_000,
        "+1" + " " * 200_000,
        "1" * 9000 + ".1.1.1",
    ):
        assert detect_pii(text) == []
    assert time.process_time() - start_time < 10


def test_masking_handles_edge_case_rows_and_column_collisions(spark):
    padding = "word " * 50_000
    rows = [
        (1, None),
        (2, ""),
        *[(None, "to jo (at) example.org, 192.0.2.7")] * 2,
        (3, padding + "a@b.c"),
    ]
    result = find_personal_data(
        texts.with_clashing_columns(texts.table(spark, rows), "identifiers")
    )
    assert texts.collect_row_counts(result, "doc_id", "masked_text") == Counter(
        [(1, ""), (2, ""), *[(None, "to [EMAIL], [IP]")] * 2, (3, padding + "[EMAIL]")]
    )
    texts.assert_carries_columns(result)


def test_handles_empty_table(spark):
    texts.assert_handles_empty_table(spark, find_personal_data, "identifiers")
