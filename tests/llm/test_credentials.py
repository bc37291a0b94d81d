import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from spendtrail.llm.guessing import PasswordStrengthEstimator, character_bits
from tests.llm.corpus import generate_random_text

# All passwords and keys in this file are synthetic test data.
PATTERN_CASES = [
    "😀 é TOKEN' := x Api_Key\"  =  'abcdef0123456789abcdef' end",
    "secret=short secret=password=abcdefghijklm token: AKIAMADEUPFORTEST00",
    "AKIA0123456789ABC AKIA0123456789ABCD xAKIAAKIA0123456789",
    "0123456789abcde 0123456789abcdef 0123456789ABCDEF",
    "toKen = abcdefghijklmnop paſſword = abcdefghijklmnop token\t= abcdefghijklmnop",
    f"{generate_random_text(1, 200_000)} passwd:AAAABBBBCCCC",
]
GUESSER = PasswordStrengthEstimator()


def reference_pattern_matches(text):
    keyword_pattern = re.sub(
        "[a-z]",
        lambda m: f"[{m[0]}{m[0].upper()}]",
        "password|passwd|secret|token|api_?key",
    )
    assignments = re.finditer(
        rf"""({keyword_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text
    )
    matches = [
        (m.start(), 0, "assign", m.end()) for m in assignments if len(m[2]) >= 12
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


@pytest.mark.parametrize(
    ("password", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("nogard1987", ["word", "date"]),
        ("Summer24.12.2019", ["word", "date"]),
        ("zxcvbnm,./", ["keyboard_walk"]),
        ("k7!k7!k7!k7!", ["repeat"]),
        ("monkeyXq8vmonkey", ["word", "brute_force", "word"]),
    ],
)
def test_segments_passwords_into_expected_patterns(password, patterns):
    assert [segment.pattern for segment in GUESSER.cheapest(password)[1]] == patterns


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["love", "1999", "qwer", "aaa", "x", "7", "é", "!", "120599", "T3st"]
        ),
        max_size=5,
    )
)
def test_finds_minimum_entropy_segmentation(parts):
    password = "".join(parts)
    patterns = list(GUESSER.patterns(password))

    @cache
    def compute_min_bits(start):
        ends = range(start + 1, len(password) + 1)
        candidates = [
            (sum(map(character_bits, password[start:end])), end) for end in ends
        ]
        candidates += (
            [(segment.bits, segment.end) for segment in patterns[start]]
            if candidates
            else []
        )
        return min(
            (bits + 1 + compute_min_bits(end) for bits, end in candidates), default=0
        )

    bits, segments = GUESSER.cheapest(password)
    assert (
        bits
        == pytest.approx(compute_min_bits(0))
        == sum(segment.bits + 1 for segment in segments)
    )
    assert (
        "".join(password[segment.start : segment.end] for segment in segments)
        == password
    )
