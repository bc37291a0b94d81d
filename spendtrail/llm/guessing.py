"""Estimate password strength from the minimum-cost segmentation into patterns that an attacker tries first.

Costs are in bits (the base-2 logarithm of the number of guesses), so segment costs are additive. The model follows
Wheeler, "Low-Budget Password Strength Estimation" (2016).
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import accumulate
from math import inf, log2
from typing import NamedTuple

# Placeholders, common passwords and common base words, most likely first.
COMMON_WORDS = """
    password secret example changeme test your here none null true false token key api dummy sample default redacted
    hidden required string value placeholder todo admin root user guest login welcome letmein pass master access my the
    love iloveyou hello monkey dragon sunshine princess football baseball soccer hockey shadow superman batman trustno
    freedom whatever starwars computer internet server database system private secure super magic hunter killer ninja
    summer winter spring autumn january february march april june july august september october november december
    monday friday sunday michael jennifer jordan thomas robert daniel jessica charlie ashley andrew david john anna
    apple orange banana cherry cookie cheese coffee chocolate pepper flower purple yellow silver golden black blue red
    green tiger horse eagle angel happy lucky family friend money house music london paris berlin google change me
""".split()
# US keyboard rows as (unshifted keys, shifted keys, indent in half-key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)
_KEY_POSITIONS = {
    key: (indent + 2 * column, row, shifted)
    for row, (*layers, indent) in enumerate(_KEYBOARD_ROWS)
    for shifted, layer in enumerate(layers)
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(-2, 0), (2, 0), (-1, -1), (1, -1), (-1, 1), (1, 1)}
# Maps uppercase letters and common leetspeak substitutions to lowercase letters.
_UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + "@4310$5!7", string.ascii_lowercase + "aaeiossit"
)
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}|{_YEAR}([-./_]?){_MONTH}\3{_DAY}",
    re.ASCII,
)
_FULL_YEAR = re.compile(r"(?:19|20)\d\d", re.ASCII)
_YEAR_RANGE_SIZE = 200
# Match both lazily and greedily: the shortest and longest repeated units can differ, as in "aabaab".
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,32}?)\1+", re.DOTALL),
    re.compile(r"(.{1,32})\1+", re.DOTALL),
)
# Longer keyboard walks are split into multiple segments.
_MAX_WALK_LENGTH = 32
_SEGMENT_BITS = 1.0


class Segment(NamedTuple):
    """A span of a password, with the pattern it matches and its guessing cost in bits."""

    pattern: str
    start: int
    end: int
    bits: float


class PasswordStrengthEstimator:
    """Estimates guessing cost from a dictionary of `words` (most likely first), dates, repeats and keyboard walks."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        ranked_words = reversed(list(enumerate(words, 1)))
        self._ranks = {
            word.translate(_UNLEET_TABLE): rank for rank, word in ranked_words
        }
        self._longest_word = max(map(len, self._ranks), default=0)

    def cheapest(self, password: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost in bits, including a one-bit penalty per segment, and the segments, in linear time."""
        brute_force_bits = [0.0, *accumulate(map(character_bits, password))]
        cost = [0.0] + [inf] * len(password)
        backpointers: list[Segment | None] = [None] * len(cost)

        def relax(segment: Segment) -> None:
            if (total := cost[segment.start] + segment.bits + _SEGMENT_BITS) < cost[
                segment.end
            ]:
                cost[segment.end], backpointers[segment.end] = total, segment

        # The brute-force cost of a character does not depend on where its segment starts, so track only the best start.
        best_start = 0
        for start, segments in enumerate(self.patterns(password)):
            if (
                cost[start] - brute_force_bits[start]
                < cost[best_start] - brute_force_bits[best_start]
            ):
                best_start = start
            relax(
                Segment(
                    "brute_force",
                    best_start,
                    start + 1,
                    brute_force_bits[start + 1] - brute_force_bits[best_start],
                )
            )
            for segment in segments:
                relax(segment)

        path, end = [], len(password)
        while end:
            path.append(backpointers[end])
            end = backpointers[end].start
        return cost[-1], path[::-1]

    def patterns(self, password: str) -> Iterator[list[Segment]]:
        """Yield, for each position, the word, date, keyboard walk and repeat matches that start there."""
        normalized = password.translate(_UNLEET_TABLE)
        repeats: dict[int, list[Segment]] = {}
        for start, end, unit in sorted(
            {
                (*m.span(), m[1])
                for regex in _REPEAT_PATTERNS
                for m in regex.finditer(password)
            }
        ):
            bits = self.cheapest(unit)[0] + log2((end - start) // len(unit))
            repeats.setdefault(start, []).append(Segment("repeat", start, end, bits))
        for start in range(len(password)):
            word_matches = self._words(password, normalized, start)
            yield [
                *word_matches,
                *_match_dates(password, start),
                *_match_keyboard_walks(password, start),
                *repeats.get(start, ()),
            ]

    def _words(self, password: str, normalized: str, start: int) -> Iterator[Segment]:
        for end in range(start + 2, min(start + self._longest_word, len(password)) + 1):
            word = normalized[start:end]
            for is_reversed, rank in enumerate(
                (self._ranks.get(word), self._ranks.get(word[::-1]))
            ):
                if rank:
                    original = password[start:end]
                    substitution_bits = (
                        1
                        if original == word.upper()
                        else sum(a != b for a, b in zip(original, word))
                    )
                    yield Segment(
                        "word", start, end, log2(rank) + is_reversed + substitution_bits
                    )


def character_bits(character: str) -> float:
    """Return the brute-force cost in bits of a character, based on its class: digit, letter or other."""
    return log2(
        10
        if character in string.digits
        else 26 if character in string.ascii_letters else 33
    )


def _match_dates(password: str, start: int) -> Iterator[Segment]:
    if password[start] not in string.digits:
        return
    if _FULL_YEAR.match(password, start):
        yield Segment("date", start, start + 4, log2(_YEAR_RANGE_SIZE))
    for end in range(start + 6, min(start + 10, len(password)) + 1):
        if date_match := _DATE.fullmatch(password, start, end):
            yield Segment(
                "date",
                start,
                end,
                log2(365 * _YEAR_RANGE_SIZE) + 2 * any(date_match.groups()),
            )


def _match_keyboard_walks(password: str, start: int) -> Iterator[Segment]:
    bits = log2(len(_KEY_POSITIONS))
    prev_offset = None
    for end in range(start + 2, min(start + _MAX_WALK_LENGTH, len(password)) + 1):
        prev_key = _KEY_POSITIONS.get(password[end - 2])
        curr_key = _KEY_POSITIONS.get(password[end - 1])
        if (
            not prev_key
            or not curr_key
            or (offset := (curr_key[0] - prev_key[0], curr_key[1] - prev_key[1]))
            not in _ADJACENT_KEY_OFFSETS
        ):
            return
        bits += (offset != prev_offset) * log2(len(_ADJACENT_KEY_OFFSETS)) + (
            prev_key[2] != curr_key[2]
        )
        prev_offset = offset
        if end - start >= 3:
            yield Segment("keyboard_walk", start, end, bits + log2(end - start))
