"""Column expressions that generate candidate PII spans and extract their classification features.

The generators are tuned for recall. They overlap, and they also match order numbers, versions and times. The patterns
use possessive quantifiers and match only at the start of a character run, so a megabyte of letters or digits is
scanned in linear time without growing the stack.
"""

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    conv,
    flatten,
    forall,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from placard.llm.expressions import let, exclusive_scan

CONTEXT_CHARS = 32

# Context keywords that typically precede each kind of PII. Key order breaks ties between spans.
KIND_CUES = {
    "email": "mail|contact|write|reach",
    "ip": r"\bip|host|client|address|login|connect",
    "card": "card|visa|amex|credit|debit|pay",
    "phone": r"phone|\btel|call|mobile|fax|cell|contact|reach",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer",
}
PII_KINDS = list(KIND_CUES)
# Preceding keywords and trailing units that suggest a number is not PII.
_NON_PII_CUES = r"order|invoice|serial|sku|isbn|version|build|release|track|ticket|part|item|total|\bref|time|\bmac\b"
_UNIT_SUFFIX_PATTERN = r"^\s*(?:%(?!%)|(?:usd|eur|km|kg|ms|bytes|units|items|rows)\b)"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return weighted - when(weighted > 9, 9).otherwise(0)

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_term)
    has_card_length = length(_extract_digits(value)).between(14, 19)
    return when(has_card_length, aggregate(terms, lit(0), add) % 10 == 0).otherwise(
        False
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("double") <= 255, lit(False)),
    )


def _passes_iban_check(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return when(value.rlike("^[A-Z]{2}[A-Z0-9 ]{10,42}$"), remainder == 1).otherwise(
        False
    )


class CandidateGenerator(NamedTuple):
    """A rule that yields leftmost non-overlapping matches of ``pattern`` in texts matching the ``clue`` prefilter.

    A match that passes ``is_certain`` is treated as PII regardless of context.
    """

    kind: str
    clue: str
    pattern: str
    is_certain: Callable[[Column], Column] | None = None


_DIGIT_PATTERN = "[0-9]"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_PATTERN,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
    ),
    CandidateGenerator("card", _DIGIT_PATTERN, r"[0-9](?:[ -]?[0-9])++", _passes_luhn),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        r"dot\b",
        rf"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at )[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!\w)",
    ),
    CandidateGenerator(
        "card", _DIGIT_PATTERN, r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
    ),
    CandidateGenerator(
        "ssn", _DIGIT_PATTERN, r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT_PATTERN,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?(?!\w)",
    ),
)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches, their ``certain`` flags, and the text ``gaps`` before, between and after them."""

    def build_result(matches: Column) -> Column:
        found = struct(
            lit(generator.kind).alias("kind"),
            matches.alias("matches"),
            transform(
                matches, generator.is_certain or (lambda value: lit(False))
            ).alias("certain"),
            split(text, generator.pattern).alias("gaps"),
        )
        return when(size(matches) > 0, found)

    return let(regexp_extract_all(text, lit(generator.pattern), 0), build_result)


def _locate_matches(found: Column) -> Column:
    """Convert matches to candidates. Spark doesn't report match offsets, so sum match and gap lengths to get them."""

    def build_candidate(offset: Column, index: Column) -> Column:
        value = found.matches[index]
        gap = found.gaps[index]
        return struct(
            found.kind.alias("kind"),
            (offset + length(gap)).alias("start"),
            (offset + length(gap) + length(value)).alias("end"),
            found.certain[index].alias("certain"),
            value.alias("value"),
            lower(substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS)).alias("before"),
            lower(substring(found.gaps[index + 1], 1, CONTEXT_CHARS)).alias("after"),
        )

    segment_lengths = transform(
        found.matches, lambda value, index: length(found.gaps[index]) + length(value)
    )
    return transform(exclusive_scan(segment_lengths, add), build_candidate)


def generate_candidates(text: Column) -> Column:
    """Return all candidates, with ``kind``, ``start``, ``end``, ``certain``, ``value``, ``before`` and ``after``.

    Offsets are zero-based and in code points, and ``end`` is exclusive. ``text`` must not be null.
    """
    searches = [
        when(
            text.rlike(prefilter),
            array(
                *[
                    _find_matches(text, gen)
                    for gen in CANDIDATE_GENERATORS
                    if gen.clue == prefilter
                ]
            ),
        )
        for prefilter in dict.fromkeys(
            generator.clue for generator in CANDIDATE_GENERATORS
        )
    ]
    match_results = array_compact(flatten(array_compact(array(*searches))))
    return flatten(transform(match_results, _locate_matches))


def features(candidate: Column) -> Column:
    """Return a candidate's format and context features as an array of doubles."""
    kind = candidate.kind
    value = candidate["value"]
    before = candidate.before
    after = candidate.after
    has_kind_cue = coalesce(
        *[when(kind == name, before.rlike(cues)) for name, cues in KIND_CUES.items()]
    )
    format_features = [
        *[kind == name for name in PII_KINDS],
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit("[0-9A-Za-z]+")),
        length(regexp_extract(value, "[0-9A-Za-z]+", 0)),
        length(regexp_extract(reverse(value), "[0-9A-Za-z]+", 0)),
        *[
            value.rlike(pattern)
            for pattern in (
                r"[(\[]",
                r"\.",
                "-",
                " ",
                "::",
                "^[+(]?0",
                "^(?:19|20)[0-9]{2}",
            )
        ],
        _passes_luhn(value),
        _passes_iban_check(value),
    ]
    context_features = [
        has_kind_cue,
        before.rlike(_NON_PII_CUES),
        after.rlike(_UNIT_SUFFIX_PATTERN),
        before.rlike(r"(?:\w|[0-9][ .,:/-])\z"),
        after.rlike(r"^(?:\w|[ .,:/-][0-9])"),
    ]
    return array(
        *[feature.cast("double") for feature in format_features + context_features]
    )
