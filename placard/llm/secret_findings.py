"""Candidate detection and feature extraction for secret scanning."""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Set
from itertools import pairwise

# Credential patterns in priority order. The capture group is the secret. Each must be valid in both Python and RE2.
RULES = {
    "private_key": r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END [A-Z ]{0,32}-----)?)",
    "web_token": r"(?:^|[^\w-])(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})",
    "vendor_key": r"\b((?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[rs]k_(?:live|test)_)[\w-]{12,})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "assignment": r"""(?i:key|token|secret|passw(?:or)?d|pwd|credentials?)["']?[ \t]*[:=][ \t]*["']?([^\s"',;]{6,})""",
    "long_string": r"([\w+/-]{20,}={0,2})",
}
_PATTERNS = {rule: re.compile(pattern, re.ASCII) for rule, pattern in RULES.items()}

CONTEXT_CHARS = 48
WORD_LENGTHS = range(4, 13)
# Words commonly used in placeholder credentials.
PLACEHOLDER_WORDS = frozenset(
    "your here example sample dummy test fake change changeme replace insert placeholder secret password token "
    "access redacted none null xxxx".split()
)
# Keywords in the surrounding text or path that make a live credential more or less likely.
_SECRET_CUES = re.compile("key|token|secret|passw|pwd|auth|bearer|credential")
_NON_SECRET_CUES = re.compile(
    "sha|md5|hash|checksum|commit|digest|uuid|etag|integrity|revision|request|trace"
)
_NON_SENSITIVE_PATHS = re.compile("test|example|sample|fixture|mock|docs?/|readme|lock")
_SENSITIVE_PATHS = re.compile(r"\.env|config|settings|secret|credential|deploy|prod")
_CLASS_PAIRS = [left + right for left in "aA0_" for right in "aA0_"]


def find_secret_candidates(text: str) -> Iterator[dict]:
    """Yield candidate secrets in ``text``, skipping any that overlap a candidate from a higher-priority rule."""
    matched_mask = bytearray(len(text))
    for rule, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if matched_mask.find(1, start, end) < 0:
                matched_mask[start:end] = b"\1" * (end - start)
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                after = text[end : end + CONTEXT_CHARS]
                yield {
                    "rule": rule,
                    "start": start,
                    "end": end,
                    "value": match[1],
                    "before": before,
                    "after": after,
                }


def _character_class(character: str) -> str:
    return (
        "a"
        if character.islower()
        else "A" if character.isupper() else "0" if character.isdigit() else "_"
    )


def character_transitions(value: str) -> list[float]:
    """Return the relative frequencies of character-class bigrams, repeated characters and sequential characters."""
    n_bigrams = max(len(value) - 1, 1)
    pair_counts = Counter(map("".join, pairwise(map(_character_class, value))))
    deltas = Counter(ord(right) - ord(left) for left, right in pairwise(value))
    return [
        count / n_bigrams
        for count in (
            *[pair_counts[pair] for pair in _CLASS_PAIRS],
            deltas[0],
            deltas[1],
        )
    ]


def dictionary_coverage(value: str, dictionary: Set[str]) -> float:
    """Return the fraction of characters covered by dictionary words, ignoring the case of ``value``."""
    lowercased = value.lower()
    n_covered = 0
    covered_end = 0
    for start in range(len(lowercased)):
        ends = [
            start + length
            for length in WORD_LENGTHS
            if lowercased[start : start + length] in dictionary
        ]
        end = min(max(ends, default=0), len(lowercased))
        if end > covered_end:
            n_covered = n_covered + end - max(start, covered_end)
            covered_end = end
    return n_covered / max(len(lowercased), 1)


def _entropy(value: str) -> float:
    return -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )


def _hash_bag_of_words(words: list[str], n_buckets: int) -> list[bool]:
    active_buckets = {zlib.crc32(word.encode()) % n_buckets for word in words}
    return [bucket in active_buckets for bucket in range(n_buckets)]


def features(finding: dict, dictionary: Set[str]) -> list[float]:
    """Build a feature vector from a finding's ``value``, ``path``, and ``before`` and ``after`` context."""
    value = finding["value"] or ""
    path, before, after = (
        (finding[field] or "").lower() for field in ("path", "before", "after")
    )
    context_words = (
        re.findall("[a-z][a-z0-9]*", before)[-2:]
        + re.findall("[a-z][a-z0-9]*", after)[:1]
    )
    feature_values = [
        len(value),
        _entropy(value),
        *character_transitions(value),
        dictionary_coverage(value, dictionary),
        dictionary_coverage(value, PLACEHOLDER_WORDS),
        any(
            _PATTERNS[rule].match(value)
            for rule in ("private_key", "web_token", "vendor_key")
        ),
        *[bool(cues.search(path)) for cues in (_NON_SENSITIVE_PATHS, _SENSITIVE_PATHS)],
        *_hash_bag_of_words(re.findall("[a-z]+", path), 8),
        *[
            any(map(cues.search, context_words))
            for cues in (_SECRET_CUES, _NON_SECRET_CUES)
        ],
        *_hash_bag_of_words(context_words, 16),
        before.rstrip("\"' \t").endswith(("=", ":")),
        after.startswith("@"),
    ]
    return [float(feature) for feature in feature_values]
