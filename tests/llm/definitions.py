"""Naive reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter
from itertools import combinations

import xxhash


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def deduplicate_and_sort(rows):
    """Return the distinct (id, text) rows, sorted by ID (nulls last) and then by the signed hash of the text."""

    def sort_key(row):
        digest = xxhash.xxh64_intdigest((row[1] or "").encode(), 42)
        return row[0] is None, row[0] or 0, digest - (digest >> 63 << 64)

    return sorted(set(rows), key=sort_key)


def find_repeated_window_positions(rows, tokenize, window_size):
    """Map each distinct row to the token positions covered by a previously seen sliding window."""
    seen, positions = set(), {}
    for row in deduplicate_and_sort(rows):
        tokens, positions[row] = tokenize(row[1]), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                positions[row].update(range(start, start + window_size))
            seen.add(window)
    return positions


def find_duplicate_ngram_positions(words, size):
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def simhash(text, size=3):
    words = words_of(lower_ascii(text))
    shingles = [
        words[start : start + size] for start in range(len(words) - size + 1)
    ] or [words] * bool(words)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def best_two_fit(lengths, capacity):
    unpacked, sequences = sorted(lengths, reverse=True), []
    while unpacked:
        packed = []
        for length in list(unpacked):
            if sum(packed) + length <= capacity:
                packed.append(length)
                unpacked.remove(length)
        available_capacity = capacity - sum(packed[:-1])
        pairs = [
            (a + b, b, a)
            for a, b in combinations(unpacked, 2)
            if packed[-1] < a + b <= available_capacity
        ]
        if len(packed) > 1 and pairs:
            _, shorter, longer = max(pairs)
            unpacked.remove(shorter)
            unpacked.remove(longer)
            unpacked = sorted([*unpacked, packed[-1]], reverse=True)
            packed[-1:] = [longer, shorter]
        sequences.append(packed)
    return sequences


def _extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_card_number(text):
    digits = _extract_digits(text)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}


def find_well_formed_pii(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
