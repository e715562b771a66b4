"""Normalization of trade names, addresses and phone numbers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

_APOSTROPHES = "'’"
_BRANCH_NUMBER_PATTERN = r"#\d+"
_WORD_PATTERN = r"[A-Z0-9\P{ASCII}]+"
_VALID_PHONE_PATTERN = r"\A(?!(\d)\1{9})\d{10}\z"


def ascii_upper(text: Column, delete: str = "") -> Column:
    """Uppercase only ASCII letters, regardless of locale, and remove the characters in ``delete``."""
    return translate(text, ascii_lowercase + delete, ascii_uppercase)


def name_words(dba: Column) -> Column:
    """Tokenize a trade name into uppercase words, removing apostrophes, branch numbers and punctuation."""
    normalized = regexp_replace(
        ascii_upper(dba, delete=_APOSTROPHES), _BRANCH_NUMBER_PATTERN, " "
    )
    return regexp_extract_all(normalized, lit(_WORD_PATTERN), 0)


def address_key(building: Column, street: Column, zipcode: Column) -> Column:
    """Build an address key that ignores ASCII case and spaces. Return null if any part is null."""
    # Spaces are stripped from each part, so a space is an unambiguous delimiter.
    building, street, zipcode = (
        ascii_upper(part, delete=" ") for part in (building, street, zipcode)
    )
    return concat(building, lit(" "), street, lit(" "), zipcode)


def phone_number(phone: Column) -> Column:
    """Normalize a phone number to ten digits. Return null for placeholders and numbers of any other length."""
    digits = regexp_replace(phone, r"\D", "")
    return when(digits.rlike(_VALID_PHONE_PATTERN), digits)
