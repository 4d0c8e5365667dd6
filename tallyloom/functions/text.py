"""String matching, cleaning and encoding repair."""

import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import null_as_false, map_lookup, true_condition_names

# The Windows-1252 characters for bytes 0x80 to 0x9F, and the Latin-1 characters for the same bytes.
_WINDOWS_CHARACTERS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_SAME_BYTES_IN_LATIN1 = _WINDOWS_CHARACTERS.encode("cp1252").decode("latin-1")

# Character classes required in a password, keyed by the violation reported when the class is missing.
_REQUIRED_CLASSES = {
    "no_upper": r"\p{Lu}",
    "no_lower": r"\p{Ll}",
    "no_digit": r"\p{Nd}",
    "no_symbol": r"[^\p{Lu}\p{Ll}\p{Nd}]",
}


def matches_whole(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches the regex. Anchoring with ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def equals_ignoring_case(text: Column, value: str) -> Column:
    """Check whether ``text`` equals ``value``, ignoring case for ASCII letters only."""
    return matches_whole(text, "(?i)" + re.escape(value))


def like_ignoring_case(text: Column, pattern: str) -> Column:
    """Match an SQL ``LIKE`` pattern, ignoring ASCII case: ``%`` matches any substring and ``_`` one character."""
    wildcards = {"%": ".*", "_": "."}
    return matches_whole(
        text,
        "(?is)" + "".join(wildcards.get(char, re.escape(char)) for char in pattern),
    )


def contains_letter(text: Column) -> Column:
    """Check whether ``text`` contains a Unicode letter, returning false for null."""
    return null_as_false(text.rlike(r"\p{L}"))


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip(text: Column) -> Column:
    """Remove leading and trailing ASCII whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(string.whitespace))


def remove_all(text: Column, substrings: Iterable[str]) -> Column:
    """Remove all occurrences of each literal substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving the rest unchanged."""
    return F.coalesce(map_lookup(text, replacements), text)


def repair_mojibake(text: Column) -> Column:
    """Undo one round of UTF-8 being incorrectly decoded as Latin-1 or Windows-1252.

    The text changes only if every character maps to a single byte and those bytes are valid UTF-8, so
    correctly decoded text is left unchanged.
    """
    # Most text has no start of a multi-byte sequence, so this check skips the more expensive steps.
    looks_like_mojibake = text.rlike(rf"[\xC2-\xF4][\x80-\xBF{_WINDOWS_CHARACTERS}]")
    is_encodable = matches_whole(text, rf"[\x00-\xFF{_WINDOWS_CHARACTERS}]*+")
    original_bytes = F.encode(
        F.translate(text, _WINDOWS_CHARACTERS, _SAME_BYTES_IN_LATIN1), "ISO-8859-1"
    )
    decoded = F.try_validate_utf8(original_bytes.cast("string"))
    return F.coalesce(F.when(looks_like_mojibake & is_encodable, decoded), text)


def normalize_tokens(text: Column) -> Column:
    """Split a comma-separated list into trimmed, lowercase tokens, replacing each inner space with ``_``."""
    return F.transform(
        F.split(F.lower(text), ","), lambda token: F.translate(strip(token), " ", "_")
    )


def token_weight_sum(tokens: Column, weights: Mapping[str, int]) -> Column:
    """Sum the weights of an array of tokens. Unknown tokens count as 0 and duplicates count each time."""
    return F.aggregate(
        tokens,
        F.lit(0).cast("bigint"),
        lambda total, token: total + F.coalesce(map_lookup(token, weights), F.lit(0)),
    )


def password_violations(password: Column, min_length: int) -> Column:
    """Return an array of the rules a password violates. Null or short passwords report only ``too_short``."""
    violations = true_condition_names(
        {name: ~password.rlike(pattern) for name, pattern in _REQUIRED_CLASSES.items()}
    )
    return F.when(F.length(password) >= min_length, violations).otherwise(
        F.array(F.lit("too_short"))
    )
