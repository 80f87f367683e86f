"""Trait flags that enable index lookups for patterns without literals, like `\\d{4}` or `.{40}`.

A name has a trait if it contains a character from an uncommon category or reaches a length
threshold. Each trait is encoded as one lower-case letter, its *flag*. Case-folded text never
contains these letters, so flags can be indexed and joined on like any other n-gram.
"""

from collections.abc import Iterable

import numpy as np
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Character categories, roughly rarest first: digits, anything but letters and spaces, non-Latin
# blocks, non-ASCII, anything but ASCII letters and spaces, and anything but ASCII letters.
_CHAR_CATEGORIES = {
    "d": r"[\p{Nd}]",
    "s": r"[^\p{L}\p{M} ]",
    "f": r"[^\u0000-\u024f]",
    "u": r"[^\u0000-\u007f]",
    "o": r"[^a-zA-Z ]",
    "n": r"[^a-zA-Z]",
}

# Minimum number of characters for each length flag.
_LENGTH_THRESHOLDS = {"z": 256, "y": 64, "x": 32, "w": 20}

TRAIT_FLAGS = "".join([*_CHAR_CATEGORIES, *_LENGTH_THRESHOLDS])

# Java treats the Turkish dotted and dotless I as case variants of i.
I_CASE_VARIANTS = "iIİı"

_class_category_cache: dict[str, set[str]] = {}


def trait_flags(text: Column) -> Column:
    """Return the trait flags of a text. Characters unknown to Java match every category."""
    conditions = {
        flag: text.rlike(rf"[{category}\p{{Cn}}]")
        for flag, category in _CHAR_CATEGORIES.items()
    }
    conditions |= {
        flag: text.rlike(rf"(?s)\A.{{{min_length}}}")
        for flag, min_length in _LENGTH_THRESHOLDS.items()
    }
    return F.concat_ws(
        "", *[F.when(condition, flag) for flag, condition in conditions.items()]
    )


def _class_members(spelling: str) -> str:
    """Return all characters a character class can match, with or without case sensitivity."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    matches = (
        regex.findall(f"(?V1{case_flag}-f)(?:{spelling})++", all_chars)
        for case_flag in ("", "i")
    )
    members = "".join(map("".join, matches))
    return members + I_CASE_VARIANTS * any(
        letter in members for letter in I_CASE_VARIANTS
    )


def _class_categories(spelling: str) -> set[str]:
    """Return the categories shared by all members of a character class; empty if unparseable."""
    if spelling not in _class_category_cache:
        try:
            members = _class_members(spelling)
        except regex.error:
            members = ""
        shared_flags = {
            flag
            for flag, category in _CHAR_CATEGORIES.items()
            if regex.fullmatch(f"{category}++", members)
        }
        _class_category_cache[spelling] = shared_flags
    return _class_category_cache[spelling]


def required_trait_flags(char_classes: Iterable[str], length: int) -> str:
    """Return the flags of any text with a member of each class and at least `length` characters."""
    required_flags = {
        flag for flag, min_length in _LENGTH_THRESHOLDS.items() if length >= min_length
    }
    required_flags.update(*map(_class_categories, char_classes))
    return "".join(flag for flag in TRAIT_FLAGS if flag in required_flags)
