"""Place name normalization and tokenization, using Unicode letters, digits and whitespace."""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import islice

from pyspark.sql import Column
from pyspark.sql import functions as F

from toposift.functions.values import ColumnOrName, as_column

_LEADING_SPACE = r"(?U)\A\s++"
_TRAILING_SPACE = r"(?U)(?<!\s)\s++\z"

# An empty export name would be written to Spark's default partition for nulls.
FALLBACK_EXPORT_NAME = "_"

# All cased letters are below this code point and upper-case to at most three characters.
_CASED_CODE_POINT_LIMIT = 0x20000
_MAX_UPPER_CASE_LENGTH = 3

_MAX_CASE_VARIANTS = 256


@cache
def _build_inverse_upper_map() -> dict[str, list[str]]:
    chars_by_upper = defaultdict(list)
    for char in map(chr, range(_CASED_CODE_POINT_LIMIT)):
        if char.upper() != char:
            chars_by_upper[char.upper()].append(char)
    return dict(chars_by_upper)


def _case_variants(upper: str) -> Iterator[str]:
    """Yield every string whose upper-case form is `upper`."""
    if not upper:
        yield ""
    for size in range(1, min(len(upper), _MAX_UPPER_CASE_LENGTH) + 1):
        unchanged = [upper[0]] if size == 1 else []
        for prefix in unchanged + _build_inverse_upper_map().get(upper[:size], []):
            yield from (prefix + suffix for suffix in _case_variants(upper[size:]))


def equals_ignore_case(column: str, code: str) -> Column:
    """Return whether the column equals the code after upper-casing both.

    Short codes are expanded to an IN list of all case variants, which allows predicate pushdown.
    """
    variants = list(
        islice(_case_variants(code.upper()[:_MAX_CASE_VARIANTS]), _MAX_CASE_VARIANTS)
    )
    if max(len(variants), len(code.upper())) < _MAX_CASE_VARIANTS:
        return F.col(column).isin(variants)
    return F.upper(column) == code.upper()


def trim_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` strips only spaces."""
    return F.regexp_replace(text, f"{_LEADING_SPACE}|{_TRAILING_SPACE}", "")


def normalize_nfd(text: ColumnOrName) -> Column:
    """Apply canonical decomposition (NFD), using the ICU library bundled with Spark."""
    text = as_column(text)
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    decomposed = F.reflect(normalizer, F.lit("decompose"), text, F.lit(False))
    return F.when(F.octet_length(text) > F.length(text), decomposed).otherwise(text)


def name_key(name: ColumnOrName) -> Column:
    """Return a name's normalized match key: unaccented, lower-case, single-spaced words.

    Returns null if the name has no letters or digits.
    """
    normalized = F.lower(F.regexp_replace(normalize_nfd(name), r"\p{M}+", ""))
    return F.nullif(
        F.trim(F.regexp_replace(normalized, r"[^\p{L}\p{Nd}]+", " ")), F.lit("")
    )


def tokenize_key(key: ColumnOrName) -> Column:
    """Split a name key into its distinct tokens."""
    return F.array_distinct(F.split(key, " "))


def grams(text: ColumnOrName, size: int, char_class: str = ".") -> Column:
    """Return the distinct n-grams of `size` code points that all match `char_class`."""
    ngram_pattern = F.lit(f"(?s)(?=({char_class}{{{size}}})).")
    return F.array_distinct(F.regexp_extract_all(text, ngram_pattern, 1))


def export_name(country_name: ColumnOrName) -> Column:
    """Sanitize a country name for file paths. Keeps letters, digits and non-trailing whitespace."""
    sanitized = F.regexp_replace(country_name, r"(?U)[^\p{L}\p{Nd}\s]", "")
    trimmed = F.regexp_replace(sanitized, _TRAILING_SPACE, "")
    return F.regexp_replace(trimmed, r"\A\z", FALLBACK_EXPORT_NAME)
