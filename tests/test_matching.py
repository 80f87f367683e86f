"""Tests for the regex syntax tree and hazardous-pattern matchers, using Java regex as the reference."""

import re
import time
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from toposift.functions.matching import PatternSearch, judge
from toposift.functions.patterns import (
    CASE_INSENSITIVE_FLAGS,
    CASE_SENSITIVE_FLAGS,
    is_valid_pattern,
)

LETTERS = [*"aaabbAB 1.-]&İıiσςΣKſsé\n\r\xa0\u0663\u212a", "e\u0301", "𠊉"]
ATOMS = [
    *LETTERS,
    *r". \d \D \w \W \s \S \h \v \R \t \x61 \x{20289} \u0041 \0141 \cJ \. \Qa.\E \pL \P{L}".split(),
    *r"\p{IsGreek} \p{Alpha} \p{javaLetterOrDigit} \p{javaWhitespace} \uD840\uDE89".split(),
    *r"[a-c] [^a] []a] [a-] [a[b]] [^a[b]] [\]a] [\w&&[^b]] [^\W\d] [\s\S] [h-j] [\d-a]".split(),
    *r"^ $ \A \z \Z \G \1 \2 (?i) (?-i) (?s) (?x) (?m:$) #".split(),
]
GROUP_OPENERS = "( ( ( (?: (?i: (?-i: (?s: (?> (?= (?! (?<= (?<!".split()
QUANTIFIERS = [*[""] * 9, *"? * + ?? *? +? *+ ++ {2} {1,2} {2,} {0,1}{2}".split()]


def random_pattern(rng: Random, depth: int = 2) -> str:
    def random_term() -> str:
        if not depth or rng.random() < 0.75:
            return rng.choice(ATOMS) + rng.choice(QUANTIFIERS)
        opener = rng.choice(GROUP_OPENERS)
        inner = rng.choice("ab1") if "<" in opener else random_pattern(rng, depth - 1)
        # Regex engines differ on what a repeated group captures when it matches the empty string.
        return f"{opener}{inner})" + (
            "" if "(" in inner + opener[-1] else rng.choice(QUANTIFIERS)
        )

    alternatives = range(rng.choice([1, 1, 2]))
    return "|".join(
        "".join(random_term() for _ in range(rng.randint(1, 3))) for _ in alternatives
    )


def search_texts(pattern: str, *texts: str, patience: float = 1.0) -> list[bool] | None:
    matches = PatternSearch(CASE_INSENSITIVE_FLAGS + pattern, patience).found_in(
        pa.array(texts)
    )
    return None if matches is None else matches.tolist()


@pytest.mark.parametrize("flags", [CASE_INSENSITIVE_FLAGS, CASE_SENSITIVE_FLAGS])
def test_matchers_agree_with_java_regex(spark, flags):
    rng = Random(flags)
    texts = ["".join(rng.choices(LETTERS, k=rng.randrange(7))) for _ in range(60)]
    patterns_df = make_df(
        spark, "pattern string", [(flags + random_pattern(rng),) for _ in range(2500)]
    )
    java_matches = F.transform(
        F.lit(texts), lambda text: F.regexp_like(text, "pattern")
    )
    java_results = (
        patterns_df.filter(is_valid_pattern("pattern"))
        .select("pattern", java_matches)
        .collect()
    )
    assert len(java_results) > 2000
    for pattern, expected in java_results:
        actual = PatternSearch(pattern, 1.0).found_in(pa.array(texts))
        mismatches = [
            text for text, differs in zip(texts, actual != expected) if differs
        ]
        if re.search(r"\\[12]", pattern):
            # Only Java lets a backreference use a group inside a negative lookahead, or match ı to İ.
            mismatches = [
                text for text in mismatches if "(?!" not in pattern and "ı" not in text
            ]
        assert not mismatches, pattern


@pytest.mark.parametrize(
    "pattern, ending",
    [
        (r"(?i)(.*)(.*)(.*)\d{9}", "123456789"),
        (r"(?smx) ^ (.*) (.*) (.*) \d{9} $ # nine digits", "\n123456789\nmore"),
        (r"(?-i:(ñ+)+X)$", "X\n"),
        (r"^((\p{javaLowerCase}|\d))+\d$", "7"),
    ],
)
def test_flags_and_properties_run_in_linear_time_without_backtracking(
    monkeypatch, pattern, ending
):
    monkeypatch.setattr(PatternSearch, "_backtrack", None)
    start_time = time.process_time()
    assert search_texts(pattern, "ñ" * 5000 + "x", "ñ" * 5000 + ending) == [False, True]
    assert time.process_time() - start_time < 1


def test_relaxed_pattern_prefilters_texts_before_backtracking():
    pattern = "(.*)" * 10 + r"\1[0-9]{9}"
    assert search_texts(pattern, "Kingdom of the Isles" * 200, "Zone 123456789") == [
        False,
        True,
    ]
    assert search_texts(r"\b(?<word>\w+) \k<word>\b", "Pago Pago", "Pago Pagoda") == [
        True,
        False,
    ]


def test_timeout_is_cumulative_across_texts():
    texts = ["a" * 41 + f"!{i}" for i in range(5000)]
    assert search_texts(r"^(\w+)(\w+)(\w+)\3\2\1!", texts[0], patience=0.2) == [False]
    assert search_texts(r"^(\w+)(\w+)(\w+)\3\2\1!", *texts, patience=0.2) is None


def test_timed_out_search_skips_remaining_batches_and_next_search_runs():
    def make_batch(search_id: int, pattern: str) -> pa.RecordBatch:
        row = {
            "row": search_id,
            "search": search_id,
            "pattern": pattern,
            "text": "a" * 2001 + "!",
        }
        return pa.RecordBatch.from_pylist([row])

    batches = [
        *[make_batch(1, r"^(\w+)(\w+)(\w+)(\w+)\4\3\2\1!")] * 1000,
        make_batch(2, "(a)+!"),
    ]
    result = pa.Table.from_batches(judge(iter(batches), 0.05))
    assert result.to_pydict() == {"row": [1, 2], "undecided": [True, False]}
