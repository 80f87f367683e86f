"""In-task matching for patterns that risk stack overflow or catastrophic backtracking in Java.

RE2, which runs in linear time, handles most of them. For word boundaries, possessive quantifiers,
lookarounds and backreferences it runs a looser pattern as a prefilter, and only the texts that pass
go to a backtracking matcher. That matcher has a time budget proportional to its input length.
A search that exceeds the budget is reported as *undecided*, never as a non-match.
"""

import math
import time
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from toposift.functions.syntax import (
    LAST_LINE_END,
    Boundary,
    Char,
    Group,
    Node,
    Opaque,
    Repeat,
    parse,
)

# Time budget added per input character; a few hundred times the cost of a plain scan.
SECONDS_PER_CHARACTER = 2e-5

# The backtracking matcher unrolls counted repetitions, so reject any that exceed this many nodes.
_MAX_UNROLLED = 100_000

_SIMPLE_CASE_FOLDING_FLAGS = "(?V1-f)"
_LINEAR_BOUNDARIES = {
    r"\A": r"\A",
    r"\Z": r"\z",
    "(?m:^)": "(?m:^)",
    "(?m:$)": "(?m:$)",
}
_UNDECIDED_ERRORS = (
    NotImplementedError,
    TimeoutError,
    RecursionError,
    MemoryError,
    regex.error,
)


def _render_quantifier(node: Repeat) -> str:
    return f"{{{node.least},{'' if node.most == math.inf else int(node.most)}}}"


def _render_backtracking_pattern(node: Node, unroll_factor: int = 1) -> str:
    match node:
        case Group(opening, alternatives):
            rendered = (
                "".join(
                    _render_backtracking_pattern(item, unroll_factor) for item in branch
                )
                for branch in alternatives
            )
            return f"{opening}{'|'.join(rendered)})"
        case Repeat(body, min_count) if (
            unroll_factor * (min_count + 1) <= _MAX_UNROLLED
        ):
            return f"(?:{_render_backtracking_pattern(body, unroll_factor * (min_count + 1))}){_render_quantifier(node)}{node.mode}"
        case Char(source) | Boundary(source) | Opaque(str(source)):
            return source
    raise NotImplementedError(node)


class _LinearPattern:
    """An RE2 pattern (`spelling`) matching a superset of what a syntax tree matches.

    `exact` is true if the two are equivalent. Each character class is expanded to its members that
    occur in the input, so both matchers agree on flags, case and Unicode properties.
    """

    def __init__(self, tree: Group, alphabet: str):
        self._alphabet, self.exact = alphabet, True
        self.spelling = self._spell(tree, True)

    def _spell(self, node: Node, is_last: bool) -> str:
        match node:
            case Char(source):
                members = regex.findall(
                    _SIMPLE_CASE_FOLDING_FLAGS + source, self._alphabet
                )
                escaped = "".join(rf"\x{{{ord(member):x}}}" for member in members)
                return f"[{escaped}]" if members else r"\P{Any}"
            case Repeat(body, _, max_count, mode):
                self.exact &= mode != "+"
                return f"(?:{self._spell(body, is_last and max_count <= 1)}){_render_quantifier(node)}"
            case Group(opening, alternatives, consumes=True):
                self.exact &= opening != "(?>"
                return f"(?:{'|'.join(self._spell_all(items, is_last) for items in alternatives)})"
            case Boundary(source) if source in _LINEAR_BOUNDARIES:
                return _LINEAR_BOUNDARIES[source]
            case Boundary(source) if source == LAST_LINE_END:
                self.exact &= is_last or "\n" not in self._alphabet
                return r"\n?\z" if is_last else "(?m:$)"
            case Opaque(None):
                raise NotImplementedError(node)
        self.exact = False
        return "(?s:.*)" if isinstance(node, Opaque) else ""

    def _spell_all(self, items: list[Node], is_last: bool) -> str:
        indexed_items = enumerate(items, 1)
        return "".join(
            self._spell(item, is_last and i == len(items)) for i, item in indexed_items
        )


class PatternSearch:
    """Matcher for one pattern and its flags, with `patience` seconds of slack in its time budget."""

    def __init__(self, pattern: str, patience: float):
        self._tree = parse(pattern)
        self._patience = patience
        self._allowance = patience

    def _backtrack(self, search: Callable, text: str) -> bool:
        self._allowance = min(
            self._allowance, self._patience
        ) + SECONDS_PER_CHARACTER * len(text)
        start_time = time.process_time()
        result = search(text, timeout=max(self._allowance, 0))
        self._allowance -= time.process_time() - start_time
        return result is not None

    def _search(self, texts: pa.Array) -> np.ndarray:
        re2_pattern = _LinearPattern(
            self._tree, "".join(set("".join(texts.to_pylist())))
        )
        try:
            mask, is_exact = (
                np.array(pc.match_substring_regex(texts, re2_pattern.spelling)),
                re2_pattern.exact,
            )
        except pa.ArrowInvalid:
            mask, is_exact = np.ones(len(texts), bool), False
        if not is_exact and mask.any():
            matcher = regex.compile(
                _SIMPLE_CASE_FOLDING_FLAGS + _render_backtracking_pattern(self._tree)
            )
            candidates = texts.filter(mask).to_pylist()
            mask[mask] = [self._backtrack(matcher.search, text) for text in candidates]
        return mask

    def found_in(self, texts: pa.Array) -> np.ndarray | None:
        """Return a mask of the texts that contain a match, or None if any is undecided."""
        encoded = texts.dictionary_encode()
        try:
            return self._search(encoded.dictionary)[encoded.indices.to_numpy()]
        except _UNDECIDED_ERRORS:
            return None


def _split_by_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["search"].to_numpy())) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def judge(
    batches: Iterator[pa.RecordBatch], patience: float
) -> Iterator[pa.RecordBatch]:
    """Yield each `row` whose `text` matches its `pattern`, plus one row per `undecided` search.

    The input must be sorted by `search`. Once a search is undecided, its other rows are skipped.
    """

    def get_search_key(batch: pa.RecordBatch) -> tuple[int, str]:
        return batch["search"][0].as_py(), batch["pattern"][0].as_py()

    for (_, pattern), search_batches in groupby(
        _split_by_search(batches), get_search_key
    ):
        search = PatternSearch(pattern, patience)
        for batch in search_batches:
            mask = search.found_in(batch["text"])
            rows = batch["row"][:1] if mask is None else batch["row"].filter(mask)
            yield pa.record_batch(
                {"row": rows, "undecided": np.full(len(rows), mask is None)}
            )
            if mask is None:
                break
