"""License detection by word-level matching of marked-up templates.

A template is license text with two kinds of markup, similar to that of the SPDX license list:

- ``<<beginOptional>>`` ... ``<<endOptional>>`` marks an optional region. These can be nested.
- ``<<var;name="holder";match=".{1,20}">>`` is a wildcard that matches any 1 to 20 words, and
  ``<<var;name="verb";match="licensed|released">>`` matches one of the listed phrases.

All other text is required. Words are runs of letters, digits and non-ASCII characters, with A to Z
lowercased, so punctuation, comment markers and line breaks are ignored.
"""

import re
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from springshed.llm.arrays import changes, list_array, struct_array
from springshed.llm.text import ALNUM_WORD_PATTERN, TextBlock, make_text_udf

# Special transition symbols: epsilon and wildcard. All other symbols are template word ids.
_NOTHING, _ANY_WORD = -1, -2

_SCAN_RESULT_SCHEMA = """n_words bigint, matches array<struct<label: string, template: string,
    start_word: bigint, end_word: bigint, start: bigint, end: bigint, exact_words: bigint>>"""

# An NFA stored as a list of (symbol, next state) transitions per state. Transitions only lead to
# higher-numbered states; the first state is the start state and the last is the accepting state.
Automaton = list[list[tuple[int, int]]]


class LicenseTemplate(NamedTuple):
    """One variant of a license text. ``name`` distinguishes variants with the same ``label``."""

    label: str
    name: str
    markup: str


def load_builtin_templates() -> list[LicenseTemplate]:
    """Load the license templates bundled with the library."""
    contents = files(__package__).joinpath("license_templates.txt").read_text("utf-8")
    _, *parts = re.split(r"^\[(\S+) (\S+)\]$", contents, flags=re.MULTILINE)
    return [
        LicenseTemplate(*parts[start : start + 3]) for start in range(0, len(parts), 3)
    ]


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] | None = None
) -> DataFrame:
    """Add ``n_words`` and ``matches`` to every row of ``docs``, in one scan without a shuffle.

    The longest match is reported for each template and start word. Each match has the ``label`` and
    ``template`` name, its span in words (``start_word`` to ``end_word``, exclusive) and in code
    points (``start``, ``end``), and ``exact_words``, the number of words not matched by a wildcard.
    Matches are sorted by position in the text.

    Null or empty text has no words, and long text is never truncated. Rows are processed
    independently, so ids may be null or duplicated, and empty input gives empty output. Existing
    ``n_words`` and ``matches`` columns are replaced; other columns pass through. Invalid markup
    raises ``ValueError``.
    """
    templates = load_builtin_templates() if templates is None else templates
    word_ids: dict[bytes, int] = {}
    automata = [compile_template(template.markup, word_ids) for template in templates]
    vocabulary = pa.array(word_ids, pa.binary())
    labels = pa.array([template.label for template in templates], pa.string())
    names = pa.array([template.name for template in templates], pa.string())

    def scan_block(block: TextBlock) -> pa.StructArray:
        words = block.lower().words(ALNUM_WORD_PATTERN)
        tokens = (
            pc.index_in(words.to_arrow(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        results = [
            _find_longest_matches(automaton, tokens, words.bounds)
            for automaton in automata
        ]
        template_idx = np.repeat(
            np.arange(len(results)), [spans.shape[1] for spans in results]
        )
        spans = np.hstack([np.zeros((3, 0), np.int64), *results])
        order = np.argsort(spans[0], kind="stable")
        (starts, ends, exact_counts), template_idx = (
            spans[:, order],
            template_idx[order],
        )
        text_idx = words.text_of(starts)
        char_offsets = block.code_points(
            text_idx, np.stack([words.starts[starts], words.ends[ends - 1]])
        )
        matches = struct_array(
            label=labels.take(template_idx),
            template=names.take(template_idx),
            start_word=starts - words.bounds[text_idx],
            end_word=ends - words.bounds[text_idx],
            start=char_offsets[0],
            end=char_offsets[1],
            exact_words=exact_counts,
        )
        return struct_array(
            n_words=words.counts, matches=list_array(matches, text_idx, block.size)
        )

    scan_result = make_text_udf(scan_block, _SCAN_RESULT_SCHEMA)("text")
    return docs.withColumns(
        {"n_words": scan_result["n_words"], "matches": scan_result["matches"]}
    )


def compile_template(markup: str, word_ids: dict[bytes, int]) -> Automaton:
    """Compile template markup into a word-level NFA, adding unseen words to ``word_ids``."""
    transitions: Automaton = [[]]

    def add_sequence(state: int, symbols: Sequence[int]) -> int:
        for symbol in symbols:
            transitions[state].append((symbol, len(transitions)))
            state = len(transitions)
            transitions.append([])
        return state

    def merge_branches(states: Sequence[int]) -> int:
        for state in set(states):
            transitions[state].append((_NOTHING, len(transitions)))
        transitions.append([])
        return len(transitions) - 1

    def tokenize(text: str) -> list[int]:
        words = re.findall(ALNUM_WORD_PATTERN.encode(), text.encode().lower())
        return [word_ids.setdefault(word, len(word_ids)) for word in words]

    state, optional_stack = 0, []
    for segment in re.split(r"(<<.*?>>)", markup, flags=re.DOTALL):
        var_match = re.fullmatch(r'<<var;.*?match="([^"]*)".*>>', segment, re.DOTALL)
        if segment == "<<beginOptional>>":
            optional_stack.append(state)
        elif segment == "<<endOptional>>" and optional_stack:
            state = merge_branches([optional_stack.pop(), state])
        elif var_match and (
            wildcard := re.fullmatch(r"\.\{(\d+),(\d+)\}", var_match[1])
        ):
            min_words, max_words = map(int, wildcard.groups())
            exit_states = [add_sequence(state, [_ANY_WORD] * min_words)]
            for _ in range(max_words - min_words):
                exit_states.append(add_sequence(exit_states[-1], [_ANY_WORD]))
            state = merge_branches(exit_states)
        elif var_match and all(phrases := [*map(tokenize, var_match[1].split("|"))]):
            state = merge_branches([add_sequence(state, phrase) for phrase in phrases])
        elif segment.startswith("<<"):
            raise ValueError(f"cannot read the markup {segment}")
        else:
            state = add_sequence(state, tokenize(segment))
    if optional_stack:
        raise ValueError("an optional region is not closed")
    if _accepts_without_literals(transitions):
        raise ValueError("a template needs some mandatory wording")
    return transitions


def _accepts_without_literals(automaton: Automaton) -> bool:
    return len(automaton) - 1 in _reachable_states(automaton, {_NOTHING, _ANY_WORD})


def _reachable_states(automaton: Automaton, symbols: set[int]) -> set[int]:
    reachable = {0}
    for state, transitions in enumerate(automaton):
        if state in reachable:
            reachable.update(
                target for symbol, target in transitions if symbol in symbols
            )
    return reachable


def _find_longest_matches(
    automaton: Automaton, tokens: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the start, end and exact word count of the longest match at each matching position.

    All NFA paths advance together, one state at a time, and never cross a text boundary.
    """
    can_start = np.zeros(len(tokens), bool)
    for state in _reachable_states(automaton, {_NOTHING}):
        for symbol, _ in automaton[state]:
            can_start |= True if symbol == _ANY_WORD else tokens == symbol
    starts = np.flatnonzero(can_start)
    text_ends = bounds[np.searchsorted(bounds, starts, "right")]
    pending = {0: [np.stack([starts, starts, np.zeros_like(starts), text_ends])]}
    while pending:
        state = min(pending)
        incoming = pending.pop(state)
        paths = np.hstack(incoming)
        if len(incoming) > 1:
            paths = paths[:, np.lexsort((-paths[2], -paths[1], paths[0]))]
            paths = paths[:, changes(paths[0], paths[1])]
        if not automaton[state]:
            return paths[:3, changes(paths[0])]
        for symbol, target in automaton[state]:
            next_paths = paths
            if symbol != _NOTHING:
                next_paths = paths[:, paths[1] < paths[3]]
                if symbol != _ANY_WORD:
                    next_paths = next_paths[:, tokens[next_paths[1]] == symbol]
                    next_paths[2] += 1
                next_paths[1] += 1
            if next_paths.size:
                pending.setdefault(target, []).append(next_paths)
    return np.zeros((3, 0), np.int64)
