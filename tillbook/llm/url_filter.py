"""Allow or block URLs using glob rules, evaluated together by a single bit-parallel automaton.

This is Shift-And (Baeza-Yates and Gonnet, "A New Approach to Text Searching", CACM 1992). Each rule
gets a start bit and one bit per character it requires, and the bits of all rules are packed
contiguously into 64-bit words. Consuming a character shifts the state left by one and keeps the
bits whose rule accepts that character at that position. A wildcard is a self-loop on the
preceding bit.

Rules are matched against the canonical URL: a dot, the lowercased host, and the path. The dot lets
``*.example.com/`` match a site and all its subdomains. A rule must match the entire string.
Equivalent addresses, e.g. with a port, ``%6Cogin`` or ``/a/../``, share one ``canonical`` form.

====================  ==========================================================
``?``                 any single character except ``/``
``[a-z]``, ``[!0-9]`` one character in the set, or one outside it except ``/``
``*``                 zero or more characters except ``/``
``**``                zero or more characters
====================  ==========================================================

Each character costs one step per word, and a word holds about three rules, so this scales to
thousands of rules. For millions of plain hosts, use a join instead.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import to_code_points, struct_array, make_text_udf
from tillbook.llm.corpus import valid_text

ALLOW, BLOCK = "allow", "block"
MAX_AUTOMATON_BYTES = 64 * 2**20

_GLOB_TOKEN_PATTERN = re.compile(r"\*+|\[!?.[^]]*]|.", re.DOTALL)
_CHAR_RANGE_PATTERN = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PORT_PATTERN = re.compile(r":[0-9]*\Z")
_PERCENT_ESCAPE_PATTERN = re.compile(r"%[0-9A-Fa-f]{2}")
# Unreserved characters, which are equivalent to their percent-encoded form.
_UNRESERVED_BY_ESCAPE = {
    f"%{ord(c):02X}": c for c in string.ascii_letters + string.digits + "-._~"
}
# An address that does not match this pattern is already canonical.
_NON_CANONICAL_PATTERN = r"^[^/]*([@:[:^ascii:]]|\.(/|$))|%|\.\.|//|/\.(/|$)"
_WORDS_AT_ONCE = 2**16
# Below this many words per step, NumPy call overhead exceeds the cost of the step itself.
_FEWEST_WORDS = 2**8
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


@dataclass(frozen=True)
class UrlRule:
    pattern: str
    verdict: str
    name: str | None = None
    # If true, match the raw host and path. Only the host's case is normalised.
    as_written: bool = False

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")


def escape(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?[]", r"[\g<0>]", text)


def _decode_unreserved(text: str) -> str:
    return _PERCENT_ESCAPE_PATTERN.sub(
        lambda match: _UNRESERVED_BY_ESCAPE.get(match[0].upper(), match[0].upper()),
        text,
    )


def canonical(address: str) -> str:
    """Return the normalised host and path, prefixed with a dot. See RFC 3986, section 6.2.2.

    The host is lowercased and stripped of user info, port and empty labels. Percent-encoded
    unreserved characters are decoded in a single pass, and other escapes are uppercased. ``.``,
    ``..`` and empty path segments are resolved.
    """
    authority, slash, path = address.partition("/")
    host = _decode_unreserved(
        _PORT_PATTERN.sub("", authority.rpartition("@")[2])
    ).lower()
    segments: list[str] = []
    for segment in _decode_unreserved(path).split("/"):
        if segments[-1:] == [""]:
            segments.pop()
        if segment == "..":
            del segments[-1:]
        segments.append("" if segment in (".", "..") else segment)
    return "." + ".".join(filter(None, host.split("."))) + slash + "/".join(segments)


def build_site_rules(
    sites: Iterable[tuple[str, str, str]], as_written: bool = False
) -> list[UrlRule]:
    """Build rules from (verdict, host, path) tuples, named by host and path, longest first.

    Each rule matches URLs on its host or any subdomain whose path starts with the given path.
    """
    named_sites = (
        (verdict, pc.ascii_lower(host).as_py() + path, path)
        for verdict, host, path in sites
    )
    normalise = str if as_written else canonical
    return [
        UrlRule(f"*{escape(normalise('.' + name))}{suffix}", verdict, name, as_written)
        for verdict, name, path in sorted(named_sites, key=lambda site: -len(site[1]))
        for suffix in (["**"] if path else ["", "/**"])
    ]


def _parse_ranges(token: str) -> tuple[list[tuple[int, int]], bool]:
    """Return a glob token's code point ranges and whether they are negated."""
    if token.startswith("**"):
        return [], True
    if token in ("*", "?"):
        return [(ord("/"), ord("/"))], True
    is_negated = token.startswith("[!") and len(token) > 3
    char_ranges = _CHAR_RANGE_PATTERN.findall(
        token[1 + is_negated : -1] if len(token) > 1 else token
    )
    char_ranges += [("/", "")] * is_negated
    return [(ord(first), ord(last or first)) for first, last in char_ranges], is_negated


def _build_bitmask(bits: Sequence[int], num_words: int) -> np.ndarray:
    is_set = np.zeros(64 * num_words, bool)
    is_set[bits] = True
    return np.packbits(is_set, bitorder="little").view("<u8")


class Automaton(NamedTuple):
    """Shift-And bitmasks for a set of patterns, stored as rows of 64-bit words.

    ``bounds`` splits the code points into half-open intervals (character classes) whose members
    every pattern treats identically. For class c, ``enters[c]`` holds the bits reachable from the
    preceding bit and ``stays[c]`` holds the bits with a self-loop. ``last_bits`` holds each
    pattern's accepting bit.
    """

    bounds: np.ndarray
    enters: np.ndarray
    stays: np.ndarray
    starts: np.ndarray
    accepting: np.ndarray
    last_bits: np.ndarray

    @classmethod
    def of(cls, patterns: Sequence[str]) -> Automaton:
        bits_by_token: dict[str, list[int]] = {}
        first_bits, last_bits, bit = [], [], -1
        for pattern in patterns:
            # Start bits have no incoming transition, so state cannot carry over between patterns.
            first_bits.append(bit := bit + 1)
            for token in _GLOB_TOKEN_PATTERN.findall(pattern):
                bit += not token.startswith("*")
                bits_by_token.setdefault(token, []).append(bit)
            last_bits.append(bit)

        parsed_tokens = {token: _parse_ranges(token) for token in bits_by_token}
        endpoints = (
            end
            for ranges, _ in parsed_tokens.values()
            for a, b in ranges
            for end in (a, b + 1)
        )
        bounds = np.unique([0, *endpoints])
        num_words = max(bit, 0) // 64 + 1
        if 2 * len(bounds) * num_words * 8 > MAX_AUTOMATON_BYTES:
            raise ValueError(
                f"{len(patterns)} rules are too many to be sent to every task."
            )

        enters, stays = np.zeros((2, len(bounds), num_words), np.uint64)
        for token, (ranges, is_negated) in parsed_tokens.items():
            in_ranges = np.zeros(len(bounds), bool)
            for first, last in ranges:
                in_ranges |= (first <= bounds) & (bounds <= last)
            table = stays if token.startswith("*") else enters
            table[in_ranges != is_negated] |= _build_bitmask(
                bits_by_token[token], num_words
            )
        starts = _build_bitmask(first_bits, num_words)
        accepting = _build_bitmask(last_bits, num_words)
        return cls(
            bounds, enters, stays, starts, accepting, np.array(last_bits, np.int64)
        )

    def among(self, is_selected: np.ndarray) -> Automaton:
        """Return a copy of the automaton in which only the selected patterns can match."""
        return self._replace(
            accepting=_build_bitmask(self.last_bits[is_selected], len(self.starts))
        )

    def first_matches(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1."""
        code_points, offsets = to_code_points(texts)
        classes = np.searchsorted(self.bounds, code_points, "right") - 1
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        matches = np.empty(len(texts), np.int64)
        batch_size = _WORDS_AT_ONCE // len(self.starts) + 1
        for start in range(0, len(texts), batch_size):
            rows = longest_first[start : start + batch_size]
            matches[rows] = self._first_accepted(
                self._run(classes, offsets[rows], lengths[rows])
            )
        return matches

    def _run(
        self, classes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Process texts in lockstep and return their final states. Requires longest-first order."""
        states = np.tile(self.starts, (len(offsets), 1))
        batch_steps = lengths[_FEWEST_WORDS // len(self.starts) :].max(initial=0)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(batch_steps))
        ):
            active_states = states[:num_active]
            step_classes = classes[offsets[:num_active] + step]
            shifted = active_states << _ONE
            shifted[:, 1:] |= active_states[:, :-1] >> _TOP_BIT
            active_states &= self.stays[step_classes]
            active_states |= shifted & self.enters[step_classes]
        for row in np.flatnonzero(lengths > batch_steps):
            remaining = classes[
                offsets[row] + batch_steps : offsets[row] + lengths[row]
            ]
            states[row] = self._run_alone(states[row], remaining.tolist())
        return states

    def _run_alone(self, state: np.ndarray, classes: list[int]) -> np.ndarray:
        """Process the remainder of one long text, with its state packed into a single integer."""

        def to_int(words: np.ndarray) -> int:
            return int.from_bytes(words.astype("<u8").tobytes(), "little")

        masks = {
            c: (to_int(self.enters[c]), to_int(self.stays[c])) for c in set(classes)
        }
        packed_state = to_int(state)
        for enters, stays in map(masks.get, classes):
            packed_state = (packed_state << 1) & enters | packed_state & stays
        return np.frombuffer(packed_state.to_bytes(state.nbytes, "little"), "<u8")

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accepting
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - _ONE))
        return np.where(bits != 0, np.searchsorted(self.last_bits, lowest_set_bit), -1)


def extract_host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Extract the lowercased host (from the first ``://`` to ``/``, ``?`` or ``#``) and the path."""
    host, path = (
        F.regexp_extract(valid_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _find_first_matching_rules(
    addresses: pa.Array, automaton: Automaton, as_written: np.ndarray
) -> np.ndarray:
    """Return the index of each address's first matching rule, or the rule count if none matches.

    Only addresses that may be non-canonical are matched again.
    """
    num_outcomes = len(as_written) + 1
    rule_indices = automaton.first_matches(addresses) % num_outcomes
    non_canonical_rows = np.flatnonzero(
        pc.match_substring_regex(addresses, _NON_CANONICAL_PATTERN)
    )
    raw_addresses = addresses.take(non_canonical_rows)
    canonical_addresses = pa.array(
        map(canonical, raw_addresses.to_pylist()), pa.string()
    )
    rule_indices[non_canonical_rows] = np.minimum(
        automaton.among(as_written).first_matches(raw_addresses) % num_outcomes,
        automaton.among(~as_written).first_matches(canonical_addresses) % num_outcomes,
    )
    return rule_indices


def _match_rule(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str) -> Column:
    rules_with_default = [*rules, UrlRule(None, otherwise)]
    outcomes = {
        "rule": [rule.name for rule in rules_with_default],
        "verdict": [rule.verdict for rule in rules_with_default],
        "pattern": [rule.pattern for rule in rules_with_default],
    }
    automaton = Automaton.of([rule.pattern for rule in rules])
    table = struct_array(
        **{name: pa.array(values, pa.string()) for name, values in outcomes.items()}
    )
    is_as_written = np.array([rule.as_written for rule in rules], bool)
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(
        (tuple(automaton), is_as_written, table)
    )

    def match_urls(urls: pa.Array) -> pa.Array:
        masks, as_written, outcome_table = broadcast_rules.value
        return outcome_table.take(
            _find_first_matching_rules(urls, Automaton(*masks), as_written)
        )

    address = F.concat(F.lit("."), *extract_host_and_path())
    return make_text_udf(match_urls, "rule string, verdict string, pattern string")(
        address
    )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the first matching rule's ``verdict``.

    ``rule`` and ``pattern`` are that rule's name and pattern. If no rule matches they are null and
    the verdict is ``otherwise``. If several rules match, the first one listed takes precedence.

    A URL that is null, empty or missing ``://`` is evaluated with an empty host and path. ``host``
    includes any port or user info, but only ``as_written`` rules match against those. Long URLs are
    not truncated. Rows, including duplicates, are evaluated independently and keep their other
    columns; the five new columns overwrite any with the same name. No shuffle is needed, and empty
    input produces empty output.
    """
    matched_rule = _match_rule(pages, rules, otherwise)
    rule_columns = {name: matched_rule[name] for name in ("rule", "verdict", "pattern")}
    return pages.withColumns(
        dict(zip(("host", "path"), extract_host_and_path())) | rule_columns
    )


def drop_blocked(
    pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = ALLOW
) -> DataFrame:
    """Return the rows that ``apply_url_rules`` allows, without adding columns."""
    return pages.filter(_match_rule(pages, rules, otherwise)["verdict"] == ALLOW)
