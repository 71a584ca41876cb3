"""Secrets in document texts, found through a trigram index.

Every rule is a regular expression. From its syntax follow trigrams that any match must
contain, as a Boolean query. An index of those trigrams is built over each slice of
documents; intersecting postings leaves the few documents on which a rule has to run. A
rule without mandatory trigrams scans every text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import product
from re import _constants as sre
from re import _parser as sre_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeops.llm.words import text_slices


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the group that must have at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1


_GAP = r"(?:\\[nr]|(?!-----)[^A-Za-z0-9+/=])++"  # between lines of a key at any indentation, also written as \n in a string
# From the BEGIN line to the END line. Without one: header fields, lines of key characters and a
# shorter last line, for which a word right after the key may be taken.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----(?:"
    r"[^-]*(?:-(?!----(?:BEGIN|END) )[^-]*)*-----END [A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----|"
    rf"(?:{_GAP}(?:Version|Comment|Hash|Charset|MessageID|Proc-Type|DEK-Info): (?:(?!-----)[^\r\n\\])*)*"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=]{{16,}})+(?:(?<!=)(?!(?:\r?\n){{2}}){_GAP}[A-Za-z0-9+/=]+)?(?:{_GAP}=[A-Za-z0-9+/]{{4}})?|{_GAP}[A-Za-z0-9+/=]+\s*\Z)?)"
)
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind: string, start: int, end: int>>"

# A query is a set of alternatives, each a set of trigrams that must all occur.
Query = frozenset
ANYTHING: Query = frozenset([frozenset()])
_MOST_STRINGS = 128


def _either(*queries: Query) -> Query:
    """Union, without alternatives that a weaker one makes redundant."""
    every = frozenset().union(*queries)
    return frozenset(a for a in every if not any(b < a for b in every))


def _both(one: Query, two: Query) -> Query:
    joined = frozenset(a | b for a, b in product(one, two))
    return _either(joined) if len(joined) <= _MOST_STRINGS else one


def _trigrams(text: str) -> frozenset:
    raw = text.encode().lower()
    return frozenset(raw[i : i + 3] for i in range(len(raw) - 2))


def _walk(tokens) -> tuple[set[str] | None, Query]:
    """(all strings the tokens can match, if few; what any match must contain)."""
    strings, query, whole = {""}, ANYTHING, True

    def close() -> None:
        nonlocal strings, query, whole
        query = _both(query, _either(frozenset(_trigrams(s) for s in strings)))
        strings, whole = {""}, False

    for kind, value in tokens:
        found, inner = None, ANYTHING
        if kind is sre.LITERAL:
            found = {chr(value)}
        elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            found = {chr(v) for _, v in value}
        elif kind is sre.SUBPATTERN:
            found, inner = _walk(value[3])
        elif kind is sre.BRANCH:
            parts = [_walk(branch) for branch in value[1]]
            inner = _either(*(q for _, q in parts))
            found = None if any(s is None for s, _ in parts) else set().union(*(s for s, _ in parts))
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT):
            least, most, body = value
            once, inner = _walk(body)
            if least == 0:
                inner = ANYTHING
            if once is not None and (least, most) == (0, 1):
                found = once | {""}
            elif once is not None and least == most == 1:
                found = once
        elif kind is sre.AT:
            continue
        if found is not None and len(strings) * len(found) <= _MOST_STRINGS:
            strings = {a + b for a, b in product(strings, found)}
        else:
            close()
            query = _both(query, inner if found is None else _either(frozenset(_trigrams(s) for s in found)))
    if whole:
        return strings, _either(frozenset(_trigrams(s) for s in strings))
    close()
    return None, query


def trigram_query(pattern: str) -> Query:
    """Lower-case trigrams (as UTF-8 bytes) of which every match of ``pattern`` has one alternative in full."""
    return _walk(sre_parser.parse(pattern))[1]


@lru_cache(maxsize=8)
def _compiled(rules: tuple[Rule, ...]):
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = sorted({t for q in queries for alternative in q for t in alternative})
    table = np.zeros(1 << 24, dtype=bool)
    table[[int.from_bytes(t, "big") for t in wanted]] = True
    return [re.compile(r.pattern, re.ASCII) for r in rules], queries, wanted, table


_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def trigram_postings(texts: pa.Array, wanted: list[bytes], table: np.ndarray) -> dict[bytes, np.ndarray]:
    """For each wanted trigram, the rows of ``texts`` that contain it."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    if raw is None or offsets[-1] - offsets[0] < 3:
        return {}
    data = _LOWER[np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]]]
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    at = np.flatnonzero(table[codes])
    codes, rows = codes[at], np.searchsorted(offsets - offsets[0], at, side="right") - 1
    return {t: np.unique(rows[codes == int.from_bytes(t, "big")]) for t in wanted}


def _candidates(query: Query, postings: dict[bytes, np.ndarray], rows: int) -> np.ndarray:
    if ANYTHING <= query:
        return np.arange(rows)
    none = np.empty(0, dtype=np.int64)
    found = [none]
    for alternative in query:
        lists = sorted((postings.get(t, none) for t in alternative), key=len)
        both = lists[0]
        for more in lists[1:]:
            both = np.intersect1d(both, more, assume_unique=True)
        found.append(both)
    return np.unique(np.concatenate(found))


def find_spans(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """For each text, its secrets as (start, rule number, end) in code points, in that order."""
    patterns, queries, wanted, table = _compiled(rules)
    result: list[list[tuple[int, int, int]]] = []
    for _, part in text_slices(texts):
        postings = trigram_postings(part, wanted, table)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(part))]
        values = part.to_pylist()
        for number, rule in enumerate(rules):
            for row in _candidates(queries[number], postings, len(part)):
                for m in patterns[number].finditer(values[row]):
                    if len(m[rule.group]) >= rule.length:
                        found[row].append((m.start(), number, m.end()))
        result += [sorted(spans) for spans in found]
    return result


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of a text as an array of (kind, start, end), by start and then rule order.

    Positions are code points, the end exclusive; matches of one kind do not overlap. NULL
    and empty texts have none.
    """

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans] for spans in find_spans(texts, rules)]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(found, pa.list_(kind))

    return scan(text)


def without_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with each secret, or run of overlapping secrets, replaced by ``[secret]``; NULL stays NULL."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        result = []
        for value, spans in zip(texts, find_spans(texts, rules), strict=True):
            value = value.as_py()
            if spans:
                parts, done = [], 0
                for start, _, end in spans:
                    if start >= done:
                        parts += [value[done:start], "[secret]"]
                    done = max(done, end)
                value = "".join([*parts, value[done:]])
            result.append(value)
        return pa.array(result, pa.string())

    return clean(text)
