"""Secrets in texts: known shapes, and literals assigned to sensitive names.

Three patterns find well-known shapes. Beyond them, lines that hold an
assignment are lexed into pairs of a name and a literal, in the syntaxes of
source code and configuration files (``a = "x"``, ``a: x``, ``"a": "x"``,
``a => 'x'``, ``export A=x``, ``a: str = "x"``). A literal may also stand on
the lines below its name: in triple quotes or backticks, after a line that ends
in the assignment, or as the ``value`` of a ``name``. A name assigned to another name passes its
literals on, also where they follow later, and a literal counts as a secret when one of the names it reaches
is sensitive and the literal looks random enough for it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SEPARATOR = re.compile(r"[:=]")
_WORD_TYPE = r"""[&*]*(?:'\w+[\x20\t]+)?(?:mut[\x20\t]+)?[A-Za-z_][A-Za-z_.]*(?:8|16|32|64)?(?:::\w+)*"""
_ONE_TYPE = rf"""{_WORD_TYPE}(?:[<\[(][^=:;"\n]*[>\])])?[?!]?"""
#: A name with what may follow it before the sign of assignment, and its type.
_TARGET = (
    r"""(?<![\w.$-])[\d.-]*+([A-Za-z_$][\w.$-]*+)["'\])]*+"""
    rf"""(?:(?:[?!]?[\x20\t]*:[\x20\t]*|[\x20\t]+(?=string\b))((?>{_ONE_TYPE}(?:[\x20\t]*\|[\x20\t]*{_ONE_TYPE})*))"""
    r"""(?=[\x20\t]*=(?![=>])))?[\x20\t]*(?::=|=>|[:=])[\x20\t]*"""
)
_PAIR = re.compile(_TARGET + r"""(?:"([^"\n]*)"|'([^'\n]*)'|`([^`\n]*)`|([^\s"',;`][^\s"',;]*))""")
_QUOTED_BLOCK = re.compile(_TARGET + r"""(?:[A-Za-z]{0,2}(\"{3}|'{3}|`))""")
_OPEN_END = re.compile(_TARGET + r"""(?:[|>][0-9+-]*|[(\[])?[\x20\t]*\\?[\x20\t\r]*$""")
_LINE_VALUE = re.compile(
    r"""[\x20\t]*(?:-[\x20\t]+)?(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"',;(){}]+))[\x20\t]*[,;)\]+\\]*[\x20\t\r]*$"""
)
_KEY_START = re.compile(r"""[\s"'-]*$""")
_TEMPLATE = re.compile(r"\s|\$[{(]|\{\{|%[({]|^<.*>$|^\w+\(.*\)$")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: How strongly a word in a name marks its value as a secret.
SENSITIVE_WORDS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "private": 0.6, "auth": 0.6, "key": 0.6,
    "access": 0.3, "api": 0.3, "encryption": 0.4, "signing": 0.4, "client": 0.1,
}
#: Randomness in bits from which a literal under a fully sensitive name counts.
MIN_BITS = 24.0


class Span(NamedTuple):
    start: int
    end: int
    kind: int
    secret_start: int
    secret_end: int


def name_score(name: str) -> float:
    """How sensitive a target name is, from 0 to 1."""
    return min(1.0, sum(SENSITIVE_WORDS.get(w.lower(), 0.0) for w in _NAME_WORD.findall(name)))


def literal_bits(literal: str, letters: bool = False) -> float:
    """Shannon information of a literal; none for references and templates, nor
    for words unless ``letters`` says that they count."""
    if (literal.isalpha() and not letters) or _TEMPLATE.search(literal):
        return 0.0
    n = len(literal)
    return -sum(c * math.log2(c / n) for c in Counter(literal).values())


def _is_secret(score: float, literal: str, plain: bool) -> bool:
    """Whether a literal looks random enough for its name's score. A ``plain``
    literal can't be a reference, so a password may consist of letters only."""
    return score > 0 and score * literal_bits(literal, letters=plain and score >= 1) >= MIN_BITS


def _lines_below(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Literals that stand alone on the more indented lines after the line ``start:end``."""
    indent = len(text[start:end]) - len(text[start:end].lstrip())
    while end < len(text):
        start, end = end + 1, text.find("\n", end + 1)
        end = len(text) if end < 0 else end
        line = text[start:end]
        value = _LINE_VALUE.match(text, start, end)
        if not value or len(line) - len(line.lstrip()) <= indent:
            return
        yield value.span(value.lastindex)


def _literals_below(text: str, start: int, end: int) -> Iterator[tuple[str, tuple[int, int]]]:
    """Names assigned on the line ``start:end``, with literals that the lines below hold."""
    for m in _QUOTED_BLOCK.finditer(text, start, end):
        close = text.find(m[3], m.end())
        at = m.end()
        if m[3] == "`" and close <= end:
            continue  # a pair on one line
        for line in text[at : max(at, close)].split("\n"):
            word = line.strip()
            first = at + line.index(word)
            yield m[1], (first, first + len(word))
            at += len(line) + 1
    m = _OPEN_END.search(text, start, end)
    # After a colon only a key that starts its line has its value below; others open a block of code.
    if m and ("=" in text[m.end(1) : end] or _KEY_START.match(text, start, m.start())):
        for span in _lines_below(text, start, end):
            yield m[1], span


def _lines_with_assignments(text: str):
    end = -1
    for found in _SEPARATOR.finditer(text):
        if found.start() > end:
            start = text.rfind("\n", 0, found.start()) + 1
            end = text.find("\n", found.start())
            end = len(text) if end < 0 else end
            yield start, end


def find_secrets(text: str | None) -> list[Span]:
    """All spans in code points, by start and then kind. The part to hide is
    the literal of an assignment, also behind a type, otherwise the whole span."""
    if not text:
        return []
    spans = [Span(*m.span(), kind, *m.span()) for kind, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    literals: dict[str, set[tuple[int, int]]] = {}  # of each name seen so far
    later: dict[str, str] = {}  # names with the name they take a value from that hasn't come yet
    sensitive: set[tuple[int, int]] = set()
    called, called_end = "", 0  # by a pair ``name: X``, for the ``value`` that follows
    for start, end in _lines_with_assignments(text):
        typed = {}
        for m in _PAIR.finditer(text, start, end):
            value = m.lastindex
            reached = literals.get(m[6], set()) if value == 6 else set()
            own = reached or {m.span(value)}
            literals[m[1]] = own
            later.pop(m[1], None)
            if value == 6 and not reached:
                later[m[1]] = m[6]
            score = name_score(m[1])
            if m[2]:  # in ``note: password = x`` the type is a name, too
                typed[m.start(2)] = m.span(value)
                score = max(score, name_score(m[2]))
            if m[1].lower() in ("name", "key"):
                called, called_end = m[value], m.end()
            elif m[1].lower() == "value" and called:
                score = max(score, name_score(called) if text.count("\n", called_end, m.start()) <= 1 else 0)
                called = ""
            if score:
                plain = reached or value < 6 or not (text[m.end() : end].strip() or " =" in m[0])
                sensitive |= {s for s in own if _is_secret(score, text[slice(*s)], plain)}
        below: dict[str, set[tuple[int, int]]] = {}
        for name, span in _literals_below(text, start, end):
            below.setdefault(name, set()).add(span)
            if _is_secret(name_score(name), text[slice(*span)], True):
                sensitive.add(span)
        literals |= below
        for name in below:
            later.pop(name, None)
        for m in _ASSIGN.finditer(text, start, end):
            if len(m[2]) >= 6:
                spans.append(Span(*m.span(), 0, *typed.get(m.start(2), m.span(2))))
    for name, source in later.items():
        score = name_score(name)
        passed = {name}
        while score and source in later and source not in passed:
            passed.add(source)
            source = later[source]
        if score and source not in later:
            sensitive |= {s for s in literals.get(source, ()) if _is_secret(score, text[slice(*s)], True)}
    # A literal inside a part that is hidden anyway is not told again.
    hidden = sorted((s.secret_start, s.secret_end) for s in spans if s.secret_end <= s.end)
    starts, reach = [s for s, _ in hidden], [0, *accumulate((e for _, e in hidden), max)]
    spans += [Span(a, b, 3, a, b) for a, b in sensitive if reach[bisect_right(starts, a)] < b]
    return sorted(spans, key=lambda s: (s.start, s.kind, s.end))


def secrets(text: Column | str) -> Column:
    """An array of spans ``(kind, start, end, secret_start, secret_end)`` of a
    text column: in code points, ends exclusive; empty for a null text."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,secret_start:int,secret_end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), *((n, pa.int32()) for n in (
            "start", "end", "secret_start", "secret_end"))]))
        return pa.array(
            [[{**s._asdict(), "kind": KINDS[s.kind]} for s in find_secrets(t)] for t in texts.to_pylist()], kind
        )

    return scan(text)


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``.

    All rows and columns stay; ``n_chars``, where there is one, follows the
    text. Null texts stay null."""

    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        return pa.array([_hidden(t, mark) for t in texts.to_pylist()], pa.string())

    out = docs.withColumn("text", hide("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def _hidden(text: str | None, mark: str) -> str | None:
    parts, at = [], 0
    for start, end in sorted((s.secret_start, s.secret_end) for s in find_secrets(text)):
        if at <= start < end:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text
