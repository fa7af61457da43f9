"""Secrets in texts, found by patterns and by reading assignments.

Patterns catch what looks like a secret wherever it stands. The second pass lexes
source and configuration syntax into name-literal pairs: quoted strings of all kinds, also
joined from parts, indented blocks, bare values, and defaults of lookups. It follows names
to the literals assigned to them earlier in the text, and scores each literal by how
sensitive its target's name is and how much the literal looks like a real value.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lextally.sources.tables import read_table

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
# Runs of these characters never overlap, so a minimum length drops the short ones.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}+")
_HEX = re.compile(r"[0-9a-f]{32,}+")

# What a literal can be assigned to: name = , name: , "name": , name := , name => ,
# name: type = , and the default of a lookup, ("name", . Possessive repeats keep the search
# linear.
_TARGET = re.compile(
    r"""(?<![\w.$-])(?P<name>[A-Za-z_$][\w.$-]*+)["'\]]*+[ \t]*+
    (?::[ \t]*+[A-Za-z_][\w.\[\]]*+[ \t]*+(?==[^=>]))?+
    (?::=|=>|[:=](?![:=/]))[ \t]*+
    |\([ \t]*+["'](?P<key>[A-Za-z_$][\w.$-]*+)["'][ \t]*+,[ \t]*+""",
    re.VERBOSE | re.ASCII,
)
# A call or name whose result is used only if it isn't empty: f(x) or "literal".
_FIRST_CHOICE = re.compile(r"[\w.$]++(?:[(\[][^()\[\]\n]*+[)\]])?+[ \t]*+(?:\bor\b|\|\||\?\?)[ \t]*+", re.ASCII)
_QUOTE = re.compile(r"[rbfuRBFU]{0,2}(\"{3}|'{3}|[\"'`])")
_BODIES = {quote: re.compile(rf"(?:[^{quote}\\\n]|\\.)*+") for quote in "\"'`"}
_BARE = re.compile(r"""[^\s"'`#,;(){}<>\[\]+]++(?!\()""")
# Between the parts of one string: nothing or an operator, over line ends only if an
# operator, a backslash or an open bracket carries on.
_NEXT_PART = re.compile(r"[ \t]*+(?:(?:\+|\.\.?|\\)[ \t\\]*+(?:\r?\n[ \t]*+)?|\r?\n[ \t]*+(?:\+|\.\.?)[ \t]*+)?")
_NEXT_PART_IN_BRACKETS = re.compile(r"\s*+(?:\+|\.\.?)?\s*+")
_BLOCK = re.compile(r"[|>][+-]?\d?[ \t]*+\r?\n")
_LINE = re.compile(r"([ \t]*+)([^\r\n]*+)(?:\r?\n|$)")

_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_SENSITIVE = frozenset(
    "password passwd pwd passphrase secret token credential credentials apikey auth bearer".split()
)
_SENSITIVE_PAIRS = frozenset(
    "api key, access key, private key, secret key, signing key, encryption key, pass word, pass phrase".split(", ")
)
_PLACEHOLDER = re.compile(r"example|changeme|placeholder|your|dummy|redacted|xxx|\*\*\*|\$\{|%\(|none|null|true|false", re.I)
_LEAST_SCORE = 5
# Longer values, or ones joined from more parts, aren't credentials. The bounds keep names
# that are assigned to each other from piling up text.
_LONGEST_VALUE = 10_000
_MOST_PARTS = 50
# A default stands this close behind the name that asks for it.
_LONGEST_CALL = 100


def _name_score(name: str) -> int:
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    pairs = {f"{a} {b}" for a, b in zip(parts, parts[1:])}
    return 3 if _SENSITIVE.intersection(parts) or _SENSITIVE_PAIRS & pairs else 0


def _literal_score(value: str, quoted: bool) -> int:
    if len(value) < 8 or " " in value or _PLACEHOLDER.search(value):
        return -3
    counts = Counter(value)
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    kinds = (str.isdigit, str.islower, str.isupper, lambda c: not c.isalnum())
    mixed = sum(any(map(kind, counts)) for kind in kinds)
    return quoted + (bits >= 2.75) + (mixed >= 2) + (mixed >= 3)


@dataclass
class _Literal:
    """A literal's text and where its parts stand."""

    value: str
    parts: list[tuple[int, int]]
    quoted: bool


def _string_at(text: str, at: int) -> tuple[int, int, int] | None:
    """Start and end of the text inside the quotes that open at ``at``, and what follows."""
    opening = _QUOTE.match(text, at)
    if not opening:
        return None
    quote, start = opening[1], opening.end()
    end = text.find(quote, start) if len(quote) == 3 else _BODIES[quote].match(text, start).end()
    return (start, end, end + len(quote)) if end >= 0 and text.startswith(quote, end) else None


def _block_at(text: str, at: int, target: int) -> tuple[_Literal, int]:
    """The indented lines from ``at`` on that belong to the key at ``target``."""
    outer = len(_LINE.match(text, text.rfind("\n", 0, target) + 1)[1])
    parts = []
    while at < len(text):
        line = _LINE.match(text, at)
        if line[2] and len(line[1]) <= outer:
            break
        # Lines like -----BEGIN KEY----- only frame the value.
        if line[2] and not line[2].startswith("-----"):
            parts.append((line.start(2), line.start(2) + len(line[2].rstrip())))
        at = line.end()
    return _Literal("".join(text[a:b] for a, b in parts), parts, True), at


def _value_at(text: str, at: int, target: int, constants: dict[str, _Literal]) -> tuple[_Literal | None, int]:
    """The literal that the expression at ``at`` stands for, if any, and where to read on."""
    if block := _BLOCK.match(text, at):
        return _block_at(text, block.end(), target)
    if first := _FIRST_CHOICE.match(text, at):
        at = first.end()
    between = _NEXT_PART
    if text.startswith("(", at):
        between, at = _NEXT_PART_IN_BRACKETS, _NEXT_PART_IN_BRACKETS.match(text, at + 1).end()
    found, end = _Literal("", [], False), at
    while True:
        if string := _string_at(text, at):
            start, stop, end = string
            found = _Literal(found.value + text[start:stop], [*found.parts, (start, stop)], True)
        else:
            bare = _BARE.match(text, at)
            known = bare and constants.get(bare[0].rstrip("."))
            if known and len(found.parts) + len(known.parts) <= _MOST_PARTS:
                found = _Literal(found.value + known.value, found.parts + known.parts, found.quoted or known.quoted)
            elif bare and not found.parts:
                found = _Literal(bare[0], [bare.span()], False)
            else:
                break
            end = bare.end()
        more = between.match(text, end)
        # A name goes on only after an operator; strings may also just follow each other.
        if not more[0].strip() and not _QUOTE.match(text, more.end()) or len(found.parts) >= _MOST_PARTS:
            break
        at = more.end()
    return (found if found.parts else None), end


def _literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals that end up under sensitive names. Comments are read like code: a
    secret isn't safe for being commented out."""
    constants: dict[str, _Literal] = {}
    at, asking, asked_at = 0, "", -1
    while target := _TARGET.search(text, at):
        name = target["name"] or target["key"]
        literal, at = _value_at(text, target.end(), target.start(), constants)
        at = max(at, target.end())
        if literal is None:
            asking, asked_at = name, target.end()
            continue
        risk = _name_score(name)
        if len(literal.value) > _LONGEST_VALUE:
            continue
        if target["name"]:
            constants[name] = literal
        elif asked_at >= 0 and target.start() - asked_at < _LONGEST_CALL and "\n" not in text[asked_at : target.start()]:
            # name = lookup("key", "default"): the default belongs to both names.
            risk = max(risk, _name_score(asking))
            constants[asking] = literal
        if risk and risk + _literal_score(literal.value, literal.quoted) >= _LEAST_SCORE:
            yield from literal.parts


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in the text, in characters, by start and
    then by kind. A literal inside a span of another kind isn't listed again."""
    if not text:
        return []
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        starts = sorted(a for _, a, _ in spans)
        # The farthest end of all spans up to each start settles what lies inside one.
        ends = list(accumulate((b for _, _, b in sorted(spans, key=lambda s: s[1])), max))
        for start, end in dict.fromkeys(_literals(text)):
            before = bisect_right(starts, start)
            if not before or ends[before - 1] < end:
                spans.append(("literal", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


_SCHEMA = "doc_id BIGINT, n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING, n_literal BIGINT"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            spans = secret_spans(text.as_py())
            n = Counter(kind for kind, *_ in spans)
            base = _joined([s for s in spans if s[0] != "literal"])
            digest = hashlib.sha256(base.encode()).hexdigest()
            rows.append((doc_id, n["assign"], n["access"], n["hex"], digest, _joined(spans), n["literal"]))
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
        names = [c.split()[0] for c in _SCHEMA.split(", ")]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, names)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Where secrets stand in each whole text of ``docs`` (``doc_id``, ``text``; other
    columns are ignored): ``spans`` lists them as ``kind:start:end``; ``base_sha256`` is
    the digest of the spans that patterns found, and ``n_*`` counts each kind.

    A null text counts as empty. Every row is scanned by itself, so repeated rows give
    equal results, and an empty table gives no rows."""
    return docs.select("doc_id", "text").mapInArrow(_scan, _SCHEMA)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))
