"""Find secrets in texts: known forms, and random strings that a tokenizer can't shorten.

A byte-pair vocabulary holds what people write, so words, names and paths need
few tokens for their length and random strings need many. Strings that are
random but no secret are left out first: digests of usual lengths, identifiers
of the UUID form and plain numbers. A key inside a URL or path stands among
ordinary words, so the parts between separators are tested by themselves too.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Form, least length, and the group that must have it.
KNOWN = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 6, 2),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20, 0),
    "hex": (re.compile(r"[0-9a-f]+"), 24, 0),
}
_LONG = re.compile(r"[A-Za-z0-9+/_=.-]{20,}")
_NO_SECRET = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[0-9._+/=-]+)[.=-]*")
_UUID = re.compile(r"(?<![0-9A-Za-z])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])")
#: Parts of a string, from large to small: steps of a path, names without their ending, single words.
_STEPS = [re.compile(r"[^/=]{20,}"), re.compile(r"[^/=.]{20,}"), re.compile(r"[^/=._-]{20,}")]
#: How a byte-level vocabulary splits text before it joins bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


@lru_cache(1)
def _vocabulary(ranks: str):
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=_PARTS, mergeable_ranks=table, special_tokens={})


def is_random(string: str, vocabulary, most_chars: float = 2.0) -> bool:
    """Whether a string has letters and digits and at most ``most_chars`` characters per token.

    ``vocabulary`` is called for the tokenizer only when a string gets that far.
    """
    if not (re.search("[0-9]", string) and re.search("[A-Za-z]", string)) or _NO_SECRET.fullmatch(string):
        return False
    return len(string) <= most_chars * len(vocabulary().encode_ordinary(string))


def _between(start: int, end: int, gaps: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What ``gaps`` leave of a stretch, if it has 20 characters or more."""
    left = []
    for a, b in [*sorted(gaps), (end, end)]:
        if a - start >= 20:
            left.append((start, a))
        start = max(start, b)
    return left


def _random_parts(text: str, start: int, end: int, vocabulary, most_chars: float, steps=_STEPS) -> list[tuple[int, int]]:
    """The largest random strings between separators of a stretch.

    Separators within a part don't count: each is a token, so names with versions would look random.
    """
    if not steps:
        return []
    found = []
    for a, b in _between(start, end, [m.span() for m in _UUID.finditer(text, start, end)]):
        for part in steps[0].finditer(text, a, b):
            random = is_random(re.sub("[/=._-]", "", part[0]), vocabulary, most_chars)
            found += [part.span()] if random else _random_parts(text, *part.span(), vocabulary, most_chars, steps[1:])
    return found


def find_in(text: str, vocabulary, most_chars: float = 2.0) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a text, by start; random strings don't overlap the others."""
    assigned = []
    if ":" in text or "=" in text:
        form, least, group = KNOWN["assign"]
        assigned = [("assign", *m.span()) for m in form.finditer(text) if len(m[group]) >= least]
    found, first = [*assigned], 0
    for run in _LONG.finditer(text):  # whatever the other kinds match lies within one of these
        mine = []
        for kind in ("access", "hex"):
            form, least, _ = KNOWN[kind]
            mine += [(kind, *m.span()) for m in form.finditer(text, *run.span()) if len(m[0]) >= least]
        while first < len(assigned) and assigned[first][2] <= run.start():  # both come in order
            first += 1
        after = first
        while after < len(assigned) and assigned[after][1] < run.end():
            after += 1
        known = mine + assigned[first:after]
        found += mine
        for start, end in _between(*run.span(), [f[1:] for f in known]):
            whole = is_random(text[start:end], vocabulary, most_chars)
            found += [("random", *x) for x in ([(start, end)] if whole else _random_parts(text, start, end, vocabulary, most_chars))]
    order = [*KNOWN, "random"]
    return sorted(found, key=lambda f: (f[1], order.index(f[0])))


def redact(text: str, found: list[tuple[str, int, int]]) -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``[secret]``."""
    out, at = [], 0
    for _, start, end in found:
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_secrets(docs: DataFrame, ranks: str, *, text: str = "text", most_chars: float = 2.0, clean: bool = False) -> DataFrame:
    """``docs`` with a column ``secrets``: kind, start and end (exclusive) in characters, by start.

    ``ranks`` is the path of a tiktoken rank file, read where this is called.
    With ``clean``, the texts come back with their secrets replaced. A null text
    has no secrets and stays null. Each row is scanned by itself, whole.
    An earlier column named ``secrets`` is replaced.
    """
    with open(ranks, encoding="ascii") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType(docs.drop("secrets").schema.fields + [T.StructField("secrets", T._parse_datatype_string(SPANS))])
    arrow = to_arrow_schema(schema)

    def run(batches):
        vocabulary = lambda: _vocabulary(sent.value)
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            at = batch.schema.get_field_index(text)
            texts = batch.column(at).to_pylist()
            found = [find_in(t or "", vocabulary, most_chars) for t in texts]
            columns = list(batch.columns)
            if clean:
                columns[at] = pa.array([redact(t, f) if f else t for t, f in zip(texts, found)], batch.schema.field(at).type)
            spans = pa.array([[dict(zip(("kind", "start", "end"), x)) for x in f] for f in found], arrow.field("secrets").type)
            yield pa.RecordBatch.from_arrays([*columns, spans], names=arrow.names)

    return docs.drop("secrets").mapInArrow(run, schema)


def spans_text(spans) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
