"""Find secrets in texts, linking the parts of credentials that stand together.

Strong candidates are reported wherever they stand: assignments to secret
names, access key ids and long hexadecimal runs. Weak candidates (a bare
40-character key, a login name, a host or address) are common in harmless
text. They are reported only if the parts that complete them stand within the
same scope: a run of text without an empty line, however long. An address that
carries both a login and a password is complete by itself.

Each text is searched whole and on its own, so no text waits for another. A
NULL text counts as an empty one and has no spans.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crashlake.llm.ragged import pieces
from crashlake.session import ship_library

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak candidates: a bare secret key, a login name and an endpoint.
BARE_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
LOGIN = re.compile(r"""(?<![A-Za-z])(?:user(?:_?name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{2,}""", re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(
    r"""(?<![a-z0-9+.-])[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|(?<![A-Za-z])(?:host(?:_?name)?|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+(?::[0-9]+)?""",
    re.ASCII | re.IGNORECASE,
)
#: A login and a password within an address.
FULL_ADDRESS = re.compile(r"://[^\s/@:\"'<>]+:[^\s/@\"'<>]+@")
SCOPE_END = re.compile(r"\n[ \t\r]*\n")

#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "bare_key", "endpoint", "login")
#: For each weak kind, sets of kinds that complete it; one of each set must be near.
COMPLEMENTS = {
    "bare_key": (("access", "login"),),
    "login": (("assign", "bare_key"),),
    "endpoint": (("access", "login"), ("assign", "bare_key")),
}

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak candidates that complementary parts within their scope confirm."""
    starts = {kind: sorted(s for s, _, k in strong if k == kind) for kind in KINDS}
    weak = [(m.start(), m.end(), "login") for m in LOGIN.finditer(text)]
    if not weak and not starts["access"] and not FULL_ADDRESS.search(text):  # each weak span needs one of these
        return []
    weak += [(m.start(), m.end(), "bare_key") for m in BARE_KEY.finditer(text)]
    for start, _, kind in weak:
        starts[kind].append(start)
    weak += [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    ends = [m.start() for m in SCOPE_END.finditer(text)]

    def near(kinds: tuple[str, ...], at: int) -> bool:
        scope = bisect_left(ends, at)
        low = ends[scope - 1] if scope else 0
        high = ends[scope] if scope < len(ends) else len(text)
        return any(bisect_left(starts[k], low) < bisect_right(starts[k], high) for k in kinds)

    def complete(start: int, end: int, kind: str) -> bool:
        return all(near(kinds, start) for kinds in COMPLEMENTS[kind]) or (kind == "endpoint" and bool(FULL_ADDRESS.search(text, start, end)))

    return [span for span in weak if complete(*span)]


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, by start and then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: its key, the numbers of strong spans by kind, and two lists of spans.

    ``strong`` lists the strong spans and ``spans`` all of them. Places count
    code points, and ends are exclusive.
    """
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                strong = strong_spans(text)
                counts = [sum(k == kind for _, _, k in strong) for kind in KINDS[:3]]
                rows.append((*counts, listed(strong), listed(strong + linked_spans(text, strong))))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            names = ("n_assign", "n_access", "n_hex", "strong", "spans")
            yield pa.record_batch({"key": batch.column("key")} | dict(zip(names, map(list, columns), strict=True)))

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(run, f"key {kind}, n_assign long, n_access long, n_hex long, strong string, spans string")
    return found.withColumnRenamed("key", key)
