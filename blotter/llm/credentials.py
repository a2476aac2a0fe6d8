"""Find secrets, and credentials whose parts stand apart.

Some strings are secrets by their form alone: a value assigned to a telling
name, an access key, a long hexadecimal number. Others mean little by
themselves: a user name, a short password, a random-looking word, an address of
a service. These weak candidates are reported only where they complete each
other: an identifier and a secret in one paragraph, at most ``REACH``
characters apart, make a credential, and an endpoint near both belongs to it.

Parts are joined by their intervals inside a text: both lists are sorted, and a
part's only possible partners are its neighbours in the other list, so a text
with many parts takes no longer than its length suggests.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REACH = 300  # characters between two parts of a credential, at most
ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

# Secrets by their form: pattern, group that is measured, characters it needs at least.
STRONG = {
    "assign": (re.compile(rf"(password|passwd|secret|token|api_?key){ASSIGNED}([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
# Weak candidates, by the part of a credential that they may be.
WEAK = {
    "identifier": re.compile(rf"(?<![a-z])(?:user(?:_?name|_?id)?|login|account|client_?id|(?:access_?)?key_?id){ASSIGNED}[a-z0-9@._+-]{{3,}}", re.I | re.A),
    "secret": re.compile(rf"(?<![a-z])(?:password|passwd|passphrase|pass|pwd|secret|token|auth|(?:api_?|secret_?|private_?)?key){ASSIGNED}[^\s\"']{{4,}}"
                         r"|(?<![a-z0-9+/=_-])(?=[a-z+/=_-]*[0-9])[a-z0-9+/=_-]{20,}", re.I | re.A),
    "endpoint": re.compile(rf"(?<![a-z])(?:https?|s?ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"
                           rf"|(?<![a-z])(?:host(?:name)?|server|endpoint|url){ASSIGNED}[a-z0-9][a-z0-9.:/-]{{3,}}", re.I | re.A),
}
KINDS = [*STRONG, *WEAK]
PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n")
SPANS = "array<struct<kind: string, start: long, end: long>>"
CREDENTIALS = "array<struct<identifier: long, secret: long, endpoint: long>>"


class Parts:
    """Spans of one kind in a text, in order, with the paragraph of each."""

    def __init__(self, spans: list[tuple[int, int]], breaks: np.ndarray):
        self.start, self.end = np.array(spans, "int64").reshape(-1, 2).T
        self.scope = np.searchsorted(breaks, self.start, "right")

    def partner(self, other: "Parts", reach: int) -> np.ndarray:
        """For each part the number of the nearest part of ``other`` in reach, or -1."""
        best = np.full(len(self.start), -1)
        if not len(other.start):
            return best
        after = np.searchsorted(other.start, self.start)
        gaps = np.full(len(self.start), reach + 1)
        for at in (after - 1, after):
            near = np.clip(at, 0, len(other.start) - 1)
            gap = np.maximum(np.maximum(other.start[near] - self.end, self.start - other.end[near]), 0)
            better = (at == near) & (other.scope[near] == self.scope) & (gap < gaps)
            best[better], gaps[better] = near[better], gap[better]
        return best


def strong_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Secrets by their form, leftmost and without overlaps within a kind."""
    return {kind: [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
            for kind, (pattern, group, least) in STRONG.items()}


def weak_spans(text: str, strong: list[tuple[int, int]]) -> dict[str, list[tuple[int, int]]]:
    """Weak candidates that don't overlap the spans of ``strong``."""
    taken = sorted(strong)
    starts, ends = [s for s, _ in taken], np.maximum.accumulate([e for _, e in taken]) if taken else []

    def free(span: tuple[int, int]) -> bool:
        before = int(np.searchsorted(starts, span[1]))  # taken spans that start before this one ends
        return not before or ends[before - 1] <= span[0]

    return {kind: [m.span() for m in pattern.finditer(text) if free(m.span())] for kind, pattern in WEAK.items()}


def find_parts(text: str, reach: int = REACH) -> tuple[list[tuple[str, int, int]], list[tuple[int, int, int | None]]]:
    """All reported spans of a text, and its credentials as the starts of their parts."""
    strong = strong_spans(text)
    found = [(kind, *span) for kind, spans in strong.items() for span in spans]
    weak = weak_spans(text, [span for spans in strong.values() for span in spans])
    credentials: list[tuple[int, int, int | None]] = []
    if (weak["identifier"] or strong["access"]) and (weak["secret"] or strong["assign"] or strong["hex"]):
        breaks = np.array([m.start() for m in PARAGRAPH_END.finditer(text)], "int64")
        identifiers = Parts(sorted(weak["identifier"] + strong["access"]), breaks)
        secrets = Parts(sorted(weak["secret"] + strong["assign"] + strong["hex"]), breaks)
        endpoints = Parts(weak["endpoint"], breaks)
        owner, place = secrets.partner(identifiers, reach), secrets.partner(endpoints, reach)
        used = {"identifier": set(), "secret": set(), "endpoint": set()}
        # Every secret with its identifier, then every identifier that no secret chose but that has one in reach.
        joined = [(int(i), s, int(e)) for s, (i, e) in enumerate(zip(owner, place)) if i >= 0]
        chosen = {i for i, _, _ in joined}
        joined += [(i, int(s), int(place[s])) for i, s in enumerate(identifiers.partner(secrets, reach)) if s >= 0 and i not in chosen]
        for i, s, e in joined:
            row = (int(identifiers.start[i]), int(secrets.start[s]), int(endpoints.start[e]) if e >= 0 else None)
            credentials.append(row)
            for kind, start in zip(used, row):
                used[kind].add(start)
        found += [(kind, *span) for kind, spans in weak.items() for span in spans if span[0] in used[kind]]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))), sorted(credentials, key=lambda c: c[:2])


def scan_credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id, spans, credentials`` for every row of ``docs`` (``doc_id, text``; other columns are ignored).

    ``spans`` holds kind, start and end of all findings by start, in code
    points, the end exclusive; ``credentials`` the starts of the parts that
    belong together, the endpoint null where none is near. A null text is empty
    and has no findings; repeated rows and rows without an id are scanned each
    on their own.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [find_parts(text or "", reach) for text in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "spans": [f[0] for f in found], "credentials": [f[1] for f in found]})

    # ids travel as text: next to a null, pandas would round large numbers
    return (docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
            .mapInPandas(run, f"doc_id string, spans {SPANS}, credentials {CREDENTIALS}")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets and linked parts of credentials in every document: counts by kind and all positions."""
    found = scan_credentials(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    return found.select("doc_id", *map(count, STRONG), F.sha2(_listed(strong), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"), F.size("credentials").cast("long").alias("n_credentials"))
