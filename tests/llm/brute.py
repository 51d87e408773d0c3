"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STRIP = " \t\n\v\f\r"


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def line_dedup(docs: dict[int, str | None], min_docs: int = 3, min_chars: int = 20) -> dict:
    """{doc_id: (n_lines, n_dropped, kept text)}"""
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(STRIP))
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, text in docs.items():
        parts = (text or "").split("\n")
        kept = [x for x in parts if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == i]
        out[i] = (len(parts), len(parts) - len(kept), "\n".join(kept))
    return out


def find_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def repeated_strings(docs: dict[int, str | None], length: int) -> dict:
    """{doc_id: (bytes removed, spans, remaining bytes)}"""
    raw = {i: (text or "").encode() for i, text in docs.items()}
    seen = defaultdict(int)
    for data in raw.values():
        for k in range(len(data) - length + 1):
            seen[data[k:k + length]] += 1
    out = {}
    for i, data in raw.items():
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen[data[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(1 for k, x in enumerate(gone) if x and (k == 0 or not gone[k - 1]))
        out[i] = (sum(gone), spans, bytes(b for b, x in zip(data, gone) if not x))
    return out


def linked(docs: dict[int, str | None], n: int, percent: int) -> dict:
    """{doc_id: (set size, smallest doc_id that links lead to)}"""
    sets = {}
    for i, text in docs.items():
        w = find_words(ascii_lower(text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in docs}
    for a in docs:
        for b in docs:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in docs}


def form_counts(text: str | None) -> tuple[int, ...]:
    """Words, their code points, symbols, repeated lines, and words in repeated windows of five."""
    w, lines, again = find_words(text), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            again += line in lines
            lines.add(line)
    at = defaultdict(list)
    for k in range(len(w) - 4):
        at[tuple(w[k:k + 5])].append(k)
    covered = {k + j for found in at.values() if len(found) > 1 for k in found for j in range(5)}
    return len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")), again, len(covered)
