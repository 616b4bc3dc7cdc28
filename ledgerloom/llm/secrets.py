"""Secrets in text: known formats, and strings that only chance could have written.

Three patterns find secrets by their form: values assigned to a name like
``password``, access keys, and long hexadecimal strings. A battery of tests
finds the rest. It tests each remaining run of 20 or more letters, digits, ``+``
and ``/``, or letters, digits, ``-`` and ``_``, and the parts of that length between
such marks, since a key may stand behind a path. The encoding is inferred from the
characters used (hexadecimal, base32, alphanumeric, base64, URL-safe base64), and
the run must look like random draws from that alphabet in three tests:

* chi-squared: the counts of the characters are even enough;
* runs: capitals, small letters and digits alternate as often as chance makes them;
* serial correlation: a character says nothing about the next.

Names and words can pass all three when they are short. So each run that passes
also gets a likelihood ratio: how much likelier its characters are as draws from
the inferred encoding than as ordinary writing. It bounds the odds that writing
looks like this, and the false-discovery control of Benjamini and Hochberg sets
one limit on these odds for each band of lengths, from the runs found in all
documents.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.text import annotate

KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": (r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
RUN = r"[A-Za-z0-9+/]{20,}"
URL_SAFE_RUN = r"[A-Za-z0-9_-]{20,}"
PLAIN_RUN = r"[A-Za-z0-9]{20,}"
# Texts without a match of this hold nothing to look at closer.
ANY = r"""AKIA[A-Z0-9]{12}|[0-9a-f]{32}|(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|""" + f"{RUN}|{URL_SAFE_RUN}"

# Share of characters in ordinary writing that differ in kind from the one before.
CHANGES_IN_TEXT = 0.1
# Percent of each letter from a to z in European languages, roughly; rare ones count as one, since names have them.
LETTERS = (8, 2, 3, 4, 12, 2, 2, 3, 7, 1, 2, 5, 3, 7, 6, 3, 1, 6, 6, 7, 4, 2, 1, 1, 1, 1)
# Logarithms of the odds in ordinary writing: of a character among those of its kind, and of a kind after another.
WITHIN_KIND = {chr(first + i): math.log10(x / sum(LETTERS)) for first in (65, 97) for i, x in enumerate(LETTERS)}
WITHIN_KIND |= dict.fromkeys("0123456789", -1.0) | dict.fromkeys("+/-_", math.log10(1 / 2))
KIND_SIZES = (10, 26, 26, 2)
KEEPS_OR_CHANGES = [
    [math.log10(1 - CHANGES_IN_TEXT if a == b else CHANGES_IN_TEXT * size / (sum(KIND_SIZES) - KIND_SIZES[a])) for b, size in enumerate(KIND_SIZES)] for a in range(4)
]
# Hexadecimal in small letters and capitals, base32, alphanumeric, and both forms of base64.
ENCODINGS = 6
# Standard deviations by which a random string may miss what a test expects.
TOLERANCE = 3.5
# Odds are counted in tenths of a power of ten, up to 10**-40.
STEPS, LAST = 10, 400

SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


@dataclass(frozen=True)
class Limits:
    """By band of lengths, the least score of a discovery (tenths of a power of ten)."""

    scores: dict[int, int]

    def admit(self, band: int, score: int) -> bool:
        return score >= self.scores.get(band, LAST + 1)


def _alphabet(run: str) -> str:
    """The characters of the encoding that ``run`` seems to be in."""
    if not re.search("[^0-9a-f]", run) or not re.search("[^0-9A-F]", run):
        return "0123456789abcdef" if run.lower() == run else "0123456789ABCDEF"
    if not re.search("[^A-Z2-7]", run):
        return "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    marks = "-_" if re.search("[-_]", run) else "+/" if re.search("[+/]", run) else ""
    return "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789" + marks


def looks_random(run: str) -> bool:
    """Whether the battery lets ``run`` pass as random draws from its inferred encoding."""
    n, alphabet = len(run), _alphabet(run)
    k = len(alphabet)
    chi = k / n * sum(c * c for c in Counter(run).values()) - n
    if chi - (k - 1) > TOLERANCE * math.sqrt(2 * (k - 1) * (1 - 1 / n)):
        return False
    kinds = Counter(map(_kind, alphabet))
    change = 1 - sum((c / k) ** 2 for c in kinds.values())
    if abs(_changes(run) - (n - 1) * change) > TOLERANCE * math.sqrt((n - 1) * change * (1 - change)):
        return False
    at = [alphabet.index(c) for c in run]
    mean = sum(at) / n
    spread = sum((x - mean) ** 2 for x in at)
    serial = sum((x - mean) * (y - mean) for x, y in zip(at, at[1:])) / spread if spread else 1.0
    return abs(serial) * math.sqrt(n) <= TOLERANCE


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3


def _changes(run: str) -> int:
    kinds = [*map(_kind, run)]
    return sum(a != b for a, b in zip(kinds, kinds[1:]))


def text_score(run: str) -> int:
    """How unlikely ordinary writing looks as random as ``run``: a bound on the odds, as a power of ten.

    Writing yields a likelihood ratio of ``x`` or more at odds of at most
    ``1 / x``, times the number of encodings to choose from. A run that fails the battery gets 0.
    """
    kinds = [*map(_kind, run)]
    written = sum(KEEPS_OR_CHANGES[a][b] + WITHIN_KIND[c] for a, b, c in zip(kinds, kinds[1:], run[1:]))
    gain = -written - (len(run) - 1) * math.log10(len(_alphabet(run))) - math.log10(ENCODINGS)
    return min(LAST, int(STEPS * gain)) if gain > 0 and looks_random(run) else 0


def _band(run: str) -> int:
    return len(run).bit_length()


def _known(text: str) -> list[tuple[int, int, int]]:
    """Spans of the three formats as (start, kind, end)."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if m.end(group) - m.start(group) >= least]
    return found


def _runs(text: str, known: list[tuple[int, int, int]], pattern: str = RUN) -> list[tuple[int, int]]:
    """Runs long enough to test that touch no known secret."""
    spans, found, at, reach = sorted((a, b) for a, _, b in known), [], 0, 0
    for m in re.finditer(pattern, text):
        while at < len(spans) and spans[at][0] < m.end():
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= m.start():
            found.append(m.span())
    return found


def _candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Runs to test: in either form of base64, and the parts between marks, since a key may stand behind a path."""
    return sorted({run for pattern in (RUN, URL_SAFE_RUN, PLAIN_RUN) for run in _runs(text, known, pattern)})


def fit_limits(docs: DataFrame, text: str = "text", false_discoveries: float = 0.01) -> Limits:
    """Limits at which at most ``false_discoveries`` of the discoveries of a band are expected to be false.

    Counts the scores of all runs in all documents; only the counts, one per
    band and score, come to the driver.
    """

    def make():
        def compute(texts):
            hits = pc.match_substring_regex(texts, f"{RUN}|{URL_SAFE_RUN}").to_pylist()
            out = []
            for hit, value in zip(hits, texts):
                value = value.as_py() if hit else ""
                out.append([_band(value[a:b]) * 1000 + text_score(value[a:b]) for a, b in _candidates(value, _known(value))] if hit else [])
            return [out]

        return compute

    scored = annotate(docs, [T.StructField("_scores", T.ArrayType(T.IntegerType()))], make, text, [])
    counts: dict[int, Counter] = {}
    for row in scored.select(F.explode("_scores").alias("at")).groupBy("at").count().collect():
        counts.setdefault(row["at"] // 1000, Counter())[row["at"] % 1000] = row["count"]
    limits = {}
    for band, scores in counts.items():
        tested, above = scores.total(), 0
        for score in sorted(scores, reverse=True):
            above += scores[score]
            if score and 10 ** (-score / STEPS) * tested <= false_discoveries * above:
                limits[band] = score
    return Limits(limits)


def _search(text: str, limits: Limits) -> list[tuple[int, int, int]]:
    known = _known(text)
    runs: list[tuple[int, int, int]] = []
    # Of runs that overlap, the longest stays.
    for a, b in sorted(_candidates(text, known), key=lambda r: r[0] - r[1]):
        at = bisect(runs, (a, 3, b))
        if (at and runs[at - 1][2] > a) or (at < len(runs) and runs[at][0] < b):
            continue
        if limits.admit(_band(text[a:b]), text_score(text[a:b])):
            runs.insert(at, (a, 3, b))
    return sorted(known + runs)


def find_secrets(docs: DataFrame, limits: Limits, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``secrets``: the kind, start and end of each secret, in code points, by start and kind.

    A null or empty text has none. Spans of different kinds may overlap.
    """

    def make():
        def compute(texts):
            hits = pc.match_substring_regex(texts, ANY).to_pylist()
            return [[[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in _search(x.as_py(), limits)] if hit else [] for hit, x in zip(hits, texts)]]

        return compute

    return annotate(docs, [T.StructField("secrets", T.ArrayType(SPAN))], make, text, keep)


def redact_secrets(docs: DataFrame, limits: Limits, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts, nulls too, stay as they are."""

    def make():
        def compute(texts):
            hits = pc.match_substring_regex(texts, ANY).to_pylist()
            return [pa.array([_redacted(x.as_py(), limits, mark) if hit else None for hit, x in zip(hits, texts)], pa.string())]

        return compute

    clean = annotate(docs, [T.StructField("_clean", T.StringType())], make, text)
    return clean.select(*[F.coalesce("_clean", F.col(f"`{c}`")).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def _redacted(text: str, limits: Limits, mark: str) -> str | None:
    parts, at = [], 0
    for start, _, end in _search(text, limits):
        if end > at:
            if start >= at:
                parts += [text[at:start], mark]
            at = end
    return "".join(parts) + text[at:] if parts else None
