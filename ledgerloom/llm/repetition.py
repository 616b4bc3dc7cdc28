"""Quality rules on repetition: how much of a text lies inside text it has said before.

Every text is cut into words, lines and windows of five to ten words. Rolling
hashes find the windows and lines that repeat an earlier one of the same
text, and the rules compare the characters they cover with the characters of
all words. Ordinary prose repeats phrases of five words rarely; generated
lists, menus and stuck templates repeat them all the time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerloom.llm.text import Hasher, Texts, _sums, annotate, mix, ngrams


@dataclass(frozen=True)
class Rules:
    """Limits of the rules, each a share of the characters in words.

    ``repeated`` maps a window length to the share that repeated windows of
    that length may cover; longer windows are rarer by chance, so they are
    allowed less.
    """

    least_words: int = 10
    most_repeat_words: float = 0.20
    most_line_share: float = 0.30
    repeated: dict[int, float] = field(default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})


FIELDS = [
    *[T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("line_share", T.DoubleType()),
    T.StructField("ngram_share", T.DoubleType()),
]


def judge_repetition(docs: DataFrame, rules: Rules = Rules(), text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add repetition measures and a verdict to every document.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters such as # or |), ``n_dup_lines`` (lines with a word that equal
    an earlier line) and ``n_repeat_words`` (words in five-word windows found
    more than once) are exact counts. ``base_failed`` is true below
    ``least_words`` or above ``most_repeat_words``. ``line_share`` and
    ``ngram_share`` are the parts of the words' characters inside repeated
    lines and repeated five-word windows. ``kept`` is the verdict of all
    rules together.

    A null, empty or blank text has no words and fails. Repeated rows are
    judged alike; other columns are carried along unless a result replaces
    them by name.
    """

    def make():
        hasher = Hasher()
        return lambda texts: _measure(texts, rules, hasher)

    return annotate(docs, FIELDS, make, text, keep)


def _seen(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs elsewhere, and whether it occurs earlier."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order][1:] == keys[order][:-1]
    earlier = np.zeros(len(keys), bool)
    earlier[order] = same
    twice = same.copy()
    twice[:-1] |= same[1:]
    anywhere = np.zeros(len(keys), bool)
    anywhere[order] = twice
    return anywhere, earlier


def _inside(windows: np.ndarray, width: int, n: int) -> np.ndarray:
    """Flags the words that lie in one of the windows of ``width`` words."""
    change = np.zeros(n + 1, np.int64)
    change[windows] += 1
    change[windows + width] -= 1
    return np.cumsum(change[:-1]) > 0


def _measure(texts: pa.Array, rules: Rules, hasher: Hasher) -> list:
    t = Texts(texts)
    characters = np.zeros(len(t.data) + 1, np.int64)
    np.cumsum(t.characters(), out=characters[1:])
    length = characters[t.ends] - characters[t.starts]
    words = t.word_bounds()
    n_words = np.diff(words)
    word_chars = _sums(length, words)
    share = 1 / np.maximum(word_chars, 1)

    feed = np.flatnonzero(t.of(b"\n"))
    line_starts = np.unique(np.concatenate([t.bounds[:-1], feed + 1]))
    line_starts = line_starts[line_starts < len(t.data)]
    line_ends = np.append(line_starts[1:], len(t.data)) if len(line_starts) else line_starts
    line_ends = line_ends - (t.data[line_ends - 1] == 10)
    first = np.searchsorted(t.starts, line_starts, "left")
    last = np.searchsorted(t.starts, line_ends, "left")
    filled = last > first
    line_starts, line_ends, first, last = (x[filled] for x in (line_starts, line_ends, first, last))
    line_doc = np.searchsorted(t.bounds, line_starts, "right") - 1
    salt = mix(np.arange(1, t.count + 1, dtype=np.uint64))
    _, again = _seen(hasher(t.data, line_starts, line_ends) ^ salt[line_doc])
    n_dup_lines = np.bincount(line_doc[again], minlength=t.count)
    total = np.append(0, np.cumsum(length))
    line_share = np.bincount(line_doc[again], (total[last] - total[first])[again], t.count) * share

    hashes = hasher(t.data, t.starts, t.ends)
    n = len(hashes)
    ok = np.ones(t.count, bool)
    n_repeat = np.zeros(t.count, np.int64)
    ngram_share = np.zeros(t.count)
    candidates = None
    for width in sorted({5, *rules.repeated}):
        if n < width:
            break
        grams = ngrams(hashes, width)
        if candidates is None:
            candidates = np.arange(len(grams))
        # A longer window can only repeat where its first words repeat.
        candidates = candidates[candidates < len(grams)]
        candidates = candidates[t.doc[candidates] == t.doc[candidates + width - 1]]
        anywhere, earlier = _seen(grams[candidates] ^ salt[t.doc[candidates]])
        if width == 5:
            n_repeat = _sums(_inside(candidates[anywhere], width, n), words)
        covered = _sums(length * _inside(candidates[earlier], width, n), words) * share
        if width == 5:
            ngram_share = covered
        if width in rules.repeated:
            ok &= covered <= rules.repeated[width]
        candidates = candidates[anywhere]
    failed = (n_words < rules.least_words) | (100 * n_repeat > round(100 * rules.most_repeat_words) * n_words)
    kept = ~failed & ok & (line_share <= rules.most_line_share)
    return [n_words, word_chars, t.per_text(t.of(b"#*$%&|<>")), n_dup_lines, n_repeat, failed, kept, line_share, ngram_share]
