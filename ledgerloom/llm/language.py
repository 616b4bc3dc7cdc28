"""Language identification by unigram pieces, summed over all segmentations.

A public vocabulary gives the pieces; every language has its own probability
for each. The likelihood of a word in a language is the sum over all ways to
write it as a row of pieces, computed by the forward algorithm for all
distinct words of a slice at once. The probabilities are fitted by expectation
maximisation over the same lattice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from ledgerloom.llm.text import annotate, mix
from ledgerloom.operators.fold import ship_by_value
from ledgerloom.session import ensure_checkpoint_dir

# Longer words are scored in stretches of this length.
STRETCH = 32
# Words whose pieces are held at once: a text's words have many times as many pieces as letters.
BLOCK = 2048
UNKNOWN = 1e-8
START = "▁"
SLOTS = 20
# In natural logarithms a letter.
LEAST_DISTANCE = 2.5


def vocabulary(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[str]:
    """The pieces of a public vocabulary that consist of letters, in lower case."""
    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return sorted({p for p in pieces if p.removeprefix(START).isalpha()} | {START})


def _stretches(word: str) -> list[str]:
    return [word[i : i + STRETCH] for i in range(0, len(word), STRETCH)]


class Lattice:
    """Which pieces start and end where, for many words at once."""

    def __init__(self, pieces: Sequence[str]):
        hashes = np.array([self._hash(np.frombuffer(p.encode("utf-32-le"), np.uint32)) for p in pieces], np.uint64)
        self.number = np.argsort(hashes)
        self.hashes = hashes[self.number]
        self.maybe = np.zeros(1 << SLOTS, bool)
        self.maybe[hashes >> np.uint64(64 - SLOTS)] = True
        self.longest = max(map(len, pieces), default=1)

    @staticmethod
    def _hash(codes: np.ndarray) -> np.uint64:
        total = np.zeros(1, np.uint64)
        for c in codes:
            total = total * np.uint64(0x9E3779B97F4A7C15) + np.uint64(c)
        return mix(total)[0]

    def spread(self, words: Sequence[str]) -> Matches:
        """All pieces in the words; each character is one too, known or not."""
        codes = np.frombuffer((START + START.join(words)).encode("utf-32-le"), np.uint32)
        first = np.flatnonzero(codes == ord(START))
        length = np.diff(np.append(first, len(codes)))
        word = np.repeat(np.arange(len(first)), length)
        offset = np.arange(len(codes)) - first[word]
        left, total, found = length[word] - offset, np.zeros(len(codes), np.uint64), []
        for k in range(min(self.longest, int(length.max(initial=0)))):
            total = total[: len(codes) - k] * np.uint64(0x9E3779B97F4A7C15) + codes[k:]
            hashed = mix(total)
            at = np.flatnonzero(self.maybe[hashed >> np.uint64(64 - SLOTS)] & (left[: len(hashed)] > k))
            place = np.minimum(np.searchsorted(self.hashes, hashed[at]), max(len(self.hashes) - 1, 0))
            hit = self.hashes[place] == hashed[at] if len(self.hashes) else np.zeros(len(at), bool)
            at, piece = at[hit], self.number[place[hit]]
            if k == 0:
                single = np.full(len(codes), len(self.number))
                single[at] = piece
                at, piece = np.arange(len(codes)), single
            found.append((at, np.full(len(at), k + 1), piece))
        start, size, piece = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        # A word has one place more than characters: the last is behind its end.
        ends = offset[start] + size
        order = np.lexsort((start + word[start] + size, ends))
        start, size, piece, ends = start[order], size[order], piece[order], ends[order]
        own = first + np.arange(len(first))
        return Matches(start + word[start], start + word[start] + size, size == 1, piece, word[start], np.searchsorted(ends, np.arange(1, int(length.max(initial=0)) + 2)), own, own + length)

    def score(self, words: Sequence[str], odds: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        found = np.empty((len(words), odds.shape[1]))
        for i in range(0, len(words), BLOCK):
            m = self.spread(words[i : i + BLOCK])
            found[i : i + BLOCK] = m.forward(m.chances(odds))[m.last]
        return np.log(np.maximum(found, 1e-300))

    def expected(self, words: Sequence[str], counts: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """How often each piece is used over all segmentations of the words, for one language."""
        m = self.spread(words)
        chance = m.chances(odds)
        before, chance = m.forward(chance)[:, 0], chance[:, 0]
        after = np.zeros(len(before))
        after[m.last] = 1
        weight, flow = counts / before[m.last], np.zeros(len(chance))
        for a, b in zip(m.steps[-2::-1], m.steps[:0:-1]):
            flow[a:b] = chance[a:b] * after[m.end[a:b]]
            after[m.start[a:b]] += flow[a:b]
        return np.bincount(m.piece, before[m.start] * flow * weight[m.word], len(self.number) + 1)[:-1]


@dataclass(frozen=True)
class Matches:
    """Pieces between places, in order of how far into their word they end, then by that place.

    ``steps`` has the bounds of those that end equally far in; ``opening`` and
    ``last`` are the places before and behind each word.
    """

    start: np.ndarray
    end: np.ndarray
    single: np.ndarray
    piece: np.ndarray
    word: np.ndarray
    steps: np.ndarray
    opening: np.ndarray
    last: np.ndarray

    def chances(self, odds: np.ndarray) -> np.ndarray:
        """Probability of each piece, in a column per language."""
        chance = odds[self.piece]
        chance[self.single] = np.maximum(chance[self.single], UNKNOWN)
        return chance

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """Likelihood of everything before each place, summed over all segmentations."""
        total = np.zeros((int(self.last.max(initial=-1)) + 1, chance.shape[1]))
        total[self.opening] = 1
        for a, b in zip(self.steps, self.steps[1:]):
            # Every place is the end of one character at least.
            groups = np.flatnonzero(np.diff(self.end[a:b], prepend=-1))
            total[self.end[a:b][groups]] = np.add.reduceat(total[self.start[a:b]] * chance[a:b], groups)
        return total


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    odds: np.ndarray


def _words(text: Column) -> Column:
    """The runs of letters of a text, in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")), " ")


def word_counts(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """``(lang, word, count)`` over all texts with a label; each word is in stretches of at most ``STRETCH`` letters."""
    words = docs.where(F.col(label).isNotNull()).select(F.col(label).alias("lang"), F.explode(_words(F.col(text))).alias("word"))
    counted = words.where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("count"))
    starts = F.sequence(F.lit(1), F.length("word"), F.lit(STRETCH))
    parts = counted.select("lang", F.explode(F.transform(starts, lambda i: F.substring("word", i, F.lit(STRETCH)))).alias("word"), "count")
    return parts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _expected_uses(words: DataFrame, lattice: Lattice, odds: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """How often each language uses each piece, summed over all its words.

    Tasks return whole millionths, so that the sum doesn't depend on their order.
    """
    ship_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.filter(pc.equal(langs.indices, k))
                found = lattice.expected(own["word"].to_pylist(), own["count"].to_numpy().astype(float), odds[lang][:, None])
                used[lang] = used.get(lang, 0) + found
        for lang, found in used.items():
            whole = np.rint(found * 1e6).astype(np.int64)
            at = np.flatnonzero(whole)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(whole[at])], ["lang", "piece", "used"])

    # One row per language and piece of the vocabulary, however many texts there are.
    table = words.mapInArrow(run, "lang string, piece long, used long").groupBy("lang", "piece").agg(F.sum("used").alias("used")).toPandas()
    return {lang: np.bincount(own["piece"], own["used"] / 1e6, len(lattice.number)) for lang, own in table.groupby("lang")}


def fit_languages(docs: DataFrame, pieces: list[str], text: str = "text", label: str = "lang", rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities on all words of the labelled rows of ``docs``.

    The words are counted and fitted where they lie; only the use of each piece is
    gathered. Rows without label or text are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, text, label).repartition("lang", "word").sortWithinPartitions("lang", "word").checkpoint()
    lattice, languages = Lattice(pieces), sorted(r["lang"] for r in words.select("lang").distinct().collect())
    odds = {lang: np.append(np.full(len(pieces), 1 / len(pieces)), 0.0) for lang in languages}
    for _ in range(rounds if languages else 0):
        found = _expected_uses(words, lattice, odds)
        for lang in languages:
            used = 0.01 + found.get(lang, np.zeros(len(pieces)))
            odds[lang] = np.append(used / used.sum(), 0.0)
    return LanguageModel(languages, pieces, np.array([odds[lang] for lang in languages]).T if languages else np.zeros((len(pieces) + 1, 0)))


def least_likelihoods(scored: DataFrame, label: str = "lang") -> dict[str, float]:
    """For each language, the ``per_letter`` below which a text is in none of those learned.

    ``scored`` has the labelled texts with their predictions. The limit lies
    three times as far below the median of those predicted right as the lowest
    hundredth of them, and at least ``LEAST_DISTANCE``, so that odd but clean texts stay.
    """
    right = scored.where(F.col(label) == F.col("lang_pred"))
    # Counted by thousandths, so that the percentiles of any number of texts need little memory.
    counted = right.groupBy("lang_pred", F.round("per_letter", 3).alias("at")).agg(F.count("*").alias("count"))
    found = counted.groupBy("lang_pred").agg(F.percentile("at", F.array(F.lit(0.01), F.lit(0.5)), F.col("count")).alias("at")).collect()
    return {r["lang_pred"]: r["at"][1] - max(LEAST_DISTANCE, 3 * (r["at"][1] - r["at"][0])) for r in found}


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score``, the probability of that language among those learned, and ``per_letter``.

    The last is the logarithm of the text's likelihood in that language, a letter.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """

    def make():
        lattice, names = Lattice(model.pieces), np.array([*model.languages, "und"])

        def compute(texts):
            spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}]+", " ")
            split = pc.split_pattern(spaced, " ")
            coded = split.flatten().dictionary_encode()
            words = coded.dictionary.to_pylist()
            text_of = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
            parts = [_stretches(w) for w in words]
            flat = [p for x in parts for p in x]
            if not flat or not model.languages:
                return [["und"] * len(texts), [0.0] * len(texts), [0.0] * len(texts)]
            owner = np.repeat(np.arange(len(words)), [len(x) for x in parts])
            scored, index = lattice.score(flat, model.odds), coded.indices.to_numpy()
            total = np.zeros((len(texts), len(model.languages)))
            for k in range(len(model.languages)):
                by_word = np.bincount(owner, scored[:, k], len(words))
                total[:, k] = np.bincount(text_of, by_word[index], len(texts))
            filled = np.bincount(text_of, np.array([bool(w) for w in words])[index], len(texts)) > 0
            letters = np.bincount(text_of, np.array([len(w) + 1 for w in words])[index], len(texts))
            best = total.argmax(axis=1)
            sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return [pa.array(names[np.where(filled, best, len(names) - 1)].tolist()), np.where(filled, sure, 0.0), np.where(filled, total.max(axis=1) / np.maximum(letters, 1), 0.0)]

        return compute

    return annotate(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("per_letter", T.DoubleType())], make, text, keep)
