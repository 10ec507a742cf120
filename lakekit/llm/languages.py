"""Word-first language identification.

Every known word has a log frequency in each language.  A word that was never seen is
judged by its character n-grams instead: the longest length of which any is known
decides, down to single letters.  A text gets the language with the greatest sum.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakekit.llm.text import mix, windows
from lakekit.session import work_dir

UNKNOWN = "und"
LONGEST_GRAM = 5
TRAINING_DOCUMENTS = 10_000
CACHED_WORDS = 200_000
LEAST_SCORE = 0.5
#: How many words the frequencies over all languages count for.
PRIOR = 1000.0
_WORD = re.compile(r"[^\W\d_]+")
_SPACE = 0x20


def letters(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def word_keys(words: Sequence[str]) -> np.ndarray:
    return np.fromiter((xxh3_64_intdigest(word.encode()) for word in words), np.uint64, len(words))


def gram_keys(words: Sequence[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all n-grams of the words, and the place of the word that each belongs to.

    N-grams longer than one letter also show where their word begins and ends.
    """
    marks = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    count = len(marks) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    space = marks == _SPACE
    whole = np.ones(count, bool)
    for offset in range(1, length - 1) if length > 1 else (0,):
        whole &= ~space[offset:offset + count]
    keys = windows(mix(marks.astype(np.uint64)), range(length))[whole]
    return keys + np.uint64(length), (np.cumsum(space)[:count] - 1)[whole]


class LanguageModel:
    """Log frequencies of words (kind 0) and n-grams (kind n), as sorted keys with the languages that have them.

    A language's frequencies are drawn towards those over all languages, the more so the fewer
    texts it has: a word it lacks never counts for it against a language that has the word.
    """

    def __init__(self, languages: list[str], kinds: np.ndarray, keys: np.ndarray, places: np.ndarray, counts: np.ndarray):
        """Counts of keys in the languages at ``places``; each pair of them comes once."""
        self.languages = languages
        order = np.argsort(keys)
        kinds, keys, self._places, counts = (x[order] for x in (kinds, keys, places, counts))
        sums = np.zeros((LONGEST_GRAM + 1, len(languages)))
        np.add.at(sums, (kinds, self._places), counts)
        self._keys, first = np.unique(keys, return_index=True)
        self._first = np.append(first, len(keys))
        own = np.diff(self._first)
        shared = PRIOR * np.add.reduceat(counts, first) / sums.sum(axis=1)[kinds[first]] if len(keys) else np.zeros(0)
        self._values = np.log(counts + np.repeat(shared, own)).astype(np.float32)
        self._absent = np.log(shared).astype(np.float32)
        self._norms = np.log(sums + PRIOR).astype(np.float32)

    def _known(self, kind: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys the model has, and a row of scores for each of these."""
        at = np.minimum(np.searchsorted(self._keys, keys), max(0, len(self._keys) - 1))
        known = np.flatnonzero(self._keys[at] == keys) if len(self._keys) else np.zeros(0, np.int64)
        at = at[known]
        rows = np.repeat(self._absent[at, None], len(self.languages), axis=1)
        own = self._first[at + 1] - self._first[at]
        entries = np.arange(own.sum()) + np.repeat(self._first[at] - np.cumsum(own) + own, own)
        rows[np.repeat(np.arange(len(at)), own), self._places[entries]] = self._values[entries]
        return known, rows - self._norms[kind]

    def scores(self, words: Sequence[str]) -> np.ndarray:
        """A row for each word: its own scores, or the mean of its longest n-grams of which any is known."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        known, rows = self._known(0, word_keys(words))
        out[known] = rows
        left = np.delete(np.arange(len(words)), known)
        for length in range(LONGEST_GRAM, 0, -1):
            if not len(left):
                break
            keys, owners = gram_keys([words[i] for i in left], length)
            known, rows = self._known(length, keys)
            found = np.bincount(owners[known], minlength=len(left))
            judged = found > 0
            for place in range(len(self.languages)):
                sums = np.bincount(owners[known], rows[:, place], len(left))
                out[left[judged], place] = sums[judged] / found[judged]
            left = left[~judged]
        return out


class WordScores(dict):
    """Rows of a score table by word, filled as texts are met and emptied when full.

    Row 0 stands for marks that are no letters, such as a lone superscript digit.
    """

    def __init__(self, model: LanguageModel, capacity: int = CACHED_WORDS):
        super().__init__()
        self._model, self._capacity = model, capacity
        self.table = np.zeros((capacity + 1, len(model.languages)), np.float32)

    def _learn(self, words: list[str]) -> None:
        new = [word for word in dict.fromkeys(words) if word not in self]
        lettered = [word for word in new if any(map(str.isalpha, word))]
        self.update(dict.fromkeys(new, 0))
        if lettered:
            rows = range(self._used + 1, self._used + 1 + len(lettered))
            self.table[rows.start:rows.stop] = self._model.scores(lettered)
            self.update(zip(lettered, rows))
            self._used = rows.stop - 1

    _used = 0

    def predict(self, text: str | None) -> tuple[str, float]:
        total, lettered = np.zeros(len(self._model.languages)), False
        found = letters(text)
        for start in range(0, len(found), self._capacity // 2):
            part = found[start:start + self._capacity // 2]
            if len(self) > self._capacity // 2:
                self.clear()
                self._used = 0
            self._learn(part)
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.table[rows].sum(axis=0, dtype=np.float64)
            lettered = lettered or bool(rows.any())
        if not lettered or not len(total):
            return UNKNOWN, 0.0
        weights = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self._model.languages[best], float(weights[best] / weights.sum())


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each word; a word may come in several rows."""
    for batch in batches:
        found: dict[str, Counter] = {}
        for text, lang in zip(*batch.columns):
            found.setdefault(lang.as_py(), Counter()).update(letters(text.as_py()))
        for lang, own in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), pa.array(list(own), pa.string()),
                                              pa.array(list(own.values()), pa.int64())], ["lang", "word", "n"])


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of distinct words with their counts, and those of n-grams with the number of words that have them."""
    for batch in batches:
        places, counts = batch["place"].to_numpy(), batch["n"].to_numpy()
        for place in np.unique(places):
            own = np.flatnonzero(places == place)
            words = batch["word"].take(pa.array(own)).to_pylist()
            found = [(word_keys(words), counts[own])]
            found += [np.unique(gram_keys(words, length)[0], return_counts=True) for length in range(1, LONGEST_GRAM + 1)]
            for kind, (keys, n) in enumerate(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys.view(np.int64)),
                     pa.array(np.full(len(keys), place, np.int16)), pa.array(n.astype(np.int64))], ["kind", "key", "place", "n"])


def train(labelled: DataFrame, text: str = "text", language: str = "lang",
          documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fits a model on about ``documents`` rows of each language, picked by a hash of their text.

    Rows without text or language are left out.  All words and n-grams of the picked rows are kept;
    their number bounds the model, which is sent to every worker.
    """
    spark = labelled.sparkSession
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = rows.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(documents) / F.col("count"))
    picked = (rows.join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.ceil(share * (1 << 30))).select("text", "lang"))
    path = work_dir(spark, "language-words")
    (picked.mapInArrow(count_words, "lang string, word string, n long")
     .groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(path))
    words = spark.read.schema("lang string, word string, n long").parquet(path)
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    place = F.array_position(F.array(*map(F.lit, languages)).cast("array<string>"), F.col("lang")) - 1
    counts = (words.select(place.cast("short").alias("place"), "word", "n")
              .mapInArrow(count_keys, "kind byte, key long, place short, n long")
              .groupBy("kind", "key", "place").agg(F.sum("n").alias("n"))).toArrow()
    kinds, keys, places, n = (column.to_numpy() for column in counts.columns)
    return LanguageModel(languages, kinds, keys.view(np.uint64), places, n)


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (0 to 1, the share of the winner) of each whole text.

    A null text, or one without a letter, is ``und`` with score 0.  Equal sums go to the
    language that is first in the alphabet.  A model without languages answers ``und``.
    """
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(shared.value)
        for texts in batches:
            found = [scores.predict(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def with_known_language(spark: SparkSession, docs: DataFrame, model: LanguageModel,
                        text: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """The rows whose text has letters and a clear language; all columns stay as they are.

    A model without languages can tell none apart: then every text with a letter stays.
    """
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = language(spark, F.col(text), model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least))
