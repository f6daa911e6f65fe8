"""Language identification by known words, backing off to ever shorter character n-grams.

A word seen in training scores its log frequency in each language. An unseen word is scored
by its character n-grams of the longest length that training knows at all, from four down to
one. The language with the highest total over the whole text wins.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import is_drawn, read
from tablescope.llm.tokens import small_groups

UNKNOWN = "und"
LONGEST = 4
LETTERS = re.compile(r"[^\W\d_]+")


class Model:
    """Log frequencies of words and n-grams by language, with a memory of words scored before."""

    def __init__(self, counts: list[tuple[str, str, int]], remember: int = 500_000):
        """``counts``: (language, word, occurrences)."""
        self.languages = sorted({c[0] for c in counts})
        place = {language: k for k, language in enumerate(self.languages)}
        words: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(place)))
        grams: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(place))) for _ in range(LONGEST + 1)]
        for language, word, n in counts:
            words[word][place[language]] += n
            for size in range(1, LONGEST + 1):
                for gram, times in Counter(self.cut(word, size)).items():
                    grams[size][gram][place[language]] += n * times
        self.words, self.grams = self.logs(words), [self.logs(g) for g in grams]
        self.remember, self.known, self.scores = remember, {}, np.zeros((0, len(place) + 1))

    @staticmethod
    def cut(word: str, size: int) -> list[str]:
        padded = f" {word} "
        return [padded[k : k + size] for k in range(len(padded) - size + 1)]

    @staticmethod
    def logs(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        total = sum(counts.values()) if counts else 0
        return {k: np.log((n + 0.5) / (total + 0.5 * len(counts))) for k, n in counts.items()}

    def score(self, word: str) -> np.ndarray:
        if word in self.words:
            return self.words[word]
        for size in range(LONGEST, 0, -1):
            found = [self.grams[size][g] for g in self.cut(word, size) if g in self.grams[size]]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and its probability against the others; ``und`` and 0 for texts without letters."""
        split = [LETTERS.findall(t.lower()) if t else [] for t in texts]
        if len(self.known) > self.remember:
            self.known, self.scores = {}, self.scores[:0]
        new = list(set().union(*split).difference(self.known)) if split else []
        if new:
            rows = [np.append(self.score(w), any(map(str.isalpha, w))) for w in new]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, rows])
        languages, chances = [], []
        for words in split:
            total = self.scores[[self.known[w] for w in words]].sum(axis=0) if words else np.zeros(1)
            if not total[-1] or not self.languages:
                languages.append(UNKNOWN)
                chances.append(0.0)
                continue
            chance = np.exp(total[:-1] - total[:-1].max())
            languages.append(self.languages[int(chance.argmax())])
            chances.append(float(chance.max() / chance.sum()))
        return languages, chances


def even_quota(sizes: list[int], most: int) -> float:
    """The limit for each size at which all of them together come to ``most``, or to their sum if that is less."""
    left = float(most)
    for k, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - k) >= left:
            return left / (len(sizes) - k)
        left -= size
    return float(max(sizes, default=0))


def train(labelled: DataFrame, most_rows: int = 20_000, most_words: int = 100_000, least_rows: int = 50) -> Model:
    """Learn from (text, lang): about ``most_rows`` rows, drawn by a hash, and their most frequent words.

    Rows and words are shared out evenly, so a rare language is learned from all it has,
    however large the others are. Every language gets about ``least_rows`` rows if it has them.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row for each language
    quota = max(least_rows, even_quota(list(sizes.values()), most_rows))
    shares = labelled.sparkSession.createDataFrame([(k, min(1.0, quota / n)) for k, n in sizes.items()], "lang string, share double")
    drawn = labelled.join(F.broadcast(shares), "lang").where(is_drawn("text", F.col("share")))
    words = F.explode(F.split(F.lower(F.regexp_replace("text", r"[^\p{L}]+", " ")), " "))
    counts = drawn.select("lang", words.alias("word")).where("word <> ''").groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= most_words).orderBy("rank", "lang").limit(most_words)
    return Model([tuple(r) for r in best.select("lang", "word", "count").collect()])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score (0 to 1).

    A null text, or one without letters, gets ``und`` and 0. Ties go to the first language in
    alphabetical order; repeated rows are predicted each by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the words learned

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, "text"):
            languages, chances = shared.value.predict(batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(chances, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id AS bigint) AS doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from four fifths of the labels; the rest is held out."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    found = identify(docs, train(docs.where(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
