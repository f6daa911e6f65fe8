"""Toxicity by a classifier chain: categories predicted one after the other.

Each category has a logistic regression over telling words of a text and over the probabilities
that the chain gave to the categories before it. While the chain is trained, those earlier
probabilities come from models that did not see the row (out of fold), so that a later model
learns how far to trust an honest prediction instead of a memorised one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import is_drawn, read, written

FOLDS = 3


def with_words(docs: DataFrame) -> DataFrame:
    """Add ``words``: the distinct words of a text; case and punctuation don't count."""
    letters = F.regexp_replace(F.coalesce("text", F.lit("")), r"[^\p{L}]+", " ")
    return docs.withColumn("words", F.array_distinct(F.split(F.lower(letters), " ")))


def telling_words(rows: DataFrame, categories: list[str], most_words: int = 1000, least_texts: int = 5) -> list[str]:
    """Words of at least ``least_texts`` texts that most favour a category, by a chi-square score."""
    total = rows.agg(F.count(F.lit(1)), *[F.sum(c) for c in categories]).first()
    sums = [F.sum(c).alias(c) for c in categories]
    words = rows.select(F.explode("words").alias("word"), *categories).groupBy("word").agg(F.count(F.lit(1)).alias("n"), *sums)
    words = written(words.where((F.col("n") >= least_texts) & (F.col("word") != "")), "word-labels")
    found = set()
    for c, positive in zip(categories, total[1:], strict=True):
        expected = F.col("n") * ((positive or 0) / max(1, total[0]))
        favoured = words.where(F.col(c) > expected)
        score = (F.col(c) - expected) * (F.col(c) - expected) / expected
        found |= {r["word"] for r in favoured.orderBy(score.desc(), "word").select("word").limit(most_words).collect()}
    return sorted(found) or [""]


@dataclass
class Chain:
    categories: list[str]
    words: CountVectorizerModel
    models: list[LogisticRegressionModel]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the probability ``p_<category>`` of each category, in the order of the chain."""
        rows = self.words.transform(with_words(docs)).drop("words")
        for k, model in enumerate(self.models):
            rows = _scored(rows, model, self.categories, k)
        return rows


def _inputs(rows: DataFrame, categories: list[str], k: int) -> DataFrame:
    return VectorAssembler(inputCols=["counts", *[f"p_{c}" for c in categories[:k]]], outputCol="features").transform(rows)


def _scored(rows: DataFrame, model: LogisticRegressionModel, categories: list[str], k: int) -> DataFrame:
    out = model.transform(_inputs(rows, categories, k))
    return out.withColumn(f"p_{categories[k]}", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def train_chain(labelled: DataFrame, categories: list[str], folds: int = FOLDS) -> Chain:
    """Train on rows with doc_id, text and a 0/1 column per category; rows with a null label are left out.

    A category that all rows share or lack is predicted as such.
    """
    labels = [F.col(c).cast("double").alias(c) for c in categories]
    rows = with_words(labelled.dropna(subset=categories)).select(F.pmod(F.xxhash64("text"), F.lit(folds)).alias("fold"), "words", *labels)
    rows = written(rows, "labelled")
    vocabulary = telling_words(rows, categories)
    words = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="counts").setBinary(True)
    rows = written(words.transform(rows).drop("words"), "counted")
    models = []
    for k, category in enumerate(categories):
        learner = LogisticRegression(featuresCol="features", labelCol=category, maxIter=30, regParam=0.001)
        fit = lambda part: learner.fit(_inputs(part, categories, k))
        models.append(fit(rows))
        if k + 1 < len(categories):
            parts = [_scored(rows.where(F.col("fold") == f), fit(rows.where(F.col("fold") != f)), categories, k) for f in range(folds)]
            for part in parts[1:]:
                parts[0] = parts[0].unionByName(part)
            rows = written(parts[0], "out-of-fold")
    return Chain(categories, words, models)


def bounded_labels(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """Texts with their labels, about ``most_rows`` of them, drawn by a hash of the doc_id."""
    share = min(1.0, most_rows / max(1, labels.count()))
    drawn = labels.where(is_drawn("doc_id", share))
    low = (1 - F.col("quality")).alias("low_quality")
    return docs.select("doc_id", "text").join(drawn.select("doc_id", low, "toxic"), "doc_id")


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, p_<category> for each, and toxic (the last one reaches ``threshold``).

    Null and empty texts get the probabilities of a text without words; repeated rows are
    scored each by itself.
    """
    columns = [f"p_{c}" for c in chain.categories]
    return chain.predict(docs.select("doc_id", "text")).select("doc_id", *columns, (F.col(columns[-1]) >= threshold).alias("toxic"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a chain of poor quality, then toxicity, learned from the labels."""
    docs = read(spark, folder, "documents")
    chain = train_chain(bounded_labels(docs, read(spark, folder, "labels")), ["low_quality", "toxic"])
    return score_toxicity(docs, chain)
