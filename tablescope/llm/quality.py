"""Quality rules for texts: fixed limits, then robust outlier detection by language and source.

Each text is described by counts over its words and lines. Texts within the fixed limits
are judged against their own kind: for each language and source, the minimum covariance
determinant (MCD) estimate gives the centre and spread of the ordinary documents, and a
document whose Mahalanobis distance from them is extreme is rejected. Everything runs as
column expressions; only estimates, one row per group, are joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import SPACES, WORD, let, read, written

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each measure with the least spread it is taken to have. Without it, a group whose ordinary
# documents all lack symbols or repeated lines would reject any document that has one. The
# spreads are small enough for an extreme value of one measure to pass the cutoff alone: in
# such a group, 86 % of repeated lines or 45 % of repeated words.
MEASURES = {"word_length": 0.1, "symbol_share": 0.05, "line_share": 0.16, "repeat_share": 0.115}

# Quantiles of the chi-square distribution with four degrees of freedom (one per measure).
CHI2_MEDIAN = 3.357
CHI2_CUTOFF = 33.377  # 1 - 1e-6

FINENESS = 500  # steps in which quantiles tell values apart, for each factor e between them

TEXT_STATISTICS_SQL = """
WITH t AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\\x20\\x09-\\x0D]+') AS w
    FROM documents),
windows AS (
    SELECT doc_id, i, w[i] || ' ' || w[i + 1] || ' ' || w[i + 2] AS three
    FROM (SELECT doc_id, w, unnest(range(1, len(w) - 1)) AS i FROM t)),
repeated AS (
    SELECT doc_id, i FROM windows
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT p) AS n
    FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS p FROM repeated) GROUP BY doc_id),
lines AS (
    SELECT doc_id, list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, '[^\\x20\\x09-\\x0D]')) AS l FROM t)
SELECT t.doc_id, len(w) AS n_words, length(array_to_string(w, '')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(l) - len(list_distinct(l)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       len(w) < 50 OR 100 * coalesce(n, 0) > 50 * len(w) AS base_failed
FROM t JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
"""


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has more than once.

    Each window becomes one number, 40 bits of its hash above 24 bits for its place, so that
    sorting makes equal windows neighbours; neighbours with equal hashes are compared word by
    word. The starts of repeated windows, back in text order, each cover three words or those
    up to the next start.
    """
    place = F.lit((1 << 24) - 1)

    def keys(w):
        window = lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.shiftleft(window(i), 24).bitwiseOR(i)))

    def starts(s):
        at = lambda x: x.bitwiseAND(place).cast("int")

        def equal(x, y):
            alike = F.shiftright(x.bitwiseXOR(y), 24) == 0
            for k in range(3):
                alike &= F.get(words, at(x) + k) == F.get(words, at(y) + k)
            return F.coalesce(alike, F.lit(False))

        repeated = F.filter(s, lambda x, k: equal(x, F.get(s, k - 1)) | equal(x, F.get(s, k + 1)))
        return F.sort_array(F.transform(repeated, at))

    def covered(p):
        return F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(3), F.get(p, k + 1) - x)), F.lit(0), lambda a, x: a + x)

    return F.when(F.size(words) < 3, 0).otherwise(let(let(keys(words), starts), covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, with its doc_id, lang and source; a null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    by_word = let(
        F.array_remove(F.split(text, SPACES), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")
    return docs.select("doc_id", "lang", "source", by_word.alias("w"), by_line.alias("l"), symbols.alias("n_symbols")).select(
        "doc_id", "lang", "source", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines"
    )


def _measures() -> dict[str, Column]:
    """Shares on a root scale and a length on a log scale, so that ordinary texts lie near a normal shape."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return {
        "word_length": F.log((F.col("word_chars") + 1) / words),
        "symbol_share": F.sqrt(F.col("n_symbols") / words),
        "line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


def _pooled(rows: DataFrame, min_group: int) -> DataFrame:
    """Add ``pool``: language and source, or for small groups what is left of the language, or of all."""
    sizes = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.when(F.col("n") < min_group, F.col("n")).otherwise(0)
    sizes = sizes.withColumn("left_over", F.sum(small).over(Window.partitionBy("lang")))
    pool = (
        F.when(F.col("n") >= min_group, F.to_json(F.struct("lang", "source")))
        .when(F.col("left_over") >= min_group, F.to_json(F.struct("lang")))
        .otherwise("rest")
    )
    pools = written(sizes.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), pool.alias("pool")), "pools")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(pools, same).drop("_lang", "_source")


def _distance(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance of each row from its pool's fit.

    ``fit`` holds the mean ``m_i`` and the lower Cholesky factor ``l_i_j`` of the covariance;
    the distance is the length of the forward substitution's solution.
    """
    names = list(MEASURES)
    out = rows.join(fit, "pool")
    for i, x in enumerate(names):
        rest = F.col(x) - F.col(f"m_{i}")
        for j in range(i):
            rest -= F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.withColumn("d2", sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(names))), F.col("z_0") * F.col("z_0")))


def _fit(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance, by pool, with the least spreads added."""
    names = list(MEASURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    fit = rows.groupBy("pool").agg(
        *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs],
    )
    for i, j in pairs:
        value = F.col(f"c_{i}_{j}")
        if i == j:
            value += F.lit(MEASURES[names[i]] ** 2)
        for k in range(j):
            value -= F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        fit = fit.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    return fit.drop(*[f"c_{i}_{j}" for i, j in pairs])


def _quantiles(rows: DataFrame, values: dict[str, Column], share: float) -> DataFrame:
    """By pool, the value of each column that ``share`` of the pool's rows don't exceed.

    Values (none below 0) are counted in narrow classes, so a pool with a third of all rows
    brings a few thousand counts to its task, and the order of the rows doesn't matter. The
    largest value of the class that reaches the share is the result.
    """
    named = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), v.alias("value")) for n, v in values.items()]))
    place = F.floor(F.log(F.col("value") + 0.001) * FINENESS).alias("place")
    classes = rows.select("pool", named.alias("v")).select("pool", "v.*").groupBy("pool", "name", place)
    classes = classes.agg(F.count(F.lit(1)).alias("n"), F.max("value").alias("value"))
    whole = Window.partitionBy("pool", "name")
    reached = F.sum("n").over(whole.orderBy("place")) >= share * F.sum("n").over(whole)
    found = classes.withColumn("reached", reached).where("reached").groupBy("pool")
    return found.agg(*[F.min(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in values])


def _start(rows: DataFrame) -> DataFrame:
    """First fit by pool: medians, and median absolute deviations as a diagonal spread."""
    names = list(MEASURES)
    centre = written(_quantiles(rows, {f"m_{i}": F.col(x) for i, x in enumerate(names)}, 0.5), "medians")
    spread = {f"l_{i}_{i}": F.abs(F.col(x) - F.col(f"m_{i}")) for i, x in enumerate(names)}
    spread = _quantiles(rows.join(centre, "pool"), spread, 0.5)
    spread = spread.withColumns({f"l_{i}_{i}": 1.4826 * F.col(f"l_{i}_{i}") + MEASURES[x] for i, x in enumerate(names)})
    zeros = {f"l_{i}_{j}": F.lit(0.0) for i in range(len(names)) for j in range(i)}
    return written(centre.join(spread, "pool").withColumns(zeros), "start")


def robust_fit(rows: DataFrame, share: float = 0.75, steps: int = 4) -> DataFrame:
    """MCD estimate by pool: mean, Cholesky factor and the scale of squared distances.

    Each concentration step takes the ``share`` of a pool's rows nearest to the present fit
    and fits them anew, which never raises the determinant of their covariance.
    """
    fit = _start(rows)
    for _ in range(steps):
        near = _distance(rows, fit).select("pool", "d2", *MEASURES)
        limit = written(_quantiles(near, {"limit": F.col("d2")}, share), "limit")
        fit = written(_fit(near.join(limit, "pool").where(F.col("d2") <= F.col("limit"))), "fit")
    near = _distance(rows, fit).select("pool", "d2")
    scale = _quantiles(near, {"scale": F.col("d2")}, 0.5).withColumn("scale", F.greatest(F.col("scale") / CHI2_MEDIAN, F.lit(1.0)))
    sizes = rows.groupBy("pool").agg(F.count(F.lit(1)).alias("pool_size"))
    return written(fit.join(scale, "pool").join(sizes, "pool"), "robust")


def judge(docs: DataFrame, cutoff: float = CHI2_CUTOFF, min_group: int = 50) -> DataFrame:
    """One row per document: its counts, base_failed, distance and kept.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated three-word
    windows. Other documents are kept unless their distance is beyond ``cutoff``. Documents
    of groups under ``min_group`` are judged with what is left of their language, then with
    the rest of the corpus; a rest that is itself too small rejects nothing. Null languages
    and sources are groups of their own, null texts have no words, and a repeated row gets
    the same verdict each time. An empty table gives no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = written(text_statistics(docs).withColumn("base_failed", failed), "statistics").withColumns(_measures())
    pooled = _pooled(rows.where(~F.col("base_failed")), min_group)
    judged = _distance(pooled, robust_fit(written(pooled.select("pool", *MEASURES), "pooled")))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    distance = F.sqrt(F.col("d2") / F.col("scale"))
    ordinary = (F.col("pool_size") < min_group) | (F.col("d2") <= cutoff * F.col("scale"))
    judged = judged.select(*counts, ordinary.alias("kept"), distance.alias("distance"))
    rejected = rows.where("base_failed").select(*counts, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return judged.unionByName(rejected)


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])  # rows travel with their counts, so no text is joined
    return judge(docs.select(whole.alias("doc_id"), "text", "lang", "source")).where("kept").select("doc_id.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics and verdict of every document of the corpus."""
    return judge(read(spark, folder, "documents"))
