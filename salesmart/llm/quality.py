"""Document quality rules: fixed limits, then robust multivariate outliers per language and source.

Everything is DataFrame expressions, so the statistics never leave the JVM.
For each language and source a minimum-covariance-determinant estimate finds
the centre and spread of the tightest half of its documents.  Documents far
from that centre, by Mahalanobis distance, are rejected.  A group too small
for an estimate is judged by that of its language, or else of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import settle

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
GROUP = ["lang", "source"]
# Statistics of the text alone; length is left out, so long documents are not outliers.
FEATURES = ["word_length", "symbol_share", "repeated_lines", "repeated_words"]
# Smallest standard deviation that a feature is given, so that a constant feature has a spread.
# Repetition gets a wide one: a header or closing line that stands twice is no fault.
FLOORS = [0.15, 0.15, 0.5, 0.5]
CONCENTRATION_STEPS = 4
CORE_SHARE = 0.5
# Chi-square quantiles with four degrees of freedom: the median, and one clean document in 10 million.
CHI2_MEDIAN = 3.357
CHI2_LIMIT = 38.2
# A pool of fewer documents has no estimate; its groups are judged by the next wider pool.
MIN_GROUP = 20


def let(value: Column, use) -> Column:
    """Evaluate ``value`` once and pass it to ``use``; inside a lambda a plain column is evaluated anew."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur twice or more in the same text, each word counted once."""
    count = F.size(words)

    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.h == b.h, F.lit(False))

        repeated = let(places, lambda p: F.transform(
            F.filter(p, lambda x, k: same(x, F.get(p, k - 1)) | same(x, F.get(p, k + 1))), lambda x: x.i))
        return let(F.array_sort(repeated), lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.least(
                F.lit(WINDOW_WORDS), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW_WORDS)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    hashes = F.transform(F.sequence(F.lit(1), count - WINDOW_WORDS + 1),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    return F.when(count > WINDOW_WORDS, covered(hashes)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the word, symbol and repetition counts of each whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    per_text = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                             _repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        "doc_id", *GROUP,
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)))
        .cast("long").alias("n_dup_lines"),
        per_text.alias("words")).select(
        "doc_id", *GROUP, "words.n_words", "word_chars", "n_symbols", "n_dup_lines", "words.n_repeat_words")


def _features() -> list[Column]:
    """Counts turned into shares and brought to a roughly even spread."""
    words = F.greatest("n_words", F.lit(1))
    return [4 * F.log(F.greatest("word_chars", F.lit(1)) / words),
            4 * F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            F.log1p("n_dup_lines"),
            4 * F.sqrt(F.col("n_repeat_words") / words)]


def _squared_distance(centre: str = "centre", spread: str = "spread") -> Column:
    """Mahalanobis distance by forward substitution, with the triangular factor in ``spread``."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(centre)[i]
        for j, z in enumerate(solved):
            rest = rest - F.col(spread)[i * (i + 1) // 2 + j] * z
        solved.append(rest / F.col(spread)[i * (i + 1) // 2 + i])
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _estimate(rows: DataFrame) -> DataFrame:
    """Per pool: the mean, and the Cholesky factor of the covariance, row by row."""
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    moments = rows.groupBy("pool").agg(
        *(F.avg(f).alias(f"m{i}") for i, f in enumerate(FEATURES)),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"c{i}{j}") for i, j in pairs))
    for i, j in pairs:
        rest = F.col(f"c{i}{j}")
        for k in range(j):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOORS[i] ** 2) if i == j else rest / F.col(f"l{j}{j}")
        moments = moments.withColumn(f"l{i}{j}", factor)
    return moments.select("pool", F.array(*(f"m{i}" for i in range(len(FEATURES)))).alias("centre"),
                          F.array(*(f"l{i}{j}" for i, j in pairs)).alias("spread"))


def _match_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach each group's columns; a null language or source is a group like any other."""
    groups = groups.select(*(F.col(c).alias(f"of_{c}") for c in GROUP),
                           *(c for c in groups.columns if c not in GROUP))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in GROUP]
    return rows.join(groups, same, "left").drop(*(f"of_{c}" for c in GROUP))


def _pools() -> Column:
    """The pools that a document belongs to, narrowest first: its group, its language, the corpus."""
    none = F.lit(None).cast("string")
    pool = lambda level, lang, source: F.struct(
        F.lit(level).alias("level"), lang.cast("string").alias("lang"), source.cast("string").alias("source"))
    return F.array(pool(0, F.col("lang"), F.col("source")), pool(1, F.col("lang"), none), pool(2, none, none))


def choose_pools(rows: DataFrame) -> DataFrame:
    """``lang, source, pool`` for every group: its narrowest pool with enough documents past the limits."""
    passed = F.sum((~F.col("base_failed")).cast("long")).alias("passed")
    groups = rows.groupBy(*GROUP).agg(passed).select(*GROUP, "passed", F.explode(_pools()).alias("pool"))
    enough = groups.groupBy("pool").agg(F.sum("passed").alias("members")).where(
        F.col("members") >= MIN_GROUP).select("pool")
    return groups.join(enough, "pool").groupBy(*GROUP).agg(F.min("pool").alias("pool"))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Centre, spread and distance scale of the tightest half of every pool.

    Starts from medians and repeats concentration steps: keep the nearest half,
    estimate again.  Each step only lowers the covariance determinant.
    """
    medians = rows.groupBy("pool").agg(
        F.array(*(F.percentile_approx(f, 0.5) for f in FEATURES)).alias("centre"))
    identity = [1.0 if i == j else 0.0 for i in range(len(FEATURES)) for j in range(i + 1)]
    estimate = medians.withColumn("spread", F.array(*map(F.lit, identity)))
    for step in range(CONCENTRATION_STEPS + 1):
        estimate = settle(estimate, "quality-estimate") if step else estimate
        measured = rows.join(estimate, "pool").withColumn("distance", _squared_distance())
        core = measured.groupBy("pool").agg(F.percentile_approx("distance", CORE_SHARE).alias("core"))
        if step == CONCENTRATION_STEPS:
            return estimate.join(core, "pool")
        estimate = _estimate(measured.drop("centre", "spread").join(core, "pool")
                             .where(F.col("distance") <= F.col("core")))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge every document by fixed limits and by its distance from its language and source.

    Takes ``doc_id, text, lang, source``; further columns are ignored.
    Returns one row per input row: ``doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, distance, kept``.  A text that is
    null, empty or under 20 words fails the fixed limits.  Estimates use only
    documents that pass the limits.  ``distance`` is null where the whole corpus
    has too few of them; such rows are kept unless the limits reject them.
    """
    failed = (F.col("n_words") < MIN_WORDS) | \
        (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = settle(text_statistics(docs).withColumns(
        {"base_failed": failed, **dict(zip(FEATURES, _features()))}), "quality-statistics")
    pools = settle(choose_pools(rows), "quality-pools")
    members = rows.where(~F.col("base_failed")).select(F.explode(_pools()).alias("pool"), *FEATURES).join(
        pools.select("pool").distinct(), "pool", "left_semi")
    estimates = pools.join(robust_estimates(settle(members, "quality-members")), "pool").drop("pool")
    # The core's largest distance is the median of all; dividing by it makes distances comparable.
    scale = F.greatest(F.col("core") / CHI2_MEDIAN, F.lit(1.0))
    judged = _match_group(rows, estimates).withColumn("distance", _squared_distance() / scale)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CHI2_LIMIT)).alias("kept"))
