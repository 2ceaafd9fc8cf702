"""Quality rules for documents: fixed limits, then robust multivariate outliers.

A document's statistics are transformed so that ordinary texts are spread
about evenly, and compared with the other documents of its language and
source. Location and scatter come from a minimum-covariance-determinant
estimate: the three quarters of the rows that lie closest together, found by
repeating "estimate, then keep the closest". Every estimate also leans on that
of the language, and this on that of all documents, by as much as a few rows
would weigh: it decides for groups of a few documents and fades as they grow.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize, read_table, rewrite

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

FEATURES = ("size", "word_length", "symbols", "repeated_lines", "repeated_words")
N = len(FEATURES)
#: Share of a group's rows that the estimate rests on, and how often they are chosen anew.
CORE_SHARE = 0.75
STEPS = 4
#: What the core's covariance is multiplied by, so that it is right for normally distributed rows:
#: the share over the chi-squared probability, with ``N + 2`` degrees of freedom, of the share's quantile with ``N``.
CONSISTENCY = 1.412
#: One in a million normally distributed rows lies beyond this squared distance (chi-squared, ``N`` degrees of freedom).
CHI2_CUTOFF = 35.89
#: Variance that every feature has at least, so that one which is mostly constant rejects no small deviation.
LEAST_VARIANCE = 0.01
#: Rows of its language that each group is given on top of its own, and each language of all documents.
LENT_ROWS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside runs of ``width`` words that occur at least twice in the text."""
    def covered(runs: Column) -> Column:  # (hash, place), sorted
        again = F.transform(runs, lambda r, i: F.when(
            (r.h == F.get(runs, i + 1).h) | (r.h == F.get(runs, i - 1).h), r.i))
        return _let(F.array_sort(F.filter(again, lambda i: i.isNotNull())), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(width)), F.lit(width))),
            F.lit(0), lambda a, b: a + b))

    def of(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(placed, covered))

    runs = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, width))))
    return F.when(F.size(words) < width, 0).otherwise(_let(F.slice(runs, 1, F.greatest(F.size(words) - width + 1, F.lit(0))), of))


def text_statistics(text: Column) -> Column:
    """Struct of a text's counts; a null text has no words.

    ``n_words, word_chars, n_symbols, n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words``.
    """
    def count(words: Column, lines: Column, body: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.char_length(F.regexp_replace(body, SYMBOLS, "")).cast("bigint").alias("n_symbols"),
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"))

    def split(body: Column) -> Column:
        words = F.filter(F.split(body, SPACE), lambda w: w != "")
        lines = F.filter(F.split(body, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
        return _let(words, lambda w: _let(lines, lambda ls: count(w, ls, body)))
    return _let(F.coalesce(text, F.lit("")), split)


def _features() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log1p("n_words"), F.log1p(F.col("word_chars") / words), F.log1p(10 * F.col("n_symbols") / words),
            F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("n_repeat_words") / words]


PAIRS = [(i, j) for i in range(N) for j in range(i, N)]
SUMS = ["n", *(f"s{i}" for i in range(N)), *(f"p{i}{j}" for i, j in PAIRS)]


def _blended(groups: DataFrame, lent_rows: int) -> DataFrame:
    """``group``, means ``m`` and covariances ``c`` from each group's sums over its core of values and of their products.

    ``groups(group, parent, ...)`` is small; the sums of parents and of everything add up from it.
    """
    parents = groups.groupBy("parent").agg(*(F.sum(c).alias(f"parent_{c}") for c in SUMS))
    everything = groups.agg(*(F.sum(c).alias(f"all_{c}") for c in SUMS))
    joined = groups.join(parents, "parent").join(F.broadcast(everything), F.lit(True))

    def mean(c: str) -> Column:
        parent = (F.col(f"parent_{c}") + lent_rows * F.col(f"all_{c}") / F.col("all_n")) / (F.col("parent_n") + lent_rows)
        return (F.col(c) + lent_rows * parent) / (F.col("n") + lent_rows)

    means = joined.select("group", *(mean(c).alias(c) for c in SUMS[1:]))
    return means.select("group", *(F.col(f"s{i}").alias(f"m{i}") for i in range(N)), *(
        (CONSISTENCY * (F.col(f"p{j}{i}") - F.col(f"s{i}") * F.col(f"s{j}")) + (LEAST_VARIANCE if i == j else 0)).alias(f"c{i}{j}")
        for i in range(N) for j in range(i + 1)))


def _with_inverse(groups: DataFrame) -> DataFrame:
    """``group, m`` and ``w``: the rows of the inverse Cholesky factor of each group's covariance ``c``.

    ``w`` times a row's deviation from ``m`` has unit scatter in every direction.
    """
    out = groups
    for i in range(N):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(N):
        for j in range(i + 1):
            rest = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"w{k}{j}")
            out = out.withColumn(f"w{i}{j}", rest / F.col(f"l{i}{i}"))
    # A written table has its real size, so Spark broadcasts it if it is small, and rows of one group stay apart.
    return rewrite(out.select("group", *(f"m{i}" for i in range(N)), *(f"w{i}{j}" for i in range(N) for j in range(i + 1))))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's estimate."""
    total = F.lit(0.0)
    for i in range(N):
        along = F.lit(0.0)
        for j in range(i + 1):
            along = along + F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}"))
        total = total + along * along
    return total


def robust_estimates(points: DataFrame, core_share: float = CORE_SHARE, steps: int = STEPS, lent_rows: int = LENT_ROWS) -> DataFrame:
    """Minimum-covariance-determinant estimate per ``group`` of ``points(group, parent, x0, x1, ...)``.

    Starts from medians and quartile distances, then repeats: measure every
    row, keep the closest ``core_share`` of its group, estimate anew, with
    ``lent_rows`` average rows of the ``parent`` added. All per-group values are
    mergeable sums or quantile sketches.
    """
    quartiles = points.groupBy("group").agg(*(
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 10_000).alias(f"q{i}") for i in range(N)))
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + LEAST_VARIANCE for i in range(N)]
    estimate = _with_inverse(quartiles.select("group", *(F.col(f"q{i}")[1].alias(f"m{i}") for i in range(N)), *(
        (spread[i] if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i in range(N) for j in range(i + 1))))
    for _ in range(steps):
        measured = points.join(estimate, "group").select("group", "parent", *(f"x{i}" for i in range(N)), _distance().alias("d"))
        limits = rewrite(measured.groupBy("group").agg(F.percentile_approx("d", core_share, 10_000).alias("limit")))
        sums = measured.join(limits, "group").where("d <= limit").groupBy("group").agg(
            F.max("parent").alias("parent"), F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(N)),
            *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i, j in PAIRS))
        estimate = _with_inverse(_blended(rewrite(sums), lent_rows))
    return estimate


def judge_documents(docs: DataFrame, cutoff: float = CHI2_CUTOFF) -> DataFrame:
    """Statistics, squared ``distance`` from similar documents and ``kept`` for every row of ``docs(doc_id, text, lang, source)``.

    ``base_failed`` marks documents of under ``MIN_WORDS`` words or mostly
    repeated ones; only the others are estimated from and measured. Null
    languages and sources are groups of their own.
    """
    counted = docs.select("doc_id", F.to_json(F.struct("lang", "source")).alias("group"), F.to_json(F.struct("lang")).alias("parent"),
                          text_statistics(F.col("text")).alias("s"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = materialize(counted).select("doc_id", "group", "parent", "s.*").withColumn("base_failed", failed).select(
        "*", *(x.alias(f"x{i}") for i, x in enumerate(_features())))
    estimates = robust_estimates(rows.where(~F.col("base_failed")).select("group", "parent", *(f"x{i}" for i in range(N))))
    measured = rows.join(estimates, "group", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                           kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's statistics and whether it passes the quality rules."""
    return judge_documents(read_table(spark, base_dir, "documents"))
