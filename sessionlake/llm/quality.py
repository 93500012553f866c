"""Quality rules: fixed limits on text statistics, then robust outliers per group.

For each language and source a minimum covariance determinant estimate gives the
centre and spread of the three quarters of its documents that lie closest
together.  A document far from its group's centre by Mahalanobis distance is
rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Each measure with the least standard deviation it is given.  Most clean texts
# have no symbols and no repeats at all, which would make any repeat an outlier.
# Shares are put on a logarithmic scale that starts at a share still harmless, and those
# of repeats count a few more lines and words, since one repeat in a short text says little.
MEASURES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbol_share": ("ln(0.02 + n_symbols / word_chars)", 0.23),
    "dup_line_share": ("ln(0.1 + n_dup_lines / (n_lines + 3))", 0.27),
    "repeat_share": ("ln(0.1 + n_repeat_words / (n_words + 50))", 0.27),
}
NAMES = list(MEASURES)
FLOORS = [floor for _, floor in MEASURES.values()]
PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
GROUP = ("lang", "source", "start")
CORE = 0.75          # share of a group that the estimate rests on
CONSISTENCY = 1.485  # makes the core's covariance that of four normal measures
CUTOFF = 33.4        # chi-squared, four degrees of freedom, one in a million
STEPS = 3


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    def of_windows(hashes: Column) -> Column:
        def of_sorted(s: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
            again = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return F.size(F.array_distinct(F.flatten(F.transform(
                again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _with(F.sort_array(placed), of_sorted))

    windows = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                                    lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return _with(words, lambda w: _with(windows(w), of_windows))


def text_statistics(documents: DataFrame) -> DataFrame:
    """One row of counts per row of ``documents``; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, "[ \\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0)
    counts = documents.select(
        "doc_id", F.xxhash64("text").alias("version"),
        F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))).alias("l"),
        _with(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("again"))).alias("w"))
    return counts.select(
        "doc_id", "version", "lang", "source", F.col("w.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.col("l.all") - F.col("l.own")).cast("long").alias("n_dup_lines"),
        F.col("w.again").cast("long").alias("n_repeat_words"), F.col("l.all").cast("long").alias("n_lines"),
        ((F.col("w.n") < 50) | (F.col("w.again") * 100 > F.col("w.n") * 50)).alias("base_failed"))


def _in_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with the columns of its group, once for every start that the rows don't tell apart yet."""
    keys = [k for k in GROUP if k in rows.columns and k in groups.columns]
    groups = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return rows.join(groups, same, "left").drop(*(f"_{k}" for k in keys))


def _with_distance(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor."""
    rows = _in_group(rows, centres)
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"chol_{i}{j}") * F.col(f"z_{j}")
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"chol_{i}{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(NAMES))), F.col("z_0") * F.col("z_0"))
    return rows.withColumn("distance", total).drop(
        *(c for c in rows.columns if c.startswith(("z_", "mean_", "chol_"))))


def _factored(groups: DataFrame) -> DataFrame:
    """Covariance columns cov_ij (i >= j) -> their Cholesky factor chol_ij."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"chol_{i}{k}") * F.col(f"chol_{j}{k}")
            groups = groups.withColumn(f"chol_{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"chol_{j}{j}"))
    return groups.select(*GROUP, *(c for c in groups.columns if c.startswith(("mean_", "chol_"))))


def _starts(measured: DataFrame) -> DataFrame:
    """Three first guesses a group: medians with a wide spread, medians with quartiles, and all rows' covariance."""
    size = range(len(NAMES))
    whole = measured.groupBy("lang", "source").agg(
        *(F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, n in enumerate(NAMES)),
        *(F.avg(n).alias(f"avg_{i}") for i, n in enumerate(NAMES)),
        *(F.covar_pop(NAMES[i], NAMES[j]).alias(f"all_{i}{j}") for i, j in PAIRS))
    averages, medians = [F.col(f"avg_{i}") for i in size], [F.get(f"q_{i}", F.lit(1)) for i in size]
    normal = [(F.get(f"q_{i}", F.lit(2)) - F.get(f"q_{i}", F.lit(0))) / 1.349 for i in size]

    def guess(start: int, means: list[Column], covariance) -> Column:
        return F.struct(F.lit(start).alias("start"), *(m.alias(f"mean_{i}") for i, m in enumerate(means)),
                        *(covariance(i, j).alias(f"cov_{i}{j}") for i, j in PAIRS))

    return whole.select("lang", "source", F.inline(F.array(
        guess(0, medians, lambda i, j: F.lit((3 * FLOORS[i]) ** 2 if i == j else 0.0)),
        guess(1, medians, lambda i, j: normal[i] * normal[i] + FLOORS[i] ** 2 if i == j else F.lit(0.0)),
        guess(2, averages, lambda i, j: F.col(f"all_{i}{j}") + (FLOORS[i] ** 2 if i == j else 0.0)))))


def group_centres(measured: DataFrame) -> DataFrame:
    """Robust centre and spread of each language and source.

    From each of several starts, repeats: keep each group's closest CORE of
    rows, take their mean and covariance.  The start that ends with the
    smallest determinant counts.  Every step is an aggregation with partial
    sums for all starts at once, whatever the size of a group.
    """
    centres = stored(_factored(_starts(measured)), "quality-centres")
    for _ in range(STEPS):
        near = _with_distance(measured, centres)
        edge = near.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE, 1000).alias("edge"))
        core = _in_group(near, edge).where("distance <= edge").groupBy(*GROUP).agg(
            *(F.avg(n).alias(f"mean_{i}") for i, n in enumerate(NAMES)),
            *((F.covar_pop(NAMES[i], NAMES[j]) * CONSISTENCY + (FLOORS[i] ** 2 if i == j else 0.0)).alias(f"cov_{i}{j}")
              for i, j in PAIRS))
        centres = stored(_factored(core), "quality-centres")
    root = reduce(Column.__mul__, (F.col(f"chol_{i}{i}") for i in range(len(NAMES))))  # of the determinant
    values = [c for c in centres.columns if c not in GROUP]
    best = F.min(F.struct(root.alias("root"), "start", *values)).alias("best")
    return centres.groupBy("lang", "source").agg(best).select("lang", "source", *(f"best.{c}" for c in values))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Counts, base_failed, distance and kept of every row of ``documents``.

    A null or empty text has no words and fails.  Null languages and sources
    form groups of their own.  The estimate rests on rows that pass the fixed
    limits; a row that fails them has no distance.
    """
    rows = stored(text_statistics(documents), "text-statistics")
    measured = rows.where("not base_failed").withColumns({n: F.expr(e) for n, (e, _) in MEASURES.items()})
    passed = _with_distance(measured, group_centres(measured)).drop(*NAMES)
    out = passed.unionByName(rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))


def passing_quality(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, columns unchanged."""
    rejected = quality_verdicts(documents).where("not kept").select(
        F.col("doc_id").alias("_doc"), F.col("version").alias("_version")).distinct()
    return documents.join(rejected, F.col("doc_id").eqNullSafe(F.col("_doc"))
                          & (F.xxhash64("text") == F.col("_version")), "left_anti")


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")
