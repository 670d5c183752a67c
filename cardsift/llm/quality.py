"""Quality rules: text statistics, fixed limits and robust outlier tests, all in Spark's own expressions.

For each language and source, the minimum covariance determinant (MCD) method
estimates what ordinary texts look like: mean and covariance of the half of
the rows that lies closest together. A text whose transformed statistics lie
too far away in Mahalanobis distance is rejected. Where a language and source
have too few texts for an estimate, that of the whole language counts, and
failing that the one over all texts.

Defined cases: a null text has no words and fails the fixed limits; null
languages and sources form groups of their own; repeated rows each count; all
input columns pass through; the statistics replace columns of the same names.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from cardsift.llm.common import saved

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Groups with fewer texts past the fixed limits give no estimate; only if all texts together are fewer, they are kept untested.
MIN_GROUP = 50
#: Least spread taken for each feature, so that a group of very even texts doesn't reject slight differences.
FEATURES = {"f_word_length": 0.08, "f_symbols": 0.05, "f_marks": 0.05, "f_repeats": 0.2, "f_lines": 0.25}
#: Share of ordinary texts that a test on normally distributed statistics would keep.
KEEP_SHARE = 0.999999
STEPS = 4


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_marks and n_lines to each row.

    Windows of three words are compared by hash and position packed into one
    number, at least 44 bits of it hash for texts of up to a million words.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("_text", text).withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    sized = words.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_mask", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
    packed = sized.withColumn("_windows", F.sort_array(F.expr("""
        transform(slice(_words, 1, cast(greatest(n_words - 2, 0) as int)),
                  (x, i) -> (xxhash64(x, _words[i + 1], _words[i + 2]) & ~_mask) | i)""")))
    found = packed.withColumn("_repeats", F.sort_array(F.expr("""
        transform(filter(_windows, (x, i) -> ((x ^ get(_windows, i - 1)) & ~_mask) = 0
                                          or ((x ^ get(_windows, i + 1)) & ~_mask) = 0),
                  x -> x & _mask)""")))
    lines = found.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike("[^ \\t-\\r]")))
    return lines.withColumns({
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_marks": F.length(F.regexp_replace("_text", "[\\p{L}\\p{M} \\t-\\r]+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr("""aggregate(
            transform(_repeats, (x, i) -> least(3L, coalesce(get(_repeats, i + 1) - x, 3L))), 0L, (a, x) -> a + x)"""),
    }).drop("_text", "_words", "_mask", "_windows", "_repeats", "_lines")


def _features() -> dict[str, Column]:
    """Shares are spread out near 0 by the arc sine of their root, lengths by the logarithm."""
    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(1.0))))
    return {"f_word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest("n_words", F.lit(1))),
            "f_symbols": share("n_symbols", "word_chars"), "f_marks": share("n_marks", "word_chars"),
            "f_repeats": share("n_repeat_words", "n_words"), "f_lines": share("n_dup_lines", "n_lines")}


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the columns m_i and the lower Cholesky factor l_i_j."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = reduce(lambda a, j: a - F.col(f"l_{i}_{j}") * solved[j], range(i), F.col(name) - F.col(f"m_{i}"))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(lambda a, b: a + b, [x * x for x in solved])


def _factored(moments: DataFrame, floors: list[float]) -> DataFrame:
    """Cholesky factor of each group's covariance c_i_j, with the least spread added on the diagonal."""
    for i, floor in enumerate(floors):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
            moments = moments.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor ** 2)
                                         if i == j else rest / F.col(f"l_{j}_{j}"))
    return moments


def _chi_square(share: float, degrees: int) -> float:
    """Quantile of the chi-square distribution, by bisection over its distribution function."""
    def below(x: float) -> float:
        term = total = 1 / math.gamma(degrees / 2 + 1)
        k = 1
        while term > total * 1e-17:
            term *= x / 2 / (degrees / 2 + k)
            total += term
            k += 1
        return total * (x / 2) ** (degrees / 2) * math.exp(-x / 2)
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return low


def ordinary_texts(rows: DataFrame, groups: list[str], floors: dict[str, float]) -> DataFrame:
    """Each group's centre m_i, covariance factor l_i_j and distance scale, by the MCD method.

    Starts from medians and absolute deviations; each step then takes mean and
    covariance over the nearer half of the rows. Only sums for each group are shuffled.
    """
    names, d = list(floors), len(floors)
    middle = [F.percentile_approx(c, 0.5, 1000).alias(f"m_{i}") for i, c in enumerate(names)]
    centre = saved(rows.groupBy(groups).agg(*middle, F.count("*").alias("n")).where(f"n >= {MIN_GROUP}").drop("n"), "mcd")
    spread = rows.join(centre, groups).groupBy(groups).agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"m_{i}")), 0.5, 1000).alias(f"s_{i}") for i, c in enumerate(names)])
    start = {f"l_{i}_{j}": F.sqrt((1.4826 * F.col(f"s_{i}")) ** 2 + floors[names[i]] ** 2) if i == j else F.lit(0.0)
             for i in range(d) for j in range(i + 1)}
    state = saved(centre.join(spread, groups).withColumns(start).drop(*[f"s_{i}" for i in range(d)]), "mcd")
    for step in range(STEPS + 1):
        far = rows.join(state, groups).select(*groups, *names, _distance(names).alias("d2"))
        half = saved(far.groupBy(groups).agg(F.percentile_approx("d2", 0.5, 1000).alias("half")), "mcd")
        if step == STEPS:
            return saved(state.join(half, groups), "mcd")
        near = far.join(half, groups).where("d2 <= half").groupBy(groups).agg(
            *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(names)],
            *[F.coalesce(F.covar_pop(names[i], names[j]), F.lit(0.0)).alias(f"c_{i}_{j}")
              for i in range(d) for j in range(i + 1)])
        state = saved(_factored(near, list(floors.values())).drop(
            *[f"c_{i}_{j}" for i in range(d) for j in range(i + 1)]), "mcd")


def judged(docs: DataFrame) -> DataFrame:
    """Statistics and verdicts of each row: base_failed by the fixed limits, kept after the outlier test too.

    Only the columns doc_id, lang, source and the statistics are carried.
    """
    rated = text_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    rated = saved(rated.withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")).withColumns(_features())
        .withColumns({"_lang": F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")),
                      "_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
                      "_all": F.lit("")}), "statistics")
    names = list(FEATURES)
    tested, estimates = rated.where("not base_failed"), []
    for groups in (["_lang", "_source"], ["_lang"], ["_all"]):
        usual = ordinary_texts(tested, groups, FEATURES)
        estimates.append(f"_by{''.join(groups)}")
        rated = rated.join(usual.select(*groups, F.struct(*[c for c in usual.columns if c not in groups]).alias(estimates[-1])), groups, "left")
    rated = rated.withColumn("_usual", F.coalesce(*estimates)).select("*", "_usual.*")
    # The distances are scaled so that their median is that of normally distributed rows, but never up.
    limit = _chi_square(KEEP_SHARE, len(names))
    scale = F.greatest(F.col("half") / _chi_square(0.5, len(names)), F.lit(1.0))
    outlier = F.coalesce(_distance(names) > limit * scale, F.lit(False))
    return rated.withColumn("kept", ~F.col("base_failed") & ~outlier).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        *names, "base_failed", "kept")
