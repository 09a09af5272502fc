"""Quality rules: fixed text rules plus a robust multivariate outlier test.

Each document gets five counts from its whole text. Two fixed rules reject very short and
very repetitive documents. The others are held against their peers: per language and
source, a minimum covariance determinant (MCD) estimate gives the centre and spread of
the typical documents, and a document is rejected when its statistics lie too far from
that centre by Mahalanobis distance.

The MCD estimate is built by concentration steps: starting from medians and quartile
ranges, keep the ``SUPPORT`` share of documents nearest to the centre, estimate mean and
covariance from those, repeat. Every step is an aggregation over all documents, with
partial sums per task, so a source that holds a third of the corpus costs no more than
its share; only one small row per stratum is ever brought together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.common import BLANKS, join_groups, scratch, struct_array, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

#: Share of each stratum's documents that a concentration step keeps.
SUPPORT = 0.75
STEPS = 3
#: Chance that a typical document lies beyond the rejecting distance, were statistics normal.
TAIL = 1e-3
#: Strata with fewer documents are pooled by language, then held against all documents.
MIN_STRATUM = 200
#: The transformed statistics, each with the least spread that it is given: without a floor,
#: a stratum in which nearly all documents have no symbols would reject any that has one.
#: The floors are what chance alone does to the shortest documents that pass the fixed rules.
#: The root of a count's share of n varies by half of sqrt(1 / n); words have about five
#: characters, lengths that vary by half their mean, and repeat by windows of three.
FEATURES = {
    "word_length": 0.5 * math.sqrt(1 / MIN_WORDS),
    "symbols": 0.5 * math.sqrt(1 / (5 * MIN_WORDS)),
    "repeated_lines": 0.5 * math.sqrt(1 / MIN_WORDS),
    "repeated_words": 0.5 * math.sqrt(3 / MIN_WORDS),
}

ALL = "all"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i, len(_NAMES))]


def repeated_positions(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the list."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(seen) + ids[1:]
    if len(seen) >= 1 << 20:  # three ids no longer fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(seen) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    starts = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
    covered = np.zeros(len(words), bool)
    for offset in range(3):
        covered[starts + offset] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_positions(words),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    rows = list(zip(*[text_counts(t) for t in texts.to_pylist()])) or [[]] * 5
    return struct_array([(n, pa.int64(), list(v)) for n, v in zip(COUNTS, rows)])


def base_failed(counts: str = "_counts") -> Column:
    """The fixed rules: under 50 words, or over half of the words repeated."""
    n_words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)


def _features() -> list[Column]:
    """Shares as square roots and lengths as logarithms, which evens out their spread."""
    words = F.greatest(F.col("_counts.n_words"), F.lit(1)).cast("double")
    chars = F.greatest(F.col("_counts.word_chars"), F.lit(1)).cast("double")
    return [
        F.log(chars / words).alias("word_length"),
        F.sqrt(F.col("_counts.n_symbols") / chars).alias("symbols"),
        F.sqrt(F.col("_counts.n_dup_lines") / words).alias("repeated_lines"),
        F.sqrt(F.col("_counts.n_repeat_words") / words).alias("repeated_words"),
    ]


def _chi2_cdf(x: float, df: int) -> float:
    """For an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(df // 2))


def _chance(distance: Column, n: Column) -> Column:
    """Chance that a typical document lies so far from an estimate over n documents (Hotelling).

    The form is that of four statistics. Up to four documents tell nothing, so it is 1.
    """
    n = F.greatest(n, F.lit(len(_NAMES) + 1e-6))
    free = n - len(_NAMES)
    scaled = distance * n * free / ((n + 1) * (n - 1))
    share = scaled / (scaled + free)
    return F.pow(1 - share, free / 2) * (1 + free / 2 * share)


def _chi2_quantile(p: float, df: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, df) < p else (low, middle)
    return high


def _stratum(docs: DataFrame) -> DataFrame:
    """(lang, source, stratum, usual): language and source where there are enough documents, else a pool.

    ``usual`` is the median word length of the language.
    """
    sizes = docs.groupBy("lang", "source").agg(F.count("*").alias("n"))
    own = F.col("n") >= MIN_STRATUM
    rest = sizes.filter(~own).groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("pooled"))
    lengths = docs.groupBy(F.col("lang").alias("_of")).agg(F.percentile_approx("word_length", 0.5, 1000).alias("usual"))
    return (
        sizes.join(rest, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .join(lengths, F.col("lang").eqNullSafe(F.col("_of")))
        .select(
            "lang", "source", "usual",
            F.when(own, F.to_json(F.struct("lang", "source")))
            .when(F.col("pooled") >= MIN_STRATUM, F.to_json(F.struct("lang")))
            .otherwise(F.lit(ALL)).alias("stratum"),
        )
    )


def _distance(features: list[Column]) -> Column:
    """Squared Mahalanobis distance of a row's features from its stratum's centre."""
    parts = []
    for k, (i, j) in enumerate(_PAIRS):
        a, b = (features[x] - F.col("_centre")[x] for x in (i, j))
        parts.append(F.lit(1.0 if i == j else 2.0) * F.col("_precision")[k] * a * b)
    return sum(parts[1:], parts[0])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _precision(covariances: pa.Array) -> pa.Array:
    """Upper triangles of the inverses of covariance matrices, after raising them to the floors."""
    out = []
    for values in covariances.to_pylist():
        matrix = np.zeros((len(_NAMES), len(_NAMES)))
        for (i, j), v in zip(_PAIRS, values):
            matrix[i, j] = matrix[j, i] = v or 0.0
        matrix += np.diag(np.square(list(FEATURES.values())))
        inverse = np.linalg.inv(matrix)
        out.append([float(inverse[i, j]) for i, j in _PAIRS])
    return pa.array(out, pa.list_(pa.float64()))


def fit_strata(stats: DataFrame, folder: str) -> DataFrame:
    """MCD estimates (stratum, n, _centre, _precision) from (stratum, features...)."""
    spread = [F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(n) for n in _NAMES]
    start = stats.groupBy("stratum").agg(F.count("*").alias("n"), *spread)
    variance = [F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, F.lit(2.0)) if a == b else F.lit(0.0)
                for a, b in ((_NAMES[i], _NAMES[j]) for i, j in _PAIRS)]
    model = written(
        start.select("stratum", "n", F.array(*[F.col(n)[1] for n in _NAMES]).alias("_centre"),
                     _precision(F.array(*variance)).alias("_precision")), folder, "start")
    size = len(_NAMES)
    # The nearest share of a normal sample has too small a covariance; this makes up for it.
    widen = SUPPORT / _chi2_cdf(_chi2_quantile(SUPPORT, size), size + 2)
    for step in range(STEPS):
        placed = join_groups(stats, model, "stratum", "n").withColumn("distance", _distance([F.col(n) for n in _NAMES]))
        limits = written(
            placed.groupBy("stratum").agg(F.percentile_approx("distance", SUPPORT, 1000).alias("limit"))
            .join(model, "stratum"), folder, f"limits{step}")
        near = join_groups(stats, limits, "stratum", "n").withColumn(
            "distance", _distance([F.col(n) for n in _NAMES])).filter("distance <= limit")
        moments = [F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"c{k}") for k, (i, j) in enumerate(_PAIRS)]
        model = written(
            near.groupBy("stratum").agg(F.first("n").alias("n"), *[F.avg(n).alias(n) for n in _NAMES], *moments)
            .select("stratum", "n", F.array(*_NAMES).alias("_centre"),
                    _precision(F.array(*[F.col(f"c{k}") * widen for k in range(len(_PAIRS))])).alias("_precision")),
            folder, f"step{step}")
    return model


def judge_documents(docs: DataFrame) -> DataFrame:
    """Add ``_counts`` (struct), ``base_failed`` and ``kept`` to documents (text, lang, source, ...).

    A missing text counts as empty and fails the first rule. A missing language or source
    is a value of its own. Strata too small for an estimate of their own are pooled by
    language, and languages too small for one are held against all documents. The fewer
    documents an estimate has, the farther out a document must lie to be rejected.
    Documents that fail a fixed rule take no part in the estimates. Repeated rows are
    judged alike; other columns pass through.
    """
    folder = scratch(docs.sparkSession, "quality")
    judged = ["_counts", "base_failed", "kept"]
    # The caller's columns stay in a struct of their own, so no name can clash.
    docs = docs.drop(*judged)
    counted = docs.select("lang", "source", _counts(F.col("text")).alias("_counts"))
    stats = written(
        counted.filter(~base_failed()).select("lang", "source", *_features()), folder, "stats")
    strata = written(_stratum(stats), folder, "strata")
    model = fit_strata(written(_with_stratum(stats, strata), folder, "placed"), folder)
    centre = [F.col("_centre")[i] + (F.col("usual") if n == "word_length" else 0) for i, n in enumerate(_NAMES)]
    limits = strata.join(model, "stratum").select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.array(*centre).alias("_centre"), "_precision",
        (F.col("n") * SUPPORT).alias("_seen"))
    placed = docs.select(F.struct("*").alias("doc"), _counts.asNondeterministic()(F.col("text")).alias("_counts")).join(
        limits, F.col("doc.lang").eqNullSafe(F.col("_lang")) & F.col("doc.source").eqNullSafe(F.col("_source")), "left")
    far = _chance(_distance(_features()), F.col("_seen")) < TAIL
    return placed.select(
        "doc.*", "_counts", base_failed().alias("base_failed"),
        (~base_failed() & ~F.coalesce(far, F.lit(False))).alias("kept"))


def _with_stratum(stats: DataFrame, strata: DataFrame) -> DataFrame:
    """(stratum, features...), with word lengths relative to the language's, so that languages compare."""
    keys = strata.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "stratum", "usual")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    placed = stats.join(keys, same).withColumn("word_length", F.col("word_length") - F.col("usual")).select("stratum", *_NAMES)
    if strata.filter(F.col("stratum") == ALL).isEmpty():
        return placed
    both = F.array_distinct(F.array("stratum", F.lit(ALL)))
    return placed.withColumn("stratum", F.explode(both))
