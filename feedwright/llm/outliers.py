"""Quality rules: word statistics of each text and a robust test for outliers.

A text fails outright when it is short or mostly repeats itself.  The others
become vectors of four statistics.  For each language and source, the minimum
covariance determinant (MCD) gives a centre and a scatter that junk cannot
pull away, and texts too far out by Mahalanobis distance are rejected.  The
estimate counts equal texts once, so a text with many copies cannot pull it
away either; every copy is judged.

Everything is DataFrame functions.  The concentration steps of the MCD are
aggregates over one small table of vectors, so a large source is combined
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Sources with fewer distinct texts use the estimate of their whole language, and
#: languages with fewer use that of all such languages.
SMALLEST_GROUP = 200
#: Share of a group's rows that the determinant is minimised over.
CORE = 0.75
STEPS = 4
#: Squared distance beyond which a text is an outlier.  Four normal statistics
#: exceed it once in ten million texts; real ones have longer tails.
FARTHEST = 40.0
#: Scale factors that make the scatter of the core, and of the reweighted rows,
#: consistent for four normal statistics.
CORE_FACTOR, WEIGHTED_FACTOR, WEIGHTED_DISTANCE = 1.486, 1.065, 11.14
#: Least standard deviation of each statistic; many texts have no symbol or repeat at all.
LEAST = {"length": 0.03, "symbols": 0.5, "lines": 0.5, "repeats": 0.5}
NAMES = list(LEAST)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))) \
        .otherwise(F.array().cast("array<long>"))

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(
            F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def repeats(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, k: F.coalesce(x["hash"] == F.get(ordered, k - 1)["hash"], F.lit(False))
                        | F.coalesce(x["hash"] == F.get(ordered, k + 1)["hash"], F.lit(False)))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _bind(F.sort_array(_bind(ordered, repeats)["at"]), covered))
    return _bind(windows, count)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every row's whole text; null has no words.

    ``text_hash`` is that of the text without white space.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\x0c\r", "")) > 0)
    counts = _bind(F.array_remove(F.split(text, SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words")))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), counts.alias("counts"),
        _bind(F.regexp_replace(text, SPACE, ""), lambda dense: F.struct(
            F.length(dense).cast("long").alias("word_chars"), F.xxhash64(dense).alias("text_hash"))).alias("dense"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")) \
        .select("doc_id", "lang", "source", "counts.n_words", "dense.word_chars", "n_symbols", "n_dup_lines",
                "counts.n_repeat_words", "dense.text_hash")


def _vectors(stats: DataFrame) -> DataFrame:
    """The four transformed statistics; fifty average words steady those of short texts."""
    weight = F.col("n_words") + 50
    return stats.withColumns({
        "length": F.log((F.col("word_chars") + 50 * 5.5) / weight),
        "symbols": F.log1p(100 * F.col("n_symbols") / weight),
        "lines": F.log1p(100 * F.col("n_dup_lines") / weight),
        "repeats": F.log1p(100 * F.col("n_repeat_words") / weight)})


def _grouped(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the group whose estimate judges them, and the distinct texts of each such group."""
    texts = materialize(rows.select("lang", "source", "text_hash", *NAMES).distinct(), "distinct_texts")
    languages = texts.drop("source").distinct().groupBy("lang").agg(F.count("*").alias("in_language"))
    shared = F.when(F.col("in_language") >= SMALLEST_GROUP, F.to_json(F.array("lang"))).otherwise("[]")
    large = F.col("in_source") >= SMALLEST_GROUP
    names = materialize(
        texts.groupBy("lang", "source").agg(F.count("*").alias("in_source")).join(languages, "lang").select(
            "lang", "source", shared.alias("shared"),
            F.when(large, F.to_json(F.array("lang", "source"))).otherwise(shared).alias("group")), "text_groups")
    used = names.select("group").distinct()
    members = texts.join(names, ["lang", "source"]) \
        .select(F.explode(F.array_distinct(F.array("group", "shared"))).alias("group"), "text_hash", *NAMES) \
        .join(used, "group", "left_semi").distinct()
    return rows.join(names.drop("shared"), ["lang", "source"]), materialize(members.drop("text_hash"), "group_texts")


def _estimate(rows: DataFrame, keys: list[str], factor: float) -> DataFrame:
    """Centre and scatter of each group's rows, the scatter as a Cholesky factor."""
    pairs = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[:i + 1]]
    found = rows.groupBy(*keys).agg(*[F.avg(n).alias(f"m_{n}") for n in NAMES],
                                    *[F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs])
    for a, b in pairs:
        i, j = NAMES.index(a), NAMES.index(b)
        rest = F.col(f"c_{a}_{b}") * factor + (LEAST[a] ** 2 if a == b else 0)
        for n in NAMES[:j]:
            rest = rest - F.col(f"l_{a}_{n}") * F.col(f"l_{b}_{n}")
        found = found.withColumn(f"l_{a}_{b}", F.sqrt(rest) if i == j else rest / F.col(f"l_{b}_{b}"))
    volume = sum((F.log(F.col(f"l_{n}_{n}")) for n in NAMES), F.lit(0.0))
    return found.withColumn("volume", volume).drop(*[f"c_{a}_{b}" for a, b in pairs])


def _distances(rows: DataFrame, estimate: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance, solved row by row of the factor."""
    far = rows.join(estimate, keys)
    for i, a in enumerate(NAMES):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in NAMES[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        far = far.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return far.withColumn("distance", sum((F.col(f"z_{n}") ** 2 for n in NAMES), F.lit(0.0))) \
        .select(*rows.columns, "distance")


def _core(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The closest three quarters of each group."""
    limits = rows.groupBy(*keys).agg(F.percentile_approx("distance", CORE, 10_000).alias("limit"))
    return rows.join(limits, keys).where("distance <= limit").drop("limit", "distance")


def robust_estimates(rows: DataFrame) -> DataFrame:
    """The reweighted MCD centre and scatter of each ``group`` of vectors.

    Two fixed starts, one by the sum and one by the largest of the robust
    deviations, are each concentrated :data:`STEPS` times; the one with the
    smaller determinant wins.
    """
    middle = rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5, 10_000).alias(f"m_{n}") for n in NAMES])
    around = rows.join(middle, "group")
    spread = around.groupBy("group").agg(
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"m_{n}")), 0.5, 10_000).alias(f"s_{n}") for n in NAMES])
    off = [F.abs(F.col(n) - F.col(f"m_{n}")) / (1.4826 * F.col(f"s_{n}") + LEAST[n]) for n in NAMES]
    starts = F.array(F.struct(F.lit(0).alias("start"), sum((x * x for x in off), F.lit(0.0)).alias("distance")),
                     F.struct(F.lit(1).alias("start"), F.greatest(*off).alias("distance")))
    keys = ["group", "start"]
    vectors = rows.select("group", F.explode(F.array(F.lit(0), F.lit(1))).alias("start"), *NAMES)
    first = around.join(spread, "group").select("group", *NAMES, F.explode(starts).alias("s")) \
        .select("group", "s.start", *NAMES, "s.distance")
    estimate = materialize(_estimate(_core(first, keys), keys, CORE_FACTOR), "mcd")
    for _ in range(STEPS):
        estimate = materialize(
            _estimate(_core(_distances(vectors, estimate, keys), keys), keys, CORE_FACTOR), "mcd")
    best = estimate.groupBy("group").agg(F.min_by("start", F.struct("volume", "start")).alias("start"))
    chosen = estimate.join(best, keys).drop("start")
    near = _distances(rows.select("group", *NAMES), chosen, ["group"]).where(F.col("distance") <= WEIGHTED_DISTANCE)
    return materialize(_estimate(near, ["group"], WEIGHTED_FACTOR), "mcd")


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's counts and verdict.

    Columns: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or
    over 30 % of them repeated), ``distance`` and ``kept``.  Rows without
    language or source form groups of their own.  Failed rows have no distance.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = materialize(_vectors(text_statistics(docs, id_col, text_col)).withColumn("base_failed", failed),
                        "text_statistics")
    sound, texts = _grouped(stats.where("not base_failed"))
    judged = _distances(sound, robust_estimates(texts), ["group"])
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, "distance", (F.col("distance") <= FARTHEST).alias("kept")).unionByName(
        stats.where("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")))
