"""Quality rules whose cutoffs are chosen under a bound on false rejections."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmart.llm.batches import free_name
from panelmart.session import cut_lineage

WHITE = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
WINDOW = 8

#: Cutoffs tried for each rule, from strict to lenient. A document whose share exceeds the cutoff is rejected.
CUTOFFS = {
    "symbol_share": [0.01, 0.02, 0.05, 0.1, 0.2, 0.4],
    "exclaim_share": [0.01, 0.02, 0.05, 0.1, 0.2, 0.4],
    "echo_share": [0.02, 0.05, 0.1, 0.2, 0.4, 0.6],
    "dup_line_share": [0.1, 0.2, 0.3, 0.5, 0.7, 0.9],
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by the windows of ``WINDOW`` words that a text holds twice or more."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(found: Column) -> Column:
        twins = F.filter(
            found,
            lambda e, k: F.coalesce(F.get(found, k - 1)["h"] == e["h"], F.lit(False))
            | F.coalesce(F.get(found, k + 1)["h"] == e["h"], F.lit(False)),
        )
        # each repeated window adds the words up to the next one
        return _let(
            F.sort_array(F.transform(twins, lambda e: e["i"])),
            lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def counted(h: Column) -> Column:
        located = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_let(located, covered))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(_let(hashes, counted))


def text_measures(text: Column) -> Column:
    """Counts of one text, as a struct: words, their characters, symbols, repeated lines and words.

    Words are runs of characters other than ASCII white space. A null text has
    no words and all counts are zero.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))

    def measured(words: Column) -> Column:
        echoes = F.filter(words, lambda w, i: F.coalesce(F.get(words, i - 1) == w, F.lit(False)))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.size(echoes).cast("bigint").alias("n_echoes"),
            _repeated_words(words).cast("bigint").alias("n_repeat_words"),
        )

    def listed(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("bigint").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        )

    return F.struct(
        _let(words, measured).alias("words"),
        _let(lines, listed).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("bigint").alias("n_exclaims"),
    )


def _allowed_errors(n: Column, rate: float, level: Column) -> Column:
    """Most false rejections among ``n`` good documents that still prove a rate below ``rate``.

    The largest k with P(Binomial(n, rate) <= k) <= level, from the exact sum
    of the distribution; -1 if even no false rejection proves it.
    """
    odds = math.log(rate / (1 - rate))

    def step(acc: Column, i: Column) -> Column:
        total = acc["total"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log((n - i) / (i + 1)) + odds).alias("log_term"),
            total.alias("total"),
            F.when(total <= level, i).otherwise(acc["k"]).alias("k"),
        )

    start = F.struct(
        (n * math.log(1 - rate)).alias("log_term"), F.lit(0.0).alias("total"), F.lit(-1).cast("bigint").alias("k")
    )
    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.floor(n * rate)), start, step)["k"]


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """The cutoff of each rule in each stratum, with bounded false rejections.

    ``labelled`` has ``stratum``, ``good`` (boolean) and a column for each rule
    of ``CUTOFFS``. With probability ``1 - error``, in every stratum at once, at
    most ``max_false_rejection`` of the good documents are rejected by all
    rules together: each rule gets an equal part of that rate, and the level of
    its exact binomial test is divided by the number of strata and rules. Within
    a rule, cutoffs are tested from lenient to strict, which needs no further
    correction since rejections only grow. Of the proven cutoffs, the one that
    best separates bad from good documents is taken, the most lenient on ties.

    Returns ``stratum`` and ``cutoffs``, a map from rule to cutoff; a rule that
    no cutoff is proven for, or that catches nothing, is absent.
    """
    grid = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"), (F.col(rule) > cut).alias("hit"))
            for rule, cuts in CUTOFFS.items()
            for cut in cuts
        ]
    )
    tried = labelled.select("stratum", "good", F.explode(grid).alias("t")).select("stratum", "good", "t.*")
    counts = tried.groupBy("stratum", "rule", "cutoff").agg(
        F.count_if("good").alias("n_good"),
        F.count_if(~F.col("good")).alias("n_bad"),
        F.count_if(F.col("good") & F.col("hit")).alias("good_hit"),
        F.count_if(~F.col("good") & F.col("hit")).alias("bad_hit"),
    )
    counts = cut_lineage(counts)
    tests = counts.agg((F.lit(error) / F.count_distinct("stratum") / len(CUTOFFS)).alias("level"))
    sizes = counts.groupBy("stratum").agg(F.max("n_good").alias("n")).crossJoin(F.broadcast(tests))
    allowed = sizes.select(
        "stratum", _allowed_errors(F.col("n"), max_false_rejection / len(CUTOFFS), F.col("level")).alias("allowed")
    )
    gain = F.try_divide("bad_hit", "n_bad") - F.try_divide("good_hit", "n_good")
    proven = counts.join(allowed, "stratum").filter("good_hit <= allowed").withColumn("gain", gain).filter("gain > 0")
    best = proven.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "cutoff"))["cutoff"].alias("cutoff"))
    return best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Judge every document by fixed base rules and by cutoffs learned from ``labels``.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad); null labels
    are ignored and an id labelled both ways counts as good. Base rules reject
    texts under 20 words and texts with over 30% of their words in repeated
    eight-word windows. See ``certified_cutoffs`` for the others; strata with
    too few labels to prove a cutoff are judged by the base rules alone.

    Returns one row per row of ``docs``: the id, the counts, ``base_failed``,
    ``kept`` and ``failed_rules``. Null texts fail for want of words; a null
    stratum is a stratum of its own.
    """
    measured = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"),
        text_measures(F.col(text_col)).alias("m"),
    )
    counts = measured.select("id", "stratum", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_exclaims")
    # written once: the texts are measured once, for calibration and verdicts both
    counts = cut_lineage(counts)
    scored = counts.select(
        "*",
        F.coalesce(F.try_divide("n_symbols", "word_chars"), F.lit(0.0)).alias("symbol_share"),
        F.coalesce(F.try_divide("n_exclaims", "word_chars"), F.lit(0.0)).alias("exclaim_share"),
        F.coalesce(F.try_divide("n_echoes", "n_words"), F.lit(0.0)).alias("echo_share"),
        F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)).alias("dup_line_share"),
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
    )
    marks = labels.select(F.col(id_col).alias("id"), F.col("quality").alias("quality")).dropna()
    marks = marks.groupBy("id").agg((F.max("quality") == 1).alias("good"))
    cutoffs = cut_lineage(
        certified_cutoffs(scored.filter("NOT base_failed").join(marks, "id"), max_false_rejection, error)
    )
    failed = [
        F.when(F.col(rule) > F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule in CUTOFFS
    ]
    judged = scored.join(cutoffs, "stratum", "left").withColumn("failed_rules", F.array_compact(F.array(*failed)))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, with all their columns.

    A row without an id can't be looked up and is kept; of rows that repeat an
    id, all go if one is rejected.
    """
    verdicts = quality_verdicts(docs, labels, id_col, **options)
    bad_col = free_name(docs, "rejected_id")
    bad = verdicts.filter("NOT kept").select(F.col(id_col).alias(bad_col))
    return docs.join(bad, docs[id_col] == bad[bad_col], "left_anti")
