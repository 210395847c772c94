"""Quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.frames import WHITE, broadcast_if_small, carry, restore
from tallyflow.tables.layout import cut_lineage

WINDOW = 8
GRID = 50
RULES = ("symbols", "repeated_lines", "repeated_words", "capitals")


def _measures(df: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of ``text``.

    Repeated words: each window of eight words gets one hash; windows are sorted by hash within the row, and
    those with an equal neighbour cover the words that count. Only rows with an equal pair are sorted.
    """
    words = F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "")
    df = df.withColumn("words", words)
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    df = df.withColumn("windows", F.when(F.size("hashes") >= WINDOW, F.transform(starts, window)).otherwise(F.array().cast("array<bigint>")))
    in_order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("sorted", F.when(repeats, in_order))
    twin = lambda s, i: (s["h"] == F.get("sorted", i + 1)["h"]) | (F.get("sorted", F.when(i > 0, i - 1))["h"] == s["h"])
    at = F.transform(F.filter("sorted", lambda s, i: F.coalesce(twin(s, i), F.lit(False))), lambda s: s["at"])
    df = df.withColumn("at", F.sort_array(at))
    covered = F.transform("at", lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - a, F.lit(WINDOW))))
    df = df.withColumn("lines", F.filter(F.split("text", "\n", -1), lambda l: F.btrim(l, F.lit(WHITE)) != ""))
    long = lambda c: c.cast("long")
    return df.select(
        *[c for c in df.columns if c not in ("text", "words", "hashes", "windows", "sorted", "at", "lines")],
        long(F.size("words")).alias("n_words"),
        long(F.char_length(F.array_join("words", ""))).alias("word_chars"),
        long(F.regexp_count("text", F.lit(r"[#*$%&|<>]"))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(F.coalesce(F.aggregate(covered, F.lit(0), lambda s, x: s + x), F.lit(0))).alias("n_repeat_words"),
        long(F.size("lines")).alias("n_lines"),
        long(F.regexp_count("text", F.lit(r"\p{Lu}"))).alias("n_capitals"),
    )


def _shares() -> Column:
    """The value of each rule, from 0 to 1."""
    share = lambda part, whole: F.when(F.col(whole) > 0, F.least(F.col(part) / F.col(whole), F.lit(1.0))).otherwise(F.lit(0.0))
    return F.array(
        share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
        share("n_capitals", "word_chars"),
    )


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), exact; 1 where k is at or over the mean.

    The sum is taken relative to its last and largest term, whose logarithm is built up alongside.
    """
    ratio = lambda j: j * (1 - rate) / ((n - j + 1) * rate)
    start = F.struct(F.lit(0.0).alias("log_ways"), F.lit(1.0).alias("sum"))
    step = lambda s, j: F.struct(
        (s["log_ways"] + F.log((n - j + 1) / j)).alias("log_ways"), (F.lit(1.0) + ratio(j) * s["sum"]).alias("sum")
    )
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    log_last = lambda s: s["log_ways"] + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate))
    tail = F.aggregate(steps, start, step, lambda s: F.exp(log_last(s)) * s["sum"])
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(F.least(tail, F.lit(1.0)))


def certified_cutoffs(labelled: DataFrame, false_rejections: float, confidence: float, good_cost: float) -> DataFrame:
    """For each stratum, the cutoff of every rule (null where none can be certified).

    ``labelled`` has columns stratum, good (boolean) and shares (one value per rule). A rule rejects values
    over its cutoff. A cutoff is certified if an exact binomial test refutes that it rejects more than
    ``false_rejections / rules`` of the stratum's good documents. The level ``1 - confidence`` is divided by the
    number of strata times rules. Within one of these, cutoffs are tested from the loosest to the first that
    fails, which needs no further correction; as the p-value grows on that way, one comparison does it. Of the certified cutoffs the one is taken
    with the largest share of bad documents rejected less ``good_cost`` times that of good ones.
    """
    step = F.least(F.ceil(F.col("share") * GRID), F.lit(GRID)).cast("int")
    counts = (
        labelled.select("stratum", "good", F.posexplode("shares").alias("rule", "share"))
        .groupBy("stratum", "rule", step.alias("step"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    # A value in step s is over every cutoff c / GRID with c < s.
    cutoffs = counts.select("stratum", "rule").distinct().withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))))
    both = cutoffs.withColumns({"good": F.lit(0), "bad": F.lit(0), "cutoff": F.lit(True)}).unionByName(
        counts.withColumn("cutoff", F.lit(False))
    )
    whole = Window.partitionBy("stratum", "rule")
    over = whole.orderBy("step").rangeBetween(1, Window.unboundedFollowing)
    tested = both.select(
        "stratum", "rule", "step", "cutoff",
        *[F.coalesce(F.sum(c).over(over), F.lit(0)).alias(f"{c}_out") for c in ("good", "bad")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("good", "bad")],
    ).where("cutoff")
    tested = tested.withColumn("tests", F.count_if(F.col("step") == 0).over(Window.partitionBy(F.lit(1))))
    p = binomial_tail(F.col("good_all"), F.col("good_out"), false_rejections / len(RULES))
    gain = F.col("bad_out") / F.greatest("bad_all", F.lit(1)) - F.lit(good_cost) * F.col("good_out") / F.greatest("good_all", F.lit(1))
    best = (
        tested.where(p <= (1 - confidence) / F.col("tests"))
        .withColumn("gain", gain)
        .where("gain > 0")
        .groupBy("stratum", "rule")
        .agg(F.max(F.struct("gain", "step"))["step"].alias("step"))
    )
    chosen = lambda r: F.max(F.when(F.col("rule") == r, F.col("step") / GRID))
    return best.groupBy("stratum").agg(F.array(*[chosen(r) for r in range(len(RULES))]).alias("cutoffs"))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    false_rejections: float = 0.02,
    confidence: float = 0.95,
    good_cost: float = 20.0,
) -> DataFrame:
    """Measure every document and reject those over a certified cutoff.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). With probability ``confidence``, no stratum
    loses more than ``false_rejections`` of its good documents to the rules. A document with fewer than 20
    words, or over 30 % of its words in repeated windows, fails whatever the labels say.

    Returns the input's columns, without the text, plus the counts, ``base_failed``, ``failed_rules`` (names) and ``kept``. A
    null text has no words. A null stratum is a stratum of its own. A stratum with too few labels for a
    certificate rejects nothing by rule. Repeated labels of an id count once, as good if any says so; null
    labels are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = carry(docs, id=F.col(id_col), stratum=F.col(stratum_col), text=text).withColumn("_row", F.col("_row").dropFields(text_col))
    measured = cut_lineage(_measures(slim).withColumn("shares", _shares()))
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    labelled = measured.select("id", "stratum", "shares").join(marks, F.col("id") == F.col("doc_id"))
    cutoffs = cut_lineage(certified_cutoffs(labelled, false_rejections, confidence, good_cost))
    rows = measured.alias("m").join(broadcast_if_small(cutoffs).alias("c"), F.expr("m.stratum <=> c.stratum"), "left")
    names = F.array(*[F.lit(r) for r in RULES])
    failed = F.filter(names, lambda r, i: F.coalesce(F.get("shares", i) > F.get("cutoffs", i), F.lit(False)))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.select("m.*", failed.alias("failed"), base.alias("base"))
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return restore(
        rows,
        **{c: F.col(c) for c in counted},
        base_failed=F.col("base"),
        failed_rules=F.col("failed"),
        kept=~F.col("base") & (F.size("failed") == 0),
    )


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: its counts, whether the fixed rules fail it, and whether it stays."""
    judged = apply_quality_rules(docs.select("doc_id", "text", "lang"), labels)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
