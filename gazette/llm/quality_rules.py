"""Judge document quality by rules that vote, weighted by their estimated accuracy.

Each rule looks at one property of a text and votes "poor", votes "good" or abstains. Single votes are
often wrong: clean texts repeat phrases, and poor ones end their lines with full stops.
Expectation-maximisation estimates from all votes how many texts are clean and how often each rule
casts each vote on clean and on poor ones. A text's verdict is the posterior probability under that
model, so a rule that often errs counts for little and no rule rejects a text alone unless it is hardly ever wrong.

Everything runs in built-in DataFrame functions. The estimation needs only how often
each combination of votes occurs, of which there are at most ``3 ** len(RULES)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.session import cut_lineage

MIN_WORDS = 50
WINDOW = 3
KEEP_AT = 0.5
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"#*$%&|<>"
ENDS = '.!?:;"'

#: Rule name -> SQL conditions under which it votes "poor" and, if not, "good"; else it abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols = 0"),
    "word_length": ("word_chars not between 4.3 * n_words and 7 * n_words", "word_chars between 4.5 * n_words and 6 * n_words"),
    "capitals": ("n_capitals > 0.04 * word_chars", "n_capitals between 0.008 * word_chars and 0.03 * word_chars"),
    "repeated_words": ("n_repeat_words > 0.1 * n_words", "n_repeat_words = 0"),
    "repeated_lines": ("n_dup_lines > 0.1 * n_lines", "false"),
    "distinct_words": ("n_distinct < 0.5 * n_words", "n_distinct > 0.7 * n_words"),
    "sentences": ("n_ended < 0.5 * n_lines", "n_ended > 0.9 * n_lines"),
}
ABSTAIN, POOR, GOOD = 0, 1, 2
#: Assumed before seeing votes: the share of clean texts, and on clean and poor ones how often a rule abstains, votes "poor" and votes "good".
CLEAN, RATES = 0.9, {True: (0.58, 0.02, 0.4), False: (0.6, 0.3, 0.1)}
#: Those assumptions weigh as much as this many texts, at every size of the corpus.
ASSUMED = 100


def _repeated_window_words(words: str) -> list[dict[str, Column]]:
    """Column steps that end in ``n_repeat_words``: words in a window found twice or more.

    Windows are sorted by hash so that equal ones are neighbours. The positions of those cover
    ``WINDOW`` words each, less what the next one covers.
    """
    size = F.size(words)
    keys = F.transform(F.slice(words, 1, F.greatest(size - (WINDOW - 1), F.lit(0))),
                       lambda w, i: F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, WINDOW)]))
    repeated = F.size(F.array_distinct("keys")) < F.size("keys")
    ordered = F.when(repeated, F.sort_array(F.transform("keys", lambda k, i: F.struct(k.alias("k"), i.alias("i")))))
    twins = F.zip_with("ordered", F.slice("ordered", 2, F.size("ordered")),
                       lambda a, b: F.when(a.k == b.k, F.array(a.i, b.i)))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))
    covered = F.zip_with("places", F.slice("places", 2, F.size("places")),
                         lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda x, y: x + y)
    return [{"keys": keys}, {"ordered": ordered}, {"places": places}, {"n_repeat_words": F.coalesce(total, F.lit(0)).cast("long")}]


def text_properties(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules look at, one row per input row."""
    text = F.coalesce("text", F.lit(""))
    df = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.length(F.regexp_replace(x, SPACE, "")) > 0).alias("lines"))
    long = lambda c: c.cast("long")
    df = df.select(
        "doc_id", "words", long(F.size("words")).alias("n_words"),
        long(F.length(F.array_join("words", ""))).alias("word_chars"),
        long(F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", ""))).alias("n_symbols"),
        long(F.length(F.regexp_replace("text", "[^A-Z]+", ""))).alias("n_capitals"),
        long(F.size("lines")).alias("n_lines"),
        long(F.size(F.filter("lines", lambda x: F.right(F.rtrim(x, F.lit(" \t\r\x0b\x0c")), F.lit(1)).isin(*ENDS)))).alias("n_ended"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(F.size(F.array_distinct("words"))).alias("n_distinct"))
    for step in _repeated_window_words("words"):
        df = df.withColumns(step)
    return df.drop("words", "keys", "ordered", "places")


def estimate(patterns: list[tuple[tuple[int, ...], int]], rules: int, tolerance: float = 1e-6) -> tuple[float, list[list[float]]]:
    """Log odds of a clean text: at first, and by rule what each of its three votes adds.

    ``patterns`` has each combination of votes with its count. Expectation-maximisation starts from
    the assumptions above, which settle which side is called clean; without texts they stay.
    """
    clean, rates = CLEAN, {side: [list(assumed)] * rules for side, assumed in RATES.items()}
    while True:
        model = (math.log(clean / (1 - clean)),
                 [[math.log(a / b) for a, b in zip(*sides, strict=True)] for sides in zip(rates[True], rates[False], strict=True)])
        size = {True: ASSUMED * CLEAN, False: ASSUMED * (1 - CLEAN)}
        cast = {side: [[size[side] * rate for rate in RATES[side]] for _ in range(rules)] for side in RATES}
        for votes, n in patterns:
            p = posterior(votes, *model)
            for side, part in ((True, n * p), (False, n * (1 - p))):
                size[side] += part
                for counts, vote in zip(cast[side], votes, strict=True):
                    counts[vote] += part
        before, clean = clean, size[True] / (size[True] + size[False])
        after = {side: [[c / size[side] for c in counts] for counts in cast[side]] for side in cast}
        moved = max([abs(before - clean)] + [abs(x - y) for side in rates for old, new in zip(rates[side], after[side], strict=True)
                                             for x, y in zip(old, new, strict=True)])
        rates = after
        if moved < tolerance:
            return model


def posterior(votes: tuple[int, ...], odds: float, added: list[list[float]]) -> float:
    """Probability that a text with these votes is clean."""
    total = odds + sum(by_vote[vote] for by_vote, vote in zip(added, votes, strict=True))
    return 1 / (1 + math.exp(-total))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``base_failed`` marks texts of under 50 words or made up to more than half of repeated
    three-word windows; they are never kept and do not take part in the estimation. ``kept`` is the verdict,
    ``p_clean`` the posterior probability behind it and ``n_poor_votes`` how many rules voted "poor". A NULL or
    empty text has no words and fails. Repeated rows are judged each. An empty table gives no rows.
    """
    votes = [F.when(F.expr(poor), POOR).when(F.expr(good), GOOD).otherwise(ABSTAIN).alias(f"vote_{name}")
             for name, (poor, good) in RULES.items()]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = cut_lineage(text_properties(docs).select("*", failed.alias("base_failed"), *votes), "text-properties")
    names = [f"vote_{name}" for name in RULES]
    seen = counted.where("not base_failed").groupBy(*names).count().collect()
    odds, added = estimate([(tuple(r)[:-1], r["count"]) for r in seen], len(RULES))
    total, poor = F.lit(odds), F.lit(0)
    for name, by_vote in zip(names, added, strict=True):
        total += F.element_at(F.array(*map(F.lit, by_vote)), F.col(name) + 1)
        poor += (F.col(name) == POOR).cast("int")
    return (counted.withColumns({"p_clean": 1 / (1 + F.exp(-total)), "n_poor_votes": poor})
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_clean") >= KEEP_AT))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_clean", "n_poor_votes"))
