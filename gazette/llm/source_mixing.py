"""Mix the sources of a corpus by temperature.

A source with share s of all tokens gets the weight ``s**a``, normalised. The exponent a is 1 for
the natural mix and 0 for equal sources. Bisection finds the one that meets a target entropy or
keeps within a limit on repetition. No document is lost: the most generously represented
source is read once, the others up to ``max_repeats`` times as often.

The weights are realised as a stream in blocks. Each source is read in a random order, a new one each time, as often
as its budget of tokens asks for, the last time in part; its documents are spread evenly, so
every block has the target mix. Within a block the documents of all sources are permuted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.session import cut_lineage

MAX_REPEATS = 4.0
EVENNESS = 0.5
BLOCK_TOKENS = 1 << 20
CELLS = 1_000_003  # a prime: parts of a source that each reading puts in another order
BUCKET_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def weights(shares: list[float], exponent: float) -> list[float]:
    powers = [s ** exponent for s in shares]
    return [p / sum(powers) for p in powers]


def entropy(shares: list[float]) -> float:
    return -sum(s * math.log(s) for s in shares if s > 0)


def repeats(shares: list[float], exponent: float) -> list[float]:
    """How often each source is read if the least repeated one is read once."""
    times = [w / s for w, s in zip(weights(shares, exponent), shares, strict=True)]
    return [t / min(times) for t in times]


def fit_exponent(shares: list[float], target_entropy: float | None = None, max_repeats: float | None = MAX_REPEATS) -> float:
    """The largest exponent in 0..1 whose mix reaches the entropy, or the smallest within the limit on repetition.

    With both, the limit wins. A target beyond what equal sources give leads to exponent 0.
    """
    def bisect(holds) -> float:  # holds(0) or not, holds(1) not: the border between
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if holds(middle) else (low, middle)
        return high

    if len(shares) < 2:
        return 1.0
    exponent = 0.0
    if target_entropy is not None:
        exponent = bisect(lambda a: entropy(weights(shares, a)) >= target_entropy)
    if max_repeats is not None and max(repeats(shares, exponent)) > max_repeats:
        exponent = bisect(lambda a: max(repeats(shares, a)) > max_repeats)
    return exponent


def _reordered(place: Column, turn: Column) -> Column:
    """``place`` (0 to 1 in a source) after its cells were permuted for the reading ``turn``; equal shares stay equal."""
    cell = F.least(F.floor(place * CELLS), F.lit(CELLS - 1))
    factor = 1 + F.pmod(F.xxhash64("_source", turn, F.lit(21)), F.lit(CELLS - 1))
    shift = F.pmod(F.xxhash64("_source", turn, F.lit(22)), F.lit(CELLS))
    return (F.pmod(cell * factor + shift, F.lit(CELLS)) + (place * CELLS - cell)) / CELLS


def mix_sources(docs: DataFrame, evenness: float = EVENNESS, max_repeats: float | None = MAX_REPEATS,
                block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and any others) as a mixed stream.

    The mix's entropy lies ``evenness`` of the way from the natural mix (0) to equal sources (1), unless a source would
    be read more than ``max_repeats`` times. Each row comes at least once. Added columns: mix_tokens (words), mix_pass
    (which reading of its source, from 0), mix_block (part of the stream) and mix_position (place in the block,
    from 0). Rows without a source form one of their own. Texts that are
    NULL or without words have no tokens: they come once, anywhere. Columns of the input with the added
    columns' names are replaced. An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # never NULL, so sources join by equality
    counted = docs.select(
        "*", key.alias("_source"), F.xxhash64("doc_id", key, F.lit(11)).alias("_order"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_tokens"))
    sources = counted.groupBy("_source").agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("n"),
                                              F.count_if(F.col("_tokens") == 0).alias("empty")).collect()
    filled = [r for r in sources if r["tokens"]]
    total = sum(r["tokens"] for r in filled)
    shares = [r["tokens"] / total for r in filled]
    target = entropy(shares) + evenness * (math.log(max(1, len(shares))) - entropy(shares))
    times = repeats(shares, fit_exponent(shares, target, max_repeats)) if filled else []
    budget = sum(r["tokens"] * t for r, t in zip(filled, times, strict=True)) + sum(r["empty"] for r in sources)
    plan = docs.sparkSession.createDataFrame(
        [(r["_source"], float(t), r["tokens"]) for r, t in zip(filled, times, strict=True)]
        + [(r["_source"], 1.0, 1) for r in sources if not r["tokens"]], "_source string, _times double, _total long")

    # Tokens of the source before each row, in its random order: sums of buckets, then rows in a bucket.
    bits = (sum(r["n"] for r in sources) // BUCKET_ROWS).bit_length()
    keyed = counted.withColumn("_bucket", F.shiftright("_order", 63 - bits))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(
        keyed.groupBy("_source", "_bucket").agg(F.sum("_tokens").alias("in_bucket"))
        .select("_source", "_bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("_before"))
        .join(plan, "_source"), "mix-plan")
    within = Window.partitionBy("_source", "_bucket").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("_within", F.coalesce(F.sum("_tokens").over(within), F.lit(0))).join(starts, ["_source", "_bucket"])
    has_tokens = F.col("_tokens") > 0
    # 0 to 1 within one reading; rows without tokens take up no room and lie where their hash says.
    place = F.when(has_tokens, (F.col("_before") + F.col("_within")) / F.col("_total")).otherwise(F.col("_order") / 2.0 ** 64 + 0.5)
    last = F.when(has_tokens, F.greatest(F.ceil("_times").cast("int") - 1, F.lit(0))).otherwise(0)
    blocks = max(1, round(budget / block_tokens))
    block = F.floor((F.col("mix_pass") + F.col("_place")) / F.greatest("_times", F.lit(1.0)) * blocks)
    own = [c for c in docs.columns if c not in ("mix_tokens", "mix_pass", "mix_block", "mix_position")]
    read = (placed.select(*own, "_source", "_order", "_times", place.alias("_once"), F.col("_tokens").alias("mix_tokens"),
                          F.explode(F.sequence(F.lit(0), last)).alias("mix_pass"))
            .withColumn("_place", _reordered(F.col("_once"), F.col("mix_pass")))
            .where((F.col("mix_pass") == 0) | (F.col("mix_pass") + F.col("_place") < F.col("_times")))
            .withColumn("mix_block", F.least(block, F.lit(blocks - 1))))
    within_block = Window.partitionBy("mix_block").orderBy(F.xxhash64("_order", "mix_pass", F.lit(23)), "_order", "mix_pass")
    return read.select(*own, "mix_tokens", "mix_pass", "mix_block", (F.row_number().over(within_block) - 1).alias("mix_position"))
