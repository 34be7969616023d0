"""Score texts with an n-gram language model learned from the corpus.

Tokens are the lower-cased words of a text and one end token. The model knows every
word and n-gram of the training texts and mixes their shares with those of shorter ones:
``P(w | context) = (1 - g) * count(context w) / count(context) + g * P(w | shorter context)``.
``g`` falls with the context's count, as new words follow it ever more seldom.

N-grams lie in two places, which only decides how they are found:

- Those that make up at least ``MIN_SHARE`` of all tokens are in a trie, which each worker
  maps into memory. A level has at most ``1 / MIN_SHARE`` of them however large the corpus is.
- All others are counted in shards. Texts are taken in groups of a few megabytes. A group sends each
  different n-gram that the trie lacks to its shard, as sorted hashes with the counts in the group's training texts,
  and gets the counts in all training texts back in the same order. None of these n-grams is frequent, so shards are even.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gazette.llm.ngram_trie import WORD_BITS, EliasFano, Level, NgramTrie, quantise, restore
from gazette.llm.text_arrays import mix, pieces, words_of
from gazette.session import cut_lineage, new_work_dir

ORDER = 3
VOCABULARY = (1 << WORD_BITS) - 2
MIN_SHARE = 2.0 ** -22
DISCOUNT = 0.75  # left to shorter contexts by one seen once
NOVELTY = 0.3  # how fast that share falls with the context's count
RARE, END = 0, 1
END_HASH = np.uint64(0x5851F42D4C957F2D)
BUFFERED = 4_000_000
GROUP_BYTES = 8 << 20
SHARD_KEYS = 4_000_000


def _id_lookup(hashes: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Word hash -> id, ``RARE`` outside the vocabulary; ids from 2 in the order of ``hashes``."""
    order = np.argsort(hashes)
    ordered = np.append(hashes[order], ~np.uint64(0))
    found = np.append(order + 2, RARE)
    first = np.searchsorted(hashes[order], np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))  # by the highest 18 bits

    def ids(asked: np.ndarray) -> np.ndarray:
        at = first[asked >> np.uint64(46)]
        open_ = np.flatnonzero(ordered[at] < asked)
        while len(open_):
            at[open_] += 1
            open_ = open_[ordered[at[open_]] < asked[open_]]
        return np.where(ordered[at] == asked, found[at], RARE)

    return ids


def _with_ends(doc: np.ndarray, ids: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids with an end token after each text, text of each token, mask of first tokens)."""
    tokens = np.full(len(ids) + docs, END, np.int64)
    tokens[np.arange(len(ids)) + doc] = ids
    lengths = np.bincount(doc, minlength=docs) + 1
    begins = np.zeros(len(tokens), bool)
    begins[np.cumsum(lengths) - lengths] = True
    return tokens, np.repeat(np.arange(docs), lengths), begins


def _counted(parts: list[np.ndarray]) -> pa.RecordBatch:
    keys, counts = np.unique(np.concatenate(parts), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])


def _sums(texts: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """(key, n) over all texts; each task adds up a few million keys before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for piece in pieces(batch):
                parts.append(keys_of(piece))
                held += len(parts[-1])
                if held > BUFFERED:
                    yield _counted(parts)
                    parts, held = [], 0
        if held:
            yield _counted(parts)

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _pairs(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A bounded (key, n) table as arrays."""
    table = df.select("key", "n").toArrow()
    return table["key"].to_numpy(), table["n"].to_numpy()


def _left_open(count: np.ndarray) -> np.ndarray:
    """The share that contexts counted so often leave to shorter ones."""
    return np.where(count > 0, DISCOUNT * np.maximum(count, 1) ** -NOVELTY, 1.0)


def _mixed(n: np.ndarray, context: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of n-grams counted ``n`` times after contexts counted ``context`` times."""
    open_ = _left_open(context)
    return (1 - open_) * n / np.maximum(context, 1) + open_ * lower


def _add_level(trie: NgramTrie, counts: np.ndarray, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Append a level with n-grams ``context << 16 | word`` counted ``n`` times; returns their counts by node.

    ``counts`` has those of the level above.
    """
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    context, word = keys >> WORD_BITS, keys & ((1 << WORD_BITS) - 1)
    lower = trie.prob[word]
    if trie.levels:  # the same n-gram without its first word is at least as frequent, so its level has it
        lower = trie.levels[-1].prob[_suffix(trie, context, word)]
    prob = _mixed(n, counts[context], 10 ** restore(lower))
    starts = EliasFano.of(np.searchsorted(context, np.arange(len(counts) + 1)))
    trie.levels.append(Level(starts, word.astype(np.uint16), quantise(np.log10(np.minimum(prob, 1))), quantise(-np.log10(n))))
    return n


def _suffix(trie: NgramTrie, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Nodes of the last level for the n-grams (context, word) without their first word."""
    path, node = [word], context
    for depth in range(len(trie.levels) - 1, -1, -1):
        level = trie.levels[depth]
        path.append(level.words[node].astype(np.int64))
        if depth:
            above = level.starts[np.arange(len(trie.levels[depth - 1].words) + 1)]
            node = np.searchsorted(above, node, "right") - 1
    node = path[-1]
    for level, following in zip(trie.levels, reversed(path[:-1]), strict=True):
        node = level.find(node, following)
    return node


def _publish(spark: SparkSession, trie: NgramTrie) -> str:
    """Put the trie's file in the shared folder and have Spark hand it to every executor."""
    name = f"ngrams-{uuid.uuid4().hex}.trie"
    path = f"{new_work_dir(spark, 'lm-trie')}/{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    try:
        out.write(bytearray(trie.to_bytes()))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return name


def _extensions(name: str, hashes: Broadcast, frequent: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Keys ``context << 16 | word`` of the n-grams one word longer than the trie's, in a piece of texts.

    Left out are those that hold a rarer n-gram than the trie keeps, or a word with an id from ``frequent`` on.
    """
    opened = []

    def keys(piece: pa.RecordBatch) -> np.ndarray:
        if not opened:
            opened.extend([NgramTrie.open(SparkFiles.get(name)), _id_lookup(hashes.value)])
        trie, ids_of = opened
        words = words_of(piece.column("text"))
        tokens, _, begins = _with_ends(words.doc, ids_of(words.hash), piece.num_rows)
        nodes, often = trie.nodes(tokens, begins)[-1], (tokens != RARE) & (tokens < frequent)
        context = nodes[:-1]
        known = (context >= 0) & (nodes[1:] >= 0) & often[:-1] & often[1:] & ~begins[1:]
        return context[known] << WORD_BITS | tokens[1:][known]

    return keys


@dataclass
class _Grams:
    """The tokens of a piece of texts with the n-grams that end at each, by length."""

    doc: np.ndarray
    tokens: np.ndarray
    nodes: list[np.ndarray]  # in the trie, -1 where it has none
    hashes: list[np.ndarray]
    inside: list[np.ndarray]  # whether the n-gram lies in one text
    asked: list[np.ndarray]  # whether its count is in a shard


def _grams(piece: pa.RecordBatch, trie: NgramTrie, ids_of: Callable[[np.ndarray], np.ndarray]) -> _Grams:
    words = words_of(piece.column("text"))
    tokens, doc, begins = _with_ends(words.doc, ids_of(words.hash), piece.num_rows)
    word = np.full(len(tokens), END_HASH)
    word[np.arange(len(words.doc)) + words.doc] = words.hash
    nodes = trie.nodes(tokens, begins)
    hashes, inside, asked = [word], [np.ones(len(tokens), bool)], [tokens == RARE]
    for found in nodes[1:]:
        longer, fits = np.zeros(len(tokens), np.uint64), ~begins
        longer[1:] = mix(hashes[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + word[1:])
        fits[1:] &= inside[-1][:-1]
        hashes.append(longer)
        inside.append(fits)
        asked.append(fits & (found < 0))
    return _Grams(doc, tokens, nodes, hashes, inside, asked)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(different hashes in order, how often each is from a training text); the lowest bit of a key says whether it is."""
    keys = np.sort(keys)
    known = keys >> np.uint64(1)
    first = np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]])[:len(known)])
    trained = np.add.reduceat(keys & np.uint64(1), first) if len(first) else known
    return known[first], trained


def pack_numbers(values: np.ndarray) -> bytes:
    """Unsigned numbers in as many bytes each as the largest needs."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpack_numbers(packed: bytes) -> np.ndarray:
    width = packed[0]
    out = np.zeros(((len(packed) - 1) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(packed, np.uint8, offset=1).reshape(width, -1).T
    return out.view("<u8").ravel()


class _Texts:
    """What tasks need to find the n-grams of a group of texts."""

    def __init__(self, name: str, hashes: Broadcast):
        self.name, self.hashes, self.opened = name, hashes, None

    def __call__(self, table: pa.Table) -> tuple[NgramTrie, list[tuple[pa.RecordBatch, _Grams]], np.ndarray]:
        """(trie, pieces with their n-grams, keys of those that the trie lacks)."""
        if self.opened is None:
            self.opened = NgramTrie.open(SparkFiles.get(self.name)), _id_lookup(self.hashes.value)
        found, keys = [], [np.empty(0, np.uint64)]
        for batch in table.to_batches():
            for piece in pieces(batch):
                grams = _grams(piece, *self.opened)
                found.append((piece, grams))
                trained = piece.column("training").to_numpy(zero_copy_only=False).astype(np.uint64)[grams.doc]
                keys += [h[at] & ~np.uint64(1) | trained[at] for h, at in zip(grams.hashes, grams.asked, strict=True)]
        return self.opened[0], found, np.concatenate(keys)


def _asker(texts: _Texts, shards: int) -> Callable[[pa.Table], pa.Table]:
    def ask(table: pa.Table) -> pa.Table:
        keys, trained = _distinct(texts(table)[2])
        shard = (keys >> np.uint64(31)) * np.uint64(shards) >> np.uint64(32)
        used, first = np.unique(shard, return_index=True)
        ends = [*first[1:].tolist(), len(keys)]
        parts = [slice(a, b) for a, b in zip(first.tolist(), ends, strict=False)]
        return pa.table({
            "shard": pa.array(used.astype(np.int64)), "text_group": pa.array(np.full(len(used), table["text_group"][0].as_py())),
            "keys": pa.array([pack_numbers(np.diff(keys[p], prepend=np.uint64(int(s) * (1 << 63) // shards))) for s, p in zip(used, parts, strict=False)], pa.binary()),
            "n": pa.array([pack_numbers(trained[p]) for p in parts], pa.binary())})

    return ask


def _counter(shards: int) -> Callable[[pa.Table], pa.Table]:
    def count(table: pa.Table) -> pa.Table:
        """For each group of texts, its n-grams' counts in all groups."""
        base = np.uint64(table["shard"][0].as_py() * (1 << 63) // shards)
        keys = [np.cumsum(unpack_numbers(x.as_py())) + base for x in table["keys"]]
        ends = np.cumsum([len(x) for x in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n = np.concatenate([unpack_numbers(x.as_py()) for x in table["n"]])
        sums = np.add.reduceat(n[order], first)
        n[order] = np.repeat(sums, np.diff(first, append=len(keys)))
        return pa.table({"shard": table["shard"], "text_group": table["text_group"],
                         "n": pa.array([pack_numbers(x) for x in np.split(n, ends[:-1])], pa.binary())})

    return count


def _scorer(texts: _Texts, known: Broadcast, unigram: Callable[[np.ndarray], np.ndarray], size: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        trie, found, keys = texts(table)
        keys >>= np.uint64(1)
        order = np.argsort(keys)
        keys = keys[order]
        times = np.diff(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]), append=len(keys))
        totals, answered, out = np.empty(len(keys)), 0, []
        if len(keys):
            totals[order] = np.repeat(np.concatenate([unpack_numbers(x.as_py()) for x in answers.sort_by("shard")["n"]]), times)
        for piece, grams in found:
            counts = []
            for hashes, asked in zip(grams.hashes, grams.asked, strict=True):
                counts.append(np.zeros(len(hashes)))
                wanted = np.flatnonzero(asked)
                counts[-1][wanted] = totals[answered:answered + len(wanted)]
                answered += len(wanted)
            vocabulary = ~grams.asked[0]
            counts[0][vocabulary] = known.value[grams.tokens[vocabulary]]
            prob, context = unigram(counts[0]), counts[0]
            for depth, level in enumerate(trie.levels, 1):
                hit, node = grams.nodes[depth] >= 0, grams.nodes[depth]
                longer = np.flatnonzero(grams.asked[depth])
                prob[longer] = _mixed(counts[depth][longer], context[longer - 1], prob[longer])
                prob[hit] = 10 ** restore(level.prob[node[hit]])
                context = counts[depth]
                context[hit] = 10 ** -restore(level.rarity[node[hit]])
            docs = piece.num_rows
            per_text = lambda values: pa.array(np.bincount(grams.doc, values, minlength=docs))
            out.append(pa.table({
                "doc_id": piece.column("doc_id").cast(pa.int64()),
                "n_tokens": per_text(None).cast(pa.int64()),
                "n_known": per_text(counts[0] > 0).cast(pa.int64()),
                "base_score": per_text(np.log10(counts[0] + 1) - math.log10(size)),
                "score": per_text(np.log10(np.minimum(prob, 1)))}))
        return pa.concat_tables(out)

    return score


def score_texts(docs: DataFrame, training: Column, order: int = ORDER, vocabulary: int = VOCABULARY,
                min_share: float = MIN_SHARE) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text) by a model of those for which ``training`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (the
    add-one unigram model's log10 probability) and score (this model's). Other columns are
    ignored. A NULL or empty text is the end token alone; repeated rows are scored each; without
    training texts every word is unknown. An empty table gives no rows. ``vocabulary`` and
    ``min_share`` bound the trie; scores depend on them only by its rounding.
    """
    spark = docs.sparkSession
    texts = docs.where(training).select("text")
    words = cut_lineage(_sums(texts, lambda piece: words_of(piece.column("text")).hash), "lm-words")
    totals = words.agg(F.sum("n"), F.count("n"), F.sum((F.col("n") == 1).cast("long")), F.sum((F.col("n") == 2).cast("long"))).first()
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    n_texts, n_bytes = (int(x or 0) for x in docs.agg(F.count_if("training"), F.sum(F.octet_length("text"))).first())
    n_words, types, once, twice = (int(x or 0) for x in totals)
    total, size = n_words + n_texts, types + (n_texts > 0)
    top, top_n = _pairs(words.orderBy(F.desc("n"), "key").limit(vocabulary))
    top = top.view(np.uint64)
    counts = np.concatenate([[0, n_texts], top_n]).astype(np.int64)

    # Absolute discounting leaves all unseen words together the mass of about one word in `once`.
    cut = once / (once + 2 * twice) if once else 0.5
    unseen = cut * size / total if total else 0.5

    def unigram(n: np.ndarray) -> np.ndarray:
        return np.where(n > 0, np.maximum(n - cut, 1e-9) / max(total, 1), max(unseen, 1e-15))

    trie = NgramTrie(quantise(np.log10(unigram(counts))), [])
    hashes = spark.sparkContext.broadcast(top)
    least = max(2, math.ceil(total * min_share))
    frequent = 2 + int((top_n >= least).sum())
    name, level = _publish(spark, trie), counts
    for _ in range(1, order):
        keys, n = _pairs(_sums(texts, _extensions(name, hashes, frequent)).where(F.col("n") >= least))
        level = _add_level(trie, level, keys, n)
        name = _publish(spark, trie)

    # Rows with one key have one text, so a group is the same whenever it is read.
    groups, shards = -(-n_bytes // GROUP_BYTES) or 1, -(-n_bytes // (3 * SHARD_KEYS)) or 1
    grouped = docs.withColumn("text_group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))).groupBy("text_group")
    found = _Texts(name, hashes)
    answers = (grouped.applyInArrow(_asker(found, shards), "shard long, text_group long, keys binary, n binary")
               .groupBy("shard").applyInArrow(_counter(shards), "shard long, text_group long, n binary"))
    scored = grouped.cogroup(answers.groupBy("text_group")).applyInArrow(
        _scorer(found, spark.sparkContext.broadcast(counts), unigram, total + size + 1),
        "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
