"""Name the language of a text with a small convolutional network on its bytes.

The network looks at windows of 256 bytes: filters of several widths, the maximum of each over the
window, and a softmax. A filter on bytes is a table, so a convolution is a sum of table rows. The
net is trained in numpy on a bounded, balanced sample of labelled texts and then reads every window of
every text; a text's languages are the mean over its windows, by bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazette.llm.text_arrays import pieces, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE = 600  # texts a language to learn from
UNKNOWN = "und"
AT_ONCE = 256


class ByteNet:
    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.weights = [draw(w, 256, FILTERS) for w in WIDTHS] + [
            draw(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32)]

    def _pool(self, x: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Highest response of each filter in each window of ``x`` (windows, bytes), and where it is."""
        out, at = [], []
        for width, table in zip(WIDTHS, self.weights[:-2], strict=True):
            span = x.shape[1] - width + 1
            seen = table[0][x[:, :span]]
            for k in range(1, width):
                seen += table[k][x[:, k:k + span]]
            if places:
                at.append(seen.argmax(1))
            out.append(seen.max(1))
        return np.concatenate(out, 1), at

    def shares(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        return self._softmax(self._pool(x)[0])

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights[-2] + self.weights[-1]
        e = np.exp(scores - scores.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on the cross-entropy, over windows in a new order each epoch."""
        rng = np.random.default_rng(seed)
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for i in range(0, len(x), 64):
                rows = order[i:i + 64]
                pooled, at = self._pool(x[rows], places=True)
                error = self._softmax(pooled)
                error[np.arange(len(rows)), y[rows]] -= 1
                error /= len(rows)
                back = error @ self.weights[-2].T
                slopes = []
                for n, width in enumerate(WIDTHS):
                    slope = np.zeros_like(self.weights[n])
                    part = back[:, n * FILTERS:(n + 1) * FILTERS]
                    for k in range(width):
                        seen = np.take_along_axis(x[rows], at[n] + k, 1)
                        np.add.at(slope[k], (seen, np.arange(FILTERS)[None, :]), part)
                    slopes.append(slope)
                slopes += [pooled.T @ error, error.sum(0)]
                step += 1
                for w, g, m, v in zip(self.weights, slopes, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, text of each, bytes of text in each); a text's last window is filled with spaces."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    filled = np.minimum(sizes[text] - start, WINDOW)
    at = (offsets[:-1][text] + start)[:, None] + np.arange(WINDOW)
    x = data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else np.empty((0, WINDOW), np.uint8)
    x[np.arange(WINDOW) >= filled[:, None]] = 32
    return x, text, filled


def learn(docs: DataFrame, sample: int = SAMPLE) -> ByteNet | None:
    """A net for the languages in ``docs`` (text, lang), from at most ``sample`` different texts each.

    Those with the lowest hashes are taken. A limit on the hash, from the number of texts in the language,
    leaves about twice as many as needed before any are brought together.
    """
    labelled = docs.where("text is not null and lang is not null").where(F.length("text") > 0)
    order = F.xxhash64("text")
    sizes = {r["lang"]: r["n"] for r in labelled.select("lang", order.alias("order")).distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, (2 * sample + 100) / n))])
    start = F.pmod(order, F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    rows = (labelled.where(order / 2.0 ** 64 + 0.5 <= limits[F.col("lang")])
            .select("lang", order.alias("order"), F.substring("text", start, F.lit(WINDOW)).alias("text"))
            .dropDuplicates(["lang", "order"])
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
            .where(F.col("rank") <= sample).select("lang", "text").toArrow().combine_chunks())
    languages = sorted(sizes)
    number = {lang: i for i, lang in enumerate(languages)}
    x, text, filled = windows_of(*text_bytes(rows["text"].combine_chunks()))
    y = np.array([number[lang] for lang in rows["lang"].to_pylist()])[text]
    enough = filled >= 16
    net = ByteNet(languages)
    net.train(x[enough] if enough.any() else x, y[enough] if enough.any() else y)
    return net


def name_languages(docs: DataFrame, training: Column, sample: int = SAMPLE) -> DataFrame:
    """doc_id, lang_pred and score (mean probability, 0 to 1) for each row of ``docs`` (doc_id, text, lang).

    Only rows for which ``training`` holds are learned from; ``lang`` is read for nothing else. A text that
    is NULL or has no letter gets ``und`` with score 0, and so does every text if nothing can be
    learned. Other columns are ignored, repeated rows are named each, an empty table gives no rows.
    """
    net = learn(docs.where(training), sample)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        languages = np.array([UNKNOWN] if net is None else net.languages, object)
        for batch in batches:
            for piece in pieces(batch):
                texts = piece.column("text")
                x, text, filled = windows_of(*text_bytes(texts))
                total = np.zeros((piece.num_rows, len(languages)))
                if net is not None:
                    for i in range(0, len(x), AT_ONCE):
                        part = slice(i, i + AT_ONCE)
                        np.add.at(total, text[part], net.shares(x[part]) * filled[part, None])
                known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & (net is not None)
                best = total.argmax(1)
                score = total[np.arange(len(total)), best] / np.maximum(total.sum(1), 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").cast(pa.int64()), pa.array(np.where(known, languages[best], UNKNOWN), pa.string()),
                     pa.array(np.where(known, np.minimum(score, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(name, "doc_id long, lang_pred string, score double")
