"""A small convolutional text classifier for toxic documents, trained and run with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import materialize
from .textbytes import Words, word_blocks

#: Whole words and their first bytes each have an embedding, so unseen endings of a known stem still count.
PREFIXES = (None, 4, 5)
WIDTHS = (1, 2, 3)
#: Scores are counted in steps of a twentieth of their log odds.
STEPS = 20


@dataclass
class Network:
    """Hashed word embeddings, filters over one to three neighbouring words, max pooling and a logistic layer."""

    buckets: int = 1 << 15
    size: int = 12
    filters: int = 8
    seed: int = 3
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        outputs = self.filters * len(WIDTHS)
        self.embedding = rng.normal(0, 0.01, (len(PREFIXES) * self.buckets, self.size)).astype(np.float32)
        self.kernels = [rng.normal(0, 0.3, (w * self.size, self.filters)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(outputs, np.float32)
        self.out = rng.normal(0, 0.3, outputs).astype(np.float32)
        self.shift = 0.0
        self.scale = 1.0

    def features(self, block: Words) -> np.ndarray:
        """Embedding rows of each word, one column for each of ``PREFIXES``."""
        mask = np.uint64(self.buckets - 1)
        columns = [(block.hashes(p) & mask).astype(np.int32) + k * self.buckets for k, p in enumerate(PREFIXES)]
        return np.stack(columns, 1)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's highest output over a text, where it is, and the padded word vectors."""
        vectors = self.embedding[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            vectors += self.embedding[rows[:, k]]
        padded = np.concatenate([vectors, np.zeros((max(WIDTHS) - 1, self.size), np.float32)])
        best, where = [], []
        for width, kernel in zip(WIDTHS, self.kernels, strict=True):
            scores = sum(padded[i : i + len(rows)] @ kernel[i * self.size : (i + 1) * self.size] for i in range(width))
            at = scores.argmax(0)
            where.append(at)
            best.append(scores[at, np.arange(self.filters)])
        return np.concatenate(best), np.concatenate(where), padded

    def score(self, text: bytes | None) -> float:
        """Calibrated probability that a text is toxic; texts without words get the bias alone."""
        peak = np.full(len(self.bias), -np.inf, np.float32)
        for _, block in word_blocks(text):
            if len(block):
                peak = np.maximum(peak, self.pooled(self.features(block))[0])
        active = np.maximum(peak + self.bias, 0)
        return float(1 / (1 + np.exp(-np.clip(self.scale * (active @ self.out) + self.shift, -30, 30))))

    def train(self, texts: list[np.ndarray], labels: np.ndarray, steps: int = 16_000, rate: float = 0.05) -> None:
        """About ``steps`` Adagrad steps on the logistic loss, a document each; only each filter's best position learns."""
        rng = np.random.default_rng(self.seed)
        shift = np.array([self.shift], np.float32)
        parts = {id(p): (p, np.full(p.shape, 1e-2, np.float32)) for p in (self.embedding, *self.kernels, self.bias, self.out, shift)}

        def learn(part: np.ndarray, gradient: np.ndarray) -> None:
            _, seen = parts[id(part)]
            seen += gradient**2
            part -= rate * gradient / np.sqrt(seen)

        filters, known = np.arange(self.filters), parts[id(self.embedding)][1]
        usable = np.array([i for i, t in enumerate(texts) if len(t)], np.int64)
        for i in np.concatenate([rng.permutation(usable) for _ in range(-(-steps // max(1, len(usable))))]):
            best, where, padded = self.pooled(texts[i])
            active = np.maximum(best + self.bias, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ self.out + shift[0], -30, 30))) - labels[i]
            below = (error * self.out * (active > 0)).astype(np.float32)
            learn(self.out, error * active)
            learn(shift, np.array([error], np.float32))
            learn(self.bias, below)
            places, changes = [], []
            for k, (width, kernel) in enumerate(zip(WIDTHS, self.kernels, strict=True)):
                mine = slice(k * self.filters, (k + 1) * self.filters)
                at = where[mine, None] + np.arange(width)
                places.append(at.ravel())
                changes.append((below[mine, None] * kernel.T).reshape(-1, self.size))
                learn(kernel, padded[at].reshape(len(filters), -1).T * below[mine])
            at, change = np.concatenate(places), np.concatenate(changes)
            inside = (at < len(texts[i])) & change.any(1)
            rows = texts[i][at[inside]].ravel()
            change = np.repeat(change[inside], len(PREFIXES), 0)
            np.add.at(known, rows, change**2)
            np.add.at(self.embedding, rows, -rate * change / np.sqrt(known[rows]))
        self.shift = float(shift[0])

    def calibrate(self, margins: np.ndarray, labels: np.ndarray, steps: int = 200) -> None:
        """Fit scale and shift of the output to held-back documents (logistic regression on the margin)."""
        scale, shift = 1.0, self.shift
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(scale * margins + shift, -30, 30)))
            w = p * (1 - p) + 1e-6
            gradient = np.array([((p - labels) * margins).sum() + 0.1 * (scale - 1), (p - labels).sum()])
            cross = (w * margins).sum()
            curve = np.array([[(w * margins**2).sum() + 0.1, cross], [cross, w.sum() + 0.1]])
            move = np.linalg.solve(curve, gradient)
            scale, shift = max(0.05, scale - np.clip(move[0], -1, 1)), shift - np.clip(move[1], -1, 1)
            if np.abs(move).max() < 1e-6:
                break
        self.scale, self.shift = float(scale), float(shift)


def _score_counts(scored: DataFrame, labels: DataFrame, learned: DataFrame) -> pd.DataFrame:
    """``language, label, step, n, weight``: scores of the labelled documents that were not learned from.

    ``weight`` lets those rows stand for all of their language and label.
    """
    # Scores round to 0 or 1 at the ends, where log odds have no bound.
    sure = F.least(F.greatest("score", F.lit(1e-7)), F.lit(1 - 1e-7))
    step = F.when(F.col("learned").isNull(), F.floor(STEPS * F.ln(sure / (1 - sure))).cast("int"))
    rows = scored.join(labels, "id").join(F.broadcast(learned.withColumn("learned", F.lit(True))), "id", "left")
    found = rows.groupBy("language", F.col("label").cast("int").alias("label"), step.alias("step")).count()
    counts = pd.DataFrame(found.collect(), columns=["language", "label", "step", "n"])
    group = [counts["language"], counts["label"]]
    everyone = counts["n"].groupby(group, dropna=False).transform("sum")
    counts = counts.assign(everyone=everyone).dropna(subset=["step"])
    scored_too = counts["n"].groupby([counts["language"], counts["label"]], dropna=False).transform("sum")
    return counts.assign(weight=counts["n"] * counts["everyone"] / scored_too)


def _best_threshold(counts: pd.DataFrame) -> float:
    """The threshold of highest F1, halfway between the scores around it; 0.5 without both labels."""
    if counts["label"].nunique() < 2:
        return 0.5
    by_step = counts.pivot_table(index="step", columns="label", values="weight", aggfunc="sum", fill_value=0).sort_index(ascending=False)
    right = by_step[1].cumsum().to_numpy()
    f1 = 2 * right / (by_step.sum(axis=1).cumsum().to_numpy() + right[-1])
    at, steps = int(f1.argmax()), by_step.index.to_numpy()
    above = 1 / (1 + np.exp(-steps[at] / STEPS))
    below = 1 / (1 + np.exp(-(steps[at + 1] + 1) / STEPS)) if at + 1 < len(steps) else 0.0
    return float((above + below) / 2)


def _rows(docs: DataFrame, id_col: str, text_col: str, language_col: str | None) -> DataFrame:
    language = F.col(language_col) if language_col else F.lit(None).cast("string")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), language.alias("language"))


def _train(texts: DataFrame, labels: DataFrame, sample: int, longest: int) -> tuple[Network, list]:
    """A network without thresholds, and the ids that it learned from."""
    totals = dict(labels.groupBy("label").count().collect())
    order = F.xxhash64("id", F.lit(11))
    ids = labels.where("label = 1").orderBy(order).limit(sample // 2).unionByName(labels.where("label = 0").orderBy(order).limit(sample // 2))
    # The sample has a fixed bound, so it can be sent to every task.
    rows = texts.where(F.length(F.col("text")) <= longest).join(F.broadcast(ids), "id").orderBy(F.xxhash64("id")).limit(sample).collect()
    network = Network()
    if not rows or len({r["label"] for r in rows}) < 2:
        return network, []
    found = [[network.features(block) for _, block in word_blocks(bytes(r["text"]))] for r in rows]
    features = [np.concatenate(f) if f else np.zeros((0, len(PREFIXES)), np.int32) for f in found]
    truth = np.array([r["label"] for r in rows], np.float64)
    held = np.arange(len(rows)) % 4 == 3
    network.train([f for f, h in zip(features, held, strict=True) if not h], truth[~held])
    margins = np.array([np.maximum(network.pooled(f)[0] + network.bias, 0) @ network.out if len(f) else 0.0 for f in features])[held]
    network.calibrate(margins, truth[held])
    # The sample has more toxic documents than the labels have; shift the odds back.
    sampled = truth.mean() / (1 - truth.mean())
    network.shift += float(np.log(totals[1] / totals[0]) - np.log(sampled))
    return network, [r["id"] for r, h in zip(rows, held, strict=True) if not h]


def _scores(texts: DataFrame, network: Network) -> DataFrame:
    """``id, language, score`` of every text."""
    sent = texts.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([sent.value.score(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), scores], ["id", "language", "score"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, language string, score double")


def _judged(scored: DataFrame, thresholds: dict[str | None, float], id_col: str) -> DataFrame:
    common = F.lit(thresholds.get(None, 0.5))
    own = [F.when(F.col("language") == name, F.lit(limit)) for name, limit in thresholds.items() if name is not None]
    return scored.select(F.col("id").alias(id_col), "score", F.coalesce(*own, common).alias("threshold")).withColumn(
        "toxic", F.col("score") >= F.col("threshold")
    )


def fit_and_score(
    docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, sample: int = 6000, longest: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", language_col: str | None = "lang",
) -> tuple[Network, DataFrame]:
    """A network fitted to at most ``sample`` labelled documents of up to ``longest`` characters, and what it says of ``docs``.

    The sample takes equal shares of toxic and other documents as far as there
    are any, chosen by a hash of their ids; ``learn_from`` limits the ids it may
    use.  A quarter of it is held back to calibrate the score to the true
    share of toxic documents.  Every document is scored once and the scores are stored.  Those of all labelled
    documents that the network did not learn from then
    set one threshold for each language, by best F1 at the language's own share of toxic
    ones; languages with under 20 such documents share one.  With no usable
    labels the network scores every text by its initial bias.  The result is
    that of :func:`score_toxicity`; empty tables give empty ones.
    """
    usable = labels.where(F.col(label_col).isin(0, 1))
    if learn_from is not None:
        usable = usable.where(learn_from)
    usable = usable.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropDuplicates(["id"])
    texts = _rows(docs, id_col, text_col, language_col)
    network, learned = _train(texts, usable, sample, longest)
    scored = materialize(_scores(texts, network), "toxicity-scores")
    if learned:
        known = docs.sparkSession.createDataFrame([(i,) for i in learned], f"id {scored.schema['id'].dataType.simpleString()}")
        counts = _score_counts(scored, usable, known)
        network.thresholds = {None: _best_threshold(counts)}
        for name, own in counts.groupby("language"):
            if own["n"].sum() >= 20:
                network.thresholds[name] = _best_threshold(own)
    return network, _judged(scored, network.thresholds, id_col)


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, **options) -> Network:
    """The network of :func:`fit_and_score`, to score other documents with."""
    return fit_and_score(docs, labels, learn_from, **options)[0]


def score_toxicity(
    docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text", language_col: str | None = "lang"
) -> DataFrame:
    """``<id_col>, score, threshold, toxic`` of every row's whole text.

    ``score`` is the probability from the text alone; ``toxic`` compares it with
    the threshold of the row's language (NULL or new languages: the common one).
    NULL counts as empty.
    """
    return _judged(_scores(_rows(docs, id_col, text_col, language_col), network), network.thresholds, id_col)
