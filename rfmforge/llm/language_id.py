"""Languages of words and documents with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textbytes import Words, mix, word_blocks

#: Words of one chain; longer texts are labelled as consecutive chains.
CHAIN = 64
#: Words whose chains are worked through together.
TOGETHER = 100_000
GRAMS = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class Tagger:
    """Weights of hashed word features and learned transitions between the languages of neighbouring words."""

    languages: list[str]
    buckets: int = 1 << 17

    def __post_init__(self) -> None:
        n = len(self.languages)
        self.weights = np.zeros((self.buckets, n), np.float32)
        self.moves = np.zeros((n, n), np.float32)

    def _grams(self, block: Words) -> tuple[np.ndarray, np.ndarray]:
        """Feature buckets at every byte of the words (one column a gram length) and where each word's begin.

        A gram may begin or end outside the word, where every byte counts as a
        blank, so that grams at its edges are its affixes.
        """
        lengths = block.ends - block.starts
        first = np.cumsum(lengths + 1) - lengths - 1
        # The words with one blank before each.
        text = np.full(int((lengths + 1).sum()) + max(GRAMS), 32, np.uint64)
        inside = np.ones(len(text), bool)
        inside[first] = False
        inside[len(text) - max(GRAMS) :] = False
        covered = np.zeros(len(block.text) + 1, np.int8)
        covered[block.starts] = 1
        covered[block.ends] -= 1
        text[inside] = block.text[np.cumsum(covered[:-1]).astype(bool)]
        size = len(text) - max(GRAMS)
        code, columns = text[:size].copy(), []
        for n in range(1, max(GRAMS)):
            code = code << np.uint64(8) | text[n : size + n]
            if n + 1 in GRAMS:
                columns.append((code * np.uint64(0x9E3779B97F4A7C15 + 2 * n)) >> np.uint64(64 - self.buckets.bit_length() + 1))
        return np.stack(columns, 1).astype(np.int32), first

    def features(self, block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gram buckets, each word's first row in them, and each whole word's lexicon bucket."""
        grams, first = self._grams(block)
        return grams, first, (mix(block.hashes()) & np.uint64(self.buckets - 1)).astype(np.int32)

    def evidence(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Each word's score for each language from its own features."""
        grams, first, lexicon = features
        total = self.weights[grams[:, 0]]
        for k in range(1, grams.shape[1]):
            total += self.weights[grams[:, k]]
        return np.add.reduceat(total, first, axis=0) + self.weights[lexicon]

    def marginals(self, evidence: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over chains: each word's language probabilities, and the expected transitions.

        ``evidence`` is chains x words x languages; ``real`` marks words that are
        not padding at a chain's end.
        """
        chains, steps, n = evidence.shape
        local = np.exp(evidence - evidence.max(2, keepdims=True)) * real[..., None] + (~real[..., None]) / n
        moves = np.exp(self.moves - self.moves.max())
        forward, backward = np.empty_like(local), np.ones_like(local)
        state = np.ones((chains, n), np.float32)
        for t in range(steps):
            state = (state @ moves if t else state) * local[:, t]
            state /= state.sum(1, keepdims=True)
            forward[:, t] = state
        for t in range(steps - 2, -1, -1):
            state = (backward[:, t + 1] * local[:, t + 1]) @ moves.T
            backward[:, t] = state / state.sum(1, keepdims=True)
        each = forward * backward
        each /= each.sum(2, keepdims=True)
        ahead = backward[:, 1:] * local[:, 1:]
        scale = np.einsum("cti,ij,ctj->ct", forward[:, :-1], moves, ahead)
        weight = real[:, 1:] / np.maximum(scale, 1e-30)
        pairs = np.einsum("cti,ctj->ij", forward[:, :-1] * weight[..., None], ahead) * moves
        return each, pairs

    def train(self, texts: list[tuple[bytes, int]], epochs: int = 3, rate: float = 0.3, seed: int = 5) -> None:
        """Adagrad on the chains' likelihood.

        Chains join runs of words from texts in different languages, as in
        code-switched text, so that the transitions are learned as well.
        """
        rng = np.random.default_rng(seed)
        blocks = [(block, label) for text, label in texts for _, block in word_blocks(text) if len(block)]
        runs = [
            (block, label, at, min(at + int(rng.integers(8, CHAIN)), len(block)))
            for block, label in blocks
            for at in range(0, len(block), CHAIN)
        ]
        made = [self.features(block) for block, _ in blocks]
        number = {id(block): k for k, (block, _) in enumerate(blocks)}
        seen, seen_moves = np.full_like(self.weights, 1e-2), np.full_like(self.moves, 1e-2)
        for _ in range(epochs):
            order = rng.permutation(len(runs))
            for batch in np.array_split(order, max(1, len(order) // 512)):
                grams, firsts, lexicon, labels, at = [], [], [], [], 0
                for r in batch:
                    block, label, start, end = runs[r]
                    g, first, whole = made[number[id(block)]]
                    stop = first[end] if end < len(first) else len(g)
                    grams.append(g[first[start] : stop])
                    firsts.append(first[start:end] - first[start] + at)
                    at += stop - first[start]
                    lexicon.append(whole[start:end])
                    labels.append(np.full(end - start, label))
                features = np.concatenate(grams), np.concatenate(firsts), np.concatenate(lexicon)
                truth = np.concatenate(labels)
                short = -len(truth) % CHAIN
                evidence = np.concatenate([self.evidence(features), np.zeros((short, len(self.languages)), np.float32)])
                real = (np.arange(len(evidence)) < len(truth)).reshape(-1, CHAIN)
                each, pairs = self.marginals(evidence.reshape(-1, CHAIN, len(self.languages)), real)
                error = each.reshape(evidence.shape)[: len(truth)]
                error[np.arange(len(truth)), truth] -= 1
                joined = np.flatnonzero(np.arange(1, len(truth)) % CHAIN)
                actual = np.zeros_like(pairs)
                np.add.at(actual, (truth[joined], truth[joined + 1]), 1)
                spread = np.repeat(error, np.diff(np.append(features[1], len(features[0]))), 0)
                index = np.concatenate([*features[0].T, features[2]])
                change = np.concatenate([spread] * features[0].shape[1] + [error]) / len(truth) ** 0.5
                gradient = np.stack([np.bincount(index, change[:, k], self.buckets) for k in range(change.shape[1])], 1)
                gradient = gradient.astype(np.float32)
                seen += gradient**2
                self.weights -= rate * gradient / np.sqrt(seen)
                gradient = ((pairs - actual) / len(truth) ** 0.5).astype(np.float32)
                seen_moves += gradient**2
                self.moves -= rate * gradient / np.sqrt(seen_moves)

    def documents(self, texts: list[bytes | None]) -> np.ndarray:
        """Each text's mean language probabilities over all its words; zeros for a text without words."""
        sums = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts), np.int64)
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def settle() -> None:
            chains = [-(-len(e) // CHAIN) for _, e in held]
            padded = np.zeros((sum(chains) * CHAIN, len(self.languages)), np.float32)
            real = np.zeros(len(padded), bool)
            at = 0
            for (_, e), n in zip(held, chains, strict=True):
                padded[at : at + len(e)] = e
                real[at : at + len(e)] = True
                at += n * CHAIN
            each, _ = self.marginals(padded.reshape(-1, CHAIN, padded.shape[1]), real.reshape(-1, CHAIN))
            each = each.reshape(padded.shape) * real[:, None]
            starts = np.cumsum([0, *chains[:-1]]) * CHAIN
            for (i, _), total in zip(held, np.add.reduceat(each, starts, axis=0), strict=True):
                sums[i] += total
            held.clear()

        for i, text in enumerate(texts):
            for _, block in word_blocks(text):
                if len(block):
                    held.append((i, self.evidence(self.features(block))))
                    counts[i] += len(block)
                    size += len(block)
                    if size >= TOGETHER:
                        settle()
                        size = 0
        if held:
            settle()
        return sums / np.maximum(counts, 1)[:, None]


def fit(
    docs: DataFrame, learn_from: Column | None = None, sample: int = 3000, longest: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
) -> Tagger:
    """A tagger learned from at most ``sample`` documents with a language, of up to ``longest`` bytes.

    Each language gives an equal share, as far as it has documents, chosen by
    a hash of the ids; ``learn_from`` limits the rows used.  Without any such
    document the tagger knows no language.
    """
    known = docs.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), F.col(language_col).alias("language"))
    known = known.where(F.length("text").between(1, longest))
    languages = sorted(r[0] for r in known.select("language").distinct().collect())
    share = sample // max(1, len(languages))
    texts = []
    for k, name in enumerate(languages):
        # Ids first: only the chosen documents' texts are moved.
        ids = known.where(F.col("language") == name).select("id").orderBy(F.xxhash64("id", F.lit(5))).limit(share)
        chosen = known.where(F.col("language") == name).join(F.broadcast(ids), "id").orderBy("id").limit(share)
        texts += [(bytes(r["text"]), k) for r in chosen.select("id", "text").collect()]
    tagger = Tagger(languages)
    if texts:
        tagger.train(texts)
    return tagger


def predict_language(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, lang_pred, score`` of every row's whole text.

    The language is the one most probable over all words, ``score`` its mean
    probability.  NULL texts, texts without a letter, and every text if no
    language was learned, are ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            texts = [text.as_py() for text in batch.column(1)]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if model.languages:
                for i, shares in enumerate(model.documents(texts)):
                    if shares.any() and any(map(str.isalpha, texts[i].decode())):
                        best = int(shares.argmax())
                        names[i], scores[i] = model.languages[best], float(min(1.0, shares[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
