"""Toxicity by a subsequence string kernel, Nystroem landmarks and a support vector machine.

The kernel compares words by their common subsequences of three letters, gaps
included, so an insult still matches with letters inserted, dropped or spaced
out, and in its inflected forms. Texts carry one label but only a few of their
words decide it: training picks each toxic text's most telling word, fits the
machine on those against the words of clean texts, and picks again.

With landmarks fixed, the machine is linear in the kernel's own features. It
reduces to one weight per subsequence, which is all that scoring needs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.frames import map_slices
from failwatch.llm.shingles import mix

# Bounds of the labelled sample that training takes, per label.
MAX_TOXIC, MAX_CLEAN = 2000, 4000
LANDMARKS = 256
ROUNDS = 4
DECAY = 0.6  # weight lost per skipped letter
SPAN = 5     # longest stretch of letters that a subsequence covers
FEATURE_BITS = 18
CACHED_WORDS = 400_000
BLOCK_WORDS = 10_000  # words of the training vocabulary whose subsequences are held at once
SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){3,}\w(?!\S)")
GAPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, and words written with their letters apart."""
    folded = text.lower()
    found = set(folded.split())
    if spaced := SPACED.findall(folded):
        found.update("".join(c for c in s if c.isalnum()) for s in spaced)
    return found


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, feature number and normalised weight of every gapped subsequence of every word."""
    text = "".join([f"\x02{w}\x03" for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    word = np.cumsum(codes == 2) - 1
    rows, features, weights = [], [], []
    for a, b, weight in GAPS:
        if len(codes) <= b:
            continue
        same = word[:-b] == word[b:]
        key = (codes[:-b] << np.uint64(42)) | (codes[a:len(codes) - b + a] << np.uint64(21)) | codes[b:]
        rows.append(word[:-b][same])
        features.append((mix(key[same]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        weights.append(np.full(len(rows[-1]), weight))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    row, weight = np.concatenate(rows), np.concatenate(weights)
    norm = np.sqrt(np.bincount(row, weight ** 2, len(words)))
    return row, np.concatenate(features), weight / norm[row]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per subsequence, and the calibration from a text's top words to a probability."""

    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        row, feature, weight = subsequences(words)
        return np.bincount(row, weight * self.weights[feature], len(words)) + self.bias

    def probability(self, top: np.ndarray) -> np.ndarray:
        """Probability of label 1 from rows of :func:`summary`."""
        return 1.0 / (1.0 + np.exp(-np.clip(top @ self.calibration[1:] + self.calibration[0], -30, 30)))


def summary(scores: np.ndarray) -> tuple[float, float, float]:
    """The three highest word scores of a text; missing ones count as -2."""
    best = np.sort(scores)[::-1][:3].tolist() if len(scores) < 3 else np.sort(np.partition(scores, -3)[-3:])[::-1].tolist()
    return tuple(np.clip(best + [-2.0] * (3 - len(best)), -2.0, 3.0))


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, loss, penalty: float, steps: int = 400) -> np.ndarray:
    """Minimise a weighted loss of margins plus an L2 penalty by accelerated gradient descent; intercept first."""
    x = np.c_[np.ones(len(x)), x]
    weight = weight / weight.sum()
    rate = 1.0 / (2.0 * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1] + penalty)
    w = ahead = np.zeros(x.shape[1])
    keep = np.r_[0.0, np.full(x.shape[1] - 1, penalty)]
    for k in range(steps):
        gradient = x.T @ (weight * y * loss(y * (x @ ahead))) + keep * ahead
        new = ahead - rate * gradient
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


def _squared_hinge(margin: np.ndarray) -> np.ndarray:
    return -2.0 * np.maximum(0.0, 1.0 - margin)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return -1.0 / (1.0 + np.exp(np.clip(margin, -30, 30)))


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit a model on labelled texts. With one label only, every score is that label's smoothed share."""
    size = 1 << FEATURE_BITS
    y = np.array(labels, np.int64)
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(size), 0.0, np.array([np.log(share / (1 - share)), 0.0, 0.0, 0.0]))
    number: dict[str, int] = {}
    bags = [np.array([number.setdefault(w, len(number)) for w in sorted(words_of(t))], np.int64) for t in texts]
    vocabulary = sorted(number)
    place = np.argsort(np.array([number[w] for w in vocabulary], np.int64))
    bags = [place[b] for b in bags]
    seen = [np.bincount(np.concatenate([b for b, l in zip(bags, y) if l == k] + [np.zeros(0, np.int64)]), minlength=len(vocabulary)) for k in (0, 1)]
    blocks = [slice(i, i + BLOCK_WORDS) for i in range(0, len(vocabulary), BLOCK_WORDS)]

    def word_values(weights: np.ndarray) -> np.ndarray:
        """Weighted sum of the subsequences of every word."""
        out = [np.zeros(0)]
        for block in blocks:
            row, feature, weight = subsequences(vocabulary[block])
            out.append(np.bincount(row, weight * weights[feature], len(vocabulary[block])))
        return np.concatenate(out)

    # To begin with, a word tells as much as its subsequences occur in toxic texts rather than clean ones.
    mass = np.zeros((2, size))
    for block in blocks:
        row, feature, weight = subsequences(vocabulary[block])
        for k in (0, 1):
            mass[k] += np.bincount(feature, weight * seen[k][block][row], size)
    value = word_values(np.log((mass[1] + 0.5) / (y.sum() + 1)) - np.log((mass[0] + 0.5) / (len(y) - y.sum() + 1)))
    value += np.log((seen[1] + 0.5) / (y.sum() + 1)) - np.log((seen[0] + 0.5) / (len(y) - y.sum() + 1))

    rng = np.random.default_rng(7)
    weights, bias = np.zeros(size), 0.0
    for _ in range(ROUNDS):
        telling = lambda k: np.array([b[value[b].argmax()] for b, l in zip(bags, y) if l == k and len(b)], np.int64)
        bad, hits = np.unique(telling(1), return_counts=True)
        good = np.setdiff1d(np.unique(np.r_[telling(0), rng.choice(len(vocabulary), min(len(vocabulary), 4000), replace=False)]), bad)
        # Landmarks: the words picked most often, and as many clean ones.
        marks = np.r_[bad[np.argsort(-hits, kind="stable")][:LANDMARKS // 2], rng.permutation(good)[:LANDMARKS // 2]].astype(np.int64)
        row, feature, weight = subsequences([vocabulary[i] for i in marks])
        columns, at = np.unique(feature, return_inverse=True)
        base = np.zeros((len(marks), len(columns)))
        np.add.at(base, (row, at), weight)
        values, vectors = np.linalg.eigh(base @ base.T)
        root = vectors @ np.diag(1.0 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
        plane = base.T @ root  # from the features that landmarks have to the machine's inputs
        column = np.full(size, -1)
        column[columns] = np.arange(len(columns))
        chosen = np.r_[bad, good].astype(np.int64)
        x = np.zeros((len(chosen), len(marks)))
        for i, word in enumerate(chosen):
            _, feature, weight = subsequences([vocabulary[word]])
            shared = column[feature] >= 0
            x[i] = weight[shared] @ plane[column[feature[shared]]]
        target = np.r_[np.ones(len(bad)), -np.ones(len(good))]
        # A picked word counts by how much more often toxic texts hold it than clean ones.
        trust = np.maximum(0.05, seen[1][bad] / y.sum() - seen[0][bad] / (len(y) - y.sum())) * hits
        fitted = _fit(x, target, np.r_[trust / trust.sum(), np.full(len(good), 1.0 / max(1, len(good)))], _squared_hinge, 1e-3)
        weights, bias = np.zeros(size), float(fitted[0])
        weights[columns] = plane @ fitted[1:]
        value = word_values(weights) + bias
    top = np.array([summary(value[b]) for b in bags])
    return ToxicityModel(weights, bias, _fit(top, np.where(y == 1, 1.0, -1.0), np.ones(len(y)), _logistic, 1e-4, 2000))


def fit_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "toxic") -> ToxicityModel:
    """Train on a sample of labelled ids: at most ``MAX_TOXIC`` and ``MAX_CLEAN``, chosen by hash of the id.

    The sample is drawn from the labels, so only its texts leave their files. A repeated
    id gives one text; labels other than 0 and 1, NULL ones included, and ids without a document are left out.
    """
    rows = []
    for label, most in ((1, MAX_TOXIC), (0, MAX_CLEAN)):
        chosen = labels.where(F.col(label_col) == label).select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(most)
        texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
        rows += [(r["text"], label) for r in sorted(texts.groupBy("id").agg(F.min("text").alias("text")).collect())]
    return train([r[0] for r in rows], [r[1] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """id, score (0 to 1, higher for label 1) and predicted (1 from ``threshold`` on) of every row.

    Whole texts are scored, one by one and without a shuffle. NULL and empty
    texts get the score of a text without telling words. Repeated rows get equal
    scores; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known: dict[str, float] = {}

        def work(ids, texts):
            if len(known) > CACHED_WORDS:
                known.clear()
            bags = [words_of(t or "") for t in texts]
            new = list(set().union(*bags).difference(known))
            known.update(zip(new, shared.value.word_scores(new).tolist()))
            top = np.array([summary(np.fromiter(map(known.__getitem__, b), float, len(b))) for b in bags]).reshape(-1, 3)
            return {"id": ids, "score": shared.value.probability(top)}
        return work

    scored = map_slices(docs, [id_col, text_col], make, "id long, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
