"""Document quality by co-training: one classifier reads the text, one the page's metadata."""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import column_function, free_name, table

MARKS = re.compile(rb"[!-/:-@\[-`{-~]{2,}(?:\s|$)")
BARE_MARKS = re.compile(rb"(?:^|\s)[!-/:-@\[-`{-~]+(?=\s|$)")
LETTERS = bytes(c for c in range(256) if not (65 <= c <= 90 or 97 <= c <= 122))
CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)
META_SLOTS = 32


def text_view(text: str | None) -> list[float]:
    """What the whole text looks like, whatever it says: shares of odd words and letters."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = max(1, len(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    letters = len(raw.translate(None, LETTERS))
    capitals = len(raw.translate(None, CAPITALS))
    return [
        repeats / n,
        len(MARKS.findall(raw)) / n,
        len(BARE_MARKS.findall(raw)) / n,
        capitals / max(1, letters),
        letters / max(1, len(raw)),
        min(40.0, len(raw) / n) / 40,
        float(not words),
    ]


def metadata_view(lang: str | None, source: str | None, n_chars: int | None) -> list[float]:
    """Language, source and stated length, as hashed slots and a logarithm."""
    slots = [0.0] * (2 * META_SLOTS + 2)
    slots[zlib.crc32(f"{lang}".encode()) % META_SLOTS] = 1.0
    slots[META_SLOTS + zlib.crc32(f"{source}".encode()) % META_SLOTS] = 1.0
    slots[-2] = math.log1p(max(0, n_chars or 0)) / 10
    slots[-1] = float(n_chars is None)
    return slots


@dataclass
class Logistic:
    """Logistic regression by Newton steps, on standardised features with a small penalty."""

    penalty: float = 1.0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))
    centre: np.ndarray = field(default_factory=lambda: np.zeros(0))
    spread: np.ndarray = field(default_factory=lambda: np.ones(0))

    def fit(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray | None = None, steps: int = 25) -> Logistic:
        """``y`` may be shares; ``weights`` say how often each row counts."""
        times = np.ones(len(y)) if weights is None else weights
        self.centre = np.average(x, axis=0, weights=times)
        self.spread = np.maximum(np.sqrt(np.average((x - self.centre) ** 2, axis=0, weights=times)), 1e-3)
        rows, positive = self._rows(x), float(times @ y)
        # One imagined document of each kind keeps the odds finite if all labels agree.
        share = (positive + 1) / (times.sum() + 2)
        self.weights = np.zeros(rows.shape[1])
        self.weights[-1] = math.log(share / (1 - share))
        ridge = np.diag([self.penalty] * (rows.shape[1] - 1) + [1e-6])
        for _ in range(steps if 0 < positive < times.sum() else 0):
            p = _share(rows @ self.weights)
            gradient = rows.T @ (times * (y - p)) - ridge @ self.weights
            step = np.linalg.solve((rows * (times * p * (1 - p) + 1e-9)[:, None]).T @ rows + ridge, gradient)
            self.weights += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
            if np.abs(step).max() < 1e-5:
                break
        return self

    def _rows(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.centre) / self.spread, np.ones(len(x))])

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._rows(x) @ self.weights, -30, 30)


def _share(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class QualityModel:
    """Both views' classifiers and the one that weighs their odds."""

    content: Logistic
    metadata: Logistic
    joint: Logistic

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.column_stack([self.content.odds(content), self.metadata.odds(metadata)])
        return _share(self.joint.odds(views))


def _with(x: np.ndarray, y: np.ndarray, others: np.ndarray, lent: tuple[np.ndarray, np.ndarray]) -> Logistic:
    """A classifier of labelled rows and of pool rows that the other view has labelled."""
    return Logistic().fit(np.vstack([x, others[lent[0]]]), np.concatenate([y, lent[1]]))


def _unseen_odds(x: np.ndarray, y: np.ndarray, others: np.ndarray, lent: tuple, folds: int = 5) -> np.ndarray:
    """Odds of each labelled row from a classifier that was fitted without it."""
    fold, odds = np.arange(len(y)) % folds, np.zeros(len(y))
    for k in range(folds if len(y) >= 2 * folds else 0):
        odds[fold == k] = _with(x[fold != k], y[fold != k], others, lent).odds(x[fold == k])
    return odds


def co_train(
    labelled: tuple[np.ndarray, np.ndarray, np.ndarray],
    pool: tuple[np.ndarray, np.ndarray],
    rounds: int = 4,
    confidence: float = 0.98,
) -> QualityModel:
    """Trains both views, each also on pool documents that the other is sure of.

    How sure a view may be is learnt from labels that it has not seen, so a view that can't
    tell good from bad is never sure and lends no labels. Such odds also weigh the views
    against each other in the end.
    """
    content, metadata, y = labelled
    views = [(content, pool[0]), (metadata, pool[1])]
    lent: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, int), np.zeros(0))] * 2
    for _ in range(rounds):
        given = []
        for (x, others), own in zip(views, lent, strict=True):
            calibrated = Logistic().fit(_unseen_odds(x, y, others, own)[:, None], y)
            sure = _share(calibrated.odds(_with(x, y, others, own).odds(others)[:, None]))
            chosen = np.flatnonzero((sure >= confidence) | (sure <= 1 - confidence))
            given.append((chosen, (sure[chosen] > 0.5).astype(float)))
        settled = all(np.array_equal(a[0], b[0]) for a, b in zip(given[::-1], lent, strict=True))
        lent = given[::-1]
        if settled:
            break
    unseen = [_unseen_odds(x, y, others, own) for (x, others), own in zip(views, lent, strict=True)]
    models = [_with(x, y, others, own) for (x, others), own in zip(views, lent, strict=True)]
    return QualityModel(*models, Logistic().fit(np.column_stack(unseen), y))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_pool: int = 20_000
) -> QualityModel:
    """Fits the model on a sample: under twice ``max_labelled`` labelled rows and ``max_pool`` others.

    Only numbers that describe the sampled documents come to the driver, never texts. Without
    labels every document scores one half.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")

    def sample(df: DataFrame, most: int) -> DataFrame:
        step = max(1, df.count() // most)
        return df.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0)

    known = sample(labels, max_labelled).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    pool = sample(docs.select("doc_id"), max_pool).distinct().withColumn("quality", F.lit(None).cast("int"))
    # A few hundred kB of ids at most, as both samples are bounded.
    wanted = F.broadcast(known.unionByName(pool.join(known, "doc_id", "left_anti")))
    looks = column_function(lambda *row: (text_view(row[0]), metadata_view(*row[1:])), "struct<content:array<double>,metadata:array<double>>")
    rows = (
        docs.select("doc_id", "text", "lang", "source", "n_chars")
        .join(wanted, "doc_id")
        .select("quality", looks("text", "lang", "source", "n_chars").alias("views"))
        .select("quality", "views.*")
        .toPandas()
    )
    width = len(text_view("")), len(metadata_view("", "", 0))
    content, metadata = (
        np.array(rows[c].tolist(), float).reshape(len(rows), n) for c, n in zip(("content", "metadata"), width, strict=True)
    )
    known_rows = rows["quality"].notna().to_numpy()
    if not known_rows.any():
        blank = [Logistic(centre=np.zeros(n), spread=np.ones(n), weights=np.zeros(n + 1)) for n in (*width, 2)]
        return QualityModel(*blank)
    y = (rows["quality"][known_rows].to_numpy(float) > 0).astype(float)
    return co_train((content[known_rows], metadata[known_rows], y), (content[~known_rows], metadata[~known_rows]))


def score_quality(docs: DataFrame, model: QualityModel, into: str = "quality_score") -> DataFrame:
    """``docs`` with ``into``: the probability from 0 to 1 that a document is good.

    Every row gets a score, null and empty texts and null metadata too; equal rows score alike.
    """

    def score(text: str | None, *metadata: object) -> float:
        return float(model.score(np.array([text_view(text)]), np.array([metadata_view(*metadata)]))[0])

    return docs.withColumn(into, column_function(score, "double")("text", "lang", "source", "n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = table(spark, root, "documents")
    scored = score_quality(docs, fit_quality(docs, table(spark, root, "labels")), "score")
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("keep"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those more likely bad than good."""
    into = free_name(docs, "quality_score")
    scored = score_quality(docs, fit_quality(docs, labels), into)
    return scored.where(F.col(into) >= 0.5).select(docs.columns)
