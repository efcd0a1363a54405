"""Toxicity by weak supervision: many weak voters, a label model over them, a linear classifier."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import column_function, staged, table
from tallyframe.llm.decontaminate import normalise
from tallyframe.llm.quality import Logistic

# Hand-written lexicons; the others are learnt from labelled documents.
INSULTS = ("idiot", "moron", "loser", "clown", "scum", "trash", "fool", "jerk", "freak", "pig")
JUDGEMENTS = ("stupid", "pathetic", "worthless", "disgusting", "dumb", "filthy", "vile", "ugly", "useless")
STEM_BYTES = (4, 5, 6, 7, 8, 9)
# Learnt lexicons by what their entries are: whole words, short beginnings and long ones.
LEXICONS = 2 + 3
VOTERS = LEXICONS + 3


def stems(word: bytes) -> Iterator[bytes]:
    """A word itself, marked by a space, and its beginnings, which stand for a family of words."""
    yield word + b" "
    for size in STEM_BYTES:
        if len(word) >= size:
            yield word[:size]


def written(words: tuple[str, ...]) -> list[bytes]:
    """The stems that stand for whole hand-written words."""
    return [word.encode() + b" " for word in words]


class Voters:
    """Lexicon voters, and pattern voters on how lexicon words are spread over a text.

    ``telling`` stems, and the hand-written words, are what the classifier weighs; only the ``strong`` ones
    and the hand-written words vote.
    """

    def __init__(self, telling: list[bytes], strong: frozenset[bytes], misleading: frozenset[bytes] = frozenset()):
        by_hand = [stem for stem in written(INSULTS + JUDGEMENTS) if stem not in misleading]
        self.telling = {stem: number for number, stem in enumerate(dict.fromkeys([*telling, *by_hand]))}
        self.lexicon = {stem: 2 + (stem[-1:] != b" ") + (stem[-1:] != b" " and len(stem) > 6) for stem in telling if stem in strong}
        for number, words in enumerate((INSULTS, JUDGEMENTS)):
            self.lexicon |= {stem: number for stem in written(words) if stem not in misleading}
        # A look at its first bytes rules out nearly every word.
        self.heads = {stem.strip()[: STEM_BYTES[0]] for stem in [*self.telling, *self.lexicon]}

    def read(self, text: str | None) -> tuple[int, list[int], list[int]]:
        """(votes as bits, telling stems by number, how often each occurs) of a whole text."""
        words = Counter(normalise(text).split())
        found, told, hits, flagged = set(), Counter(), 0, 0
        for word, n in words.items():
            if word[: STEM_BYTES[0]] in self.heads:
                own = {self.lexicon[stem] for stem in stems(word) if stem in self.lexicon}
                hits, flagged, found = hits + bool(own), flagged + n * bool(own), found | own
                for stem in stems(word):
                    if stem in self.telling:
                        told[self.telling[stem]] += n
        votes = [*(number in found for number in range(LEXICONS)), hits >= 2, hits >= 4, 200 * flagged >= words.total() > 0]
        return sum(vote << i for i, vote in enumerate(votes)), list(told), list(told.values())


def learn_stems(docs: DataFrame, max_stems: int) -> Voters:
    """Voters with the word stems that labelled toxic documents have more often than clean ones.

    ``docs``: (text, toxic), a bounded sample. A stem counts if its share of toxic documents is far from
    what chance would give it (a log-likelihood ratio of 15) and over three times the usual one; the
    ``max_stems`` with the highest ratio are used. Those with fifteen times the usual odds are strong.
    Misleading are hand-written words that more clean documents have than toxic ones, such as insults
    that are plain words in another language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[toxic > 0].update({stem for word in set(normalise(text).split()) for stem in stems(word)})
            keys = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_pydict(
                {"stem": pa.array(keys, pa.binary()), **{n: pa.array([c[k] for k in keys], pa.int64()) for n, c in zip(("clean", "toxic"), seen, strict=True)}}
            )

    total, toxic = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum((F.col("toxic") > 0).cast("int")), F.lit(0))).first()
    if not 0 < toxic < total:
        return Voters([], frozenset())
    counted = docs.select("text", "toxic").mapInArrow(count, "stem binary, clean bigint, toxic bigint")
    sums = staged(counted.groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "stems")
    share, n = toxic / total, F.col("clean") + F.col("toxic")

    def surprise(observed: str, usual: float) -> Column:
        return F.when(F.col(observed) > 0, F.col(observed) * F.log(F.col(observed) / (n * usual))).otherwise(0.0)

    ratio = 2 * (surprise("toxic", share) + surprise("clean", 1 - share))
    told = sums.withColumn("ratio", ratio).where((F.col("ratio") >= 15) & (F.col("toxic") > 3 * share * n))
    told = told.orderBy(F.desc("ratio"), "stem").limit(max_stems).collect()
    strong = frozenset(bytes(r.stem) for r in told if r.toxic * (total - toxic) >= 15 * r.clean * toxic)
    by_hand = F.col("stem").isin(written(INSULTS + JUDGEMENTS))
    misleading = frozenset(bytes(r.stem) for r in sums.where(by_hand & (F.col("clean") > F.col("toxic"))).collect())
    return Voters([bytes(r.stem) for r in told], strong, misleading)


def label_model(votes: np.ndarray, counts: np.ndarray, steps: int = 100, abstained: np.ndarray | None = None) -> np.ndarray:
    """Probability of a toxic document for each pattern of votes.

    ``votes``: one row per distinct pattern; ``counts``: how many documents have it that are
    known clean, known toxic, or unknown. A generative model with a partly hidden label,
    fitted by expectation maximisation: how often each voter votes for either label, and how
    voters correlate beyond it. A voter that repeats others weighs less by the sum of those
    correlations. Where ``abstained`` is true, a voter's silence says nothing about the label.
    """
    share = counts / counts.sum()
    belief = np.clip(votes.mean(axis=1) * 2, 0.01, 0.99)
    for _ in range(steps):
        weight = np.stack([share[:, 0] + share[:, 2] * (1 - belief), share[:, 1] + share[:, 2] * belief])
        mass = np.maximum(weight.sum(axis=1), 1e-12)
        rate = (weight @ votes + 1e-4) / (mass + 2e-4)[:, None]
        excess = np.zeros((votes.shape[1],) * 2)
        for label in (0, 1):
            apart = votes - rate[label]
            spread = np.sqrt(np.maximum(rate[label] * (1 - rate[label]), 1e-4))
            excess += (apart * weight[label][:, None]).T @ apart / np.outer(spread, spread)
        np.fill_diagonal(excess, 0)
        trust = 1 / (1 + np.clip(excess, 0, 1).sum(axis=1))
        told = np.where(votes, np.log(rate[1] / rate[0]), np.log((1 - rate[1]) / (1 - rate[0])))
        if abstained is not None:
            told = np.where(abstained, 0, told)
        odds = np.log(mass[1] / mass[0]) + told @ trust
        after = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        settled = np.abs(after - belief).max() < 1e-6
        belief = after
        if settled:
            break
    return belief


def stem_table(rows: list, width: int) -> np.ndarray:
    """How strongly each text (with ``stems`` and ``times``) shows each telling stem: 1 + log of its count."""
    table = np.zeros((len(rows), width))
    for line, row in zip(table, rows, strict=True):
        line[row.stems] = 1 + np.log(row.times)
    return table


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_labelled: int = 10_000,
    max_unlabelled: int = 10_000,
    max_stems: int = 400,
) -> DataFrame:
    """(key, score) for every row of ``docs``: from 0 to 1, higher for likelier toxic.

    ``labelled``: (key, toxic), the documents that lexicons may be learnt from; a sample of under twice
    ``max_labelled`` is. The votes on all documents train the label model. Its posterior labels train
    a linear classifier of the ``max_stems`` most telling word stems: on the sample, whose labels are
    known, and on under twice ``max_unlabelled`` other documents that any voter voted on. Silence of all
    voters is no label. Only votes and stem numbers of these samples come to the driver.

    Null and empty texts get the score of a text without telling words; equal texts score alike;
    rows with null labels teach nothing; an empty table gives no rows.
    """
    labelled = labelled.where(F.col(key).isNotNull() & F.col("toxic").isNotNull())
    step = max(1, labelled.count() // max_labelled)
    sample = labelled.where(F.pmod(F.xxhash64(key), F.lit(step)) == 0).groupBy(key).agg(F.max("toxic").alias("toxic"))
    known = docs.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key)
    voters = learn_stems(staged(known.select("text", "toxic"), "labelled-texts"), max_stems)

    read = column_function(voters.read, "struct<pattern:int,stems:array<int>,times:array<int>>")
    texts = staged(docs.select(F.col(key), read(text).alias("_r")).select(key, "_r.*"), "votes")
    told = texts.join(F.broadcast(sample), key, "left")
    toxic = F.col("toxic") > 0
    kinds = [F.count_if(k).alias(n) for k, n in ((~toxic, "clean"), (toxic, "toxic"), (toxic.isNull(), "unknown"))]
    counts = told.groupBy("pattern").agg(*kinds).orderBy("pattern").collect()  # at most 2**VOTERS rows
    if not counts:
        return texts.select(key, F.lit(0.0).alias("score"))
    votes = (np.array([r.pattern for r in counts])[:, None] >> np.arange(VOTERS) & 1).astype(float)
    # Lexicons are of different languages, so once one has found a word the others' silence means nothing.
    abstained = votes.any(axis=1, keepdims=True) & (votes == 0)
    numbers = np.array([[r.clean, r.toxic, r.unknown] for r in counts], float)
    belief = label_model(votes, numbers, abstained=abstained)
    # The model's belief counts as two documents beside the labelled ones with the very same votes.
    posterior = dict(zip((r.pattern for r in counts), (numbers[:, 1] + 2 * belief) / (numbers[:, :2].sum(axis=1) + 2), strict=True))

    # Silent documents stand for clean ones only if none of those is labelled.
    silent = not any(r.clean for r in counts)
    voted = sum(r.unknown for r in counts if r.pattern or silent)
    other = toxic.isNull() & (F.lit(silent) | (F.col("pattern") > 0)) & (F.pmod(F.xxhash64(F.lit(1), key), F.lit(max(1, voted // max_unlabelled))) == 0)
    rows = told.where(toxic.isNotNull() | other).select(toxic.alias("toxic"), "pattern", "stems", "times").collect()
    labels = np.array([posterior[r.pattern] if r.toxic is None else float(r.toxic) for r in rows])
    classifier = Logistic(penalty=30).fit(stem_table(rows, len(voters.telling)), labels)
    weights = classifier.weights[:-1] / classifier.spread
    base = float(classifier.weights[-1] - weights @ classifier.centre)

    def score(found: list[int], times: list[int]) -> float:
        odds = base + sum(weights[stem] * (1 + math.log(n)) for stem, n in zip(found, times, strict=True))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

    return texts.select(key, column_function(score, "double")("stems", "times").alias("score"))


def held_out(key: str) -> Column:
    """A fixed quarter of all documents, from which no label may be learnt."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is kept for measuring it."""
    labels = table(spark, root, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    scored = score_toxicity(table(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
