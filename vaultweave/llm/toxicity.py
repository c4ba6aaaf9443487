"""Toxicity scores from a weighted lexicon, matched after undoing look-alike letters and digits.

The lexicon is learned from labelled documents: words and word beginnings that toxic documents hold far
more often than clean ones.  Texts are folded (case, look-alike letters of other scripts, digits and
signs that stand for letters) and scanned once by an Aho-Corasick automaton.  Phrases in which a listed
word is harmless cancel the matches they cover.  The weight found is normalised by the text's length.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from dataclasses import field as default
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.frames import field, packed, slices
from vaultweave.llm.minhash import shingle_sets

# Look-alike letters of Cyrillic and Greek, and digits and signs used for letters.
LOOKALIKES = dict(zip("аеорсухіјѕһԁαεορνικτ", "aeopcyxijshdaeopvikt"))
DIGITS = dict(zip("013457@$", "oieastas"))
FOLD = str.maketrans({**{chr(i): " " for i in range(128) if not chr(i).isalnum()},
                      **{chr(0xFF21 + i): chr(97 + i) for i in range(26)}, **{chr(0xFF41 + i): chr(97 + i) for i in range(26)},
                      **LOOKALIKES, **DIGITS})
HARMLESS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "white trash bag")
RARE = 3.0  # nats: fewer than one term in 20 lexicons enters by chance
PREFIXES = range(4, 8)  # lengths of word beginnings that may enter the lexicon


def fold(text: str) -> str:
    """Lower case with look-alikes and substituted digits undone, and a space for each ASCII sign and at both ends."""
    return f" {text.lower().translate(FOLD)} "


def terms(text: str) -> set[str]:
    """Whole words (with a space at both ends) and word beginnings (with one before) of a folded text."""
    words = set(text.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) > n}


@dataclass
class Lexicon:
    """Term weights, harmless phrases, and the line that turns normalised weight into a probability."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS
    slope: float = 4.0
    offset: float = -4.0
    automaton: object = default(default=None, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "automaton": None}

    def evidence(self, text: str) -> float:
        """Total weight of matches outside harmless phrases, over the logarithm of the number of words."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                self.automaton.add_word(term, (len(term), weight))
            for phrase in self.harmless:
                self.automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
            self.automaton.make_automaton()
        if not len(self.automaton):
            return 0.0
        folded = fold(text)
        found = [(end - size + 1, end, weight) for end, (size, weight) in self.automaton.iter(folded)]
        phrases = sorted((a, b) for a, b, weight in found if weight is None)
        starts, reach = [a for a, _ in phrases], list(accumulate((b for _, b in phrases), max))  # how far phrases up to here go
        covered = lambda a, b: (k := bisect_right(starts, a)) and reach[k - 1] >= b
        total = sum(w for a, b, w in found if w is not None and not covered(a, b))
        return math.log1p(total / math.log(math.e + folded.count(" "))) if total else 0.0

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.evidence(text) + self.offset))))


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Texts (``text``) and labels (``toxic``) of at most so many toxic and clean documents, picked by a hash of the id."""
    spread = lambda kind, n: labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    some = spread(1, toxic).unionByName(spread(0, clean))
    return docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")


def without_twins(sample: DataFrame) -> DataFrame:
    """One text for each smallest shingle and label, so the rare words of a much-copied text don't look telling."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            hashes, first = shingle_sets(batch.column(0))
            least = np.append(hashes, np.uint64(0))[first[:-1]] & ~np.uint64(2**16 - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least.view(np.int64))], names=["text", "toxic", "least"])

    return sample.mapInArrow(smallest, "text string, toxic int, least long").dropDuplicates(["least", "toxic"]).drop("least")


def learn(docs: DataFrame, labels: DataFrame, toxic: int = 2000, clean: int = 4000, harmless: tuple[str, ...] = HARMLESS) -> Lexicon:
    """A lexicon learned from labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (1 or 0); other labels are ignored.  At most
    ``toxic`` toxic and ``clean`` clean documents are read.  A term enters when its share of toxic
    documents is too high for chance among all terms seen.  Without toxic labels the lexicon is empty and
    every text scores near 0.
    """
    sample = without_twins(labelled_sample(docs, labels, toxic, clean)).cache()
    try:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 0):
                tally: dict[str, list[int]] = {}
                for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    for term in terms(fold(text)):
                        tally.setdefault(term, [0, 0])[label] += 1
                yield pa.RecordBatch.from_arrays([pa.array(tally, pa.string()), *[pa.array([c[k] for c in tally.values()], pa.int64()) for k in (0, 1)]],
                                                 names=["term", "clean", "toxic"])

        sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
        if not sizes.get(1) or not sizes.get(0):
            return Lexicon({}, harmless)
        share = sizes[1] / (sizes[0] + sizes[1])
        n, t = F.col("clean") + F.col("toxic"), F.col("toxic")
        # how surprising the toxic share is, in nats, if the term had nothing to do with toxicity
        surprise = t * F.log(t / n / share) + F.when(n > t, (n - t) * F.log((n - t) / n / (1 - share))).otherwise(0)
        counts = sample.mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        counts = counts.cache()
        chance = math.log(max(counts.count(), 1)) + RARE  # so surprising is hardly any of so many terms by chance
        rows = counts.where((t > 0) & (t / n > (1 + share) / 2) & (surprise > chance)).collect()  # from the bounded sample alone
        counts.unpersist()
        rows.sort(key=lambda r: (len(r["term"]), r["term"]))
        weights: dict[str, float] = {}
        for r in rows:
            if not any(r["term"][:k] in weights for k in range(2, len(r["term"]))):  # its beginning is listed
                weights[r["term"]] = math.log((r["toxic"] + 0.5) / (sizes[1] + 1)) - math.log((r["clean"] + 0.5) / (sizes[0] + 1))
        lexicon = Lexicon(weights, harmless)

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([lexicon.evidence(t) for t in batch.column(0).to_pylist()], pa.float64()), batch.column(1)],
                                                 names=["evidence", "toxic"])

        seen = np.array([tuple(r) for r in sample.mapInArrow(weigh, "evidence double, toxic int").collect()], float)
        lexicon.slope, lexicon.offset = fitted_line(seen[:, 0], seen[:, 1])
        return lexicon
    finally:
        sample.unpersist()


def fitted_line(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Logistic regression of a label on one value, by Newton steps with a small ridge on the slope."""
    features, w = np.stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(w @ features, -30, 30)))
        curve = (features * (p * (1 - p))) @ features.T + np.diag([ridge, 1e-6])
        w += np.linalg.solve(curve, features @ (y - p) - np.array([ridge, 1e-6]) * w)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, lexicon: Lexicon, text_column: str = "text") -> DataFrame:
    """Each document as struct ``row`` with its ``score`` from 0 to 1; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            scores = [shared.value.score(t.as_py() or "") for t in field(batch, text_column)]  # one text at a time in memory
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["row", "score"])

    rows = packed(docs)
    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The documents that score below the threshold, with their columns as they were."""
    return score(docs, lexicon, text_column).where(F.col("score") < threshold).select("row.*")
