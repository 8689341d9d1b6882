"""Toxicity scores from boosted trees over a few dense features of the text.

Which words mark toxic texts is learned from the labelled rows, in any language:
each word beginning gets the log odds of standing in a toxic text.  Features
are rates over these words, so that long and short texts compare: their share
and strength, how near one stands to a second-person word, capitals,
punctuation, symbols, and words that only show once digits and symbols are read
as letters.  Gradient-boosted trees learn from part of the labelled rows, and an
isotonic fit on the other part turns their output into a probability.

The word beginnings of a row that the trees learn from are weighted by other
rows only: learning rows form two folds, and each uses what the other taught.
Otherwise the trees would trust the lexicon too much.

Null and empty texts have no words and are scored like any other.  Repeated rows
score alike.  Rows without a doc_id have no label.  Without labels of both kinds
every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.text import LOWER, NOT_ALNUM, byte_set, slices, sums, word_spans, xxh64
from tagtide.session import ensure_checkpoint_dir

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
you your yours yourself yourselves youre u ur ya yall
du dich dir dein deine euch euer ihr
tu te toi ton ta tes vous votre vos
t\u00fa ti tus usted ustedes vosotros vuestro
""".split()

# Digits and symbols that stand in for letters.
DISGUISE = LOWER.copy()
for _sign, _letter in zip(b"013457@$!|", b"oieastasil"):
    DISGUISE[_sign] = _letter
DISGUISED_SEPARATORS = NOT_ALNUM.copy()
DISGUISED_SEPARATORS[list(b"@$!|*")] = False

CAPITALS, LETTERS = byte_set(range(65, 91)), byte_set([*range(65, 91), *range(97, 123), *range(128, 256)])
SHOUTS, MARKS, SYMBOLS = byte_set(b"!?"), byte_set(b".,;:'\"()-"), byte_set(b"#*$%&|<>@^~_=+")

FEATURES = ("length", "weight", "toxic_words", "toxic_rate", "strongest", "second_person_rate", "nearness",
            "capital_rate", "shout_rate", "mark_rate", "symbol_rate", "disguised_rate")

# Letters of a word that tell it apart; endings vary too much to learn one by one.
BEGINNING = 5
# Log odds from which a word beginning counts as toxic.
TOXIC = 1.0


@dataclass
class Lexicon:
    """Sorted hashes of word beginnings and their log odds, one row of ``weights`` for each fold."""

    hashes: np.ndarray
    weights: np.ndarray

    def look_up(self, hashes: np.ndarray, fold: np.ndarray) -> np.ndarray:
        """The log odds of each hash under the weights of its fold; 0 for unknown ones."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.weights[fold, at], 0.0)


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]))
    return xxh64(data, starts, ends)


def beginnings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the first letters of every word; UTF-8 letters are kept whole."""
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * (BEGINNING + 1))
    return xxh64(data, starts, np.minimum(ends, letters[np.searchsorted(letters, starts) + BEGINNING]))


def text_features(data: np.ndarray, bounds: np.ndarray, lexicon: Lexicon, fold: np.ndarray) -> dict[str, np.ndarray]:
    """One value per text for each of FEATURES; ``fold`` names each text's weights."""
    lower = LOWER[data]
    starts, ends, first = word_spans(data, bounds, NOT_ALNUM)
    count = np.diff(first)
    weight = lexicon.look_up(beginnings(lower, starts, ends), np.repeat(fold, count))
    toxic = weight >= TOXIC
    words, hits = np.maximum(count, 1), sums(toxic, first)
    strongest = np.zeros(len(count))
    np.maximum.at(strongest, np.repeat(np.arange(len(count)), count), weight)

    # Distance in words from each toxic word to the nearest second-person word of the same text.
    spoken = np.flatnonzero(np.isin(xxh64(lower, starts, ends), _hashes(SECOND_PERSON)))
    at = np.flatnonzero(toxic)
    nearness = np.zeros(len(count))
    if len(at) and len(spoken):
        text_of = np.searchsorted(first, at, "right") - 1
        after = np.searchsorted(spoken, at)
        for k in (after - 1, after):
            other = spoken[np.clip(k, 0, len(spoken) - 1)]
            same = (other >= first[text_of]) & (other < first[text_of + 1])
            np.maximum.at(nearness, text_of, np.where(same, 1 / (1 + np.abs(other - at)), 0))

    starts, ends, shown = word_spans(data, bounds, DISGUISED_SEPARATORS)
    plain = lexicon.look_up(beginnings(DISGUISE[data], starts, ends), np.repeat(fold, np.diff(shown)))
    size = np.maximum(np.diff(bounds), 1)
    return {
        "length": np.log1p(count), "weight": sums(weight, first) / np.sqrt(words), "toxic_words": np.log1p(hits),
        "toxic_rate": hits / words, "strongest": strongest,
        "second_person_rate": np.diff(np.searchsorted(spoken, first)) / words, "nearness": nearness,
        "capital_rate": sums(CAPITALS[data], bounds) / np.maximum(sums(LETTERS[data], bounds), 1),
        "shout_rate": sums(SHOUTS[data], bounds) / size, "mark_rate": sums(MARKS[data], bounds) / size,
        "symbol_rate": sums(SYMBOLS[data], bounds) / size,
        "disguised_rate": np.maximum(sums(plain >= TOXIC, shown) - hits, 0) / words,
    }


def log_odds(toxic: np.ndarray, clean: np.ndarray, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """How much likelier a word beginning is in toxic texts; 0 where that may be chance (three standard errors)."""
    odds = np.log((toxic + 0.5) / (toxic_texts + 1)) - np.log((clean + 0.5) / (clean_texts + 1))
    return np.where(np.abs(odds) >= 3 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)), odds, 0.0)


def learn_lexicon(texts: DataFrame, entries: int = 100_000) -> Lexicon:
    """Word beginnings by how many toxic and clean texts hold them.

    ``texts`` has ``text``, ``label`` (0 or 1) and ``fold`` (0 or 1).  Weights 0 come
    from fold 1, weights 1 from fold 0, weights 2 from both.  At most ``entries``
    beginnings are kept, the clearest first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            starts, ends, first = word_spans(data, bounds, NOT_ALNUM)
            kind = (2 * rows.column("fold").to_numpy() + rows.column("label").to_numpy()).astype(np.int64)
            text_of = np.repeat(np.arange(len(kind)), np.diff(first))
            once = np.unique(np.stack([beginnings(LOWER[data], starts, ends).view(np.int64), text_of]), axis=1)
            found, number = np.unique(np.stack([once[0], kind[once[1]]]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(number)],
                                             ["hash", "kind", "texts"])

    def of_kind(kind: int) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("texts")).otherwise(0)).alias(f"k{kind}")

    size = {(r.fold, r.label): r["count"] for r in texts.groupBy("fold", "label").count().collect()}
    counts = (texts.select("text", "fold", "label").mapInArrow(run, "hash bigint, kind bigint, texts bigint")
              .groupBy("hash").agg(*[of_kind(k) for k in range(4)]))
    toxic, clean = F.col("k1") + F.col("k3"), F.col("k0") + F.col("k2")
    texts_of = [max(size.get((0, k), 0) + size.get((1, k), 0), 1) for k in (0, 1)]
    clear = F.abs(F.log((toxic + 0.5) / texts_of[1]) - F.log((clean + 0.5) / texts_of[0])) / F.sqrt(
        1 / (toxic + 0.5) + 1 / (clean + 0.5))
    kept = counts.where(clear >= 2).orderBy(clear.desc(), "hash").limit(entries).toArrow()
    hashes = kept["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    k = [kept[f"k{i}"].to_numpy()[order].astype(float) for i in range(4)]
    n = [size.get((fold, label), 0) for fold in (0, 1) for label in (0, 1)]
    weights = [log_odds(k[3], k[2], n[3], n[2]), log_odds(k[1], k[0], n[1], n[0]),
               log_odds(k[1] + k[3], k[0] + k[2], n[1] + n[3], n[0] + n[2])]
    return Lexicon(hashes[order], np.stack(weights))


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, one double per feature) for every document; ``fold`` (0 to 2) names its weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in slices(batches):
            found = text_features(data, bounds, lexicon, rows.column("fold").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(found[f].astype(np.float64)) for f in FEATURES)], ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "fold").mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column, calibrate: Column, sample: int = 50_000
                    ) -> DataFrame:
    """(doc_id, score) for every document; the score is the probability of ``toxic`` = 1.

    ``learn`` and ``calibrate`` are conditions on doc_id: lexicon and trees learn
    from the labelled rows of the first, the isotonic fit from those of the second.
    At most ``sample`` labelled rows are used, chosen by a hash of doc_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    truth = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (learn | calibrate))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).checkpoint())
    fold = F.when(learn, F.pmod(F.xxhash64(F.col("doc_id"), F.lit(0)), F.lit(2))).otherwise(2).cast("int")
    texts = docs.select("doc_id", "text", F.coalesce(fold, F.lit(2)).alias("fold"))
    # The sample's size is bounded, so its texts are found without moving the table.
    lexicon = learn_lexicon(texts.where("fold < 2").join(F.broadcast(truth), "doc_id"))
    features = with_features(texts, lexicon).checkpoint()
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    known = rows.join(F.broadcast(truth), "doc_id").select(
        "doc_id", "features", F.col("label").cast("double").alias("label")).checkpoint()
    taught, checked = known.where(learn), known.where(calibrate)
    kinds = [t.select("label").distinct().count() for t in (taught, checked)]
    if min(kinds) < 2:
        share = known.agg(F.avg("label")).first()[0] or 0.0
        return features.select("doc_id", F.lit(float(share)).alias("score"))
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(taught)

    def judged(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

    fit = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        judged(checked).select("raw", "label"))
    # A light pull to the trees' output keeps apart texts that the isotonic fit puts on one step.
    score = 0.98 * F.col("calibrated") + 0.02 * F.col("raw")
    return fit.transform(judged(rows)).select("doc_id", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("score"))
