"""Toxicity scores from boosted trees over a few dense features of each text.

The features are mostly rates, so they mean the same for short and long texts:
insults, insults near a second-person word, insults in disguise ("1d10t"), words
of a learnt lexicon, capitals, exclamation and question marks, and words that mix
letters with other signs.  They are counted on byte arrays where the text is read.

No list covers all languages and inflections.  The learnt lexicon therefore holds
word beginnings that labelled toxic texts use far more often than others.

Everything is fitted on one bounded sample of labelled rows, cut in three by the
document's id: one part for the lexicon, one for the trees, and one for the
isotonic regression that turns the trees' score into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm import blocks as b

TRAIN_ROWS = 20_000          # labelled rows to learn from, at most
TREES, DEPTH = 20, 3
STEMS = range(4, 11)         # bytes of a word beginning
LEXICON = 4_096              # learnt word beginnings, at most
MIN_TEXTS, MIN_EXCESS = 6, 7.0   # toxic texts with a beginning, and standard deviations over chance
NEAR = 4                     # words between an insult and a second-person word

INSULTS = """
ass asshole bastard bitch bullshit clown coward creep crap cretin cunt damn degenerate dick
dickhead disgusting dumb dumbass dunce fool fools freak fuck fucker fucking garbage idiot idiotic
idiots imbecile jackass jerk kill lame liar loser losers lunatic maggot moron moronic morons
pathetic pig prick psycho punk puke rat retard scum scumbag shit shitty shut slut stupid sucker
sucks swine trash ugly useless vermin vile whore worthless wretch
arschloch blöd blödmann depp dumm dummkopf hurensohn idioten miststück scheiße schwein trottel wichser
abruti connard connasse crétin débile imbécile merde minable ordure pute salaud salope
basura cabrón estúpido estúpida gilipollas hijoputa idiota imbécil inútil mierda pendejo puta tonto
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi ton tes te ti tus vous usted".split()
# Signs that stand for letters in disguised words.
DISGUISES = dict(zip("013457@$!", "oieastasi"))
FEATURES = ("insults", "insults_near_you", "disguised", "capitals", "marks", "mixed_words",
            "lexicon_rate", "lexicon_words")

_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IS_CAPITAL = np.zeros(256, bool)
_IS_CAPITAL[65:91] = True
_UNMASK = b.LOWER_ASCII.copy()
for _sign, _letter in DISGUISES.items():
    _UNMASK[ord(_sign)] = ord(_letter)


def _hashes(words: list[str]) -> np.ndarray:
    block = next(b.blocks(pa.array([" ".join(words)])))
    w = b.words(block)
    return np.sort(b.byte_hashes(block.data).of(w.starts, w.ends))


_INSULTS, _YOU = _hashes(INSULTS), _hashes(SECOND_PERSON)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _letter_words(block: b.Block, data: np.ndarray, inside: np.ndarray) -> tuple[b.Words, np.ndarray]:
    """Words made of the marked bytes, with their hashes."""
    w = b.words(b.Block(block.first, block.size, np.where(inside, data, 32).astype(np.uint8), block.at))
    return w, b.byte_hashes(data).of(w.starts, w.ends)


def _stems(block: b.Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per length: row, number and hashed beginning of the words that are long enough."""
    data = b.LOWER_ASCII[block.data]
    w = b.words(b.Block(block.first, block.size, np.where(_IS_LETTER[data], data, 32).astype(np.uint8),
                        block.at))
    hashes = b.byte_hashes(data)
    for size in STEMS:
        word = np.flatnonzero(w.ends - w.starts >= size)
        yield w.row[word], word, hashes.of(w.starts[word], w.starts[word] + size)


def _stem_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a block use each word beginning."""
    for batch in batches:
        for block in b.blocks(batch.column(1)):
            label = batch.column(0).to_numpy()[block.first:block.first + block.size] > 0
            for row, _, stems in _stems(block):
                _, later = b.later_copies(row, stems)
                distinct, where = np.unique(stems[~later], return_inverse=True)
                toxic = np.bincount(where, label[row[~later]], len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "stem": distinct.view(np.int64), "toxic": toxic,
                    "texts": np.bincount(where, minlength=len(distinct))})


def learn_lexicon(rows: DataFrame) -> np.ndarray:
    """Hashes of word beginnings typical of the texts with ``label`` 1, at most ``LEXICON``."""
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    counts = (rows.select("label", "text").mapInArrow(_stem_texts, "stem long, toxic long, texts long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")))
    chance = F.col("texts") * share
    excess = (F.col("toxic") - chance) / F.sqrt(chance)
    best = (counts.where((F.col("toxic") >= MIN_TEXTS) & (excess >= MIN_EXCESS))
            .orderBy(excess.desc(), "stem").limit(LEXICON).select("stem").toPandas())
    return np.sort(best["stem"].to_numpy(np.int64).view(np.uint64))


def _features(block: b.Block, lexicon: np.ndarray) -> np.ndarray:
    data, at = block.data, block.at
    letters = _IS_LETTER[data]
    w, hashes = _letter_words(block, b.LOWER_ASCII[data], letters)
    typical = np.zeros(len(hashes), bool)
    if len(lexicon):
        for _, word, stems in _stems(block):
            typical[word[_among(stems, lexicon)]] = True
    typical = b.row_sums(typical, w.at)
    insult, you = _among(hashes, _INSULTS), _among(hashes, _YOU)
    seen = np.concatenate([[0], np.cumsum(you)])
    index = np.arange(len(hashes))
    near = insult & (seen[np.minimum(index + NEAR + 1, w.at[1:][w.row])]
                     > seen[np.maximum(index - NEAR, w.at[:-1][w.row])])
    unmasked = _UNMASK[data]
    v, plain = _letter_words(block, unmasked, _IS_LETTER[unmasked])
    count = np.concatenate([[0], np.cumsum(letters)])
    masked = count[v.ends] - count[v.starts] < v.ends - v.starts
    hidden = _among(plain, _INSULTS) & masked
    words = np.maximum(np.diff(w.at), 1)
    size = np.maximum(np.diff(at), 1)
    return np.column_stack([
        b.row_sums(insult, w.at) / words, b.row_sums(near, w.at) / words,
        b.row_sums(hidden, v.at) / words,
        b.row_sums(_IS_CAPITAL[data], at) / np.maximum(b.row_sums(letters, at), 1),
        b.row_sums((data == 33) | (data == 63), at) / size, b.row_sums(masked, v.at) / words,
        typical / words, typical])


def features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``doc_id`` and the numbers named in ``FEATURES``; a null text gives zeros."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in b.blocks(batch.column(1)):
                values = _features(block, lexicon)
                ends = np.arange(block.size + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).slice(block.first, block.size),
                    "features": pa.ListArray.from_arrays(ends, values.reshape(-1).astype(float))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>")


def toxicity(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Score how toxic each text is.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0, 1 or null); other columns are ignored.  Rows whose
    crc32(doc_id as text) is a multiple of 5 are held out and never learnt from.
    Returns one row per input row: ``doc_id``, ``held_out`` (null ids count as
    held out), ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).  Without
    labels of both kinds to learn from, every score is the only label seen, or 0.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    known = (labels.where("toxic is not null and doc_id is not null").where(fold != 0)
             .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id")).limit(train_rows))
    # At most ``train_rows`` ids, so this side is small whatever the corpus.
    texts = b.store(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
                    .withColumn("fold", fold), "toxicity-sample")
    lexicon = learn_lexicon(texts.where("fold in (2, 3)"))
    rows = b.store(features(texts.where("fold in (1, 4)"), lexicon)
                   .join(F.broadcast(known), "doc_id")
                   .select(fold.alias("fold"), "label", "features"), "toxicity-features")
    rows = rows.select("fold", "label", array_to_vector("features").alias("features"))
    out = lambda score: [F.col("doc_id"), F.coalesce(fold == 0, F.lit(True)).alias("held_out"),
                         score.alias("score"), (score >= 0.5).cast("int").alias("predicted")]
    kinds = [r.label for r in rows.where("fold = 4").select("label").distinct().collect()]
    if len(kinds) < 2:
        return docs.select(out(F.lit(float(max(kinds, default=0.0)))))

    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=0).fit(rows.where("fold = 4"))
    raw = lambda table: trees.transform(table).withColumn(
        "raw", vector_to_array("probability")[1]).drop("features")
    unseen = raw(rows.where("fold = 1"))
    if unseen.isEmpty():
        unseen = raw(rows)
    curve = IsotonicRegression(featuresCol="raw").fit(unseen.select("raw", "label"))
    bounds, values = curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist()

    scored = raw(features(docs, lexicon).select("doc_id", array_to_vector("features").alias("features")))
    return scored.select(out(_interpolated(F.col("raw"), bounds, values)))


def _interpolated(x: F.Column, bounds: list[float], values: list[float]) -> F.Column:
    """The piecewise linear curve through the points, flat outside them."""
    curve = F.lit(values[-1])
    for (low, start), (high, stop) in reversed(list(zip(zip(bounds, values), zip(bounds[1:], values[1:])))):
        slope = (stop - start) / (high - low) if high > low else 0.0
        curve = F.when(x <= high, start + (x - low) * slope).otherwise(curve)
    return F.when(x <= bounds[0], F.lit(values[0])).otherwise(curve)
