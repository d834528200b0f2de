"""Toxicity scores from weak supervision.

Many weak voters look at a bounded sample of documents: word lists, stems and
writing patterns. The annotators' labels choose the voters and say how reliable
each is at first. A generative label model then looks at the votes alone: it
estimates how often each voter fires on toxic and on clean documents, discounts
voters that repeat each other, and gives each document a probability of being
toxic. A linear classifier trained on these probabilities, not on the labels,
then scores any text by its words and their beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmetrics.llm.words import LETTER, Words, distinct, hash_spans, in_parts, utf8

# Labelled documents that the model is trained on at most, a third of them toxic if there are as many.
SAMPLE_DOCUMENTS = 4_000
# Word beginnings, in bytes, that are features besides whole words: stems keep their meaning under new endings.
STEM_BYTES = (4, 5, 6)
# General insults, known before any label is seen.
INSULTS = ("idiot", "stupid", "moron", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "clown", "dummkopf", "abschaum", "connard", "imbécile", "gilipollas", "estúpido")

ONCE_MORE = np.uint64(1)

MOST_VOTERS = 96
# Correlation, given toxicity, from which voters count as repeating each other.
REPEATS = 0.5
# Documents of each kind that a voter's first rates count for in every round. Without them, the voters of the most
# frequent language would soon define alone what is toxic.
PRIOR_VOTES = 1000
MOST_FEATURES = 2_000
LEAST_DOCUMENTS = 3
PATTERNS = 3


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every feature: whole words, and the beginnings of longer ones.

    Hashes are even; the odd number after each stands for a feature that a text has twice or more.
    """
    row, length = words.row(), words.end - words.start
    rows, values = [row], [words.hashes()]
    for n in STEM_BYTES:
        longer = length > n
        start = words.start[longer]
        rows.append(row[longer])
        values.append(hash_spans(words.data, start, start + n) ^ np.uint64(n))
    return np.concatenate(rows), np.concatenate(values) & ~ONCE_MORE


def _feature_set(values: np.ndarray) -> np.ndarray:
    """The distinct features of one text, those that it has twice or more included."""
    values = np.sort(values)
    return np.concatenate((distinct(values), distinct(values[1:][values[1:] == values[:-1]]) | ONCE_MORE))


def _patterns(column: pa.Array) -> np.ndarray:
    """Per row, the shares of capitals, of exclamation marks and of symbols among its bytes."""
    data, offsets = utf8(column)
    kinds = [(data >= 65) & (data <= 90), data == ord("!"), np.isin(data, np.frombuffer(b"#$%&*@", np.uint8))]
    counts = [np.diff(np.concatenate(([0], np.cumsum(k)))[offsets]) for k in kinds]
    return np.stack(counts, axis=1) / np.maximum(np.diff(offsets), 1)[:, None]


class ToxicityModel:
    """A linear classifier over hashed words and stems."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, at = np.unique(features & ~ONCE_MORE, return_inverse=True)
        again = (features & ONCE_MORE).astype(bool)
        self.once, self.twice = (np.bincount(at[k], weights[k], len(self.features)) for k in (~again, again))
        self.bias = bias
        self.likely = np.zeros(1 << 16, dtype=bool)
        self.likely[(features >> np.uint64(48)).astype(np.int64)] = True

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; a NULL or empty text has that of a text without any known word."""
        total = np.full(len(column), self.bias)
        if len(self.features):
            row, value = _features(Words(column, LETTER))
            some = self.likely[(value >> np.uint64(48)).astype(np.int64)]
            row, value = row[some], value[some]
            at = np.minimum(np.searchsorted(self.features, value), len(self.features) - 1)
            known = self.features[at] == value
            seen, n = np.unique(row[known] * len(self.features) + at[known], return_counts=True)
            row, at = np.divmod(seen, len(self.features))
            total += np.bincount(row, self.once[at] + self.twice[at] * (n > 1), len(column))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def label_probabilities(votes: np.ndarray, toxic: np.ndarray, clean: np.ndarray, share: float, silent: float, rounds: int = 25) -> np.ndarray:
    """The probability that each document is toxic, by a generative model of ``votes`` (documents by voters, 1 or 0).

    The model knows no document's label. It starts from how often each voter
    fires on ``toxic`` and on ``clean`` documents, and estimates these rates
    anew from what the voters say together. A voter that does not fire
    abstains: an English word list says nothing about a German text.
    ``share`` is that of toxic documents among all, ``silent`` that among those
    without any vote.
    Voters that repeat each other, beyond what toxicity explains, share their
    weight.
    """
    votes, weight = votes.astype(float), np.ones(len(toxic))
    first = np.where(votes.any(axis=1), share, silent)
    first_toxic, first_clean = PRIOR_VOTES * toxic, PRIOR_VOTES * clean
    for _ in range(rounds):
        odds = np.log(first / (1 - first)) + votes @ (weight * np.log(toxic / clean))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        mass = belief.sum()
        toxic = (votes.T @ belief + first_toxic) / (mass + PRIOR_VOTES)
        clean = (votes.T @ (1 - belief) + first_clean) / (len(votes) - mass + PRIOR_VOTES)
        rest = votes - np.outer(belief, toxic) - np.outer(1 - belief, clean)
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        together[together < REPEATS] = 0
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + together.sum(axis=1))
    return belief


def _train(x: np.ndarray, y: np.ndarray, rounds: int = 300, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities ``y`` by accelerated gradient steps."""
    x = np.column_stack((x, np.ones(len(x)))).astype(np.float32)
    step = 4 / (np.einsum("ij,ij->i", x, x).mean() + 1)
    y = y.astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for i in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(y) + ridge * ahead
        new = (ahead - step * slope).astype(np.float32)
        ahead, w = (new + i / (i + 3) * (new - w)).astype(np.float32), new
    return w[:-1].astype(float), float(w[-1])


def _telling(x: np.ndarray, labels: np.ndarray, able: np.ndarray) -> list[int]:
    """Features that together mark the toxic documents, each chosen for those that the ones before leave unmarked."""
    able = np.flatnonzero(able)
    x, chosen = x[labels == 1][:, able], []
    open_ = np.ones(len(x), dtype=np.float32)
    while len(chosen) < MOST_VOTERS and len(able):
        gain = open_ @ x
        best = int(gain.argmax())
        if gain[best] < LEAST_DOCUMENTS:
            break
        chosen.append(int(able[best]))
        open_ *= 1 - 0.5 * x[:, best]  # a document may be marked again, at half the worth
        x[:, best] = 0
    return chosen


def _model_from(found: list[np.ndarray], patterns: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Choose voters and features from the sample's feature sets, label it and train."""
    n_toxic, n_clean = int(labels.sum()), int((1 - labels).sum())
    if not n_toxic or not n_clean:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))
    row, value = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found]), np.concatenate(found)
    insults = Words(pa.array(INSULTS), LETTER).hashes() & ~ONCE_MORE
    listed = np.bincount(row[np.isin(value, insults)], minlength=len(found)) > 0
    names, n = np.unique(value, return_counts=True)
    names = names[n >= LEAST_DOCUMENTS]  # most features occur once and take most of the memory
    if not len(names):
        return ToxicityModel(names, np.empty(0), float(np.log((n_toxic + 0.5) / (n_clean + 0.5))))
    column = np.minimum(np.searchsorted(names, value), len(names) - 1).astype(np.int32)
    often = names[column] == value
    row, column = row[often], column[often]
    del value, often
    in_toxic = np.bincount(column, weights=labels[row], minlength=len(names))
    in_clean = np.bincount(column, minlength=len(names)) - in_toxic
    share_toxic, share_clean = (in_toxic + 0.5) / (n_toxic + 1), (in_clean + 0.5) / (n_clean + 1)
    pooled = (in_toxic + in_clean + 1) / (n_toxic + n_clean + 2)
    signal = (share_toxic - share_clean) / np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_clean))
    usable = np.flatnonzero(np.abs(signal) > 3)
    usable = usable[np.argsort(-np.abs(signal[usable]), kind="stable")[:MOST_FEATURES]]
    place = np.full(len(names), -1)
    place[usable] = np.arange(len(usable))
    held = place[column] >= 0
    x = np.zeros((len(found), len(usable)), dtype=np.float32)
    x[row[held], place[column[held]]] = 1

    unusual = patterns > np.quantile(patterns, 0.9, axis=0)
    votes = np.column_stack((x[:, _telling(x, labels, share_toxic[usable] > 8 * share_clean[usable])], listed, unusual))
    # Labels only choose and calibrate the voters.
    rates = [(votes[labels == label].sum(axis=0) + 0.5) / ((labels == label).sum() + 1) for label in (1, 0)]
    unmarked = labels[votes.sum(axis=1) == 0]
    belief = label_probabilities(votes, *rates, n_toxic / len(labels), (unmarked.sum() + 0.5) / (len(unmarked) + 1))
    return ToxicityModel(names[usable], *_train(x, belief))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, sample_documents: int = SAMPLE_DOCUMENTS
) -> ToxicityModel:
    """Learn from documents that ``labels`` (doc_id, toxic 0 or 1) covers and ``may_learn``, a condition on doc_id, allows.

    At most ``sample_documents`` of them, picked by a hash of doc_id, are turned
    into hashed features by the executors; only these reach the driver. Labels
    and ids that are NULL are ignored. Without labels of both kinds the model
    gives every text the labels' own rate.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)")
    known = known if may_learn is None else known.where(may_learn)
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    in_order = [F.xxhash64("doc_id"), F.col("doc_id")]
    toxic = known.where("toxic = 1").orderBy(*in_order).limit(sample_documents // 3)
    clean = known.where("toxic = 0").orderBy(*in_order).limit(sample_documents - sample_documents // 3)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            row, value = _features(Words(batch.column("text"), LETTER))
            value = value[np.argsort(row, kind="stable")]
            ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=batch.num_rows))))
            sets = [_feature_set(value[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            patterns = [p.tobytes() for p in _patterns(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(sets, pa.binary()), pa.array(patterns, pa.binary())],
                ["doc_id", "toxic", "features", "patterns"],
            )

    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(toxic.union(clean)), "doc_id")
    rows = sample.mapInArrow(extract, "doc_id long, toxic int, features binary, patterns binary").collect()
    rows.sort(key=lambda r: (r.doc_id, bytes(r.features)))
    patterns = np.array([np.frombuffer(r.patterns) for r in rows]).reshape(-1, PATTERNS)
    return _model_from([np.frombuffer(r.features, np.uint64) for r in rows], patterns, np.array([r.toxic for r in rows], dtype=int))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability from 0 to 1 that its text is toxic, for every row of ``docs``.

    Whole texts are scored. NULL and empty texts get the score of a text without
    any known word, repeated rows equal scores, and rows without doc_id are
    scored too. Columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, most: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``most``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            yield batch.filter(pa.array(model.score(batch.column("text")) < most))

    return docs.mapInArrow(run, docs.schema)
