"""Toxic documents: a word classifier that is taught to ignore which group a text mentions.

A logistic model over the words of a text is fitted together with counterfactuals: in every
labelled text that mentions a group, the identity term is exchanged for another of its kind,
and the fit is penalised for any change of the score. The penalty keeps a group's mere mention
from counting as toxic where toxic texts happen to mention it more often. Terms that no labelled
text has count too: they add nothing to a score, so a term seen alone is drawn towards that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfsync.llm import flat_text
from shelfsync.llm.labelled import scored, training_rows
from shelfsync.session import ship_package

#: Identity terms that may stand for each other in a sentence, a tuple for each kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"), ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"), ("deaf", "blind", "disabled", "autistic"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[k for k in range(33, 127) if not chr(k).isalnum()]] = True


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text as sorted hashes, and each text's offsets into them.

    A-Z count as lower case; up to three ASCII punctuation marks at either end of a word don't count.
    """
    data, offsets = flat_text.flat(texts)
    starts, ends, rows = flat_text.word_spans(data, offsets)
    for _ in range(3):
        starts = starts + (_PUNCTUATION[data[starts]] & (ends - starts > 1)) if len(starts) else starts
        ends = ends - (_PUNCTUATION[data[ends - 1]] & (ends - starts > 1)) if len(starts) else ends
    words = flat_text.span_hashes(data, starts, ends, fold_case=True)
    found = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        own = np.sort(words[a:b])
        found.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own)
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.cumsum([0, *map(len, found)])


class ToxicityModel:
    """Weights of known words (``words``: sorted hashes); a text's score adds those of its words."""

    def __init__(self, words: np.ndarray, weights: np.ndarray, bias: float):
        self.words, self.weights, self.bias = words, weights, bias

    def probability(self, texts: pa.Array) -> np.ndarray:
        values, rows = word_sets(texts)
        if not len(self.words):
            return np.full(len(rows) - 1, 1 / (1 + np.exp(-self.bias)))
        at = np.minimum(np.searchsorted(self.words, values), len(self.words) - 1)
        total = np.concatenate([[0.0], np.cumsum(np.where(self.words[at] == values, self.weights[at], 0.0))])
        return 1 / (1 + np.exp(-np.clip(self.bias + np.diff(total[rows]), -30, 30)))


def _term_kinds() -> list[np.ndarray]:
    return [np.array([word_sets(pa.array([term]))[0][0] for term in kind], np.uint64) for kind in IDENTITY_TERMS]


def fit_words(values: np.ndarray, rows: np.ndarray, labels: np.ndarray, words: int = 4096, least: int = 3, fairness: float = 1.0,
              penalty: float = 0.002, steps: int = 800) -> ToxicityModel:
    """Fit the weights of the ``words`` words that tell the labels apart best, of those in ``least`` texts or more.

    ``fairness`` weighs the squared score change between a text and its counterfactuals,
    ``penalty`` the squared weights. With one label only, the model is the smoothed share of label 1.
    """
    count, positive = len(labels), labels.sum()
    share = (positive + 1) / (count + 2)
    if not 0 < positive < count:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    row = np.repeat(np.arange(count), np.diff(rows))
    known, place, seen = np.unique(values, return_inverse=True, return_counts=True)
    toxic = np.bincount(place, labels[row], len(known))
    # How far each word's share of toxic texts lies from the general one, in standard deviations.
    signal = np.where(seen >= least, np.abs(toxic - seen * share) / np.sqrt(seen * share * (1 - share)), 0)
    kinds = _term_kinds()
    signal[np.isin(known, np.concatenate(kinds)) & (seen > 0)] = np.inf
    chosen = np.sort(np.argsort(-signal, kind="stable")[:words])
    chosen = chosen[signal[chosen] > 2]
    slot = np.full(len(known), -1)
    slot[chosen] = np.arange(len(chosen))
    used = slot[place] >= 0
    row, column = row[used], slot[place[used]]
    # A counterfactual differs from its text by one term: + 1 for the term taken, - 1 for the one put in.
    swaps: list[tuple[int, int, int]] = []
    unseen = np.zeros(len(chosen))
    for kind in kinds:
        own = [int(slot[k]) for term in kind if (k := np.searchsorted(known, term)) < len(known) and known[k] == term and slot[k] >= 0]
        for a in own:
            mentions = int(np.count_nonzero(column == a))
            swaps += [(a, b, mentions) for b in own if b != a]
            unseen[a] = mentions * (len(kind) - len(own))
    weight, bias = np.zeros(len(chosen)), float(np.log(share / (1 - share)))
    moment, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(row, weight[column], count)
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(column, error[row], len(chosen)) / count + penalty * weight / count ** 0.5, error.mean())
        for a, b, mentions in swaps:
            change = 2 * fairness * (weight[a] - weight[b]) * mentions / count
            slope[a] += change
            slope[b] -= change
        slope[:-1] += 2 * fairness * weight * unseen / count
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    return ToxicityModel(known[chosen], weight, float(bias))


def fit_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame, limit: int = 20_000, folds: int = 4, held_out: int = 2) -> ToxicityModel:
    """Fit on at most ``limit`` labelled documents (``labels``: doc_id, toxic), outside the held-out fold."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch):
                values, rows = word_sets(part.column(1))
                own = [values[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])]
                yield pa.record_batch([part.column(0), part.column(2), pa.array(own, pa.binary())], names=["doc_id", "label", "words"])

    found = (training_rows(documents, labels, "toxic", limit, folds, held_out)
             .mapInArrow(run, "doc_id long, label int, words binary").toPandas().sort_values(["doc_id", "label", "words"]))
    return fit_words(np.frombuffer(b"".join(found["words"]), np.uint64), np.cumsum([0, *(len(x) // 8 for x in found["words"])]),
                     found["label"].to_numpy(np.float64))


def toxicity_scores(spark: SparkSession, documents: DataFrame, labels: DataFrame, cut: float = 0.3, limit: int = 20_000,
                    folds: int = 4, held_out: int = 2) -> DataFrame:
    """doc_id, held_out, score (higher: more toxic) and predicted (1 if score >= ``cut``) of every document.

    Null and empty texts get the score of a text without known words; rows without a doc_id are
    left out and repeated rows are scored each. Without labelled rows every score is 0.5.
    """
    model = fit_toxicity(spark, documents, labels, limit, folds, held_out)
    return scored(spark, documents, model.probability, folds, held_out, cut)
