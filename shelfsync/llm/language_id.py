"""Language of a text, by interpolated Kneser-Ney character models.

Every language has a character n-gram model over its words, each padded with a space on both
sides. N-grams are packed into 64-bit keys, without collisions. All that occur are kept, with their
log probabilities, in sorted blocks of shared files; a text is scored by binary searches in the blocks
that its own n-grams fall into. The language with the lowest cross-entropy per character wins; the
score says how clearly, and is halved for texts that fit the language far worse than its own texts do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm import flat_text
from shelfsync.llm.components import stored
from shelfsync.llm.labelled import fold
from shelfsync.llm.shared_files import fresh_name, located, open_file
from shelfsync.session import new_work_dir, ship_package

#: Code points take 21 bits, so three of them and an order fit an exact 64-bit key.
ORDER = 3
UNKNOWN = "und"
#: Larger slices than usual, as each slice handles a word once.
SLICE_BYTES = 2_000_000
#: Keys in a block of a shared file; a worker holds the 400 blocks used last, 64 MB at most.
BLOCK_KEYS = 10_000
#: Characters that share what the shortest order leaves to unseen ones.
ALPHABET = 1 << 16


def characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the padded words in lower case, and each word's offsets into them."""
    padded = [f" {word.lower()} " for word in words]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return points, np.cumsum([0, *map(len, padded)])


def grams(points: np.ndarray, length: int) -> np.ndarray:
    """Exact keys of the n-grams that end at each position; those before ``length - 1`` are meaningless."""
    out = np.zeros(len(points), np.uint64)
    for k in range(length):
        out[k:] |= points[:len(points) - k] << np.uint64(21 * k)
    return out


def distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The different words of a column, and per word in the column its place among them; each row's offsets."""
    data, offsets = flat_text.flat(texts)
    starts, ends, rows = flat_text.word_spans(data, offsets)
    _, first, place = np.unique(flat_text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    return [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())], place, rows, starts


def gram_counts(spark: SparkSession, spoken: DataFrame) -> DataFrame:
    """lang, gram and n: how often each trigram stands in all texts (lang, text) of a language."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys))

        def emitted() -> Iterator[pa.RecordBatch]:
            for lang, (keys, counts) in held.items():
                yield pa.record_batch([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for part in flat_text.slices(batch, limit=SLICE_BYTES):
                words, place, rows, _ = distinct_words(part.column(1))
                points, ends = characters(words)
                keys, word = grams(points, ORDER), np.repeat(np.arange(len(words)), np.diff(ends))
                whole = np.arange(len(points)) - ends[:-1][word] >= ORDER - 1
                keys, word = keys[whole], word[whole]
                langs, own = np.unique(np.array(part.column(0).to_pylist(), object).astype(str), return_inverse=True)
                spoken_by = np.repeat(own, np.diff(rows))
                for k, lang in enumerate(langs.tolist()):
                    times = np.bincount(place[spoken_by == k], minlength=len(words))[word]
                    held[lang] = merged([*([held[lang]] if lang in held else []), (keys[times > 0], times[times > 0].astype(np.float64))])
                if sum(len(k) for k, _ in held.values()) > 2_000_000:
                    yield from emitted()
        yield from emitted()

    return spoken.select("lang", "text").mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def smoothed(spark: SparkSession, counts: DataFrame, work: str) -> tuple[DataFrame, dict[str, float]]:
    """The interpolated models of all trigrams (lang, gram, n): their entries, and each language's floor.

    The longest order uses counts, shorter ones the number of different characters that an n-gram
    follows. Each order's discount is n1 / (n1 + 2 n2), from its n-grams seen once and twice. An entry
    (lang, part, key, value) is the log probability of an n-gram of ``part + 1`` characters or, from part
    ORDER on, what a context of ``part - ORDER + 1`` characters leaves to the shorter order. The floor is
    the log probability of a character that the language never showed.
    """
    orders = [counts]
    for length in range(ORDER - 1, 0, -1):
        shorter = orders[0].groupBy("lang", F.expr(f"gram & {(1 << 21 * length) - 1}L").alias("gram")).agg(F.count("*").alias("n"))
        orders.insert(0, stored(spark, shorter, f"{work}/continuations-{length}"))
    entries, floors, below = [], {}, None
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    discount = F.least(F.lit(0.95), F.greatest(F.lit(0.1), once / F.greatest(F.lit(1), once + 2 * twice)))
    for k, own in enumerate(orders):
        discounts = stored(spark, own.groupBy("lang").agg(discount.alias("discount"), F.sum("n").alias("total"), F.count("*").alias("kinds")), f"{work}/discounts-{k}")
        if k:
            context = F.shiftright("gram", 21)
            totals = own.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
            left = (totals.join(F.broadcast(discounts.select("lang", "discount")), "lang")
                    .select("lang", "context", "total", "discount", (F.col("discount") * F.col("kinds") / F.col("total")).alias("left")))
            left = stored(spark, left, f"{work}/contexts-{k}")
            entries.append(left.select("lang", F.lit(ORDER + k - 1).alias("part"), F.col("context").alias("key"), F.ln("left").alias("value")))
            known = own.withColumn("context", context).join(left, ["lang", "context"])
            known = known.withColumn("suffix", F.expr(f"gram & {(1 << 21 * k) - 1}L")).join(below, ["lang", "suffix"])
        else:
            floors = {r.lang: float(np.log(r.discount * r.kinds / r.total / ALPHABET)) for r in discounts.collect()}
            known = own.join(F.broadcast(discounts), "lang").withColumn("left", F.col("discount") * F.col("kinds") / F.col("total")).withColumn("below", F.lit(1 / ALPHABET))
        known = known.select("lang", "gram", ((F.col("n") - F.col("discount")) / F.col("total") + F.col("left") * F.col("below")).alias("p"))
        known = stored(spark, known, f"{work}/probabilities-{k}")
        entries.append(known.select("lang", F.lit(k).alias("part"), F.col("gram").alias("key"), F.ln("p").alias("value")))
        below = known.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("below"))
    return reduce(DataFrame.unionByName, entries), floors


@lru_cache(maxsize=400)
def block(path: str, offset: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ascending keys of a block and their values."""
    with open_file(path) as file:
        file.seek(offset)
        raw = file.read(16 * size)
    return np.frombuffer(raw, np.uint64, size), np.frombuffer(raw, np.float64, size, 8 * size)


@dataclass
class SortedTable:
    """Keys with values in blocks of shared files: each block's first key, in ascending order, and its place."""

    first: np.ndarray
    places: list[tuple[str, int, int]]

    def looked_up(self, wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        """The value of each wanted key; ``otherwise`` where there is none."""
        out = np.array(np.broadcast_to(otherwise, wanted.shape), np.float64)
        within = np.searchsorted(self.first, wanted, "right") - 1
        order = np.argsort(within, kind="stable")
        used, starts = np.unique(within[order], return_index=True)
        for k, a, b in zip(used.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
            if k >= 0:
                keys, values = block(*self.places[k])
                own = order[a:b]
                at = np.minimum(np.searchsorted(keys, wanted[own]), len(keys) - 1)
                found = keys[at] == wanted[own]
                out[own[found]] = values[at[found]]
        return out


def shared_tables(entries: DataFrame, folder: str) -> dict[tuple[str, int], SortedTable]:
    """Write all entries (lang, part, key, value) in key ranges below ``folder``: a table per language and part.

    Only the first key and the place of each block come back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                path = fresh_name(folder, "entries", ".bin")
                store, at = located(path)
                out = store.open_output_stream(at, compression=None)
            langs, parts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            keys, values = batch.column(2).to_numpy().view(np.uint64), batch.column(3).to_numpy()
            edges = [k for k in range(1, len(keys)) if k % BLOCK_KEYS == 0 or parts[k] != parts[k - 1] or langs[k] != langs[k - 1]]
            rows = []
            for a, b in zip([0, *edges], [*edges, len(keys)]):
                rows.append((langs[a], int(parts[a]), int(keys[a]), path, out.tell(), b - a))
                out.write(keys[a:b].tobytes() + values[a:b].tobytes())
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], names=["lang", "part", "first", "path", "offset", "size"])
        if out is not None:
            out.close()

    ordered = entries.repartitionByRange("lang", "part", "key").sortWithinPartitions("lang", "part", "key")
    found: dict[tuple[str, int], list] = {}
    for r in ordered.mapInArrow(run, "lang string, part long, first long, path string, offset long, size long").collect():
        found.setdefault((r.lang, r.part), []).append((r.first, (r.path, r.offset, r.size)))
    return {k: SortedTable(np.array([x for x, _ in sorted(rows)], np.uint64), [x for _, x in sorted(rows)]) for k, rows in found.items()}


@dataclass
class CharacterModel:
    """Log probabilities of the known n-grams of each order, and what a context leaves to the shorter one."""

    logs: list[SortedTable]
    left: list[SortedTable]
    floor: float

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """Of the last character of each trigram given those before it; zero bits stand for no character."""
        out = np.full(len(keys), self.floor)
        for k in range(ORDER):
            gram = keys & np.uint64((1 << 21 * (k + 1)) - 1)
            if k:
                out = out + self.left[k - 1].looked_up(gram >> np.uint64(21), 0.0)
            out = self.logs[k].looked_up(gram, out)
        return out


def character_models(spark: SparkSession, counts: DataFrame, work: str) -> dict[str, CharacterModel]:
    """The model of every language in the trigram counts (lang, gram, n), by name."""
    entries, floors = smoothed(spark, counts, work)
    tables = shared_tables(entries, f"{work}/tables")
    return {name: CharacterModel([tables[name, k] for k in range(ORDER)], [tables[name, k] for k in range(ORDER, 2 * ORDER - 1)], floors[name])
            for name in sorted(floors)}


@dataclass
class LanguageIdentifier:
    """A model per language."""

    names: list[str]
    models: list[CharacterModel]

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language the cross-entropy in nats per character, and which texts have a letter."""
        words, place, rows, _ = distinct_words(texts)
        spelled = np.array([any(map(str.isalpha, word)) for word in words], bool)
        words = [word if letters else "" for word, letters in zip(words, spelled.tolist())]
        points, ends = characters(words)
        keys = grams(points, ORDER)
        # The second character has the padding before it only; the padding itself is given.
        keys[ends[:-1] + 1] &= np.uint64((1 << 42) - 1)
        scored = np.ones(len(points), bool)
        scored[ends[:-1]] = False
        different, kind = np.unique(keys, return_inverse=True)
        total = lambda x: np.concatenate([[0], np.cumsum(x)])
        over = lambda by_word: np.diff(total(by_word[place])[rows]) if len(words) else np.zeros(len(rows) - 1)
        length = over(np.where(spelled, np.diff(ends) - 1, 0))
        out = np.zeros((len(rows) - 1, len(self.models)))
        for k, model in enumerate(self.models):
            logs = np.where(scored, model.log_probability(different)[kind], 0.0)
            out[:, k] = -over(np.where(spelled, np.diff(total(logs)[ends]), 0.0)) / np.maximum(length, 1)
        return out, length > 0

    def identify(self, texts: pa.Array, langs: pa.Array) -> pa.RecordBatch:
        """Per text lang_pred, score, cost and own_cost.

        The score is the winner's share of the per-character likelihoods, ``cost`` its cross-entropy and
        ``own_cost`` that of the language in ``langs``. A text without a letter is ``und`` and has no costs.
        """
        if self.names:
            cost, written = self.entropies(texts)
        else:
            cost, written = np.zeros((len(texts), 1)), np.zeros(len(texts), bool)
        row, best = np.arange(len(cost)), cost.argmin(axis=1)
        place = {name: k for k, name in enumerate(self.names)}
        own = np.array([place.get(lang, -1) for lang in langs.to_pylist()], np.int64)
        score = np.where(written, 1 / np.exp(4 * (cost[row, best][:, None] - cost)).sum(axis=1), 0.0)
        found = [self.names[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), written.tolist())]
        return pa.record_batch([pa.array(found, pa.string()), pa.array(score), pa.array(cost[row, best], mask=~written), pa.array(cost[row, own], mask=~written | (own < 0))],
                               names=["lang_pred", "score", "cost", "own_cost"])


def fit_languages(spark: SparkSession, spoken: DataFrame) -> LanguageIdentifier:
    """Learn from all texts (text, lang) with a language, and keep every n-gram."""
    spoken, work = spoken.where("lang is not null and text is not null"), new_work_dir(spark, "language-id")
    found = character_models(spark, stored(spark, gram_counts(spark, spoken), f"{work}/grams"), work)
    return LanguageIdentifier(list(found), list(found.values()))


def learnable(doc_id: Column, folds: int = 3, held_out: int = 1) -> Column:
    return fold(doc_id, folds) != held_out


def document_languages(spark: SparkSession, documents: DataFrame, folds: int = 3, held_out: int = 1, tolerance: float = 12.0) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document, from its text alone.

    The models learn from texts outside the held-out fold whose ``lang`` is known. Null, empty and
    letterless texts are ``und`` with score 0; rows without a doc_id are left out and repeated rows
    are judged each. Without any known language every text is ``und``.

    A text whose cross-entropy lies more than ``tolerance`` deviations above the median of all texts that
    its language learned from keeps the language, with half the score. A language with a handful of texts
    knows these too well, so its further texts may get half the score as well.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = rows.where("doc_id is not null")
    model = fit_languages(spark, rows.where(learnable(F.col("doc_id"), folds, held_out)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in flat_text.slices(batch, limit=SLICE_BYTES):
                found = model.identify(part.column(1), part.column(2))
                yield pa.record_batch([part.column(0), part.column(2), *found.columns], names=["doc_id", "lang", *found.schema.names])

    judged = stored(spark, rows.select("doc_id", "text", "lang").mapInArrow(run, "doc_id long, lang string, lang_pred string, score double, cost double, own_cost double"),
                    f"{new_work_dir(spark, 'language-costs')}/costs")
    own = judged.where(learnable(F.col("doc_id"), folds, held_out) & F.col("own_cost").isNotNull())
    quartiles = own.groupBy(F.col("lang").alias("lang_pred")).agg(F.percentile_approx("own_cost", [0.25, 0.5, 0.75]).alias("q"))
    # Short texts scatter more than the median text, hence the least deviation.
    usual = quartiles.select("lang_pred", F.col("q")[1].alias("usual"), F.greatest(F.lit(0.1), 0.75 * (F.col("q")[2] - F.col("q")[0])).alias("spread"))
    far = F.coalesce(F.col("cost") > F.col("usual") + tolerance * F.col("spread"), F.lit(False))
    return (judged.join(F.broadcast(usual), "lang_pred", "left")
            .select("doc_id", (~learnable(F.col("doc_id"), folds, held_out)).alias("held_out"), "lang_pred", F.when(far, F.col("score") / 2).otherwise(F.col("score")).alias("score")))
