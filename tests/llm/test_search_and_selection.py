"""Ranked search, importance resampling and licence scans against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from shelfsync.llm.importance_resampling import ResamplingSettings, last_drawn, resampled_documents
from shelfsync.llm.lexical_search import SearchSettings, ranked_documents
from shelfsync.llm.license_scan import license_labels, telling_words
from shelfsync.llm.license_texts import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, score string, terms string, rank int"


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def texts(seed=1, count=300):
    """Made-up texts: odd ones, copies, a very long one, and groups that share words."""
    rnd = random.Random(seed)
    pool = [f"w{k}" for k in range(400)] + ["Ünï", "straße", "ΣΑΣ", "日本", "a" * 70]
    made = [None, "", " .,- ", "one", "One ONE one-one", "x" * 200, " ".join(rnd.choices(pool, k=60_000))]
    while len(made) < count:
        made.append(" ".join(rnd.choices(pool[:rnd.choice([30, 200, 405])], k=rnd.randint(1, 80))))
        if rnd.random() < 0.2:
            made.append(made[-1])
    return list(enumerate(made, 5))


def table(spark, rows, partitions=3):
    return spark.createDataFrame([(k, text, None, "x", 1) for k, text in rows], DOCUMENTS).repartition(partitions)


def ranked(docs, queries, results):
    counts = [(k, Counter(words(text))) for k, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in queries:
        scores = []
        for k, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            scores.append((sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(words(text))), k))
        best = sorted(((-s, k) for s, k in scores if s > 0))[:results]
        out += [(item, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("settings", [SearchSettings(), SearchSettings(results=7, block_rows=3, segment_entries=500, part_rows=40, terms_at_once=60)])
def test_search_finds_exactly_the_best_documents(spark, settings):
    docs = texts()
    queries = [(1, docs[20][1]), (2, "w1 W1 w2"), (3, None), (4, "nowhere"), (5, docs[60][1] + " nowhere Ünï"), (6, " ".join(f"w{k}" for k in range(60))), (7, "日本")]
    asked = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    got = [tuple(r) for r in ranked_documents(spark, table(spark, docs), asked, settings).collect()]
    assert sorted(got) == sorted(ranked(docs, queries, settings.results))


def test_search_of_empty_tables(spark):
    docs, none = table(spark, texts(count=20)), spark.createDataFrame([], "item_id long, text string")
    assert ranked_documents(spark, docs, none).count() == 0
    assert ranked_documents(spark, docs.limit(0), spark.createDataFrame([(1, "w1")], none.schema)).count() == 0


def resampled(docs, target, settings):
    def found(text):
        said = words(text)
        return [zlib.crc32(" ".join(said[k:k + n]).encode()) % settings.buckets for n in range(1, settings.longest_run + 1) for k in range(len(said) - n + 1)]
    runs = {k: found(text) for k, text in docs}
    own, other = Counter(b for r in runs.values() for b in r), Counter(b for text in target for b in found(text))
    s, t = own.total() + settings.buckets, other.total() + settings.buckets
    gain = lambda b: math.floor(1000 * math.log((other[b] + 1) * s / ((own[b] + 1) * t)))
    rows = []
    for k, text in docs:
        weight = sum(map(gain, runs[k])) // len(runs[k]) if runs[k] else 0
        h = int(hashlib.sha256(f"{settings.seed}:{k}".encode()).hexdigest()[:8], 16)
        rows.append([k, len(runs[k]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = [r for r, (_, text) in zip(rows, docs) if len(words(text)) >= settings.least_words]
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[:len(able) * settings.percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("settings", [ResamplingSettings(), ResamplingSettings(longest_run=3, buckets=97, least_words=2, percent=60)])
def test_resampling_draws_the_highest_scores(spark, settings):
    docs, target = texts(), ["w1 w2 w3 w1", None, "Straße w5 w5"]
    got = resampled_documents(spark, table(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"), settings).collect()
    assert sorted(map(tuple, got)) == resampled(docs, target, settings)


def test_resampling_of_empty_tables_and_repeated_rows(spark):
    docs, none = table(spark, texts(count=40)), spark.createDataFrame([], "text string")
    assert resampled_documents(spark, docs.limit(0), none).count() == 0
    same = table(spark, [(1, " ".join(["w1"] * 30))] * 50 + [(None, "w1 " * 30)])
    assert sorted(r.rank for r in resampled_documents(spark, same, none).where("rank is not null").collect()) == [1, 2, 3, 4, 5]


def test_thresholds_are_exact(spark):
    values = [random.Random(3).choice([-5, 0, 0, 7, 10 ** 12, -10 ** 12, k]) for k in range(200)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 2, 57, 199, 200):
        value = sorted(values, reverse=True)[wanted - 1]
        assert last_drawn(rows, "v", wanted) == (value, sum(v > value for v in values))


def licensed():
    """Made-up documents with phrases, whole notices, edited ones, and parts too small to count."""
    notice = dict(NOTICES)
    edited = notice["mit"].replace("free of charge", "gratis").replace("sublicense", "lend")
    return [(1, None), (2, ""), (3, "GNU  general-public\nLicense and MIT license MIT License"), (4, "mit licensed, commit license, gnu public license"),
            (5, "Intro\n\n# " + notice["mit"].replace(" ", "\n# ") + "\n \nmore"), (6, "Intro " * 500 + edited), (7, notice["mit"][:150]), (8, "the software " * 5000),
            (9, f"{notice['bsd']}\n\n{notice['isc']}\n\nCC BY 4.0"), (9, notice["mpl"]), (None, notice["mpl"]), (10, "日本mit license")]


def test_licence_scan_counts_phrases_and_finds_notices(spark):
    docs = licensed()
    got = license_labels(spark, table(spark, docs)).collect()

    def runs(text):
        said = words(text)
        return {tuple(said[k:k + 5]) for k in range(len(said) - 4)}
    want = []
    for k, text in docs:
        said = words(text)
        at = [(i, label) for phrase, label in PHRASES.items() for i in range(len(said)) if said[i:i + len(phrase.split())] == phrase.split()]
        held = [(len(runs(n) & runs(block)) / len(runs(n)), label) for label, n in NOTICES for block in re.split(r"\n[ \t\r]*\n", text or "")]
        held = [(share, label) for share, label in held if share >= 0.75]
        base = {label for _, label in at}
        want.append((k, len(said), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted(base)),
                     ",".join(sorted(base | {label for _, label in held})), 1.0 if at else max(held)[0] if held else 0.0))
    assert Counter(map(tuple, got)) == Counter(want)
    assert {r.doc_id: r.labels for r in got}[6] == "mit" and license_labels(spark, table(spark, docs).limit(0)).count() == 0


def test_telling_words_occur_in_every_sufficient_part_of_a_notice():
    for label, text in NOTICES:
        said, chosen = words(text), telling_words([(label, text)], 5, 75)
        free = {tuple(said[k:k + 5]) for k in range(len(said) - 4)}
        assert 4 * sum(not chosen & set(run) for run in free) < 3 * len(free)
