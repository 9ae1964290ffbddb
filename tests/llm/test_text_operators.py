"""Corpus operators against brute force, round trips and held-out accuracy; all texts are made up."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfsync.llm import boosted_trees, rans, token_shards
from shelfsync.llm.decontamination import clean_documents, contaminated_passages
from shelfsync.llm.jobs import tokenizer_file
from shelfsync.llm.language_id import character_models, document_languages
from shelfsync.llm.near_duplicates import near_duplicates, without_near_duplicates
from shelfsync.llm.quality_classifier import accepted_documents, quality_scores
from shelfsync.llm.quality_rules import quality_verdicts
from shelfsync.llm.toxicity import fit_words, toxicity_scores, word_sets
from shelfsync.session import new_work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, label string, size long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int = 80, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(words))


def documents(spark, texts, lang="en"):
    """Rows with clashing further columns; texts is {doc_id: text} or pairs."""
    rows = [(k, t, lang, "s", "x", 1) for k, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def edited(text: str, places) -> str:
    words = text.split(" ")
    for k in places:
        words[k] = "changed"
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    texts = {k: prose(k) for k in range(20)}
    texts |= {100 + k: edited(prose(1), [k]) for k in range(30)}
    texts |= {200 + k: edited(prose(1), [k, k + 20, k + 40]) for k in range(30)}
    texts |= {300: prose(2).upper(), 301: prose(2), 302: None, 303: "", 304: " \n", 305: "two words", 306: "Two words", 307: "two"}
    got = {r.doc_id: r for r in near_duplicates(spark, documents(spark, [*texts.items(), (301, prose(2))])).collect()}

    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, group = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {k: (r.component_id, r.n_shingles, r.kept) for k, r in got.items()} == {k: (group[k], len(sets[k]), group[k] == k) for k in texts}
    left = without_near_duplicates(spark, documents(spark, [*texts.items(), (301, prose(2)), (304, " ")]))
    assert left.columns == [c.split(" ")[0] for c in DOCUMENTS.split(", ")]
    assert sorted(r.doc_id for r in left.collect()) == sorted(k for k in texts if group[k] == k)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark, documents(spark, {}).limit(0)).count() == 0


def test_benchmark_items_are_found_whole_and_edited(spark):
    item, short = prose(900, 40), prose(901, 3)
    texts = {1: f"{prose(1)} {item}\n{prose(2)}", 2: f"{prose(3)} {edited(item, [2]).upper()} {prose(4)}", 3: prose(5), 4: None, 5: "", 6: item,
             7: " ".join(item.split(" ")[:8]), 8: short}
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, " "), (4, short)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contaminated_passages(spark, documents(spark, [*texts.items(), (1, texts[1])]), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (6, 1), (8, 4)}
    assert found[1, 1].first_word == 80 and found[1, 1].similarity == 100 and found[2, 1].similarity < 100
    assert sorted(r.doc_id for r in clean_documents(spark, documents(spark, texts), benchmark).collect()) == [3, 4, 5, 7]
    assert contaminated_passages(spark, documents(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_windows_match_brute_force(spark):
    """All windows of all texts, with as many words changed as the threshold allows, and one more."""
    items = {k: prose(900 + k, 12 + 4 * k) for k in range(12)} | {50: "only three words", 51: "single"}
    texts = {}
    for k, item in list(items.items())[:12]:
        words = item.split(" ")
        most = (len(words) - 4) // 7
        texts |= {10 * k + 1000 + j: f"{prose(k, 9)} {' '.join(words[:len(words) - most - j])} {prose(k + 70, most + j)} {prose(k + 50, 9)}" for j in range(3)}
    texts |= {1: f"{prose(5)} Only THREE words {prose(6)}", 2: "single", 3: f"a single {prose(7)}", 4: "three words only", 5: None}

    def shingles(words):
        return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)))

    want = {}
    for doc_id, text in texts.items():
        words = WORD.findall((text or "").lower())
        for item_id, item in items.items():
            own = shingles(item.lower().split(" "))
            length = len(item.split(" "))
            for first in range(len(words)):
                # A window is where it shares a shingle with the item at the same place.
                if not any(words[first + k:first + k + 5][:length] == item.lower().split(" ")[k:k + 5] for k in range(max(1, length - 4))):
                    continue
                found = shingles(words[first:first + length])
                alike = 100 * sum((own & found).values()) / sum((own | found).values())
                if alike >= 75 and (-alike, first) < want.get((doc_id, item_id), (0, 0)):
                    want[doc_id, item_id] = (-alike, first)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id): (-r.similarity, r.first_word) for r in contaminated_passages(spark, documents(spark, texts), benchmark).collect()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want) and {(1, 50), (2, 51), (3, 51)} < set(got)
    assert {r.doc_id for r in clean_documents(spark, documents(spark, texts), benchmark).collect()} >= {1, 3, 4, 5}


def test_rule_measures_match_brute_force(spark):
    texts = {1: prose(1, 200), 2: "a b c d\na b c\n\n a b c\na b c", 3: None, 4: "", 5: "x x x x x", 6: f"{prose(2, 60)} " * 3, 7: "é| # \t\x0b ü$", 8: "a b c a b c a b " * 40}
    for r in quality_verdicts(spark, documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(zip(words, words[1:], words[2:]))
        again = {k + i for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for i in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_rules_reject_text_unlike_its_language(spark):
    texts = {k: prose(k, 200) for k in range(40)} | {99: prose(99, 200).upper()}
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark, documents(spark, texts)).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_rules_reject_text_without_the_words_of_its_language(spark):
    """Two languages of the same letters: a text with the other's label and one of random words lack their common words."""
    def spoken(seed, lang):
        rng, known = random.Random(seed), prose(lang, 3000, "abcdefghijklmnop").split(" ")
        return " ".join(known[int(3000 ** rng.random()) - 1] for _ in range(400))

    rows = [(k, spoken(k, 7 + k % 2), "ab"[k % 2]) for k in range(200)] + [(900, spoken(900, 8), "a"), (901, prose(901, 400, "abcdefghijklmnop"), "a")]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(900) and not kept.pop(901) and all(kept.values())


def test_rans_round_trip_and_damage(tmp_path):
    rng = np.random.default_rng(0)
    for values in (np.zeros(0, np.uint32), np.full(3, 7, np.uint32), rng.zipf(1.3, 200_000).clip(0, 49_000).astype(np.uint32)):
        table = rans.frequency_table(values)
        assert (rans.decode(rans.encode(values, table), table, len(values)) == values).all()
    path = str(tmp_path / "one.tok")
    content = token_shards.shard_bytes(np.array([1, 2]), np.array([150_000, 50_000]), values)
    token_shards.write_file(path, content)
    assert (token_shards.Shard(path).read(149_990, 20) == values[149_990:150_010]).all()
    token_shards.write_file(path, content[:5000] + bytes([content[5000] ^ 1]) + content[5001:])
    with pytest.raises(ValueError, match="damaged"):
        token_shards.Shard(path).read(0, 10)


def test_token_shards_hold_the_tokenizer_s_ids(spark):
    from tokenizers import Tokenizer
    texts = {5: "Don't stop, été!", 1: None, 3: "", 2: "a<|endoftext|>b", 4: "x" * 3000 + " \x01 Σ. İ ×é", 9: prose(1, 500)}
    known, at = Tokenizer.from_file(tokenizer_file()), 0
    got = {r.doc_id: r for r in token_shards.token_digests(spark, documents(spark, texts).repartition(3), tokenizer_file()).collect()}
    for doc_id in sorted(texts):
        ids = known.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_tasks_write_several_shards_in_order(spark):
    docs = documents(spark, {k: prose(k, 50) for k in range(40)}).repartition(2)
    whole = token_shards.token_digests(spark, docs, tokenizer_file())
    shards = token_shards.write_token_shards(spark, docs.union(documents(spark, {50: "word " * 400_000, 51: prose(1)})), tokenizer_file(),
                                             f"{new_work_dir(spark, 'shards')}/out", shard_tokens=1000)
    assert shards.count() > shards.select(F.shiftright("shard", 32)).distinct().count()
    parts = token_shards.read_token_shards(spark, shards).drop("ids").where("doc_id < 50")
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = [(k, prose(k, 60, "abcdefgh" if k % 2 else "klmnopqr"), "aa" if k % 2 else "kk", "s", "x", 1) for k in range(300)]
    rows += [(1000, None, "aa", "s", "x", 1), (1001, "12 34 !", "kk", "s", "x", 1), (1002, prose(3, 60, "abcdefgh"), None, "s", "x", 1)]
    got = {r.doc_id: r for r in document_languages(spark, spark.createDataFrame(rows, DOCUMENTS)).collect()}
    held = [r for r in rows[:300] if got[r[0]].held_out]
    assert len(held) > 50 and all(got[r[0]].lang_pred == r[2] for r in held)
    assert [got[k].lang_pred for k in (1000, 1001, 1002)] == ["und", "und", "aa"] and all(0 <= r.score <= 1 for r in got.values())


def test_texts_unlike_their_language_keep_it_with_a_low_score(spark):
    """Only texts without a letter are undetermined; what is usual comes from each language's own texts, however few."""
    rows = [(k, prose(k, 12, "abc"), "aa", "s", "x", 1) for k in range(4000)]
    rows += [(k, prose(k, 60, "".join(map(chr, range(0xAC00, 0xAC80)))), "zz", "s", "x", 1) for k in range(5000, 5006)]
    rows += [(6000, prose(1, 60, "".join(map(chr, range(0x4E00, 0x5E00)))), None, "s", "x", 1)]
    got = {r.doc_id: r for r in document_languages(spark, spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all(got[k].lang_pred == "zz" and (got[k].held_out or got[k].score > 0.5) for k in range(5000, 5006))
    assert got[6000].lang_pred in ("aa", "zz") and got[6000].score <= 0.5


def test_a_rare_language_stays_beside_millions_of_trigrams(spark):
    """Every trigram of the rare language stands once, beside more than two million others of a language with many signs."""
    signs = np.random.default_rng(0).integers(0x4E00, 0x9FA5, (36, 100_000))
    rows = [(k, "".join(map(chr, line)), "aa", "s", "x", 1) for k, line in enumerate(signs.tolist())]
    rare = [(k, "".join(chr(0xAC00 + (7 * k + i) % 150) for i in range(7)), "zz", "s", "x", 1) for k in range(1000, 1012)]
    got = {r.doc_id: r.lang_pred for r in document_languages(spark, spark.createDataFrame(rows + rare, DOCUMENTS)).collect()}
    assert all(got[r[0]] == "zz" for r in rare if zlib.crc32(str(r[0]).encode()) % 3 != 1)


def test_character_models_match_the_formula(spark):
    """Interpolated Kneser-Ney probabilities, recomputed from plain counts."""
    words = [f" {w} " for w in prose(7, 300, "abcdef").split(" ")]
    tri = Counter(w[k:k + 3] for w in words for k in range(len(w) - 2))
    two = Counter(g[1:] for g in tri)
    orders = [Counter(g[1:] for g in two), two, tri]
    packed = lambda gram: sum(ord(c) << 21 * k for k, c in enumerate(reversed(gram)))

    def probability(gram):
        if not gram:
            return 1 / 65536
        counts = orders[len(gram) - 1]
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        cut = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
        beside = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        return (counts[gram] - cut + cut * len(beside) * probability(gram[1:])) / sum(beside)

    counts = spark.createDataFrame([("aa", packed(g), n) for g, n in tri.items()], "lang string, gram long, n long")
    model = character_models(spark, counts, new_work_dir(spark, "models"))["aa"]
    assert np.allclose(model.log_probability(np.array([packed(g) for g in tri], np.uint64)), np.log([probability(g) for g in tri]))


def test_boosted_trees_learn_a_rule_with_two_features():
    rows = np.random.default_rng(1).random((4000, 5))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    model = boosted_trees.fit(rows[:3000], labels[:3000])
    assert ((model.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_quality_and_toxicity_on_held_out_texts(spark):
    bad = {k for k in range(400) if k % 5 == 0}
    texts = {k: prose(k, 60).upper() + "!!" if k in bad else prose(k, 60) for k in range(400)} | {900: None, 901: ""}
    labels = spark.createDataFrame([(k, int(k not in bad), None) for k in range(400)], "doc_id long, quality int, text string")
    got = {r.doc_id: r for r in quality_scores(spark, documents(spark, texts), labels).collect()}
    assert len(got) == len(texts) and all(got[k].predicted == int(k not in bad) for k in range(400) if got[k].held_out)
    assert {r.doc_id for r in accepted_documents(spark, documents(spark, texts), labels).collect()} - {900, 901} == set(range(400)) - bad
    assert accepted_documents(spark, documents(spark, texts), labels.limit(0)).count() == len(texts)

    rude = {k: f"{prose(k, 30)} madeupinsult, {prose(k + 1, 30)}" if k in bad else prose(k, 60) for k in range(400)} | {900: None}
    labels = spark.createDataFrame([(k, int(k in bad)) for k in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(spark, documents(spark, rude), labels).collect()}
    assert all(got[k].predicted == int(k in bad) for k in range(400) if got[k].held_out) and got[900].predicted == 0


def test_counterfactuals_keep_group_mentions_neutral():
    """Toxic examples mention one group more often; with the penalty the mention itself hardly counts."""
    texts = [f"{prose(k, 20)} {'women' if k % 4 else 'men'} {'madeupinsult' if k % 8 else ''}" for k in range(200)]
    texts += [f"{prose(k, 20)} {'men' if k % 4 else 'women'}" for k in range(200, 600)]
    labels = np.array([1.0 if "madeupinsult" in t else 0.0 for t in texts])
    gap = {}
    for fairness in (0.0, 20.0):
        model = fit_words(*word_sets(pa.array(texts)), labels, fairness=fairness)
        weight = dict(zip(model.words.tolist(), model.weights))
        gap[fairness] = abs(weight[int(word_sets(pa.array(["women"]))[0][0])] - weight[int(word_sets(pa.array(["men"]))[0][0])])
    assert gap[20.0] < 0.3 * gap[0.0]


def test_a_group_that_only_toxic_texts_mention_stays_neutral():
    """No other term of its kind occurs, so the penalty alone keeps the mention from counting."""
    texts = [f"{prose(k, 20)} {'madeupinsult muslims' if k % 10 == 0 else prose(k + 1, 2)}" for k in range(600)]
    model = fit_words(*word_sets(pa.array(texts)), np.array([float(k % 10 == 0) for k in range(600)]))
    neutral, toxic = model.probability(pa.array([f"{prose(9001, 20)} muslims {prose(9002, 9)}", f"{prose(9001, 20)} madeupinsult {prose(9002, 9)}"]))
    assert neutral < 0.15 and toxic > 0.5


def test_toxicity_weights_match_a_slow_fit():
    """Plain gradient descent over every text and every exchanged sentence reaches the same scores."""
    texts = [f"{prose(k, 6, 'abc')} {('women', 'men', 'x')[k % 3]} {'madeupinsult' if k % 5 == 0 else 'fine'}" for k in range(90)]
    labels = np.array([float(k % 5 == 0 and k % 3 < 2) for k in range(90)])
    values, rows = word_sets(pa.array(texts))
    model = fit_words(values, rows, labels, steps=6000)
    place = {w: k for k, w in enumerate(model.words.tolist())}
    known = np.zeros((90, len(place)))
    for k in range(90):
        known[k, [place[w] for w in values[rows[k]:rows[k + 1]].tolist() if w in place]] = 1
    pair = [place[int(word_sets(pa.array([w]))[0][0])] for w in ("women", "men")]
    weight, bias = np.zeros(len(place)), 0.0
    a, b = pair
    # One row per exchanged sentence: what it loses and gains. "girls" and "boys" stand in no text and weigh nothing.
    swapped = []
    for text in known:
        for own, other in ((a, b), (b, a)):
            if text[own]:
                swapped += [np.eye(len(place))[own] - np.eye(len(place))[other]] + 2 * [np.eye(len(place))[own]]
    swapped = np.array(swapped)
    for _ in range(20_000):
        error = 1 / (1 + np.exp(-(known @ weight + bias))) - labels
        slope = known.T @ error / 90 + 0.002 * weight / 90 ** 0.5 + 2 * swapped.T @ (swapped @ weight) / 90
        weight, bias = weight - 0.2 * slope, bias - 0.2 * error.mean()
    assert np.allclose(1 / (1 + np.exp(-(known @ weight + bias))), model.probability(pa.array(texts)), atol=0.02)
