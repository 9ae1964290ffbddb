"""Mixing, archives, chat formats and the whole pipeline; all rows are made up."""

import hashlib

import pytest

from pyspark.sql import functions as F

from shelfsync.llm import source_mixing
from shelfsync.llm.chat_examples import conversation_digests, example_digests, expanded, formatted_conversations, unescaped
from shelfsync.llm.source_mixing import mixed_documents, mixed_sources
from shelfsync.llm.warc_archive import read_archives, write_archives
from shelfsync.session import new_work_dir


def test_mix_meets_targets(spark):
    sizes = {"a": [10] * 40, "b": [7, 3] * 10, None: [5] * 100, "c": [1] * 5}
    rows = [(k, " w" * n, source, 9) for k, (source, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    docs = spark.createDataFrame([*rows, (9999, None, "a", 9)], "doc_id long, text string, source string, size long")
    got = mixed_sources(spark, docs).collect()
    weights, total = {"a": 3, "b": 1, "c": 2, None: 3}, {s: sum(own) for s, own in sizes.items()}
    open_sources, level = set(sizes), 0.0
    while True:
        level = (1.5 * sum(total.values()) - sum(2 * total[s] for s in sizes if s not in open_sources)) / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if weights[s] * level > 2 * total[s]}
        if not over:
            break
        open_sources -= over
    source_of = {r[0]: r[2] for r in rows} | {9999: "a"}
    for source in sizes:
        own = [r for r in got if source_of[r.doc_id] == source]
        target = weights[source] * level if source in open_sources else 2 * total[source]
        assert own[0].target == pytest.approx(target) and abs(sum(r.taken for r in own) - target) <= max(sizes[source])
        assert all(r.taken <= 2 * r.size for r in own)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixed_sources(spark, docs.repartition(7)).collect()))
    copies = mixed_documents(spark, docs)
    assert copies.columns == docs.columns and copies.count() == sum(r.copies for r in got)
    assert mixed_sources(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("doc_id", [7, None])
def test_mix_of_repeated_rows_meets_its_target(spark, monkeypatch, doc_id):
    """One source is a single row, thousands of times; it is counted off in parts."""
    monkeypatch.setattr(source_mixing, "TIED_ROWS", 500)
    same = spark.range(3000).select(F.lit(doc_id).cast("long").alias("doc_id"), F.repeat(F.lit("w "), F.lit(10)).alias("text"), F.lit("a").alias("source"))
    docs = same.union(spark.range(100, 3100).select("id", F.repeat(F.lit("v "), F.lit(10)), F.lit("b"))).union(
        spark.range(5000, 8000).select("id", F.repeat(F.lit("v "), F.lit(10)), F.lit(None)))
    got = mixed_sources(spark, docs).groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.count("*").alias("n"), F.max("copies").alias("most")).collect()
    assert sum(r.n for r in got) == 9000 and all(abs(r.taken - r.target) <= 10 and r.most <= 2 for r in got)
    copies = mixed_documents(spark, docs)
    assert copies.columns == docs.columns and copies.count() * 10 == sum(r.taken for r in got)


def test_archives_round_trip(spark):
    long = "<p>made up é</p>" * 20
    rows = [(k, f"https://x.example/{k}\r\nX: y", f"<p>{k}</p>" + long[:k]) for k in range(60)] + [(100, None, long), (101, "u", long), (90, "u", long), (102, "u", None), (103, "u", ""), (104, "u", "ab"), (105, "u", "ab")]
    pages = spark.createDataFrame([*rows, (90, "u", long)], "page_id long, url string, html string")
    archives = write_archives(spark, pages, f"{new_work_dir(spark, 'archives')}/out")
    got = read_archives(spark, archives).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        payload = (dict((k, h) for k, _, h in rows)[r.page_id] or "").encode()
        again = r.page_id in (100, 101)
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 90 if again else None)
        assert r.payload == (None if again else payload)


def test_chat_examples_round_trip(spark):
    said = {1: [("system", "s"), ("user", "a\\[INST]"), ("assistant", "</s><m>\\"), ("user", "b"), ("assistant", "<s>[")], 2: [("user", "only")], 3: [("assistant", ""), ("", None)]}
    rows = [(c, k, role, text) for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    formatted = formatted_conversations(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string"))
    for r in conversation_digests(formatted).collect():
        turns = [(role, text or "") for role, text in said[r.conv_id]]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    examples = expanded(formatted).where("conv_id = 1").orderBy("turn").select("turn", "context", unescaped(examples_reply()).alias("reply")).collect()
    assert [r.turn for r in examples] == [2, 4] and examples[1].context.startswith(examples[0].context) and "[INST]" not in examples[1].context
    assert examples[0].reply == "<s>assistant<m></s><m>\\</s>"


def test_written_chat_examples_give_the_same_digests(spark):
    """Ids may be null, conversations may have no reply, and texts may hold the marks; all turns are made up."""
    rows = [(k % 7 or None, k, "assistant" if k % 3 else "user", f"<m>{k}</s>" * (k % 4)) for k in range(60)] + [(99, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = example_digests(spark, turns)
    assert sorted(map(str, got.collect())) == sorted(map(str, conversation_digests(formatted_conversations(turns)).collect())) and got.count() == 8
    loss = "".join(text for c, _, role, text in rows if c is None and role == "assistant")
    assert got.where("conv_id is null").first().loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert example_digests(spark, turns.limit(0)).count() == 0


def examples_reply():
    return F.col("reply")


def test_pipeline_keeps_the_columns_of_documents(spark, sf0001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count()
    result = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "start", "n_tokens"} <= set(result.columns) and result.count() > 100
