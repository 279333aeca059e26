"""The whole preparation of a corpus on made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from lakesift.llm import (contamination, exact_duplicates, quality, repeats, sentence_pieces, shards, simhash,
                          token_counts)


def test_steps_drop_what_they_should_and_nothing_else(spark, documents, odd_rows, workdir):
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "pu") for b in ("ra", "ste", "ton", "vel", "zo")]
    texts = {i: " ".join(rng.choices(words, k=200)) for i in range(100, 140)}
    passage = " ".join(rng.choices(words, k=30))
    rows = [*texts.items(), (200, texts[100]), (201, texts[101] + " last"), (202, passage), (203, "12 34 !!")]
    docs = documents(rows)
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs.write.parquet(f"{workdir}/documents.parquet")
    result = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in result.select("doc_id").collect()} == set(texts)


def test_steps_take_odd_and_empty_tables(spark, documents, odd_rows, workdir):
    spark.createDataFrame([(1, "x y")], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for rows in (odd_rows, []):
        docs = documents(rows)
        for _, step in corpus_pipeline.STAGES[:-1]:
            left = step(spark, docs, workdir)
            assert left.columns == docs.columns and left.count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, workdir).count() == len(rows)
    copies = corpus_pipeline.drop_copies(spark, documents(odd_rows), workdir)
    assert copies.count() == 8 and copies.where("text = 'something else'").count() == 1


def test_the_last_step_gives_the_text_back(spark, documents, workdir):
    texts = {1: "one  two\tthree", 2: "é中𐍈 four", 3: ""}
    found = corpus_pipeline.STAGES[-1][1](spark, documents([*texts.items(), (4, None)]), workdir).collect()
    assert {r.doc_id: r.decoded for r in found} == texts | {4: ""}
    assert all(r.ends[-1] == len(r.decoded.encode()) for r in found if r.ids)


def test_further_columns_may_have_any_name(spark, documents, odd_rows, workdir, model):
    names = ["id", "body", "run", "tag", "w", "x", "row", "key", "rank", "shard", "print", "node", "text_hash",
             "count", "row_id", "component_id", "kept", "score", "a.b"]
    docs = documents(odd_rows)
    wide = docs.select("*", *[F.lit(f"own {name}").alias(name) for name in names])
    items = spark.createDataFrame([(1, "three four", "z")], "item_id bigint, text string, w string")
    items.write.parquet(f"{workdir}/benchmark.parquet")
    labels = spark.createDataFrame([(1, 1, "z"), (3, 0, "z")], "doc_id bigint, quality int, id string")
    operations = [
        exact_duplicates.exact_duplicates, repeats.remove_repeats, simhash.near_duplicates, shards.shard_documents,
        lambda d: contamination.contamination(d, items), lambda d: quality.score_quality(d, labels),
        lambda d: token_counts.count_tokens(d, model), lambda d: sentence_pieces.round_trip_digests(d, model)]
    for operation in operations:
        assert sorted(map(str, operation(wide).collect())) == sorted(map(str, operation(docs).collect()))
    for _, step in corpus_pipeline.STAGES[:-1]:
        left = step(spark, wide, workdir)
        assert left.columns == wide.columns
        assert left.where("row_id = 'own row_id' and `a.b` = 'own a.b'").count() == left.count() > 0
    dealt = shards.shuffle_into_shards(wide, 4)
    assert dealt.where("key = 'own key' and shard < 4").count() == len(odd_rows)
