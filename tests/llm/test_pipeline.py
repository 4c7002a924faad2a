# Texts and credentials in this file are made up for the tests.
import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 9))) for _ in range(n))
    item = prose(15)
    docs = [(i, prose(60), "en", "s", 1) for i in range(200)] + [(200 + i, prose(60).replace(" ", "&&& "), "en", "s", 1) for i in range(100)]
    labels = [(i, int(i < 200), 0) for i in range(300)]
    first = docs[0][1]
    docs += [(1000, first, "en", "s", 1), (1001, prose(30) + " " + item, "en", "s", 1), (1002, prose(40) + " password = hunter2hunter2 " + prose(9), "en", "s", 1), (None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    table, seen = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, table, scratch)
        result.write.parquet(f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = {r.doc_id for r in table.collect()} - {None}
        if name != "tokens":
            assert table.columns == [c.split()[0] for c in schema.split(", ")]
        if name == "secrets":
            assert "[secret]" in table.where("doc_id = 1002").first().text
    assert len(seen["quality"] & set(range(200))) > 190 and len(seen["quality"] & set(range(200, 300))) < 5
    assert seen["near_duplicates"] == seen["quality"] - {1000}
    assert seen["benchmark"] == seen["secrets"] == seen["tokens"] == seen["near_duplicates"] - {1001}
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} - {None} == seen["tokens"]
