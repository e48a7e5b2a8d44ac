"""The pipeline from documents to batches, on small rows made up for this test."""

import random

import corpus_pipeline
from verdant.llm.packing import pack


def test_pipeline_judges_row_by_row(spark, tmp_path):
    pick = random.Random(2)
    languages = {"en": "the house garden with three trees and they have never seen it there".split(), "de": "das haus der garten mit drei bäumen ich habe es noch nie dort gesehen".split()}

    def prose(lang, n=60):
        return " ".join(pick.choice(languages[lang]) for _ in range(n))

    clean = [(k, prose(lang), lang) for k, lang in enumerate(["en", "de"] * 10)]
    passage = prose("en", 20)
    odd = [
        (None, prose("en"), "en"), (None, prose("de"), None),  # no id
        (3, prose("en"), "en"),  # an id that another text has too
        clean[5], clean[5], (99, clean[6][1], None),  # repeated rows, and an exact copy
        (100, clean[7][1] + " ende", "de"),  # a near copy
        (101, passage, "en"), (102, None, "en"), (103, "12 !", None), (104, "", None),
    ]
    spark.createDataFrame(clean + odd, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang"]
        left.append(docs.count())
    assert left == [28, 25, 24, 23]
    assert sorted(r.doc_id or -1 for r in docs.collect() if r.doc_id is None or r.doc_id == 3) == [-1, -1, 3, 3]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pack(docs).count() == 23
