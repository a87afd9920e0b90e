"""The whole preparation of a corpus, from documents to packed sequences."""

import random

import numpy as np

import corpus_pipeline
from shopcost.llm import queries


def test_all_stages(spark, scratch):
    """The marked words stand in for insults; the texts are made up for the test."""
    rng = random.Random(7)
    words = [f"word{k}" for k in range(400)]
    texts = [" ".join(rng.choices(words, k=60) + (["blargh", "zounds"] * 3 if k % 5 == 0 else [])) for k in range(300)]
    rows = [(k, t, "en", f"s{k % 3}", len(t)) for k, t in enumerate(texts)]
    rows += [(1000 + k, texts[k].replace(" ", "  "), "en", "s0", 0) for k in range(1, 5)]  # copies but for white space
    rows += [(2000 + k, texts[k] + " more", "en", "s1", 0) for k in range(6, 10)]  # near copies
    rows += [(3000, None, None, None, None), (3001, "", "en", "s2", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(250)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    kept = set(pieces["doc_id"])
    assert np.mean([k in kept for k in range(300) if k % 5 == 0]) < 0.05
    assert not kept & {1001, 1002, 1003, 1004}
    assert all(not {k, 2000 + k} <= kept for k in range(6, 10))
    assert np.mean([k in kept for k in range(11, 300) if k % 5]) > 0.75  # the mix leaves some out
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 1024


def test_results_of_whole_tables_have_their_columns(spark, data_root):
    folder = str(data_root / "odd")
    found = queries.document_languages(spark, folder)
    assert found.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert queries.phrase_collocations(spark, folder).columns[:8] == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
