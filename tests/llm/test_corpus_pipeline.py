import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from genrelab.llm import packing
from genrelab.llm.common import stored


def test_stages_keep_odd_rows_and_columns(spark, odd_docs, tmp_path):
    spark.createDataFrame([(1, 0), (3, None)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for docs in (odd_docs, odd_docs.where("false")):
        n = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, stored(stage(spark, docs, str(tmp_path)))
            if name != "packing":
                assert docs.columns == columns
            if name in ("toxicity", "line dedup"):
                assert docs.count() == n
            if name == "near duplicates":
                assert sorted(r.doc_id for r in docs.where("doc_id is not null").collect()) == ([1, 3, 5, 6] if n else [])
        assert (docs.count() > 0) == (n > 0)


def test_last_stage_gives_the_tokens_of_each_sequence(spark):
    texts = {1: "one two three", 2: "Four, five.", 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: r.offset)
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    expected = [i for r in rows for i in (*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, packing.END_ID)]
    assert len(rows) == 3 and {r.sequence_id for r in rows} == {0}
    assert np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist() == expected


def test_near_duplicates_with_shared_or_missing_ids(spark):
    # Made-up texts.
    a, b, c = (" ".join(f"{w}{i}" for i in range(40)) for w in ("apple", "river", "stone"))
    docs = spark.createDataFrame([(7, a, "x"), (7, b, "x"), (8, b, "x"), (None, c, "x"), (None, c, "x"), (None, a, "x")], "doc_id long, text string, source string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, c), (7, a), (7, b)]
