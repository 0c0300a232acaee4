"""The pipeline on small made-up documents: each stage's decisions show in its result."""

from __future__ import annotations

import corpus_pipeline


def line(k: int) -> str:
    return " ".join(f"w{k}x{i}" for i in range(15)) + "."


def test_stages(spark, tmp_path):
    prose = {i: "\n".join(line(20 * i + k) for k in range(12)) for i in range(4)}
    rows = [(1, prose[0]), (2, prose[0]), (3, prose[1] + "\n" + "\n".join(line(k) for k in range(4))),
            (7, prose[3] + "\n" + "\n".join(line(k) for k in range(3))),  # 45 words are a quotation
            (4, prose[2] + "\nHis password = hunter2hunter2 was made up."), (5, "a | b | c | " * 40), (6, None)]
    (spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows],
                           "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(str(tmp_path / "documents.parquet")))
    docs, results = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        if stage is not corpus_pipeline.pack_sequences:
            assert docs.columns == corpus_pipeline.COLUMNS
            assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())
        results.append({r["doc_id"]: r for r in docs.collect()})
    judged, distinct, cut, redacted, packed = results
    assert set(judged) == {1, 2, 3, 4, 7}
    assert set(distinct) == set(cut) == set(redacted) == set(packed) == {1, 3, 4, 7}
    assert cut[3]["text"].strip() == prose[1] and cut[1]["text"] == prose[0]
    assert cut[7]["text"] == rows[3][1]
    assert "hunter2" in cut[4]["text"] and "hunter2" not in redacted[4]["text"]
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in whole.collect()} == {1, 3, 4, 7}


def test_near_copies_from_80_percent_are_dropped(spark):
    words = [f"w{i}" for i in range(180)]
    texts = {1: words, 2: words[:163] + [f"x{i}" for i in range(17)],  # 159 of 193 shingles: 0.82
             3: words[:155] + [f"y{i}" for i in range(25)]}  # 151 of 201: 0.75
    docs = spark.createDataFrame([(i, " ".join(text), "en", "s", 0) for i, text in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 3}


def test_no_documents(spark, tmp_path):
    (spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(str(tmp_path / "documents.parquet")))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
