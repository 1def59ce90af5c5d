import os

import pytest

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    """Made-up documents, one kind for each stage to act on."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    prose = [" ".join(f"w{(i * 37 + j * j * 11) % 5003}" for j in range(60)) for i in range(30)]
    passage = " ".join(f"exam{j}" for j in range(15))
    rows = [(i, t) for i, t in enumerate(prose)]
    rows += [(100, "too short"), (101, prose[3] + " more"), (102, f"{prose[4][:150]} {passage} {prose[5][150:]}"), (103, None)]
    rows[7] = (7, prose[7] + " mail jo@a1.com")
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "tokens", "exact"]
    kept = {r["doc_id"]: r for r in out.collect()}
    assert set(kept) - {101} | {3} == set(range(30)) and len(kept) == 30
    assert "jo@a1.com" not in kept[7]["text"] and all(r["exact"] and r["tokens"] for r in kept.values())
