"""The whole corpus pipeline over a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, tmp_path):
    rng = random.Random(1)
    common = "the of and to in that it is was for on with as by at".split()

    def prose() -> str:
        words = [rng.choice(common) if i % 2 else f"w{rng.choice('abcdefgh')}{rng.randint(100, 999)}" for i in range(150)]
        return ". ".join(" ".join(words[i : i + 10]) for i in range(0, 150, 10)) + "."

    texts = [prose() for _ in range(6)]
    item = " ".join(texts[5].replace(".", "").split()[20:60])
    texts += [texts[0], texts[1].replace(texts[1].split()[0], "other", 1), "too short", None]
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert len(kept & {0, 6}) == 1 and len(kept & {1, 7}) == 1
    assert kept - {0, 1, 6, 7} == {2, 3, 4}
