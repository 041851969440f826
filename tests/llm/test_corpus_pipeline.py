"""The whole pipeline over a few documents that are made up for the test, harsh words included."""

from __future__ import annotations

import random

import corpus_pipeline


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))


def test_each_stage_drops_what_it_should_and_the_mix_holds_the_rest(spark, tmp_path):
    rng = random.Random(8)
    plain = [_words(rng, 200) for _ in range(60)]
    toxic = [f"{_words(rng, 6)} you are a stupid worthless idiot {_words(rng, 6)}" for _ in range(40)]
    item, passage = _words(rng, 40), _words(rng, 90)
    texts = plain + toxic + [plain[0], plain[1] + " end", f"{_words(rng, 80)} {item} {_words(rng, 80)}", f"{_words(rng, 99)} {passage}", f"{passage} {_words(rng, 99)}", None, ""]
    docs = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 100)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert set(left["toxicity"]) == {*range(60), *range(100, 107)}
    assert set(left["near_copies"]) == {*range(60), *range(102, 107)}
    cut = left["repeated_passages"]
    assert set(cut) == set(left["near_copies"]) and passage in cut[103].text and passage[200:400] not in cut[104].text
    assert all(cut[i].text == texts[i] for i in range(60)) and all(r.n_chars == len(r.text or "") for r in cut.values() if r.text)
    assert set(left["benchmark"]) == set(cut) - {102}

    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for r in mix for p in r.pieces} <= set(left["benchmark"])
    known = {w for r in left["benchmark"].values() for w in (r.text or "").split()}
    assert len(mix) > 100 and {w for r in mix for w in r.text.split()} <= known
