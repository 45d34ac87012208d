"""The pipeline on a few made-up documents: each stage's decision shows in its result."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choice(["vo", "ra", "li"]) + draw.choice("abcdefgh") * draw.randint(1, 3) + draw.choice("mnprst") + draw.choice("aeiou") for _ in range(n)).capitalize() + "."
    passage, item = prose(80), prose(30)
    docs = [(i, prose(150)) for i in range(120)] + [(i, "SPAM!! " * 120) for i in range(120, 160)]
    docs += [(200, docs[5][1]), (201, docs[6][1] + " More."), (202, prose(60) + passage), (203, prose(70) + passage), (204, prose(90) + item)]
    labels = [(i, int(i < 120), 0) for i in range(0, 160)]
    spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in docs] + [(300, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, tables = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
        tables.append({r.doc_id: r for r in kept.collect()})
        assert number == 4 or kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good, single, cut, clean, mixed = tables
    assert set(range(120)) | {200, 201, 202, 203, 204} <= set(good) and not set(range(120, 160)) & set(good)
    assert set(good) - set(single) == {200, 201}
    assert set(cut) == set(single) and passage in cut[202].text and cut[203].n_chars == len(cut[203].text) < 0.7 * single[203].n_chars
    assert set(cut) - set(clean) == {204}
    assert set(mixed) <= set(clean) and kept.count() > 1.3 * len(set(range(120)))
