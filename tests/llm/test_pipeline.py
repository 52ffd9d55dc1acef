import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    """Invented documents: clean ones, toxic ones with the made-up insult grobz, near-copies, and a shared passage."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abdeiklmnorst", k=rng.randint(2, 8))) for _ in range(3000)]

    def text():
        return " ".join(rng.choices(words, k=150))

    texts = [text() for _ in range(200)] + [text() + " grobz " + text() for _ in range(100)]
    copy, passage = texts[0].split(), "é " + " ".join(rng.choices(words, k=60))
    copy[70] = "changed"
    texts += [" ".join(copy), texts[1], text() + passage, text() + passage, None, ""]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(k, t, None, "s", len(t or "")) for k, t in enumerate(texts)], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(k, 1, int(200 <= k)) for k in range(300)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        kept.append({r.doc_id: r for r in docs.collect()})
        assert k == 3 or docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
    clean = {*range(200), *range(300, 306)}
    assert len(clean ^ kept[0].keys()) <= 3
    assert kept[1].keys() == kept[0].keys() - {300, 301}
    assert kept[2].keys() == kept[1].keys() == kept[3].keys()
    assert kept[2][302].text == texts[302] and passage not in kept[2][303].text and kept[2][303].text
    assert kept[2][303].n_chars == len(kept[2][303].text)


def test_columns_and_characters_survive_all_filters(spark, tmp_path):
    """Columns named like results or with spaces, and replacement characters that a text has itself."""
    passage = " ".join(f"étude{k}" for k in range(40))
    rows = [(0, "one \ufffd " + passage, 0.5, "a"), (1, "two \ufffd " + passage, 0.6, "b"), (2, None, None, None), (2, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, `pre dicted` string")
    spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "score", "pre dicted"]
    kept = {row.doc_id: row for row in docs.collect()}
    assert (kept[0].text, kept[0].score) == (rows[0][1], 0.5)
    assert 1 not in kept or kept[1].text.startswith("two \ufffd ")
    assert set(kept) - {1} == {0, 2} and kept[2].text == ""


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []
