"""Language identification: held-out accuracy on the document table, and odd rows."""

from trafficlens.llm.language_id import fit_languages, identify_languages, identify_languages_job, is_held_out, keep_known_languages


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = identify_languages_job(spark, folder).filter("held_out")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").filter("lang is not null")
    right = [r["lang"] == r["lang_pred"] for r in found.join(labels, "doc_id").collect()]
    assert len(right) > 100
    assert sum(right) / len(right) > 0.97


def test_other_languages_are_rejected_and_learned_ones_kept(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~is_held_out()))
    labelled = docs.filter(is_held_out()).filter("lang is not null and text rlike '[A-Za-z]'")
    assert keep_known_languages(labelled, model).count() == labelled.count() > 100
    others = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar.",
    ]
    assert keep_known_languages(spark.createDataFrame(list(enumerate(others)), "doc_id long, text string"), model).count() == 0


def test_odd_rows(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "x", "en"), (77, None, "en"), (78, "y", None)], "doc_id long, text string, lang string"))
    assert set(model.languages) == {"en", "de"}
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "12 %$"), (4, "the dog"), (4, "the dog"), (None, "und die"), (6, "the cat " * 50_000), (7, "日本語のテキスト")],
        "doc_id long, text string",
    )
    found = {(r["doc_id"], r["lang_pred"], r["rejected"]) for r in identify_languages(docs, model).collect()}
    assert found >= {(1, "und", True), (2, "und", True), (3, "und", True), (4, "en", False), (None, "de", False), (6, "en", False)}
    assert all(r["rejected"] for r in identify_languages(docs.filter("doc_id = 7"), model).collect())
    assert identify_languages(docs, model).count() == 8


def test_nothing_labelled(spark):
    model = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [(r["lang_pred"], r["score"]) for r in identify_languages(docs, model).collect()] == [("und", 0.0)]
