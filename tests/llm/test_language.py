"""Language identification on documents it has not seen."""

from pyspark.sql import functions as F

from tidemark.llm.language import LanguageModel, fit, identify
from tidemark.llm.queries import document_languages, held_out
from tidemark.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = document_languages(spark, folder).where("held_out").join(read_table(spark, folder, "documents"), "doc_id")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("rejected").cast("int"))).first()
    assert right[0] > 0.98 and right[1] < 0.01


def test_a_language_never_learned_is_rejected(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents").where("length(text) > 400").select("doc_id", "text", "lang")
    for left_out in ("de", "en", "es", "fr"):
        model = fit(docs.where(~held_out() & (F.col("lang") != left_out)))
        found = identify(docs.where(held_out()), model).groupBy((F.col("lang") == left_out).alias("new"))
        rejected = {r.new: r.share for r in found.agg(F.avg(F.col("language.rejected").cast("int")).alias("share")).collect()}
        assert rejected[True] > 0.95 and rejected[False] < 0.01, (left_out, rejected)


def test_odd_rows(spark, odd_docs, empty_docs):
    taught = spark.createDataFrame([("the river and the stone", "en"), ("der Fluss und der Stein", "de"), (None, "fr"), ("le", None)], "text string, lang string")
    found = identify(odd_docs, fit(taught))
    assert found.columns == [*odd_docs.columns, "language"] and found.count() == odd_docs.count()
    for r in found.select("text", "language.*").collect():
        has_letter = any(map(str.isalpha, r.text or ""))
        assert (r.name == "und") == (not has_letter) and r.name in ("en", "de", "und") and 0 <= r.score <= 1
        assert r.rejected or has_letter
    assert identify(empty_docs, fit(empty_docs)).count() == 0
    assert {r.name for r in identify(odd_docs, LanguageModel([])).select("language.name").collect()} == {"und"}
