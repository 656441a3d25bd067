"""The quality model's held-out accuracy, and the pipeline on odd documents."""

import corpus_pipeline
from pyspark.sql import functions as F

from ledgerlens.llm.quality_model import document_quality, fit_quality


def test_held_out_accuracy(spark, small_dir):
    """On documents it never learnt from, the model tells good from bad far better than always saying good."""
    folder = small_dir.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    judged = document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    row = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")),
                     F.avg(F.when(F.col("quality") == 1, F.col("predicted")))).first()
    assert row[0] > 0.93 and row[1] > 0.97


def test_learns_from_whole_texts(spark):
    """Made-up texts that begin alike and turn bad only after thousands of characters are told apart."""
    begin = "the harbour was quiet and the boats came home before the rain " * 80
    good, bad = begin + "they ate bread and slept " * 80, begin + "#### $$$$ @@@@ %%%% !!!! " * 80
    docs = spark.createDataFrame([(i, bad if i % 2 else good) for i in range(200)], "doc_id long, text string")
    network = fit_quality(docs, docs.selectExpr("doc_id", "1 - doc_id % 2 as quality"))
    assert network.score(good) > 0.8 and network.score(bad) < 0.2


def test_stages_on_odd_documents(spark, odd_dir):
    """Nulls pass; all stages but the last keep the columns; each removes or covers only what it is for."""
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialise(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert last.where("not exact").count() == 0 and last.count() == counts[4]


def test_one_row_of_each_text(spark):
    """Made-up rows: of copies one row stays, that of smallest id; an id's other texts and texts without words stay."""
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (4, "g h i j k l"), (9, "g h i j k l"), (9, "m n o p q r"),
            (None, "m n o p q r"), (None, "s t u v w x"), (None, "s t u v w x"), (None, None), (None, None), (2, "")]
    for table in (rows, rows[::-1]):
        docs = spark.createDataFrame(table, "doc_id long, text string").repartition(3)
        kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
        assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
            (7, "a b c d e f"), (4, "g h i j k l"), (9, "m n o p q r"), (None, "s t u v w x"), (None, None), (None, None),
            (2, "")]))


def test_no_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
