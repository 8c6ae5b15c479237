"""The sample that language models are fitted on, from invented texts."""

from pyspark.sql import functions as F

from bridgeledger.llm import ppm


def test_a_language_of_few_texts_with_many_copies_is_learned(spark):
    rows = [(f"{word} sati {word}".encode(), f"x{k}") for k in range(12) for word in (f"kira{k}", f"moru{k}") for _ in range(50)]
    trees = ppm.fit(spark.createDataFrame(rows, "text binary, lang string"), texts_per_language=4)
    assert sorted(trees) == sorted({lang for _, lang in rows})


def test_signs_and_numbers_are_no_letters(spark):
    rows = [(i, f"kira moru {i}", "xa") for i in range(9)] + [(20, "½ 10² ① __", "xa"), (21, "½ a", "xa"), (22, "ª", "xa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in ppm.identify(docs, F.col("doc_id") < 9).collect()}
    assert (found[20], found[21], found[22]) == ("und", "xa", "xa")
