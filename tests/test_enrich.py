from pyspark.sql import functions as F
from comparo.functions.exprs import district_name


def test_district_names(spark):
    df = spark.range(1, 24).selectExpr("cast(75100 + id AS string) arr")
    got = {r["arr"]: r["n"] for r in df.select("arr", district_name("arr").alias("n")).collect()}
    endings = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd"}
    assert got == {str(75100 + i): f"Paris {i}{endings.get(i, 'th')}" for i in range(1, 24)}


def test_contains_any_matches_words_literally(spark):
    from comparo.functions.exprs import contains_any, labels_where

    words = ["a.b", "(x", "c\\Ed", "é+"]
    texts = ["xa.by", "axb", "((x", "c\\Ed", "cEd", "éé+", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: (r["hit"], r["labels"]) for r in df.select(
        "i",
        contains_any(F.col("t"), words).alias("hit"),
        labels_where((F.col("t").contains("x"), "has-x"), (F.col("t") == "", "empty"), (F.lit(None).cast("boolean"), "never")).alias("labels"),
    ).collect()}
    want = {i: any(w in (t or "") for w in words) for i, t in enumerate(texts)}
    assert {i: h for i, (h, _) in got.items()} == want
    assert got[0][1] == ["has-x"] and got[5][1] == [] and got[6][1] == [] and got[7][1] == ["empty"]
