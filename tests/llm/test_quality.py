import random

import numpy as np
from pyspark.sql import functions as F

from comparo.llm.quality import BUCKETS, fit, quality_score
from tests.llm.helpers import documents, prose, with_clashing_columns


def junk(seed):
    r = random.Random(seed)
    return " ".join(f"W{r.randrange(10**6)}!!" for _ in range(60))


def test_tells_held_out_junk_from_prose(spark):
    texts = [junk(i) if i % 4 == 0 else prose(i, 80, 10**6) for i in range(400)] + [None, ""]
    docs = with_clashing_columns(documents(spark, texts), "label", "score")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(401, None), (999, 1)], "doc_id long, quality int")
    weights = fit(docs, labels, F.col("doc_id") % 5 != 0)
    scores = dict(map(tuple, docs.select("doc_id", quality_score(F.col("text"), weights)).collect()))
    held_out = range(0, 400, 5)
    assert sum((scores[i] >= 0.3) == (i % 4 != 0) for i in held_out) >= 0.97 * len(held_out)
    assert scores[400] == scores[401] and all(0 <= s <= 1 for s in scores.values())


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a text"])
    weights = fit(docs, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert np.array_equal(weights, np.zeros(BUCKETS + 1))
    assert docs.select(quality_score(F.col("text"), weights)).first()[0] == 0.5
