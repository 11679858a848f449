"""Small document tables. All texts here are made up for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="site", first=0):
    """Documents with ids from ``first``; an item may be ``(doc_id, text)`` or
    ``(doc_id, text, source)``."""
    rows = []
    for i, t in enumerate(texts, first):
        doc_id, text, site = (*t, source)[:3] if isinstance(t, tuple) else (i, t, source)
        rows.append((doc_id, text, "en", site, None if text is None else len(text)))
    return spark.createDataFrame(rows, DOCUMENTS)


def with_clashing_columns(df, *names):
    """The same table with extra columns of names that the operator uses."""
    for n in names:
        df = df.selectExpr("*", f"'extra' AS {n}")
    return df


def prose(seed, words, vocabulary=500):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(words))


def rows(df, *columns):
    found = df.select(*columns).collect() if columns else df.collect()
    return sorted(map(tuple, found), key=lambda r: tuple((v is not None, str(type(v)), v) for v in r))
