import datetime as dt
import math
import random

from pyspark.ml import PipelineModel

from comparo.operators.valuation import predict_latest_year

SALES = "arr string, id_mutation string, date_mutation date, valeur_fonciere double, surface double, pieces int, n_rows long, eur_per_m2 double"


def _sales(spark, latest_factor=1.0):
    """Sales whose unit price follows from district and number of lots, with noise."""
    rng, rows = random.Random(3), []
    for i in range(600):
        arr, lots, surface, year = rng.choice(["75103", "75116"]), rng.choice([1, 1, 2]), rng.uniform(15, 150), 2020 + i % 4
        unit = {"75103": 12_000, "75116": 9_000}[arr] * (1 if lots == 1 else 0.7) * math.exp(rng.gauss(0, 0.02))
        unit *= latest_factor if year == 2023 else 1
        rows.append((arr, f"s{i}", dt.date(year, 5, 1), unit * surface, surface, None if i % 9 == 0 else 2, lots, unit))
    rows.append(("75120", "new", dt.date(2023, 1, 1), 1e6, 100.0, 3, 1, 1e4))
    rows.append(("75103", "undated", None, 1e6, 100.0, 3, 1, 1e4))
    return spark.createDataFrame(rows, SALES)


def test_latest_prices_are_predicted_from_earlier_ones_only(spark, scratch):
    got = {r["id_mutation"]: r for r in predict_latest_year(_sales(spark), f"{scratch}/model").collect()}
    assert set(got) == {f"s{i}" for i in range(3, 600, 4)}
    assert max(abs(math.log(r["predicted"] / r["actual"])) for r in got.values()) < 0.12
    doubled = predict_latest_year(_sales(spark, 2.0), f"{scratch}/model-2").collect()
    assert all(math.isclose(r["predicted"], got[r["id_mutation"]]["predicted"], rel_tol=1e-9) for r in doubled)
    assert PipelineModel.load(f"{scratch}/model").stages


def test_no_earlier_sales_give_no_rows(spark, scratch):
    assert predict_latest_year(_sales(spark).where("year(date_mutation) = 2023"), f"{scratch}/a").isEmpty()
    assert predict_latest_year(_sales(spark).limit(0), f"{scratch}/b").isEmpty()
