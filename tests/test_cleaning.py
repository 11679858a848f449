from pyspark.sql import functions as F

from comparo.config import ANALYSIS, SCORING
from comparo.operators.cleaning import cleaning_counts, cleaning_quarantine, clean_sales, sales_by_date
from tests.helpers import lots

# Sales from the cleaning cases: price, lot type and surface per lot.
CASES = [
    ("M1", 500_000.0, "Appartement", 50.0),
    ("M2", 1_200_000.0, "Appartement", 60.0),
    ("M2", 1_200_000.0, "Appartement", 40.0),
    ("M3", 500_000.0, "Appartement", 50.0),
    ("M3", 500_000.0, "Dépendance", None),
    ("M4", 330_000.0, "Appartement", 30.0),
    ("M4", 330_000.0, None, 25.0),
    ("M5", 500_000.0, "Appartement", 50.0, "Vente en l'état futur d'achèvement"),
    ("M6", 400_000.0, "Appartement", 40.0),
    ("M6", 400_000.0, "Appartement", None),
    ("M6", 400_000.0, "Appartement", 0.0),
    ("M7", None, "Appartement", 50.0),
    ("M8", 250_000.0, "Appartement", 50.0),
    ("M9", 249_950.0, "Appartement", 50.0),
    ("M10", 1_500_000.0, "Appartement", 50.0),
    ("M11", 2_000_000.0, "Appartement", 50.0),
    ("M12", 2_000_050.0, "Appartement", 50.0),
    ("M13", 400_000.0, "Appartement", 20.0, "Vente", "n/a", None, None),
    ("M13", 400_000.0, "Appartement", 20.0, "Vente", "31/02/2024", "RUE VOLTA", None),
    ("M14", 500_000.0, "Appartement", 50.0),
    ("M14", 500_000.0, "Dépendance", None, "Echange"),
    (None, 500_000.0, "Appartement", 50.0),
]


def _by_id(df):
    return {r["id_mutation"]: r for r in df.collect()}


def test_analysis_profile_keeps_eight_sales(spark):
    got = _by_id(clean_sales(lots(spark, CASES), ANALYSIS))
    assert sorted(got) == sorted(["M1", "M2", "M4", "M6", "M8", "M10", "M13", "M14"])
    assert got["M1"]["eur_per_m2"] == 10_000
    assert got["M2"]["surface"] == 100 and got["M2"]["n_rows"] == 2 and got["M2"]["eur_per_m2"] == 12_000
    assert got["M4"]["eur_per_m2"] == 11_000 and got["M4"]["n_rows"] == 1
    assert got["M6"]["eur_per_m2"] == 10_000 and got["M6"]["n_rows"] == 1
    m13 = got["M13"]
    assert m13["eur_per_m2"] == 10_000 and m13["date_mutation"] is None
    assert m13["adresse"] == "RUE VOLTA" and m13["pieces"] == 0


def test_scoring_profile_adds_the_40000_sale(spark):
    got = _by_id(clean_sales(lots(spark, CASES), SCORING))
    assert len(got) == 9 and "M11" in got and "M12" not in got


def test_first_values_follow_row_order_not_partitioning(spark):
    rows = [
        ("S", 600_000.0, "Appartement", 30.0, "Vente", "2024-05-02", None),
        ("S", 600_000.0, "Appartement", 30.0, "Vente", "2024-01-09", "RUE B"),
        ("S", 600_000.0, "Appartement", 30.0, "Vente", "2023-01-01", "RUE C"),
    ]
    df = lots(spark, rows)
    for parts in (1, 3):
        r = clean_sales(df.repartition(parts), ANALYSIS).collect()[0]
        assert str(r["date_mutation"]) == "2024-05-02"
        assert r["adresse"] == "RUE B"


def test_sale_in_two_districts_counts_in_each(spark):
    rows = [
        ("T", 500_000.0, "Appartement", 50.0, "Vente", "2024-01-01", "R", 2, "dvf_75103_2024.csv"),
        ("T", 500_000.0, "Appartement", 50.0, "Vente", "2024-01-01", "R", 2, "dvf_75104_2024.csv"),
    ]
    got = clean_sales(lots(spark, rows), ANALYSIS).collect()
    assert sorted(r["arr"] for r in got) == ["75103", "75104"]
    assert all(r["valeur_fonciere"] == 500_000 for r in got)


def test_quarantine_reasons(spark):
    rows = CASES + [("N1", 500_000.0, "Appartement", 50.0, "Echange")]
    got = {r["id_mutation"]: r for r in cleaning_quarantine(lots(spark, rows), ANALYSIS).collect()}
    assert got["M3"]["reason"] == "mixed"
    assert got["M5"]["reason"] == "not_resale"
    assert got["N1"]["reason"] == "not_resale"
    assert got["M7"]["reason"] == "unmeasured" and got["M7"]["eur_per_m2"] is None
    assert got["M9"]["reason"] == "too_cheap"
    assert got["M11"]["reason"] == "too_dear" and got["M11"]["eur_per_m2"] == 40_000
    kept = {r["id_mutation"] for r in clean_sales(lots(spark, rows), ANALYSIS).collect()}
    assert kept.isdisjoint(got)


def test_cleaning_counts(spark):
    r = cleaning_counts(lots(spark, CASES)).collect()[0]
    assert (r["raw_rows"], r["analysis_sales"], r["scoring_sales"]) == (len(CASES), 8, 9)


def test_sales_by_date_orders_undated_last(spark):
    sales = clean_sales(lots(spark, CASES), ANALYSIS)
    rows = sales_by_date(sales).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, 9))
    assert rows[-1]["date_mutation"] is None
    keys = [(str(r["date_mutation"]), r["arr"], r["id_mutation"]) for r in rows[:-1]]
    assert keys == sorted(keys)


def test_single_shuffle_for_cleaning(spark):
    plan = clean_sales(lots(spark, CASES), SCORING)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_null_id_lines_are_never_a_sale(spark):
    got = clean_sales(lots(spark, CASES), SCORING).where(F.col("id_mutation").isNull()).count()
    assert got == 0
