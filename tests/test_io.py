import json
import os

from pyspark.sql import functions as F

from comparo.config import REGISTRY_COLUMNS
from comparo.operators.cleaning import clean_sales
from comparo.operators.scoring import export_columns, scored_listings, scored_manifest
from comparo.plans.jobs import run_registry_landing
from comparo.sources.registry import list_registry_folder, read_lots_csv, read_lots_tolerant
from comparo.sources.writers import export_scored, write_sales
from tests.helpers import listings, lots


def _csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else str(v) for v in r) + "\n")


def _row(sale, price, surface, street):
    vals = {
        "id_mutation": sale, "date_mutation": "2024-02-01", "nature_mutation": "Vente", "valeur_fonciere": price,
        "type_local": "Appartement", "surface_reelle_bati": surface, "nombre_pieces_principales": 2,
        "adresse_nom_voie": street, "adresse_numero": 5, "code_postal": "75003", "code_commune": "75103",
    }
    return vals


def test_csv_files_bind_by_header_name(spark, scratch):
    cols = list(REGISTRY_COLUMNS)
    a = _row("A", 500000, 50, "RUE A")
    b = _row("B", 600000, 60, "RUE B")
    _csv(f"{scratch}/dvf_75103_2024.csv", cols, [[a[c] for c in cols]])
    rev = list(reversed(cols))
    _csv(f"{scratch}/dvf_75103_2025.csv", rev, [[b[c] for c in rev]])
    got = read_lots_csv(spark, [f"{scratch}/dvf_75103_2024.csv", f"{scratch}/dvf_75103_2025.csv"])
    rows = {r["id_mutation"]: r for r in got.collect()}
    assert rows["B"]["valeur_fonciere"] == 600000.0 and rows["B"]["adresse_nom_voie"] == "RUE B"
    assert rows["A"]["surface_reelle_bati"] == 50.0
    sales = {r["id_mutation"]: r["eur_per_m2"] for r in clean_sales(got).collect()}
    assert sales == {"A": 10000.0, "B": 10000.0}


def test_csv_lines_keep_their_order_over_many_splits(spark, scratch):
    for year in (2025, 2024):
        rows = [_row(f"{year}-{i:04}", 500_000, 50, "RUE A") for i in range(400)]
        _csv(f"{scratch}/dvf_75103_{year}.csv", REGISTRY_COLUMNS, [[r[c] for c in REGISTRY_COLUMNS] for r in rows])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400b")
    try:
        got = read_lots_csv(spark, [f"{scratch}/dvf_75103_{y}.csv" for y in (2025, 2024)])
        lines = [r["id_mutation"] for r in got.orderBy("row_seq").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert lines == [f"{year}-{i:04}" for year in (2024, 2025) for i in range(400)]


def test_landed_files_keep_texts_and_name_what_was_skipped(spark, scratch):
    columns = [*reversed(REGISTRY_COLUMNS), "extra"]
    streets = ["  rue d'Été, 5 ", 'PLACE ""DU"" PUITS', "", None]
    lines = []
    for i, street in enumerate(streets):
        row = _row(f"S{i}", 0.1 + i, 50, None if street is None else f'"{street}"')
        lines.append([{**row, "extra": "x"}[c] for c in columns])
    _csv(f"{scratch}/in/dvf_75103_2024.csv", columns, [*lines, lines[0]])
    _csv(f"{scratch}/in/dvf_75104_2024.csv", REGISTRY_COLUMNS, [])
    _csv(f"{scratch}/in/dvf_75105_2024.csv", REGISTRY_COLUMNS[:-1], [["x"] * 10] * 50)
    open(f"{scratch}/in/dvf_75106_2024.csv", "w").close()
    for _ in range(2):  # the second run replaces the first
        landed = run_registry_landing(spark, f"{scratch}/in", f"{scratch}/out").orderBy("file_name", "line_no").collect()
        assert [(r.file_name, r.line_no) for r in landed] == [("dvf_75103_2024.csv", i) for i in range(1, 6)]
        assert [r.adresse_nom_voie for r in landed] == ["  rue d'Été, 5 ", 'PLACE "DU" PUITS', None, None, "  rue d'Été, 5 "]
        assert [r.valeur_fonciere for r in landed] == [0.1, 1.1, 2.1, 3.1, 0.1]
        skipped = spark.read.parquet(f"{scratch}/out/skipped_files").orderBy("file_name").collect()
        assert [r.file_name for r in skipped] == ["dvf_75105_2024.csv", "dvf_75106_2024.csv"]


def test_an_empty_registry_folder_lands_no_lines(spark, scratch):
    assert run_registry_landing(spark, scratch, f"{scratch}/out").count() == 0


def test_tolerant_reader_skips_tiny_and_headerless_files(spark, scratch):
    cols = list(REGISTRY_COLUMNS)
    a = _row("A", 500000, 50, "RUE A" + " " * 200)
    _csv(f"{scratch}/dvf_75103_2024.csv", cols, [[a[c] for c in cols]])
    with open(f"{scratch}/dvf_75104_2024.csv", "w") as f:
        f.write("id_mutation,date_mutation\n")
    with open(f"{scratch}/dvf_75105_2024.csv", "w") as f:
        # A made-up storage error body, larger than the size floor.
        f.write('<?xml version="1.0" encoding="UTF-8"?><Error><Code>NoSuchKey</Code>' + "x" * 300 + "</Error>\n")
    listing = {r["file_name"]: r for r in list_registry_folder(spark, scratch).collect()}
    assert listing["dvf_75105_2024.csv"]["size_bytes"] > 200
    got = read_lots_tolerant(spark, scratch, ["75103", "75104", "75105", "75106"], [2024, 2025])
    assert [r["id_mutation"] for r in got.collect()] == ["A"]
    none = read_lots_tolerant(spark, scratch, ["75106"], [2024])
    assert none.count() == 0 and "valeur_fonciere" in none.columns


def test_write_sales_round_trip_in_date_order(spark, scratch):
    rows = [("S1", 500000.0, "Appartement", 50.0, "Vente", "2024-05-01"),
            ("S2", 500000.0, "Appartement", 50.0, "Vente", "n/a"),
            ("S3", 500000.0, "Appartement", 50.0, "Vente", "2023-01-01")]
    sales = clean_sales(lots(spark, rows))
    write_sales(sales, f"{scratch}/sales")
    back = spark.read.parquet(f"{scratch}/sales")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in sales.schema]
    ids = [r["id_mutation"] for r in back.collect()]
    assert ids == ["S3", "S1", "S2"]


def test_export_keeps_nulls_and_accents(spark, scratch):
    sales = clean_sales(lots(spark, [("S", 1_000_000.0, "Appartement", 100.0)]))
    lst = listings(spark, [{"id": "é-1", "arr": "75103", "price_eur": 900_000.0, "surface_m2": 100.0,
                            "title": "Très bel appartement", "condition": "rénové"}])
    scored = scored_listings(lst, sales)
    export_scored(export_columns(scored), scored_manifest(lst, sales, "2026-05-21"), f"{scratch}/export")
    docs = [json.loads(line) for p in sorted(os.listdir(f"{scratch}/export/listings")) if p.endswith(".json")
            for line in open(f"{scratch}/export/listings/{p}", encoding="utf-8")]
    assert docs[0]["title"] == "Très bel appartement" and docs[0]["notes"] is None
    assert docs[0]["renovation_tags"] == ["renovated"] and docs[0]["dvf_band_n"] == 1
    man = [json.loads(line) for p in os.listdir(f"{scratch}/export/manifest") if p.endswith(".json")
           for line in open(f"{scratch}/export/manifest/{p}")]
    assert man[0]["arr_stats"]["75103"]["median"] == 10000 and man[0]["n_listings"] == 1
