from pyspark.sql import types as T

LOT_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType()),
        T.StructField("id_mutation", T.StringType()),
        T.StructField("date_mutation", T.StringType()),
        T.StructField("nature_mutation", T.StringType()),
        T.StructField("valeur_fonciere", T.DoubleType()),
        T.StructField("type_local", T.StringType()),
        T.StructField("surface_reelle_bati", T.DoubleType()),
        T.StructField("nombre_pieces_principales", T.IntegerType()),
        T.StructField("adresse_nom_voie", T.StringType()),
        T.StructField("adresse_numero", T.IntegerType()),
        T.StructField("code_postal", T.StringType()),
        T.StructField("code_commune", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


def lots(spark, rows, source_file="dvf_75103_2024.csv"):
    """Build lot rows: (id, price, type, surface[, nature, date, street, rooms, file])."""
    out = []
    for i, r in enumerate(rows):
        sale, price, kind, surface = r[:4]
        nature = r[4] if len(r) > 4 else "Vente"
        date = r[5] if len(r) > 5 else "2024-03-01"
        street = r[6] if len(r) > 6 else "RUE DE TEST"
        rooms = r[7] if len(r) > 7 else 2
        src = r[8] if len(r) > 8 else source_file
        out.append((i, sale, date, nature, price, kind, surface, rooms, street, 10, "75003", "75103", src))
    return spark.createDataFrame(out, LOT_SCHEMA)


LISTING_DDL = (
    "id string, arr string, arr_name string, price_eur double, surface_m2 double, source string, url string, "
    "title string, neighborhood string, street string, image string, bedrooms int, pieces int, floor int, "
    "elevator boolean, exposure string, year_built int, condition string, condition_signals array<string>, "
    "features array<string>, notes string, dpe_class string, charges_yr_eur double, taxe_fonciere_eur double, "
    "data_quality string, needs_data boolean, batch_id long, pos int"
)

LISTING_FIELDS = [f.split(" ")[0] for f in LISTING_DDL.split(", ")]


def listings(spark, rows):
    """Build listing rows from dicts; absent fields are null."""
    data = []
    for i, r in enumerate(rows):
        d = {"batch_id": 0, "pos": i, "arr_name": "Paris", "source": "Agency", "title": "t", "bedrooms": 1, **r}
        data.append(tuple(d.get(f) for f in LISTING_FIELDS))
    return spark.createDataFrame(data, LISTING_DDL)
