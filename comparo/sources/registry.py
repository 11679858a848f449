"""Raw registry CSV files: one ``dvf_{arr}_{year}.csv`` per district and year.

Files are matched to columns by header name, never by position, since some
files carry their columns in another order. A file is usable only when it is
over 200 bytes and its header names every registry column; this keeps out
empty downloads and XML error bodies that happen to be large.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparo.config import MIN_REGISTRY_FILE_BYTES, REGISTRY_COLUMNS
from comparo.functions.exprs import district_code_from_file, year_from_file
from comparo.functions.staging import stage

#: A registry header is far shorter than this.
HEADER_BYTES = 16_384

_LOT_TYPES = {
    "valeur_fonciere": "double",
    "surface_reelle_bati": "double",
    "nombre_pieces_principales": "int",
    "adresse_numero": "int",
}


def header_is_complete(first_line) -> F.Column:
    """True when a comma-split header names all registry columns (exact case)."""
    required = F.array(*[F.lit(c) for c in REGISTRY_COLUMNS])
    return F.size(F.array_except(required, F.split(first_line, ",", -1))) == 0


def registry_paths(root: str, arrs: Iterable[str], years: Iterable[int]) -> list[str]:
    return [f"{root.rstrip('/')}/dvf_{a}_{y}.csv" for a in arrs for y in years]


def _first_line(store, path) -> str:
    """The first line of a file, from its first bytes alone."""
    stream = store.open(path)
    try:
        head = bytes(stream.readNBytes(HEADER_BYTES)).decode("utf-8-sig", "replace")
    finally:
        stream.close()
    return head.splitlines()[0] if head else ""


def first_lines(spark: SparkSession, paths: Iterable[str]) -> dict[str, str]:
    """The first line of each file: one short read per yearly district file, on
    any store that Spark reads."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = {path: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in paths}
    return {path: _first_line(file.getFileSystem(conf), file) for path, file in files.items()}


def _typed_lots(raw: DataFrame) -> DataFrame:
    """The registry columns by name; an empty field is null."""
    cols = []
    for c in REGISTRY_COLUMNS:
        value = F.nullif(F.col(c), F.lit("")) if c in raw.columns else F.lit(None).cast("string")
        cols.append((value.try_cast(_LOT_TYPES[c]) if c in _LOT_TYPES else value).alias(c))
    return raw.select(
        *cols,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
    )


def read_registry_lines(spark: SparkSession, headers: dict[str, str]) -> DataFrame:
    """The lines below the header of each file, as ``(source_file, line_no,
    row_seq, ...)`` and the registry columns. ``headers`` gives each path's first
    line, in which a column may be anywhere or missing. ``line_no`` counts from 1
    in each file, ``row_seq`` over all files by year, name and line.

    Files with the same header are one scan, and each file is read once. A line
    is numbered by its place in its split and by how many lines the splits
    before it have, so no line is sorted."""
    layouts: dict[str, list[str]] = {}
    for path, header in headers.items():
        layouts.setdefault(header, []).append(path)
    if not layouts:
        return empty_lots(spark, "line_no")
    scans = []
    for header, paths in layouts.items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header.split(",")])
        scans.append(_typed_lots(spark.read.schema(schema).options(header=True, escape='"').csv(paths)))
    lines = stage(reduce(DataFrame.unionByName, scans), "registry-lines")

    # One row per split of the input.
    splits = lines.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_line").alias("_first"))
    by_file = Window.partitionBy("source_file").orderBy("_block")
    in_all = Window.orderBy(F.coalesce(year_from_file("source_file"), F.lit(0)), "source_file", "_block")
    splits = splits.select("source_file", "_block", "_first", *((F.sum("_n").over(w) - F.col("_n")).alias(c) for c, w in (("_in_file", by_file), ("_in_all", in_all))))
    place = F.col("_line") - F.col("_first") + 1
    return lines.join(splits, ["source_file", "_block"]).select(
        (F.col("_in_all") + place).alias("row_seq"), (F.col("_in_file") + place).alias("line_no"), *REGISTRY_COLUMNS, "source_file"
    )


def read_lots_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Registry CSV files as lots, with ``source_file`` and a ``row_seq`` that
    numbers all lines by year, file and place in the file. A missing file is an
    error, as with any Spark read."""
    return read_registry_lines(spark, first_lines(spark, paths)).drop("line_no")


def empty_lots(spark: SparkSession, *numbers: str) -> DataFrame:
    fields = [T.StructField(c, T.LongType()) for c in ("row_seq", *numbers)]
    for c in REGISTRY_COLUMNS:
        t = _LOT_TYPES.get(c, "string")
        fields.append(T.StructField(c, {"double": T.DoubleType(), "int": T.IntegerType()}.get(t, T.StringType())))
    fields.append(T.StructField("source_file", T.StringType()))
    return spark.createDataFrame([], T.StructType(fields))


def list_registry_folder(spark: SparkSession, root: str) -> DataFrame:
    """A listing of the registry folder: file name, district, year, size and
    first line, the same shape as the ``registry_files`` table, and the path."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/dvf_*.csv")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(f.getPath(), f.getLen(), f.getModificationTime()) for f in store.globStatus(pattern) or []]
    rows = [(path.toString(), size, _first_line(store, path), datetime.fromtimestamp(time / 1000, UTC)) for path, size, time in found]
    listing = spark.createDataFrame(rows, "path string, size_bytes long, first_line string, listed_at timestamp")
    name = F.element_at(F.split("path", "/"), -1)
    return listing.select(
        name.alias("file_name"), district_code_from_file(name).alias("arr"), year_from_file(name).alias("year"), "size_bytes", "first_line", "listed_at", "path"
    )


def usable_files(listing: DataFrame) -> DataFrame:
    """Registry files over the size floor whose header names every column."""
    return listing.where(
        (F.col("size_bytes") > MIN_REGISTRY_FILE_BYTES) & header_is_complete(F.col("first_line"))
    )


def read_lots_tolerant(spark: SparkSession, root: str, arrs: Iterable[str], years: Iterable[int]) -> DataFrame:
    """Read the usable files among the wanted districts and years; absent,
    tiny or headerless files are skipped, and no usable file gives an empty
    table with the lot schema."""
    wanted = {f"dvf_{a}_{y}.csv" for a in arrs for y in years}
    usable = usable_files(list_registry_folder(spark, root)).select("path", "file_name", "first_line").collect()
    return read_registry_lines(spark, {f.path: f.first_line for f in usable if f.file_name in wanted}).drop("line_no")
