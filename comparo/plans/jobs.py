"""Jobs that publish results: the market-analysis tables, the scored-listing
export and the listing ingest into a store.

Each writes only under the output paths it is given.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from comparo.config import ANALYSIS, REGISTRY_COLUMNS, SCORING
from comparo.functions.staging import new_path, shared_folder, stage
from comparo.operators import cleaning, documents, ingest, market, scoring, streets, watch
from comparo.plans import economics
from comparo.sources.id_partitions import PARTITION, that_may_hold, write_partitioned
from comparo.sources.registry import header_is_complete, list_registry_folder, read_registry_lines
from comparo.sources.tables import read_listing_store, read_lots, read_table
from comparo.sources.writers import append_listings, export_scored, read_report, write_documents, write_report, write_sales, write_table


def run_market_analysis(spark: SparkSession, root: str, out: str) -> None:
    """Clean the lots once per profile, write both sales tables in date
    order, the cleaning quarantine, and the district report tables as CSV."""
    base = out.rstrip("/")
    lots = read_lots(spark, root)
    analysis = cleaning.clean_sales(lots, ANALYSIS)
    write_sales(analysis, f"{base}/sales_analysis")
    write_sales(cleaning.clean_sales(lots, SCORING), f"{base}/sales_scoring")
    write_table(cleaning.cleaning_quarantine(lots, ANALYSIS), f"{base}/quarantine")
    # Later reports read the written sales table instead of cleaning again.
    sales = spark.read.parquet(f"{base}/sales_analysis")
    districts = read_table(spark, root, "districts")
    write_report(market.market_summary(sales), f"{base}/summary_overall")
    write_report(market.bucket_summary(sales, districts), f"{base}/summary_by_bucket")
    write_report(market.district_comparison(sales, districts), f"{base}/district_comparison")
    write_report(market.subject_band_comparison(sales, districts), f"{base}/subject_band")
    write_report(market.wide_band_comparison(sales, districts), f"{base}/wide_band")
    write_report(market.bucket_median_matrix(sales, districts), f"{base}/bucket_medians")
    write_report(market.bucket_count_matrix(sales, districts), f"{base}/bucket_counts")


def publish_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the market, street and cost reports as CSV, one folder each under
    ``out`` (or else a new path in the shared folder), and return
    ``(report, n_rows, columns)`` as read back from the files. A second run
    replaces the reports."""
    base = (out or new_path(spark, "reports")).rstrip("/")
    sales = stage(cleaning.clean_sales(read_lots(spark, root), ANALYSIS), "report-sales")
    districts = read_table(spark, root, "districts")
    clusters = read_table(spark, root, "street_clusters")
    reports = {
        "market_summary": market.market_summary(sales),
        "bucket_summary": market.bucket_summary(sales, districts),
        "district_comparison": market.district_comparison(sales, districts),
        "subject_band_comparison": market.subject_band_comparison(sales, districts),
        "wide_band_comparison": market.wide_band_comparison(sales, districts),
        "bucket_median_matrix": market.bucket_median_matrix(sales, districts),
        "bucket_count_matrix": market.bucket_count_matrix(sales, districts),
        "cluster_summary": streets.cluster_summary(sales, clusters),
        "sale_street_clusters": streets.sale_street_clusters(sales, clusters),
        "acquisition_costs": economics.acquisition_costs(spark, root),
        "carrying_costs": economics.carrying_costs(spark, root),
        "rental_yields": economics.rental_yields(spark, root),
        "exit_returns": economics.exit_returns(spark, root),
        "break_even_growth": economics.break_even_growth(spark, root),
        "buy_vs_rent": economics.buy_vs_rent(spark, root),
    }
    written = []
    for name, report in reports.items():
        write_report(report, f"{base}/{name}")
        back = read_report(spark, f"{base}/{name}")
        columns = F.array(*[F.lit(c) for c in back.columns])
        written.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows", columns.alias("columns")))
    return reduce(DataFrame.unionByName, written)


def run_registry_landing(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Land the yearly district CSV files of ``folder`` as one table,
    ``{out}/lots``, and return it: one row per line, with its file and number.
    Files that lack a registry column give no rows; ``{out}/skipped_files``
    names them with their first line. A second run replaces both tables."""
    listing = stage(list_registry_folder(spark, folder), "registry-listing")
    complete = F.coalesce(header_is_complete(F.col("first_line")), F.lit(False))
    write_table(listing.where(~complete).select("file_name", "size_bytes", "first_line"), f"{out}/skipped_files")
    headers = {f.path: f.first_line for f in listing.where(complete).select("path", "first_line").collect()}
    lines = read_registry_lines(spark, headers).withColumnRenamed("source_file", "file_name")
    write_table(lines.select("file_name", "line_no", *REGISTRY_COLUMNS), f"{out}/lots")
    return spark.read.parquet(f"{out}/lots")


def run_scoring_export(spark: SparkSession, root: str, out: str, as_of=None) -> None:
    """Score every stored listing and write the documents and the manifest."""
    listings = read_listing_store(spark, root)
    sales = cleaning.clean_sales(read_lots(spark, root), SCORING)
    scored = scoring.scored_listings(listings, sales)
    export_scored(scoring.export_columns(scored), scoring.scored_manifest(listings, sales, as_of), out)


def run_ingest_and_rescore(spark: SparkSession, candidate_files: DataFrame, sales: DataFrame, store_path: str, out: str, dry_run: bool = False) -> DataFrame:
    """Append accepted uploads to the store at ``store_path``, value the whole
    store anew and write it to ``{out}/listings`` as JSON documents that keep
    every member. Unreadable files are set aside in ``{out}/quarantine``.

    Returns the valued rows, each with its ``origin``. A second run adds nothing;
    a dry run writes nothing and returns what a run would."""
    store = spark.read.option("mergeSchema", True).parquet(store_path).drop(PARTITION)
    if dry_run:
        return watch.ingest_and_rescore(candidate_files, store, sales)
    run_ingest(spark, candidate_files, store_path, f"{out}/quarantine", shared_folder(spark))
    store = spark.read.option("mergeSchema", True).parquet(store_path).drop(PARTITION)
    # District and band figures both come from the levels, whose quantiles read the prices twice.
    prices = stage(sales.select("arr", "surface", "eur_per_m2"), "rescore-prices")
    levels = stage(scoring.benchmark_levels(prices), "rescore-levels")
    scored = stage(scoring.with_scores(scoring.attach_levels(store, levels)), "rescored")
    write_documents(documents.scored_documents(scored, store.columns), f"{out}/listings")
    file_name = F.col("file_name") if "file_name" in store.columns else F.lit(None).cast("string")
    return scored.select(
        F.when(file_name.isNull(), "stored").otherwise("added").alias("origin"), F.coalesce(file_name, F.lit("")).alias("file_name"),
        F.col("batch_id").cast("long").alias("batch_id"), F.col("pos").cast("int").alias("pos"), "id", "arr", *watch.RESCORED_COLUMNS,
    )


def ingest_and_rescore(spark: SparkSession, root: str) -> DataFrame:
    """The job on a copy of the given store, which itself stays as it is."""
    store_path = new_path(spark, "listing-store")
    write_partitioned(read_listing_store(spark, root), store_path)
    sales = cleaning.clean_sales(read_lots(spark, root), SCORING)
    return run_ingest_and_rescore(spark, read_table(spark, root, "candidate_files"), sales, store_path, new_path(spark, "rescored"))


def uploaded_listing_documents(spark: SparkSession, root: str) -> DataFrame:
    """The uploaded listings' documents, written as JSON Lines and returned with
    what they hold."""
    sales = cleaning.clean_sales(read_lots(spark, root), SCORING)
    found = stage(documents.uploaded_listing_documents(read_table(spark, root, "candidate_files"), sales), "uploaded-documents")
    write_documents(found, new_path(spark, "documents"))
    return found


@dataclass(frozen=True)
class IngestResult:
    candidates: int
    added: int
    quarantined: int


def run_ingest(
    spark: SparkSession,
    candidate_files: DataFrame,
    store_path: str,
    quarantine_path: str,
    staging_root: str,
    dry_run: bool = False,
) -> IngestResult:
    """Validate uploads against the store at ``store_path``, quarantine
    unreadable files and append the new rows. A dry run writes nothing; a
    rerun after a stop finds its earlier additions in the store and the
    quarantine and adds nothing twice. Of a store in partitions by id, only those
    that the uploads touch are read."""
    store = spark.read.option("mergeSchema", True).parquet(store_path)
    validated = ingest.with_validation(ingest.candidate_elements(candidate_files))
    labelled = ingest.label_candidates(validated, that_may_hold(store, validated.where("reject_reason IS NULL")))
    delta = ingest.store_rows(labelled, store.drop(PARTITION))
    bad = ingest.quarantined_files(candidate_files)
    n_bad = bad.count()
    if not dry_run and n_bad:
        try:
            known = spark.read.parquet(quarantine_path).select("file_name")
        except AnalysisException:  # the first quarantined file
            known = bad.select("file_name").limit(0)
        write_table(stage(bad.join(known, "file_name", "left_anti")), quarantine_path, mode="append")
    added = append_listings(delta, store_path, staging_root, dry_run=dry_run, partitioned=PARTITION in store.columns)
    return IngestResult(int(validated.count()), added, int(n_bad))
