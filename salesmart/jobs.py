"""Named jobs: each reads the raw tables of one load from a folder and runs.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per raw input (``order_lines.parquet``, ``landing_files.parquet``
and so on), and returns a DataFrame.  Jobs that write (bronze, gold, the
warehouse) write under a fresh folder of the session's shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import rows as row_ops
from salesmart.plans import (
    approx, arrivals, bronze, cube, identity, pipeline, publish, quality, recommend, reports, star,
    star_queries, trends,
)
from salesmart.session import new_work_dir
from salesmart.sources import landing
from salesmart.sources.lake import read_lake_table, schema_rows, write_lake_table
from salesmart.sources.tables import TABLE_NAMES, read_table
from salesmart.sources.warehouse import Warehouse


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


# -- sales reports --------------------------------------------------------------


def quarterly_sales_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sales per order year, quarter, region and category."""
    return reports.quarterly_sales_by_region_category(_lines(spark, tables_dir))


def monthly_sales_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, sales and profit per order month and market."""
    return reports.monthly_sales_by_market(_lines(spark, tables_dir))


def profit_by_subcategory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit and margin per category and sub-category."""
    return reports.profit_by_subcategory(_lines(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest sales."""
    return reports.top_customers(_lines(spark, tables_dir), k=10)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three products with most units sold in each category."""
    return reports.top_products_per_category(_lines(spark, tables_dir), k=3)


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency (as of 2015-01-01), frequency and monetary value per customer."""
    return reports.customer_rfm(_lines(spark, tables_dir), as_of="2015-01-01")


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per first-order month and their activity in later months."""
    return reports.cohort_retention(_lines(spark, tables_dir))


def running_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales with the running year-to-date total."""
    return reports.running_daily_sales(_lines(spark, tables_dir))


def yoy_growth_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's yearly sales against the year before."""
    return reports.yoy_growth_by_region(_lines(spark, tables_dir))


def discount_band_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, profit and loss-making lines per discount band."""
    return reports.discount_band_profit(_lines(spark, tables_dir))


def shipping_cost_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipping cost against sales per ship mode and order priority."""
    return reports.shipping_cost_by_mode(_lines(spark, tables_dir))


def order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order with its customer, date, size and value."""
    return reports.order_summary(_lines(spark, tables_dir))


def weekend_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend against weekday sales per order year."""
    return reports.weekend_sales(_lines(spark, tables_dir))


def segment_mix_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, customers and sales per segment."""
    return reports.segment_mix_by_country(_lines(spark, tables_dir))


def loss_making_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose total profit is negative."""
    return reports.loss_making_products(_lines(spark, tables_dir))


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return reports.product_pair_counts(_lines(spark, tables_dir), min_orders=3)


def pareto_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best sellers that together make 80% of sales."""
    return reports.pareto_products(_lines(spark, tables_dir), share=0.8)


def median_order_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact median order value per market."""
    return reports.median_order_value(_lines(spark, tables_dir))


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have one line, two lines and so on."""
    return reports.basket_size_histogram(_lines(spark, tables_dir))


def daily_sales_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sales for every day of 2011-2014, empty days as zero."""
    return reports.daily_sales_calendar(_lines(spark, tables_dir), "2011-01-01", "2014-12-31")


def customer_first_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's first order and the wait until the next one."""
    return reports.customer_first_orders(_lines(spark, tables_dir))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's names and segments with the days they held."""
    return trends.customer_history(_lines(spark, tables_dir))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subtotal over the time, place and product hierarchies."""
    return cube.sales_cube(_lines(spark, tables_dir))


def sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales of 2015 per market and sub-category, from the four years before."""
    return trends.sales_forecast(_lines(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every customer that they have not bought."""
    return recommend.product_recommendations(_lines(spark, tables_dir), count=10)


def category_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its year's sales."""
    return reports.category_share_by_year(_lines(spark, tables_dir))


def sales_by_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by the segment the merged customer dimension assigns."""
    return star.sales_by_customer_segment(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "known_customers")
    )


# -- star schema ----------------------------------------------------------------

AS_OF = "2025-12-31"


def dim_date_covering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar over the whole years the order dates cover."""
    return star.dim_date_covering(_lines(spark, tables_dir))


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension of one load (created on 2025-12-31)."""
    return star.dim_customer(_lines(spark, tables_dir), as_of=AS_OF)


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension of one load."""
    return star.dim_product(_lines(spark, tables_dir))


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension of one load, with stable 60-bit keys."""
    return star.dim_location(_lines(spark, tables_dir))


def dim_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order dimension of one load."""
    return star.dim_order(_lines(spark, tables_dir))


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line as a fact row."""
    return _replaced(star.fact_sales(_lines(spark, tables_dir)), "fact_sales")


def _replaced(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a lake table's next version and return the table as stored.

    Readers see the old version until the new one is whole, so a failed write leaves
    the old table readable.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    write_lake_table(df, path)
    return read_lake_table(df.sparkSession, path)


def merge_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This load's customers merged into the stored customer dimension."""
    merged = star.merge_customers(
        read_table(spark, tables_dir, "known_customers"), _lines(spark, tables_dir), AS_OF
    )
    return _replaced(merged, "dim_customer")


def merge_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This load's products merged into the stored product dimension."""
    merged = star.merge_products(
        read_table(spark, tables_dir, "known_products"), _lines(spark, tables_dir)
    )
    return _replaced(merged, "dim_product")


def merge_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This load's orders merged into the stored order dimension."""
    merged = star.merge_orders(
        read_table(spark, tables_dir, "known_orders"), _lines(spark, tables_dir)
    )
    return _replaced(merged, "dim_order")


def merge_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This load's locations merged into the stored location dimension."""
    merged = star.merge_locations(
        read_table(spark, tables_dir, "known_locations"), _lines(spark, tables_dir)
    )
    return _replaced(merged, "dim_location")


# -- row operators ----------------------------------------------------------------


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the eight raw tables."""
    return row_ops.row_counts({t: read_table(spark, tables_dir, t) for t in TABLE_NAMES})


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer_id, customer_name, segment) combinations of the lines."""
    return row_ops.distinct_rows(_lines(spark, tables_dir))


def preview_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five lines by file name, then every other column."""
    lines = _lines(spark, tables_dir)
    cols = ["file_name"] + [c for c in lines.columns if c != "file_name"]
    return row_ops.preview(lines, 5, cols)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines with missing measures filled with zero."""
    return row_ops.coerce_numeric(_lines(spark, tables_dir))


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines numbered into batches of 200."""
    return row_ops.assign_batches(_lines(spark, tables_dir), 200)


def sampled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of the lines."""
    return row_ops.sample_rows(_lines(spark, tables_dir), 0.01, seed=42)


def stamp_load_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines stamped with the job's start time, to the second."""
    return row_ops.stamp_load_time(_lines(spark, tables_dir))


# -- data quality and feed arrival ----------------------------------------------------


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that occur more than once, with their copy counts."""
    return quality.duplicate_lines(_lines(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that repeat the content of a file written earlier."""
    return quality.redelivered_files(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "landing_files")
    )


def conflicting_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys whose lines disagree on attributes."""
    return quality.conflicting_attributes(_lines(spark, tables_dir))


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose keys have no stored dimension member, per dimension."""
    return quality.orphan_fact_keys(
        _lines(spark, tables_dir),
        *[read_table(spark, tables_dir, t) for t in (
            "known_customers", "known_products", "known_orders", "known_locations")],
    )


def calendar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per order year and whether the 2011-2015 calendar covers it."""
    return quality.calendar_coverage(_lines(spark, tables_dir))


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL values per column of the landing rows."""
    return quality.column_null_counts(_lines(spark, tables_dir))


def unparsed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-date texts that name no real day."""
    return quality.unparsed_dates(_lines(spark, tables_dir))


def segment_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose lines show segments their stored rows lack."""
    return quality.segment_drift(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "known_customers")
    )


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids linked by name and location into probable persons."""
    return identity.customer_identity_groups(_lines(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that landed over an hour after they were sent."""
    return arrivals.late_files(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "landing_files"), 3600
    )


def batch_arrival_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows, send time and last landing per feed batch."""
    return arrivals.batch_arrival_stats(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "landing_files")
    )


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files sent, files late and the worst lag per sending day."""
    return arrivals.arrival_lag(
        _lines(spark, tables_dir), read_table(spark, tables_dir, "landing_files"), 3600
    )


# -- approximate aggregates --------------------------------------------------------------


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per order month."""
    return approx.approx_distinct_customers(_lines(spark, tables_dir))


def approx_sales_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated sales percentiles per category."""
    return approx.approx_sales_quantiles(_lines(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty products on most order lines."""
    return approx.approx_top_products(_lines(spark, tables_dir), 20)


# -- landing checks, ingest, star build, publishing --------------------------------------


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing header name mapped to its column name, with clashes flagged."""
    return bronze.normalize_columns(read_table(spark, tables_dir, "landing_files"))


def landing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file accepted or rejected by its header."""
    return bronze.landing_validation(read_table(spark, tables_dir, "landing_files"))


def bad_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines split into bronze and a quarantine; counts per file and reason."""
    work = new_work_dir(spark, "triage")
    result = bronze.triage(
        _lines(spark, tables_dir),
        read_table(spark, tables_dir, "landing_files"),
        f"{work}/bronze",
        f"{work}/quarantine",
    )
    return result.counts


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines typed and written as bronze, read back."""
    written = bronze.ingest(_lines(spark, tables_dir), f"{new_work_dir(spark, 'ingest')}/bronze")
    if written is None:
        return bronze.to_bronze(_lines(spark, tables_dir)).limit(0)
    return written


def bronze_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written bronze table's columns and types, read back."""
    path = f"{new_work_dir(spark, 'ingest')}/bronze"
    if bronze.ingest(_lines(spark, tables_dir), path) is None:
        return schema_rows(spark, bronze.to_bronze(_lines(spark, tables_dir)).schema)
    return bronze.bronze_schema(spark, path)


def stored_dimensions(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "dim_customer": read_table(spark, tables_dir, "known_customers"),
        "dim_product": read_table(spark, tables_dir, "known_products"),
        "dim_order": read_table(spark, tables_dir, "known_orders"),
        "dim_location": read_table(spark, tables_dir, "known_locations"),
    }


def star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold star built from the lines and the stored dimensions; row counts."""
    lines = bronze.to_bronze(_lines(spark, tables_dir))
    built = publish.build_star(
        lines,
        f"{new_work_dir(spark, 'star')}/gold",
        stored=stored_dimensions(spark, tables_dir),
        as_of=AS_OF,
    )
    return built.counts


def warehouse_with_ledger(spark: SparkSession, tables_dir: str) -> Warehouse:
    warehouse = Warehouse("parquet", f"{new_work_dir(spark, 'warehouse')}")
    warehouse.seed_ledger(read_table(spark, tables_dir, "loaded_batches"))
    return warehouse


def publish_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star published to a Parquet warehouse whose ledger holds loaded_batches."""
    lines = bronze.to_bronze(_lines(spark, tables_dir))
    built = publish.build_star(
        lines,
        f"{new_work_dir(spark, 'star')}/gold",
        stored=stored_dimensions(spark, tables_dir),
        as_of=AS_OF,
    )
    tables = {name: built.table(spark, name) for name in publish.GOLD_TABLES}
    return publish.publish_star(spark, tables, warehouse_with_ledger(spark, tables_dir))


def end_to_end_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check, ingest, star build and publish in order; every table written."""
    return pipeline.run_load(
        spark,
        _lines(spark, tables_dir),
        read_table(spark, tables_dir, "landing_files"),
        new_work_dir(spark, "load"),
        warehouse_with_ledger(spark, tables_dir),
        stored=stored_dimensions(spark, tables_dir),
        as_of=AS_OF,
    )


def append_new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the fact rows of batches the warehouse has not loaded yet, and return them."""
    warehouse = warehouse_with_ledger(spark, tables_dir)
    fresh = publish.new_fact_batches(
        star.fact_sales(_lines(spark, tables_dir)), warehouse.ledger(spark)
    )
    spread = F.when(F.col("batch_id").isNull(), F.xxhash64(*fresh.columns))
    warehouse.write(fresh.repartition("batch_id", spread), "FACT_SALES", "append")
    return warehouse.read(spark, "FACT_SALES")


def csv_batch_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines exported as landing CSV files of 200 rows, read back."""
    from salesmart.schema import ORDER_LINE_COLUMNS

    folder = f"{new_work_dir(spark, 'export')}/landing"
    landing.export_landing_csv(row_ops.assign_batches(_lines(spark, tables_dir), 200), folder, 200)
    return landing.read_landing_csv(spark, folder, ORDER_LINE_COLUMNS)


# -- queries over the star ---------------------------------------------------------------


def _merged_star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The star as a build over these tables makes it, as lazy DataFrames."""
    lines = _lines(spark, tables_dir)
    stored = stored_dimensions(spark, tables_dir)
    tables = {
        name: star.merge_dimension(stored[name], lines, dim, AS_OF)
        for name, dim in star.DIMENSIONS.items()
    }
    tables["fact_sales"] = star.fact_sales(lines)
    return tables


def star_sales_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sales per year, quarter, region and category through the star join:
    region and category as the merged location and product dimensions give them."""
    tables = _merged_star(spark, tables_dir)
    return star_queries.star_sales_by_region_category(
        tables["fact_sales"],
        star.dim_date_covering(_lines(spark, tables_dir)),
        tables["dim_product"],
        tables["dim_location"],
    )


def star_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dimension of the built star: unresolved fact rows and repeated keys."""
    tables = _merged_star(spark, tables_dir)
    tables["dim_date"] = star.dim_date(spark)
    return star_queries.star_integrity(tables.pop("fact_sales"), tables)


def sales_wide_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact joined with all five dimensions, written as one flat table and read back."""
    tables = _merged_star(spark, tables_dir)
    tables["dim_date"] = star.dim_date(spark)
    path = f"{new_work_dir(spark, 'wide')}/sales_wide"
    write_lake_table(star_queries.sales_wide_table(tables.pop("fact_sales"), tables), path)
    return read_lake_table(spark, path)


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing rows kept out of bronze, each with the first reason that applies."""
    work = new_work_dir(spark, "triage")
    result = bronze.triage(
        _lines(spark, tables_dir),
        read_table(spark, tables_dir, "landing_files"),
        f"{work}/bronze",
        f"{work}/quarantine",
    )
    return bronze.quarantined(spark, result.quarantine_path)


def stored_attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose stored dimension row disagrees with the attributes the lines give."""
    return star_queries.stored_attribute_drift(
        _lines(spark, tables_dir), stored_dimensions(spark, tables_dir)
    )
