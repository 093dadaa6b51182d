"""Query jobs: ``job(spark, base_dir) -> DataFrame`` over the tables in ``base_dir``.

Each job returns the DataFrame it computes. Jobs whose result is a table that
later runs build on (clean stock, sales, scores, forms) also write it, to a new
run folder under the session's shared checkpoint folder, and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import allocation as alloc_ops
from shelfwise.operators import central_orders as order_ops
from shelfwise.operators import form as form_ops
from shelfwise.operators import history as history_ops
from shelfwise.operators import requests as request_ops
from shelfwise.operators import sales as sales_ops
from shelfwise.operators import stock as stock_ops
from shelfwise.operators import summary as summary_ops
from shelfwise.operators.priority import priority_classification as classify_scores
from shelfwise.operators.priority import priority_threshold_sweep as sweep_scores
from shelfwise.operators.scores import product_scores
from shelfwise.plans.context import Plan
from shelfwise.plans.storage import materialize, run_folder, stager
from shelfwise.plans.writers import subfolder, write_and_read, write_branch_forms, write_table
from shelfwise.sources import lookups
from shelfwise.sources import sales as sales_src
from shelfwise.sources.csv_exports import import_exports
from shelfwise.sources.stock_report import STOCK_COLUMNS
from shelfwise.sources.tables import read_table, table_path

# --- reserves, shares and allocation -------------------------------------------------------


def open_reserves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open central reserve rows and the units each keeps out of central stock."""
    return stock_ops.open_reserves(Plan(spark, base_dir).inputs.reserve_lines)


def warehouse_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, units and cost of all sales history per warehouse label."""
    return Plan(spark, base_dir).warehouse_totals


def warehouse_sales_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each non-central label's share of non-central sales cost."""
    return Plan(spark, base_dir).warehouse_shares


def branch_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each branch's share of central stock (one member's share)."""
    return Plan(spark, base_dir).branch_share


def central_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer of every central product to every branch."""
    return Plan(spark, base_dir).allocation


def allocation_oversubscription(spark: SparkSession, base_dir: str) -> DataFrame:
    """Central products offered beyond their stock."""
    return alloc_ops.allocation_oversubscription(Plan(spark, base_dir).allocation)


def share_sum_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of the rounded shares from summing to one."""
    p = Plan(spark, base_dir)
    return alloc_ops.share_sum_check(p.warehouse_shares, p.branch_share, p.locations)


def share_scenario_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers per branch under alternative whole-lot thresholds."""
    p = Plan(spark, base_dir)
    return alloc_ops.share_scenario_sweep(p.audit, p.branch_share)


def capped_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Central stock split by share, capped by each branch's need and the stock."""
    p = Plan(spark, base_dir)
    return alloc_ops.capped_allocation(p.needs, alloc_ops.central_quantities(p.audit))


# --- stock ---------------------------------------------------------------------------------


def ingest_stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed product lines of the stock exports with their warehouse; writes the table."""
    p = Plan(spark, base_dir)
    return write_and_read(spark, p.report, run_folder(spark, "stock_report"))


def clean_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock lines of listed warehouses and kept categories; writes the table.

    The plan writes the clean stock table once (it is read by several later
    steps) and this returns that written table.
    """
    return Plan(spark, base_dir).clean


def central_stock_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Central stock after deducting unshipped reserves; writes the audit table."""
    p = Plan(spark, base_dir)
    return write_and_read(spark, p.audit, run_folder(spark, "central_stock_audit"))


def branch_stock_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per branch, member stock lines plus central lines not already listed."""
    rows = Plan(spark, base_dir).stock_rows
    return rows.select(
        "branch_id", "row_pos", "warehouse", "code", "sku", "product_name", "category", "type",
        "quantity", "cogs", "is_central",
    )


def stocked_warehouse_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct warehouses in each branch's stock rows."""
    p = Plan(spark, base_dir)
    return stock_ops.stocked_warehouse_count(p.stock_rows, p.locations)


def branch_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per branch and product identity, members added together."""
    return Plan(spark, base_dir).branch_stock


def branch_stock_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per branch, product identity and member warehouse."""
    p = Plan(spark, base_dir)
    return stock_ops.branch_stock_by_warehouse(p.stock_rows, p.locations)


def warehouse_stock_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock lines, codes, units and cost per listed warehouse."""
    return stock_ops.warehouse_stock_summary(Plan(spark, base_dir).clean)


def branch_stock_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock units and cost per branch and category."""
    return stock_ops.branch_stock_by_category(Plan(spark, base_dir).branch_stock)


def central_stock_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted central stock per category with the units held back."""
    return stock_ops.central_stock_by_category(Plan(spark, base_dir).audit)


def category_filter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories the keep-list admits and near-misses it drops."""
    p = Plan(spark, base_dir)
    return stock_ops.category_filter_report(p.report, p.locations, p.inputs.category_keep)


def warehouse_filter_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every label in stock and sales with its kind."""
    p = Plan(spark, base_dir)
    return stock_ops.warehouse_filter_report(p.report, p.inputs.sale_records, p.locations)


def stock_history_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock report value against the latest month of stock history."""
    p = Plan(spark, base_dir)
    history = lookups.ingest_stock_history(p.inputs.stock_history)
    return summary_ops.stock_history_reconciliation(p.report, history)


def peak_inventory_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest month-end stock value of each branch."""
    p = Plan(spark, base_dir)
    return summary_ops.peak_inventory_value(p.inputs.stock_history, p.locations)


def stock_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each warehouse's stock of a barcode has been lying there."""
    i = Plan(spark, base_dir).inputs
    history = stager(spark, "stock_age")(lookups.ingest_stock_history(i.stock_history))
    return history_ops.stock_age(history, i.sale_records)


def lost_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units each branch failed to sell because it had run out of a barcode."""
    p = Plan(spark, base_dir)
    history = stager(spark, "lost_sales")(lookups.ingest_stock_history(p.inputs.stock_history))
    return history_ops.lost_sales(history, p.inputs.sale_records, p.locations)


# --- the form --------------------------------------------------------------------------------


def replenishment_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every branch's order form.

    Writes the central stock audit, the form lines table and one headed CSV
    form per branch (lines in form order, display headers), and returns the
    form lines.
    """
    p = Plan(spark, base_dir)
    root = run_folder(spark, "replenishment_forms")
    write_table(p.audit, subfolder(root, "central_stock_audit"))
    numbered = p.numbered.select(*form_ops.FORM_COLUMNS, "line_no")
    lines = write_and_read(spark, numbered, subfolder(root, "form_lines"))
    write_branch_forms(lines, subfolder(root, "forms"))
    return lines.select(*form_ops.FORM_COLUMNS)


def forms_from_exports(spark: SparkSession, exports: str, base_dir: str) -> DataFrame:
    """Every branch's order form from the CSV exports in ``exports``.

    The exports are read once into typed tables in a run folder. Locations and
    kept categories, which the chain doesn't export, come from ``base_dir``.
    """
    tables = import_exports(spark, exports, run_folder(spark, "imported_exports"))
    for name in ("locations", "category_keep"):
        write_table(read_table(spark, base_dir, name), table_path(tables, name))
    return replenishment_forms(spark, tables)


def form_line_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line numbers of each branch's form in listing order."""
    return form_ops.form_line_order(Plan(spark, base_dir).numbered)


def excluded_form_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form lines removed because their code is delisted."""
    p = Plan(spark, base_dir)
    return form_ops.excluded_form_lines(p.branch_stock, p.delisted)


def form_line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines on each branch's form."""
    p = Plan(spark, base_dir)
    return form_ops.form_line_count(p.listed_stock, p.branches)


def stockout_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form lines that sell but have no stock in the branch."""
    return form_ops.stockout_lines(Plan(spark, base_dir).detail)


def days_of_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days each branch's stock of a product lasts at its average sales."""
    return form_ops.days_of_supply(Plan(spark, base_dir).detail)


def lookup_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per branch, form lines lacking scores, box size, sales or an offer."""
    p = Plan(spark, base_dir)
    return form_ops.lookup_coverage(p.detail, p.branches)


def unclassified_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form lines whose priority came from the fallback rule."""
    return form_ops.unclassified_products(Plan(spark, base_dir).numbered)


# --- requests and summaries -----------------------------------------------------------------


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current requests checked against availability on the forms."""
    p = Plan(spark, base_dir)
    return request_ops.validate_requests(p.current_requests, p.availability)


def apply_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form lines with accepted requests added to stock."""
    return Plan(spark, base_dir).applied


def priority_mix_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of stock units per priority class, beside the target mix."""
    p = Plan(spark, base_dir)
    return summary_ops.priority_mix(p.detail, "stock_qty", p.locations)


def priority_mix_projected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of units per priority class after accepted requests."""
    p = Plan(spark, base_dir)
    return summary_ops.priority_mix(p.applied_per_code, "updated_qty", p.locations)


def projected_stock_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock value after requests at the branch's average unit cost."""
    return Plan(spark, base_dir).projected


def capacity_rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each branch's minimum stock value from the first matching rule."""
    return Plan(spark, base_dir).capacity_rule


def capacity_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capacity band of each branch and the value it may add."""
    return Plan(spark, base_dir).capacity_band


def branch_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and file name of each branch's form."""
    return summary_ops.branch_labels(Plan(spark, base_dir).locations)


def branch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summary row per branch."""
    p = Plan(spark, base_dir)
    return p.summary(p.totals)


# --- central orders ---------------------------------------------------------------------------


def central_shipping_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """What central ships for each accepted request, first come, first served."""
    p = Plan(spark, base_dir)
    validated = request_ops.validate_requests(p.current_requests, p.availability)
    return order_ops.shipping_list(validated, alloc_ops.central_quantities(p.audit), stager(spark, "shipping_list"))


def central_purchase_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products the chain must buy to cover an average month of sales."""
    p = Plan(spark, base_dir)
    return order_ops.purchase_plan(p.listed_stock, p.avg_sales, alloc_ops.central_quantities(p.audit), p.boxes)


def stock_outlook(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each branch runs out of each product within a year if the chain buys nothing new."""
    from shelfwise.operators.outlook import stock_outlook as run

    p = Plan(spark, base_dir)
    return run(p.detail, p.branch_share, alloc_ops.central_quantities(p.audit))


def top_up_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders that bring each branch's stock value up to its capacity."""
    p = Plan(spark, base_dir)
    return order_ops.top_up_orders(p.numbered, p.capacity_rule, stager(spark, "top_up_orders"))


# --- priority ---------------------------------------------------------------------------------


def priority_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """A-D priority of every scored product."""
    return classify_scores(Plan(spark, base_dir).scores)


def product_scores_from_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """ABC, XYZ and days of sales of every sold product, from sales and stock."""
    p = Plan(spark, base_dir)
    return product_scores(sales_src.ingest_sales(p.inputs.sale_records), p.report, stager(spark, "product_scores"))


def priority_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per priority under alternative limits."""
    return sweep_scores(Plan(spark, base_dir).scores)


# --- ingest -----------------------------------------------------------------------------------


def ingest_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales table partitioned by year and month, plus a quarantine table."""
    p = Plan(spark, base_dir)
    root = run_folder(spark, "sales")
    classified = sales_src.classify_lines(p.inputs.sale_records)
    write_table(sales_src.quarantined_sales(classified), subfolder(root, "quarantine"))
    usable = sales_src.usable_sales(classified)
    return write_and_read(spark, usable, subfolder(root, "sales"), ["year", "month"])


def ingest_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores table (one row per unambiguous code) and the rejected codes."""
    p = Plan(spark, base_dir)
    root = run_folder(spark, "evaluation")
    write_table(lookups.evaluation_rejects(p.inputs.evaluation_scores), subfolder(root, "rejects"))
    return write_and_read(spark, p.scores, subfolder(root, "scores"))


def ingest_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """One lookup row per code; codes with several pack sizes are reported."""
    p = Plan(spark, base_dir)
    root = run_folder(spark, "lookups")
    write_table(lookups.multi_pack_codes(p.inputs.pack_sizes), subfolder(root, "multi_pack_codes"))
    merged = lookups.ingest_lookups(p.inputs.pack_sizes, p.inputs.delisted_codes, p.inputs.reserve_lines)
    return write_and_read(spark, merged, subfolder(root, "lookups"))


def ingest_stock_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end stock values per month, warehouse and barcode, partitioned by month."""
    p = Plan(spark, base_dir)
    hist = lookups.ingest_stock_history(p.inputs.stock_history)
    return write_and_read(spark, hist, run_folder(spark, "stock_history"), ["month_start"])


def duplicate_lookup_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup keys on several rows that would multiply form lines."""
    i = Plan(spark, base_dir).inputs
    return lookups.duplicate_lookup_keys(i.evaluation_scores, i.pack_sizes, i.reserve_lines)


def normalize_barcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw barcode in the inputs with its normalised form."""
    from shelfwise.operators.quality import normalize_barcodes as run

    i = Plan(spark, base_dir).inputs
    return run(i.sale_records, i.stock_lines, i.stock_history, i.reserve_lines)


# --- sales reports ----------------------------------------------------------------------------


def sales_rollup_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales per branch and product."""
    return sales_ops.sales_rollup_daily(Plan(spark, base_dir).branch_lines)


def sales_rollup_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per branch and product."""
    return Plan(spark, base_dir).monthly


def avg_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average monthly sales per branch and product over months with sales."""
    return Plan(spark, base_dir).avg_sales


def monthly_sales_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales totals per branch."""
    return sales_ops.monthly_sales_by_branch(Plan(spark, base_dir).branch_lines)


def sales_yoy_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly branch sales cost against the same month a year before."""
    monthly = sales_ops.monthly_sales_by_branch(Plan(spark, base_dir).branch_lines)
    return sales_ops.sales_yoy_growth(monthly)


def returns_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly returns per branch and the return rate."""
    return sales_ops.returns_by_branch(Plan(spark, base_dir).branch_lines)


def late_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-arriving sales lines per sale month."""
    return sales_ops.late_sales_report(Plan(spark, base_dir).inputs.sale_records)


def repeated_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales line ids exported more than once."""
    return sales_ops.repeated_sales_lines(Plan(spark, base_dir).inputs.sale_records)


def unlisted_warehouse_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales of warehouses that belong to no branch."""
    p = Plan(spark, base_dir)
    return sales_ops.unlisted_warehouse_sales(p.warehouse_totals, p.warehouse_shares, p.locations)


def top_sellers_per_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each branch's ten best sellers over the last 90 days."""
    p = Plan(spark, base_dir)
    return sales_ops.top_sellers_per_branch(p.inputs.sale_records, p.locations)


def category_sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per product category across the chain."""
    p = Plan(spark, base_dir)
    return sales_ops.category_sales_by_month(p.inputs.sale_records, p.report)


def dead_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stocked products a branch has not sold in the last 180 days."""
    from shelfwise.operators.quality import dead_stock as run

    p = Plan(spark, base_dir)
    return run(p.branch_stock, p.inputs.sale_records, p.locations)


# --- groups, estimates and learned reports -----------------------------------------------------


def identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes linked through shared barcodes, with their group."""
    from shelfwise.operators.identity import identity_groups as run

    p = Plan(spark, base_dir)
    return run(p.report, p.inputs.sale_records, stage=stager(spark, "identity_groups"))


def similar_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of product names that differ only slightly."""
    from shelfwise.operators.similar_names import similar_names as run

    return run(Plan(spark, base_dir).report, stager(spark, "similar_names"))


def approx_distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct products sold per branch and month."""
    from shelfwise.operators.approx import approx_distinct_products as run

    return run(Plan(spark, base_dir).branch_lines)


def approx_line_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of sale line cost per branch."""
    from shelfwise.operators.approx import approx_line_value_quantiles as run

    return run(Plan(spark, base_dir).branch_lines)


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chain's twenty best-selling products by units."""
    from shelfwise.operators.approx import top_products

    return top_products(Plan(spark, base_dir).inputs.sale_records, 20)


def abc_class_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit classes learned from sales for held-out and unscored form products."""
    from shelfwise.operators.learning import abc_class_imputation as run
    from shelfwise.operators.learning import product_features

    p = Plan(spark, base_dir)
    features = materialize(spark, product_features(p.inputs.sale_records, p.clean), "abc_features")
    unscored = p.detail.where(~F.col("has_scores")).select("code")
    return run(p.scores, features, unscored)


def demand_forecast_next_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's unit sales per branch and product."""
    from shelfwise.operators.learning import demand_forecast_next_month as run

    return run(Plan(spark, base_dir).monthly)


def new_product_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units each branch would sell of products it has never sold.

    A tenth of the pairs is held out to measure the error by: those whose code
    ends in the last digit of the branch's number in the order of ids.
    """
    from shelfwise.operators.factors import new_product_demand as run

    p = Plan(spark, base_dir)
    branches = sorted(r.branch_id for r in p.branches.collect())
    held_out = lambda code, number: F.substring(code, -1, 1) == (number % 10).cast("string")
    return run(p.monthly, branches, held_out, stager(spark, "new_product_demand"))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast error per branch on the held-out last month of sales history."""
    from shelfwise.operators.learning import forecast_backtest as run

    return run(Plan(spark, base_dir).monthly)


def sales_anomaly_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines with unusual quantity or unit cost for their branch and product."""
    from shelfwise.operators.planning import sales_anomaly_lines as run

    return run(Plan(spark, base_dir).branch_lines)


def inter_branch_transfer_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested moves of surplus stock to branches lacking the product."""
    from shelfwise.operators.planning import inter_branch_transfer_candidates as run

    return run(Plan(spark, base_dir).detail)


# --- incremental and merged loads -------------------------------------------------------------


def incremental_sales_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales loaded batch by batch in arrival order (one batch per arrival quarter)."""
    from shelfwise.sources.incremental import IncrementalSalesLoader, arrival_quarters

    p = Plan(spark, base_dir)
    loader = IncrementalSalesLoader(spark, run_folder(spark, "incremental_sales"))
    for batch, in_batch in arrival_quarters(p.inputs.sale_records):
        loader.load_batch(batch, p.inputs.sale_records.where(in_batch))
    return loader.table()


def upsert_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current request table, with all entries merged into it."""
    from shelfwise.sources.request_table import RequestTable

    table = RequestTable(spark, run_folder(spark, "requests"))
    table.merge(Plan(spark, base_dir).inputs.order_requests)
    return table.current()
