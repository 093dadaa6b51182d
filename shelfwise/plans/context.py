"""The replenishment plan over one input folder, built lazily step by step.

``Plan`` wires the operators together once; a job asks for the frames it
needs and Spark plans only those. Three frames are materialised when first
used, because several branches of the plan read them: the clean stock lines
(read by the central audit, the member lines and the first positions), the
sales summary per warehouse, code and month (read by the share totals and the
branch roll-up) and the form detail (read by the form, its line numbers,
request checks and the summaries). They are written once as tables under the session's shared
checkpoint folder and read back, which also cuts their lineage. The size checks of the configuration tables
are the only other actions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import allocation, form, locations as loc, requests, sales, stock, summary
from shelfwise.plans.storage import materialize, stager
from shelfwise.settings import PriorityLimits
from shelfwise.sources import lookups
from shelfwise.sources.requests import current_requests
from shelfwise.sources.stock_report import ingest_stock_report
from shelfwise.sources.tables import Inputs


class Plan:
    """``sales_before``: plan with the sales lines that arrived before this time only (a timestamp with its zone)."""

    def __init__(
        self, spark: SparkSession, base_dir: str, limits: PriorityLimits = PriorityLimits(), sales_before: str | None = None
    ):
        self.spark = spark
        self.inputs = Inputs(spark, base_dir, sales_before)
        self.limits = limits

    # configuration -------------------------------------------------------------
    @cached_property
    def locations(self) -> DataFrame:
        return self.inputs.locations

    @cached_property
    def branches(self) -> DataFrame:
        return loc.branches(self.locations)

    # stock ----------------------------------------------------------------------
    @cached_property
    def report(self) -> DataFrame:
        return ingest_stock_report(self.inputs.stock_lines)

    @cached_property
    def clean(self) -> DataFrame:
        clean = stock.clean_stock(self.report, self.locations, self.inputs.category_keep)
        return materialize(self.spark, clean, "plan/clean_stock")

    @cached_property
    def audit(self) -> DataFrame:
        return stock.central_stock_audit(self.clean, self.locations, self.inputs.reserve_lines)

    @cached_property
    def stock_rows(self) -> DataFrame:
        return stock.branch_stock_rows(self.clean, self.locations)

    @cached_property
    def branch_stock(self) -> DataFrame:
        return stock.branch_stock(self.stock_rows)

    # sales ----------------------------------------------------------------------
    @cached_property
    def sales_lines(self) -> DataFrame:
        """One row per sales line id with the roll-up columns, keys normalised."""
        return sales.normalized_sales(self.inputs.sale_records, sales.ROLLUP_COLUMNS)

    @cached_property
    def branch_lines(self) -> DataFrame:
        return sales.assign_branches(self.sales_lines, self.locations)

    @cached_property
    def sales_summary(self) -> DataFrame:
        """Deduplicated sales per warehouse, code and month, written once.

        Both the share totals and the branch roll-up read it, so the sales
        lines are scanned and shuffled once per plan; the summary is much
        smaller than the lines.
        """
        summary = sales.warehouse_code_months(self.inputs.sale_records)
        return materialize(self.spark, summary, "plan/sales_summary")

    @cached_property
    def monthly(self) -> DataFrame:
        return sales.monthly_from_summary(self.sales_summary, self.locations)

    @cached_property
    def avg_sales(self) -> DataFrame:
        return sales.avg_monthly_sales(self.monthly)

    @cached_property
    def warehouse_totals(self) -> DataFrame:
        return sales.totals_from_summary(self.sales_summary)

    @cached_property
    def warehouse_shares(self) -> DataFrame:
        return allocation.warehouse_sales_share(self.warehouse_totals, self.locations)

    @cached_property
    def branch_share(self) -> DataFrame:
        return allocation.branch_share(self.warehouse_shares, self.locations)

    @cached_property
    def allocation(self) -> DataFrame:
        return allocation.central_allocation(self.audit, self.branch_share)

    # lookups --------------------------------------------------------------------
    @cached_property
    def scores(self) -> DataFrame:
        return lookups.ingest_evaluation(self.inputs.evaluation_scores)

    @cached_property
    def boxes(self) -> DataFrame:
        return lookups.box_sizes(self.inputs.pack_sizes)

    @cached_property
    def delisted(self) -> DataFrame:
        return lookups.delisted(self.inputs.delisted_codes)

    # form -----------------------------------------------------------------------
    @cached_property
    def listed_stock(self) -> DataFrame:
        return form.listed_stock(self.branch_stock, self.delisted)

    @cached_property
    def availability(self) -> DataFrame:
        return form.code_availability(self.listed_stock, self.allocation, self.boxes)

    @cached_property
    def detail(self) -> DataFrame:
        detail = form.form_detail(
            self.branch_stock, self.delisted, self.avg_sales, self.allocation,
            self.boxes, self.scores, self.limits,
        )
        return materialize(self.spark, detail, "plan/form_detail")

    @cached_property
    def numbered(self) -> DataFrame:
        return form.number_lines(self.detail, stager(self.spark, "plan/line_numbers"))

    # requests and summaries -------------------------------------------------------
    @cached_property
    def current_requests(self) -> DataFrame:
        return current_requests(self.inputs.order_requests)

    @cached_property
    def validated(self) -> DataFrame:
        return requests.validate_requests(self.current_requests, requests.form_availability(self.detail))

    @cached_property
    def applied(self) -> DataFrame:
        return requests.apply_requests(self.numbered, self.validated)

    @cached_property
    def applied_per_code(self) -> DataFrame:
        return requests.apply_requests_per_code(self.detail, self.validated)

    @cached_property
    def totals(self) -> DataFrame:
        return summary.branch_totals(self.applied_per_code, self.locations)

    @cached_property
    def projected(self) -> DataFrame:
        return summary.projected_stock_value(self.totals)

    @cached_property
    def capacity_rule(self) -> DataFrame:
        return summary.capacity_rule_match(self.locations, self.inputs.capacity_rules)

    @cached_property
    def capacity_band(self) -> DataFrame:
        return summary.capacity_band(self.capacity_rule, self.projected)

    def summary(self, totals: DataFrame) -> DataFrame:
        """The branch summaries for the given ``branch_totals``."""
        return summary.branch_summary(
            summary.branch_labels(self.locations),
            form.form_line_count(self.detail, self.branches),
            totals,
            summary.capacity_band(self.capacity_rule, summary.projected_stock_value(totals)),
        )

    @cached_property
    def summary_before_requests(self) -> DataFrame:
        """The branch summaries as if nobody had requested anything."""
        lines = self.detail.withColumn("updated_qty", F.col("stock_qty"))
        return self.summary(summary.branch_totals(lines, self.locations))

    @cached_property
    def needs(self) -> DataFrame:
        """Per branch and code: unmet monthly demand and the branch's share weight."""
        per_code = self.detail.groupBy("branch_id", "code").agg(
            F.sum("stock_qty").alias("_stock"), F.max("avg_sales").alias("_avg")
        )
        need = F.col("_avg") - F.col("_stock")
        return (
            per_code.where(need > 0)
            .join(self.branch_share.select("branch_id", F.col("share").alias("weight")), "branch_id")
            .select("branch_id", "code", need.alias("need"), "weight")
        )
