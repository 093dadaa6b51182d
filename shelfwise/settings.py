"""Business defaults of the replenishment rules.

Every value here is a keyword default of the operator that uses it, so a
caller can plan with other limits without editing the library.
"""

from __future__ import annotations

from dataclasses import dataclass

# Priority rule limits: a product is "fast" when dsi <= DSI_LIMIT, "high" margin
# when margin > MARGIN_LIMIT; DOH_LIMIT splits the cells that look at days on hand.
DSI_LIMIT = 90.0
DOH_LIMIT = 180.0
MARGIN_LIMIT = 54.47

# Central lots of at most this many units are offered whole to every branch.
WHOLE_LOT = 12

# A product with one unit per box and no sales history is recommended this many units.
SINGLE_UNIT_DEFAULT = 10.0

# Target share of stock units per priority class, A to D.
PRIORITY_TARGETS = (("A", 0.2), ("B", 0.5), ("C", 0.2), ("D", 0.1))

# A branch's capacity is this factor times its minimum stock value.
CAPACITY_FACTOR = "1.30"

# Display headers of the written order forms, in form column order
# (the spreadsheet headers branch managers know), keyed by our column names.
FORM_DISPLAY_HEADERS = (
    ("code", "შიდა კოდი"),
    ("sku", "შტრიხკოდი"),
    ("product_name", "დასახელება"),
    ("category", "კატეგორია"),
    ("type", "ტიპი"),
    ("priority", "პრიორიტეტულობა"),
    ("avg_sales", "საშუალოდ ნავაჭრი"),
    ("stock_cost", "მარაგი თვითღირ."),
    ("stock_qty", "მარაგი რაოდენობა"),
    ("recommended_qty", "რეკომენდირებული რაოდენობა"),
    ("box_qty", "ყუთში რაოდენობა"),
    ("available_qty", "ხელმისაწვდომი"),
)

# Headers of the chain's CSV exports and our names for their columns, per input table.
EXPORT_HEADERS = {
    "stock_lines": (
        ("საწყობი", "warehouse"),
        ("შიდა კოდი", "code"),
        ("შტრიხკოდი", "sku"),
        ("საქონელი", "product_name"),
        ("კატეგორია", "category"),
        ("ტიპი", "type"),
        ("თვითღირებულება (Sum)", "cogs"),
        ("რაოდენობა (Sum)", "quantity"),
    ),
    "reserve_lines": (
        ("შტრხკოდი", "sku"),
        ("შიდა კოდი", "code"),
        ("ნაშთი სისტემაში", "system_balance"),
        ("ნაშთი", "balance"),
        ("ნაშთი გზაში", "in_transit"),
        ("რეზერვი", "reserved"),
    ),
    "pack_sizes": (("შიდა კოდი", "code"), ("რაოდენობა ყუთში", "box_qty")),
    "delisted_codes": (("შიდა კოდი", "code"),),
    "evaluation_scores": (
        ("code", "code"), ("ABC", "abc"), ("XYZ", "xyz"), ("DSI", "dsi"), ("doh", "doh"), ("margin", "margin"),
    ),
    "sale_records": (
        ("line_id", "line_id"), ("date", "sale_date"), ("warehouse", "warehouse"), ("code", "code"), ("sku", "sku"),
        ("quantity", "quantity"), ("cogs", "cogs"), ("loaded_at", "loaded_at"),
    ),
}

# Columns of an export file in which headers are looked for.
MAX_EXPORT_COLUMNS = 40

# Size bounds checked on the configuration tables before they are broadcast.
MAX_LOCATIONS = 10_000
MAX_CATEGORIES = 100_000
MAX_CAPACITY_RULES = 10_000


@dataclass(frozen=True)
class PriorityLimits:
    """Limits of the A-D decision table."""

    dsi: float = DSI_LIMIT
    doh: float = DOH_LIMIT
    margin: float = MARGIN_LIMIT
