"""Default sample questions and their table bindings."""

from __future__ import annotations

from askloom.plans.trees.table import tree_bindings
from askloom.sources.bindings import Bindings
from askloom.sources.tables import table_path

SALES_TABLES = (
    "orders",
    "part",
    "lineitem",
    "customer",
    "supplier",
    "nation",
    "region",
)

SIMPLE_QUESTIONS = (
    "Top 5 species",
    "How many Lantern Bough trees are there?",
    "What is the largest dbh?",
    "Rank caretakers by number of different species",
    "Average total price of urgent orders per order status",
    "Top 3 brands of parts with size over 40",
    "Total quantity per return flag",
    "What colour are the trees?",
)
COMPOUND_QUESTIONS = (
    "Which species is least common?",
    "Top 3 species per caretaker",
    "How many species have only one tree?",
    "Show the caretaker breakdown for the 5 most prevalent species, with counts and shares",
    "Mean dbh, tree count and valid dbh count by legal status",
    "Which 3 brands have the lowest average size?",
    "For each order status, what share has its leading priority?",
)
TREND_QUESTIONS = (
    "How has the number of orders changed over time?",
    "Median total price and 90th percentile of total price per quarter, for orders since 1997",
    "Before 1997, which month has the most orders?",
    "Second most common priority per year",
    "Total quantity shipped in 1996, by return flag",
    "How does the median dbh vary by caretaker?",
    "What is the second most common species?",
)
COMPARISON_QUESTIONS = (
    "Number of orders, change in orders and growth in orders, year over year",
    "Running total of quantity per quarter and return flag, since Q3 1996",
    "Which caretakers have more trees than average?",
    "How many trees have an above-average dbh, by legal status?",
    "Which species account for at least 2% of all trees?",
    "What is the average number of trees per species?",
    "Standard deviation of size per brand, for parts with size under 10 or over 40",
)
CROSS_TABLE_QUESTIONS = (
    "Total quantity per order priority",
    "Number of orders per customer region",
    "Total extended price per part type for customers in the machinery segment",
    "Average discount per supplier nation",
    "Average total price per order status, of orders having a line item with quantity over 45",
    "How many customers have no urgent order?",
    "Number of trees per market segment",
)
CONVERSATIONS = (
    (
        "Top 2 species",
        "For each of them, which caretaker manages the most trees?",
        "And what is the average DBH of those trees?",
    ),
    (
        "Top 3 order priorities",
        "Break the first two down by order status",
        "Same for the remaining one",
        "Average total price of all three together",
    ),
    ("How many of those are there?",),
)


def sample_bindings(data_dir: str, *sales_tables: str) -> Bindings:
    """Return bindings for the tree table and the given sales tables in ``data_dir``."""
    sales_bindings = {
        f"shop.sales.{name}": table_path(data_dir, name) for name in sales_tables
    }
    return {**tree_bindings(data_dir), **sales_bindings}
