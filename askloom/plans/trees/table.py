"""Metadata and bindings for the street-tree table."""

from __future__ import annotations

from askloom.asking.guides import TableGuide
from askloom.sources.bindings import Bindings
from askloom.sources.tables import table_path

TREES = "town-open-data.greenery.trees"

# Placeholder values used when the species was not recorded.
PLACEHOLDER_SPECIES = ("Unlisted ::", "Vacant site ::", "::")

TREE_GUIDE = TableGuide(
    name=TREES,
    dimensions=("species", "care_taker", "legal_status"),
    measures=("dbh",),
    nouns=("tree", "register"),
    glossary={"dbh": ("diameter", "trunk diameter")},
    paraphrases={
        "who": "which caretaker",
        "who forgets to enter": "per caretaker how many lack",
        "matter": "breakdown",
        "size of the": "number of",
    },
    placeholders=PLACEHOLDER_SPECIES,
)


def tree_bindings(data_dir: str) -> Bindings:
    """Map the tree table's fully qualified SQL name to its path in ``data_dir``."""
    return {TREES: table_path(data_dir, "trees")}
