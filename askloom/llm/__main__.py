"""Command line: ``python -m askloom.llm QUERY --data DIR [--output DIR] [--set NAME=VALUE]``."""

from askloom.__main__ import main
from askloom.llm import queries
from askloom.plans import get_module_queries

if __name__ == "__main__":
    main(queries=get_module_queries(queries))
