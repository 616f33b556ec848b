"""Answer batches of natural-language questions about tables.

Each question is compiled to a small plan tree: ``words`` and ``grammar`` parse it, ``binding``
resolves its columns, ``memory`` resolves references to earlier turns, and ``tree`` generates its
SQL. ``planning`` does this for a table of questions and looks up the values they mention.

Plans are never executed individually. ``rollup`` scans each table once for the whole batch,
``probes`` converts the plans to rows, and ``evaluation`` joins those rows to the aggregates.
"""
