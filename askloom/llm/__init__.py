"""Text corpus preparation for language model training.

Documents are rows with ``doc_id`` and ``text``. The operators archive, filter, deduplicate, search,
tokenize and pack them, and ``queries`` applies each operator to a directory of tables. Nothing else
in the library depends on this package.
"""
