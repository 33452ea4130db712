"""Text preprocessing for language model training: filtering, deduplication, packing and archives.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. In all of
them, null text is treated as empty, output columns replace input columns of the same name, and
empty input produces empty output. Nothing else in the library depends on this package.
"""
