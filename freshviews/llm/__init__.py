"""Operators that turn a crawl into training data.

Each module holds one operator over DataFrames (deduplication, decontamination,
quality scoring, mixing, token output, web archives); ``queries`` applies them
to a folder of tables. Nothing else in the library imports this package.

Operators that need a document's identity use ``(doc_id, hash of the text)``,
so null or repeated ids never mix up two texts.
"""
