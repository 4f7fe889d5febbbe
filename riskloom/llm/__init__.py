"""Text preprocessing for language model training. Nothing else in the library depends on this package.

Operators take DataFrames with conventional columns: documents have ``doc_id`` and ``text``, pages
``page_id`` and ``url``, vectors ``vec_id`` and ``embedding``. Unless a docstring says otherwise:

- extra columns are ignored regardless of their names, and filters pass them through unchanged;
- null text is treated as an empty string, and text is never truncated;
- ids are only passed through, so null or duplicate ids are allowed and duplicate rows produce duplicate results;
- an empty input produces an empty result with the usual schema.
"""
