"""Operators that turn raw text and web pages into training data for language models.

Documents are rows with an integer `doc_id` and a `text`; some operators also read `lang` and
`source`. Operators that add columns overwrite input columns with the same names and pass all
others through. See `README.md` in this package for an overview.
"""
