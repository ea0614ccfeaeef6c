"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents, pages or vectors;
``queries`` applies them to the tables of a data folder.  Nothing else in the
library depends on this subpackage.
"""
