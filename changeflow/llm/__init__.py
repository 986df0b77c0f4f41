"""Operators that turn a corpus of documents into training data.

Each module holds one operator with its own general interface, and the query
that applies it to the corpus tables.  Nothing else in the library imports this
package.
"""
