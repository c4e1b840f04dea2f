"""Operators that turn raw documents into training data for language models.

Each module holds one operator of ``DataFrame`` to ``DataFrame`` and the report
that applies it to a folder of tables. Nothing else in the library imports this
package, so it can be left out.
"""
