"""Operators that turn raw documents into training data for language models.

This subpackage depends only on the library's general helpers, and no other module imports it.
"""
