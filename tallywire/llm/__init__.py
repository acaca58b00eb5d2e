"""Operators that turn raw text, pages and chats into a training corpus.

Nothing else in the library depends on this package.
"""
