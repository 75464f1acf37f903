"""Operators that turn a text corpus into training data for language models.

Most take a *documents* DataFrame: any table with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, null text is treated as empty, text is never truncated, each row is a separate document even if its ID is
null or duplicated, other columns are unaffected regardless of their names, and empty input produces empty output.
"""
