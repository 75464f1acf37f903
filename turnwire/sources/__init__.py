"""Data sources for tables, directories, workbooks, mail, stored documents and settings."""
