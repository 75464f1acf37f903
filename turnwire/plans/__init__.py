"""Jobs that compose operators and maintain their output tables.

Every job is idempotent and can be rerun after an interruption at any point. Results are written before the record that
marks them complete, and each write either overwrites its own keys or skips keys that already exist.
"""
