"""Quoting helpers for expressions written as SQL strings.

Building an expression over dozens of columns is much faster with one SQL string than with hundreds
of Column calls, each of which makes a round trip to the JVM.
"""


def quote_identifier(*parts: str) -> str:
    """Quote a column name or nested field path as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
