"""Jobs over a landing root, and reference SQL that states what some of them return.

Each ``.sql`` file beside these modules is a DuckDB query over the landing tables
(registered as views under their names) that computes the same rows as one job; the
tests compare the two.
"""

from pathlib import Path


def reference_sql(filename: str) -> str:
    """The text of one reference SQL file of this package."""
    return (Path(__file__).parent / filename).read_text()
