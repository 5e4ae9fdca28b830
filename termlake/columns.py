"""Column-name helpers shared by every module.

Export headers may contain dots (``key.id``), which Spark would read as struct access, so
every name goes through :func:`q` before it becomes a column reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Reference a top-level column by its literal name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


KEY = "key_id"
TS = "meta_ts"
ACTION = "meta_action"
BATCH = "batch"
LINE = "line"
EXPORT_FILE = "export_file"

# Landing columns that carry arrival order and are never part of a record.
LANDING_COLUMNS = (EXPORT_FILE, BATCH, LINE)
