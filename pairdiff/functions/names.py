"""Column references by exact name.

User tables may have column names such as ``a.b`` or ``order``; passing
such a name to Spark as a string would parse it as a nested field.  These
helpers quote the name so it always means the top-level column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """The top-level column called exactly ``name``."""
    return F.col(quoted(name))


def cols(names: Sequence[str]) -> list[Column]:
    return [col(n) for n in names]
