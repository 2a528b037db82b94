"""String templates rendered from column values."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_template(template: str, **values: Column) -> Column:
    """Substitute column values for ``{name}`` placeholders, returning null if any referenced value is null.

    Only the template is parsed. Braces, percent signs and backslashes in the values are treated as literal text.
    """
    parts = []
    for literal, name, spec, conversion in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is None:
            continue
        if name not in values or spec or conversion:
            raise ValueError(
                f"the template may only use the plain fields {sorted(values)}"
            )
        parts.append(values[name].cast("string"))
    return F.concat(*parts)
