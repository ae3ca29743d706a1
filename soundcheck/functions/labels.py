"""Display labels for headline figures (currency, thousands, percent, seconds).

Numbers are formatted from their exact double value, ties going to the even digit, with comma
thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from soundcheck.functions.columns import scale_measure

STYLES = ("currency", "thousands", "percent", "signed_percent", "seconds")


def format_measure(c: Column | str, style: str, digits: int = 0, factor: float | None = None, grouped: bool = True) -> Column:
    """Format a numeric column as display text; null gives null.

    * ``currency``: ``$`` then the number, e.g. ``$1,234`` or ``$-56``
    * ``thousands``: ``12,345``
    * ``percent``: a fraction shown as percent, e.g. 0.1234 -> ``12.3%`` with ``digits=1``
    * ``signed_percent``: the same, always with a sign: ``+12%``, ``+0%``, and ``-0%`` for a small fall
    * ``seconds``: ``182s``

    ``factor`` scales the number first: 100 for the percent styles, else 1; pass 1 for values that
    are percentages already.  ``grouped=False`` leaves out the thousands separators.
    """
    if style not in STYLES:
        raise ValueError(f"style must be one of {STYLES}")
    if factor is None:
        factor = 100.0 if style in ("percent", "signed_percent") else 1.0
    x = scale_measure((F.col(c) if isinstance(c, str) else c).cast("double"), float(factor))
    text = F.format_number(x, digits)
    if not grouped:
        text = F.replace(text, F.lit(","), F.lit(""))
    if style == "currency":
        return F.concat(F.lit("$"), text)
    if style == "percent":
        return F.concat(text, F.lit("%"))
    if style == "signed_percent":
        return F.concat(F.when(text.startswith("-"), "").otherwise("+"), text, F.lit("%"))
    if style == "seconds":
        return F.concat(text, F.lit("s"))
    return text
