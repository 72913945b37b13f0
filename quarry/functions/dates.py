"""Read the dates of sales, which are text in three spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9])?\z"
DOTTED_DAY = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"


def sale_day(text: Column) -> Column:
    """``YYYY-MM-DD``, ``DD.MM.YYYY`` or ``YYYY-MM-DD HH:MM`` as a date, without the time.

    Every part has its full width and nothing stands around them.  Any other
    text, and one that names a day or time that does not exist, gives null.
    """
    dotted = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    iso = F.when(text.rlike(ISO_DAY), F.substring(text, 1, 10)).when(text.rlike(DOTTED_DAY), dotted)
    return iso.try_cast("date")
