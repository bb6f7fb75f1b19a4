"""Page URLs as reports name them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.functions.channels import SPACE


def clean_page(url: Column | str) -> Column:
    """The page of a URL, whatever its spelling or query string.

    The part before the first ``?``, lower-cased, without white space at the start
    and without white space or ``/`` at the end; ``/`` if nothing is left.
    """
    path = F.lower(F.substring_index(url, "?", 1))
    path = F.ltrim(F.rtrim(path, F.lit(SPACE + "/")), F.lit(SPACE))
    return F.when(path == "", "/").otherwise(path)
