"""Request addresses of the job site's search and detail endpoints.

The search keyword is form-encoded as UTF-8 (letters, digits and ``. - * _``
kept, space as ``+``, every other byte as ``%XX``) and never trimmed or
case-folded, so ``C#`` is sent as ``C%23``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Results per search page; fixed by the loader.
PAGE_SIZE = 100


def search_url(base: str, keyword: Column, day: Column, page: Column) -> Column:
    """``{base}/vacancies?text=..&date_from=..&date_to=..&page=..&per_page=100``."""
    return F.concat(
        F.lit(base.rstrip("/") + "/vacancies?text="), F.url_encode(keyword),
        F.lit("&date_from="), F.date_format(day, "yyyy-MM-dd"),
        F.lit("&date_to="), F.date_format(F.date_add(day, 1), "yyyy-MM-dd"),
        F.lit("&page="), page.cast("string"),
        F.lit(f"&per_page={PAGE_SIZE}"),
    )


def detail_url(base: str, vacancy_id: Column) -> Column:
    """``{base}/vacancies/{id}`` with the id in plain decimal."""
    return F.concat(F.lit(base.rstrip("/") + "/vacancies/"), vacancy_id.cast("string"))
