"""Column expressions: NULL handling, text rendering and the report rounding rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from measureqc.functions.ranking import global_row_number


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn the empty string into NULL in every string column (the source database stores ''
    as NULL); every other value, including white space and case, is kept as is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(F.nullif(F.col(f.name), F.lit("")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def number_text(c: Column) -> Column:
    """Render a number as plain decimal text: through ``decimal(38,10)``, trailing zeros and a
    trailing point removed, so 12.50 prints as ``12.5`` and 3.0 as ``3``. Values outside that
    range fall back to Spark's own double text."""
    as_decimal = c.try_cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_decimal, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(trimmed, c.cast("string"))


def text(c: Column, numeric: bool = False) -> Column:
    """Field text for report lines: NULL prints as the empty string."""
    return F.coalesce(number_text(c) if numeric else c.cast("string"), F.lit(""))


def round_to_decimal_places(x: Column, places: Column) -> Column:
    """Round ``x`` half away from zero to ``places`` decimal places, where ``places`` is a
    column and may be negative (rounding to a multiple of ``10^-places``). From 2^53 on a scaled
    double has no fraction left to round, so the value stays as it is."""
    scale = F.pow(F.lit(10.0), places)
    scaled = F.abs(x) * scale
    return F.when(scaled >= F.lit(float(1 << 53)), x).otherwise(F.signum(x) * F.floor(scaled + F.lit(0.5)) / scale)


def report_rounded_sem(sem: Column) -> Column:
    """The SEM report's rounding: keep ``ceil(log10(x)) + 4`` decimal places (not significant
    figures, so 0.123456 gives 0.1235 and 0.002 gives 0). NULL for x <= 0."""
    places = F.ceil(F.log10(sem)) + F.lit(4)
    return F.when(sem > 0, round_to_decimal_places(sem, places))


def edit_link(base_url: str, ids: Column) -> Column:
    """Aggregate expression: the base URL followed by ``&id=<id>`` per row, repeats kept,
    tokens sorted as strings (so ``&id=10`` precedes ``&id=9``)."""
    tokens = F.collect_list(F.concat(F.lit("&id="), ids.cast("string")))
    return F.concat(F.lit(base_url), F.array_join(F.array_sort(tokens), ""))


def paged_edit_links(rows: DataFrame, key: str, ids: str, base_url: str, ids_per_link: int) -> DataFrame:
    """Edit links of at most ``ids_per_link`` ids each: (key, page, record_urls), pages
    numbered from 1. The pages of a key, in page order, hold exactly the tokens of its single
    link in the same string order, so no id is dropped; no row grows beyond the page size and
    no key is gathered into one task. Tokens are numbered in (key, token) order by a
    distributed row number, and each key's first number is subtracted."""

    tokens = rows.select(F.col(key), F.concat(F.lit("&id="), F.col(ids).cast("string")).alias("_token"))
    numbered = global_row_number(tokens, [F.col(key).asc_nulls_last(), F.col("_token").asc()], "_n")
    first = numbered.groupBy(key).agg(F.min("_n").alias("_first"))
    paged = numbered.join(first, [key]).withColumn(
        "page", (F.floor((F.col("_n") - F.col("_first")) / F.lit(ids_per_link)) + 1).cast("int")
    )
    return paged.groupBy(key, "page").agg(
        F.concat(F.lit(base_url), F.array_join(F.array_sort(F.collect_list("_token")), "")).alias("record_urls")
    )
