"""Run summaries and the text audit log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from measureqc.functions.columns import text


def count_metrics(counted: Mapping[str, DataFrame]) -> DataFrame:
    """(metric, value) with ``value`` the row count of each frame, computed as one union of
    global aggregates. A frame that already holds a single count column ``value`` is taken
    as it is."""
    parts = []
    for name, df in counted.items():
        if df.columns == ["value"]:
            parts.append(df.select(F.lit(name).alias("metric"), F.col("value").cast("long").alias("value")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Audit log channels and their line formats, one per finding; NULL prints as empty text:
#   xco22_duration              {record_urls}
#   null_unit_conversion        {ont_id}  UNIT_FROM[ {unit_from} ] UNIT_TO[ {unit_to} ]  TERM_SPECIFIC_SCALE[ {scale} ] ZERO_OFFSET[ {offset} ]
#   invalid_rso_usage           {term_acc}  {term}
#   new_standard_units          new standard unit: {ont_id} {unit}
#   new_standard_units          new unit scales:  term:{ont_id} from:{unit} to:{unit}, term_specific_scale=1, zero_offset=0
#   cmo_missing_standard_units  {ont_id} '{term}'   record_count={n}
#   undefined_conversions       {ont_id} measurement_units=[{unit}]     standard_unit=[{standard}]    number_of_records_affected={n}
#   sem_sd_noa                  {sem}|{sd}|{n}|{sem_raw}|{sem_rounded}
def audit_lines(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Render the findings of a run as (channel, line) rows. ``reports`` may hold any of the
    keys short_duration_edit_links, null_unit_conversions, invalid_strain_usage,
    standard_unit_inserts, identity_scale_inserts, terms_missing_standard_unit,
    undefined_unit_conversions and missing_sem_preview."""
    def n(name: str) -> F.Column:
        return text(F.col(name), numeric=True)

    def s(name: str) -> F.Column:
        return text(F.col(name))

    renderers = {
        "short_duration_edit_links": ("xco22_duration", lambda: s("record_urls")),
        "null_unit_conversions": ("null_unit_conversion", lambda: F.concat(
            s("ont_id"), F.lit("  UNIT_FROM[ "), s("unit_from"), F.lit(" ] UNIT_TO[ "), s("unit_to"),
            F.lit(" ]  TERM_SPECIFIC_SCALE[ "), n("term_specific_scale"), F.lit(" ] ZERO_OFFSET[ "),
            n("zero_offset"), F.lit(" ]"))),
        "invalid_strain_usage": ("invalid_rso_usage", lambda: F.concat(s("term_acc"), F.lit("  "), s("term"))),
        "standard_unit_inserts": ("new_standard_units", lambda: F.concat(
            F.lit("new standard unit: "), s("ont_id"), F.lit(" "), s("standard_unit"))),
        "identity_scale_inserts": ("new_standard_units", lambda: F.concat(
            F.lit("new unit scales:  term:"), s("ont_id"), F.lit(" from:"), s("unit_from"), F.lit(" to:"),
            s("unit_to"), F.lit(", term_specific_scale=1, zero_offset=0"))),
        "terms_missing_standard_unit": ("cmo_missing_standard_units", lambda: F.concat(
            s("ont_id"), F.lit(" '"), s("term"), F.lit("'   record_count="), n("record_count"))),
        "undefined_unit_conversions": ("undefined_conversions", lambda: F.concat(
            s("ont_id"), F.lit(" measurement_units=["), s("measurement_units"), F.lit("]     standard_unit=["),
            s("standard_unit"), F.lit("]    number_of_records_affected="), n("number_of_records_affected"))),
        "missing_sem_preview": ("sem_sd_noa", lambda: F.concat_ws(
            "|", n("measurement_sem"), n("measurement_sd"), n("number_of_animals"), n("sem_raw"), n("sem_rounded"))),
    }
    out = None
    for key, (channel, render) in renderers.items():
        if key not in reports:
            continue
        part = reports[key].select(F.lit(channel).alias("channel"), render().alias("line"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no renderable report given")
    return out
