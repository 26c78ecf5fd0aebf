"""Clean stage operators: nested API documents to validated, local-time readings.

The chain is ``explode_elements`` (one row per hourly element) → ``flatten`` (warehouse
names) → range guard, category label and negative-value nulling → local time →
whole-row distinct. Every step is a Column expression, so the stage compiles into one
whole-stage-codegen span before the single shuffle of the distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timefuncs import local_wall_clock, wall_clock_day, wall_clock_string
from sensorlake.schemas import AQI_LABELS, AQI_MAX, AQI_MIN, LOCAL_TZ, POLLUTANTS, READING_COLUMNS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_elements(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``list`` with its 0-based ``pos``; an empty or NULL list gives
    no row. ``keep`` names document columns to carry along (``coord`` is always kept)."""
    keep = list(keep or [])
    cols = [F.col(c) for c in keep if c != "coord"] + [F.col("coord")]
    return docs.select(*cols, F.posexplode("list").alias("pos", "elt"))


def flatten(elements: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Warehouse names for the nested fields, no validation: ``lat``, ``lon``, ``dt``,
    ``aqi_raw`` and the eight ``*_ugm3`` pollutant columns (``pm2_5`` → ``pm25_ugm3``)."""
    keep = list(keep or [])
    return elements.select(
        *keep,
        F.col("coord.lat").alias("lat"),
        F.col("coord.lon").alias("lon"),
        F.col("elt.dt").alias("dt"),
        F.col("elt.main.aqi").alias("aqi_raw"),
        *[F.col(f"elt.components.{src}").alias(dst) for src, dst in POLLUTANTS],
    )


def null_outside(value: Column | str, lo: int = AQI_MIN, hi: int = AQI_MAX) -> Column:
    """The value when lo <= value <= hi, else NULL (NULL stays NULL)."""
    v = _col(value)
    return F.when(v.between(lo, hi), v)


def aqi_label(value: Column | str, labels: dict[int, str] = AQI_LABELS) -> Column:
    """Category name of an index value; NULL for any other value or NULL."""
    v = _col(value)
    expr = None
    for code, name in labels.items():
        expr = F.when(v == code, F.lit(name)) if expr is None else expr.when(v == code, F.lit(name))
    return expr


def null_if_negative(value: Column | str) -> Column:
    """The value unless it is below zero; zero stays."""
    v = _col(value)
    return F.when(v >= 0, v)


def validate(flat: DataFrame, tz: str = LOCAL_TZ, keep: list[str] | None = None) -> DataFrame:
    """Flat elements to reading columns: local time from ``dt``, guarded ``aqi`` with its
    category, negative pollutants nulled. ``keep`` columns go first."""
    keep = list(keep or [])
    ts = local_wall_clock("dt", tz)
    timed = flat.withColumn("ts_local", ts)
    return timed.select(
        *keep,
        wall_clock_day("ts_local").alias("day_local"),
        wall_clock_string("ts_local").alias("ts_local_str"),
        F.col("ts_local"),
        F.col("lat"),
        F.col("lon"),
        null_outside("aqi_raw").cast("int").alias("aqi"),
        aqi_label("aqi_raw").alias("aqi_category"),
        *[null_if_negative(dst).alias(dst) for _, dst in POLLUTANTS],
    )


def clean_documents(
    docs: DataFrame,
    keep: tuple[str, ...] = ("batch_day", "run_tag"),
    tz: str = LOCAL_TZ,
    distinct: bool = True,
) -> DataFrame:
    """Validated readings of documents with a position; rows equal in every output column
    (NULLs equal) appear once when ``distinct``. Documents with NULL ``coord`` yield
    nothing; see :func:`quarantine` for them."""
    keep = list(keep)
    good = docs.where(F.col("coord").isNotNull())
    rows = validate(flatten(explode_elements(good, keep), keep), tz, keep)
    rows = rows.select(*keep, *READING_COLUMNS)
    return rows.distinct() if distinct else rows


def quarantine(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "site_id", "batch_day", "run_tag", "landed_at")) -> DataFrame:
    """Documents that cannot yield a reading, with a reason: 'error_document' when the
    position is missing (an API error body), else 'empty_list' when there is no element."""
    reason = F.when(F.col("coord").isNull(), F.lit("error_document")).when(
        F.coalesce(F.size("list"), F.lit(-1)) <= 0, F.lit("empty_list")
    )
    return docs.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())
