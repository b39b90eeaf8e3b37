"""The raw landing area: the manifest of expected monthly files, its listing,
and which periods are still to be fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import LISTING_SCHEMA


def month_range(first: str, last: str) -> list[str]:
    """The ``yyyy-MM`` periods from ``first`` to ``last`` inclusive."""
    fy, fm = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    y, m = fy, fm
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def period_paths(root: str, periods: list[str], name: str = "trips") -> list[tuple[str, str]]:
    """(period, path) of each period's raw file: ``<root>/yyyy/MM/<name>_yyyy-MM.parquet``."""
    base = root.rstrip("/")
    return [(p, f"{base}/{p[:4]}/{p[5:7]}/{name}_{p}.parquet") for p in periods]


def period_manifest(
    spark: SparkSession,
    first: str,
    last: str,
    root: str,
    url_template: str = "",
    name: str = "trips",
) -> DataFrame:
    """One row per month: ``period``, source ``url`` and landing ``path``.

    Built as a Spark sequence of months. ``url_template`` may use ``{yyyy}``,
    ``{MM}`` and ``{period}``.
    """
    months = F.explode(
        F.sequence(
            F.to_date(F.lit(first + "-01")),
            F.to_date(F.lit(last + "-01")),
            F.expr("INTERVAL 1 MONTH"),
        )
    )
    df = spark.range(1).select(months.alias("m"))
    yyyy = F.date_format("m", "yyyy")
    mm = F.date_format("m", "MM")
    period = F.date_format("m", "yyyy-MM")
    path = F.concat(F.lit(root.rstrip("/") + "/"), yyyy, F.lit("/"), mm, F.lit(f"/{name}_"), period, F.lit(".parquet"))
    url = F.lit(url_template)
    for token, value in (("{yyyy}", yyyy), ("{MM}", mm), ("{period}", period)):
        url = F.replace(url, F.lit(token), value)
    return df.select(period.alias("period"), url.alias("url"), path.alias("path"))


def plain_path(path: Column | str) -> Column:
    """A path reduced to a plain absolute path: a leading ``file://`` or ``file:`` is removed; case is kept."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(c, r"^file:(//)?", "")


def pending_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest periods whose file is not in the listing, whatever the listed size (zero included).

    Both sides are compared as plain paths; repeated listing entries do not matter.
    """
    landed = listing.select(plain_path("path").alias("__landed")).distinct()
    out = manifest.join(landed, plain_path(manifest["path"]) == landed["__landed"], "left_anti")
    return out.select("period", "path", *[c for c in manifest.columns if c not in ("period", "path")])


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root``: path, length and modification time; file contents are not read.

    A landing area that does not exist yet lists as empty.
    """
    from ..fs import FileSystem

    if not FileSystem(spark).exists(root):
        return spark.createDataFrame([], LISTING_SCHEMA)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", F.col("modificationTime").alias("modification_time"))
    )
    return listing.select(*[F.col(f.name).cast(f.dataType) for f in LISTING_SCHEMA.fields])
