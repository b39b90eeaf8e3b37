"""Column builders that decode meter codes and flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_yes_no(flag: Column | str, yes: str = "Y", no: str = "N") -> Column:
    """Exactly ``yes`` -> true, exactly ``no`` -> false, anything else -> NULL.

    No trimming and no case folding: ``y`` and `` N`` are not valid spellings.
    A boolean cast is not used because it accepts many more spellings.
    """
    c = _col(flag)
    return F.when(c == F.lit(yes), F.lit(True)).when(c == F.lit(no), F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def label_code(code: Column | str, labels: Mapping[int, str]) -> Column:
    """Replace a code by its label; unknown codes and NULL give NULL.

    Built as a CASE expression so it stays inside generated code.
    """
    c = _col(code)
    out = None
    for key, label in labels.items():
        out = (F.when if out is None else out.when)(c == F.lit(key), F.lit(label))
    if out is None:
        return F.lit(None).cast("string")
    return out.otherwise(F.lit(None).cast("string"))


def is_any_in(columns: Iterable[Column | str], values: Iterable[int]) -> Column:
    """True when any of the columns holds one of ``values``; NULL ids count as not in the set."""
    vals = list(values)
    cond = None
    for c in columns:
        hit = F.coalesce(_col(c).isin(vals), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return cond if cond is not None else F.lit(False)
