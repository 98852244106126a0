"""Schema checks and the eager validation aggregate.

Spark is lazy, but the job's contract is eager: a value that cannot be
converted must fail the step that converts it, before anything is written.
Conversions therefore use ``try_*`` expressions (which yield NULL instead of
throwing, so Catalyst may reorder them freely), and ``raise_if_any`` runs one
aggregate over the surviving rows that counts every failed conversion at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise ``KeyError`` naming every column of ``columns`` missing from ``df``.

    Names are case-sensitive. Only the analysed schema is read; no job runs.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise KeyError(f"{what} lacks required column(s): {', '.join(missing)}")


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.NumericType):
        return "numeric"
    return dtype.simpleString()


def check_key_types(left: DataFrame, right: DataFrame, key: str) -> None:
    """Raise ``ValueError`` when ``key`` is text on one side and a number on the other.

    Spark would silently coerce ``'1' = 1`` or throw on ``'C001' = 1``; a key
    of another kind never equals, so the mismatch is reported up front.
    """
    lk = _kind(left.schema[key].dataType)
    rk = _kind(right.schema[key].dataType)
    if lk != rk:
        raise ValueError(f"key {key!r} is {lk} on one side and {rk} on the other")


def raise_if_any(df: DataFrame, failures: Mapping[str, Column]) -> None:
    """Count rows of ``df`` matching each failure condition in one job; raise if any.

    ``failures`` maps a message to a boolean column. Other rows are filtered out first,
    which Spark does before joins that the conditions don't need, so few rows are shuffled.
    """
    if not failures:
        return
    names = list(failures)
    failed = df.filter(reduce(or_, failures.values()))
    row = failed.agg(*[F.count_if(failures[n]).alias(f"f{i}") for i, n in enumerate(names)]).first()
    found = [(n, row[f"f{i}"]) for i, n in enumerate(names) if row[f"f{i}"]]
    if found:
        detail = "; ".join(f"{n}: {c} row(s)" for n, c in found)
        raise ValueError(f"conversion failed ({detail})")


def fail_on_use(value: Column, failures: Mapping[str, Column]) -> Column:
    """``value``, but a job that works it out for a row with a failure ends there and writes nothing.

    This checks rows in the pass that uses them, where ``raise_if_any`` takes one more.
    ``failure_of`` finds the message in the error.
    """
    out = value
    for name, failed in reversed(failures.items()):
        out = F.when(failed, F.raise_error(F.lit(f"conversion failed ({name})"))).otherwise(out)
    return out


def failure_of(error: BaseException) -> str | None:
    """The message with which ``fail_on_use`` ended a job; None for any other error."""
    found = re.search(r"USER_RAISED_EXCEPTION\W+(conversion failed \(.*\))", str(error))
    return found and found[1]
