"""The transform stage: configured steps applied in document key order.

Built-in steps are column expressions:

* ``standardize_date`` -- ``Column_List`` from ``params.dt_src_format`` to
  ``params.dt_target_format`` text (blank means ``yyyy-MM-dd``), strict.
* ``remove_spaces``    -- ``Column_List`` lose spaces; ``params.mode`` is
  ``all`` (default), ``trim`` or ``whitespace``.

A step whose ``func_location`` is ``module:function`` calls that function as
``fn(df, columns, **params)``; it must return a DataFrame.  Loading a user
function imports code, so configs must come from a trusted place.

Every built-in step is one ``withColumns`` projection, so a chain of steps
collapses into a single codegen'd projection after the scan.
"""

from __future__ import annotations

import importlib
from typing import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableload.config import TransformStep
from tableload.functions.dates import standardize_date
from tableload.functions.text import remove_spaces

UserFunction = Callable[..., DataFrame]


def load_user_function(location: str) -> UserFunction:
    """Import ``module:function`` (dots allowed in both parts)."""
    module_name, sep, attr = location.partition(":")
    if not sep or not module_name or not attr:
        raise ValueError(f"func_location must be 'module:function', got {location!r}")
    obj = importlib.import_module(module_name)
    for part in attr.split("."):
        obj = getattr(obj, part)
    if not callable(obj):
        raise TypeError(f"{location} is not callable")
    return obj


def _type_name(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def step_columns(df: DataFrame, step: TransformStep) -> dict[str, Column]:
    """Column rewrites of one built-in step, keyed by column name."""
    if step.name == "standardize_date":
        src = str(step.params.get("dt_src_format") or "")
        tgt = str(step.params.get("dt_target_format") or "")
        if not src:
            raise ValueError("standardize_date needs params.dt_src_format")
        return {
            c: standardize_date(F.col(c), src, tgt, _type_name(df, c)) for c in step.columns
        }
    if step.name == "remove_spaces":
        mode = str(step.params.get("mode") or "all")
        out = {}
        for c in step.columns:
            if not isinstance(df.schema[c].dataType, T.StringType):
                raise TypeError(f"remove_spaces needs a string column; {c} is {_type_name(df, c)}")
            out[c] = remove_spaces(F.col(c), mode)
        return out
    raise ValueError(f"unknown built-in transform {step.name!r}")


def apply_step(df: DataFrame, step: TransformStep) -> DataFrame:
    if step.func_location:
        fn = load_user_function(step.func_location)
        result = fn(df, list(step.columns), **dict(step.params))
        if not isinstance(result, DataFrame):
            raise TypeError(f"{step.func_location} returned {type(result).__name__}")
        return result
    return df.withColumns(step_columns(df, step))


def apply_transforms(df: DataFrame, steps: Iterable[TransformStep]) -> DataFrame:
    """Apply ``steps`` in order; an empty chain returns ``df`` unchanged."""
    for step in steps:
        df = apply_step(df, step)
    return df


def apply_transforms_by_group(
    df: DataFrame, group_col: str, chains: Mapping[object, list[TransformStep]]
) -> DataFrame:
    """Apply a different chain to the rows of each group, in one pass.

    Steps are taken position by position; at each position, the groups that
    share a step get it through ``CASE WHEN group IN (...)`` so rows of other
    groups keep their values.  User functions get only the rows of the groups
    that name them, so they may also filter or add rows.
    """
    longest = max((len(c) for c in chains.values()), default=0)
    for pos in range(longest):
        buckets: dict[tuple, list] = {}
        for key, chain in chains.items():
            if pos < len(chain):
                st = chain[pos]
                sig = (st.name, st.func_location, tuple(st.columns), tuple(sorted(st.params.items())))
                buckets.setdefault(sig, []).append(key)
        for sig, keys in buckets.items():
            step = next(chains[k][pos] for k in keys)
            members = F.coalesce(F.col(group_col).isin(list(keys)), F.lit(False))
            if step.func_location:
                df = apply_step(df.where(members), step).unionByName(df.where(~members))
            else:
                rewrites = step_columns(df, step)
                df = df.withColumns(
                    {c: F.when(members, e).otherwise(F.col(c)) for c, e in rewrites.items()}
                )
    return df
