"""Row-for-row comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        col = out[c]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            out[c] = col.dt.tz_convert("UTC").dt.tz_localize(None)
        elif col.dtype == object and col.dropna().map(lambda v: isinstance(v, dt.date)).all() and col.notna().any():
            out[c] = pd.to_datetime(col)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype(object)
        elif pd.api.types.is_integer_dtype(out[c]) or pd.api.types.is_float_dtype(out[c]):
            if pd.api.types.is_float_dtype(out[c]) and not out[c].dropna().apply(float.is_integer).all():
                out[c] = out[c].astype("float64").round(9)
            else:
                out[c] = out[c].astype("Float64").astype("Int64") if out[c].isna().any() else out[c].astype("int64")
    out = out.sort_values(list(out.columns), na_position="first", kind="mergesort")
    return out.reset_index(drop=True)


def assert_same_rows(spark_df, duck_frame: pd.DataFrame) -> int:
    """Assert equal columns and equal multisets of rows; return the row count."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_frame.columns), (list(got.columns), list(duck_frame.columns))
    a, b = _normalise(got), _normalise(duck_frame)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            assert np.allclose(x.to_numpy(float), y.to_numpy(float), equal_nan=True), c
        else:
            mism = ~((x == y) | (x.isna() & y.isna()))
            mism = mism.fillna(True)
            assert not mism.any(), f"column {c}: first differences\n{a[mism].head()}\n{b[mism].head()}"
    return len(a)
