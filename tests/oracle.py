"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "auction_listings",
    "listing_time_left",
    "poll_payloads",
    "item_catalogue",
    "basket_items",
    "item_lookup",
    "tier_pairs",
    "wanted_names",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    """Text of the library's reference SQL ``<name>.sql``."""
    return resources.files("listing_analytics.plans").joinpath(f"{name}.sql").read_text()


def over_model(model: str, name: str) -> str:
    """``<name>.sql``, which reads the result of ``<model>.sql`` by its name."""
    return f"WITH {model} AS ({reference_sql(model)}) SELECT * FROM ({reference_sql(name)})"


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (list, dict, str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) for v in r))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-9) -> None:
    """Multiset equality of rows, floats compared with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: {ra} vs {re_}"
        for x, y in zip(ra, re_):
            assert _close(x, y, tol), f"row {i}: {ra} != {re_}"


def compare_with_sql(df, folder: str, sql: str, tol: float = 1e-9) -> None:
    expected = duckdb_rows(folder, sql)
    assert list(df.columns) == list(expected.columns), f"{df.columns} vs {list(expected.columns)}"
    assert_same_rows(rows_of_spark(df), rows_of_pandas(expected), tol)
