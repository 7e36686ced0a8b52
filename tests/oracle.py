"""Compare a Spark result with DuckDB running the job's reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "card_txns",
    "category_codes",
    "score_requests",
    "prediction_log",
    "scored_labels",
    "feature_importances",
    "model_baselines",
]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        return pd.Timestamp(v).to_datetime64()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) == 1):
        return tuple(_normal(x) for x in list(v))
    if isinstance(v, dict):
        return tuple(sorted((k, _normal(x)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if v is pd.NaT:
        return None
    return v


def frames_equal(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between the Spark result and the expected rows (as a list of messages)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns {list(got.columns)} != {list(expected.columns)}")
        return problems
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
        return problems

    def rows(frame):
        out = []
        for rec in frame.itertuples(index=False):
            out.append(tuple(_normal(v) for v in rec))
        return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))

    for a, b in zip(rows(got), rows(expected)):
        for name, x, y in zip(got.columns, a, b):
            if x is None or y is None:
                if not (x is None and y is None):
                    problems.append(f"{name}: {x!r} != {y!r} in {a}")
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{name}: {x!r} != {y!r} in {a}")
            elif x != y:
                problems.append(f"{name}: {x!r} != {y!r} in {a}")
        if len(problems) > 10:
            break
    return problems
