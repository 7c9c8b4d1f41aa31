import os
import tempfile

import duckdb
import pandas as pd
import pytest

from keyflow.session import local_session

TABLES = ["user_log", "text_lines", "user_frames", "schemas", "source_rows"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="keyflow-test-")
    s = local_session("keyflow-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s
    s.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="keyflow-run-")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _normalize(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else
                           (tuple(v) if hasattr(v, "__len__") and not isinstance(v, (str, dict)) else v))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, keys: list[str]) -> None:
    got = _normalize(spark_df.toPandas())
    exp = _normalize(expected)
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    exp = exp[list(got.columns)]
    assert len(got) == len(exp), (len(got), len(exp))
    got = got.sort_values(keys).reset_index(drop=True)
    exp = exp.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        g, e = got[c], exp[c]
        if pd.api.types.is_numeric_dtype(g) and pd.api.types.is_numeric_dtype(e):
            assert ((g.fillna(-1) == e.fillna(-1))).all(), c
        else:
            mism = [(i, a, b) for i, (a, b) in enumerate(zip(g, e))
                    if not (a == b or (pd.isna(a) if not hasattr(a, "__len__") else False)
                            and (pd.isna(b) if not hasattr(b, "__len__") else False))]
            assert not mism, (c, mism[:5])
