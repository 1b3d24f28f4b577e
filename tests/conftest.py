"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os

import duckdb
import pytest

from helixframe.session import build_session

TABLES = ["alignments", "read_groups", "sam_lines", "fasta_lines", "known_variants"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4,
                            conf={"spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


def scale_folder(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def duckdb_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalise(rows, columns):
    """Rows as sorted tuples of strings, floats rounded, arrays as lists."""
    out = []
    for row in rows:
        vals = []
        for c in columns:
            v = row[c]
            if v is None or (isinstance(v, float) and v != v):
                vals.append("None")
            elif isinstance(v, float):
                vals.append(repr(round(v, 6)))
            elif isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
                vals.append(repr([x for x in (v.tolist() if hasattr(v, "tolist") else v)]))
            elif isinstance(v, dict):
                vals.append(repr(sorted(v.items())))
            else:
                vals.append(str(v))
        out.append(tuple(vals))
    return sorted(out)
