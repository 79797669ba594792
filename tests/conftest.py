import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="turnstile-test-")
    s = (SparkSession.builder.master("local[4]")
         .appName("turnstile-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", work)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def rows_of(df, cols=None, digits=6):
    """Rows as sorted tuples with doubles rounded, for order-free comparison."""
    out = []
    for r in df.collect():
        vals = [r[c] for c in (cols or df.columns)]
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in vals))
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
