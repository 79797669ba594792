"""Spark operators over tables of captured HTML pages.

A page is one row with an ``html`` column. Parsing runs in ``mapInArrow``
tasks, one pass per page, and returns nested arrays so that everything
after the parse (choosing a table, picking a link, exploding rows) is a
JVM-side array expression with no shuffle. Only the page key columns and
the html go into Python; select before parsing so Catalyst prunes the rest.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.sources import fs
from turnstile.sources.tables import work_dir

TABLE_TYPE = T.StructType([
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("links", T.ArrayType(T.ArrayType(T.StringType()))),
])

# Pages handed to Python per output batch; pages can be large, so keep batches modest.
_PAGES_PER_BATCH = 256


def ensure_workers_can_import(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application.

    The zip is built in memory and written to the session's shared work folder,
    from where Spark distributes it to every executor.
    """
    sc = spark.sparkContext
    key = "turnstile.shipped." + sc.applicationId
    if spark.conf.get(key, None):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    path = f"{work_dir(spark).rstrip('/')}/turnstile-py-{uuid.uuid4().hex[:12]}.zip"
    fs.write_bytes(spark, path, buf.getvalue())
    sc.addPyFile(path)
    spark.conf.set(key, "1")


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def parse_pages(pages: DataFrame, keep: list[str], html_col: str = "html", *,
                tables: bool = True, row_links: bool = False,
                block: tuple[str, str | None] | None = None,
                class_of: str | None = None) -> DataFrame:
    """Parse each page once.

    Output: the ``keep`` columns plus, as requested,
    ``tables`` (array of struct table_idx, headers, rows, links), ``blocks``
    (array of link arrays, one per ``block=(tag, css_class)`` element) and
    ``id_class`` (class attribute of the ``tag#id`` element named by
    ``class_of``). Null html gives empty arrays and a null class.
    Pages are parsed where they are read, so raw html is never shuffled; the
    number of tasks follows from the splits of the stored table.
    """
    spark = pages.sparkSession
    ensure_workers_can_import(spark)
    src = pages.select(*keep, F.col(html_col).alias("__html"))
    fields = [src.schema[c] for c in keep]
    out_fields = list(fields)
    if tables:
        out_fields.append(T.StructField("tables", T.ArrayType(TABLE_TYPE)))
    if block is not None:
        out_fields.append(T.StructField("blocks", T.ArrayType(T.ArrayType(T.StringType()))))
    if class_of is not None:
        out_fields.append(T.StructField("id_class", T.StringType()))
    out_schema = T.StructType(out_fields)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_fields])
    want_links = row_links

    def run(batches):
        from turnstile.functions import html as H

        for batch in batches:
            n = batch.num_rows
            for lo in range(0, n, _PAGES_PER_BATCH):
                part = batch.slice(lo, _PAGES_PER_BATCH)
                cols = {c: part.column(c) for c in keep}
                docs = part.column("__html").to_pylist()
                out = {}
                if tables:
                    tv = []
                    for d in docs:
                        found = H.page_tables(d) if d is not None else []
                        tv.append([{"table_idx": i, "headers": t["headers"], "rows": t["rows"],
                                    "links": t["links"] if want_links else None}
                                   for i, t in enumerate(found)])
                    out["tables"] = tv
                if block is not None:
                    out["blocks"] = [H.link_blocks(d, block[0], block[1]) if d is not None else []
                                     for d in docs]
                if class_of is not None:
                    out["id_class"] = [H.element_class(d, class_of) if d is not None else None
                                       for d in docs]
                arrays = [cols[c] for c in keep]
                for f in out_fields[len(keep):]:
                    arrays.append(pa.array(out[f.name], type=arrow_schema.field(f.name).type))
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return src.mapInArrow(run, out_schema)


def table_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per body row of every parsed table: keep, table_idx, row_idx, headers, cells, links."""
    t = parsed.select(*keep, F.explode("tables").alias("t"))
    r = t.select(*keep, F.col("t.table_idx").alias("table_idx"), F.col("t.headers").alias("headers"),
                 F.col("t.links").alias("all_links"), F.posexplode("t.rows").alias("row_idx", "cells"))
    return r.select(*keep, "table_idx", F.col("row_idx").cast("int").alias("row_idx"), "headers",
                    "cells", F.get(F.col("all_links"), F.col("row_idx")).alias("links"))


def page_table_rows(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Every HTML table of every page as (page_id, table_idx, row_idx, headers, cells).

    Headers come from a first row holding ``th`` cells (that row is not a body
    row); cells covered by colspan or rowspan repeat the value; pages without
    tables give nothing.
    """
    parsed = parse_pages(pages.where(F.col("html").isNotNull()), [key])
    return table_rows(parsed, [key]).select(key, "table_idx", "row_idx", "headers", "cells")


def nth_block_link(blocks: str, block: int, link: int):
    """``href`` of link ``link`` in block ``block`` (both from 0); null if either is missing."""
    return F.get(F.get(F.col(blocks), block), link)
