"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two random places between units (words of ASCII letters, or single other characters). The middle
then goes to the end, behind markers. The cuts are numbers of units, while strings are cut by code points; an
indexable skip list translates one into the other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.llm.words import column
from turnstile.operators.pages import ensure_workers_can_import
from turnstile.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Nodes that one node of the lane above spans.
FAN = 16


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit of a text."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lower = points | 32
    letter = (lower >= 97) & (lower <= 122) & (points < 128)
    begins = np.ones(len(points), bool)
    begins[1:] = ~(letter[1:] & letter[:-1])
    return np.diff(np.append(np.flatnonzero(begins), len(points)))


class SkipList:
    """Units of a text in lanes. A node carries how many units and how many code points it spans."""

    def __init__(self, widths: np.ndarray):
        self.size = len(widths)
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > FAN:
            heads = np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append(tuple(np.add.reduceat(w, heads) for w in self.lanes[-1]))

    def code_points(self, rank: int) -> int:
        """Code points of the first ``rank`` units: run along each lane as far as the rank allows, then go down."""
        node = units = points = 0
        for unit_width, point_width in reversed(self.lanes):
            node *= FAN
            while node < len(unit_width) and units + unit_width[node] <= rank:
                units += unit_width[node]
                points += point_width[node]
                node += 1
        return int(points)


FIELDS = [T.StructField("units", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
          T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())]


def fill_in_middle(docs: DataFrame, text: str = "text", id: str = "doc_id", seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> DataFrame:
    """Replace each text by its rearranged form.

    Adds ``units`` (in the text), ``form``, ``prefix_chars`` and ``middle_chars`` (null for plain texts) and ``output``;
    a column with one of these names is replaced, the text is dropped and all others stay. Forms: 'psm' is prefix,
    suffix, middle behind a marker each; 'spm' has the suffix first; 'plain' is the text as it was. Texts that hold a
    marker, and empty ones, are always plain; null is an empty text. Cuts and form depend only on ``seed`` and the
    row's id (null: an empty id), so repeated rows and repeated runs give the same result.
    """
    ensure_workers_can_import(docs.sparkSession)
    names = {f.name for f in FIELDS}
    keep = [c for c in docs.columns if c != text and c.lower() not in names]
    source = docs.select(*[column(docs, c) for c in keep], F.coalesce(column(docs, id).cast("string"), F.lit("")).alias("__id"),
                         F.coalesce(column(docs, text).cast("string"), F.lit("")).alias("__text"))
    fields = [*source.schema.fields[:len(keep)], *FIELDS]
    # Numbered columns on the way through Python, as names may hold dots.
    source = source.toDF(*[f"c{i}" for i in range(len(source.columns))])
    schema = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)])
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def arrange(key: str, text: str) -> tuple:
        units = SkipList(unit_widths(text))
        digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
        first, second, plain, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or any(m in text for m in MARKERS) or plain % 100 >= 100 - plain_percent:
            return units.size, "plain", None, None, text
        a, b = (units.code_points(rank) for rank in sorted((first % (units.size + 1), second % (units.size + 1))))
        if order % 100 < suffix_first_percent:
            return units.size, "spm", a, b - a, "".join((SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]))
        return units.size, "psm", a, b - a, "".join((PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]))

    def run(batches):
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                made = zip(*(arrange(k.as_py(), t.as_py()) for k, t in zip(part.column(len(keep)), part.column(len(keep) + 1))))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *(pa.array(v, t) for v, t in zip(made, types))], schema.names)

    return source.mapInArrow(run, schema).toDF(*[f.name for f in fields])


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one. Its parts hold no marker, so the first of each kind is the real one."""
    prefix, suffix, middle = (F.locate(m, output) for m in MARKERS)

    def part(start: Column, end: Column) -> Column:
        return F.substring(output, start + 3, end - start - 3)

    last = F.substring(output, middle + 3, F.char_length(output))
    return (F.when(form == "psm", F.concat(part(prefix, suffix), last, part(suffix, middle)))
            .when(form == "spm", F.concat(part(prefix, middle), last, part(suffix, prefix))).otherwise(output))


def documents_with_missing_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Form and cuts of every rearranged document, with digests of its output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
