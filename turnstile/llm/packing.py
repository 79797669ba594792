"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. Each task packs the
documents that it reads, in rounds of bounded size, so nothing is shuffled, and what is left in
poorly filled sequences after a round joins the next one.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from turnstile.llm.subwords import SubwordEncoder, tokenizer_json
from turnstile.llm.words import column, text_blocks
from turnstile.operators.pages import ensure_workers_can_import
from turnstile.sources.tables import read_table

#: Tokens that a task gathers before it packs them.
ROUND_TOKENS = 16 << 20


def best_two_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of indices into ``lengths``, each summing to ``size`` at most.

    A bin takes the longest item that fits, again and again. If a gap is left, its smallest item
    makes way for the two unpacked items that fill the wider gap best, if they fill it better.
    """
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    for i, n in enumerate(lengths):
        waiting[n].append(i)
    count = np.array([len(w) for w in waiting])
    present = np.flatnonzero(count).tolist()

    def take(n: int) -> int:
        count[n] -= 1
        if not count[n]:
            del present[bisect_right(present, n) - 1]
        return waiting[n].pop()

    bins = []
    while present:
        bin_, gap = [], size
        while present and present[0] <= gap:
            n = present[bisect_right(present, gap) - 1]
            bin_.append(take(n))
            gap -= n
        if gap and present:
            least = lengths[bin_[-1]]
            a, b = best_pair(count, least + gap)
            if a + b > least:
                out = bin_.pop()
                bin_ += [take(a), take(b)]
                waiting[least].append(out)
                count[least] += 1
                if count[least] == 1:
                    insort(present, least)
        bins.append(bin_)
    return bins


def best_pair(count: np.ndarray, room: int) -> tuple[int, int]:
    """Two available lengths with the largest sum up to ``room``; (0, 0) if there are none."""
    a = np.flatnonzero(count[:room])
    at = np.searchsorted(a, room - a, "right") - 1
    at -= (at >= 0) & (a[at] == a) & (count[a] < 2)
    sums = np.where(at >= 0, a + a[at], 0)
    if not len(sums) or not sums.max():
        return 0, 0
    k = int(sums.argmax())
    return int(a[k]), int(a[at[k]])


def released(fills: list[int], size: int, most_left: int) -> list[int]:
    """Indices of the bins to write now: those that are nearly full, and the fullest others until ``most_left`` tokens remain.

    Without the second rule, documents that never fit together would pile up in memory.
    """
    order = sorted(range(len(fills)), key=lambda i: -fills[i])
    left, out = sum(fills), []
    for i in order:
        if fills[i] < 0.98 * size and left <= most_left:
            break
        out.append(i)
        left -= fills[i]
    return out


PIECE = [
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]


def pack_documents(docs: DataFrame, text: str = "text", keep: list[str] | None = None, size: int = 4096,
                   end_id: int = 1, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and place them in sequences of at most ``size`` tokens.

    Each document is its subword ids, then ``end_id``; a null or empty text is ``end_id`` alone. One row
    for each piece: the ``keep`` columns (default: all but the text; one named like a column below
    is left out), ``piece`` from 0, ``start`` (its document's ids before it), ``length``, ``ids`` (unsigned
    32-bit little-endian numbers), ``sequence_id`` and ``offset``, its place there. Repeated rows are packed
    as often as they occur. The tokenizer must split as :class:`SubwordEncoder` says.
    """
    ensure_workers_can_import(docs.sparkSession)
    names = {f.name.lower() for f in PIECE}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names and (keep is not None or c != text)]
    source = docs.select(*[column(docs, c) for c in keep], column(docs, text).cast("string").alias("__text"))
    schema = T.StructType([*(source.schema[c] for c in keep), *PIECE])
    arrow = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in schema])
    json = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer, tokenizer_dir))

    def run(batches):
        encoder = SubwordEncoder(json.value)
        number = TaskContext.get().partitionId() << 32
        rows, pieces, held = [], [], 0  # kept columns of each block; (block, row, piece, start, ids)

        def packed(last: bool):
            nonlocal number, rows, pieces, held
            bins = best_two_fit([len(p[4]) for p in pieces], size)
            full = bins if last else [bins[k] for k in released([sum(len(pieces[i][4]) for i in b) for b in bins], size, ROUND_TOKENS // 2)]
            for lo in range(0, len(full), 256):
                placed = []
                for b in full[lo:lo + 256]:
                    at = 0
                    for i in b:
                        placed.append((i, number, at))
                        at += len(pieces[i][4])
                    number += 1
                of = [pieces[i] for i, _, _ in placed]
                kept = pa.concat_tables([rows[p[0]].slice(p[1], 1) for p in of]).combine_chunks().columns if keep else []
                yield pa.RecordBatch.from_arrays([
                    *(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in kept),
                    pa.array([p[2] for p in of], pa.int32()), pa.array([p[3] for p in of], pa.int64()),
                    pa.array([len(p[4]) for p in of], pa.int64()), pa.array([p[4].astype("<u4").tobytes() for p in of], pa.binary()),
                    pa.array([s for _, s, _ in placed], pa.int64()), pa.array([a for _, _, a in placed], pa.int64())], schema=arrow)
            done = {i for b in full for i in b}
            left = [p for i, p in enumerate(pieces) if i not in done]
            blocks = sorted({p[0] for p in left})
            renumbered = {b: k for k, b in enumerate(blocks)}
            rows, pieces = [rows[b] for b in blocks], [(renumbered[p[0]], *p[1:]) for p in left]
            held = sum(len(p[4]) for p in pieces)

        for batch in batches:
            for part in text_blocks(batch, "__text"):
                ids, at, first = encoder.encode(part.column("__text"))
                bounds = at[first]
                rows.append(pa.Table.from_batches([part]).select(keep))
                for r in range(part.num_rows):
                    own = np.append(ids[bounds[r]:bounds[r + 1]], np.int32(end_id)).astype(np.uint16 if ids.max(initial=end_id) < 1 << 16 else np.int32)
                    pieces += [(len(rows) - 1, r, k, lo, own[lo:lo + size]) for k, lo in enumerate(range(0, len(own), size))]
                    held += len(own)
                if held > ROUND_TOKENS:
                    yield from packed(last=False)
        yield from packed(last=True)

    return source.mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), keep=["doc_id"])
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
