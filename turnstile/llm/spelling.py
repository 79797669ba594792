"""Groups of spelling variants: which rare words are one edit away from a more frequent one.

Near words are found by running through sorted lists. Neighbours in a sorted list begin alike, so the rows of the edit
matrix that belong to the common beginning are kept from one word to the next, and once a beginning is more than one
edit away, all words that share it are passed over.

The lists are made small by what near words have in common: cut a word into parts, and one edit leaves all but one part
as they were. Words are therefore listed together if they agree on everything but one part.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.components import stored
from turnstile.llm.words import column
from turnstile.operators.pages import ensure_workers_can_import

#: Parts that a word is cut into at first. Lists longer than LONGEST_LIST are cut further, down to a part of one letter.
PARTS, LONGEST_LIST = 4, 5000
WORD = "[A-Za-zÀ-ÿ]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    # Much faster, and the same where no other character has a lower-case form.
    simple = ~text.rlike("[^\\x00-\\x7Fß-ÿ]")
    return F.when(simple, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def letter_words(docs: DataFrame, text: str = "text", keep: list[str] = ()) -> DataFrame:
    """Every word of every text as a row (``keep`` columns, word): runs of Latin letters, A-Z in lower case. Null has none."""
    return docs.select(*[column(docs, c) for c in keep],
                       F.explode(F.regexp_extract_all(lower_ascii(column(docs, text).cast("string")), F.lit(WORD), 0)).alias("word"))


def near_pairs(words: list[str], shared: int = 0) -> Iterator[tuple[int, int, int]]:
    """(i, j, place of the first difference) for all i < j whose words are exactly one edit apart.

    ``words`` are distinct, sorted, agree on their first ``shared`` letters and differ in length by one at most. A row of
    the edit matrix is kept only where it can be at most one: at the diagonal and beside it.
    """
    common = [shared] * len(words)  # letters that a word has in common with the one before
    for j in range(1, len(words)):
        a, b, k = words[j - 1], words[j], shared
        most = min(len(a), len(b))
        while k < most and a[k] == b[k]:
            k += 1
        common[j] = k
    for i in range(len(words) - 1):
        query, size = words[i] + "\0\0", len(words[i])
        # Up to the letters that a word shares with the query, rows are (1, 0, 1). ``rows`` has those behind.
        alike, rows, j = size, [], i + 1
        while j < len(words):
            same, word = common[j], words[j]
            if same <= alike:
                alike, rows = same, []
            else:
                del rows[same - alike:]
            depth = alike + len(rows)
            below, on, above = rows[-1] if rows else (1 if alike else 2, 0, 1)
            length = len(word)
            while depth < length:
                letter = word[depth]
                if letter != query[depth - 1]:
                    below += 1
                if below > on + 1:
                    below = on + 1
                if letter != query[depth]:
                    on += 1
                if on > above + 1:
                    on = above + 1
                if on > below + 1:
                    on = below + 1
                depth += 1
                if letter != query[depth]:
                    above += 1
                if above > on + 1:
                    above = on + 1
                if below > 1 and on > 1 and above > 1:
                    j += 1
                    while j < len(words) and common[j] >= depth:
                        j += 1
                    break
                rows.append((below, on, above))
            else:
                if (below, on, above)[size - length + 1] == 1:
                    yield i, j, alike
                j += 1


def _listed(words: DataFrame, least_length: int, longest_list: int) -> DataFrame:
    """Each word in every list that may hold near words: (key, size, start, end, word, n).

    A list is for pairs whose shorter word has ``size`` letters and whose edit lies in its letters start to end.
    """
    size, length = F.col("size"), F.char_length("word")
    bound = [F.floor(size * i / PARTS).cast("int") for i in range(PARTS + 1)]
    parts = F.array(*[F.struct(a.alias("start"), b.alias("end")) for a, b in zip(bound, bound[1:])])
    key = F.xxhash64("size", "start", "end", F.substring("word", F.lit(1), F.col("start")),
                     F.substring("word", length - size + F.col("end") + 1, size - F.col("end"))).alias("key")

    def keyed(df: DataFrame, spans: Column) -> DataFrame:
        return df.select("size", "word", "n", F.explode(spans).alias("span")).select("size", "word", "n", "span.*").select(
            key, "size", "start", "end", "word", "n")

    sizes = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(size >= least_length)
    out = keyed(sizes, F.filter(parts, lambda p: (p["start"] < p["end"]) | (p["end"] == size)))
    while True:
        long = stored(out.where(F.col("end") - F.col("start") > 1).groupBy("key").count().where(F.col("count") > longest_list).select("key"), "long-lists")
        if long.isEmpty():
            return out
        middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
        halves = F.array(F.struct("start", middle.alias("end")), F.struct(middle.alias("start"), "end"))
        out = stored(out.join(long, "key", "left_anti").unionByName(keyed(out.join(long, "key", "left_semi"), halves)), "lists")


def _neighbours(lists: DataFrame) -> DataFrame:
    """(word, n_near, n_best, best) of the words that have near words in some list, one row for each such list."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("n_best", pa.int64()), ("best", pa.string())])

    def search(size: int, start: int, end: int, words: list[str], counts: list[int]) -> list[tuple]:
        found: dict[int, list] = {}
        for i, j, place in near_pairs(words, start):
            a, b = words[i], words[j]
            # Lists overlap; a pair counts in the one whose part holds its first difference. Keys are hashes, so the
            # rest is compared as well.
            if min(len(a), len(b)) == size and (place < end or end == size) and a[len(a) - size + end:] == b[len(b) - size + end:]:
                for x, y in ((i, j), (j, i)):
                    near = found.setdefault(x, [0, 0, ""])
                    near[0] += 1
                    if counts[y] > near[1] or counts[y] == near[1] and words[y] < near[2]:
                        near[1:] = counts[y], words[y]
        return [(words[x], *near) for x, near in found.items()]

    def run(batches):
        now, words, counts, out = None, [], [], []
        for batch in batches:
            keys, sizes, starts, ends, texts, ns = (c.to_pylist() for c in batch.columns)
            for key, size, start, end, word, n in zip(keys, sizes, starts, ends, texts, ns):
                # The first letters are compared too, so that two lists of equal hash stay apart.
                list_ = (key, size, start, end, word[:start])
                if list_ != now:
                    if len(words) > 1:
                        out += search(*now[1:4], words, counts)
                    now, words, counts = list_, [], []
                words.append(word)
                counts.append(n)
            if len(out) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), schema)], schema=schema)
                out = []
        if len(words) > 1:
            out += search(*now[1:4], words, counts)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), schema)], schema=schema)

    return (lists.repartition("key").sortWithinPartitions("key", "size", "start", "end", "word")
            .mapInArrow(run, "word string, n_near long, n_best long, best string"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of forms. Every round doubles the steps taken; counts double along a
    chain, so there are few."""
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, word: str = "word", least_length: int = 5, least_count: int = 3, ratio: float = 2,
                      longest_list: int = LONGEST_LIST) -> DataFrame:
    """Group words with the more frequent word that they are probably a variant of.

    ``words`` has one row for each occurrence; other columns are ignored, null is no word. Taken are words of at least
    ``least_length`` letters and ``least_count`` occurrences. Two words are near if one letter inserted, deleted or
    replaced turns one into the other. One row per word: word, n (occurrences), n_near (near words), form (the most
    frequent near word, the first in code-point order of several, if it occurs at least ``ratio`` times as often;
    else null), form_n (its occurrences), root (the last word on following forms; the word itself without one).
    """
    ensure_workers_can_import(words.sparkSession)
    counted = words.select(column(words, word).cast("string").alias("word")).where(F.char_length("word") >= least_length)
    counted = stored(counted.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "word-counts")
    best = F.min(F.struct((-F.col("n_best")).alias("rank"), "best")).alias("b")
    near = _neighbours(_listed(counted, least_length, longest_list)).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    likely = -F.col("b.rank") >= ratio * F.col("n")
    out = stored(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("b.best")).alias("form"),
        F.when(likely, -F.col("b.rank")).alias("form_n")), "near-words")
    return out.join(_roots(out.where("form IS NOT NULL")), "word", "left").withColumn("root", F.coalesce("root", "word"))
