"""Order MinHash fingerprints of texts, in DataFrame functions alone.

The items of a text are its runs of ten characters, each numbered by how often the same run came before. A
hash deals them into 64 classes. The two items of smallest hash in each class, kept in the order of the
text, are hashed together. Such a pair survives an edit only if both items and their order do, so the share
of equal pairs follows the edit distance and not only the common words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_CHARS = 10
#: Runs are cut from pieces of a text that begin so many characters apart, as reaching a character means passing all before it.
PIECE_CHARS = 31
#: An item packed into a long: 36 bits of hash, whose first 6 are its class, and 28 bits of place in the text. The last 5 of
#: these count from 1 within a piece, so that a place is put together from bits; sums, checked for overflow, take longer.
PLACE_BITS, CLASS_SHIFT, IN_PIECE_BITS = 28, 58, 5
PLACE_MASK, CLASS_MASK, IN_PIECE_MASK = ((1 << bits) - 1 for bits in (PLACE_BITS, CLASS_SHIFT, IN_PIECE_BITS))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``: the fingerprint of column ``text`` as an array of up to 64 numbers.

    Each number holds its class and 32 bits of hash, one for each class that has items. Equal texts have equal
    fingerprints. A text of fewer than ten characters is one item; a null text counts as empty. Store the result
    before filtering on the fingerprint: a filter pushed below it would work it out many times over.
    """
    pieces, items, firsts, repeats, begins, laters, every, two = (
        f"_{name}_{part}" for part in ("pieces", "items", "firsts", "repeats", "begins", "laters", "every", "two")
    )
    differs = lambda x, y, shift: F.shiftrightunsigned(x.bitwiseXOR(y), shift) != 0
    overlapping = f"(?s)(?=(.{{{RUN_CHARS},{PIECE_CHARS + RUN_CHARS - 1}}})).{{1,{PIECE_CHARS}}}"
    whole = F.coalesce(text, F.lit(""))
    docs = docs.withColumn(pieces, F.when(F.length(whole) < RUN_CHARS, F.array(whole)).otherwise(F.regexp_extract_all(whole, F.lit(overlapping), F.lit(1))))

    def runs(piece: Column, number: Column) -> Column:
        def item(place: Column) -> Column:
            run = F.substring(piece, place.bitwiseAND(F.lit(IN_PIECE_MASK)), F.lit(RUN_CHARS))
            return F.shiftleft(F.xxhash64(run), PLACE_BITS).bitwiseOR(place.cast("long"))

        start = F.shiftleft(number, IN_PIECE_BITS).bitwiseOR(F.lit(1))
        return F.transform(F.sequence(start, start + F.greatest(F.length(piece) - RUN_CHARS, F.lit(0))), item)

    def items_of(piece: Column, number: Column) -> Column:
        # Bytes are reached at once, characters only by passing those before them; pieces of one-byte characters hash alike as either.
        as_bytes = F.get(F.transform(F.array(piece.cast("binary")), lambda piece: runs(piece, number)), F.lit(0))
        return F.when(F.length(piece) == F.octet_length(piece), as_bytes).otherwise(runs(piece, number))

    docs = docs.withColumn(items, F.sort_array(F.flatten(F.transform(pieces, items_of))))

    # Equal runs now stand together in the order of the text. The first keeps its hash, later ones get a new one.
    def behind(sorted_items: str, n: int, keeps: Callable[[Column, Column], Column]) -> Column:
        """The items that ``keeps`` accepts, given the item ``n`` places before and the item itself."""
        later = F.slice(sorted_items, F.lit(n + 1), F.size(sorted_items))
        return F.array_compact(F.zip_with(sorted_items, later, lambda before, x: F.when(keeps(before, x), x)))

    docs = docs.withColumn(repeats, behind(items, 1, lambda before, x: x <= before.bitwiseOR(F.lit(PLACE_MASK))))
    docs = docs.withColumn(firsts, F.array_except(items, repeats))
    is_begin = lambda i: F.coalesce(differs(F.get(repeats, i), F.get(repeats, i - 1), PLACE_BITS), F.lit(True))
    docs = docs.withColumn(begins, F.filter(F.sequence(F.lit(0), F.size(repeats)), is_begin))

    def numbered(x: Column, number: Column) -> Column:
        hashed = F.xxhash64(F.shiftright(x, PLACE_BITS), number)
        return F.shiftleft(hashed, PLACE_BITS).bitwiseOR(x.bitwiseAND(F.lit(PLACE_MASK)))

    def renumbered(begin: Column, k: Column) -> Column:
        return F.transform(F.slice(repeats, begin + 1, F.get(begins, k + 1) - begin), numbered)

    later = F.flatten(F.transform(F.slice(begins, F.lit(1), F.size(begins) - 1), renumbered))

    def two_of_each(sorted_items: str) -> Column:
        return F.concat(F.slice(sorted_items, 1, 2), behind(sorted_items, 2, lambda before, x: x > before.bitwiseOR(F.lit(CLASS_MASK))))

    # Both lists are cut to two items of each class before they are merged, so that the long one is sorted only once.
    docs = docs.withColumn(laters, F.sort_array(later))
    docs = docs.withColumn(every, F.sort_array(F.concat(two_of_each(firsts), two_of_each(laters))))
    docs = docs.withColumn(two, two_of_each(every))
    kind = lambda x: F.shiftrightunsigned(x, CLASS_SHIFT)
    starts = F.filter(F.sequence(F.lit(0), F.size(two) - 1), lambda i: (i == 0) | (kind(F.get(two, i)) != kind(F.get(two, i - 1))))

    def pair(i: Column) -> Column:
        a, b = F.get(two, i), F.get(two, i + 1)
        place = lambda x: x.bitwiseAND(F.lit(PLACE_MASK))
        item = lambda x: F.shiftright(x, PLACE_BITS)
        both = F.when(place(a) < place(b), F.xxhash64(item(a), item(b))).otherwise(F.xxhash64(item(b), item(a)))
        value = F.when(kind(a) == kind(b), both).otherwise(F.xxhash64(item(a)))
        return F.shiftleft(kind(a), 32).bitwiseOR(F.shiftrightunsigned(value, 32))

    docs = docs.withColumn(name, F.transform(starts, pair))
    return docs.drop(pieces, items, firsts, repeats, begins, laters, every, two)


def likeness(a: str, b: str) -> Column:
    """Share of equal pairs among the classes that either fingerprint fills, from 0 to 1."""
    kinds = lambda c: F.transform(c, lambda x: F.shiftright(x, 32))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(kinds(a), kinds(b)))


def written(fingerprint: str) -> Column:
    """A fingerprint as text: ten hexadecimal digits for each pair."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 10, "0")), "")


def with_next(docs: DataFrame, columns: list[str], fingerprint: str | None = None) -> DataFrame:
    """Add ``next_<column>`` from the next row by descending doc_id; after the last row comes the first.

    Rows are dealt to ranges of doc_id, and each range also gets a copy of the first row of the range
    behind it, so that no task sees all rows. Equal doc_ids follow each other in descending order of the
    columns; null doc_ids come last. A single row is followed by itself.

    With ``fingerprint``, a column of that name is added, which holds the fingerprint of the first of the columns, and
    ``next_<fingerprint>`` beside it. Each row's is worked out once, after the copies are made.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    limits = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []
    ranges = F.array(*map(F.lit, sorted(set(limits), reverse=True))) if limits else F.array().cast("array<long>")
    docs = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), len(limits) + 1).otherwise(F.size(F.filter(ranges, lambda limit: limit >= F.col("doc_id")))))
    order = [F.desc_nulls_last(c) for c in ("doc_id", *columns)]
    heads = docs.groupBy("_range").agg(F.max("doc_id").alias("_head"))
    around = Window.orderBy("_range")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.withColumn("_before", F.coalesce(F.lag("_range").over(around), F.last("_range").over(whole)))
    copies = docs.join(F.broadcast(heads), "_range").where(F.col("doc_id").eqNullSafe(F.col("_head")))
    copies = copies.withColumn("_n", F.row_number().over(Window.partitionBy("_range").orderBy(*order))).where("_n = 1")
    copies = copies.withColumn("_range", F.col("_before")).drop("_head", "_before", "_n").withColumn("_copy", F.lit(True))
    rows = docs.withColumn("_copy", F.lit(False)).unionByName(copies)
    if fingerprint:
        rows = with_fingerprint(rows, columns[0], fingerprint)
    line = Window.partitionBy("_range").orderBy("_copy", *order)
    return rows.select("*", *(F.lead(c).over(line).alias(f"next_{c}") for c in (*columns, *filter(None, [fingerprint])))).where("not _copy").drop("_copy", "_range")
