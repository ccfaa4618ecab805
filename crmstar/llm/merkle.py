"""Document fingerprints: Merkle trees over paragraphs and sections.

The leaves are digests of paragraphs (lines, of which long ones fall into
pieces), the nodes above them digests of sections, and the root is a digest
of those.  Equal roots mean equal texts.  Where roots differ, only sections
whose digests differ need a look, and in them the paragraphs that differ.

A section ends after a leaf whose own digest says so.  Text that is put in or
taken out therefore changes the section where it stands, and no later one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a line that make one leaf at most, and how the digest of a section's last leaf begins: one in 16 does.
PIECE, LAST = 64, "0"
#: Hexadecimal digits that a fingerprint keeps of a section's and a leaf's digest.
_NODE, _LEAF = 16, 8
#: Documents are put in order in ranges of about so many bytes of text, and in at least so many ranges.
_RANGE_BYTES, _RANGES = 16 << 20, 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def merkle_fingerprint(text: Column) -> Column:
    """``root|section section ...|leaf leaf ...`` in hexadecimal digits.

    Sections and leaves stand in the text's order.  A null text counts as empty.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\n]{{1,{PIECE}}}\n?|\n"), F.lit(0))
    short = lambda digests, n: F.array_join(F.transform(digests, lambda d: F.substring(d, 1, n)), " ")
    # Leaves are joined with a mark after the last of each section, and parted there again.
    marked = lambda leaves: F.array_join(F.transform(leaves, lambda d: F.when(d.startswith(LAST), F.concat(d, F.lit("|"))).otherwise(d)), "")
    sections = lambda leaves: F.transform(F.split(F.rtrim(marked(leaves), F.lit("|")), r"\|"), lambda joined: F.sha2(joined, 256))
    return _let(F.transform(pieces, lambda p: F.sha2(p, 256)), lambda leaves: _let(sections(leaves), lambda nodes: F.concat_ws(
        "|", F.sha2(F.array_join(nodes, ""), 256), short(nodes, _NODE), short(leaves, _LEAF))))


def _part(fingerprint: Column, number: int) -> Column:
    return F.split(F.split_part(fingerprint, F.lit("|"), F.lit(number)), " ")


def differing_sections(one: Column, other: Column) -> Column:
    """Numbers from 0 of the first text's sections that the other lacks: where it was edited."""
    return _let(_part(one, 2), lambda mine: _let(F.array_except(mine, _part(other, 2)), lambda missing: F.filter(
        F.sequence(F.lit(0), F.size(mine) - 1), lambda k: F.array_contains(missing, mine[k]))))


def likeness(one: Column, other: Column) -> Column:
    """1 for equal roots, else the share of different paragraphs that two texts have in common."""
    shared = lambda a: lambda b: F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))
    leaves = lambda f: F.array_distinct(_part(f, 3))
    return F.when(F.split_part(one, F.lit("|"), F.lit(1)) == F.split_part(other, F.lit("|"), F.lit(1)), F.lit(1.0)).otherwise(
        _let(leaves(one), lambda a: _let(leaves(other), shared(a))))


def with_next_document(docs: DataFrame, columns: list[str], ranges: int) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by ascending ``doc_id``.

    The first row follows the last.  Rows are dealt into about ``ranges``
    ranges of ``doc_id``; the first row of each range is also sent to the end of
    the range before it, so every range is settled by itself.  Rows without an
    id come first; rows with equal ids stand in the order of ``columns``.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    edges = docs.select(F.min(place), F.percentile_approx(place, [i / ranges for i in range(ranges)], 100 * ranges)).first()
    if edges[0] is None:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    starts = sorted({edges[0], *edges[1]})
    # A row's range is looked up in two steps: among every n-th start, then among the n starts from there.
    step = math.isqrt(len(starts)) + 1
    longs = lambda values: F.lit(values).cast("array<long>")
    upto = lambda values: F.size(F.filter(values, lambda s: s <= F.col("_place")))
    home = _let(upto(longs(starts[::step])) * step - step, lambda before: before + upto(F.slice(longs(starts), before + 1, step)))
    homes = _let(home, lambda h: F.when(
        F.col("_place") == F.element_at(longs(starts), h),
        F.array(h, F.when(h == 1, F.lit(len(starts))).otherwise(h - 1))).otherwise(F.array(h)))
    order = Window.partitionBy("_range").orderBy("_guest", "_place", *columns)
    return (docs.withColumn("_place", place).select("*", F.posexplode(homes).alias("_guest", "_range"))
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("_guest = 0").drop("_place", "_guest", "_range"))


def compare_with_edits(docs: DataFrame, share: float = 0.25) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are.

    The edit replaces the last ``share`` of a text's characters by as many
    from the start of the next document.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, edited_sections,
    near_edited, near_next``, one row for each row of ``docs``.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    rows = with_next_document(rows.withColumn("fingerprint", merkle_fingerprint(F.col("text"))), ["text", "fingerprint"],
                              ranges=max(_RANGES, total // _RANGE_BYTES))
    size = F.char_length("text")
    rows = rows.withColumn("n_chars", size.cast("long")).withColumn("cut", F.floor(F.col("n_chars") * share).cast("int"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - F.col("cut")).cast("int")), F.substring("next_text", F.lit(1), F.col("cut")))
    rows = rows.withColumn("edited", edited)
    rows = rows.withColumns({"edited_sha256": F.sha2("edited", 256), "edited_fingerprint": merkle_fingerprint(F.col("edited"))})
    mine, new = F.col("fingerprint"), F.col("edited_fingerprint")
    return rows.select("doc_id", "n_chars", "edited_sha256", mine, new, differing_sections(mine, new).alias("edited_sections"),
                       likeness(mine, new).alias("near_edited"), likeness(mine, F.col("next_fingerprint")).alias("near_next"))
