"""Fingerprints of texts that tell which paragraphs differ between two versions.

A text's paragraphs are digested, and the digests are added to an invertible
Bloom lookup sketch: each digest goes into one cell of each of three tables,
and a cell is the XOR of its digests.  Subtracting one sketch from another
(XOR again) cancels what both texts hold.  A digest carries a checksum of
itself, so a cell that is left with a single one shows it; taking that digest
out of its other cells shows more, until nothing is left.  If some digests
keep sharing cells, both texts are sketched again in larger tables.

Everything here is a column expression of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters after which a long line counts as another paragraph.
PARAGRAPH = 128
#: Slots of the first table of the fingerprint itself, and of the sketches tried after it.
SMALLEST, LARGER = 4, [8 << i for i in range(10)]
#: Paragraphs that are compared in one sketch; longer texts are compared in parts, by ranges of digests.
PART = 12
#: Times that a sketch is searched for single digests.
PASSES = 12
#: The bits of a digest that hold the checksum of the others.
CHECKSUM = (1 << 20) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _number(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _checked(digest: Column) -> Column:
    own = digest.bitwiseAND(_number(~CHECKSUM))
    return own.bitwiseOR(F.xxhash64(own).bitwiseAND(_number(CHECKSUM)))


def paragraphs(text: Column) -> Column:
    """The distinct digests of a text's lines, in order; long lines count as several, and a null text has none."""
    found = F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PARAGRAPH}}}"), F.lit(0))
    digests = F.sort_array(F.array_distinct(F.transform(found, lambda p: _checked(F.xxhash64(p)))))
    return F.coalesce(digests, F.array().cast("array<bigint>"))


def sketch(digests: Column, slots: Column) -> Column:
    """The cells of three tables of about ``slots`` slots, a power of two.

    Table sizes have no common factor, so digests that share all cells of one
    sketch part in a larger one.
    """
    cell = lambda size, slot: F.aggregate(
        digests, _number(0), lambda sum, digest: F.when(F.pmod(digest, size) == slot, sum.bitwiseXOR(digest)).otherwise(sum)
    )
    table = lambda size: F.transform(F.sequence(_number(0), size - 1), lambda slot: cell(size, slot))
    return F.concat(*(_let(slots + more, table) for more in (0, 1, 3)))


def _minus(before: Column, after: Column) -> Column:
    return F.zip_with(before, after, lambda a, b: a.bitwiseXOR(b))


def peel(left: Column, slots: Column) -> Column:
    """The digests in a difference of two sketches of ``slots`` slots; null if some cannot be told apart."""
    state = lambda cells, found, done: F.struct(cells.alias("cells"), found.alias("found"), done.alias("done"))
    single = lambda cells: F.array_distinct(F.filter(cells, lambda cell: (cell != 0) & (cell == _checked(cell))))
    step = lambda s: _let(
        single(s["cells"]),
        lambda new: F.when(F.size(new) == 0, state(s["cells"], s["found"], F.lit(True))).otherwise(
            state(_minus(s["cells"], sketch(new, slots)), F.concat(s["found"], new), F.lit(False))
        ),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(PASSES)),
        state(left, F.array().cast("array<bigint>"), F.lit(False)),
        lambda s, _: F.when(s["done"], s).otherwise(step(s)),
        lambda s: F.when(~F.exists(s["cells"], lambda cell: cell != 0), s["found"]),
    )


def _compare(before: Column, after: Column, slots: Column) -> Column:
    return peel(_minus(sketch(before, slots), sketch(after, slots)), slots)


def _edges(digests: Column, parts: Column) -> Column:
    """Where each of ``parts`` equal ranges of all digests begins in the sorted ``digests``, and where the last one ends."""
    steps = F.sequence(F.ceil(F.log2(F.size(digests) + F.lit(1))).cast("int"), F.lit(0), F.lit(-1))
    width = F.lit(float(1 << 64)) / parts

    def first(start: Column) -> Column:
        return F.aggregate(
            steps,
            F.lit(0),
            lambda at, step: _let(
                at + F.call_function("shiftleft", F.lit(1), step),
                lambda to: F.when((to <= F.size(digests)) & (F.get(digests, to - 1) < start), to).otherwise(at),
            ),
        )

    start = lambda part: part * width - F.lit(float(1 << 63))
    ends = lambda part: F.when(part == 0, 0).when(part == parts, F.size(digests)).otherwise(_let(start(part), first))
    return F.transform(F.sequence(F.lit(0), parts), ends)


def differences(before: Column, after: Column) -> Column:
    """The digests that only one of two texts has, from the ``paragraphs`` of both.

    The small fingerprints are compared first.  Where they hold too many
    differences, ranges of digests are compared in sketches that grow until
    they can be peeled.
    """
    enlarge = lambda a, b: F.aggregate(
        F.array(*map(_number, LARGER)),
        F.lit(None).cast("array<bigint>"),
        lambda found, slots: F.coalesce(found, _compare(a, b, slots)),
    )
    cut = lambda digests, edges, part: F.slice(
        digests, F.get(edges, part) + 1, F.get(edges, part + 1) - F.get(edges, part)
    )
    in_parts = lambda parts: _let(
        F.struct(_edges(before, parts).alias("before"), _edges(after, parts).alias("after")),
        lambda edges: F.flatten(
            F.transform(
                F.sequence(F.lit(0), parts - 1),
                lambda part: _let(
                    F.struct(cut(before, edges["before"], part).alias("a"), cut(after, edges["after"], part).alias("b")),
                    lambda two: enlarge(two["a"], two["b"]),
                ),
            )
        ),
    )
    parts = F.ceil((F.size(before) + F.size(after)) / F.lit(float(PART))).cast("int")
    return F.coalesce(_compare(before, after, _number(SMALLEST)), _let(parts, in_parts))


def fingerprint(digests: Column) -> Column:
    """A text's number of ``paragraphs`` and the cells of its smallest sketch, in hexadecimal."""
    cells = F.transform(sketch(digests, _number(SMALLEST)), lambda cell: F.hex(cell))
    return F.concat_ws(":", F.hex(F.size(digests)), F.array_join(cells, "."))


def likeness(before: Column, after: Column) -> Column:
    """The share of all paragraphs of two texts that both have, 1 for two texts without any."""
    both = (F.size(before) + F.size(after)).cast("double")
    return _let(
        F.size(differences(before, after)), lambda n: F.when(both == 0, 1.0).otherwise((both - n) / (both + n))
    )
