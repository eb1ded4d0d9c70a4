"""Document fingerprints: a Merkle tree over sections and paragraphs.

Blank lines part sections, line ends part paragraphs, and a paragraph's leaves
are stretches of a sentence or so. Every node is the SHA-256 of its children's
hashes, so equal roots mean equal texts, and where roots differ, the branches
that differ lead to the edit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100 characters, and up to 60 more to the end of the sentence.
LEAF_PATTERN = r"(?s).{1,100}[^.!?]{0,60}[.!?]*\s*"
# A fingerprint shows so many leaves at most, by 12 hexadecimal digits each.
SHOWN_LEAVES = 64
SHOWN_DIGITS = 12


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _node(children: Column, hashes: Callable[[Column], Column], name: str) -> Column:
    """A node over `children`: its hash, and the children under `name`."""
    return _once(children, lambda below: F.named_struct(
        F.lit("hash"), F.sha2(F.array_join(hashes(below), ""), 256), F.lit(name), below
    ))


def tree(text: Column) -> Column:
    """The Merkle tree of `text`, null being empty text.

    A node is a struct of its `hash` and its children: `sections` of the root,
    `paragraphs` of a section and `leaves`, plain hashes, of a paragraph.
    """
    leaves = lambda part: F.transform(F.regexp_extract_all(part, F.lit(LEAF_PATTERN), F.lit(0)), lambda leaf: F.sha2(leaf, 256))
    hashes = lambda nodes: F.transform(nodes, lambda node: node["hash"])
    paragraph = lambda part: _node(leaves(part), lambda below: below, "leaves")
    section = lambda part: _node(F.transform(F.split(part, "\n", -1), paragraph), hashes, "paragraphs")
    return _node(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section), hashes, "sections")


def fingerprint(text: Column) -> Column:
    """The root of the text's tree and its smallest distinct leaves, as text of bounded length.

    The root decides on equality. The smallest hashes are a random sample of all
    leaves, and the same sample wherever the same leaves occur.
    """

    def shown(node: Column) -> Column:
        leaves = F.flatten(F.flatten(F.transform(node["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["leaves"]))))
        short = F.array_distinct(F.transform(leaves, lambda leaf: F.substring(leaf, 1, SHOWN_DIGITS)))
        return F.concat_ws("|", node["hash"], F.array_join(F.slice(F.array_sort(short), 1, SHOWN_LEAVES), ","))

    return _once(tree(text), shown)


def likeness(one: Column, other: Column) -> Column:
    """About the share of leaves that the texts of two fingerprints have in common: 1 for equal texts, 0 for none.

    The smallest leaves of both texts together are a sample of all their leaves;
    those of them that both texts have tell the share. With up to
    `SHOWN_LEAVES` leaves in all it is exact.
    """
    leaves = lambda print_: F.filter(F.split(F.substring_index(print_, "|", -1), ","), lambda leaf: leaf != "")

    def share(both: Column) -> Column:
        a, b = both["one"], both["other"]
        sample = F.slice(F.array_sort(F.array_union(a, b)), 1, SHOWN_LEAVES)
        common = F.size(F.array_intersect(sample, F.array_intersect(a, b)))
        # Of the leaves in either text, `common` are in both; each text counts these once.
        return F.coalesce(F.try_divide(2.0 * common, F.size(sample) + common), F.lit(0.0))

    return F.when(one == other, F.lit(1.0)).otherwise(_once(F.struct(leaves(one).alias("one"), leaves(other).alias("other")), share))


def differing_paragraphs(one: Column, other: Column) -> Column:
    """(`section`, `paragraph`), both from 0, of the places at which two trees differ.

    Follows only branches whose hashes differ.
    """

    def differing(a: Column, b: Column, below: Callable[[Column, Column], Column]) -> Column:
        """`below(pair, number)` for each pair of nodes at the same place with different hashes."""
        # A branch that only one tree has is compared with no children.
        a, b = F.coalesce(a, F.slice(b, 1, 0)), F.coalesce(b, F.slice(a, 1, 0))
        pairs = F.transform(F.arrays_zip(a.alias("one"), b.alias("other")), lambda pair, at: F.struct(pair.alias("pair"), at.alias("at")))
        apart = F.filter(pairs, lambda p: ~p["pair"]["one"]["hash"].eqNullSafe(p["pair"]["other"]["hash"]))
        return F.transform(apart, lambda p: below(p["pair"], p["at"]))

    def section(pair: Column, number: Column) -> Column:
        place = lambda _, at: F.struct(number.alias("section"), at.alias("paragraph"))
        return differing(pair["one"]["paragraphs"], pair["other"]["paragraphs"], place)

    return F.flatten(differing(one["sections"], other["sections"], section))
