"""Document fingerprints from closed syncmers, as column expressions.

A closed syncmer is a run of ``K`` words whose smallest word hash is its first
or its last.  Whether a run is chosen depends on its own words alone, so an
edit changes the anchors around it and no others, and two texts that share a
passage choose the same anchors in it.  The fingerprint keeps every anchor
hash, so it grows with the text and a short shared passage in two long texts counts.
The anchors' positions tell where two texts agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 4


def _bind(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """Chosen runs of a text as (hash, position of the first word).

    A text of fewer than K words is one run; where no run qualifies, all are
    taken, so that only a text without words has no anchor.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \t\n\x0b\x0c\r]+"), lambda w: w != "")

    def runs(h: Column) -> Column:
        def run(i: Column) -> Column:
            own = [F.get(h, i + j) for j in range(K)]
            return F.struct(F.xxhash64(*own).alias("hash"), i.alias("position"), (F.least(own[0], own[-1]) <= F.least(*own[1:-1])).alias("closed"))
        last = F.greatest(F.size(h) - K, F.lit(0))
        return F.when(F.size(h) > 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(F.array())

    def chosen(all_runs: Column) -> Column:
        closed = F.filter(all_runs, lambda r: F.coalesce(r["closed"], F.lit(True)))
        return _bind(closed, lambda c: F.when(F.size(c) > 0, c).otherwise(all_runs))
    found = _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _bind(runs(h), chosen))
    return F.transform(found, lambda r: F.struct(r["hash"].alias("hash"), r["position"].alias("position")))


def fingerprint(text: Column) -> Column:
    """The distinct anchor hashes of a text in ascending order; empty without words."""
    return hashes(anchors(text))


def hashes(found: Column) -> Column:
    """The fingerprint that :func:`anchors` make."""
    return F.sort_array(F.array_distinct(F.transform(found, lambda a: a["hash"])))


def passages(a: Column, b: Column) -> Column:
    """Where two texts agree, from their :func:`anchors`: an array of (start, other_start, n_words) in order of the first text.

    Anchors match by hash.  One that a text repeats does not tell a position
    and is left out.  Matches that follow each other at one distance between
    the texts are a passage, which may hold replaced words.  It reaches from
    the first anchor to the end of the last, K words after its start.
    """
    def tagged(found: Column, side: int) -> Column:
        return F.transform(found, lambda x: F.struct(x["hash"].alias("hash"), F.lit(side).alias("side"), x["position"].alias("position")))

    def matches(both: Column) -> Column:
        def same(i: Column, j: Column) -> Column:
            return F.coalesce(F.get(both, i)["hash"] == F.get(both, j)["hash"], F.lit(False))

        def match(x: Column, i: Column) -> Column:
            other = F.get(both, i + 1)
            alone = same(i, i + 1) & ~same(i - 1, i) & ~same(i + 1, i + 2)
            return F.when((x["side"] < other["side"]) & alone, F.struct(x["position"].alias("start"), other["position"].alias("other_start")))
        return F.sort_array(F.filter(F.transform(both, match), lambda m: m.isNotNull()))

    def runs(m: Column) -> Column:
        def distance(i: Column) -> Column:
            return F.get(m, i)["other_start"] - F.get(m, i)["start"]

        def breaks(i: Column) -> Column:
            return ~F.coalesce(distance(i) == distance(i + 1), F.lit(False))
        firsts, lasts = F.filter(m, lambda _, i: breaks(i - 1)), F.filter(m, lambda _, i: breaks(i))
        return F.zip_with(firsts, lasts, lambda first, last: F.struct(
            first["start"].alias("start"), first["other_start"].alias("other_start"), (last["start"] - first["start"] + K).alias("n_words")))
    return _bind(_bind(F.sort_array(F.concat(tagged(a, 0), tagged(b, 1))), matches), runs)


def written(print_: Column) -> Column:
    """A fingerprint as text, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors in common, 0 to 1, from two fingerprints.

    With unequal numbers of anchors it is the share of both together (Dice's
    coefficient).  Two texts without words are alike.
    """
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)
