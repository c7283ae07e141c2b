"""Document fingerprints made of closed syncmers: word sequences that mark the same places in every copy of a text.

A window of ``WINDOW`` words is an anchor if, among the hashes of its inner word
pairs, the smallest is the first or the last. Whether a window is chosen depends
on its own words alone, so an edit only changes anchors that it touches. From
``WINDOW + 3`` words on, every text has such a window. Texts under ``SHORT``
words have each of their words as an anchor too, and are compared with each
other by these. Words of more than ``LONG_WORD`` bytes, as in languages written
without spaces, are cut into characters that count as words.

:func:`anchors` gives all anchors of a text, by which :func:`shared_passage`
finds what two texts have in common and where. :func:`fingerprint` keeps a
sample of fixed size, by which :func:`likeness` compares whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 6
SHORT = 2 * WINDOW
ANCHORS = 64
LONG_WORD = 96
PLACE_BITS = 24


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _anchors(pairs: Column) -> Column:
    """Each closed syncmer as one number, from the hashes of all neighbouring words (see :func:`_anchor`)."""
    inner = WINDOW - 1

    def anchor(first: Column, i: Column) -> Column:
        last = F.get(pairs, i + (inner - 1))
        rest = F.least(*[F.get(pairs, i + k) for k in range(1, inner - 1)])
        return F.when(F.least(first, last) <= rest, _anchor(F.xxhash64(first, F.get(pairs, i + inner // 2), last), i, 0))

    starts = F.slice(pairs, 1, F.greatest(F.size(pairs) - (inner - 1), F.lit(0)))
    return F.array_compact(F.transform(starts, anchor))


def _anchor(mark: Column, at: Column, word: int) -> Column:
    """Upper 39 bits: hash of the words; then 1 for a single word; lower 24 bits: word position (modulo 2^24)."""
    return mark.bitwiseAND(F.lit(-(2 << PLACE_BITS))).bitwiseOR(
        (at.bitwiseAND((1 << PLACE_BITS) - 1)).cast("long").bitwiseOR(F.lit(word << PLACE_BITS)))


def _mark(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE_BITS)


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND((1 << PLACE_BITS) - 1)


def _words(text: Column) -> Column:
    def cut(words: Column) -> Column:
        pieces = F.flatten(F.transform(words, lambda w: F.when(F.octet_length(w) > LONG_WORD, F.split(w, ""))
                                       .otherwise(F.array(w))))
        return F.when(F.exists(words, lambda w: F.octet_length(w) > LONG_WORD), pieces).otherwise(words)

    parts = let(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), cut)
    return F.filter(parts, lambda w: w != "")


def anchors(text: Column) -> Column:
    """All anchors of a text as numbers: a hash of the anchor's words above, its word position in the lower 24 bits.

    A null text or one without words has none.
    """
    def of_words(words: Column) -> Column:
        pairs = F.transform(words, lambda h, i: F.xxhash64(h, F.get(words, i + 1)))
        single = F.slice(words, 1, F.when(F.size(words) < SHORT, SHORT).otherwise(0))
        return F.concat(let(F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))), _anchors),
                        F.transform(single, lambda h, i: _anchor(h, i, 1)))

    return let(F.transform(_words(text), lambda w: F.xxhash64(w)), of_words)


def shared_passage(a: Column, b: Column) -> Column:
    """The longest passage that two texts share, found from all their :func:`anchors`.

    A struct of ``from_a`` and ``from_b`` (word positions) and ``words`` (its
    length), or null if no anchor is in both. Anchors belong to one passage if
    they have moved by the same number of words and none is far from the next.
    Up to three words at either end can be missing, since they may not be in an
    anchor. Of windows that a text repeats, one is matched.
    """
    def side(marks: Column, number: int) -> Column:
        windows = F.filter(marks, lambda x: _mark(x).bitwiseAND(1) == 0)
        return F.transform(windows, lambda x: F.struct(_mark(x).alias("mark"), F.lit(number).alias("side"),
                                                       _place(x).alias("at")))

    def matches(marks: Column) -> Column:
        def with_next(x: Column, i: Column) -> Column:
            after = F.get(marks, i + 1)
            return F.when((x["side"] == 0) & (after["side"] == 1) & (x["mark"] == after["mark"]),
                          F.struct((after["at"] - x["at"]).alias("shift"), x["at"].alias("at")))

        return F.sort_array(F.array_compact(F.transform(marks, with_next)))

    def longer(state: Column, x: Column) -> Column:
        run, best = state["run"], state["best"]
        goes_on = (run["shift"] == x["shift"]) & (x["at"] - run["end"] <= 2 * WINDOW)
        run = passage(x["shift"], F.when(goes_on, run["start"]).otherwise(x["at"]), x["at"])
        more = run["end"] - run["start"] > F.coalesce(best["end"] - best["start"], F.lit(-1))
        return F.struct(run.alias("run"), F.when(more, run).otherwise(best).alias("best"))

    def passage(shift: Column, start: Column, end: Column) -> Column:
        return F.struct(shift.alias("shift"), start.alias("start"), end.alias("end"))

    none = passage(*[F.lit(None).cast("long")] * 3)
    found = F.aggregate(let(F.sort_array(F.concat(side(a, 0), side(b, 1))), matches),
                        F.struct(none.alias("run"), none.alias("best")), longer, lambda state: state["best"])
    return let(found, lambda p: F.when(p["start"].isNotNull(), F.struct(
        p["start"].alias("from_a"), (p["start"] + p["shift"]).alias("from_b"),
        (p["end"] - p["start"] + WINDOW).alias("words"))))


def fingerprint(text: Column) -> Column:
    """Up to ``ANCHORS`` anchors with the smallest hashes, 16 hexadecimal digits each, in order of hash.

    The last six digits of an anchor tell its word position. Keeping the
    smallest hashes samples alike from any two texts, so their fingerprints can
    be compared. Only a null text or one without words has the empty
    fingerprint, and equal texts have equal fingerprints.
    """
    chosen = let(F.sort_array(anchors(text)), lambda s: F.slice(F.filter(
        s, lambda x, i: (i == 0) | (_mark(x) != _mark(F.get(s, i - 1)))), 1, ANCHORS))
    return F.array_join(F.transform(chosen, lambda x: F.lpad(F.hex(x), 16, "0")), " ")


def _places(printed: Column) -> Column:
    """Map from the hash of each anchor to its word position."""
    return let(F.transform(F.split(printed, " "), lambda p: F.conv(p, 16, -10).cast("long")), lambda marks:
               F.map_from_arrays(F.transform(marks, _mark), F.transform(marks, _place)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of two texts' anchors that both have at matching places.

    Of the smallest hashes in either fingerprint, those found in both count if
    their shift between the texts lies near the usual (median) shift; stray
    matches further off than a quarter of the text do not. Two texts under
    ``SHORT`` words are compared by their words, all others by their windows.
    Equal fingerprints, two empty ones included, give 1; an empty and another
    one give 0.
    """
    def has_words(places: Column) -> Column:
        return F.exists(F.map_keys(places), lambda k: k.bitwiseAND(1) == 1)

    def compare(both: Column) -> Column:
        left, right = both["left"], both["right"]
        sampled = (F.size(left) >= ANCHORS) | (F.size(right) >= ANCHORS)
        known = let((has_words(left) & has_words(right)).cast("long"), lambda word: F.filter(
            F.array_union(F.map_keys(left), F.map_keys(right)), lambda k: k.bitwiseAND(1) == word))
        marks = F.slice(F.sort_array(known), 1,
                        F.when(sampled, ANCHORS).otherwise(2 * ANCHORS))
        stray = 8 + F.greatest(F.array_max(F.map_values(left)), F.array_max(F.map_values(right))) / 4
        return let(F.struct(marks.alias("marks"), stray.alias("stray")), lambda x: let(
            F.sort_array(F.array_compact(F.transform(x["marks"], lambda k: left[k] - right[k]))), lambda shifts: let(
                F.get(shifts, F.floor(F.size(shifts) / 2).cast("int")),
                lambda usual: F.size(F.filter(shifts, lambda d: F.abs(d - usual) <= x["stray"])) / F.size(x["marks"]))))

    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        let(F.struct(_places(a).alias("left"), _places(b).alias("right")), compare))
