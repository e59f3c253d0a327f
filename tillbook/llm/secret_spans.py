"""Finding and masking credentials in documents, with Spark expressions only.

Known forms (assignments, access keys, long hexadecimal strings) are found by
pattern.  Other credentials look random: a string drawn evenly from a large
alphabet has a high Shannon entropy in every stretch, while words repeat their
letters.  A window slides over each candidate string; the counts of the
characters in it, and from them its entropy, are updated for the character
that enters and the one that leaves.  Long words and paths reach the entropy of
some random letters, so windows made mostly of pairs of letters that are usual
in words do not count.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Known forms, in the order in which spans with one start are listed: the
#: pattern to look for and what a match must also look like.  For access keys
#: and hexadecimal strings a minimum length in the pattern finds the same
#: strings as a filter behind it, as both take whole runs.
KNOWN = {
    "assign": (ASSIGN, "^" + ASSIGN.removesuffix("+)") + "{6,})$"),
    "access": (r"AKIA[A-Z0-9]{16,}", None),
    "hex": (r"[0-9a-f]{24,}", None),
}

#: Strings that could hold a credential.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
WINDOW = 20
SHORT_WINDOW = 16  # for strings shorter than `WINDOW`
#: Parts of candidates by alphabet, with the entropy in bits that a short and a
#: full window must reach, which 99 % of random strings over the alphabet do; for
#: the last, over 26 letters.  Shorter numbers are those of cards and accounts.
CLASSES = {
    "digits": (r"(?<![A-Za-z0-9])[0-9]{20,}+(?![A-Za-z0-9])", 2.3, 2.5),
    "hex": (
        r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Fa-f])(?:[0-9a-f]{16,}+|[0-9A-F]{16,}+)(?![A-Za-z0-9])", 2.7, 2.9
    ),
    "any": (CANDIDATE, 3.0, 3.25),
}
#: Placeholders and alphabets; windows that hold a part of one do not count.
ALLOWED = r"(?i)example|placeholder|your_|0123456789|abcdefghij[k-z]*"

#: Letters that often follow a letter in words of European languages.
FOLLOWERS = {
    "a": "bcdgilmnprstuvy", "b": "aeiloru", "c": "aehiklortu", "d": "aeiorsu", "e": "acdegilmnprstvxy",
    "f": "aefiloru", "g": "aehilnoru", "h": "aeiotu", "i": "acdeglmnoprstvz", "j": "aeou", "k": "aeio",
    "l": "adeilostuy", "m": "abeimopu", "n": "acdefgikostu", "o": "bcdfgiklmnoprstuvw", "p": "aehiloprtu",
    "q": "u", "r": "acdegiklmnorstuvy", "s": "acehikmopstu", "t": "aehiorstuyz", "u": "abcdegilmnprst",
    "v": "aeiou", "w": "aehiors", "x": "ipt", "y": "eos", "z": "aeiou",
}
#: The first characters of usual pairs: in words, in numbers and where words are joined.
USUAL = "(?i)" + "|".join(
    [f"{first}(?=[{then}_/-])" for first, then in FOLLOWERS.items()] + ["[0-9](?=[0-9_/-])", "[_/-](?=[a-z0-9])"]
)
#: Share of usual pairs from which a window reads as words.  Of random letters a
#: third are usual pairs, of words nearly all.
WORDS = 0.65

SPAN = "array<struct<start:int,order:int,end:int,kind:string>>"
MASK = "[SECRET]"


def _running(values: Column, combine, start) -> Column:
    """Each value combined with all before it, `start` standing before the first.

    Every step combines twice as many as the one before, so an array takes as many
    steps as its size has binary digits."""
    size = F.size(values)

    def double(acc, step):
        reach = F.pow(F.lit(2), step).cast("int")
        return F.zip_with(acc, F.slice(F.concat(F.array_repeat(F.lit(start), reach), acc), 1, size), combine)

    steps = F.sequence(F.lit(0), F.ceil(F.log2(size)).cast("int") - 1)
    return F.when(size > 1, F.aggregate(steps, values, double)).otherwise(values)


def _ends(text: Column, found: Column, pattern: str) -> Column:
    """Where the matches `found` by `pattern` end.  The pattern also cuts `text` into
    the pieces between them: a match starts where the pieces and matches before it end."""
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    lengths = F.zip_with(found, between, lambda m, gap: F.length(m) + F.length(gap))
    return F.when(F.size(found) > 0, _running(lengths, lambda a, b: a + b, 0)).otherwise(F.array().cast("array<int>"))


def _spans(found: Column, ends: Column, order: int, kind: str, keep) -> Column:
    """Spans of the matches for which `keep`, given a match and its number, holds."""
    def span(m, i):
        end = F.get(ends, i)
        place = F.struct(
            (end - F.length(m)).alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind")
        )
        return F.when(keep(m, i), place)

    return F.filter(F.transform(found, span), lambda s: s.isNotNull()).cast(SPAN)


def _uncovered(spans: Column, known: Column) -> Column:
    """Those of `spans` that lie in none of `known`; both are sorted.

    One sweep over all by start: a span is covered if a known one before it, or
    with its start, ends no earlier."""
    def marked(spans, by):
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(by).alias("by"), s.alias("span")))

    swept = F.array_sort(F.concat(marked(known, 0), marked(spans, 1)))
    reached = _running(F.transform(swept, lambda s: F.when(s["by"] == 0, s["span"]["end"]).otherwise(0)), lambda a, b: F.greatest(a, b), 0)
    free = F.filter(
        F.zip_with(swept, reached, lambda s, end: F.when((s["by"] == 1) & (end < s["span"]["end"]), s["span"])),
        lambda s: s.isNotNull(),
    )
    return F.when((F.size(spans) > 0) & (F.size(known) > 0), free).otherwise(spans)


def window_entropy(string: Column, window: int | Column = WINDOW, words: bool | Column = True) -> Column:
    """Highest entropy in bits of any `window` characters in a row of an ASCII
    string; 0 for shorter strings.  Without `words`, windows that read as words
    do not count.

    With counts c that add up to w, the entropy is log2(w) - sum(c log2 c) / w;
    a character that enters or leaves changes one count and one summand.  Counts are
    kept as characters of a string, which is quick to change in one place."""
    window, words = (x if isinstance(x, Column) else F.lit(x) for x in (window, words))

    def weight(c):
        return F.when(c > 0, c * F.log2(c)).otherwise(0.0)

    def delayed(chars, steps):
        return F.slice(F.concat(F.array_repeat(F.lit(""), steps), chars), 1, F.length(string))

    def count(counts, char):
        return F.ascii(F.substring(counts, char + 1, F.lit(1))) - 32

    def changed(counts, char, by):
        return F.overlay(counts, F.char(count(counts, char) + 32 + by), char + 1, F.lit(1))

    def slide(acc, step):
        # What enters and leaves: a character and the first one of a pair each.
        new, old = F.ascii(step["0"]), F.ascii(step["1"])
        left = F.when(old > 0, count(acc["counts"], old)).otherwise(0)
        had = count(acc["counts"], new) - F.when(new == old, 1).otherwise(0)
        total = acc["total"] - weight(left) + weight(left - 1) - weight(had) + weight(had + 1)
        counts = F.when(new == old, acc["counts"]).otherwise(
            changed(F.when(old > 0, changed(acc["counts"], old, -1)).otherwise(acc["counts"]), new, 1)
        )
        usual = acc["usual"] + F.when(step["2"] == " ", 1).otherwise(0) - F.when(step["3"] == " ", 1).otherwise(0)
        counted = (acc["at"] >= window) & (words | (usual < WORDS * (window - 1)))
        best = F.when(counted, F.greatest(acc["best"], F.log2(window) - total / window)).otherwise(acc["best"])
        return F.struct(
            (acc["at"] + 1).alias("at"), counts.alias("counts"), total.alias("total"), usual.alias("usual"),
            best.alias("best"),
        )

    chars, marks = F.split(string, ""), F.split(F.regexp_replace(string, USUAL, " "), "")
    steps = F.arrays_zip(delayed(chars, 0), delayed(chars, window), delayed(marks, 1), delayed(marks, window))
    start = F.struct(
        F.lit(1).alias("at"), F.lit(" " * 128).alias("counts"), F.lit(0.0).alias("total"),
        F.lit(0).alias("usual"), F.lit(0.0).alias("best"),
    )
    return F.aggregate(steps, start, slide, lambda acc: acc["best"])


def _looks_random(string: Column) -> Column:
    """Whether a part of a candidate reaches the entropy of its class."""
    kept = F.regexp_replace(string, ALLOWED, " ")
    parts = [
        F.transform(
            F.regexp_extract_all(kept, F.lit(pattern), F.lit(0)),
            lambda s: F.struct(
                s.alias("s"), F.when(F.length(s) < WINDOW, SHORT_WINDOW).otherwise(WINDOW).alias("window"),
                F.when(F.length(s) < WINDOW, short).otherwise(full).alias("bits"), F.lit(kind != "any").alias("words"),
            ),
        )
        for kind, (pattern, short, full) in CLASSES.items()
    ]
    return F.exists(F.concat(*parts), lambda p: window_entropy(p["s"], p["window"], p["words"]) >= p["bits"])


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with `known_spans` and `secret_spans`, arrays of (start, order,
    end, kind) by start and kind.

    `known_spans` holds matches of the known forms; `secret_spans` adds strings
    of high entropy (kind `entropy`) that no known span covers.  Null and empty
    texts have no spans.  All columns and rows of `docs` stay, repeated rows too;
    columns of these two names are replaced."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = {kind: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for kind, (pattern, _) in KNOWN.items()}
    found["entropy"] = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    columns = [c for c in docs.columns if c not in ("known_spans", "secret_spans")]
    matched = docs.select(*columns, F.struct(*(m.alias(kind) for kind, m in found.items())).alias("__found"))
    found = {kind: F.col(f"__found.{kind}") for kind in found}
    patterns = {**{kind: pattern for kind, (pattern, _) in KNOWN.items()}, "entropy": CANDIDATE}
    # Each step is read more than once by the next, so each is a projection of its own.
    placed = matched.select(
        *columns, "__found", F.transform(found["entropy"], _looks_random).alias("__random"),
        F.struct(*(_ends(text, found[kind], p).alias(kind) for kind, p in patterns.items())).alias("__ends"),
    )
    known = [
        _spans(found[kind], F.col(f"__ends.{kind}"), order, kind, lambda m, i, form=form: m.rlike(form) if form else F.lit(True))
        for order, (kind, (_, form)) in enumerate(KNOWN.items())
    ]
    random = _spans(found["entropy"], F.col("__ends.entropy"), len(KNOWN), "entropy", lambda m, i: F.get(F.col("__random"), i))
    spans = placed.select(*columns, F.array_sort(F.concat(*known)).alias("known_spans"), random.alias("__random"))
    every = F.array_sort(F.concat("known_spans", _uncovered(F.col("__random"), F.col("known_spans"))))
    return spans.select(*columns, "known_spans", every.alias("secret_spans"))


def spans_text(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mask_secrets(text: Column, spans: Column, mask: str = MASK) -> Column:
    """`text` with every stretch that spans cover replaced by `mask`.

    Overlapping spans become one mask; a null text stays null."""

    def cut(acc, s):
        fresh = s["start"] >= acc["at"]
        before = F.substr(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(acc["out"], F.array(before))).otherwise(acc["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(
        spans, start, cut,
        lambda acc: F.array_join(F.concat(acc["out"], F.array(F.substr(text, acc["at"] + 1, F.length(text)))), mask),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
