"""Finding secrets in texts: known patterns, and strings too random to be words.

Passwords behind a name, access keys and long hexadecimal numbers follow fixed
patterns.  Other keys have no pattern but look random: while a window slides over
a long unbroken string, letter counts are kept up to date, and with them the
Shannon entropy of what the window shows.  Random letters of a set keep it high;
words, paths and repeated letters don't.  Each set of letters has a window and a
least entropy of its own, and an allow-list names strings that are no secrets.

Texts are never shuffled, only what was found in them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """Matches of ``regex`` whose capturing group ``group`` has ``least`` characters or more."""

    kind: str
    regex: str
    group: int = 0
    least: int = 1


@dataclass(frozen=True)
class RandomString:
    """Runs of ``letters`` in which some ``window`` neighbouring ones have ``bits`` of entropy or more.

    A run must also match every regular expression in ``needs``.
    """

    kind: str
    letters: str
    window: int
    bits: float
    needs: tuple[str, ...] = ()


#: A name that promises a secret, then a value of six characters or more.
ASSIGNED = Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6)
#: Twenty characters or more, the first four included.
ACCESS_KEY = Pattern("access", r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = Pattern("hex", r"[0-9a-f]{24,}")
PATTERNS = (ASSIGNED, ACCESS_KEY, HEXADECIMAL)

#: Twenty random letters show about 3.4 bits if there are 16 kinds, and about 4.1 if there are 64.
RANDOM_STRINGS = (
    RandomString("random_hex", digits + "abcdefABCDEF", 20, 3.0, ("[0-9]", "[A-Fa-f]")),
    RandomString("random_text", digits + ascii_letters + "+/_=-", 20, 3.9, ("[0-9]", "[A-Z]", "[a-z]")),
)
#: Strings that are long and mixed but public: examples, letters or digits in their order, paths, and UUIDs.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|your[_-]", r"(?i)abcdefgh|01234567|12345678", r"(/[A-Za-z_-]+){3}",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
)


def highest_entropy(text: Column, letters: str, window: int) -> Column:
    """Bits of Shannon entropy of the most varied ``window`` neighbouring letters of ``text``; null if it is shorter.

    With counts n of a window's letters the entropy is log2(window) less the
    sum of n * log2(n) / window.  Each step changes two counts and that sum.
    """
    weight = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)])
    start = F.struct(F.array(*[F.lit(0)] * (len(letters) + 1)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(None).cast("double").alias("least"))

    def slide(state: Column, at: Column) -> Column:
        new = F.instr(F.lit(letters), F.substring(text, at, F.lit(1)))
        old = F.when(at > window, F.instr(F.lit(letters), F.substring(text, at - window, F.lit(1)))).otherwise(-1)
        counts = F.transform(state["counts"], lambda n, k: n + (k == new).cast("int") - (k == old).cast("int"))
        gained = F.get(state["counts"], new) - (new == old).cast("int")
        lost = F.when(old >= 0, F.get(state["counts"], old)).otherwise(0)
        total = (state["sum"] + F.get(weight, gained + 1) - F.get(weight, gained)
                 - F.get(weight, lost) + F.get(weight, F.greatest(lost - 1, F.lit(0))))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(at >= window, F.least(state["least"], total)).alias("least"))

    state = F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), start, slide)
    return F.lit(log2(window)) - state["least"] / window


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 patterns: Sequence[Pattern] = PATTERNS, random_strings: Sequence[RandomString] = RANDOM_STRINGS,
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """One row per secret: the text's id, ``kind``, and ``start`` and ``end`` in code points from 0, end exclusive.

    Matches of one kind never overlap; the leftmost counts.  Random strings are
    left out where a pattern, or an earlier kind of random string, has found
    something, and where they match one of the regular expressions in
    ``allowed``; the patterns' own matches always stay.  Null and empty texts
    have no secrets.  Equal rows count once, and different texts that share an
    id (or have none) give the secrets of each.
    """
    kinds = [*patterns, *random_strings]
    regexes = [k.regex if isinstance(k, Pattern) else f"[{re.escape(k.letters)}]{{{k.window},}}" for k in kinds]
    matches = F.array(*[F.struct(F.lit(n).alias("number"), F.lit(r).alias("regex"),
                                 F.regexp_extract_all("text", F.lit(r), F.lit(0)).alias("matches")) for n, r in enumerate(regexes)])
    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .withColumn("found", F.explode(F.filter(matches, lambda m: F.size(m["matches"]) > 0))))
    gaps = F.transform(F.split("text", F.col("found.regex"), -1), lambda t: F.length(t))
    placed = (found.select("id", F.xxhash64("text").alias("text_key"), "found.number",
                           F.posexplode(F.arrays_zip(F.col("found.matches").alias("match"),
                                                     F.slice(gaps, F.lit(1), F.size("found.matches")).alias("gap"))).alias("place", "at"))
              .select("id", "text_key", "number", "place", "at.match", "at.gap").distinct())
    so_far = Window.partitionBy("id", "text_key", "number").orderBy("place")
    placed = placed.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))

    holds = F.lit(False)
    for n, kind in enumerate(kinds):
        if isinstance(kind, Pattern):
            true = F.length(F.regexp_extract("match", kind.regex, kind.group)) >= kind.least
        else:
            mixed = reduce(Column.__and__, [F.col("match").rlike(r) for r in kind.needs], F.lit(True))
            public = reduce(Column.__or__, [F.col("match").rlike(r) for r in allowed], F.lit(False))
            true = F.when(mixed & ~public, highest_entropy(F.col("match"), kind.letters, kind.window) >= kind.bits)
        holds = F.when(F.col("number") == n, true).otherwise(holds)
    spans = placed.filter(holds).select("id", "text_key", "number", (F.col("end") - F.length("match")).alias("start"), "end")

    for n in range(len(patterns), len(kinds)):  # each kind of random string gives way to those before it
        text = Window.partitionBy("id", "text_key").orderBy("start", "number")
        before, after = text.rowsBetween(Window.unboundedPreceding, -1), text.rowsBetween(1, Window.unboundedFollowing)
        earlier = F.col("number") < n
        taken = (F.max(F.when(earlier, F.col("end"))).over(before) > F.col("start")) | (
            F.min(F.when(earlier, F.col("start"))).over(after) < F.col("end"))
        spans = spans.withColumn("taken", (F.col("number") == n) & F.coalesce(taken, F.lit(False))).filter("NOT taken")
    names = F.array(*[F.lit(k.kind) for k in kinds])
    return spans.select(F.col("id").alias(id_col), F.get(names, "number").alias("kind"), "start", "end")
