"""Find credentials in texts: known shapes, and other strings that look like random keys.

Strings of key-like characters are tested for randomness in the encoding they seem to
have: a chi-squared test of uniform characters, a runs test and a serial correlation test.
Each test can only show that a string is no random key, so all strings of the corpus are
judged together: those that fail are set aside at a controlled false discovery rate, in
which longer strings, whose tests are sharper, weigh more.  What is left is reported.

Only column expressions are used, and a text is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.llm.storage import Scratch

#: Known shapes in the order they are listed: pattern, the group whose length counts, and its least length.
SHAPES = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Strings long enough for the tests to tell keys from words.
KEY_LIKE = r"[A-Za-z0-9+/_-]{20,}"
#: Encodings by their characters; a string has the first one that holds all of it.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
)


def _found(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Matches as ``(start, end, kind, value)`` in characters, those too short left out.

    A match begins after all the text between matches and all matches before it.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(gaps, F.arrays_zip(matches.alias("match"), values.alias("value")), lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m["match"]).alias("size"), m["value"].alias("value")))
    kind_of = "array<struct<start:int,end:int,kind:int,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind_of).alias("spans"))

    def step(done: Column, s: Column) -> Column:
        begin = done["at"] + s["gap"]
        end = begin + F.coalesce(s["size"], F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(s["value"]) >= least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(steps, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(kind_of))


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, by the logistic approximation."""
    return 1.0 / (1.0 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def randomness(value: Column) -> Column:
    """How likely a random string of ``value``'s encoding looks as regular: three tests, corrected for their number."""
    fits = [F.translate(value, letters, "") == "" for letters in ENCODINGS]
    alphabet = F.coalesce(*[F.when(fit, F.lit(letters)) for fit, letters in zip(fits, ENCODINGS, strict=True)], F.lit(ENCODINGS[-1]))

    def judge(s: Column) -> Column:
        x, k = s["x"], s["k"].cast("double")
        n = F.size(x).cast("double")

        def total(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

        squares = total(F.transform(F.array_distinct(x), lambda c: F.pow(F.size(F.filter(x, lambda y: y == c)).cast("double"), F.lit(2.0))))
        free = k - 1
        uniform = (F.cbrt((k / n * squares - n) / free) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        middle = (k - 1) / 2
        pairs = F.arrays_zip(F.slice(x, F.lit(1), F.size(x) - 1).alias("p"), F.slice(x, F.lit(2), F.size(x) - 1).alias("q"))
        high = F.size(F.filter(x, lambda y: y > middle)).cast("double")
        turns = F.size(F.filter(pairs, lambda p: (p["p"] > middle) != (p["q"] > middle))).cast("double")
        expected = 2 * high * (n - high) / n
        runs = F.abs(turns - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.05)))
        spread = total(F.transform(x, lambda y: (y - middle) * (y - middle)))
        serial = F.abs(total(F.transform(pairs, lambda p: (p["p"] - middle) * (p["q"] - middle)))) / F.greatest(spread, F.lit(1e-9)) * F.sqrt(n)
        return F.least(F.lit(1.0), 3 * F.least(_tail(uniform), 2 * _tail(runs), 2 * _tail(serial)))

    letters = F.filter(F.split(value, ""), lambda c: c != "")
    numbers = F.transform(F.array(alphabet), lambda a: F.struct(F.transform(letters, lambda c: F.instr(a, c) - 1).alias("x"), F.length(a).alias("k")))
    return F.get(F.transform(numbers, judge), 0)


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(name) for name in (*SHAPES, "random")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans)`` for every row of ``docs(doc_id, text)``.

    Spans are ``kind:start:end`` in characters, the end not included, by start and then in
    the order of kinds.  ``base_sha256`` digests those of known shape alone.  Random spans
    never overlap the others.  ``rate`` is the share of genuine keys among the strings set
    aside as too regular.  A null text is an empty one; repeated rows get equal results.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_found(text, i, *shape) for i, shape in enumerate(SHAPES.values())])
    read = docs.select("doc_id", base.alias("base"), _found(text, len(SHAPES), KEY_LIKE, 0, 20).alias("keys"))
    apart = F.filter("keys", lambda k: ~F.exists("base", lambda b: (b["start"] < k["end"]) & (k["start"] < b["end"])))
    rated = F.transform(apart, lambda k: F.struct(k["start"].alias("start"), k["end"].alias("end"), k["kind"].alias("kind"),
                                                  randomness(k["value"]).alias("p")))
    bare = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"), b["end"].alias("end")))
    found = scratch.save(read.select("doc_id", F.sort_array(bare).alias("base"), rated.alias("keys")), "found")

    threshold = F.lit(_too_regular(found.select(F.explode("keys").alias("key")).select(
        (F.col("key.end") - F.col("key.start")).alias("size"), "key.p"), rate))
    random = F.filter("keys", lambda k: k["p"] / _weight(k["end"] - k["start"]) > threshold)
    everything = F.sort_array(F.concat("base", F.transform(random, lambda k: F.struct(
        k["start"].alias("start"), k["kind"].alias("kind"), k["end"].alias("end")))))
    kinds = F.transform("base", lambda b: b["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{name}") for i, name in enumerate(SHAPES)]
    return found.select("doc_id", *counts, F.size(random).cast("bigint").alias("n_random"),
                        F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), _joined(everything).alias("spans"))


def _weight(size: Column) -> Column:
    return F.least(F.greatest(size / F.lit(32.0), F.lit(0.5)), F.lit(2.0))


def _too_regular(keys: DataFrame, rate: float) -> float:
    """The largest weighted p-value that the step-up procedure rejects, or -1 when it rejects none.

    P-values are counted in steps of a hundredth of a power of ten, so the ranks come from
    a table whose size does not depend on the corpus.
    """
    weight = _weight(F.col("size"))
    step = F.floor(F.greatest(F.log10(F.greatest(F.col("p") / weight, F.lit(1e-300))), F.lit(-300.0)) * 100)
    counted = keys.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("weight"))
    up = Window.orderBy("step")
    everything = Window.partitionBy(F.lit(1))
    limit = F.pow(F.lit(10.0), (F.col("step") + 1) / 100)
    ranked = counted.select(limit.alias("limit"), F.sum("n").over(up).alias("rank"), F.sum("weight").over(everything).alias("all"))
    found = ranked.where(F.col("limit") <= rate * F.col("rank") / F.col("all")).agg(F.max("limit")).first()[0]
    return -1.0 if found is None else float(found)
