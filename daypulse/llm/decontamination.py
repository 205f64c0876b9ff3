"""Benchmark leaks in documents, also of questions with other numbers and names.

Texts become templates: numbers, units behind numbers and names inside sentences
give way to typed placeholders, other words are taken in lower case. Every window
of eight template words is hash-joined between documents and benchmark items; an
item of fewer words is one window of its own length. Windows that are mostly
placeholders say little, so their words must agree literally.

Matches are put together by occurrence: windows at one distance between their
places in document and item, or at nearby distances, as after an inserted word. An
occurrence is a leak if it covers half of the item's words and more than a common phrase, and if
each value behind a placeholder is replaced by the same other value throughout.

Results: null and empty texts match nothing; repeated documents are each reported
once by ``doc_id``; items with equal texts are each reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.llm.columns import once
from daypulse.llm.staging import staged

WINDOW = 8
# A phrase of one window is common language. That many words of an item, or all of a shorter one, must be found.
LEAST_WORDS = 11
TOKEN = r"[0-9]+(?:[.,][0-9]+)*|\p{L}[\p{L}\p{M}'’-]*[.!?]?"
# Units of measure that a question can exchange along with its numbers.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "miles", "mile", "g", "kg", "mg", "lb", "pounds", "ounces",
         "l", "ml", "litres", "liters", "gallons", "s", "seconds", "min", "minutes", "hours", "hour", "days", "weeks",
         "months", "years", "dollars", "cents", "euros", "percent", "degrees")
NUMBER, UNIT, NAME = 1, 2, 3  # kinds of placeholders; other words have the kind 0


def tokens(text: Column) -> Column:
    """Numbers and words; a word keeps the sentence end behind it."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0))


def codes(words: Column) -> Column:
    """A number for each of ``words``: the hash of the word in lower case, with its kind in the lowest two bits."""
    return once(words, _codes)


def _plain(word: Column) -> Column:
    return F.lower(F.rtrim(word, F.lit(".!?")))


def _kind(code: Column) -> Column:
    return code.bitwiseAND(F.lit(3).cast("bigint"))


def _with_kind(code: Column, kind: Column) -> Column:
    return code.bitwiseAND(F.lit(-4).cast("bigint")).bitwiseOR(kind.cast("bigint"))


def _codes(words: Column) -> Column:
    def code(word: Column, i: Column) -> Column:
        before = F.when(i > 0, F.element_at(words, F.greatest(i, F.lit(1)))).otherwise(F.lit("."))
        is_number = lambda token: token < "A"  # tokens start with a digit or a letter
        starts_sentence = F.right(before, F.lit(1)).isin(".", "!", "?")
        kind = (F.when(is_number(word), NUMBER)
                 .when(is_number(before) & _plain(word).isin(*UNITS), UNIT)
                 .when((F.lower(word) != word) & ~starts_sentence, NAME)
                 .otherwise(0))
        return _with_kind(F.xxhash64(_plain(word)), kind)

    return F.transform(words, code)


def window_key(codes: Column, at: Column, length: int) -> Column:
    """Hash of the ``length`` template words from ``at`` on, or of the words themselves if most are placeholders."""
    window = [F.get(codes, at + k) for k in range(length)]
    slots = sum((_kind(c) != 0).cast("int") for c in window)
    key = (F.when(slots <= length // 2, F.xxhash64(F.lit(length), *(F.when(_kind(c) == 0, c).otherwise(_kind(c)) for c in window)))
            .otherwise(F.xxhash64(F.lit(-length), *window)))
    return F.when(at + length <= F.size(codes), key)


def windows(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """``rows`` with ``at``, counted from 0, ``length`` and ``key`` of every window of their ``codes``."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("codes") - min(lengths), F.lit(0)))
    placed = rows.select("*", F.explode(starts).alias("at"))
    keys = [F.struct(F.lit(n).alias("length"), window_key(F.col("codes"), F.col("at"), n).alias("key")) for n in lengths]
    found = placed.select("*", F.explode(F.array(*keys)).alias("w")) if len(keys) > 1 else placed.withColumn("w", keys[0])
    return found.select(*(c for c in placed.columns if c != "codes"), "w.*").where("key is not null")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items with their ``codes``, the ``first`` codes that their first word can have inside a text, and their ``slots``.

    A first word starts a sentence in the item, but can be a name or a unit behind other words.
    """
    items = benchmark.select("item_id", tokens(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("codes", codes(F.col("words")))
    word, code = F.col("words")[0], F.col("codes")[0]
    can_be = F.array_compact(F.array(F.when((_kind(code) == 0) & (F.lower(word) != word), NAME),
                                     F.when((_kind(code) == 0) & _plain(word).isin(*UNITS), UNIT)))
    first = F.concat(F.array(code), F.transform(can_be, lambda kind: _with_kind(code, kind)))
    slots = F.transform("words", lambda w, i: F.struct(
        F.when(i == 0, F.coalesce(F.get(can_be, F.lit(0)).cast("bigint"), _kind(code))).otherwise(_kind(F.get("codes", i))).alias("kind"),
        _plain(w).alias("value")))
    return items.select("item_id", F.size("words").alias("item_size"), "codes", first.alias("first"), slots.alias("slots"))


def occurrences(matches: DataFrame) -> DataFrame:
    """``matches`` put together: ``share`` of the item's words found and, for each, its ``place`` in the item and ``shift`` to the text.

    Windows with one shift form an occurrence, and so do those whose shifts differ by up to a
    quarter of the item. There a word counts where the most words have its shift.
    """
    pair = ["doc_id", "text_id", "item_id", "item_size"]
    words = F.sequence("item_at", F.col("item_at") + F.col("length") - 1)
    shifts = (matches.select(*pair, "shift", F.explode(words).alias("place"))
                     .groupBy(*pair, "shift").agg(F.collect_set("place").alias("places")))
    near = F.floor(F.col("shift") / F.ceil(F.col("item_size") / 4))
    groups = F.array(*(F.struct(F.lit(wide).alias("wide"), of.cast("bigint").alias("of"))
                       for wide, of in ((False, F.col("shift")), (True, near), (True, near + 1))))
    parts = shifts.select(*pair, "shift", "places", F.explode(groups).alias("part_of"))
    placed = parts.select(*pair, "part_of", F.struct((-F.size("places")).alias("fewest"), "shift").alias("by"), F.explode("places").alias("place"))
    return (placed.groupBy(*pair, "part_of", "place").agg(F.min("by").alias("by"))
                  .groupBy(*pair, "part_of").agg(F.collect_list(F.struct("place", "by.shift")).alias("found"))
                  .select("doc_id", "text_id", "item_id", "item_size", (F.size("found") / F.col("item_size")).alias("share"), "found"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Leaks as rows of ``doc_id``, ``item_id``, ``share`` of the item's words found and ``exact``.

    ``exact`` tells literal copies from questions with other values.
    """
    items = staged(benchmark_items(benchmark), "benchmark-items")
    length = F.least("item_size", F.lit(WINDOW))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect()) or [WINDOW]
    begun = items.select("item_id", "item_size", F.explode("first").alias("code"), "codes")
    begun = begun.select("item_id", "item_size", F.concat(F.array("code"), F.slice("codes", F.lit(2), F.size("codes"))).alias("codes"))
    item_windows = staged(windows(begun, lengths).where(F.col("length") == length).withColumnRenamed("at", "item_at").distinct(),
                          "benchmark-windows")

    # Texts are told apart too, as documents can share an id.
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    rows = texts.select("doc_id", "text_id", codes(tokens(F.col("text"))).alias("codes"))
    matches = (windows(rows, lengths).drop("length").join(item_windows, "key")
                                     .withColumn("shift", F.col("at") - F.col("item_at")))
    met = occurrences(staged(matches.drop("key", "at"), "benchmark-matches")).where(
        (F.col("share") >= least_share) & (F.size("found") >= F.least("item_size", F.lit(LEAST_WORDS))))

    slot = lambda m: F.get("slots", m["place"])
    values = F.transform(F.filter("found", lambda m: slot(m)["kind"] > 0), lambda m: F.struct(
        slot(m)["kind"].alias("kind"), slot(m)["value"].alias("a"), (m["place"] + m["shift"]).alias("at")))
    by_text = (met.join(items.select("item_id", "slots"), "item_id")
                  .groupBy("doc_id", "text_id").agg(F.collect_list(F.struct("item_id", "share", values.alias("values"))).alias("leaks")))
    leaks = (texts.join(staged(by_text, "benchmark-leaks"), ["doc_id", "text_id"])
                  .select("doc_id", tokens(F.col("text")).alias("words"), "leaks")
                  .select("doc_id", "words", F.explode("leaks").alias("leak")))
    beside = F.array_distinct(F.transform("leak.values", lambda v: F.struct(
        v["kind"].alias("kind"), v["a"].alias("a"), _plain(F.get("words", v["at"])).alias("b"))))
    one_to_one = lambda side: F.size(F.array_distinct(F.transform(
        "values", lambda v: F.struct(v["kind"].alias("kind"), v[side].alias("value"))))) == F.size("values")
    return (leaks.select("doc_id", "leak.item_id", "leak.share", beside.alias("values"))
                 .where(one_to_one("a") & one_to_one("b"))
                 .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"),
                                                  F.bool_or(F.forall("values", lambda v: v["a"] == v["b"])).alias("exact")))
