"""Finding benchmark questions in a corpus, also when their numbers or names were changed.

Texts become templates: numbers, units and names give way to typed
placeholders, and other words are folded to lower case.  Windows of template
words are hash-joined with those of the benchmark, and so are windows of the
plain words in lower case, which find copies in any case.  Matches are then
lined up per document, item and distance between their places, and the slots
are compared in every run of consecutive windows: one value of the item has to
stand for one value in the document.  Everything is column expressions; a document's windows are made,
joined and dropped within the scan, so only matches are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.llm.storage import stored

#: Letters of scripts that put no spaces between words (Thai to Lao, Burmese, Khmer, Chinese and Japanese).
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
#: A number or a word; each letter of an unspaced script is a word.
TOKEN = rf"[\p{{L}}&&[^{UNSPACED}]]+|[\p{{L}}&&[{UNSPACED}]]|\p{{N}}+(?:[.,]\p{{N}}+)*"
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
    "mg", "g", "kg", "gram", "grams", "ton", "tons", "ounce", "ounces", "pound", "pounds",
    "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
    "month", "months", "year", "years", "percent", "dollar", "dollars", "euro", "euros", "cent", "cents",
)
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: Items of fewer words only match a text that says nothing else.
LEAST_PART = 4


def _template(word: Column) -> Column:
    """The placeholder for a number, a unit or a capitalised word, or else the word in lower case."""
    rest = F.substring(word, 2, 1 << 30)
    return (F.when(F.lower(word) == word, F.when(word.isin(*UNITS), UNIT).when(word < ":", NUMBER).otherwise(word))
            .when((rest != "") & (F.lower(rest) == rest), NAME)
            .otherwise(F.lower(word)))


def _windows(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Every window of ``width`` words, once as a template and once ``plain``.

    Returns ``key``, ``text_key`` (the text's hash), ``words`` (the whole text), ``at``, ``plain`` and ``window`` (a hash).
    """
    # Each array goes through a generator of one row, which keeps it from being computed anew per window.
    words = texts.select(key, F.xxhash64("text").alias("text_key"),
                         F.explode(F.array(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)))).alias("words"))
    hashes = F.struct(F.transform("words", lambda word: F.xxhash64(_template(word))).alias("template"),
                      F.transform("words", lambda word: F.xxhash64(F.lower(word))).alias("plain"))
    # Very short texts are ordinary phrases elsewhere, so they have to be the whole text.
    long_enough = F.size("words") >= width if width >= LEAST_PART else F.size("words") == width
    hashed = words.where(long_enough).select(key, "text_key", "words", F.explode(F.array(hashes)).alias("hashes"))
    each = hashed.select(key, "text_key", "words", "hashes", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("at"))
    window = lambda kind: F.xxhash64(F.lit(kind), *(F.get(F.col("hashes")[kind], F.col("at") + i) for i in range(width)))
    return each.select(key, "text_key", "words", "at", F.posexplode(F.array(window("template"), window("plain"))).alias("plain", "window"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 8, least_words: int = 13,
                      broadcast_windows: int = 500_000) -> DataFrame:
    """Documents that hold an item of ``benchmark`` (``item_id``, ``text``), whole or in part.

    A document matches if at least ``least_words`` words in a row, or all words
    of a shorter item, agree with the item's template, with slots filled
    consistently in the whole run of matching words and with at least half as
    many ordinary words in it as have to agree.  So many words that are
    the same but for upper and lower case always match, whatever stands around
    them.  Items of fewer than ``width`` words are searched as a whole; those
    under four words are like ordinary text and match only documents that
    consist of them.  Names are known by their capitals, so a copy in another case
    is found by its unchanged words only.

    Returns ``doc_id``, ``item_id``, ``matched_words`` and ``verbatim`` (false
    where numbers, units or names differ) of the longest run, one row per pair.
    Null and empty texts match nothing; rows that repeat an id count for it together; other
    columns are not read.  The benchmark's windows are broadcast in parts of
    about ``broadcast_windows`` rows, so that a large benchmark means more
    passes and never a larger broadcast.
    """
    docs = docs.select("doc_id", "text")
    items = stored(benchmark.select("item_id", "text").withColumn(
        "n", F.size(F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0)))).where("n > 0"), "benchmark-items")
    widths = [r.width for r in items.select(F.least("n", F.lit(width)).alias("width")).distinct().collect()]
    found = [_matches(docs, items.where(F.least("n", F.lit(width)) == w), w, broadcast_windows) for w in sorted(widths)]
    if not found:
        found = [_matches(docs, items, width, broadcast_windows)]
    alignment = ["doc_id", "text_key", "item_id", "n", "width", "distance", "kind"]
    is_same = lambda slots: F.forall(slots, lambda s: s["item"] == s["doc"])
    matches = reduce(DataFrame.unionByName, found).withColumn("distance", F.col("at") - F.col("item_at")).drop("at").distinct()
    # Windows without any change, and those of mostly ordinary words, also form runs of their own:
    # a slot next to such a run that is filled otherwise doesn't undo it.
    kinds = F.array(F.lit("any"), F.when(is_same("slots"), "same"), F.when(F.col("ordinary") * 2 >= F.col("width"), "ordinary"))
    both = matches.withColumn("kind", F.explode(F.array_compact(kinds)))
    place = F.row_number().over(Window.partitionBy(*alignment).orderBy("item_at"))
    runs = (both.withColumn("run", F.col("item_at") - place).groupBy(*alignment, "run")
            .agg(F.count("*").alias("windows"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
                 (F.sum(1 - F.col("first_slot")) + F.max_by(F.col("ordinary") - 1 + F.col("first_slot"), "item_at")).alias("ordinary"))
            .withColumn("matched_words", F.col("windows") + F.col("width") - 1))
    one_value_each = F.size(F.array_distinct(F.transform("slots", lambda s: s["item"]))) == F.size("slots")
    least = F.least("n", F.lit(least_words))
    telling = is_same("slots") | (F.col("kind") == "ordinary") | (F.col("ordinary") * 2 >= least)
    return (runs.where(one_value_each & (F.col("matched_words") >= least) & telling)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("matched_words", is_same("slots").alias("verbatim"))).alias("longest"))
            .select("doc_id", "item_id", "longest.*"))


def _matches(docs: DataFrame, items: DataFrame, width: int, broadcast_windows: int) -> DataFrame:
    """Windows of ``docs`` that occur in ``items``, with the values in their slots."""
    here = F.slice("words", F.col("at") + 1, width)
    slots = F.transform(here, lambda word: _template(word).isin(NUMBER, UNIT, NAME))
    # A task holds all matches of a text at once, so each keeps its own words only, not the whole text.
    # The generator of one row keeps the cut next to the join.
    own_words = lambda matches: matches.select("doc_id", "text_key", "item_id", "n", "at", "item_at", "ordinary", "first_slot", "item_words",
                                               "is_slot", F.explode(F.array(here)).alias("doc_words"))
    wanted = stored(_windows(items, "item_id", width)
                    .select("item_id", "window", F.col("at").alias("item_at"), here.alias("item_words"), slots.alias("is_slot"), "plain")
                    .withColumns({"ordinary": F.size(F.filter("is_slot", lambda slot: ~slot)),
                                  "first_slot": F.get("is_slot", F.lit(0)).cast("int")})
                    # Windows of placeholders alone would match every table of numbers.
                    .where((F.col("plain") == 1) | (F.col("ordinary") >= min(2, (width + 1) // 2)))
                    .drop("plain")
                    .join(items.select("item_id", "n"), "item_id"), "benchmark-windows")
    parts = max(1, -(-wanted.count() // broadcast_windows))
    windows = _windows(docs, "doc_id", width)
    joined = reduce(DataFrame.unionByName, (
        own_words(windows.join(F.broadcast(wanted if parts == 1 else wanted.where(F.pmod("window", F.lit(parts)) == part)), "window"))
        for part in range(parts)))
    pairs = F.arrays_zip(F.col("item_words").alias("item"), F.col("doc_words").alias("doc"), F.col("is_slot").alias("is_slot"))
    filled = F.transform(F.filter(pairs, lambda p: p["is_slot"]), lambda p: F.struct(F.lower(p["item"]).alias("item"), F.lower(p["doc"]).alias("doc")))
    return joined.select("doc_id", "text_key", "item_id", "n", F.lit(width).alias("width"), "at", "item_at", "ordinary", "first_slot",
                         filled.alias("slots"))
