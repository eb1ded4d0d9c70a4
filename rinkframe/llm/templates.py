"""Finding benchmark items in a corpus, also with other names and numbers filled in.

Words are brought into a canonical form in which numbers, names and units are
typed placeholders, however many words a number or name has. Windows of five canonical
words are hash-joined with those of the benchmark. What stood in the placeholders must then fit: along a stretch
of text, each value of the item has to answer to one value of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
LEAST_COVERAGE = 0.8
UNITS = (
    "mm", "cm", "m", "km", "g", "kg", "mg", "ml", "l", "s", "min", "h", "hours", "minutes", "seconds", "days", "weeks",
    "months", "years", "miles", "feet", "inches", "meters", "metres", "grams", "liters", "litres", "dollars", "euros",
    "cents", "percent", "degrees",
)
NUMBERS = (
    "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "thirteen",
    "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen", "twenty", "thirty", "forty", "fifty", "sixty",
    "seventy", "eighty", "ninety", "hundred", "thousand", "million",
)
_NUMBER = rf"(?i:{'|'.join(NUMBERS)})(?![\p{{L}}\p{{N}}])"
_DIGITS = r"\p{N}[\p{L}\p{N}]*+"
_NAME = r"\p{Lu}\p{Ll}[\p{L}\p{N}]*+"
# Written numbers like "two hundred and five", figures like 3.5 and 1,200, names of several words, other words.
_TOKEN = "|".join([
    rf"{_NUMBER}(?:(?:[ -]|(?i:(?<=hundred|thousand) and ))(?:{_NUMBER}))*+", rf"{_DIGITS}(?:[.,]{_DIGITS})*+",
    rf"{_NAME}(?: (?!{_NUMBER}){_NAME})*+", r"[\p{L}\p{N}]++",
])
# Benchmark windows up to this number are broadcast: 2 million rows of some 100 bytes.
MOST_BROADCAST = 2_000_000


def _words(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0))


def _canonical(word: Column) -> Column:
    """`#` for a number, `@` for a unit, `^` for a name, else the lower-case word, also of words all in capitals."""
    first, small = F.left(word, F.lit(1)), F.lower(word)
    start = F.substring_index(F.substring_index(small, " ", 1), "-", 1)
    return (
        F.when((first >= "0") & (first <= "9") | start.isin(*NUMBERS), F.lit("#"))
        .when(small.isin(*UNITS), F.lit("@"))
        .when((first != F.left(small, F.lit(1))) & (word != F.upper(word)), F.lit("^"))
        .otherwise(small)
    )


def _windows(rows: DataFrame, key: str) -> DataFrame:
    """(`key`, `words`, `at`, `window`): the hash of the canonical words at each place.

    Five placeholders in a row would match any list of numbers or names, so
    there the words themselves are hashed.
    """
    places = range(WINDOW_WORDS)
    hashes = F.expr(
        f"transform(sequence(0, size(forms) - {WINDOW_WORDS}), i -> if("
        + " and ".join(f"forms[i + {k}] in ('#', '@', '^')" for k in places)
        + "".join(f", xxhash64({', '.join(f'{column}[i + {k}]' for k in places)})" for column in ("words", "forms")) + "))"
    )
    return (
        rows.withColumn("forms", F.transform("words", _canonical))
        .where(F.size("forms") >= WINDOW_WORDS)
        .select(key, "words", F.posexplode(hashes).alias("at", "window"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(`doc_id`, `item_id`, `coverage`, `same_values`): benchmark items that documents hold.

    An item counts if at least 0.8 of its windows are in the document with
    fitting values; `same_values` is false if names or numbers were exchanged.
    Items or documents of fewer than five words, or null, match nothing. Equal
    items are reported each; rows that share a doc_id count as one document.
    """
    # A text all in capitals shows no names, so items with names are looked for in that form too.
    both = F.array(*(
        F.struct(F.lit(capitals).alias("capitals"), text.alias("text"))
        for capitals, text in ((False, F.col("text")), (True, F.upper("text")))
    ))
    items = (
        benchmark.select("item_id", "text", F.explode(both).alias("form"))
        .where(~F.col("form.capitals") | F.exists(_words("text"), lambda word: _canonical(word) == "^"))
        .select(F.struct("item_id", "form.capitals").alias("item"), _words(F.col("form.text")).alias("words"))
    )
    item_windows = _windows(items, "item").select(
        "item", F.col("at").alias("item_at"), "window",
        F.slice("words", F.col("at") + 1, WINDOW_WORDS).alias("item_words"),
    )
    needed = item_windows.groupBy("item").agg(F.countDistinct("item_at").alias("needed"))
    if item_windows.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        item_windows = F.broadcast(item_windows)
    windows = _windows(docs.select(F.col("doc_id").cast("long"), _words("text").alias("words")), "doc_id")
    pairs = F.arrays_zip(F.col("item_words").alias("item"), F.slice("words", F.col("at") + 1, WINDOW_WORDS).alias("doc"))
    slots = F.filter(pairs, lambda pair: _canonical(pair["item"]).isin("#", "@", "^"))
    # A capitalised word right before or after an item joins its first or last name; the value is still the item's.
    slots = F.transform(slots, lambda pair: F.struct(pair["item"].alias("item"), F.when(
        pair["doc"].endswith(F.concat(F.lit(" "), pair["item"])) | pair["doc"].startswith(F.concat(pair["item"], F.lit(" "))), pair["item"]
    ).otherwise(pair["doc"]).alias("doc")))
    hits = windows.join(item_windows, "window").select(
        "doc_id", "item", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), slots.alias("slots")
    )
    # One row for each stretch that runs alongside an item; an item's length bounds its arrays.
    stretches = hits.groupBy("doc_id", "item", "shift").agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots")
    )
    # Different values of an item may become the same one in the document.
    fitting = F.size(F.array_distinct(F.col("slots.item"))) == F.size("slots")
    return (
        stretches.where(fitting)
        .withColumn("same", F.forall("slots", lambda pair: pair["item"] == pair["doc"]))
        .select("doc_id", "item", "same", F.explode("places").alias("place"))
        .groupBy("doc_id", "item").agg(F.countDistinct("place").alias("found"), F.min("same").alias("same_values"))
        .join(needed, "item")
        .withColumn("coverage", F.col("found") / F.col("needed"))
        .where(F.col("coverage") >= LEAST_COVERAGE)
        .groupBy("doc_id", "item.item_id").agg(F.max(F.struct("coverage", ~F.col("item.capitals"), "same_values")).alias("best"))
        .select("doc_id", "item_id", "best.coverage", "best.same_values")
    )


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark item."""
    # A doc_id may be null or repeated; with the text it tells documents apart.
    key = F.xxhash64(docs["doc_id"], docs["text"])
    leaking = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, key == F.col("_leaking"), "left_anti")
