"""Benchmark decontamination that also catches re-parameterised questions.

Numbers, names and units become typed placeholders, so "Ann has 3 km to go" and
"Tom has 8 km to go" share a template. Windows of template words are matched by
hash, and a match counts only if the values in the slots map one to one: a
benchmark value that stands in two slots must be replaced by one value in both.

Everything here is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from evcharge.llm.common import stored, without_ids

# Placeholders are digits: all digits of the text are replaced before they are written.
NUMBER, NAME, UNIT = "0", "1", "2"
UNITS = "km|cm|mm|kg|mg|lb|lbs|oz|ml|kwh|kw|mph|kmh|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|meters?|metres?|feet|inches|pounds?|grams?|litres?|liters?|dollars?|cents?|euros?|percent"
# What can stand between a word and a name behind it in the same sentence.
GAP = r"""[\t-\r "'(\[*_«»‘-‟]"""
# Rows of benchmark windows up to which they are sent whole to every executor (about 200 bytes each).
MOST_SENT_ROWS = 200_000


def slot_words(text: Column) -> Column:
    """Lower-case words with numbers in one piece and apart from their units, at the same places as template_words."""
    joined = F.regexp_replace(text, r"(\d)[.,:/](?=\d)", "$1")
    apart = F.regexp_replace(joined, rf"(\d)((?i:{UNITS})(?!\p{{L}}))", "$1 $2")
    return _words(apart)


def template_words(text: Column, names: bool = True) -> Column:
    """The text's words with placeholders for numbers, units behind numbers, and names.

    A name is a capitalised word inside a sentence, whatever white space, quotation marks
    or brackets stand before it; words all in capitals are none.
    Without ``names`` they stay plain lower-case words, as copies in small letters or capitals have them.
    """
    out = F.regexp_replace(text, r"\d+(?:[.,:/]\d+)*", NUMBER)
    out = F.regexp_replace(out, rf"(?<=0)\s*+(?i:{UNITS})(?!\p{{L}})", f" {UNIT}")
    return _words(F.regexp_replace(out, rf"{GAP}(?![\p{{Ll}}\d])(?<=[\p{{Ll}}\d,;][\s\S]){GAP}*+\p{{Lu}}\p{{Ll}}\p{{L}}*", f" {NAME}") if names else out)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _windows(words: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order; none for a shorter text."""
    last = F.size(words) - length
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(F.col(words), i + 1, length)))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(items: DataFrame, window: int, least_words: int) -> DataFrame:
    """Template windows of every benchmark item: (h, exact, item_id, item_words, at, length, slots).

    An item shorter than ``window`` is one window of its own length. Each window
    is hashed with its names as placeholders, with them as plain words, and as it
    reads behind another word, where a capital at its start makes a name. Windows
    in which placeholders are the majority say nothing about an item; they are
    hashed with the values themselves (exact), so only equal values match.
    """
    text = F.trim("text")
    item = items.where("text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), template_words(text).alias("t"), template_words(text, names=False).alias("p"),
        template_words(F.concat(F.lit("x "), text)).alias("behind"), slot_words(text).alias("s"))
    item = item.withColumn("item_words", F.size("t")).where(F.col("item_words") >= least_words)
    item = item.withColumn("behind", F.slice("behind", F.lit(2), F.col("item_words")))
    item = item.withColumn("length", F.least("item_words", F.lit(window)))
    item = item.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("item_words") - F.col("length"))))
    part = lambda words: F.slice(words, F.col("at") + 1, F.col("length"))
    is_slot = lambda w: w.isin(NUMBER, NAME, UNIT)
    places = F.filter(F.transform(part("behind"), lambda w, i: F.when(is_slot(w), i)), lambda i: i.isNotNull())
    slots = F.transform(places, lambda i: F.struct(i.alias("i"), F.get("s", F.col("at") + i).alias("value")))

    def hashed(words: str) -> Column:
        exact = 2 * F.size(F.filter(part(words), is_slot)) > F.col("length")
        return F.struct(F.when(exact, F.xxhash64(part("s"))).otherwise(F.xxhash64(part(words))).alias("h"), exact.alias("exact"))

    ways = F.array_distinct(F.array(hashed("t"), hashed("p"), hashed("behind")))
    item = item.withColumn("slots", slots).withColumn("ways", ways)
    return item.select("item_id", "item_words", "at", "length", "slots", F.inline("ways"))


def _one_to_one(pairs: Column) -> Column:
    """Whether no value of either side stands in two of the distinct pairs (a, b)."""
    values = lambda side: F.size(F.array_distinct(F.transform(pairs, lambda p: p[side])))
    return (values("a") == F.size(pairs)) & (values("b") == F.size(pairs))


def _joined_parts(parts: Column) -> Column:
    """(words, pairs) of all parts together, largest first; a part whose values contradict those before it is left out."""
    def add(done: Column, part: Column) -> Column:
        pairs = F.array_union(done["pairs"], part["pairs"])
        return F.when(_one_to_one(pairs), F.struct(F.array_union(done["words"], part["words"]).alias("words"), pairs.alias("pairs"))).otherwise(done)

    none = F.struct(F.array().cast("array<int>").alias("words"), F.array().cast("array<struct<a:string,b:string>>").alias("pairs"))
    return F.aggregate(parts, none, add)


def _has_run(places: Column, length: int) -> Column:
    """Whether ``length`` neighbouring numbers stand in an ascending array of distinct numbers."""
    last = F.size(places) - length
    ends = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.get(places, i + length - 1) - F.get(places, i))
    return (last >= 0) & F.exists(ends, lambda d: d == length - 1)


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 12, least_words: int = 5, min_cover: float = 0.5,
                           verbatim_words: int = 20) -> DataFrame:
    """(doc_id, item_id, covered, changed) for every benchmark item found in a document.

    ``items`` holds (item_id, text). An item is found where windows cover at least
    ``min_cover`` of its words and its slot values map one to one to the
    document's. Words put in or left out shift the rest of a copy, so windows at
    all shifts that lie within an item's length of each other count together. A
    run of ``verbatim_words`` unchanged words is enough in an item of any length.
    covered is the share of words found, changed says whether a
    slot holds another value than in the benchmark. Null or empty texts match
    nothing, items under ``least_words`` words are too short to identify, rows
    with a null doc_id are not reported, and repeated rows are reported once.
    """
    known = stored(benchmark_windows(items, window, least_words), "benchmark-windows")
    size = known.agg(F.count("*"), F.collect_set("length"), F.collect_set(F.when(F.col("exact"), F.col("length")))).first()
    lengths = sorted(size[1]) or [window]  # at most ``window`` numbers
    known = F.broadcast(known) if size[0] <= MOST_SENT_ROWS else known
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    words = texts.select("doc_id", template_words(F.col("text")).alias("t"), template_words(F.col("text"), names=False).alias("p"), slot_words(F.col("text")).alias("s"))
    none = F.array().cast("array<bigint>")
    found = None
    for length in lengths:
        ways = [_windows("t", length), F.when(F.col("p") != F.col("t"), _windows("p", length)).otherwise(none)]
        if length in size[2]:
            ways.append(_windows("s", length))
        # The ways of reading a text have equally many windows, one way after the other.
        windows = words.select("doc_id", F.posexplode(F.concat(*ways)).alias("place", "h"), (F.size("t") - length + 1).alias("count"))
        placed = windows.join(known.where(F.col("length") == length).drop("exact"), "h").withColumn("place", F.col("place") % F.col("count")).drop("count")
        found = placed if found is None else found.unionByName(placed)
    hit = stored(found.withColumn("shift", F.col("place") - F.col("at")).drop("h"), "benchmark-hits")
    same = hit.groupBy("doc_id", "item_id", "item_words", "shift").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("length") - 1)))).alias("words"))
    # Only documents that match a window with slots are read again, for the values in them.
    filled = stored(hit.where(F.size("slots") > 0).groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "shift", "place", "slots")).alias("asked")), "benchmark-slots")
    filled = texts.join(filled, "doc_id").select("doc_id", slot_words(F.col("text")).alias("s"), F.explode("asked").alias("w"))
    pairs = F.transform("w.slots", lambda x: F.struct(x["value"].alias("a"), F.get("s", F.col("w.place") + x["i"]).alias("b"), (F.col("w.place") - F.col("w.shift") + x["i"]).alias("at")))
    filled = filled.select("doc_id", "w.item_id", "w.shift", pairs.alias("slots")).groupBy("doc_id", "item_id", "shift").agg(
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    same = same.join(filled, ["doc_id", "item_id", "shift"], "left").withColumn("slots", F.coalesce("slots", F.array().cast("array<struct<a:string,b:string,at:int>>")))
    same = same.withColumn("pairs", F.array_distinct(F.transform("slots", lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b")))))
    other = F.transform(F.filter("slots", lambda p: ~p["a"].eqNullSafe(p["b"])), lambda p: p["at"])
    same = same.withColumn("verbatim", F.sort_array(F.array_except("words", other)))
    in_order = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(in_order) > F.col("item_words"), F.lit(False))
    near = same.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(in_order))
    near = near.groupBy("doc_id", "item_id", "item_words", "copy").agg(
        F.sort_array(F.collect_list(F.struct(F.size("words").alias("n"), "words", "pairs")), asc=False).alias("parts"),
        F.max(F.when(_has_run(F.col("verbatim"), verbatim_words), F.size("verbatim"))).alias("run"))
    near = near.withColumn("all", _joined_parts(F.col("parts")))
    share = F.size("all.words") / F.col("item_words")
    changed = (share >= min_cover) & F.exists("all.pairs", lambda p: p["a"] != p["b"])
    covered = F.greatest(share, F.col("run") / F.col("item_words"))
    kept = near.where((share >= min_cover) | F.col("run").isNotNull()).select("doc_id", "item_id", covered.alias("covered"), changed.alias("changed"))
    return kept.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.min("changed").alias("changed"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns; rows with a null doc_id stay."""
    return without_ids(docs, contaminated_documents(docs, items), "contaminated")
