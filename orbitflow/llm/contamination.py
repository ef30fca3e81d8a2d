"""Finds benchmark items in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, units of measure and names become
typed placeholders. The five-word windows of the templates are hashed and
joined with those of the benchmark. Names are told by their capital letter, so
windows with names are joined as plain lower-case words too; that finds copies
in lower case, capitals or title case.

A document that holds most windows of an item is contaminated if what stands in
the placeholders agrees: each value of the item must correspond to one value in
the document, its own or another. Since a document can hold several texts of one
template, this is asked of each stretch of it that is aligned with the item, and
of the document as a whole.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.llm.keys import document_key
from orbitflow.session import saved

WINDOW = 5
#: Words that can be added or left out within an aligned stretch.
DRIFT = 8
NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = ("mm cm m km in ft mi mg g kg lb oz t ml l ms s min h hr hz khz mhz ghz w kw mw v kv a n j kj pa kpa "
         "kb mb gb tb usd eur gbp meters metres kilometers miles feet inches grams kilograms pounds liters litres "
         "seconds minutes hours days weeks months years dollars euros percent degrees").split()


def _templates(texts: DataFrame) -> DataFrame:
    """Adds ``words``, without punctuation at either end, and ``template``: each
    word in lower case or its placeholder. A name is a capitalised word inside a
    sentence; a unit follows a number."""
    raw = texts.withColumn("raw", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w.rlike(r"[\p{L}\p{N}]")))
    worded = raw.withColumn("words", F.transform(
        "raw", lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")))
    number = r"^\p{N}[\p{N}.,:/-]*(?i:st|nd|rd|th)?$"

    def typed(word: Column, at: Column) -> Column:
        starts_sentence = (at == 0) | F.get("raw", at - 1).rlike(r"[.!?][^\p{L}\p{N}]*$")
        return (F.when(word.rlike(number), NUMBER)
                .when(F.lower(word).isin(UNITS) & F.coalesce(F.get("words", at - 1).rlike(number), F.lit(False)), UNIT)
                .when(word.rlike(r"^\p{Lu}\p{Ll}+$") & ~starts_sentence, NAME)
                .otherwise(F.lower(word)))
    return worded.withColumn("template", F.transform("words", typed)).drop("raw", "text")


def _windows(texts: DataFrame) -> DataFrame:
    """(key, words, template, at, window, plain): two hashes of each window of each
    text, of its template and of the same with names as lower-case words. ``words``
    and ``template`` are those of the window: a row with all words of its text would
    take too much memory where a long text has many windows of the benchmark."""
    hashed = _templates(texts).withColumn("hashes", F.transform("template", lambda w: F.xxhash64(w))).withColumn(
        "plain_hashes", F.zip_with("words", "template", lambda w, t: F.xxhash64(F.when(t == NAME, F.lower(w)).otherwise(t))))
    # The hashes are columns before they are unpacked, and the outer form adds no
    # filter on their size: either would compute them again, for each window.
    window, plain = (F.xxhash64(*[F.get(hashes, F.col("at") + k) for k in range(WINDOW)]) for hashes in ("hashes", "plain_hashes"))
    own = [F.slice(words, F.col("at") + 1, WINDOW).alias(words) for words in ("words", "template")]
    return (hashed.select("*", F.posexplode_outer("hashes").alias("at", "hash"))
            .where(F.col("at") <= F.size("hashes") - WINDOW)
            .select("key", *own, "at", window.alias("window"), plain.alias("plain")))


def _either(windows: DataFrame) -> DataFrame:
    """A row for each different hash of a window, as ``hash``."""
    return windows.withColumn("hash", F.explode_outer(F.array("window", F.nullif(F.col("plain"), F.col("window"))))).where("hash is not null")


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                       broadcast_windows: int = 500_000) -> DataFrame:
    """(document, item_id, share, verbatim) for each ``benchmark`` item (item_id,
    text) that a document holds. ``document`` is its key.

    A stretch of the document must have ``threshold`` of the item's distinct
    windows, and that share of the filled placeholders must agree. ``verbatim``
    says that in one such stretch all of them are filled as in the item, and
    ``share`` is of that stretch. Null texts, and items of fewer than five words,
    match nothing. Up to ``broadcast_windows`` benchmark windows are sent to every
    executor; more are joined by a shuffle.
    """
    asked = _windows(benchmark.where("text is not null").select(F.col("item_id").alias("key"), "text"))
    slots = F.filter(F.transform(F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.struct(
        k.alias("k"), F.get("words", k).alias("value"),
        F.get("template", k).isin(NUMBER, UNIT, NAME).alias("open"))), lambda s: s["open"])
    asked = saved(_either(asked.groupBy(F.col("key").alias("item_id"), "window").agg(
        F.min("at").alias("place"), F.min_by("plain", "at").alias("plain"), F.min_by(slots, "at").alias("slots")))
        .drop("window", "plain"), "benchmark-windows")
    items = asked.groupBy("item_id").agg(F.count_distinct("place").alias("windows"))
    small = F.broadcast(asked) if asked.count() <= broadcast_windows else asked
    said = _either(_windows(docs.where("text is not null").select(document_key().alias("key"), "text")))
    filled = F.transform("slots", lambda s: F.struct(
        F.lower(s["value"]).alias("asked"), F.lower(F.get("words", s["k"])).alias("said")))
    hits = saved(said.join(small, "hash").select(
        F.struct("key", "item_id").alias("pair"), "place", (F.col("at") - F.col("place")).alias("offset"),
        filled.alias("filled")), "window-hits")
    held = (hits.groupBy("pair", "place").agg(F.lit(1)).groupBy("pair").agg(F.count("*").alias("n"))
            .join(items, F.col("pair.item_id").eqNullSafe(F.col("item_id")))
            .where(F.col("n") / F.col("windows") >= threshold).select(F.col("pair").alias("held"), "windows"))
    return _agreeing(hits.join(held, F.col("pair").eqNullSafe(F.col("held"))).drop("held"), threshold)


def _agreeing(hits: DataFrame, threshold: float) -> DataFrame:
    """The pairs of document and item with a stretch that passes. Stretches are the
    hits of one offset, those within twice DRIFT, overlapping by half, and all.
    Where a stretch has a window of the item more than once, the hit counts whose
    offset has the most hits."""
    near = F.floor(F.col("offset") / DRIFT)
    stretch = F.explode(F.array(*[F.struct(F.lit(width).alias("width"), start.cast("long").alias("start")) for width, start in (
        (1, F.col("offset")), (2, near), (2, near + 1), (3, F.lit(0)))]))
    aligned = hits.withColumn("support", F.count("*").over(Window.partitionBy("pair", "offset")))
    chosen = (aligned.withColumn("stretch", stretch).groupBy("pair", "windows", "stretch", "place")
              .agg(F.max_by("filled", F.struct("support", -F.col("offset"))).alias("filled")))
    # Windows are counted by their first slot, or by the null of one without slots.
    passing = (chosen.select("pair", "windows", "stretch", F.posexplode_outer("filled").alias("k", "slot"))
               .groupBy("pair", "windows", "stretch", "slot.asked", "slot.said").agg(
                   F.count("slot").alias("n"), F.count_if(F.coalesce("k", F.lit(0)) == 0).alias("held"))
               .groupBy("pair", "windows", "stretch", "asked").agg(
                   F.max("n").alias("most"), F.sum("n").alias("n"), F.sum("held").alias("held"),
                   F.sum(F.when(F.col("asked") == F.col("said"), 0).otherwise(F.col("n"))).alias("other"))
               .groupBy("pair", "windows", "stretch").agg(
                   (F.sum("held") / F.col("windows")).alias("share"), (F.sum("other") == 0).alias("verbatim"),
                   F.coalesce(F.try_divide(F.sum("most"), F.sum("n")), F.lit(1.0)).alias("agreement"))
               .where((F.col("share") >= threshold) & (F.col("agreement") >= threshold)))
    return (passing.groupBy("pair").agg(F.max(F.struct("verbatim", "share")).alias("best"))
            .select(F.col("pair.key").alias("document"), "pair.item_id", "best.share", "best.verbatim"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = saved(find_contamination(docs, benchmark, threshold).select("document").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("row"), document_key().alias("key"))
    return rows.join(found, F.col("key").eqNullSafe(F.col("document")), "left_anti").select("row.*")
