"""Find benchmark questions in documents, also with other numbers and names put in.

Texts are compared without the punctuation around their words. They are turned
into templates: numbers, capitalised names and units of measure become typed
placeholders. Windows of template words are hashed and joined with those of the
benchmark. Where several windows of an item stand in a row, the words that fill
placeholders must go together one to one over all of them ("Ann ... Bob ... Ann"
fits "Eve ... Tom ... Eve", not "Eve ... Tom ... Tom"). Beside the templates,
windows of the lower-cased words find plain copies, whatever their capitals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.tables import broadcast_if_small, let, stored
from tabloom.llm.windows import split_words, window_hashes

#: Units of measure that may stand behind a number.
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hours", "minutes", "seconds", "days", "weeks",
         "years", "miles", "feet", "inches", "pounds", "dollars", "euros", "cents", "percent", "degrees")
#: Up to so many templates of the benchmark are listed in the scan's own expression, and only windows that match one
#: become rows; with more, all windows become rows and the join alone decides.
LISTED = 50_000
#: Kinds of windows that one scan of the documents looks for.
KINDS = 8
NUMBER, NAME, UNIT = "<0>", "<n>", "<u>"


def bare_words(text: Column) -> Column:
    """The text without punctuation and symbols at the edges of its words; a null is an empty text."""
    marks = r"[\p{P}\p{S}]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?<![^\x20\x09-\x0D]){marks}|{marks}(?![^\x20\x09-\x0D])", "")


def template(text: Column) -> Column:
    """The text with placeholders for numbers, names and units; it has the same number of words."""
    text = F.regexp_replace(text, r"\p{Lu}[\p{L}\p{M}]*", NAME)
    text = F.regexp_replace(text, r"[0-9]+([.,:/][0-9]+)*", NUMBER)
    return F.regexp_replace(text, rf"(?<={NUMBER})([\x20\x09-\x0D]*)({'|'.join(UNITS)})\b", f"$1{UNIT}")


def text_windows(df: DataFrame, keep: list[Column], text_col: str, kinds: list[tuple[int, bool]], only: list[int] | None = None) -> DataFrame:
    """One row per window: ``keep``, ``hash``, ``place`` of its first word and ``words``; given hashes ``only``, just their windows.

    ``kinds`` has the size of the windows and whether their lower-cased words are hashed instead of the template.
    """
    known = "true" if only is None else f"x.hash in ({', '.join(f'{x}L' for x in only) or 'null'})"
    found = [F.expr(f"filter(transform(_all{k}, (h, i) -> struct(h as hash, i + 1 as place, {size} as size)), x -> {known})")
             for k, (size, _) in enumerate(kinds)]

    def with_words(hits: Column) -> Column:  # most texts have no hit and aren't split again
        return F.when(F.size(hits) > 0, let(split_words(F.col("_text")), lambda words: F.transform(
            hits, lambda x: F.struct(x.hash, x.place, F.slice(words, x.place, x.size).alias("words")))))

    df = df.select(*keep, bare_words(F.col(text_col)).alias("_text"))
    kept = [c for c in df.columns if c != "_text"]
    hashes = [window_hashes(split_words(F.lower("_text") if plain else template(F.col("_text"))), size).alias(f"_all{k}")
              for k, (size, plain) in enumerate(kinds)]
    return (df.select("*", *hashes).select(*kept, F.inline_outer(let(found[0] if len(found) == 1 else F.concat(*found), with_words)))
            .where(F.col("hash").isNotNull()))


def _slots(words: Column) -> Column:
    """For each word whether it fills a placeholder."""
    return F.transform(words, lambda w: w.rlike(r"\p{Lu}|[0-9]") | w.isin(*UNITS))


def benchmark_windows(texts: DataFrame, window: int, min_fixed: int) -> tuple[DataFrame, list[tuple[int, bool]]]:
    """All windows of each ``item`` to look for, and their kinds. An item of fewer than ``window`` words is one window."""
    size = F.least(F.size(split_words(bare_words(F.col("text")))), F.lit(window))
    sized = stored(texts.withColumn("size", size).where("size > 0"))
    sizes = sorted(r[0] for r in sized.select("size").distinct().collect())
    found = []
    for kind in ((n, plain) for n in sizes for plain in (False, True)):
        own = text_windows(sized.where(F.col("size") == kind[0]), [F.col("item")], "text", [kind])
        slots = F.transform("words", lambda w: F.lit(False)) if kind[1] else _slots(F.col("words"))
        own = own.withColumn("slots", slots).withColumn("plain", F.lit(kind[1]))
        found.append(own.where(F.col("plain") | (F.size(F.filter("slots", lambda s: ~s)) >= min_fixed)))
    if not found:
        return stored(text_windows(texts, [F.col("item")], "text", [(window, True)]).selectExpr(
            "*", "array(false) AS slots", "true AS plain").where("false")), [(window, True)]
    return stored(reduce(DataFrame.unionAll, found)), [(n, plain) for n in sizes for plain in (False, True)]


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                         item_text_col: str = "text", item_id_col: str = "item_id", window: int = 10,
                         min_fixed: int = 5, min_share: float = 0.5) -> DataFrame:
    """Pairs of document and benchmark item that it contains: id, item id, ``n_windows``, ``share``, ``same_words``.

    A pair is reported if at least ``min_share`` of the item's windows stand in
    the document, either as lower-cased words (``same_words``) or as templates.
    Templates with fewer than ``min_fixed`` fixed words say too little and aren't
    used. An item of fewer than ``window`` words is found as a whole.

    Null and empty texts match nothing. Rows without an id are left out.
    Repeated rows count once. Extra columns are ignored.
    """
    texts = benchmark.where(F.col(item_id_col).isNotNull()).select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
    items, kinds = benchmark_windows(texts.distinct(), window, min_fixed)
    items = items.select("item", "hash", "plain", "slots", F.col("place").alias("item_place"), F.col("words").alias("item_words"))
    sizes = items.groupBy("item", "plain").agg(F.count_distinct("item_place").alias("usable"))
    known = [r[0] for r in items.select("hash").distinct().limit(LISTED + 1).collect()]
    scans = [text_windows(docs.where(F.col(id_col).isNotNull()), [F.col(id_col)], text_col, kinds[i:i + KINDS],
                          known if len(known) <= LISTED else None) for i in range(0, len(kinds), KINDS)]
    hits = reduce(DataFrame.unionAll, scans).join(broadcast_if_small(items), "hash").where(F.forall(
        F.arrays_zip("words", "item_words", "slots"), lambda x: x.slots | (F.lower(x.words) == F.lower(x.item_words))))
    filled = F.transform(F.filter(F.arrays_zip("slots", "item_words", "words"), lambda x: x.slots),
                         lambda x: F.struct(x.item_words.alias("there"), x.words.alias("here")))
    # windows of one copy lie equally far from their places in the item; what fills its slots is bounded by the item
    copies = (hits.groupBy(id_col, "item", "plain", (F.col("place") - F.col("item_place")).alias("shift"))
              .agg(F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set(filled))).alias("filled"))
              .where((F.size("filled") == F.size(F.array_distinct("filled.there"))) & (F.size("filled") == F.size(F.array_distinct("filled.here")))))
    pairs = copies.select(id_col, "item", "plain", F.explode("places").alias("place")).groupBy(id_col, "item", "plain").agg(
        F.count_distinct("place").alias("n_windows"))
    found = (pairs.join(broadcast_if_small(stored(sizes)), ["item", "plain"])
             .withColumn("share", F.col("n_windows") / F.col("usable")).where(F.col("share") >= min_share))
    return found.groupBy(id_col, "item").agg(F.max("n_windows").alias("n_windows"), F.max("share").alias("share"), F.max("plain").alias("same_words")) \
        .select(id_col, F.col("item").alias(item_id_col), "n_windows", "share", "same_words")
