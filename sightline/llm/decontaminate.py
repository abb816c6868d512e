"""Benchmark passages in a corpus, also with other names, numbers and units.

Texts become templates: numbers, measured quantities and names give way to typed
placeholders. Windows of five template words are joined by hash with those of
the benchmark. A document holds an item where enough of the item's windows lie
close together, and where what fills the placeholders was exchanged consistently.
Windows of the plain words are joined too, for copies in other letter case.
Shorter items count where they make up whole sentences or lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sightline.session import store

WINDOW = 5
SHARE = 0.5
BROADCAST_BYTES = 64 << 20

NAME, NUMBER, QUANTITY, END = "\ue000", "\ue001", "\ue002", "\ue003"
UNITS = ("mm cm dm m km g kg mg t l ml s ms min h kb mb gb w kw v a hz khz mhz ghz mph kmh inch inches feet foot yards "
         "miles pounds ounces gallons seconds minutes hours days weeks months years dollars euros cents percent "
         "degrees metres meters litres liters grams kilograms kilometres kilometers").split()
_NUMBER = r"\p{Nd}+(?:[.,:/]\p{Nd}+)*"
# In the order in which they are replaced.
_SLOTS = ((QUANTITY, rf"{_NUMBER} ?(?:%|(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))"),
          (NUMBER, _NUMBER),
          (NAME, rf"\p{{Lu}}(?<=[\p{{L}}\p{{N}},;{NAME}-{END}] \p{{Lu}})\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)*+"))

# Scripts without spaces between words: Thai to Burmese, Khmer, kana, Chinese characters.
_UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"
_SENTENCE_END = r"[.!?\u2026\u061f\u0964\u3002\uff01\uff1f\n\r]+"


def spaced(text: Column) -> Column:
    """``text`` with every character of a script without spaces as a word of its own."""
    return F.when(text.rlike(_UNSPACED), F.regexp_replace(text, rf"{_UNSPACED}\p{{M}}*", " $0 ")).otherwise(text)


def template_words(text: Column) -> Column:
    """Lower-case words of ``text`` with a placeholder for each name, number and quantity.

    A name is a run of capitalised words after another word of its sentence.
    """
    for mark, pattern in _SLOTS:
        text = F.regexp_replace(text, pattern, f" {mark} " if mark != NAME else mark)
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[\p{{L}}\p{{M}}]+|[{NAME}-{QUANTITY}]"), F.lit(0))


def slot_words(text: Column) -> Column:
    """The words of ``text`` in the places of ``template_words``, with what fills each placeholder."""
    for mark, pattern in _SLOTS:
        if mark == NUMBER:  # those of quantities are marked already
            pattern += rf"(?![\p{{Nd}}.,:/]* ?[%\p{{L}}]{{0,12}}{END})"
        text = F.regexp_replace(text, pattern, f" {mark}$0{END} " if mark != NAME else f"{mark}$0{END}")
    return F.regexp_extract_all(text, F.lit(rf"[{NAME}-{QUANTITY}][^{END}]*{END}|[\p{{L}}\p{{M}}]+"), F.lit(0))


def plain_words(text: Column) -> Column:
    """Lower-case words and numbers of ``text``."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+|\p{Nd}+"), F.lit(0))


def _both(template: Column, plain: Column) -> Column:
    """Two rows: exact (whether names and numbers count as they are) and words."""
    return F.inline(F.array(F.struct(F.lit(False).alias("exact"), template.alias("words")),
                            F.struct(F.lit(True).alias("exact"), plain.alias("words"))))


def windows(words: Column, exact: Column) -> Column:
    """Hashes of every run of ``WINDOW`` words; none for fewer words."""
    last = F.size(words) - WINDOW + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda k: F.xxhash64(exact, F.slice(words, k, WINDOW))))


def short_runs(text: Column) -> Column:
    """Hashes of the words of every sentence or line, and of neighbouring ones, that have under ``WINDOW`` words together."""
    parts = F.filter(F.transform(F.split(text, _SENTENCE_END), plain_words), lambda words: F.size(words) > 0)

    def runs(length: int) -> Column:
        return F.transform(parts, lambda words, k: F.flatten(F.slice(parts, k + 1, length)))

    short = F.filter(F.concat(*map(runs, range(1, WINDOW))), lambda words: F.size(words) < WINDOW)
    return F.array_distinct(F.transform(short, lambda words: F.xxhash64(words)))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            item: str = "item_id", share: float = SHARE) -> DataFrame:
    """Documents that hold at least ``share`` of a benchmark item's windows close together.

    Words may be missing, added or changed between the windows, as long as these
    are not moved apart by more than the item's length.

    Returns one row per document and item: key, item, share (of the item's
    windows that were found) and slots (placeholders compared). Items of equal
    templates and fillings are reported under the smallest item. Items under
    ``WINDOW`` words are found where whole sentences or lines consist of them.
    Null texts and items without words match nothing. Rows repeating a key count
    as one document. Other columns of both tables are not read.
    """
    docs = docs.select(F.col(key).alias("key"), spaced(F.col(text)).alias("value"))
    items = store(benchmark.where(F.col(text).isNotNull()).groupBy(spaced(F.col(text)).alias("value"))
                  .agg(F.min(item).alias("item")).select("item", slot_words(F.col("value")).alias("filled"),
                                                         template_words(F.col("value")).alias("words"),
                                                         plain_words(F.col("value")).alias("plain"))
                  .groupBy("filled", "words").agg(F.min("item").alias("item"), F.min("plain").alias("plain")),
                  "benchmark-items")
    known = store(items.select("item", _both(F.col("words"), F.col("plain")))
                  .select("item", "exact", F.size("words").alias("n_words"),
                          F.posexplode(windows(F.col("words"), F.col("exact"))))
                  .select("item", "exact", (F.col("n_words") - WINDOW + 1).alias("n_windows"), F.col("pos").alias("at"),
                          F.col("col").alias("window")), "benchmark-windows")
    hits = _hits(docs, known, share)
    found = store(_passages(hits).where(F.size("hits") >= share * F.col("n_windows"))
                  .select("key", "item", "exact", "hits", (F.size("hits") / F.col("n_windows")).alias("share")), "passages")
    slotted = items.where(F.exists("words", lambda w: w.between(NAME, QUANTITY))).select("item", "filled")
    exact = found.where("exact").withColumn("slots", F.lit(0))
    found = found.where("not exact")
    plain = exact.unionByName(found.join(slotted, "item", "left_anti").withColumn("slots", F.lit(0)))
    to_check = found.join(slotted, "item")
    if not to_check.isEmpty():
        plain = plain.unionByName(_consistent(docs, to_check))
    plain = plain.select("key", "item", "share", "slots")
    short = items.where(F.size("plain").between(1, WINDOW - 1)).select("item", F.xxhash64("plain").alias("run"))
    if not short.isEmpty():
        runs = docs.select("key", F.explode(short_runs(F.col("value"))).alias("run"))
        plain = plain.unionByName(runs.join(short, "run").select("key", "item", F.lit(1.0).alias("share"), F.lit(0).alias("slots")))
    return (plain.groupBy("key", "item").agg(F.max("share").alias("share"), F.max("slots").alias("slots"))
            .select(F.col("key").alias(key), F.col("item").alias(item), "share", "slots"))


def _hits(docs: DataFrame, known: DataFrame, share: float) -> DataFrame:
    """Where windows of items are in documents: key, item, exact, n_windows, at, shift.

    Items may have phrases in common, and many documents may hold these. As an
    item needs ``share`` of its windows, one of its rarest ones must be among
    them; a document meets only the items of which it has such a window.
    """
    # Few numbers a row, so the count gives the size; a larger benchmark is joined by shuffling instead.
    small = known.count() * 64 <= BROADCAST_BYTES
    sent = F.broadcast if small else lambda table: table
    found = store(docs.select("key", _both(template_words(F.col("value")), plain_words(F.col("value"))))
                  .select("key", F.posexplode(windows(F.col("words"), F.col("exact"))).alias("pos", "window"))
                  .join(sent(known.select("window").distinct()), "window", "left_semi"), "found-windows")
    order = W.partitionBy("item", "exact").orderBy("items", "at")
    rare = (known.join(known.groupBy("window").agg(F.count("*").alias("items")), "window")
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= F.col("n_windows") - F.ceil(share * F.col("n_windows")) + 1))
    met = found.join(sent(rare.select("window", "item", "exact")), "window").select("key", "item", "exact").distinct()
    return (met.join(sent(known), ["item", "exact"]).join(found, ["key", "window"])
            .select("key", "item", "exact", "n_windows", "at", (F.col("pos") - F.col("at")).alias("shift")))


def _passages(hits: DataFrame) -> DataFrame:
    """The windows of an item that lie close together in a document: key, item, exact, n_windows, hits (at, shift).

    Shifts are sorted into overlapping bands, so that any that differ by up to
    the item's length share one. A window found several times in a band counts
    where most others are in line with it.
    """
    of = ["key", "item", "exact", "n_windows"]
    lines = (hits.repartition("key", "item").groupBy(*of, "shift").agg(F.collect_set("at").alias("ats"))
             .select(*of, "shift", F.size("ats").alias("line"), F.explode("ats").alias("at")))
    band = [F.struct(F.lit(k).alias("row"), F.floor((F.col("shift") + k * F.col("n_windows")) / (2 * F.col("n_windows")))
                     .alias("place")) for k in (0, 1)]
    return (lines.select("*", F.explode(F.array(*band)).alias("band")).groupBy(*of, "band", "at")
            .agg(F.max(F.struct("line", "shift")).alias("best")).groupBy(*of, "band")
            .agg(F.collect_list(F.struct("at", F.col("best.shift").alias("shift"))).alias("hits")))


def _consistent(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Those passages in which every filling of the item always has the same counterpart in the document.

    Of names, the last words are compared, as the first word of a sentence may
    have been taken for a part of the name after it.
    """
    last = lambda word: F.regexp_replace(word, rf"^{NAME}.* ", NAME)
    places = F.array_distinct(F.flatten(F.transform("hits", lambda hit: F.transform(
        F.sequence(F.lit(0), F.lit(WINDOW - 1)), lambda k: F.struct((hit["at"] + k).alias("at"), hit["shift"].alias("shift"))))))
    place = F.transform("places", lambda p: F.struct(
        last(F.get("filled", p["at"])).alias("here"), last(F.get("there", p["at"] + p["shift"])).alias("there")))
    pairs = F.filter(place, lambda p: p["here"].startswith(NAME) & p["there"].startswith(NAME)
                     | p["here"].startswith(NUMBER) & p["there"].startswith(NUMBER)
                     | p["here"].startswith(QUANTITY) & p["there"].startswith(QUANTITY))
    here = F.array_distinct(F.transform("pairs", lambda p: p["here"]))
    return (docs.join(found.withColumn("places", places), "key").withColumn("there", slot_words(F.col("value")))
            .withColumn("pairs", pairs).where(F.size(F.array_distinct("pairs")) == F.size(here))
            .select("item", "key", "exact", "hits", "share", F.size("pairs").alias("slots")))


def drop_benchmark_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return docs.join(find_benchmark_passages(docs, benchmark, key, text).select(key).distinct(), key, "left_anti") \
        .select(docs.columns)
