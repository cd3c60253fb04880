"""Quality verdicts: texts whose characters or common words are spread unlike those of their language.

Every language gets a reference from all its texts: the shares of its character classes, and the
shares of its common words, those that make up at least half a percent of its words. A text is
kept if the Jensen-Shannon distance between its own shares and those of its language is small for
both. Menus lack the language's common words; shouting and symbol soup have other characters.
The fewer words a text has, the farther its common words may be off by chance, so the limit widens
with shortness, and a text below a minimum length isn't kept at all.

Everything runs on Spark's built-in functions. Texts are never shuffled, only counts are. A word that
is common enough lies in a bucket of words that is, so words are counted one by one only in the few
heavy buckets. A language with few words is no reference; its texts, and those without a language,
are judged by the base rules. A null text counts as empty and fails them. Repeated rows are judged
each, very long texts whole. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.session import cut_lineage

#: What separates words.
SPACE = r"[\x20\x09-\x0D]+"
#: Characters that pad menus and junk, and those that belong to ordinary writing.
SYMBOLS, MARKS = "#*$%&|<>", r".,;:!?'\"()\-"
#: Classes of characters, each by what is removed of a text to leave its characters. Lower-case letters and
#: white space are what remains of all characters.
CLASSES = {
    "upper": r"[^\p{Lu}]+",
    "digit": r"[^0-9]+",
    "mark": rf"[^{MARKS}]+",
    "symbol": rf"[^{SYMBOLS}]+",
    "other": rf"[\p{{L}}0-9{MARKS}{SYMBOLS}\s]+",
}

#: Share of a language's words that makes a word common: no language has more than 200 of them.
COMMON_SHARE = 0.005
#: Buckets that words are dealt to by hash.
BUCKETS = 4096
#: Words that a language has at least to be a reference, and its least share of the corpus: there are at
#: most 1,000 references.
REFERENCE_WORDS, REFERENCE_SHARE = 1_000, 0.001
#: Words of the shortest text that is kept, and the largest distance of its characters.
MIN_WORDS, MAX_CHARACTER_DISTANCE = 50, 0.29
#: Largest distance of the common words. That of a text of n words is about 2 / sqrt(n) by chance alone.
MAX_WORD_DISTANCE, CHANCE_DISTANCE = 0.25, 3.5


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, none if it is null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a stretch of three words that occurs twice or more."""
    n = F.size(words)
    windows = F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at")),
        ),
    )
    again = let(
        F.sort_array(windows),  # equal windows side by side
        lambda w: F.filter(
            w,
            lambda x, i: F.coalesce(F.get(w, i - 1)["window"] == x["window"], F.lit(False))
            | F.coalesce(F.get(w, i + 1)["window"] == x["window"], F.lit(False)),
        ),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda sofar, at: F.struct((sofar["n"] + at + 3 - F.greatest(at, sofar["end"])).alias("n"), (at + 3).alias("end")),
    )
    return F.coalesce(covered["n"], F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def _divergence(p: Column, q: Column) -> Column:
    """What a pair of shares adds to the Jensen-Shannon divergence, in bits."""
    half = (p + q) / 2
    part = lambda x: F.when(x > 0, x * F.log2(x / half)).otherwise(0.0)
    return (part(p) + part(q)) / 2


def _distance(shares: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two histograms: pairs ``p``, ``q`` of shares, to which one
    pair is added for all that they leave out."""
    start = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("q"), F.lit(0.0).alias("js"))
    add = lambda sofar, x: F.struct(
        (sofar["p"] + x["p"]).alias("p"), (sofar["q"] + x["q"]).alias("q"), (sofar["js"] + _divergence(x["p"], x["q"])).alias("js"))
    rest = lambda total: F.greatest(1 - total, F.lit(0.0))
    whole = lambda seen: F.sqrt(F.greatest(seen["js"] + _divergence(rest(seen["p"]), rest(seen["q"])), F.lit(0.0)))
    return F.aggregate(shares, start, add, whole)


def common_words(texts: DataFrame) -> DataFrame:
    """Per language of ``language, text``: ``common``, a map of its common words, in lower case, to their
    shares of all its words."""
    words = texts.select("language", F.explode(F.split(F.lower("text"), SPACE)).alias("word"))
    words = words.where("language IS NOT NULL AND word != ''")
    words = words.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(BUCKETS)).cast("int"))
    # Small tables from here on: a row per language and bucket, then one per common word.
    buckets = cut_lineage(words.groupBy("language", "bucket").agg(F.count("*").alias("n")))
    sizes = buckets.groupBy("language").agg(F.sum("n").alias("words"))
    least = max(REFERENCE_WORDS, REFERENCE_SHARE * (buckets.agg(F.sum("n")).first()[0] or 0))
    heavy = buckets.join(F.broadcast(sizes.where(F.col("words") >= least)), "language")
    heavy = heavy.where(F.col("n") >= F.col("words") * COMMON_SHARE).select("language", "bucket", "words")
    counts = words.join(F.broadcast(heavy), ["language", "bucket"]).groupBy("language", "words", "word").count()
    share = F.col("count") / F.col("words")
    entries = F.collect_list(F.when(share >= COMMON_SHARE, F.struct("word", share.alias("share"))))
    return counts.groupBy("language").agg(F.map_from_entries(entries).alias("common"))


def text_profiles(docs: DataFrame, text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Replace the text by its ``profile``: counts of words, of characters in them, of symbols, of repeated
    lines and words, and the distances of its characters and common words from its language's, which are
    null where there is no reference."""
    text, language = F.col(text_col).cast("string"), F.col(language_col).cast("string")
    common = cut_lineage(common_words(docs.select(language.alias("language"), text.alias("text"))))
    known = sorted({word for row in common.select(F.map_keys("common").alias("words")).collect() for word in row.words})
    reference = F.broadcast(common.select(F.struct("language", "common").alias("_reference")))
    text = F.coalesce(text, F.lit(""))

    def count(words: Column) -> Column:
        found = F.filter(F.transform(words, F.lower), lambda w: w.isin(known))
        pairs = lambda found: F.transform(
            F.map_entries("_reference.common"),
            lambda e: F.struct((F.size(F.filter(found, lambda w: w == e["key"])) / F.greatest(F.size(words), F.lit(1))).alias("p"), e["value"].alias("q")))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            F.when(F.col("_reference").isNotNull(), _distance(let(found, pairs))).alias("word_distance"),
        )

    classes = [F.length(F.regexp_replace(text, outside, "")).cast("long").alias(name) for name, outside in CLASSES.items()]
    carried = [name for name in docs.columns if name not in (text_col, "profile")]
    counted = cut_lineage(docs.join(reference, F.col("_reference.language") == language, "left").select(
        *(F.col(f"`{name}`") for name in carried),
        F.when(F.col("_reference").isNotNull(), language).alias("_language"),
        let(words_of(text), count).alias("_words"),
        repeated_lines(text).alias("_lines"),
        F.struct(*classes, F.length(text).cast("long").alias("all")).alias("_characters"),
    ))
    # Documents without their texts are small; their sums give each language's reference.
    shares = [(F.sum(f"_characters.{name}") / F.sum("_characters.all")).alias(name) for name in CLASSES]
    spaces = (F.sum(F.col("_characters.all") - F.col("_words.word_chars")) / F.sum("_characters.all")).alias("space")
    usual = counted.where("_language IS NOT NULL").groupBy("_language").agg(*shares, spaces)
    usual = F.broadcast(usual.select("_language", F.struct(*CLASSES, "space").alias("_usual")))
    length = F.greatest(F.col("_characters.all"), F.lit(1))
    own = {name: F.col(f"_characters.{name}") / length for name in CLASSES}
    own["space"] = (F.col("_characters.all") - F.col("_words.word_chars")) / length
    pairs = F.array(*(F.struct(p.alias("p"), F.col(f"_usual.{name}").alias("q")) for name, p in own.items()))
    return counted.join(usual, "_language", "left").select(
        *(F.col(f"`{name}`") for name in carried),
        F.struct(
            "_words.n_words", "_words.word_chars", F.col("_characters.symbol").alias("n_symbols"),
            F.col("_lines").alias("n_dup_lines"), "_words.n_repeat_words",
            F.when(F.col("_usual").isNotNull(), _distance(pairs)).alias("character_distance"), "_words.word_distance",
        ).alias("profile"),
    )


def with_verdicts(profiles: DataFrame) -> DataFrame:
    """Add ``base_failed``, for texts that are short or repeat themselves, and ``kept``, for the others
    whose distances are small or unknown."""
    words = F.col("profile.n_words")
    failed = (words < MIN_WORDS) | (100 * F.col("profile.n_repeat_words") > 50 * words)
    far = F.greatest(F.lit(MAX_WORD_DISTANCE), CHANCE_DISTANCE / F.sqrt(words))
    like = (F.col("profile.character_distance") <= MAX_CHARACTER_DISTANCE) & (F.col("profile.word_distance") <= far)
    return profiles.withColumns({"base_failed": failed, "kept": ~failed & F.coalesce(like, F.lit(True))})


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every document, with the counts and distances behind it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_verdicts(text_profiles(docs)).select(
        "doc_id", *(f"profile.{name}" for name in counts), "base_failed", "kept", "profile.character_distance", "profile.word_distance")
