"""Document quality by how far a text's make-up is from that of its language.

Every text is reduced to two histograms: its character classes and its common
words. The references are the mean histograms of each language over the whole
corpus. A text far from its reference, in Jensen-Shannon distance, is no running
text (tables, symbol noise, shouting, repeated words). Histograms of few words
scatter, so each test holds from a minimum length on. All steps are built-in
Spark functions, and texts never leave the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.storage import save
from taxilake.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Character classes by pattern; whatever is left is a class of its own. It is mostly small letters and takes in
# digits, since one long number in a short text says nothing about its quality.
CHARACTER_CLASSES = [SPACES, "[A-Z]", "[#*$%&|<>=_~^@{}\\[\\]\\\\]", "[!?]", "[.,;:'\"()-]"]

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "des", "ist",
    "de", "la", "le", "et", "les", "un", "une", "du", "que", "pour",
    "el", "y", "los", "las", "en", "por", "con", "una", "no", "se",
]

# Largest Jensen-Shannon distances (0 to 1) from the language's reference, and what short texts may have on top,
# divided by the root of their words. The word histogram counts from a minimum length on.
MAX_CHARACTER_DISTANCE = 0.12
CHARACTER_SCATTER = 0.4
MAX_WORD_DISTANCE = 0.15
WORD_SCATTER = 1.5
MIN_WORDS_FOR_WORDS = 100


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts behind the rules and the histograms ``_characters`` and ``_common`` to ``docs``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Columns that later steps use more than once stay projections of their own, so nothing is computed per element.
    step = docs.withColumn("_text", text).withColumns({
        "_words": F.filter(F.split("_text", SPACES + "+"), lambda w: w != ""),
        "_lines": F.transform(F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x)),
        "_classes": F.array(*[F.regexp_count("_text", F.lit(p)) for p in CHARACTER_CLASSES]),
        "_length": F.length("_text"),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long")})
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.col("_length") - F.col("_classes")[0]).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_characters": F.concat("_classes", F.array(F.col("_length") - F.expr("aggregate(_classes, 0, (s, x) -> s + x)"))),
        "_windows": F.expr("""case when size(_words) > 2 then transform(sequence(0, size(_words) - 3),
            i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) else array() end"""),
        "_known": F.array_join(F.filter(F.transform("_words", F.lower), lambda w: w.isin(COMMON_WORDS)), "  ")})
    # Windows found twice or more: sort them with their places, keep those equal to a neighbour, count what they cover.
    step = step.withColumn("_sorted", F.expr("""case when size(array_distinct(_windows)) < size(_windows)
        then sort_array(transform(_windows, (h, i) -> struct(h, i))) else array() end"""))
    step = step.withColumn("_places", F.expr("""case when size(_sorted) > 0 then sort_array(transform(filter(
        transform(_sorted, (x, k) -> struct(x.i as i, x.h <=> get(_sorted, k - 1).h or x.h <=> get(_sorted, k + 1).h as twice)),
        x -> x.twice), x -> x.i)) else array() end"""))
    padded = F.concat(F.lit(" "), F.col("_known"), F.lit(" "))
    step = step.withColumn("_padded", padded)
    counts = [((F.length("_padded") - F.length(F.replace("_padded", F.lit(f" {w} ")))) / (len(w) + 2)).cast("int") for w in COMMON_WORDS]
    step = step.withColumns({
        "n_repeat_words": F.expr("""case when size(_places) > 0 then aggregate(transform(_places,
            (p, k) -> least(3, coalesce(get(_places, k + 1) - p, 3))), 0L, (s, x) -> s + x) else 0L end"""),
        "_found": F.array(*counts)})
    step = step.withColumn("_common", F.concat("_found", F.array(
        (F.col("n_words") - F.expr("aggregate(_found, 0, (s, x) -> s + x)")).cast("int"))))
    return step.drop("_text", "_words", "_lines", "_classes", "_length", "_windows", "_known", "_sorted", "_places", "_padded", "_found")


def shares(histogram: str) -> Column:
    total = f"aggregate({histogram}, 0L, (s, x) -> s + x)"
    return F.expr(f"transform({histogram}, x -> x / greatest({total}, 1L))")


def distance(a: str, b: str) -> Column:
    """Jensen-Shannon distance, to base 2, of two arrays of shares."""
    def part(x: str, y: str) -> str:
        return f"case when {x} > 0 then {x} * log2(2 * {x} / ({x} + {y})) else 0D end"

    return F.expr(f"sqrt(greatest(0D, aggregate(zip_with({a}, {b}, (x, y) -> ({part('x', 'y')} + {part('y', 'x')}) / 2), 0D, (s, x) -> s + x)))")


def _compare(measured: DataFrame, sound: DataFrame) -> DataFrame:
    """Add the distances of every row from the mean histograms of ``sound`` in its language."""
    references = sound.groupBy(F.col("lang").alias("_lang")).agg(
        F.array(*[F.avg(F.col("_characters")[i]) for i in range(len(CHARACTER_CLASSES) + 1)]).alias("_characters_of_language"),
        F.array(*[F.avg(F.col("_common")[i]) for i in range(len(COMMON_WORDS) + 1)]).alias("_common_of_language"))
    return measured.join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        *measured.columns, distance("_characters", "_characters_of_language").alias("character_distance"),
        distance("_common", "_common_of_language").alias("word_distance"))


def _far() -> Column:
    """Whether a histogram is farther from its reference than texts of this length scatter."""
    scatter = F.sqrt(F.greatest("n_words", F.lit(1)))
    return F.coalesce((F.col("character_distance") > MAX_CHARACTER_DISTANCE + CHARACTER_SCATTER / scatter) | (
        (F.col("n_words") >= MIN_WORDS_FOR_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE + WORD_SCATTER / scatter)), F.lit(False))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict (``kept``) of every document.

    Texts of under 50 words, or with over half their words in repeated 3-word
    windows, fail before the histograms are looked at (``base_failed``). A null
    text is an empty one, rows without a language form a language of their own,
    and each input row gives one row.
    """
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(language_col).alias("lang"), F.col(text_col).cast("string").alias("text"))
    measured = text_measures(chosen, "text").drop("text").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    measured = save(measured.withColumns({"_characters": shares("_characters"), "_common": shares("_common")}), "text-measures")
    # The first references still hold the noise that passed the plain rules; the second ones are made of what is near them.
    judged = _compare(measured, measured.where("not base_failed"))
    judged = _compare(measured, judged.where(~F.col("base_failed") & ~_far()))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~_far()).alias("kept"), "character_distance", "word_distance")


def judge_quality_job(spark: SparkSession, base: str) -> DataFrame:
    """Judge the quality of all documents."""
    return judge_quality(read_table(spark, base, "documents"))
