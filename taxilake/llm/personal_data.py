"""Personal data in documents: fixed forms, and identifiers found by their context.

Some kinds have a form of their own (mail and network addresses, card and phone
numbers, long keys). They are the seeds of a bootstrapped extraction: the words
before a seed and its make-up form a lexical pattern, patterns in which seeds
prevail are trusted, and what else stands in a trusted pattern becomes an
instance itself. Patterns and instances form a graph, which is scored again with
every batch of new instances. All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.storage import save
from taxilake.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]
BASE_KINDS = KINDS[:4]

# Possessive repeats and look-behinds change no match; they keep long runs of characters from being tried again
# from every position. ``\\G`` is the end of the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"[^\x20\x09-\x0D]"
# Words with a digit: whatever may be an identifier.
CANDIDATE = rf"(?<!{WORD})(?=[^0-9\x20\x09-\x0D]*+[0-9]){WORD}++"

_DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
_LUHN = f"""aggregate(transform(filter(split(reverse({_DIGITS}), ''), c -> c != ''),
    (c, i) -> case when i % 2 = 1 then 2 * int(c) div 10 + 2 * int(c) % 10 else bigint(c) end), 0L, (s, c) -> s + c) % 10 = 0"""
VALID = {
    "email": "true",
    "ip": r"forall(split(x.value, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(concat('0', right(p, 3))) <= 255)",
    "card": f"case when length({_DIGITS}) between 12 and 19 then {_LUHN} else false end",
    "phone": f"length({_DIGITS}) between 9 and 15",
}
HINTS = {"email": "contains(text, '@')", "ip": r"text rlike '[0-9][.][0-9]'", "card": "text rlike '[0-9]'", "phone": r"text rlike '[+][0-9]'"}

# A pattern is trusted from this many distinct instances and this share of them among all it holds.
MIN_INSTANCES = 3
MIN_CONFIDENCE = 0.6
MIN_LENGTH = 6


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Places are summed over blocks of this many matches, so that a text with many of them is not read again for each.
BLOCK = 64
# The last two words of what comes before a match. Each word is tried once, however long it is.
_LAST_WORDS = rf"(?<!{WORD})({WORD}++[\x20\x09-\x0D]++{WORD}++)[\x20\x09-\x0D]*+$"


def _matches(name: str, context: bool) -> str:
    """SQL for the value, start and end (code points) of every match in ``_<name>_hits``, and the two words before it.

    The text between matches, ``_<name>_gaps``, gives their places. Arrays that a
    lambda reads are bound to a name first: Spark would compute them for each element.
    """
    parts = f"zip_with(_{name}_hits, _{name}_gaps, (h, g) -> struct(h as value, g as gap, length(g) + coalesce(length(h), 0) as step))"
    total = "aggregate(slice({}, {}, {}), 0, (s, x) -> s + x.step)"
    starts = f"""aggregate(sequence(0, int(size(p) div {BLOCK})), array(0),
        (s, b) -> concat(s, array(element_at(s, -1) + {total.format("p", f"b * {BLOCK} + 1", BLOCK)})))"""
    end = f"get(v.starts, int(i div {BLOCK})) + {total.format('v.parts', f'i - i % {BLOCK} + 1', f'i % {BLOCK} + 1')}"
    # Matches with a context are whole words, so two of them and the text between hold the two words.
    before = """concat(coalesce(get(v.parts, i - 2).value, ''), coalesce(get(v.parts, i - 1).gap, ''), coalesce(get(v.parts, i - 1).value, ''), x.gap)"""
    words = f", regexp_extract({before}, {_literal(_LAST_WORDS)}, 1) as before" if context else ""
    return f"""flatten(transform(transform(array({parts}), p -> struct(p as parts, {starts} as starts)),
        v -> transform(transform(slice(v.parts, 1, size(v.parts) - 1), (x, i) -> struct(x.value as value, {end} as end{words})),
                       x -> struct(x.value as value, x.end - length(x.value) as start, x.end as end{', x.before as before' if context else ''}))))"""


def _with_matches(df: DataFrame, patterns: dict[str, tuple[str, str]], context: str) -> DataFrame:
    """Add one array of matches per name; those of the name ``context`` come with the words before them.

    ``patterns`` has a condition without which there is no match, and the pattern.
    """
    for name, (hint, pattern) in patterns.items():
        df = df.withColumns({f"_{name}_hits": F.expr(f"case when {hint} then regexp_extract_all(text, {_literal(pattern)}, 0) else array() end"),
                             f"_{name}_gaps": F.expr(f"case when {hint} then split(text, {_literal(pattern)}, -1) else array('') end")})
    df = df.withColumns({name: F.expr(_matches(name, name == context)) for name in patterns})
    return df.drop(*[f"_{n}_{x}" for n in patterns for x in ("hits", "gaps")])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash``, ``base`` and ``spans`` of every row.

    Both are arrays of (start, rank, end, kind), in code points with an exclusive
    end, sorted by start and kind: the matches of fixed form, and those with what
    the contexts add. Added spans never overlap fixed ones. A null text is an
    empty one; rows that are equal in id and text have equal spans.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = _with_matches(rows, {k: (HINTS[k], PATTERNS[k]) for k in BASE_KINDS} | {"candidates": ("text rlike '[0-9]'", CANDIDATE)}, "candidates")
    base = [f"transform(filter({k}, x -> {VALID[k]}), x -> struct(x.start as start, {i} as rank, x.end as end, '{k}' as kind))"
            for i, k in enumerate(BASE_KINDS)]
    found = save(rows.select("doc_id", F.xxhash64("text").alias("text_hash"), F.expr(f"sort_array(concat({', '.join(base)}))").alias("base"),
                             "candidates"), "identifiers")

    # One row per word with a digit, without the marks around it. In contexts, all words with a digit are alike.
    # Only the fixed forms near a block of words go with it.
    blocks = found.where("size(candidates) > 0").select("doc_id", "text_hash", F.expr(f"""explode(transform(
        transform(sequence(0, int((size(candidates) - 1) div {BLOCK})), b -> slice(candidates, b * {BLOCK} + 1, {BLOCK})),
        w -> struct(w as words, filter(base, x -> x.end > w[0].start and x.start < element_at(w, -1).end) as base)))""").alias("block"))
    words = blocks.select("doc_id", "text_hash", F.col("block.base").alias("base"), F.explode("block.words").alias("x")).select(
        "doc_id", "text_hash", "base", F.col("x.before").alias("before"),
        F.expr("regexp_extract(x.value, '[A-Za-z0-9].*[A-Za-z0-9]', 0)").alias("value"),
        F.expr("x.start + length(regexp_extract(x.value, '^[^A-Za-z0-9]*', 0))").alias("start"))
    words = words.where(F.length("value") >= MIN_LENGTH).withColumn("end", F.expr("start + length(value)"))
    words = words.withColumn("base_kind", F.expr("get(filter(base, b -> b.start < end and b.end > start), 0).kind"))
    words = save(words.select(
        "doc_id", "text_hash", "value", "start", "end", F.col("base_kind").isNotNull().alias("known"),
        F.expr("""coalesce(base_kind, case when value rlike '^[A-Za-z0-9_-]{32,}$' and value rlike '[A-Za-z]' then 'secret' end)""").alias("kind"),
        F.expr(f"""concat_ws(' ', regexp_replace(lower(before), {_literal(CANDIDATE)}, '0'),
            case when value rlike '^[0-9]+$' then 'digits' when value rlike '^[A-Za-z0-9]+$' then 'letters and digits' else 'mixed' end)""")
        .alias("pattern")), "identifier-contexts")

    edges = save(words.groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "pattern-graph")
    instances = edges.groupBy("value").agg(F.min("kind").alias("kind")).where("kind is not null")
    while True:
        labelled = edges.select("pattern", "value").join(instances, "value", "left")
        trusted = labelled.groupBy("pattern").agg(
            F.count("*").alias("n"), F.count("kind").alias("n_known"), F.min("kind").alias("low"), F.max("kind").alias("high"))
        trusted = trusted.where((F.col("n_known") >= MIN_INSTANCES) & (F.col("n_known") >= MIN_CONFIDENCE * F.col("n")) & (F.col("low") == F.col("high")))
        news = labelled.where("kind is null").select("pattern", "value").join(trusted.select("pattern", "low"), "pattern")
        news = save(news.groupBy("value").agg(F.min("low").alias("kind")), "new-instances")
        if news.isEmpty():
            break
        instances = save(instances.union(news), "instances")

    added = words.where("not known").select("doc_id", "text_hash", "value", "start", "end").join(instances, "value")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    added = added.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind")).alias("added"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    return found.join(added, same, "left").select(
        "doc_id", "text_hash", "base", F.expr("case when added is null then base else sort_array(concat(base, added)) end").alias("spans"))


def masked(text: str = "text", spans: str = "spans") -> str:
    """SQL for ``text`` with its spans replaced by their kind in angle brackets; overlapping spans are one, of the first one's kind."""
    return f"""case when size({spans}) > 0 then aggregate({spans}, struct('' as done, 0 as at),
        (s, x) -> case when x.start < s.at then struct(s.done as done, greatest(s.at, x.end) as at) else struct(
            concat(s.done, substring({text}, s.at + 1, x.start - s.at), '<', upper(x.kind), '>') as done, x.end as at) end,
        s -> concat(s.done, substring({text}, s.at + 1))) else {text} end"""


def spans_text(spans: str) -> str:
    """SQL for spans as ``kind:start:end``, joined by commas."""
    return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Find the personal data of all documents."""
    found = personal_data(read_table(spark, base, "documents"))
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.expr(spans_text("base")).cast("binary"), 256).alias("base_sha256"), F.expr(spans_text("spans")).alias("spans"))
