"""Detect licence notices by matching documents to templates on the Dice coefficient of their word bigram sets.

A notice is usually a small part of its document, so each paragraph, line and sentence is compared as well as the whole
text. Two sets can only reach a given coefficient if their sizes are close, so passages are joined only to templates of
similar size. A notice may also be embedded in a longer sentence, so each template is also compared with every sliding
window of the same word count. Only built-in Spark functions are used.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meritgrid.llm.frames import select_texts
from meritgrid.llm.license_templates import TEMPLATES, LicenseTemplate

# Limit the total length of the templates because they are broadcast.
MAX_TEMPLATE_CHARACTERS = 5_000_000
_PASSAGE_DELIMITERS = (r"\n\s*\n", r"[\r\n]", r"[.!?]\s")


def _tokenize(text: Column) -> Column:
    """Extract lowercase runs of letters or digits, dropping punctuation and comment markers.

    The spelling "licence" is normalized to "license".
    """
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\p{N}+"), 0)


def _to_bigrams(words: Column) -> Column:
    """Return the bigrams of a word array in order, including duplicates."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _with_bigrams(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its distinct ``bigrams``. Using ``explode`` stops later filters from recomputing them."""
    bigrams = _to_bigrams(F.col("words"))
    tokenized_df = df.withColumn("words", F.explode(F.array(_tokenize(F.col("text")))))
    return tokenized_df.withColumn(
        "bigrams", F.explode(F.array(F.array_distinct(bigrams)))
    ).drop("text", "words")


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(size) * 2)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], percent: int
) -> DataFrame:
    """Build a DataFrame with each template's word count (``span``) and distinct bigrams (``wording``).

    ``fewest`` and ``most`` bound the number of distinct bigrams that a match can have.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates hold more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    parsed = F.from_json(
        templates_json, "ARRAY<STRUCT<license: STRING, category: STRING, text: STRING>>"
    )
    template_df = spark.range(1, numPartitions=1).select(F.inline(parsed))
    return (
        _with_bigrams(template_df.withColumn("span", F.size(_tokenize(F.col("text")))))
        .withColumnRenamed("bigrams", "wording")
        .filter("size(wording) > 0")
        .withColumn(
            "fewest",
            F.expr(
                f"int((size(wording) * {percent} + {199 - percent}) DIV {200 - percent})"
            ),
        )
        .withColumn("most", F.expr(f"size(wording) * {200 - percent} DIV {percent}"))
    )


def _select_signature_bigrams(template_df: DataFrame) -> DataFrame:
    """Return one row per signature bigram (``pair``) of each template, with its longer ``word``, for prefix filtering.

    A match shares at least ``fewest`` bigrams with its template, so it must contain one of any ``size - fewest + 1`` of
    them. The bigrams with the longest words are chosen because they are the rarest in ordinary prose.
    """
    longer_word = "array_max(transform(split(pair, ' '), word -> (length(word) AS letters, word AS word, pair AS pair)))"
    signature = f"slice(sort_array(transform(wording, pair -> {longer_word}), false), 1, size(wording) - fewest + 1)"
    return template_df.selectExpr("*", f"inline({signature})").drop("letters")


def _contains_any(words: Column, keywords: list[str]) -> Column:
    return F.exists(words, lambda word: word.isin(keywords))


def _match_passages(
    texts: DataFrame, template_df: DataFrame, keywords: list[str], percent: int
) -> DataFrame:
    has_keyword = _contains_any(_tokenize(F.col("text")), keywords)
    segments = F.concat(
        F.array("text"), *[F.split("text", pattern) for pattern in _PASSAGE_DELIMITERS]
    )
    trimmed = F.array_distinct(
        F.transform(segments, lambda segment: F.btrim(segment, F.lit(" \t\r\n.!?")))
    )
    passages = (
        texts.filter(has_keyword)
        .select("doc_id", F.explode(trimmed).alias("text"))
        .filter(has_keyword)
    )

    size = F.size("bigrams")
    size_buckets = F.sequence(
        _size_bucket(F.col("fewest")), _size_bucket(F.col("most"))
    )
    overlap = F.size(F.array_intersect("bigrams", "wording"))
    size_sum = size + F.size("wording")
    match = F.struct("license", "category", (2 * overlap / size_sum).alias("dice"))
    return (
        _with_bigrams(passages.withColumn("passage", F.col("text")))
        .withColumn("size_class", _size_bucket(size))
        .join(
            F.broadcast(template_df.withColumn("size_class", F.explode(size_buckets))),
            "size_class",
        )
        .filter(
            size.between(F.col("fewest"), F.col("most"))
            & (200 * overlap >= percent * size_sum)
        )
        .groupBy("doc_id", "passage")
        .agg(_best_match(match).alias("match"))
        .select("doc_id", "passage", "match.*")
    )


def _split_overlapping_chunks(
    texts: DataFrame, keywords: list[str], max_span: int
) -> DataFrame:
    """Split texts into overlapping chunks of ``words`` and bigrams (``pairs``), so no later row carries a whole text.

    Each chunk begins after ``offset`` words and contains every window of up to ``max_span`` words that starts within
    its first ``max_span`` words. Chunks without a keyword are dropped.
    """
    offsets = f"sequence(0, size(words) - 1, {max_span})"
    chunks = f"transform({offsets}, at -> (at AS offset, slice(words, at + 1, {2 * max_span - 1}) AS words))"
    return (
        texts.select(
            "doc_id", F.explode(F.array(_tokenize(F.col("text")))).alias("words")
        )
        .filter(_contains_any(F.col("words"), keywords))
        .selectExpr("doc_id", "size(words) AS n_words", f"inline({chunks})")
        .filter(_contains_any(F.col("words"), keywords))
        .withColumn("pairs", F.explode(F.array(_to_bigrams(F.col("words")))))
    )


def _match_windows(
    texts: DataFrame,
    template_df: DataFrame,
    keywords: list[str],
    percent: int,
    max_span: int,
) -> DataFrame:
    """Match template-sized sliding windows around each signature bigram. A shorter text counts as one window."""
    span, position = F.col("span"), F.col("place")
    min_start = F.greatest(position + 3 - span, F.lit(1))
    max_start = F.least(
        position + 1,
        F.lit(max_span),
        F.greatest(F.col("n_words") - span + 1, F.lit(1)) - F.col("offset"),
    )
    max_overlap = F.size(
        F.array_intersect(
            F.slice("pairs", min_start, position + span - min_start), "wording"
        )
    )

    size = F.size("bigrams")
    overlap = F.size(F.array_intersect("bigrams", "wording"))
    size_sum = size + F.size("wording")
    passage = F.array_join(F.slice("words", F.col("start"), span), " ")
    windows = (
        _split_overlapping_chunks(texts, keywords, max_span)
        .select("*", F.posexplode("pairs").alias("place", "pair"))
        .join(F.broadcast(_select_signature_bigrams(template_df)), "pair")
        .filter((min_start <= max_start) & (max_overlap >= F.col("fewest")))
        .withColumn("start", F.explode(F.sequence(min_start, max_start)))
        .withColumn(
            "bigrams",
            F.explode(
                F.array(F.array_distinct(F.slice("pairs", F.col("start"), span - 1)))
            ),
        )
        .filter(
            size.between(F.col("fewest"), F.col("most"))
            & (200 * overlap >= percent * size_sum)
        )
        .withColumns({"passage": passage, "dice": 2 * overlap / size_sum})
        .selectExpr(
            "doc_id",
            "passage",
            "license",
            "category",
            "dice",
            "span",
            "offset + start AS start",
        )
        .distinct()
    )
    return _suppress_overlapping_windows(windows, max_span).drop("span", "start")


def _suppress_overlapping_windows(windows: DataFrame, max_span: int) -> DataFrame:
    """Drop windows that are mostly covered by a better match, such as one that ends just before a version number."""
    start = F.col("start")
    end = F.col("start") + F.col("span")
    rank = F.struct(-F.col("dice"), "license", -F.col("span"), "start")

    def is_suppressed_by(other: Column) -> Column:
        overlap = F.least(end, other["end"]) - F.greatest(start, other["start"])
        return (2 * overlap > F.col("span")) & (other["rank"] < F.col("rank"))

    window_spec = (
        Window.partitionBy("doc_id").orderBy("start").rangeBetween(-max_span, max_span)
    )
    nearby_matches = F.collect_list(F.struct("rank", "start", end.alias("end"))).over(
        window_spec
    )
    ranked_df = windows.withColumn("rank", rank).withColumn("rivals", nearby_matches)
    return ranked_df.filter(~F.exists("rivals", is_suppressed_by)).drop(
        "rank", "rivals"
    )


def _find_matches(
    texts: DataFrame, templates: Sequence[LicenseTemplate], percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the passage matches and the sliding window matches."""
    if not 0 < percent <= 100:
        raise ValueError("min_dice_percent must lie between 1 and 100")
    template_df = _build_template_table(texts.sparkSession, templates, percent)
    signatures = _select_signature_bigrams(template_df).select("word", "span").collect()
    keywords = sorted({row.word for row in signatures})
    max_span = max((row.span for row in signatures), default=1)
    return _match_passages(texts, template_df, keywords, percent), _match_windows(
        texts, template_df, keywords, percent, max_span
    )


def _best_match(match: Column) -> Column:
    return F.min_by(match, F.struct(-match["dice"], match["license"]))


def find_license_passages(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice_percent: int = 85,
) -> DataFrame:
    """Return each distinct ``passage`` that a scan matches, with its best ``license``, ``category`` and ``dice``.

    A notice embedded in a longer passage is returned as lowercase words without punctuation.
    """
    passages, windows = _find_matches(
        select_texts(documents), templates, min_dice_percent
    )
    normalized_df = passages.select(
        "doc_id", F.array_join(_tokenize(F.col("passage")), " ").alias("passage")
    )
    return passages.unionByName(
        windows.distinct().join(normalized_df, ["doc_id", "passage"], "left_anti")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice_percent: int = 85,
) -> DataFrame:
    """Return the best ``license`` for each ``doc_id``, with its ``category`` and ``dice``, and all ``licenses`` found.

    Texts are never truncated. If nothing matches, as with null or empty text, ``licenses`` is empty and the other match
    columns are null. Ties go to the identifier that sorts first. Rows with a null id are dropped, and rows that share
    an id are deduplicated, keeping the greatest text.
    """
    texts = select_texts(documents)
    passages, windows = _find_matches(texts, templates, min_dice_percent)
    matches = (
        passages.unionByName(windows)
        .groupBy("doc_id")
        .agg(
            _best_match(F.struct("license", "category", "dice")).alias("best"),
            F.collect_set("license").alias("licenses"),
        )
    )
    licenses = F.coalesce(F.sort_array("licenses"), F.array())
    return (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .select("doc_id", "best.*", licenses.alias("licenses"))
    )
