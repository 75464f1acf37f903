"""Scalable multi-phrase matching using only equi-joins.

The phrases are never assumed to fit in memory. They are summarised in two bounded-size structures: an index from
first-word hash to phrase lengths, and a Bloom filter of whole phrases. Each task probes these with the words it reads
and emits only the n-grams that pass. Joining the candidates to the actual phrases removes false positives, so the
result is exact; hash collisions add a little work but never drop a match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join

# Maximum row count of each broadcast summary; must be a power of two. Each slot holds 64 bits of the Bloom filter,
# giving a false positive rate of about 0.1% at five million phrases.
FILTER_SLOTS = 1 << 21
# Number of slots in each per-run summary.
RUN_FILTER_SLOTS = 1 << 6
_BLOOM_BITS = 5
_PASSAGE_SQL = "slice(words, start + 1, length)"


def find_candidate_phrases(
    texts: DataFrame,
    phrases: DataFrame,
    carry: Sequence[str],
    slots: int = FILTER_SLOTS,
) -> DataFrame:
    """Find every phrase occurrence in the texts, plus a few false positives. Both inputs need a ``words`` array.

    Each row has the text's ``carry`` columns, the space-joined n-gram as ``term``, and its ``start`` index.
    The summaries are broadcast, so the texts are not shuffled.
    """
    phrases = phrases.filter("size(words) > 0").withColumn("print", F.xxhash64("words"))
    mask = slots - 1
    first_word_index = phrases.groupBy(F.expr(f"hash(words[0]) & {mask} AS slot")).agg(
        F.expr("collect_set(size(words)) AS lengths")
    )
    bloom_filter = phrases.groupBy(F.expr(f"print & {mask} AS block")).agg(
        F.expr(f"bit_or({_bloom_mask_sql()}) AS bits")
    )
    candidate_starts = texts.selectExpr(
        *carry, "words", "posexplode_outer(words) AS (start, word)"
    ).join(F.broadcast(first_word_index), F.expr(f"hash(word) & {mask} = slot"))
    return (
        _explode_passages(candidate_starts)
        .join(
            F.broadcast(bloom_filter),
            F.expr(f"print & {mask} = block AND ~bits & {_bloom_mask_sql()} = 0"),
            "left_semi",
        )
        .selectExpr(*carry, f"concat_ws(' ', {_PASSAGE_SQL}) AS term", "start")
    )


def find_candidates_within_runs(
    texts: DataFrame, phrases: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Like `find_candidate_phrases`, but match each phrase only against texts with the same ``run_id``.

    Each text is joined to a small per-run summary, so phrases from other runs add no cost. ``term`` is concatenated
    without a separator, and each row also has the words ``before`` and ``after`` the n-gram, if any.
    """
    mask = RUN_FILTER_SLOTS - 1
    run_summaries = (
        phrases.filter("size(words) > 0")
        .withColumn("print", F.xxhash64("words"))
        .groupBy("run_id", F.expr(f"hash(words[0]) & {mask} AS slot"))
        .agg(
            F.expr(
                f"(collect_set(size(words)) AS lengths, bit_or({_bloom_mask_sql()}) AS bits) AS opening"
            )
        )
        .groupBy("run_id")
        .agg(F.expr("map_from_entries(collect_list((slot, opening))) AS by_slot"))
        .selectExpr(
            "run_id",
            f"transform(sequence(0, {mask}), slot -> by_slot[slot]) AS openings",
        )
    )
    # Force a sort-merge join. Spark estimates the size of the tokenized texts from their source files, which can be
    # hundreds of times smaller, and would otherwise broadcast them.
    candidate_starts = (
        texts.select("run_id", *carry, "words")
        .join(run_summaries.hint("merge"), "run_id")
        .selectExpr("*", "posexplode_outer(words) AS (start, word)")
        .withColumns(
            {
                field: F.expr(f"openings[hash(word) & {mask}].{field}")
                for field in ("lengths", "bits")
            }
        )
    )
    return (
        _explode_passages(candidate_starts)
        .filter(f"~bits & {_bloom_mask_sql()} = 0")
        .selectExpr(
            "run_id",
            *carry,
            f"concat_ws('', {_PASSAGE_SQL}) AS term",
            "get(words, start - 1) AS before",
            "get(words, start + length) AS after",
        )
    )


def count_candidates(
    articles: DataFrame, terms: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Count ``mentions`` per article and candidate term. Duplicate articles are counted once."""
    occurrences = _find_candidate_terms(articles, terms, carry)
    return occurrences.groupBy("article_id", *carry, "term").agg(
        F.expr("size(collect_set(start)) AS mentions")
    )


def find_term_mentions(
    articles: DataFrame, terms: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per article and term it mentions, with the article's ``carry`` columns."""
    candidates = _find_candidate_terms(articles, terms, carry).drop("start").distinct()
    return skew_aware_join(
        candidates, terms.select("term").distinct(), ["term"], "left_semi"
    )


def _find_candidate_terms(
    articles: DataFrame, terms: DataFrame, carry: Sequence[str]
) -> DataFrame:
    return find_candidate_phrases(
        articles, terms.selectExpr("split(term, ' ') AS words"), ["article_id", *carry]
    )


def _explode_passages(candidate_starts: DataFrame) -> DataFrame:
    """Explode ``lengths`` into one row per n-gram that fits in the text from ``start``, with its hash as ``print``."""
    passages = candidate_starts.selectExpr("*", "explode(lengths) AS length").filter(
        "start + length <= size(words)"
    )
    return passages.withColumn("print", F.expr(f"xxhash64({_PASSAGE_SQL})"))


def _bloom_mask_sql() -> str:
    """Build SQL for the Bloom filter bitmask from the high bits of the ``print`` hash.

    Shift amounts are taken modulo 64, so each bit position uses six bits of the hash.
    """
    return (
        "("
        + " | ".join(
            f"shiftleft(1L, int(shiftright(print, {58 - 6 * n})))"
            for n in range(_BLOOM_BITS)
        )
        + ")"
    )
