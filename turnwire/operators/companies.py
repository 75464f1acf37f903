"""Company relationships: news co-mentions, centrality and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join, stage
from turnwire.operators.graphs import connected_components, page_rank
from turnwire.operators.terms import with_name_term
from turnwire.sources.lexicon import Lexicon

# The self-join is salted across several tasks for articles that mention more companies than this.
TERMS_PER_TILE = 256


def count_co_mentions(
    mentions: DataFrame, terms_per_tile: int = TERMS_PER_TILE
) -> DataFrame:
    """Count shared articles for term pairs that co-occur at least twice, given distinct ``term``, ``article_id`` rows.

    This is an overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Articles are ordered by term
    count, and each term's largest article is excluded from the self-join. Two terms that share two articles still share
    one of the remaining articles, so no pair is lost, and a market table listing every company generates no candidates
    by itself. At most one shared article can have been excluded; it is looked up per candidate to keep counts exact.
    """
    mentions = stage(
        mentions.selectExpr(
            "term", "article_id", "count(*) OVER (PARTITION BY article_id) AS width"
        )
    )
    term_stats = stage(
        mentions.groupBy("term").agg(
            F.expr("count(*) AS articles"), F.expr("max((width, article_id)) AS widest")
        )
    )
    excluded_mentions = term_stats.select("term", "widest.article_id")
    candidates = (
        _count_pairs(
            mentions.join(excluded_mentions, ["term", "article_id"], "left_anti"),
            terms_per_tile,
        )
        .join(term_stats.toDF("term_a", "articles_a", "widest_a"), "term_a")
        .join(term_stats.toDF("term_b", "articles_b", "widest_b"), "term_b")
        .withColumn("article_id", F.expr("least(widest_a, widest_b).article_id"))
        .withColumn("term", F.expr("if(widest_a < widest_b, term_b, term_a)"))
    )
    return (
        candidates.join(mentions, ["term", "article_id"], "left")
        .selectExpr(
            "term_a",
            "term_b",
            "count + nvl2(width, 1, 0) AS shared_articles",
            "articles_a",
            "articles_b",
        )
        .filter("shared_articles >= 2")
        .withColumn(
            "jaccard",
            F.expr("shared_articles / (articles_a + articles_b - shared_articles)"),
        )
    )


def _count_pairs(mentions: DataFrame, terms_per_tile: int) -> DataFrame:
    tile_count_sql = f"int(ceil(width / {terms_per_tile}))"
    left = mentions.selectExpr(
        "article_id",
        "term AS term_a",
        f"explode(sequence(0, {tile_count_sql} - 1)) AS tile",
    )
    right = mentions.selectExpr(
        "article_id", "term AS term_b", f"pmod(hash(term), {tile_count_sql}) AS tile"
    )
    pairs = left.join(right.hint("merge"), ["article_id", "tile"]).filter(
        "term_a < term_b"
    )
    return pairs.groupBy("term_a", "term_b").count()


def compute_news_centrality(pairs: DataFrame) -> DataFrame:
    """Compute each company's PageRank over the pairs from `count_co_mentions`, weighted by shared articles."""
    edges = pairs.selectExpr(
        "term_a AS node", "term_b AS neighbour", "shared_articles AS weight"
    )
    return page_rank(edges).withColumnRenamed("node", "term")


def build_identity_groups(signals: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Group symbols that are transitively connected by shared company terms, labelling each group by its minimum symbol.

    Each symbol is linked to its term's minimum symbol rather than to every other one, so the edge count grows linearly.
    """
    symbol_names = (
        signals.filter("symbol IS NOT NULL").select("symbol", "company_name").distinct()
    )
    symbol_terms = stage(with_name_term(symbol_names, lexicon).select("symbol", "term"))
    anchors = symbol_terms.dropna().groupBy("term").agg(F.expr("min(symbol) AS anchor"))
    edges = skew_aware_join(symbol_terms, anchors, ["term"]).selectExpr(
        "symbol AS node", "anchor AS neighbour"
    )
    members = stage(
        symbol_terms.selectExpr("symbol AS node", "0 AS terms")
        .union(anchors.selectExpr("anchor", "1"))
        .groupBy("node")
        .agg(F.expr("sum(terms) AS anchored_terms"))
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS symbol", "coalesce(component, node) AS component", "anchored_terms"
        )
    )
    groups = members.groupBy("component").agg(
        F.expr("min(symbol) AS group_symbol"),
        F.expr("count(*) AS group_symbols"),
        F.expr("sum(anchored_terms) AS group_terms"),
    )
    return skew_aware_join(members, groups, ["component"]).drop(
        "component", "anchored_terms"
    )
