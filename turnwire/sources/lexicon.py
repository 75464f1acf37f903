"""Lookups against manually curated word lists: stop words, legal suffixes, sentiment and catalyst words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join
from turnwire.functions.text import is_in_sql

MAX_INLINE_WORDS = 10_000


class Lexicon:
    """Matches array columns of words against a lookup table of ``list_name`` and ``word``.

    Lists with up to ``inline_words`` entries are inlined as literals in the query plan to avoid a shuffle. Larger lists
    are joined against narrow, exploded rows of word, position and ``key``. ``key`` names a column whose value uniquely
    determines the word array; by default, a hash of the words is used.
    """

    def __init__(self, word_lists: DataFrame, inline_words: int = MAX_INLINE_WORDS):
        self.entries = word_lists.select("list_name", "word")
        self._inline_words = inline_words
        self._first_entries = self.entries.take(inline_words + 1)
        self._lists: dict[str, list[str] | None] = {}

    def drop_listed(
        self, df: DataFrame, words_col: str, list_name: str, key: str | None = None
    ) -> DataFrame:
        """Remove a list's words from the array column ``words_col``, preserving order and duplicates."""
        if self._is_short(list_name):
            return df.withColumn(
                words_col,
                F.expr(
                    f"filter({words_col}, word -> NOT {self._is_listed(list_name)})"
                ),
            )
        filtered = F.expr(
            f"transform({_unmatched_positions_expr(words_col)}, place -> {words_col}[place])"
        )
        return (
            self._with_places(df, words_col, list_name, key)
            .withColumn(words_col, filtered)
            .drop("_places")
        )

    def keep_listed(
        self, df: DataFrame, words_col: str, list_name: str, key: str | None = None
    ) -> DataFrame:
        """Keep only a list's words in the array column ``words_col``, preserving order and duplicates."""
        if self._is_short(list_name):
            return df.withColumn(
                words_col,
                F.expr(f"filter({words_col}, word -> {self._is_listed(list_name)})"),
            )
        filtered = F.expr(
            f"transform(sort_array(coalesce(_places, array())), place -> {words_col}[place])"
        )
        return (
            self._with_places(df, words_col, list_name, key)
            .withColumn(words_col, filtered)
            .drop("_places")
        )

    def trim_listed(
        self, df: DataFrame, words_col: str, list_name: str, key: str | None = None
    ) -> DataFrame:
        """Strip a list's words from the end of the array column ``words_col``, always keeping the first word."""
        if self._is_short(list_name):
            positions = f"transform({words_col}, (word, place) -> if({self._is_listed(list_name)}, 0, place))"
        else:
            df = self._with_places(df, words_col, list_name, key)
            positions = _unmatched_positions_expr(words_col)
        trimmed = F.expr(
            f"slice({words_col}, 1, coalesce(array_max({positions}), 0) + 1)"
        )
        return df.withColumn(words_col, trimmed).drop("_places")

    def count_listed(
        self,
        df: DataFrame,
        words_col: str,
        list_names: Sequence[str],
        key: str | None = None,
    ) -> DataFrame:
        """Add a ``<list>_hits`` column per list, counting occurrences of its words in the array ``words_col``."""
        inline_lists = [name for name in list_names if self._is_short(name)]
        count_exprs = {
            name: f"bigint(size(filter(_hits, word -> {self._is_listed(name)})))"
            for name in inline_lists
        }
        hits_df = df.selectExpr(
            "*",
            f"filter({words_col}, word -> {self._is_listed(*inline_lists)}) AS _hits",
        )
        if large_lists := [name for name in list_names if name not in inline_lists]:
            agg_exprs = [
                f"count_if({is_in_sql('list_name', [name])}) AS _{name}"
                for name in large_lists
            ]
            hits_df = self._with_totals(hits_df, words_col, large_lists, key, agg_exprs)
            count_exprs |= {name: f"coalesce(_{name}, 0)" for name in large_lists}
        return hits_df.selectExpr(
            *df.columns, *[f"{count_exprs[name]} AS {name}_hits" for name in list_names]
        )

    def _is_short(self, list_name: str) -> bool:
        if list_name not in self._lists:
            entries = self._first_entries
            if len(entries) > self._inline_words:
                entries = self.entries.filter(F.col("list_name") == list_name).take(
                    self._inline_words + 1
                )
            words = [entry.word for entry in entries if entry.list_name == list_name]
            self._lists[list_name] = words if len(words) <= self._inline_words else None
        return self._lists[list_name] is not None

    def _is_listed(self, *inline_lists: str) -> str:
        """Return a SQL predicate that checks whether ``word`` is in any of the given inlined lists."""
        return is_in_sql(
            "word", [word for name in inline_lists for word in self._lists[name]]
        )

    def _with_places(
        self, df: DataFrame, words_col: str, list_name: str, key: str | None
    ) -> DataFrame:
        return self._with_totals(
            df, words_col, [list_name], key, ["collect_list(place) AS _places"]
        )

    def _with_totals(
        self,
        df: DataFrame,
        words_col: str,
        large_lists: Sequence[str],
        key: str | None,
        agg_exprs: Sequence[str],
    ) -> DataFrame:
        """Add aggregates over the ``place`` and ``list_name`` of each row's matched words, or null if none match."""
        keyed_df = df.withColumn(
            "_key", F.col(key) if key else F.sha2(F.concat_ws(" ", words_col), 256)
        )
        hits_df = (
            keyed_df.select(
                "_key", F.posexplode_outer(words_col).alias("place", "word")
            )
            .join(self.entries.filter(F.col("list_name").isin(*large_lists)), "word")
            .select("_key", "place", "list_name")
            .distinct()
        )
        return skew_aware_join(
            keyed_df,
            hits_df.groupBy("_key").agg(*map(F.expr, agg_exprs)),
            ["_key"],
            "left",
        ).drop("_key")


def _unmatched_positions_expr(words_col: str) -> str:
    return f"array_except(transform({words_col}, (word, place) -> place), coalesce(_places, array()))"
