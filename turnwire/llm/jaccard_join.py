"""N-gram Jaccard similarity self-join using MinHash LSH banding, without materialising a row per pair.

1. Documents with the same words are deduplicated into a single *node*, however many there are.
2. Nodes are shuffled by band hash. Nodes that share a *bucket* are candidate pairs.
3. Buckets are assigned to a *group* keyed by their minimum node id (the ``home`` column). Near-duplicates share many
   buckets but few groups, so each text is shuffled to about one group instead of once per band or per candidate.
4. A large group is split into blocks of bounded size, and each pair of blocks, a *tile*, is a unit of work. A tile
   verifies its candidates on their full n-gram sets and emits only a link count and one spanning edge per node. Each
   pair is assigned to its first shared bucket, so it is counted exactly once. Bucket sizes are never capped.

Two exact optimisations prune most of the tiles of a multi-block group:

- The group is split into components with no links between them. This separates texts that only share a passage.
- Groups that remain large are searched for a *clique*: texts so close to a consensus that every pair is guaranteed to
  be linked. Their links are counted by aggregation, and tiles compare them only with texts outside the clique.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from turnwire.execution import skew_aware_join, semi_join, stage
from turnwire.llm.batches import make_text_udf
from turnwire.llm.documents import row_key, sanitize_text, join_documents
from turnwire.llm.minhash import (
    SIGNATURE_SCHEMA,
    SimilarityConfig,
    jaccard_matrix,
    label_connected_components,
    near_consensus,
    select_probe_ngrams,
    compute_signatures,
)
from turnwire.operators.graphs import connected_components
from turnwire.operators.ordering import top_k

TEXTS_PER_BLOCK = 768
# Each text occupies one block slot per this many n-grams, with a minimum of one slot.
_NGRAMS_PER_SLOT = 1024
# Number of members sampled from a large group to vote on its consensus. Affects performance only, never the links.
_NUM_VOTERS = 5
# Large groups are split again, with new voters, as long as each pass removes this fraction of their members.
_MIN_GAIN = 0.1
_EDGES_SCHEMA = "node bigint, neighbour bigint"


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` and ``n_links``, the number of other rows linked to it.

    A class is a connected component of the link graph, identified by its smallest id (null if it has none). Texts are
    tokenised on ASCII whitespace, ignoring case. A text shorter than an n-gram is linked only to texts with the same
    words, and null and blank texts are linked to each other. Fully identical rows are linked like any other duplicates.

    A large cluster of lightly edited copies of one text forms a clique and takes linear time. A copy too heavily edited
    for the clique is compared with each of its candidates. `drop_near_copies` is cheaper because it needs no counts.
    """
    rows, nodes = _collapse(documents, similarity)
    members, texts = _build_group_members(nodes, documents)
    members = _split_large_groups(members, texts, similarity, block_texts)
    cliques = _find_cliques(members, texts, similarity, block_texts)
    tiles = _assign_tiles(_assign_cliques(members, cliques), block_texts)
    links = stage(
        _verify(tiles.join(texts, "row_key"), similarity).unionByName(
            _build_clique_edges(cliques)
        )
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = _assign_representatives(nodes, links).join(link_counts, "node", "left")
    classes = classes.selectExpr(
        "wording",
        "keeper.doc_id AS class_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    return rows.join(classes, "wording").select("row_key.doc_id", "class_id", "n_links")


def drop_near_copies(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each `jaccard_join` class, with all its columns.

    Members of a large group are first compared within their block. Those found to be connected already share a class
    and are not compared with each other again, so a large cluster of near-duplicates takes linear time. A text is
    compared with the whole cluster only if it has most of the cluster's n-grams but no link to it within its own block.
    """
    _, nodes = _collapse(documents, similarity)
    members, texts = _build_group_members(nodes, documents)
    members = _split_large_groups(members, texts, similarity, block_texts)
    blocks = _build_voting_blocks(_get_large_group_members(members, block_texts), texts)
    # Link counts are not needed, so each known connected component can be treated as a clique.
    components = stage(_connect_in_blocks(blocks, similarity)).toDF("node", "clique")
    tiles = _assign_tiles(_assign_cliques(members, components), block_texts)
    links = (
        _verify(tiles.join(texts, "row_key"), similarity)
        .select("node", "neighbour")
        .union(components)
    )
    kept_keys = (
        _assign_representatives(nodes, links)
        .filter("row_key = keeper")
        .select("row_key")
    )
    return join_documents(kept_keys, documents).select("document.*")


def _collapse(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``wording`` key, and one node with a unique id per distinct ``wording``."""
    similarity.banding()
    signature_udf = make_text_udf(
        lambda texts: compute_signatures(texts, similarity), SIGNATURE_SCHEMA
    )
    signatures = documents.select(
        row_key(documents), signature_udf(sanitize_text()).alias("signature")
    )
    rows = stage(signatures.select("row_key", "signature.*"))
    nodes = rows.groupBy("wording", "size").agg(
        _first_row_key().alias("row_key"),
        F.count("*").alias("copies"),
        F.first("bands").alias("bands"),
    )
    return rows.select("row_key", "wording"), stage(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )


def _first_row_key() -> Column:
    return F.min_by("row_key", F.struct(F.isnull("row_key.doc_id"), "row_key"))


def _build_group_members(
    nodes: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one row per node and group in which it has candidates, with those ``buckets``, and the members' texts.

    The texts are returned separately, keyed by ``row_key``, so that tiles can be planned on narrow rows.
    """
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_groups = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("home"), F.max("node").alias("last")
    )
    shared_buckets = skew_aware_join(
        node_buckets, bucket_groups.filter("home < last").drop("last"), ["bucket"]
    )
    memberships = shared_buckets.groupBy("node", "home").agg(
        F.collect_list("bucket").alias("buckets")
    )
    members = stage(memberships.join(nodes.drop("wording"), "node"))
    texts = semi_join(
        documents.select(row_key(documents), sanitize_text().alias("text")),
        members,
        ["row_key"],
    )
    return members, stage(texts.dropDuplicates(["row_key"]))


def _split_large_groups(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Reassign each component of a large group, with its members' buckets, to the group of its minimum node id."""
    key_columns = [name for name in members.columns if name != "buckets"]
    large_members = _get_large_group_members(members, block_texts)
    previous_count = math.inf
    while 0 < (count := large_members.count()) < (1 - _MIN_GAIN) * previous_count:
        components = _find_group_components(large_members, texts, similarity)
        new_groups = components.groupBy("home", "part").agg(
            F.min("node").alias("least")
        )
        reassigned = skew_aware_join(
            components, new_groups, ["home", "part"]
        ).withColumn("home", F.col("least"))
        unchanged = skew_aware_join(
            members, _find_large_groups(members, block_texts), ["home"], "left_anti"
        )
        memberships = unchanged.unionByName(reassigned.select(*members.columns))
        members = stage(
            memberships.groupBy(*key_columns).agg(
                F.flatten(F.collect_list("buckets")).alias("buckets")
            )
        )
        large_members = _get_large_group_members(members, block_texts)
        previous_count = count
    return members


def _find_group_components(
    large_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Give members connected by shared probe n-grams the same ``part``. Those sharing none have no in-group links."""

    def select_probes(block: pa.Table) -> pa.Table:
        is_voter = block["voter"].to_numpy() > 0
        probe_ngrams = select_probe_ngrams(
            block["text"].combine_chunks(), is_voter, similarity
        )
        return (
            block.select(["home", "node"])
            .append_column("probes", probe_ngrams)
            .filter(~is_voter)
        )

    member_id = F.xxhash64("home", "node")
    probes = stage(
        _build_voting_blocks(large_members, texts).applyInArrow(
            select_probes, "home bigint, node bigint, probes array<bigint>"
        )
    )
    probes = probes.select(
        "home", member_id.alias("node"), F.explode("probes").alias("probe")
    )
    probe_bounds = probes.groupBy("home", "probe").agg(
        F.min("node").alias("neighbour"), F.max("node").alias("last")
    )
    components = connected_components(
        skew_aware_join(
            probes, probe_bounds.filter("neighbour < last"), ["home", "probe"]
        )
    )
    return stage(
        large_members.withColumn("member", member_id).join(
            components.toDF("member", "part"), "member"
        )
    )


def _build_voting_blocks(large_members: DataFrame, texts: DataFrame) -> GroupedData:
    """Split large groups into blocks with their texts, replicating the voters (``voter`` >= 1) to every block."""
    large_members = large_members.withColumn(
        "block", F.expr("pmod(xxhash64(node), n_blocks)")
    )
    voters = top_k(
        large_members,
        ["home"],
        [F.xxhash64("home", "node"), "node"],
        _NUM_VOTERS,
        "voter",
    )
    voters = voters.withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))
    return (
        large_members.withColumn("voter", F.lit(0))
        .unionByName(voters)
        .select("home", "n_blocks", "block", "node", "copies", "voter", "row_key")
        .join(texts, "row_key")
        .groupBy("home", "block")
    )


def _find_cliques(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the nodes close to a large group's consensus, each with the ``clique`` id of its largest such group."""

    def find_clique_members(block: pa.Table) -> pa.Table:
        is_voter = block["voter"].to_numpy() > 0
        clique_id, is_near = near_consensus(
            block["text"].combine_chunks(), is_voter, similarity
        )
        matches = block.select(["node", "copies", "home", "n_blocks"]).filter(
            is_near & ~is_voter
        )
        return matches.append_column(
            "clique", pa.array(np.full(len(matches), clique_id, np.int64))
        )

    blocks = _build_voting_blocks(_get_large_group_members(members, block_texts), texts)
    clique_members = blocks.applyInArrow(
        find_clique_members,
        "node bigint, copies bigint, home bigint, n_blocks bigint, clique bigint",
    )
    return stage(
        clique_members.groupBy("node", "copies").agg(
            F.expr("min_by(clique, (-n_blocks, home)) AS clique")
        )
    )


def _connect_in_blocks(blocks: GroupedData, similarity: SimilarityConfig) -> DataFrame:
    """Find connected components from within-block links. Voters are in every block, so they connect across blocks."""

    def compute_block_edges(block: pa.Table) -> pa.Table:
        nodes = block["node"].to_numpy()
        indices = np.arange(len(block))
        scores = jaccard_matrix(
            block["text"].combine_chunks(), indices, indices, similarity.ngram_words
        )
        roots = label_connected_components(
            len(block), *np.nonzero(np.triu(scores >= similarity.threshold, 1))
        )
        return pa.table({"node": nodes, "neighbour": nodes[roots]})

    return connected_components(blocks.applyInArrow(compute_block_edges, _EDGES_SCHEMA))


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("neighbour"), F.sum("copies").alias("total")
    )
    return skew_aware_join(cliques, totals, ["clique"]).selectExpr(
        "node", "neighbour", "total - copies AS links"
    )


def _assign_cliques(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add each member's ``clique``, if any, and flag the members of each group's largest clique as ``settled``."""
    members = members.join(cliques.select("node", "clique"), "node", "left")
    clique_sizes = (
        members.filter("clique IS NOT NULL").groupBy("home", "clique").count()
    )
    largest_cliques = clique_sizes.groupBy("home").agg(
        F.expr("max_by(clique, (count, clique)) AS largest")
    )
    in_largest_clique = F.expr("coalesce(clique = largest, false)")
    return stage(
        skew_aware_join(members, largest_cliques, ["home"], "left")
        .withColumn("settled", in_largest_clique)
        .drop("largest")
    )


def _get_large_group_members(members: DataFrame, block_texts: int) -> DataFrame:
    """Return the members of groups that span multiple blocks, with the block count as ``n_blocks``."""
    return skew_aware_join(members, _find_large_groups(members, block_texts), ["home"])


def _find_large_groups(members: DataFrame, block_texts: int) -> DataFrame:
    return (
        members.groupBy("home")
        .agg(_block_count(block_texts, F.lit(True)).alias("n_blocks"))
        .filter("n_blocks > 1")
    )


def _block_count(block_texts: int, condition: Column) -> Column:
    padded_size = F.when(
        condition, F.greatest("size", F.lit(_NGRAMS_PER_SLOT))
    ).otherwise(0)
    return F.ceil(F.sum(padded_size) / (block_texts * _NGRAMS_PER_SLOT))


def _assign_tiles(members: DataFrame, block_texts: int) -> DataFrame:
    """Replicate each member to the tiles (``low``, ``high``) of its ``block``, skipping pairs of ``settled`` blocks."""
    block_counts = members.groupBy("home").agg(
        _block_count(block_texts, ~F.col("settled")).alias("n_open"),
        _block_count(block_texts, F.col("settled")).alias("n_settled"),
    )
    block_expr = "if(settled, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open))"
    return (
        skew_aware_join(members, block_counts.filter("n_open > 0"), ["home"])
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "partner",
            F.expr("explode(sequence(0L, n_open + if(settled, 0, n_settled) - 1))"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _compute_tile_edges(
            tile.sort_by("node").combine_chunks().to_batches()[0], similarity
        )

    band_in_group = F.expr(
        "transform(bands, band -> array_contains(buckets, band)) AS handled"
    )
    tiles = tiles.select(
        "home",
        "low",
        "high",
        "block",
        "node",
        "copies",
        "clique",
        "bands",
        band_in_group,
        "text",
    )
    return tiles.groupBy("home", "low", "high").applyInArrow(
        verify_tile, f"{_EDGES_SCHEMA}, links bigint"
    )


def _compute_tile_edges(tile: pa.RecordBatch, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked node in a tile, with the minimum node id of its component and its number of linked rows.

    Links within a clique are excluded.
    """
    low, high, block, nodes, row_counts = (
        column.to_numpy() for column in tile.columns[1:6]
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    band_in_group = (
        tile["handled"].flatten().to_numpy(zero_copy_only=False).reshape(bands.shape)
    )
    band_matches = bands[left, None] == bands[right]
    adjacency = (
        band_matches.any(axis=2)
        & band_in_group[left[:, None], band_matches.argmax(axis=2)]
    )
    cliques = tile["clique"].fill_null(0).to_numpy()
    no_clique = tile["clique"].is_null().to_numpy(zero_copy_only=False)
    adjacency &= (
        no_clique[left, None]
        | no_clique[right]
        | (cliques[left, None] != cliques[right])
    )
    if low[0] == high[0]:
        adjacency &= left[:, None] < right
    if adjacency.any():
        adjacency &= (
            jaccard_matrix(tile["text"], left, right, similarity.ngram_words)
            >= similarity.threshold
        )

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += adjacency @ row_counts[right]
    link_counts[right] += row_counts[left] @ adjacency
    rows, columns = np.nonzero(adjacency)
    roots = label_connected_components(len(tile), left[rows], right[columns])
    return pa.table(
        {"node": nodes, "neighbour": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _assign_representatives(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``keeper`` to each node: the row key of its class's representative, the row with the smallest id."""
    nodes = nodes.select("node", "wording", "row_key", "copies")
    components = stage(
        connected_components(links).join(nodes.select("node", "row_key"), "node")
    )
    representatives = components.groupBy("component").agg(
        _first_row_key().alias("keeper")
    )
    representatives = skew_aware_join(
        components, representatives, ["component"]
    ).select("node", "keeper")
    return nodes.join(representatives, "node", "left").withColumn(
        "keeper", F.coalesce("keeper", "row_key")
    )
