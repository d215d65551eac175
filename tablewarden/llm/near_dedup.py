"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Hash each text into a shingle set with a single hash function; the smallest values form its
   sketch. Documents with identical sets are collapsed into one representative.
2. Build an inverted index on the sketch values. Similar documents share many posting lists, so each
   can be pruned from its longest lists, typically boilerplate, without losing its matches.
3. Merge posting lists with the same smallest document ID (the pivot) into a neighbourhood.
4. Compare each document with one pivot and, in a large neighbourhood, with a few sampled members.
   This connects most of a near-duplicate cluster in linear time. Documents still outside a
   neighbourhood's largest cluster are then compared with the whole neighbourhood, in tiles. Each
   comparison estimates similarity from the sketch of the union and verifies it on the full sets.
5. Compute the connected components of the resulting edges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tablewarden.llm.components import find_connected_components
from tablewarden.llm.frames import (
    with_batch_columns,
    left_join_null_safe,
    staging_workspace,
)
from tablewarden.llm.shingle_sets import Similarity, TileLinker
from tablewarden.operators.skew import skew_join
from tablewarden.storage.scratch import Materializer, checkpoint

# Target number of documents per tile side; fewer if their shingle sets exceed the typical size.
TILE_SIDE = 512
_USUAL_SHINGLES = 1024
_BITMAP_WORDS = 2**21
# Hash buckets per neighbourhood, and the minimum documents a bucket needs to contribute a probe.
_LOTS, _LOT_SIZE = 32, 4


def group_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add the `n_shingles`, `component_id` and `kept` columns to `documents`.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle size
    forms a single shingle. Documents that match under `similarity` are connected by an edge.
    `component_id` is the smallest `doc_id` in the connected component, and only that document is
    kept. Posting lists and clusters are never truncated: those larger than a tile span several.

    Null or empty text has no shingles and matches nothing. A row with a null `doc_id` also matches
    nothing and is kept with a null `component_id`. Rows with the same `doc_id` count as one
    document and get the same `component_id` and `kept`. Other columns are preserved unless an
    output column has the same name.
    """
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    sketched_df = with_batch_columns(
        texts,
        similarity.sketches,
        "n_shingles long, set_hash binary, sketch array<int>",
    )
    with staging_workspace(documents.sparkSession) as materialize:
        sketches = materialize(
            sketched_df.withColumn("text_hash", xxhash64("text")).drop("text")
        )
        roots = find_connected_components(
            _find_similarity_edges(texts, sketches, similarity, tile_side, materialize),
            materialize,
        )
        distinct_df = sketches.select("id", "text_hash", "n_shingles").distinct()
        clustered_df = distinct_df.join(roots, "id", "left").withColumns(
            {"component_id": coalesce("root", "id"), "kept": col("root").isNull()}
        )
        clustered_df = checkpoint(materialize(clustered_df.drop("root")))
    row_key = {"id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}
    return left_join_null_safe(documents, clustered_df, row_key)


def remove_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of `documents`, unchanged, that `group_near_duplicates` marks as `kept`."""
    packed_df = documents.select("doc_id", "text", struct("*").alias("row"))
    return group_near_duplicates(packed_df, similarity).where("kept").select("row.*")


def _find_similarity_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    tile_side: int,
    materialize: Materializer,
) -> DataFrame:
    """Return enough edges (`id`, `other`) to put every similar pair in the same component."""
    eligible_df = sketches.where("id IS NOT NULL AND n_shingles > 0")
    distinct_sets = materialize(
        eligible_df.groupBy("set_hash", "n_shingles").agg(
            F.min("id").alias("id"), first("sketch").alias("sketch")
        )
    )
    representatives = distinct_sets.select("set_hash", col("id").alias("other"))
    exact_edges = skew_join(
        eligible_df.select("set_hash", "id"), representatives, ["set_hash"]
    ).drop("set_hash")

    neighbours = materialize(
        _build_neighbourhoods(
            materialize(_build_pruned_postings(distinct_sets, similarity))
        )
    )
    candidate_texts = _filter_texts_by_ids(neighbours.select("id"), texts)
    shingle_sets = materialize(
        with_batch_columns(
            candidate_texts, similarity.full_sets, "shingles array<long>"
        ).drop("text")
    )

    def compute_edges(candidates: DataFrame) -> DataFrame:
        tiles = _partition_into_tiles(candidates, shingle_sets, tile_side).groupBy(
            "pivot", "tile_row", "tile_column"
        )
        linker = TileLinker(similarity)
        return materialize(
            tiles.applyInArrow(lambda tile: linker.links(tile), "id long, other long")
        )

    initial_edges = compute_edges(materialize(_assign_initial_probes(neighbours)))
    remaining_edges = compute_edges(
        materialize(_assign_unmatched_probes(neighbours, initial_edges))
    )
    return exact_edges.unionByName(initial_edges).unionByName(remaining_edges)


def _filter_texts_by_ids(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct `texts` rows matching `ids`. A bitmap drops most others before the shuffle."""
    word_idx = pmod(xxhash64("id"), lit(_BITMAP_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, pmod(hash(id), 64))")
    bitmap = broadcast(ids.groupBy(word_idx).agg(bit_or(bit_mask).alias("bits")))
    prefiltered_df = (
        texts.select("*", word_idx)
        .join(bitmap, "word")
        .where(bit_mask.bitwiseAND(col("bits")) != 0)
    )
    # Avoid a semi join: Spark would push it below the bitmap filter and shuffle every text.
    return prefiltered_df.select("id", "text").join(ids.distinct(), "id").distinct()


def _build_pruned_postings(
    distinct_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build inverted index postings, excluding singleton lists and each set's longest lists.

    If two sets share n lists, the shortest of these is not among the n - 1 longest of either set,
    so it survives pruning.
    """
    overlap_ratio = similarity.sure_list_share
    min_overlap = least(
        ceil(col("n_shingles") * overlap_ratio.numerator / overlap_ratio.denominator),
        lit(similarity.likely_runs(similarity.list_values)),
    )
    sketch = col("sketch")
    exploded_df = distinct_sets.withColumn(
        "at", explode(sequence(lit(0), size(sketch) - 1))
    )
    values = (
        sketch[(col("at") + n) % size(sketch)] for n in range(similarity.list_values)
    )
    postings = exploded_df.select(xxhash64(*values).alias("list"), "id", "n_shingles")
    list_lengths = (
        postings.groupBy("list").agg(count("*").alias("length")).where("length > 1")
    )
    rank_window = Window.partitionBy("id").orderBy(desc("length"), "list")
    return (
        skew_join(postings, list_lengths.hint("shuffle_hash"), ["list"])
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") >= min_overlap)
        .select(*postings.columns)
    )


def _build_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Merge posting lists of two or more documents by `pivot`, their smallest document ID."""
    list_bounds = postings.groupBy("list").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    joined_df = skew_join(postings, list_bounds.where("pivot < last"), ["list"])
    return joined_df.select("pivot", "id", "n_shingles").distinct()


def _assign_initial_probes(neighbours: DataFrame) -> DataFrame:
    """Assign members to their smallest pivot, with the pivot and a few sampled members as probes."""
    members = neighbours.groupBy("id", "n_shingles").agg(F.min("pivot").alias("pivot"))
    members = members.where("id > pivot")
    sampled_members = (
        members.groupBy("pivot", pmod(F.hash("id"), lit(_LOTS)))
        .agg(
            F.min("id").alias("id"),
            min_by("n_shingles", "id").alias("n_shingles"),
            count("*").alias("n"),
        )
        .where(col("n") >= _LOT_SIZE)
    )
    probes = neighbours.where("id = pivot").unionByName(
        sampled_members.select(*neighbours.columns)
    )
    candidates = probes.withColumn("is_probe", lit(True))
    candidates = candidates.unionByName(members.withColumn("is_probe", lit(False)))
    return candidates.withColumns({"label": col("id"), "also_probes": lit(False)})


def _assign_unmatched_probes(
    neighbours: DataFrame, initial_edges: DataFrame
) -> DataFrame:
    """For neighbourhoods with several clusters, emit all documents as members and those outside
    the largest cluster as probes too.
    """
    labels = initial_edges.groupBy("id").agg(F.min("other").alias("label"))
    labelled_df = neighbours.join(labels, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )
    multi_cluster_pivots = (
        labelled_df.groupBy("pivot", "label")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    is_unmatched = col("label") != col("largest")
    probe_flags = when(is_unmatched, lit([False, True])).otherwise(lit([False]))
    return skew_join(labelled_df, multi_cluster_pivots, ["pivot"]).select(
        *labelled_df.columns,
        is_unmatched.alias("also_probes"),
        explode(probe_flags).alias("is_probe"),
    )


def _partition_into_tiles(
    candidates: DataFrame, shingle_sets: DataFrame, tile_side: int
) -> DataFrame:
    """Hash each pivot's probes to grid rows and members to grid columns, and join their shingles."""
    is_probe = col("is_probe")
    weight = greatest(col("n_shingles") / _USUAL_SHINGLES, lit(1))

    def select_by_role(probe_col: str, member_col: str) -> Column:
        return when(is_probe, col(probe_col)).otherwise(col(member_col))

    grid_sizes = candidates.groupBy("pivot").agg(
        ceil(F.sum(when(is_probe, weight)) / tile_side).alias("rows"),
        ceil(F.sum(when(~is_probe, weight)) / tile_side).alias("columns"),
    )
    return (
        skew_join(candidates, grid_sizes.dropna(), ["pivot"])
        # Force a sort-merge join: compression can make large sets look small enough to broadcast.
        .join(shingle_sets.hint("merge"), "id")
        .withColumn("own", pmod(xxhash64("id"), select_by_role("rows", "columns")))
        .withColumn(
            "across", explode(sequence(lit(0), select_by_role("columns", "rows") - 1))
        )
        .select(
            "pivot",
            select_by_role("own", "across").alias("tile_row"),
            select_by_role("across", "own").alias("tile_column"),
            *("id", "label", "is_probe", "also_probes", "shingles"),
        )
    )
