"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sets are grouped into *tiles*, keyed by size band and shingle. A set is assigned to the tiles of its
   rarest shingles, in the bands that could contain a similar set. Any two similar sets share a tile (prefix
   filtering; see Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
3. Within a tile, a popcount over two signatures gives an upper bound on the overlap of their sets. Large
   tiles are split into blocks (cells) of bounded size, which are distributed across tasks.
4. Only candidate pairs that pass this filter are verified by intersecting their sorted shingle arrays.

Words are delimited by ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms a
single shingle. Null or wordless texts have no shingles and never match. Rows with a null id never match
either. Rows with the same id count as one document, whose matches are the union of theirs.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ticketrail.errors import SettingError
from ticketrail.llm.frames import (
    pack_rows,
    column,
    materialize_and_release_shuffle,
    share,
    sanitize_text,
    expand_struct,
)
from ticketrail.llm.shingles import (
    SimilarityConfig,
    align_bitmaps,
    bitmap,
    overlap_upper_bounds,
    intersection_size,
    build_shingle_sets,
)
from ticketrail.llm.words import chunk_texts
from ticketrail.operators.graphs import connected_components
from ticketrail.operators.joins import broadcast_if_small, join_aggregate
from ticketrail.storage.workspace import materialize

# Approximate number of sets per block side, reduced if their signatures would exceed BLOCK_SIDE_BITS.
CELL_SIDE = 256
BLOCK_SIDE_BITS = 2**22
_FREQUENCY_BUCKETS = 2**22


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``component_id``, the minimum key in its connected component.

    Each set is first compared with the pivot (the most typical set) of each of its tiles, which connects a group of
    near duplicates in linear time. A second pass compares the pairs in each tile that are still in different components.
    """
    self_join = _JaccardSelfJoin(docs, key, text, width, threshold)
    members = self_join.tile_members()
    components = connected_components(
        self_join.copies().unionByName(
            self_join.links(_assign_pivot_positions(members))
        )
    )
    remaining_edges = materialize(
        self_join.links(_assign_cross_component_positions(members, components))
    )
    if not remaining_edges.isEmpty():
        components = connected_components(
            remaining_edges.unionByName(components.toDF("a", "b"))
        )
    labelled = _with_component(
        self_join.sets.select("id", "size"), components, "id", "component_id"
    )
    return labelled.select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **similarity
) -> DataFrame:
    """Keep the row with the smallest key in each group from :func:`find_near_duplicate_groups`.

    Ties are broken by the smallest text. Rows with a null key are always kept.
    """
    groups = (
        find_near_duplicate_groups(docs, key, text, **similarity)
        .toDF("id", "size", "component")
        .dropna()
    )
    id_counts = groups.groupBy("id", "component").count()
    duplicate_ids = materialize(
        id_counts.filter("id != component OR count > 1").selectExpr(
            "id", "id = component AS stays"
        )
    )
    rows = pack_rows(docs, text).withColumn("id", F.col("row")[key])
    deduplicated = rows.join(
        broadcast_if_small(duplicate_ids), "id", "left_anti"
    ).select("row")
    if not (tied_ids := duplicate_ids.filter("stays")).isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_ids), "id", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("id").agg(F.min_by("row", F.struct("text"))).drop("id")
        )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the similar pairs as keys ``a`` < ``b`` with their ``jaccard`` index.

    Documents with identical shingle sets are paired only with their representative, the one with the smallest key.
    Only the representative is paired with other similar documents.
    """
    self_join = _JaccardSelfJoin(docs, key, text, width, threshold)
    members = self_join.tile_members().withColumn("component", F.col("id"))
    positions = _assign_tile_positions(
        members, F.col("tile"), rows=F.col("resident"), columns=F.lit(True)
    )
    return self_join.scored_links(positions).unionByName(
        self_join.copies().withColumn("jaccard", F.lit(1.0))
    )


class _JaccardSelfJoin:
    """Holds the shingle set signatures of a corpus and implements the stages of the self-join."""

    def __init__(
        self, docs: DataFrame, key: str, text: str, width: int, threshold: float
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise SettingError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self.similarity = SimilarityConfig(
            width, Fraction(threshold).limit_denominator(10**6)
        )
        self.texts = docs.select(
            column(key).alias("id"), sanitize_text(text).alias("text")
        )
        self.sets = materialize(_compute_signatures(self.texts, self.similarity))
        valid_sets = self.sets.filter("id IS NOT NULL AND size > 0")
        signature_aggs = [
            F.first(name).alias(name)
            for name in ("size", "bitmap", "prefix", "short_prefix")
        ]
        self.distinct = materialize_and_release_shuffle(
            valid_sets.groupBy("fingerprint").agg(
                F.min("id").alias("id"), *signature_aggs
            )
        )

    def copies(self) -> DataFrame:
        """Return an edge from each representative ``a`` to every other document ``b`` with the same shingle set."""
        representatives = self.distinct.selectExpr("fingerprint", "id AS a")
        joined = self.sets.selectExpr("fingerprint", "id AS b").join(
            representatives, "fingerprint"
        )
        return joined.filter("a != b").select("a", "b")

    def tile_members(self) -> DataFrame:
        """Return the ``id`` and ``size`` of the sets in each ``tile`` with a pair to compare, and the tile's ``pivot``.

        A set is ``resident`` only in the tiles of its own size band and short prefix. The smaller of two similar
        sets is resident in at least one tile they share, so pairs of non-residents can be skipped.
        """
        entries = self.distinct.selectExpr(
            "id", "size", "short_prefix", "posexplode(prefix) AS (rank, shingle)"
        )
        entries = entries.selectExpr(
            "id", "size", "rank", "shingle", "rank < short_prefix AS early"
        )
        shared_shingles = (
            entries.groupBy("shingle").count().filter("count > 1").select("shingle")
        )
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        size_band = _size_band(F.col("size"))
        min_band = _size_band(
            F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
        )
        members = materialize_and_release_shuffle(
            join_aggregate(entries, shared_shingles, "shingle", "left_semi")
            .withColumn("band", F.explode(F.sequence(min_band, size_band)))
            .withColumn("resident", F.col("early") & (F.col("band") == size_band))
            .select(
                F.xxhash64("shingle", "band").alias("tile"),
                "id",
                "size",
                "rank",
                "resident",
            )
        )
        # The set with the fewest rarer shingles has the least unique content, so it is most likely to match the others.
        pivot_id = F.min(F.when(F.col("resident"), F.struct("rank", "id")))["id"]
        tiles = members.groupBy("tile").agg(
            pivot_id.alias("pivot"), F.count("*").alias("sets")
        )
        candidate_tiles = tiles.filter("pivot IS NOT NULL AND sets > 1").drop("sets")
        return materialize_and_release_shuffle(
            join_aggregate(members.drop("rank"), candidate_tiles, "tile")
        )

    def links(self, positions: DataFrame) -> DataFrame:
        """Compare each tile's rows with its columns and return similar pairs ``a``, ``b`` from different components."""
        return self.scored_links(positions).drop("jaccard")

    def scored_links(self, positions: DataFrame) -> DataFrame:
        """Return the same pairs as :meth:`links`, with their ``jaccard`` index."""
        cells = _split_tiles_into_blocks(
            positions, self.distinct.select("id", "size", "bitmap")
        )
        candidates = materialize_and_release_shuffle(
            _screen(cells, self.similarity).distinct()
        )
        candidate_ids = broadcast_if_small(
            candidates.selectExpr("explode(array(a, b)) AS id")
        )
        texts = self.texts.join(candidate_ids, "id", "left_semi")
        text_pairs = candidates.join(texts.toDF("b", "text_b"), "b").join(
            texts.toDF("a", "text_a"), "a"
        )
        scored = expand_struct(
            text_pairs,
            F.struct(
                _make_jaccard_udf(self.similarity)("text_a", "text_b").alias("jaccard")
            ),
        )
        return scored.filter("jaccard IS NOT NULL").select("a", "b", "jaccard")


def _size_band(size: Column) -> Column:
    """Bucket ``size`` into bands bounded by consecutive powers of two."""
    return F.length(F.bin(size))


def _estimate_shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate log-scale shingle frequencies per hash bucket by counting repeats within each chunk of documents.

    Ordering shingles by frequency puts boilerplate last, which keeps tiles small. The order does not affect results.
    """

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                shingles = np.sort(np.concatenate(build_shingle_sets(chunk, width)))
                duplicates = shingles[1:][shingles[1:] == shingles[:-1]]
                buckets, counts = np.unique(
                    (duplicates % _FREQUENCY_BUCKETS).astype(np.int32),
                    return_counts=True,
                )
                yield pa.record_batch({"slot": buckets, "repeats": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "slot int, repeats long"
    )
    nonempty_buckets = (
        partial_counts.groupBy("slot")
        .agg(_size_band(F.sum("repeats")).cast("byte").alias("level"))
        .toArrow()
    )
    log_frequencies = np.zeros(_FREQUENCY_BUCKETS, np.uint8)
    log_frequencies[nonempty_buckets["slot"].to_numpy()] = nonempty_buckets[
        "level"
    ].to_numpy()
    return log_frequencies


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's ``size``, 128-bit ``fingerprint``, ``bitmap`` and ``prefix`` of rarest shingles."""
    frequencies = share(
        texts.sparkSession, _estimate_shingle_frequencies(texts, similarity.width)
    )

    @F.arrow_udf(
        "size long, fingerprint binary, bitmap binary, prefix array<long>, short_prefix long"
    )
    def describe_sets(batch: pa.Array) -> pa.Array:
        signatures = []
        for shingles in similarity.sets(batch):
            size = len(shingles)
            order = np.argsort(
                frequencies.value[shingles % _FREQUENCY_BUCKETS], kind="stable"
            )
            signatures.append(
                {
                    "size": size,
                    "fingerprint": xxh3_128_digest(shingles),
                    "bitmap": bitmap(shingles),
                    "prefix": shingles[order[: similarity.prefix_length(size)]].view(
                        np.int64
                    ),
                    "short_prefix": similarity.short_prefix_length(size),
                }
            )
        return pa.array(signatures)

    return expand_struct(texts, describe_sets("text")).drop("text")


def _with_component(
    rows: DataFrame, components: DataFrame, node_col: str, name: str
) -> DataFrame:
    return rows.join(components.toDF(node_col, name), node_col, "left").withColumn(
        name, F.coalesce(name, node_col)
    )


def _assign_tile_positions(
    members: DataFrame, tile: Column, rows: Column, columns: Column
) -> DataFrame:
    """Assign each member to the rows of its tile's comparison matrix, the columns, both or neither."""
    sides = F.array_compact(F.array(F.when(rows, True), F.when(columns, False)))
    return members.select(
        tile.alias("tile"), "id", "size", "component", F.explode(sides).alias("is_row")
    )


def _assign_pivot_positions(members: DataFrame) -> DataFrame:
    """Assign positions that compare each pivot with every set that shares one of its tiles."""
    pivot_members = members.selectExpr(
        "pivot", "id", "size", "id AS component"
    ).distinct()
    return _assign_tile_positions(
        pivot_members,
        F.col("pivot"),
        rows=F.expr("id = pivot"),
        columns=F.expr("id != pivot"),
    )


def _assign_cross_component_positions(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign positions that compare each tile's resident sets with its members, except within the pivot's component."""
    labelled = _with_component(
        _with_component(members, components, "id", "component"),
        components,
        "pivot",
        "home",
    )
    multi_component_tiles = materialize(
        labelled.filter("component != home").select("tile").distinct()
    )
    labelled = labelled.join(
        broadcast_if_small(multi_component_tiles), "tile", "left_semi"
    )
    is_unmerged = F.expr("component != home")
    is_resident = F.col("resident")
    subtiles = labelled.withColumn(
        "of_strays", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    is_unmerged_subtile = F.col("of_strays")
    return _assign_tile_positions(
        subtiles,
        F.xxhash64("tile", "of_strays"),
        rows=is_resident & (is_unmerged == is_unmerged_subtile),
        columns=is_unmerged_subtile | (is_unmerged & ~is_resident),
    )


def _split_tiles_into_blocks(positions: DataFrame, signatures: DataFrame) -> DataFrame:
    """Split tiles into blocks that cover each row-column pair once. Each block is one bounded ``seats`` array."""
    positions = materialize_and_release_shuffle(positions)
    block_side = F.least(F.lit(CELL_SIDE), F.ceil(BLOCK_SIDE_BITS / F.max("size")))
    tile_shapes = positions.groupBy("tile").agg(
        F.ceil(F.count_if("is_row") / block_side).alias("height"),
        F.ceil(F.count_if(~F.col("is_row")) / block_side).alias("width"),
        F.bit_xor(F.xxhash64("id", "is_row")).alias("guests"),
        F.min("id").alias("first_guest"),
    )
    # Deduplicate tiles with identical members: two long, similar texts share thousands of tiles, but one is enough.
    distinct_tiles = (
        tile_shapes.filter("height > 0 AND width > 0")
        .groupBy("guests", "first_guest", "height", "width")
        .agg(F.min("tile").alias("tile"))
        .select("tile", "height", "width")
    )
    row = F.pmod(F.xxhash64("id"), F.col("height"))
    col = F.pmod(F.xxhash64("id"), F.col("width"))
    row_blocks = F.sequence(row * F.col("width"), (row + 1) * F.col("width") - 1)
    column_blocks = F.sequence(
        col, F.col("height") * F.col("width") - 1, F.col("width")
    )
    return (
        join_aggregate(positions, distinct_tiles, "tile")
        .join(signatures, ["id", "size"])
        .withColumn(
            "cell",
            F.explode(F.when(F.col("is_row"), row_blocks).otherwise(column_blocks)),
        )
        .groupBy("tile", "cell")
        .agg(
            F.collect_list(
                F.struct("id", "size", "component", "is_row", "bitmap")
            ).alias("seats")
        )
        .select("seats")
    )


def _screen(cells: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the candidate pairs ``a``, ``b`` in ``cells`` whose overlap upper bound meets the similarity threshold."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, components, is_row, bitmaps = batch["seats"].flatten().flatten()
            sizes, is_row, bitmaps = (
                field.to_numpy(zero_copy_only=False)
                for field in (sizes, is_row, bitmaps)
            )
            components = components.dictionary_encode().indices.to_numpy()
            for start, stop in pairwise(batch["seats"].offsets.to_pylist()):
                signatures, size, component = (
                    align_bitmaps(bitmaps[start:stop]),
                    sizes[start:],
                    components[start:],
                )
                columns = np.flatnonzero(~is_row[start:stop])
                pairs = []
                for row in np.flatnonzero(is_row[start:stop]):
                    candidate_cols = columns[component[columns] != component[row]]
                    upper_bounds = overlap_upper_bounds(
                        signatures, size, row, candidate_cols
                    )
                    pairs += [
                        (row, col)
                        for col in candidate_cols[
                            similarity.holds(
                                upper_bounds, size[row], size[candidate_cols]
                            )
                        ]
                    ]
                if pairs:
                    left, right = np.transpose(pairs) + start
                    yield pa.record_batch({"a": ids.take(left), "b": ids.take(right)})

    id_type = cells.schema["seats"].dataType.elementType["id"].dataType.simpleString()
    candidates = cells.mapInArrow(screen, f"a {id_type}, b {id_type}")
    return candidates.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _make_jaccard_udf(similarity: SimilarityConfig):
    """Return a UDF that computes the Jaccard index of two text columns, or null if it is below the threshold."""

    def compute_jaccard(left: np.ndarray, right: np.ndarray) -> float | None:
        overlap = intersection_size(left, right) if len(right) else 0
        is_similar = overlap and similarity.holds(overlap, len(left), len(right))
        return overlap / (len(left) + len(right) - overlap) if is_similar else None

    @F.arrow_udf("double")
    def intersect_sets(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    compute_jaccard,
                    similarity.sets(left_texts),
                    similarity.sets(right_texts),
                )
            ),
            pa.float64(),
        )

    return intersect_sets
