"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Implements GroupJoin from Bouros et al., "Spatio-Textual Similarity Joins" (2012). With shingles
sorted by ascending frequency, the prefixes of two similar sets must overlap. Sets with the same
size and prefix get the same result from every filter, so they are grouped. Filters run on group
pairs, and only the remaining candidates are expanded to their members and verified.

Exact duplicates are collapsed into one set before pairing, and results are mapped back to them with
a salted join. Joins between sets are structured so that adaptive execution can split skewed keys.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import integer_divide
from tillroll.llm.columns import pack_columns, unpack_columns
from tillroll.llm.crowds import TILE_SETS, count_similar_documents
from tillroll.llm.shingles import BLOCK_BYTES, build_ordered_shingle_sets
from tillroll.operators.components import connected_components
from tillroll.operators.joins import broadcast_if_small, with_group_aggregates
from tillroll.storage.scratch import materialize

# Maximum number of salt buckets for the duplicates of one set.
_NUM_SALTS = 1024
# Components with at most this many distinct set signatures are small enough to count pairwise.
_FEW_KINDS = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class JaccardJoin:
    """An index for finding documents with a shingle Jaccard similarity of at least ``threshold``.

    Shingles follow ``shingles.shingle_hashes`` and are compared by their 64-bit hashes. Texts that
    are null or contain no words never match. Each row is treated as a separate document, even if
    its ID is null or duplicated. Columns other than the ID and text are ignored.
    """

    def __init__(
        self,
        documents: DataFrame,
        text: str = "text",
        doc_id: str = "doc_id",
        width: int = 5,
        threshold: Fraction = Fraction(4, 5),
        block_bytes: int = BLOCK_BYTES,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = threshold
        self._packed = pack_columns(
            documents, doc_id=F.col(doc_id).cast("bigint"), text=F.col(text)
        )
        salt = F.pmod(F.xxhash64("doc_id", "text_hash"), _NUM_SALTS)
        self._documents = _materialise_with_cleanup(
            build_ordered_shingle_sets(
                self._packed.drop("row"), width, threshold, block_bytes
            )
        ).withColumns({"key": _document_key("text_hash"), "salt": salt})
        self._sets = _materialise_with_cleanup(self._distinct_sets())
        self._groups = _materialise_with_cleanup(
            self._sets.groupBy("group", "size").agg(
                F.first(self._prefix()).alias("prefix"),
                F.first(F.size("shared")).alias("n_shared"),
                F.max(F.struct("commonness", "set")).alias("head"),
            )
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the smallest ID in the document's connected component. Cost stays linear
        in dense near-duplicate clusters because sets known to be connected are not compared.
        """
        component_id = F.col("first.doc_id").alias("component_id")
        return self._with_first_of_class().select("doc_id", "n_shingles", component_id)

    def one_per_class(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest ID per connected component."""
        duplicate_keys = _materialise_with_cleanup(
            self._with_first_of_class()
            .groupBy("key", (F.col("key") == F.col("first")).alias("stays"))
            .count()
            .filter(~F.col("stays") | (F.col("count") > 1))
            .select("key.doc_id", "key.text_hash", "stays")
        )
        duplicate_keys = broadcast_if_small(
            duplicate_keys.withColumn("key", _document_key("text_hash"))
        )
        keyed_df = self._packed.select(
            "row", _document_key(F.xxhash64("text")).alias("key")
        )
        deduplicated = keyed_df.join(
            duplicate_keys.filter("stays"), "key", "semi"
        ).dropDuplicates(["key"])
        return unpack_columns(
            keyed_df.join(duplicate_keys, "key", "anti").unionByName(deduplicated)
        )

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` to its ``representative``, the smallest ID with the same shingles."""
        representative = F.col("first.doc_id").alias("representative")
        documents = self._per_document(self._sets, first=F.col("key"))
        return documents.select("doc_id", representative)

    def pairs(self) -> DataFrame:
        """Return matching representatives as ``doc_id``, a larger ``other_id`` and ``jaccard``.

        Output is quadratic in the size of a dense cluster. Prefer ``classes`` where it suffices.
        """
        id_cols = ("first.doc_id", "other_first.doc_id")
        union_size = F.col("size") + F.col("other_size") - F.col("overlap")
        return self._all_links(self._sets.withColumn("class", F.lit(0))).select(
            F.least(*id_cols).alias("doc_id"),
            F.greatest(*id_cols).alias("other_id"),
            (F.col("overlap") / union_size).alias("jaccard"),
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents it matches.

        Exact duplicates, and near duplicates that differ only in shingles unique to them, are
        counted without generating pairs. See ``crowds`` for how other dense clusters are counted.
        """
        return self.classes_with_link_counts().select("doc_id", "n_links")

    def classes_with_link_counts(self) -> DataFrame:
        """Return the columns of ``classes`` plus ``n_links`` from ``link_counts``."""
        sets = self._with_link_count(
            _materialise_with_cleanup(self._sets_with_first_of_class())
        )
        documents = self._per_document(sets, first=F.col("key"), n_links=F.lit(0))
        component_id = F.col("first.doc_id").alias("component_id")
        return documents.select("doc_id", "n_shingles", component_id, "n_links")

    def _with_link_count(self, sets: DataFrame) -> DataFrame:
        """Add ``n_links``, the per-document match count, to each ``set`` of a ``class``.

        Sets with the same signature (size and shared shingles) form a ``kind``. They match the same
        other sets, and either all or none match each other, so only one set per kind is compared.
        """
        is_clique = self._suffices(F.size("shared"), "size", "size").alias("is_clique")
        signature = F.sha2(F.to_json(F.struct("size", "shared")), 256).alias("outline")
        members = _materialise_with_cleanup(
            with_group_aggregates(
                self._sets.select(
                    "set", "group", "copies", "commonness", is_clique, signature
                ),
                ["outline"],
                F.min("set").alias("kind"),
                F.sum("copies").alias("documents"),
                spread_by="set",
            ).drop("outline")
        )
        representatives = members.filter(F.col("set") == F.col("kind"))
        external_counts = _materialise_with_cleanup(
            self._partners(representatives.join(sets.select("set", "class"), "set"))
            .groupBy("kind")
            .agg(F.sum("partners").alias("outside"))
        )
        internal_count = (
            F.when(F.col("is_clique"), F.col("documents")).otherwise(F.col("copies"))
            - 1
        )
        n_links = (internal_count + F.zeroifnull("outside")).alias("n_links")
        return sets.join(
            members.join(external_counts, "kind", "left").select("set", n_links), "set"
        )

    def _partners(self, representatives: DataFrame) -> DataFrame:
        """Return partial counts (``partners``) per ``kind`` of matching documents of other kinds.

        Matches never cross components, so each is counted independently, by tiles or pairwise.
        """
        centre = F.max(F.struct("commonness", "set"))["set"].alias("centre")
        n_signatures = F.count("*").alias("kinds")
        representatives = with_group_aggregates(
            representatives, ["class"], n_signatures, centre, spread_by="set"
        )
        representatives = _materialise_with_cleanup(
            representatives.filter(F.col("kinds") > 1)
        )
        dense_components = _materialise_with_cleanup(self._crowds(representatives))
        representatives = representatives.select("set", "group", "class", "documents")
        both_directions = F.stack(
            F.lit(2), "set", "other_documents", "other_set", "documents"
        )
        pairwise_counts = (
            self._all_links(representatives.join(dense_components, "class", "anti"))
            .join(representatives, "set")
            .join(_with_other_prefix(representatives), "other_set")
            .select(both_directions.alias("kind", "partners"))
        )
        if dense_components.isEmpty():
            return pairwise_counts
        shingles = self._sets.select("set", "size", "shared")
        dense_sets = representatives.join(dense_components, "class").join(
            shingles, "set"
        )
        return pairwise_counts.union(
            count_similar_documents(dense_sets, self._threshold)
        )

    def _crowds(self, representatives: DataFrame) -> DataFrame:
        """Return each ``class`` that is cheaper to count by tiles, with its ``centre`` shingles.

        Tiling shuffles a set once per tile; pairwise counting does so once per prefix shingle
        collision. A long chain, whose sets collide only with their neighbours, is thus excluded.
        """
        avg_collisions = F.sum(F.col("count") ** 2) / F.sum("count")
        return (
            representatives.filter(F.col("kinds") > _FEW_KINDS)
            .join(self._groups, "group")
            .select("class", "kinds", "centre", F.explode("prefix").alias("shingle"))
            .groupBy("class", "kinds", "centre", "shingle")
            .count()
            .groupBy("class", "kinds", F.col("centre").alias("set"))
            .agg(avg_collisions.alias("met"))
            .filter(F.col("met") >= F.col("kinds") / TILE_SETS)
            .join(self._sets, "set")
            .select("class", F.col("shared").alias("centre"))
        )

    def _all_links(self, sets: DataFrame) -> DataFrame:
        """Return each matching pair within a ``class`` once, with the columns of ``_verify``.

        Prefixes are keyed by class, so sets from different classes are never compared.
        """
        members = sets.withColumn("cluster", F.xxhash64("group", "class"))
        cells = _materialise_with_cleanup(
            members.select("group", "class", "cluster")
            .distinct()
            .join(self._groups, "group")
            .withColumn(
                "prefix", F.transform("prefix", lambda x: F.xxhash64(x, "class"))
            )
        )
        self_pairs = cells.select(F.struct("group", "cluster").alias("cell"))
        self_pairs = self_pairs.withColumn("other_cell", F.col("cell"))
        return self._verify(
            _expand_cell_pairs(self._cell_pairs(cells).union(self_pairs), members)
        )

    def _distinct_sets(self) -> DataFrame:
        """Return the distinct candidate sets, each with an ID, ``first`` document and ``group``."""
        return (
            self._documents.filter(F.isnotnull("digest"))
            .groupBy("digest", F.col("n_shingles").alias("size"))
            .agg(
                F.min("key").alias("first"),
                F.count("*").alias("copies"),
                F.collect_set("salt").alias("salts"),
                F.first("shared").alias("shared"),
                F.first("commonness").alias("commonness"),
            )
            .withColumn("set", F.monotonically_increasing_id())
            .withColumn("group", F.xxhash64("size", self._prefix()))
        )

    def _prefix(self) -> Column:
        """Return a set's prefix, excluding the shingles unique to it, which would sort first."""
        num, denom = self._threshold.as_integer_ratio()
        min_overlap = integer_divide(F.col("size") * num + (denom - 1), denom)
        return F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))

    def _suffices(self, overlap: Column, size: str, other_size: str) -> Column:
        num, denom = self._threshold.as_integer_ratio()
        return (
            overlap.cast("bigint") * (num + denom)
            >= (F.col(size) + F.col(other_size)) * num
        )

    def _may_link(self) -> Column:
        """Check that enough shingles remain from the first common one (size/positional filter)."""
        return self._suffices(F.least("rest", "other_rest"), "size", "other_size")

    def _with_first_of_class(self) -> DataFrame:
        """Return each document with ``first``, the smallest document key in its component."""
        return self._per_document(self._sets_with_first_of_class(), first=F.col("key"))

    def _sets_with_first_of_class(self) -> DataFrame:
        """Return each set with ``first``, the smallest document key in its component.

        Sets are first compared with a few typical sets (leaders) to pre-cluster near duplicates.
        The full join then runs only between different clusters.
        """
        sets = self._sets.select("digest", "salts", "first", "set", "group")
        leader_edges = self._verify(self._pairs_with_leaders()).select(
            "set", "other_set"
        )
        members = _materialise_with_cleanup(
            _with_component(sets, "set", leader_edges, "cluster")
        )
        cells = (
            members.select("group", "cluster").distinct().join(self._groups, "group")
        )
        matches = self._verify(
            _expand_cell_pairs(
                self._cell_pairs(_materialise_with_cleanup(cells)), members
            )
        )
        cluster_edges = matches.select("cell.cluster", "other_cell.cluster")
        components = with_group_aggregates(
            _with_component(members, "cluster", cluster_edges, "class"),
            ["class"],
            F.min("first").alias("first_of_class"),
            spread_by="set",
        )
        return components.withColumn("first", F.col("first_of_class"))

    def _per_document(self, sets: DataFrame, **defaults: Column) -> DataFrame:
        """Join the named set columns to documents; those that cannot match get ``defaults``."""
        salted = sets.select("digest", F.explode("salts").alias("salt"), *defaults)
        singletons = self._documents.filter(F.isnull("digest")).withColumns(defaults)
        return self._documents.join(salted, ["digest", "salt"]).unionByName(singletons)

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each set with the most typical set of its group and of each prefix shingle."""
        postings = _build_prefix_postings(self._groups)
        leader = F.max(F.struct("head", "size", "rest")).alias("leader")
        leaders = postings.groupBy("shingle").agg(leader).select("shingle", "leader.*")
        return (
            _join_shingle_aggregates(postings, leaders)
            .filter(self._may_link())
            .select("group", F.col("other_head.set").alias("other_set"))
            .union(self._groups.select("group", "head.set"))
            .distinct()
            .join(self._sets.select("group", "set"), "group")
            .filter(F.col("set") != F.col("other_set"))
        )

    def _cell_pairs(self, cells: DataFrame) -> DataFrame:
        """Return candidate cell pairs across clusters. A cell is a group's sets in one cluster.

        The smaller side is indexed, which allows a shorter prefix. Each posting is joined first to
        the other clusters containing its shingle and only then to their cells, so pairs within a
        cluster are never generated.
        """
        postings = _build_prefix_postings(cells).select(
            "shingle", "group", "cluster", "size", "rest"
        )
        indexed = postings.filter(self._suffices(F.col("rest"), "size", "size"))
        cluster_bounds = indexed.groupBy("shingle", "cluster").agg(
            F.min("size").alias("size"), F.max("rest").alias("rest")
        )
        is_larger = F.array("size", "cluster") > F.array("other_size", "other_cluster")
        return (
            _join_shingle_aggregates(postings, cluster_bounds)
            .filter(
                (F.col("cluster") != F.col("other_cluster"))
                & is_larger
                & self._may_link()
            )
            .drop("other_size", "other_rest")
            .join(_with_other_prefix(indexed, "shingle"), ["shingle", "other_cluster"])
            .filter(is_larger & self._may_link())
            .select(
                F.struct("group", "cluster").alias("cell"),
                F.struct(
                    F.col("other_group").alias("group"),
                    F.col("other_cluster").alias("cluster"),
                ).alias("other_cell"),
            )
            .distinct()
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Keep ``set``/``other_set`` pairs that meet the threshold, with sizes and ``overlap``."""
        sets = self._sets.select("set", "first", "copies", "size", "shared")
        return (
            candidates.join(sets, "set")
            .join(_with_other_prefix(sets), "other_set")
            .withColumn("overlap", F.size(F.array_intersect("shared", "other_shared")))
            .filter(self._suffices(F.col("overlap"), "size", "other_size"))
        )


def _materialise_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files as soon as it is written.

    Otherwise they remain until garbage collection and grow to several times the corpus size.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _document_key(text_hash: Column | str) -> Column:
    """Build a key that sorts by ID, nulls last, and distinguishes texts with the same ID."""
    key = F.struct(F.isnull("doc_id"), "doc_id", text_hash)
    return key.cast("struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>")


def _build_prefix_postings(groups: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle``; ``rest`` counts the shingles from that one onward."""
    exploded = groups.select("*", F.posexplode("prefix").alias("position", "shingle"))
    return exploded.withColumn("rest", F.col("n_shared") - F.col("position")).drop(
        "prefix"
    )


def _join_shingle_aggregates(postings: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Materialize and join ``aggregates``, as Spark cannot split a skewed join on an aggregate."""
    return postings.join(
        _with_other_prefix(_materialise_with_cleanup(aggregates), "shingle"), "shingle"
    )


def _expand_cell_pairs(cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand cell pairs into unique pairs of their member sets, excluding self-pairs."""
    members = members.select(F.struct("group", "cluster").alias("cell"), "set")
    return (
        cell_pairs.join(members, "cell")
        .join(_with_other_prefix(members), "other_cell")
        .filter(
            (F.col("cell") != F.col("other_cell")) | (F.col("set") < F.col("other_set"))
        )
    )


def _with_component(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    components = connected_components(edges).toDF(node_col, output_col)
    return df.join(components, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def _with_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )
