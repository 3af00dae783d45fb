"""Exact Jaccard similarity join on word n-grams using vertical partitioning.

The globally ordered n-grams are partitioned into fragments. The overlap of two sets is computed
per fragment, and the partial counts are summed per pair (Rong et al., ICDE 2017). Three filters
select candidate pairs, none of which introduces false negatives:

1. Deduplication: documents with identical sets are represented by the smallest ``doc_id``.
2. Segment filter: a set is kept only if one of its segments is identical to another set's.
3. Prefix and positional filter: a pair is verified only if it shares one of the rarest n-grams of
   both sets, at a position where the remaining n-grams could still reach the required overlap.

Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than one n-gram yields a
single n-gram of all its words; a null or blank text yields none and matches nothing. Rows sharing
a ``doc_id`` are treated as one document, with its text chosen deterministically. A row with a null
id matches nothing. Columns other than ``doc_id`` and ``text`` are ignored.
The threshold is inclusive. Long texts are not truncated, and empty input returns no rows.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tuneprep.arguments import require_positive
from tuneprep.llm import shingles
from tuneprep.llm.blocks import estimate_num_buckets
from tuneprep.llm.components import connected_components, relabel_with_roots
from tuneprep.llm.tables import Workspace, deduplicate_by_doc_id, store
from tuneprep.session import ship_package


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity and partitioning settings. Only the first two fields affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 8
    text_bytes_per_task: int = 32 * 2**20

    def __post_init__(self):
        require_positive(**vars(self))
        if self.threshold > 1:
            raise ValueError(f"threshold must not exceed 1, got {self.threshold!r}")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicate_groups(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Group near-duplicates and return ``(doc_id, n_shingles, component_id)`` per document.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    Sets are first compared with the hub set of each rare n-gram, and then only pairs that are
    still in different components are verified. This avoids an all-pairs comparison within large
    groups of near-duplicates. See the module docstring for edge cases.
    """
    with Workspace() as workspace:
        index = _CandidateIndex(docs, settings, workspace)
        roots = connected_components(
            index.links_among(index.pairs_with_hubs()), workspace
        )
        remaining_links = index.links_among(index.unconnected_pairs(roots))
        roots = connected_components(remaining_links, workspace, known=roots)
        members = index.members.withColumnRenamed("set_id", "component_id")
        return store(relabel_with_roots(members, "component_id", roots), "groups")


def find_similar_sets(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all links ``(a, b, overlap, similarity)`` between distinct sets, and set membership.

    The membership table is ``(doc_id, n_shingles, set_id)``. A set's id is its smallest
    ``doc_id``, and ``a < b`` are set ids. Mutually similar sets produce one link per pair, so use
    :func:`find_near_duplicate_groups` unless the individual links are needed.
    """
    with Workspace() as workspace:
        index = _CandidateIndex(docs, settings, workspace)
        pairs = index.pairs(
            index.prefixes, index.prefixes, F.col("x.doc_id") < F.col("y.doc_id")
        )
        return store(index.links_among(pairs), "links"), store(index.members, "members")


def count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_links``, the number of other similar documents, to ``members``.

    Both inputs come from :func:`find_similar_sets`. The count covers the other members of a
    document's own set and all members of linked sets, so duplicate pairs are never enumerated.
    """
    member_counts = members.groupBy("set_id").agg(F.count("*").alias("holders"))
    symmetric_links = (
        links.select("a", "b").union(links.select("b", "a")).toDF("of_set", "set_id")
    )
    linked_counts = symmetric_links.join(member_counts, "set_id").select(
        "of_set", "holders"
    )
    own_counts = member_counts.withColumn("holders", F.col("holders") - 1)
    totals = (
        own_counts.union(linked_counts)
        .groupBy("set_id")
        .agg(F.sum("holders").alias("n_links"))
    )
    n_links = F.coalesce("n_links", F.lit(0)).alias("n_links")
    # Materializing the totals drops their partitioning, so Spark can split skewed join partitions.
    joined = members.join(store(totals, "link-counts"), "set_id", "left")
    return joined.select(*members.columns, n_links)


class _CandidateIndex:
    """Materialized segments and prefixes of the candidate sets."""

    def __init__(
        self, docs: DataFrame, settings: JaccardSettings, workspace: Workspace
    ):
        ship_package(docs.sparkSession)
        self._store = workspace.store
        self._common, self._union = settings.ratio.as_integer_ratio()
        docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        width = settings.shingle_words

        self.members, set_ids = self._distinct_sets(
            shingles.compute_fingerprints(docs, width)
        )
        texts = deduplicate_by_doc_id(docs)
        buckets = estimate_num_buckets(docs, settings.text_bytes_per_task)
        unique_texts = texts.join(set_ids, "doc_id")
        candidates = shingles.find_candidate_doc_ids(
            unique_texts, width, settings.ratio, buckets
        )
        segments = shingles.segments(
            texts.join(candidates, "doc_id"), width, settings.fragments
        )
        self.segments = self._store(segments, "segments")
        self.prefixes = self._store(self._rarest_shingles(), "prefixes")

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        segments_a = self.segments.toDF("a", "size_a", "fragment", "shingles_a")
        segments_b = self.segments.toDF("b", "size_b", "fragment", "shingles_b")
        fragment_overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
        size_sum = F.col("sizes")
        overlap = F.col("overlap")
        return (
            pairs.join(segments_a, "a")
            .join(segments_b, ["b", "fragment"])
            .groupBy("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
            .agg(F.sum(fragment_overlap).alias("overlap"))
            .filter(self._suffices(overlap, size_sum))
            .select(
                "a", "b", overlap, (overlap / (size_sum - overlap)).alias("similarity")
            )
        )

    def pairs(self, left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
        """Join prefix rows ``x`` and ``y`` into pairs ``a < b`` that could meet the threshold."""
        feasible = self._suffices(
            F.least("x.reach", "y.reach"), F.col("x.size") + F.col("y.size")
        )
        matches = (
            left.alias("x")
            .join(right.alias("y"), "shingle")
            .filter(condition & feasible)
        )
        ids = ["x.doc_id", "y.doc_id"]
        return matches.select(
            F.least(*ids).alias("a"), F.greatest(*ids).alias("b")
        ).distinct()

    def pairs_with_hubs(self) -> DataFrame:
        """Pair the sets containing an n-gram with its hub, the one with fewest rarer n-grams."""
        n_rarer = (F.col("size") - F.col("reach")).alias("rarer")
        hub = F.min(F.struct(n_rarer, "doc_id", "size", "reach")).alias("hub")
        hubs = self.prefixes.groupBy("shingle").agg(hub, F.count("*").alias("holders"))
        hubs = self._store(
            hubs.filter(F.col("holders") > 1).select("shingle", "hub.*"), "hubs"
        )
        return self.pairs(self.prefixes, hubs, F.col("x.doc_id") != F.col("y.doc_id"))

    def unconnected_pairs(self, roots: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets are in different components.

        At least one set in such a pair is outside the largest component for the shared n-gram, so
        pairs within that component are never enumerated.
        """
        postings = relabel_with_roots(
            self.prefixes.withColumn("group", F.col("doc_id")), "group", roots
        )
        cross_group = (
            postings.groupBy("shingle", "group")
            .agg(F.count("*").alias("holders"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                F.max_by("group", "holders").alias("largest"),
                F.min("size").alias("least_size"),
                F.count("*").alias("groups"),
            )
            .filter(F.col("groups") > 1)
        )
        feasible = self._suffices(F.col("reach"), F.col("size") + F.col("least_size"))
        candidates = postings.join(self._store(cross_group, "mixed"), "shingle").filter(
            feasible
        )
        candidates = self._store(candidates, "contested")
        outside_largest = candidates.filter(F.col("group") != F.col("largest"))
        return self.pairs(
            outside_largest, candidates, F.col("x.group") != F.col("y.group")
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return self._union * overlap >= self._common * (size_sum - overlap)

    def _distinct_sets(self, fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-set mapping and the smallest ``doc_id`` of each distinct set."""
        rows = self._store(fingerprints, "fingerprints")
        documents = (
            rows.filter(F.isnotnull("doc_id"))
            .groupBy("doc_id")
            .agg(F.min(F.struct("text_rank", "size", "digest")).alias("chosen"))
            .select("doc_id", F.col("chosen.size").alias("n_shingles"), "chosen.digest")
        )
        non_empty = documents.filter(F.col("n_shingles") > 0)
        sets = self._store(
            non_empty.groupBy("digest").agg(F.min("doc_id").alias("first")), "sets"
        )
        members = documents.join(sets, "digest", "left").select(
            "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("set_id")
        )
        null_id_rows = rows.filter(F.isnull("doc_id")).select(
            "doc_id", "size", "doc_id"
        )
        return members.union(null_id_rows), sets.select(F.col("first").alias("doc_id"))

    def _rarest_shingles(self) -> DataFrame:
        """Return each set's prefix: n-grams that could be the rarest shared with a similar set.

        ``reach`` counts this n-gram and the set's more frequent ones. It is an upper bound on the
        overlap when this is the rarest shared n-gram.
        """
        postings = self.segments.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        shared_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
        frequency_window = Window.partitionBy("doc_id").orderBy(
            F.desc("count"), "shingle"
        )
        return (
            postings.join(self._store(shared_counts, "frequencies"), "shingle")
            .withColumn("reach", F.row_number().over(frequency_window).cast("long"))
            .filter(self._union * F.col("reach") >= self._common * F.col("size"))
            .drop("count")
        )
