"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification on full shingle sets, and union-find.

Documents that share an LSH bucket are candidates, but candidate pairs are never materialised. Candidates are instead
assigned to comparison groups of bounded size, each of which emits at most one edge per document:

1. Identical shingle sets are linked up front and deduplicated to one representative.
2. Each candidate is compared with the others assigned to its hub, the best connected document in any of its buckets.
   An oversized group is split, with the hub replicated to every split. This resolves a duplicate cluster of any size
   in linear work.
3. A bucket is unresolved if it still spans several components and several comparison groups. For each hub, documents
   outside the largest component are then compared with all members of unresolved buckets, so that no candidate pair
   is missed.

A Bloom filter prunes non-candidate texts and singleton buckets before the joins.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.bloom import split_by_presence
from reelwise.llm.components import connected_components
from reelwise.llm.set_links import linked_labels
from reelwise.llm.superminhash import ShingleSets, band_keys, compute_signatures
from reelwise.llm.tasks import list_column, map_texts, slices, struct_column
from reelwise.operators.skew import (
    HotKeys,
    bucket,
    explode_range,
    grouped_evenly,
    lazy_hot_keys,
    lookup,
)
from reelwise.session import get_shuffle_partitions
from reelwise.sources.workspace import discard, store, temporary_tables

_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
_SLICE_BYTES = 1 << 19
# Per-document overhead added to the text size, which bounds the number of very short documents in a comparison group.
_ROW_BYTES = 512
# Small comparison groups share a task. With this many tasks per full group's worth of bytes, large ones rarely do.
_TASKS_PER_COMPARISON_GROUP = 2


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hashes.
    The number of bands, each of ``band_rows`` rows, keeps the false negative rate for a pair exactly at the
    threshold below ``miss_rate``. A comparison group holds about ``meeting_bytes`` of text, or twice that in the
    last step.

    Documents need an integer ``doc_id`` and a ``text``. A text of fewer than ``shingle_words`` words is one shingle.
    Rows with a null id, a null text or no words are never linked. Rows that share an id are treated as one document,
    linked through any of its texts.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-5
    meeting_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"These settings are out of range: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` flag."""
        sketches = self._sketches(docs)
        parents = self._components(docs, sketches).withColumnRenamed("node", "doc_id")
        return lookup(sketches, parents, ["doc_id"]).select(
            "doc_id",
            "n_shingles",
            F.coalesce("parent", "doc_id").alias("component_id"),
            F.col("parent").isNull().alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest id in each cluster, unchanged, breaking ties by smallest text."""
        with temporary_tables() as retain:
            id_counts = (
                self.groups(docs)
                .dropna(subset="doc_id")
                .groupBy("doc_id", "kept")
                .count()
            )
            duplicates = retain(
                store(
                    id_counts.filter("not kept or count > 1").select("doc_id", "kept"),
                    "duplicates",
                )
            )
        rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
        possible_duplicates, non_duplicates = split_by_presence(
            rows, duplicates, "doc_id"
        )
        flagged = lookup(possible_duplicates, duplicates, ["doc_id"])
        deduped = non_duplicates.union(flagged.filter("kept is null").drop("kept"))
        if not duplicates.filter("kept").isEmpty():
            deduped = deduped.union(
                flagged.filter("kept")
                .groupBy("doc_id")
                .agg(F.min_by("row", F.struct("row.text")))
            )
        return deduped.select("row.*")

    def _sketches(self, docs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words
        bands = self.bands
        band_rows = self.band_rows

        def compute_sketches(texts: pa.Array) -> pa.Array:
            sets = ShingleSets.of(texts, shingle_words)
            keys = band_keys(compute_signatures(sets, bands * band_rows), band_rows)
            non_empty = sets.sizes > 0
            return struct_column(
                n_shingles=sets.sizes,
                fingerprint=pa.array(sets.fingerprints(), pa.binary(), mask=~non_empty),
                buckets=list_column(keys[non_empty].ravel(), non_empty * bands),
            )

        size_bytes = F.octet_length("text").cast("bigint") + _ROW_BYTES
        sketch = map_texts(
            F.col("text"), compute_sketches, _SKETCH_SCHEMA, _SLICE_BYTES
        )
        rows = docs.select(
            F.col("doc_id").cast("bigint"),
            size_bytes.alias("bytes"),
            sketch.alias("sketch"),
        )
        return store(rows.select("doc_id", "bytes", "sketch.*"), "sketches")

    def _components(self, docs: DataFrame, sketches: DataFrame) -> DataFrame:
        with temporary_tables() as retain:
            distinct_sketches, duplicate_edges = _deduplicate_sets(sketches)
            candidates, hot_keys = _find_candidates(distinct_sketches)
            discard(distinct_sketches)
            assignments = self._seats(candidates, hot_keys)
            texts = docs.select(
                F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
            ).dropna()
            task_texts, num_tasks = self._invited(
                _assign_comparison_groups(assignments), texts
            )
            task_texts = store(task_texts.distinct(), "candidate-texts")
            parents = connected_components(
                self._links(task_texts, num_tasks).union(duplicate_edges)
            )
            unresolved = _unresolved_bucket_members(assignments, parents, hot_keys)
            if not unresolved.isEmpty():
                edges = self._links(
                    *self._invited(
                        self._last_meetings(unresolved),
                        task_texts.select(*texts.columns),
                    )
                )
                parents = connected_components(parents.union(edges))
            return retain(parents)

    def _parts(self, size_bytes: Column) -> Column:
        return F.ceil(size_bytes / self.meeting_bytes).cast("int")

    def _seats(self, candidates: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Assign each candidate a ``hub`` and a comparison group (``meeting``), one of that hub's ``parts`` splits."""
        with temporary_tables() as retain:
            members = candidates.withColumn("bucket", F.explode("buckets"))
            hubs = members.groupBy("bucket").agg(
                F.max(F.struct("reach", "doc_id", "bytes")).alias("hub")
            )
            by_doc = lookup(
                members, store(hubs, "bucket-hubs"), ["bucket"], "inner", hot_keys
            ).groupBy("doc_id", "bytes")
            doc_hubs = store(
                by_doc.agg(
                    F.max("hub").alias("hub"), F.collect_list("bucket").alias("buckets")
                ),
                "hubs",
            )
            split_counts = (
                doc_hubs.groupBy("hub")
                .agg(self._parts(F.sum("bytes")).alias("parts"))
                .filter("parts > 1")
            )
            assignments = lookup(
                doc_hubs, store(split_counts, "crowds"), ["hub"]
            ).fillna({"parts": 1})
            group_id = F.xxhash64("hub.doc_id", bucket(F.col("parts"), "doc_id"))
            return retain(store(assignments.withColumn("meeting", group_id), "seats"))

    def _last_meetings(self, unresolved: DataFrame) -> DataFrame:
        """Assign the final groups, pairing each split outside a hub's largest component with all its hub's splits."""
        components = unresolved.groupBy("hub", "label").agg(
            F.sum("bytes").alias("bytes")
        )
        split_counts = components.groupBy("hub").agg(
            F.max(F.struct("bytes", "label"))["label"].alias("main"),
            self._parts(F.max("bytes")).alias("main_parts"),
            self._parts(F.sum("bytes") - F.max("bytes")).alias("loose_parts"),
        )
        n_minor = F.col("loose_parts")
        n_main = F.col("main_parts")
        in_main = F.col("label") == F.col("main")
        split = F.when(in_main, n_minor + bucket(n_main, "doc_id")).otherwise(
            bucket(n_minor, "doc_id")
        )
        other_split = explode_range(
            F.when(in_main, n_minor).otherwise(n_minor + n_main)
        )
        paired = lookup(
            unresolved, store(split_counts, "crowds"), ["hub"], "inner"
        ).withColumn("other", other_split)
        return paired.withColumn(
            "meeting",
            F.xxhash64("hub", F.least(split, "other"), F.greatest(split, "other")),
        )

    def _invited(
        self, assignments: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the assigned documents' texts with their ``label`` and target ``tasks``, and the number of tasks."""
        num_full_groups = (
            assignments.agg(F.sum("bytes")).first()[0] or 0
        ) // self.meeting_bytes
        num_tasks = max(
            _TASKS_PER_COMPARISON_GROUP * num_full_groups,
            get_shuffle_partitions(texts.sparkSession),
        )
        task_ids = F.collect_set(F.pmod("meeting", F.lit(num_tasks))).alias("tasks")
        doc_tasks = store(
            assignments.groupBy("doc_id", "label").agg(task_ids), "invitations"
        )
        return (
            split_by_presence(texts, doc_tasks, "doc_id")[0].join(doc_tasks, "doc_id"),
            num_tasks,
        )

    def _links(self, task_texts: DataFrame, num_tasks: int) -> DataFrame:
        """Shuffle texts to their tasks and link each ``label`` to the smallest connected label within the task."""
        shingle_words = self.shingle_words
        percent = self.percent

        def verify_candidates(group: pa.Table) -> pa.Table:
            batches = slices(
                group["text"], pc.binary_length(group["text"]), _SLICE_BYTES
            )
            sets = ShingleSets.joined(
                [ShingleSets.of(batch, shingle_words) for batch in batches]
            )
            return pa.table(
                linked_labels(group["label"].to_numpy(), sets, percent),
                ["node", "parent"],
            )

        by_task = grouped_evenly(
            task_texts.select("label", "text", F.explode("tasks")),
            F.col("col"),
            num_tasks,
        )
        return by_task.applyInArrow(verify_candidates, "node bigint, parent bigint")


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, keyed by its smallest id, and edges from the other ids to that id."""
    sets = sketches.dropna(subset=["doc_id", "fingerprint"])
    id_aggs = F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    sketch_aggs = F.max("bytes").alias("bytes"), F.first("buckets").alias("buckets")
    distinct = store(
        sets.groupBy("fingerprint").agg(*id_aggs, *sketch_aggs), "distinct-sets"
    )
    canonical = distinct.filter("copies > 1").select(
        "fingerprint", "copies", F.col("doc_id").alias("original")
    )
    canonical = store(canonical, "originals")
    duplicates = lookup(
        sets,
        canonical,
        ["fingerprint"],
        "inner",
        lazy_hot_keys(canonical, ["fingerprint"], "copies"),
    )
    return distinct, duplicates.filter("original < doc_id").select("doc_id", "original")


def _find_candidates(sketches: DataFrame) -> tuple[DataFrame, HotKeys]:
    """Return candidates with their shared ``buckets`` and total bucket size (``reach``), plus the hot bucket keys."""
    members = sketches.select("doc_id", "bytes", F.explode("buckets").alias("bucket"))
    shared = store(
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"),
        "shared-buckets",
    )
    hot_keys = lazy_hot_keys(shared, ["bucket"], "size")
    collisions = lookup(
        split_by_presence(members, shared, "bucket")[0],
        shared,
        ["bucket"],
        "inner",
        hot_keys,
    )
    aggs = (
        F.max("bytes").alias("bytes"),
        F.sum("size").alias("reach"),
        F.collect_set("bucket").alias("buckets"),
    )
    return store(collisions.groupBy("doc_id").agg(*aggs), "candidates"), hot_keys


def _assign_comparison_groups(assignments: DataFrame) -> DataFrame:
    """Place each candidate in its comparison group and replicate each hub to all of its splits."""
    splits = (
        assignments.select("hub.doc_id", "hub.bytes", "parts")
        .distinct()
        .withColumn("part", explode_range(F.col("parts")))
    )
    hubs = splits.select("doc_id", "bytes", F.xxhash64("doc_id", "part"))
    return (
        assignments.select("doc_id", "bytes", "meeting")
        .union(hubs)
        .withColumn("label", F.col("doc_id"))
    )


def _unresolved_bucket_members(
    assignments: DataFrame, parents: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the members of unresolved buckets, with their component as ``label`` and each bucket's best ``hub``."""
    labelled = assignments.join(parents, F.col("doc_id") == F.col("node"), "left")
    members = labelled.select(
        "*",
        F.coalesce("parent", "doc_id").alias("label"),
        F.explode("buckets").alias("bucket"),
    )
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("meeting") < F.max("meeting")
    )
    bucket_states = members.groupBy("bucket").agg(
        is_unresolved.alias("is_open"), F.max("hub")["doc_id"].alias("hub")
    )
    unresolved_buckets = store(
        bucket_states.filter("is_open").drop("is_open"), "open-buckets"
    )
    unresolved = lookup(
        members.drop("hub"), unresolved_buckets, ["bucket"], "inner", hot_keys
    )
    return store(
        unresolved.select("hub", "doc_id", "label", "bytes").distinct(), "undecided"
    )
