"""Near-duplicate detection using MinHash, a Chosen Path join, exact verification and connected components."""

from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull

from tillroll.llm.chosen_paths import Forest, find_candidate_groups
from tillroll.llm.components import connected_components
from tillroll.llm.exact_links import verify_candidate_links
from tillroll.llm.expressions import sanitize_text
from tillroll.llm.scratch import scratch_tables
from tillroll.llm.shingles import ShingleSimilarity, minwise_tokens, token_signs
from tillroll.llm.tasks import Batches, map_batches, rebatch_by_text_size
from tillroll.llm.words import SLICE_BYTES
from tillroll.session import checkpoint_to_shared_dir


def find_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    recall: float = 0.9999,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs(doc_id, text)``.

    Text is split on whitespace, ignoring ASCII case. Two documents are linked if the Jaccard similarity of
    their word shingle sets is at least ``threshold``. ``component_id`` is the smallest ID in the connected
    component, and that document is marked ``kept``. Every link is verified against the full shingle sets.
    Pairs exactly at the threshold are found with probability ``recall``, more similar pairs with higher
    probability, and identical sets always.

    A text shorter than ``shingle_words`` produces one shingle. Null and blank texts produce none and are never
    linked. Rows with a null ID are not linked either; they are kept with a null component. Rows with the same
    ID are treated as copies of one document and share its component; if their texts differ, the maximum text
    is compared. Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    similarity = ShingleSimilarity(shingle_words, threshold)
    forest = Forest.for_recall(threshold, recall)
    texts = docs.select("doc_id", sanitize_text().alias("text"))

    with scratch_tables(docs.sparkSession) as scratch:
        sketches = scratch.store(_compute_sketches(texts, similarity))
        # Deduplicate identical shingle sets so that only the smallest ID for each enters the similarity join.
        unique_docs = scratch.store(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("fingerprint", "n_shingles", "tokens", "signs")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        canonical_ids = unique_docs.filter("copies > 1").select(
            "fingerprint", col("doc_id").alias("other_id")
        )
        identical_links = (
            sketches.join(canonical_ids, "fingerprint")
            .select("doc_id", "other_id")
            .dropna()
        )

        small_groups, large_groups = find_candidate_groups(
            unique_docs.select("doc_id", "tokens", "signs"), forest, scratch
        )
        candidates = unique_docs.join(
            small_groups.union(large_groups), "doc_id", "semi"
        ).select("doc_id", "n_shingles")
        deduplicated = (
            candidates.join(texts, "doc_id")
            .groupBy("doc_id")
            .agg(F.max("n_shingles"), F.max("text"))
        )
        candidate_texts = scratch.store(
            deduplicated.toDF("doc_id", "n_shingles", "text")
        )
        verified_links = verify_candidate_links(
            small_groups, large_groups, candidate_texts, similarity, scratch
        )

        components = connected_components(
            verified_links.unionByName(identical_links), scratch
        )
        return checkpoint_to_shared_dir(
            sketches.join(components, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                isnull("component_id").alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs`` that ``find_duplicate_clusters`` marks as kept, preserving all columns."""
    duplicates = (
        find_duplicate_clusters(docs, **options).filter(~col("kept")).select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _compute_sketches(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    def sketch_partition(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            shingle_sets = similarity.shingle_sets(batch["text"].to_pylist())
            sizes = list(map(len, shingle_sets))
            fingerprints = list(map(xxhash.xxh3_128_digest, shingle_sets))
            tokens = list(map(minwise_tokens, shingle_sets))
            yield [
                batch["doc_id"],
                sizes,
                fingerprints,
                tokens,
                list(map(token_signs, tokens)),
            ]

    schema = (
        "doc_id long, n_shingles long, fingerprint binary, tokens binary, signs long"
    )
    return map_batches(texts, sketch_partition, schema)
