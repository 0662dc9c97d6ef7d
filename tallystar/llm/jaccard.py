"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. Sets with too many shingles found in no other set cannot reach the threshold and are pruned.
3. The remaining sets get pigeonhole signatures (`pigeonhole`) and are partitioned into blocks of
   bounded size that co-locate likely matches. Each block is self-joined using a signature index.
4. Probes are then routed to every block where another component has a matching signature.

Every match is verified by comparing the actual shingles. Pairs already in the same component are
skipped, so a large group of near-duplicates costs about one comparison per member.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallystar.llm.arrays import sizes_to_offsets, chunk_slices
from tallystar.llm.block_index import block_components, block_pairs
from tallystar.llm.corpus import row_key, text_or_empty, configure_arrow_batch_size
from tallystar.llm.pigeonhole import SignatureScheme
from tallystar.llm.shingles import shingle_hashes
from tallystar.operators.components import connected_components
from tallystar.operators.ordered import with_running_totals, sort_into_slices
from tallystar.operators.screening import apply_bloom_filter
from tallystar.sources.workspace import Save, materialize, scratch

SHINGLE_WORDS = 5
THRESHOLD = Fraction(3, 4)

# A task holds one block of text plus as much probe-side text, using about 40x their size in memory.
BLOCK_BYTES = 2 << 20

_ROW_BYTES = 200
_HEADS_PER_FAMILY = 8


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, its component's smallest id.

    Two documents are connected if their sets of `width`-word shingles have a Jaccard similarity of
    at least `threshold`. Set sizes and set equality are computed from 64-bit shingle hashes.

    Text that is null or has no words has no shingles and matches nothing. Rows with a null id are
    excluded. If several rows share an id, one text is selected by hash to represent it. Other
    columns are ignored, and empty input returns no rows.
    """
    with scratch(docs.sparkSession) as save:
        members, block_join = _prepare_block_join(
            docs, width, threshold, block_bytes, save
        )
        grouped = members.join(
            block_join.components().toDF("first", "root"), "first", "left"
        )
        result = grouped.select("doc", "size", coalesce("root", "first"))
        return materialize(result.toDF("doc_id", "n_shingles", "component_id"))


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: Fraction = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    The first result has `low_id`, `high_id` and `similarity`. The second maps each `doc_id` to
    `first_id`, which represents its set in the pairs. Edge cases are handled as in
    `find_near_duplicate_groups`, which is preferable when near-duplicate groups are large.
    """
    with scratch(docs.sparkSession) as save:
        members, block_join = _prepare_block_join(
            docs, width, threshold, block_bytes, save
        )
        membership = members.select("doc", "first").toDF("doc_id", "first_id")
        return materialize(block_join.pairs()), materialize(membership)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: Fraction = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` whose id is null or the smallest in their group, unchanged."""
    groups = find_near_duplicate_groups(docs, width, threshold)
    # Materialize the ids separately so Spark knows their size and can broadcast them when small.
    duplicate_ids = materialize(
        groups.filter("doc_id != component_id").select("doc_id").hint("rebalance")
    )
    wrapped = docs.select(struct("*").alias("row"), "doc_id")
    return wrapped.join(duplicate_ids, "doc_id", "left_anti").select("row.*")


def _prepare_block_join(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int, save: Save
) -> tuple[DataFrame, "_BlockJoin"]:
    configure_arrow_batch_size(docs.sparkSession)
    scheme = SignatureScheme(Fraction(threshold).limit_denominator(10_000))
    texts = docs.filter("doc_id IS NOT NULL").select(
        *row_key(), text_or_empty().alias("text")
    )
    members, candidate_keys = _deduplicate_shingle_sets(texts, width, scheme, save)
    # Without the Bloom filter, every text is shuffled once the keys are too large to broadcast.
    candidates = apply_bloom_filter(texts, candidate_keys.select("doc")).join(
        candidate_keys, ["doc", "variant"]
    )
    sets = _compute_signatures(candidates, width, scheme, save)
    return members, _BlockJoin(sets, width, scheme, block_bytes, save)


def _deduplicate_shingle_sets(
    texts: DataFrame, width: int, scheme: SignatureScheme, save: Save
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set `size` and representative (`first`), and the candidate sets' keys.

    A set cannot match if more than `1 - threshold` of its tokens are unique to it. Checking a
    slightly larger fraction of the hash space prunes most such sets; the rest remain candidates.
    """
    sample_fraction = min(1, (1 - scheme.threshold) * Fraction(4, 3))
    max_sampled_hash = int((2**64 - 1) * sample_fraction) - 2**63

    def profile_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            sets = shingle_hashes(batch["text"], width)
            columns = {
                "size": [len(tokens) for tokens in sets],
                "digest": [xxhash.xxh3_128_digest(tokens) for tokens in sets],
                "counted": _to_list_array(
                    [tokens[tokens <= max_sampled_hash] for tokens in sets]
                ),
            }
            yield pa.record_batch(
                {"doc": batch["doc"], "variant": batch["variant"], **columns}
            )

    schema = "doc long, variant int, size long, digest binary, counted array<long>"
    with scratch(texts.sparkSession) as save_temp:
        profiles = save_temp(texts.mapInArrow(profile_sets, schema))
        min_variant = F.min(struct("variant", "digest", "size")).alias("own")
        documents = save_temp(
            profiles.groupBy("doc").agg(min_variant).select("doc", "own.*")
        )
        representatives = save_temp(
            documents.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("doc").alias("first"))
        )
        joined = documents.join(representatives, "digest", "left").drop("digest")
        members = save(joined.withColumn("first", coalesce("first", "doc")))
        distinct_sets = members.filter("doc = first AND size > 0").select(
            "doc", "variant", "size"
        )

        # Use an anti-join: duplicates are usually few enough to broadcast, unlike the rows to keep.
        keys = profiles.filter("size > 0").select("doc", "variant")
        duplicate_keys = save_temp(keys.join(distinct_sets, keys.columns, "left_anti"))
        distinct_profiles = profiles.join(duplicate_keys, keys.columns, "left_anti")
        tokens = distinct_profiles.select("doc", explode("counted").alias("token"))
        # A token is unique to one document if and only if its min and max document ids are equal.
        doc_ranges = tokens.groupBy("token").agg(
            F.min("doc").alias("doc"), F.max("doc").alias("last")
        )
        unique_counts = doc_ranges.filter("doc = last").groupBy("doc").count()
        max_overlap = col("size") - zeroifnull("count")
        candidates = distinct_sets.join(unique_counts, "doc", "left").filter(
            scheme.similar(max_overlap, col("size"), max_overlap)
        )
        return members, save(candidates.select("doc", "variant"))


def _compute_signatures(
    candidates: DataFrame, width: int, scheme: SignatureScheme, save: Save
) -> DataFrame:
    """Return the candidate sets that can still match, with `postings`, `probes` and `family`.

    `family` is the blocking key: the most common minimum document id among a set's shared tokens.
    """
    token_columns = ["token", "sets", "first"]

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield batch.append_column(
                "tokens", _to_list_array(shingle_hashes(batch["text"], width))
            )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            blocking_keys, postings, probes = [], [], []
            for size, *token_fields in zip(
                batch["size"].to_pylist(), *batch.select(token_columns).columns
            ):
                tokens, frequencies, min_doc_ids = (
                    field.values.to_numpy() for field in token_fields
                )
                doc_ids, counts = np.unique(min_doc_ids, return_counts=True)
                blocking_keys.append(doc_ids[counts.argmax()])
                postings.append(scheme.postings(size, tokens.view(np.uint64)))
                probes.append(scheme.probes(size, tokens.view(np.uint64), frequencies))
            result = batch.drop_columns(token_columns).append_column(
                "family", pa.array(blocking_keys)
            )
            result = result.append_column("postings", _to_list_array(postings))
            yield result.append_column("probes", _to_list_array(probes))

    with scratch(candidates.sparkSession) as save_temp:
        deduplicated = candidates.dropDuplicates(["doc", "variant"]).select(
            "doc", "text"
        )
        texts = save_temp(
            deduplicated.mapInArrow(
                tokenize, "doc long, text string, tokens array<long>"
            )
        )
        doc_tokens = texts.select("doc", explode("tokens").alias("token"))
        token_stats = doc_tokens.groupBy("token").agg(
            count("*").alias("sets"), F.min("doc").alias("first")
        )
        shared_tokens = doc_tokens.join(
            save_temp(token_stats.filter("sets > 1")), "token"
        )
        token_lists = shared_tokens.groupBy("doc").agg(
            collect_list(struct(*token_stats.columns)).alias("tokens")
        )
        with_size = texts.select(
            "doc", "text", F.size("tokens").cast("long").alias("size")
        )
        row_bytes = octet_length("text").cast("long") + _ROW_BYTES
        with_stats = with_size.join(token_lists, "doc").withColumns(
            {"shared": F.size("tokens").cast("long"), "weight": row_bytes}
        )
        eligible = with_stats.filter(
            scheme.similar(col("shared"), col("size"), col("shared"))
        )
        schema = (
            "doc long, text string, size long, shared long, weight long, "
            "family long, postings array<long>, probes array<long>"
        )
        # Materialize flat lists first so Python workers and the joins do not compete for memory.
        flattened = eligible.select(
            "*", *(f"tokens.{name}" for name in token_columns)
        ).drop("tokens")
        return save(save_temp(flattened).mapInArrow(add_signatures, schema))


class _BlockJoin:
    """Joins probes to postings in tasks of bounded size.

    An assignment places a set in one sub-partition (`shift`) of a `block`, on the build side
    (`indexed`), the probe side (`probing`), or both.
    """

    def __init__(
        self,
        sets: DataFrame,
        width: int,
        scheme: SignatureScheme,
        block_bytes: int,
        save: Save,
    ):
        self.sets = sets
        self.width = width
        self.scheme = scheme
        self.block_bytes, self.save = block_bytes, save
        self.alone = sets.select(
            "doc", "family", "weight", col("doc").alias("component")
        )

    def components(self) -> DataFrame:
        """Return each set's `doc` and connected `component`."""
        initial_components = self._merged(self.alone, self._family_seats(self.alone))
        return self._merged(
            initial_components, self._visitor_seats(initial_components)
        ).select("doc", "component")

    def pairs(self) -> DataFrame:
        """Return all matching pairs with their similarity."""
        schema = "low_id long, high_id long, similarity double"
        return self._per_shift(
            self._visitor_seats(self.alone), block_pairs, schema
        ).distinct()

    def _merged(self, members: DataFrame, assignments: DataFrame) -> DataFrame:
        roots = connected_components(self._links(assignments)).toDF("component", "root")
        joined = members.join(roots, "component", "left")
        return self.save(
            joined.withColumn("component", coalesce("root", "component")).drop("root")
        )

    def _blocks(self, members: DataFrame, *order: Column | str) -> DataFrame:
        totals = with_running_totals(
            sort_into_slices(members, order), filled=col("weight")
        )
        block = floor((col("filled") - col("weight")) / self.block_bytes).alias("block")
        return self.save(totals.select(*members.columns, block))

    def _family_seats(self, members: DataFrame) -> DataFrame:
        """Assign sets to blocks; replicate each family's representatives to connect its blocks."""
        primary_blocks = self._blocks(members, "family", xxhash64("doc"))
        uniqueness = struct(col("size") / col("shared"), "doc")
        salted_groups = self.sets.groupBy(
            "family", pmod(xxhash64("doc"), lit(_HEADS_PER_FAMILY))
        )
        representatives = salted_groups.agg(min_by("doc", uniqueness).alias("doc"))
        replicas = (
            primary_blocks.select("family", "block")
            .distinct()
            .join(representatives, "family")
        )
        assignments = (
            primary_blocks.select("doc", "block")
            .union(replicas.select("doc", "block"))
            .distinct()
        )
        return _assign_block_roles(
            assignments.withColumn("component", col("doc")), lit(0), True, True
        )

    def _visitor_seats(self, members: DataFrame) -> DataFrame:
        """Salt each block's probe side to bound task size and replicate its build side per salt."""
        primary_blocks = self._blocks(members, "family", "component", "doc")
        probe_targets = self.save(
            self._visits(self.sets.drop("weight").join(primary_blocks, "doc"))
        )
        num_salts = ceil(F.sum("weight") / self.block_bytes).alias("shifts")
        salt_counts = self.save(probe_targets.groupBy("block").agg(num_salts))
        all_salts = explode(sequence(lit(0), col("shifts") - 1))
        salt = pmod(xxhash64("doc"), col("shifts"))
        build_side = _assign_block_roles(
            primary_blocks.join(salt_counts, "block"), all_salts, True, False
        )
        return build_side.union(
            _assign_block_roles(
                probe_targets.join(salt_counts, "block"), salt, False, True
            )
        )

    def _visits(self, blocked_sets: DataFrame) -> DataFrame:
        """Map each set to the blocks where one of its probes matches a set in another component."""
        probe_columns = "doc", "component", "size", "shared", "weight"
        probes = blocked_sets.select(
            *probe_columns, explode("probes").alias("signature")
        )
        postings = blocked_sets.select(
            "doc", "component", explode("postings").alias("signature")
        )
        probe_signatures = self.save(
            probes.groupBy("signature").agg(
                _single_value_or_null("component").alias("asker")
            )
        )
        matched_postings = postings.join(probe_signatures, "signature").filter(
            "NOT asker <=> component"
        )
        signature_index = (
            matched_postings.join(
                blocked_sets.select("doc", "size", "shared", "block"), "doc"
            )
            .groupBy("signature", "block")
            .agg(
                _single_value_or_null("component").alias("holder"),
                F.min("size").alias("least_size"),
                F.max("shared").alias("most_shared"),
            )
        )
        max_overlap = least("shared", "most_shared")
        can_match = self.scheme.similar(max_overlap, col("size"), col("least_size"))
        is_cross_component = ~col("holder").eqNullSafe(col("component"))
        candidates = probes.join(self.save(signature_index), "signature").filter(
            is_cross_component & can_match
        )
        return (
            candidates.filter("least_size <= size")
            .select("doc", "component", "weight", "block")
            .distinct()
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        return self._per_shift(assignments, block_components, "high long, low long")

    def _per_shift(
        self, assignments: DataFrame, join_func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        width, scheme = self.width, self.scheme
        groups = assignments.join(self.sets.drop("family", "weight"), "doc").groupBy(
            "block", "shift"
        )
        return groups.applyInArrow(
            lambda table: join_func(table, width, scheme), schema
        )


def _single_value_or_null(column: str) -> Column:
    """Return the group's only distinct value, or null if it has several."""
    return when(F.min(column) == F.max(column), F.min(column))


def _assign_block_roles(
    members: DataFrame, salt: Column, indexed: bool, probing: bool
) -> DataFrame:
    roles = lit(indexed).alias("indexed"), lit(probing).alias("probing")
    return members.select("doc", "component", "block", salt.alias("shift"), *roles)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"]))


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = sizes_to_offsets([len(array) for array in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
