"""Detect benchmark contamination in documents, using only built-in Spark functions.

1. Select each item's *anchors*: its highest-weighted shingles, whose total weight exceeds what a
   match may be missing. Every match thus contains an anchor verbatim, even if edited or truncated.
2. Compute a SimHash for every shingle-sized sliding window in each document, with a one-word stride.
3. Look up the windows with multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with
   Multi-Index Hashing", 2012), which splits anchor fingerprints into four blocks. Two fingerprints
   within the Hamming radius differ by at most a quarter of it in some block. The index holds every
   such block variant, so there are no false negatives.
4. Verify item-length passages around each anchor exactly against the item's weighted shingles.

The corpus is scanned but never shuffled. The index is broadcast in shards sized by row count, and
each shard requires one scan of the corpus.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.documents import document_key, text_or_empty, exclude_documents
from tickerloom.llm.window_hashes import window_fingerprints
from tickerloom.operators.reshape import union_all
from tickerloom.operators.skew import join_skewed, repartition_for_parallelism
from tickerloom.sources.scratch import materialize

_SIMILARITY_DIGITS = 9
_BLOCKS, _BLOCK_BITS = 4, 16
_MATCH_COLUMNS = """
    document struct<doc_id: long, text_hash: long>, item_id long, start int, similarity double
"""


@dataclass(frozen=True)
class ContaminationDetector:
    """Detect exact and near-duplicate copies of benchmark items in a corpus.

    Words are lowercased runs of letters, combining marks and digits. A passage's similarity is the
    fraction of the item's shingle weight it contains, weighted by inverse item frequency. Windows
    within Hamming distance ``radius`` of an anchor are compared with it; the radius does not affect
    recall. At most about ``max_index_rows`` index entries of 50 bytes are broadcast at a time.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    max_index_rows: int = 2_000_000

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best-matching passage for each document and benchmark item that match.

        ``benchmark`` must have ``item_id`` and ``text``. The result has ``document``, ``item_id``,
        ``similarity`` and the word offset ``start``.

        Null texts, empty texts and items shorter than a shingle never match. Duplicate rows count
        once, and several texts may share an ``item_id``. Ties go to the first passage that is
        aligned with the item or begins with one of its shingles.
        """
        texts = benchmark.select(
            F.col("item_id").cast("long"), tokenize_words("text")
        ).distinct()
        texts = texts.filter(F.size("words") >= self.shingle_words)
        items = materialize(texts.withColumn("item", F.xxhash64("item_id", "words")))
        if items.isEmpty():
            return docs.sparkSession.createDataFrame([], _MATCH_COLUMNS).limit(0)

        corpus = repartition_for_parallelism(docs).select(
            document_key(), tokenize_words("text")
        )
        shingles = self._weighted_shingles(items)
        verified = self._verified(
            self._candidates(corpus, self._anchors(shingles)), shingles
        )
        best_start = F.min(F.struct(-F.col("similarity"), "start"))["start"].alias(
            "start"
        )
        by_item = verified.groupBy("document", "item_id")
        return by_item.agg(best_start, F.max("similarity").alias("similarity"))

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each row."""
        best_match = F.min(
            F.struct(-F.col("similarity"), "item_id", "start", "similarity")
        )
        by_document = self.matches(docs, benchmark).groupBy("document")
        summary = by_document.agg(
            F.count("*").alias("n_items"), best_match.alias("closest")
        )
        joined = docs.select(document_key()).join(summary, "document", "left")
        return joined.select(
            "document.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "closest.item_id",
            F.col("closest.start").alias("first_word"),
            "closest.similarity",
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
        contaminated_keys = self.matches(docs, benchmark).select("document")
        return exclude_documents(docs, materialize(contaminated_keys))

    def within_radius(self, windows: DataFrame, targets: DataFrame) -> DataFrame:
        """Join each ``fingerprint`` once to each same-``size`` ``target`` within the radius.

        ``targets`` is broadcast with all its block variants, so the caller must bound its size.
        """
        index = (
            targets.withColumn("block", F.explode(F.lit(list(range(_BLOCKS)))))
            .withColumn("flip", F.explode(F.lit(self._block_flips)))
            .withColumn("key", _block_key("target", "block").bitwiseXOR(F.col("flip")))
        )
        keys = F.array(*[_block_key("fingerprint", block) for block in range(_BLOCKS)])
        probes = windows.withColumn("key", F.explode(keys))
        hits = probes.join(F.broadcast(index.drop("size", "flip")), "key")
        block_matches = [
            F.bit_count(_extract_bit_block("fingerprint ^ target", block))
            <= self.radius // _BLOCKS
            for block in range(_BLOCKS)
        ]
        first_match = F.coalesce(
            *[F.when(cond, block) for block, cond in enumerate(block_matches)]
        )
        in_radius = F.bit_count(F.expr("fingerprint ^ target")) <= self.radius
        return hits.filter(in_radius & (first_match == F.col("block"))).drop(
            "key", "block"
        )

    @property
    def _block_flips(self) -> list[int]:
        return [
            sum(1 << bit for bit in bits)
            for count in range(self.radius // _BLOCKS + 1)
            for bits in itertools.combinations(range(_BLOCK_BITS), count)
        ]

    def _weighted_shingles(self, items: DataFrame) -> DataFrame:
        """Return each item's distinct shingles with their ``weight`` and first ``offset``.

        Inverse item frequency keeps a prompt shared by many items from counting as contamination.
        """
        exploded = F.posexplode(self._shingles()).alias("offset", "shingle")
        postings = items.select(
            "item", "item_id", F.size("words").alias("n_words"), exploded
        )
        by_shingle = postings.groupBy("item", "item_id", "n_words", "shingle")
        shingles = by_shingle.agg(F.min("offset").alias("offset"))
        freq = F.greatest(F.count_distinct("item_id"), F.lit(1))
        weights = postings.groupBy("shingle").agg(
            F.log1p(items.count() / freq).alias("weight")
        )
        return materialize(join_skewed(shingles, weights, ["shingle"]))

    def _anchors(self, shingles: DataFrame) -> DataFrame:
        """Prefix-filter each item to the fewest shingles such that any match must contain one."""
        item_window = Window.partitionBy("item")
        ranked_window = item_window.orderBy(F.desc("weight"), "offset")
        prefix_weight = F.sum("weight").over(ranked_window) - F.col("weight")
        ranked = shingles.withColumn(
            "heavier", prefix_weight / F.sum("weight").over(item_window)
        )
        max_missing_fraction = 1 - self.min_similarity + 10**-_SIMILARITY_DIGITS
        anchors = ranked.filter(F.col("heavier") <= max_missing_fraction)
        return anchors.select("item", "n_words", "offset", "shingle")

    def _candidates(self, corpus: DataFrame, anchors: DataFrame) -> DataFrame:
        """Return the context around each occurrence of an anchor in the corpus."""
        odd_size = self.shingle_words - 1 + self.shingle_words % 2
        targets = _fingerprint_anchor_windows(anchors, odd_size)
        n_index_rows = targets.count() * _BLOCKS * len(self._block_flips)
        n_shards = math.ceil(n_index_rows / self.max_index_rows)
        windows = window_fingerprints(corpus, [odd_size], 1)
        shingle = F.concat_ws(
            " ", F.slice("words", F.col("start") + 1, self.shingle_words)
        )
        candidates = []
        for shard in range(n_shards):
            shard_targets = targets.filter(
                F.pmod(F.xxhash64("item", "offset"), n_shards) == shard
            )
            hits = self.within_radius(windows, shard_targets).filter(
                shingle == F.col("shingle")
            )
            candidates.append(materialize(_extract_hit_context(hits).distinct()))
        return union_all(candidates)

    def _verified(self, candidates: DataFrame, shingles: DataFrame) -> DataFrame:
        """Return ``start`` and ``similarity`` for candidate passages that meet ``min_similarity``.

        Shifting a passage forward to its first matching shingle never lowers its similarity, so
        the best score is found among the passages that begin with one of the item's shingles.
        """
        entries = F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
            "entries"
        )
        by_item = shingles.groupBy("item", "item_id", "n_words")
        items = materialize(by_item.agg(entries, F.sum("weight").alias("total_weight")))
        item_shingles = items.withColumn("own", F.col("entries.shingle"))
        joined = join_skewed(
            repartition_for_parallelism(candidates), item_shingles, ["item"]
        )

        # Encode each shingle as its 1-based index in the item's shingles, or 0 if absent.
        shingle_ids = F.transform(
            self._shingles(), lambda x: F.array_position("own", x).cast("int")
        )
        encoded = joined.withColumns(
            {"numbers": shingle_ids, "weights": F.col("entries.weight")}
        )
        offsets = F.array_compact(F.transform("numbers", lambda x, i: F.when(x > 0, i)))
        passages = encoded.withColumn(
            "at", F.explode(F.array_union(offsets, F.array("lined_up")))
        )

        passage = F.slice(
            "numbers", F.col("at") + 1, F.col("n_words") - self.shingle_words + 1
        )
        missing = F.array_except(F.sequence(F.lit(1), F.size("weights")), passage)
        penalty = F.aggregate(
            missing, F.lit(0.0), lambda acc, x: acc + F.get("weights", x - 1)
        )
        similarity = F.round(1 - penalty / F.col("total_weight"), _SIMILARITY_DIGITS)
        start = (F.col("first") + F.col("at")).alias("start")
        scored = passages.select(
            "document", "item_id", start, similarity.alias("similarity")
        )
        return scored.filter(F.col("similarity") >= self.min_similarity)

    def _shingles(self) -> Column:
        """Build shingles from ``words``. Too few words yield one short shingle that cannot match."""
        width = self.shingle_words
        starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice("words", start, width))
        )


def tokenize_words(column: str) -> Column:
    words = F.regexp_extract_all(
        F.lower(text_or_empty(column)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return words.alias("words")


def add_line_dedup_variants(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add the variants of each item that can survive line deduplication: first line, last or both.

    A frequently quoted item's inner lines are removed as duplicates, while its outer lines survive
    because they adjoin each document's own text. An outer line is also removed if enough quotes
    begin or end at a line break.
    """
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    lines = F.split("text", "\n")
    first = F.element_at(lines, 1)
    last = F.element_at(lines, -1)
    both = F.when(F.size(lines) > 2, F.concat_ws("\n", first, last))
    variant_text = F.explode(F.array_compact(F.array(first, last, both))).alias("text")
    variants = items.filter(F.size(lines) > 1).select("item_id", variant_text)
    return items.union(variants.filter(F.size(tokenize_words("text")) >= min_words))


def _fingerprint_anchor_windows(anchors: DataFrame, size: int) -> DataFrame:
    """Add a ``target`` column with the fingerprint of each anchor's first window."""
    windows = window_fingerprints(
        anchors.withColumn("words", F.split("shingle", " ")), [size], 1
    )
    first = windows.filter(F.col("start") == 0)
    return materialize(
        first.select(*anchors.columns, "size", F.col("fingerprint").alias("target"))
    )


def _extract_hit_context(hits: DataFrame) -> DataFrame:
    """Extract the ``words``, from offset ``first``, spanning all item-length passages around a hit.

    The context is centered on the passage aligned with the item (``lined_up``), so hits from the
    same quote produce identical rows.
    """
    item_length = F.col("n_words")
    aligned_start = F.greatest(F.col("start") - F.col("offset"), F.lit(0))
    context_start = F.greatest(aligned_start - item_length, F.lit(0))
    return hits.select(
        "document",
        "item",
        context_start.alias("first"),
        (aligned_start - context_start).alias("lined_up"),
        F.slice("words", context_start + 1, 3 * item_length).alias("words"),
    )


def _extract_bit_block(bits: str, block: int | str) -> Column:
    return F.expr(f"shiftright({bits}, {_BLOCK_BITS} * {block}) & {2**_BLOCK_BITS - 1}")


def _block_key(fingerprint: str, block: int | str) -> Column:
    table_id = F.expr(f"size * {_BLOCKS} + {block}")
    return table_id * 2**_BLOCK_BITS + _extract_bit_block(fingerprint, block)
