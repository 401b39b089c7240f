"""Detect benchmark passages in documents by approximate string matching.

A text within ``k`` edits of a passage of ``m`` characters shares at least ``m - q + 1 - k * q`` of its q-grams,
and all of those lie on ``k + 1`` neighbouring diagonals (Rasmussen, Stoye and Myers, "Efficient q-Gram Filters
for Finding All Epsilon-Matches over a Given Length", 2006). Each item is therefore indexed once, shared q-grams are
counted in a sliding window over overlapping bands of diagonals, and only passages that reach the threshold in a band
are kept. A single shared phrase can pass that filter, so a second filter recounts each region of a band with q-grams
of half the length, whose threshold is far higher. The remaining candidates are verified by alignment. Neither filter
produces false negatives.

The benchmark index is built once and shipped to the executors, so the documents are not shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marketloop.llm.arrays import (
    to_code_points,
    hash_char_ngrams,
    lengths_to_offsets,
    find_run_boundaries,
    rechunk_by_size,
    expand_spans,
)
from marketloop.llm.steps import (
    apply_arrow_udf,
    materialize_with_metrics,
    stored,
    sanitize_text,
)

MATCHES = "array<struct<item_id: long, start: int, chars: int, edits: int>>"

CHUNK_BYTES = 1 << 20
HITS_PER_PASS = 1 << 20
OPENINGS_PER_PASS = 4096
BANDS_PER_PASS = 2048
ROWS_PER_PRUNING = 16

# The second filter processes a band's passages together if they start in the same region of this many characters.
REGION_CHARS = 64

# Longer runs of one character, such as horizontal rules, are not evidence of a match and are truncated to this length.
RUN_CHARS = 8
LONG_RUN = re.compile(rf"((.)\2{{{RUN_CHARS - 1}}})\2+")

# Thai, Lao, Japanese and Chinese are written without spaces, so each of their characters counts as a word.
LETTER = r"[^\W\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]"
INSIDE_WORD = re.compile(rf"(?<={LETTER}){LETTER}")


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    edit_percent: int = 10,
    gram_chars: int = 8,
    passage_chars: int = 100,
    quote_chars: int = 59,
    word_chars: int = 10,
    index_chars: int = 16_000_000,
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id``, ``start``, ``chars`` and minimum ``edits`` of matched passages.

    Texts are compared after :func:`normalise_text`; ``start`` is the passage's offset in the normalised item. An
    item's passages are its equal-sized segments and every sliding window of ``passage_chars`` or ``quote_chars``
    characters (see :func:`passage_spans`). A passage matches if its edit distance to some substring of the text is at
    most ``edit_percent`` of its length; items too short to retain a q-gram of ``gram_chars`` after that many edits are
    indexed with shorter q-grams. Overlapping matches are reduced to a small set that covers the quoted text.
    Items shorter than ``word_chars`` would occur inside other words by chance, so they need an exact whole-word match.
    An index takes about 15 bytes per character; a benchmark over ``index_chars`` is searched in shards of that size.

    Null and empty texts have no matches, an empty benchmark matches nothing, and empty input gives empty output. Each
    text is held in memory by one task, at about 30 bytes per character. Duplicate documents are preserved, duplicate
    items count once, and ids may be null. Other columns pass through; an existing ``matches`` column is overwritten.
    """
    if not 0 <= edit_percent < 100 or min(gram_chars, passage_chars, quote_chars) < 1:
        raise ValueError("edit_percent must be from 0 to 99, and all lengths positive")
    normalised = benchmark.select(
        col("item_id").cast("long"),
        apply_arrow_udf(_normalise_batches, "string", sanitize_text()).alias("text"),
    )
    items, metrics = materialize_with_metrics(
        normalised.distinct(), chars=F.sum(F.length("text"))
    )
    num_shards = -(-(metrics["chars"] or 0) // index_chars)
    span_fn = partial(
        passage_spans, passage_chars=passage_chars, quote_chars=quote_chars
    )

    def search_shard(shard: int) -> Column:
        shard_items = (
            items.filter("text <> ''")
            .filter(pmod(xxhash64(*items.columns), lit(num_shards)) == shard)
            .toArrow()
        )
        indexes = _build_passage_indexes(shard_items, gram_chars, edit_percent, span_fn)
        return apply_arrow_udf(
            partial(_search_batches, indexes, word_chars), MATCHES, sanitize_text()
        )

    if num_shards <= 1:
        return docs.withColumn(
            "matches",
            sort_array(search_shard(0)) if num_shards else F.array().cast(MATCHES),
        )
    digest = sha2(docs["text"], 256)
    shard_matches = (
        docs.select(digest, explode(search_shard(shard))).toDF("digest", "match")
        for shard in range(num_shards)
    )
    by_digest = reduce(DataFrame.union, map(stored, shard_matches)).groupBy("digest")
    matches = stored(by_digest.agg(sort_array(collect_set("match")).alias("matches")))
    joined = (
        docs.drop("matches")
        .join(matches, digest == matches["digest"], "left")
        .drop(matches["digest"])
    )
    return joined.withColumn("matches", coalesce("matches", F.array().cast(MATCHES)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows for which :func:`match_benchmark` finds no match, with their columns unchanged."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    return (
        match_benchmark(wrapped, benchmark, **options)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def matched_chars(matches: Column | str = "matches") -> Column:
    """Count the benchmark characters covered by the matches. Characters in overlapping passages count once."""

    def add_match(acc: Column, match: Column) -> Column:
        prev_stop = when(
            acc["item_id"].eqNullSafe(match["item_id"]), acc["stop"]
        ).otherwise(0)
        stop = greatest(prev_stop, match["start"] + match["chars"])
        total = acc["total"] + stop - greatest(prev_stop, match["start"])
        return struct(
            match["item_id"].alias("item_id"), stop.alias("stop"), total.alias("total")
        )

    initial = expr("struct(bigint(NULL) AS item_id, 0 AS stop, 0L AS total)")
    return aggregate(matches, initial, add_match, lambda acc: acc["total"])


def normalise_text(text: str) -> str:
    """Normalise a text for matching: case-fold it, collapse whitespace and truncate long runs of one character."""
    return _normalise_texts([text])[0]


def passage_spans(
    length: int, passage_chars: int, quote_chars: int | None = None
) -> np.ndarray:
    """Return the sorted start and stop offsets of the passages of an item with the given length.

    Equal-sized segments of at least ``passage_chars`` divide up a whole item's edits, wherever those fall.
    Sliding windows of ``passage_chars`` and ``quote_chars`` start at every character and catch partial quotations.
    """
    num_segments = max(length // passage_chars, 1)
    bounds = np.arange(num_segments + 1) * length // num_segments
    keys = [bounds[:-1] << 32 | bounds[1:]]
    for window_chars in filter(None, (passage_chars, quote_chars)):
        starts = np.arange(length - window_chars + 1)
        keys.append(starts << 32 | starts + window_chars)
    return np.column_stack(np.divmod(np.unique(np.concatenate(keys)), 1 << 32)).astype(
        np.int32
    )


class PassageIndex:
    """Inverted index from q-grams to their positions in normalised items. Hash collisions only add candidates.

    ``span_fn`` maps an item's length to its sorted passage spans; without it, each item is a single passage.
    Passage ids are consecutive across all items. Items of the same length share a span table, so the index stores a
    few integers per character but none per passage.
    """

    def __init__(
        self,
        items: list[str],
        gram_chars: int,
        edit_percent: int,
        span_fn: Callable[[int], np.ndarray] | None = None,
    ):
        sizes = np.array(list(map(len, items)))
        unique_sizes, self._kinds = np.unique(sizes, return_inverse=True)
        span_tables = [
            span_fn(size) if span_fn else [(0, size)] for size in unique_sizes.tolist()
        ]
        counts = np.array(list(map(len, span_tables)))
        spans = np.concatenate(span_tables)
        table_starts = lengths_to_offsets(counts)[:-1]
        self._keys = np.repeat(np.arange(len(unique_sizes)), counts) << 32 | spans[:, 0]
        self._lengths, self._numbers = spans[:, 1] - spans[:, 0], lengths_to_offsets(
            counts[self._kinds]
        )
        self._row_shifts = self._numbers[:-1] - table_starts[self._kinds]

        self._gram_chars, self._longest = gram_chars, int(self._lengths.max())
        lengths = np.arange(self._longest + 1)
        self._budgets = np.minimum(
            lengths * edit_percent // 100, lengths // gram_chars - 1
        )
        self._needed = lengths - gram_chars + 1 - self._budgets * gram_chars
        min_hits = np.minimum.reduceat(self._needed[self._lengths], table_starts)
        self._least_needed = np.repeat(
            min_hits.astype(np.min_scalar_type(min_hits.max()))[self._kinds], sizes
        )
        self._stripe = max(int(self._budgets[-1]), 1)
        self._characters = to_code_points("".join(items))
        self._offsets = lengths_to_offsets(sizes)

        positions = expand_spans(self._offsets[:-1], sizes - gram_chars + 1).astype(
            np.int32
        )
        self._bits = min(len(positions).bit_length() + 4, 24)
        slots = hash_char_ngrams(self._characters, gram_chars, self._bits)[positions]
        self._places = positions[np.argsort(slots)]
        self._slot_starts = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._slot_starts) > 0

    def item(self, item_idx: int) -> str:
        """Return the text of the item at the given index."""
        return (
            self._characters[self._offsets[item_idx] : self._offsets[item_idx + 1]]
            .tobytes()
            .decode("utf-32-le")
        )

    def described(
        self, passage_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's item index, start offset within that item and length."""
        item_idx = np.searchsorted(self._numbers, passage_ids, "right") - 1
        rows = passage_ids - self._row_shifts[item_idx]
        return item_idx, self._keys[rows] & 0xFFFFFFFF, self._lengths[rows]

    def find(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each matching (text index, passage id) pair.

        The texts are concatenated and searched together, with enough padding that no band can match in two of them.
        """
        padding = "\n" * (4 * self._stripe + 1)
        code_points = to_code_points(padding + padding.join(texts) + padding)
        text_bounds = (
            lengths_to_offsets([len(padding) + len(text) for text in texts])[1:]
            + len(padding) // 2
        )
        min_edits = {}
        for candidates in self._candidates(code_points):
            passage_ids, _, lengths, _ = candidates
            inexact, ends = self._compared(code_points, *candidates[1:])
            edits = np.zeros(len(passage_ids), np.int64)
            if inexact.any():
                edits[inexact], ends[inexact] = self._aligned(
                    code_points, *candidates[1:, inexact]
                )
            is_match = edits <= self._budgets[lengths]
            pairs = zip(
                np.searchsorted(text_bounds, ends[is_match]).tolist(),
                passage_ids[is_match].tolist(),
            )
            for pair, distance in zip(pairs, edits[is_match].tolist()):
                min_edits[pair] = min(distance, min_edits.get(pair, distance))
        return min_edits

    def _candidates(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of the (passage, band) candidates that pass both q-gram filters. A band is two stripes wide.

        Each candidate is a column: passage id, start in the concatenated items, length, and band start in the text.
        """
        shift = len(self._characters) + self._stripe
        for item_positions, diagonals in self._hits(code_points):
            hit_keys = (diagonals + shift) // self._stripe << 32 | item_positions
            for candidates in self._slid(
                np.sort(np.concatenate([hit_keys, hit_keys - (1 << 32)]))
            ):
                candidates[3] = candidates[3] * self._stripe - shift + candidates[1]
                filtered = candidates[:, self._recounted(code_points, *candidates[1:])]
                filtered = filtered[:, np.argsort(filtered[2], kind="stable")]
                for start in range(0, filtered.shape[1], BANDS_PER_PASS):
                    yield filtered[:, start : start + BANDS_PER_PASS]

    def _slid(self, hit_keys: np.ndarray) -> Iterator[np.ndarray]:
        """Apply the sliding-window q-gram filter, yielding the passage ids, starts, lengths and bands that pass.

        ``hit_keys`` are sorted, packed (band, item position) pairs. Each hit is the first hit of the passages that
        start between the previous hit and itself. Such a passage reaches its threshold of ``n`` hits if the n-th hit,
        counting from that one, is still in the same band and inside the passage.
        """
        positions = hit_keys & 0xFFFFFFFF
        padded = np.append(hit_keys, 1 << 62)
        min_span = (
            padded.take(
                np.arange(len(hit_keys)) + self._least_needed[positions] - 1,
                mode="clip",
            )
            - hit_keys
        )
        first_hits = np.flatnonzero(min_span <= self._longest - self._gram_chars)
        for batch_start in range(0, len(first_hits), OPENINGS_PER_PASS):
            hits = first_hits[batch_start : batch_start + OPENINGS_PER_PASS]
            item_idx = np.searchsorted(self._offsets, positions[hits], "right") - 1
            lookback = np.minimum(
                np.where(hits > 0, hit_keys[hits] - hit_keys[hits - 1], self._longest),
                self._longest,
            )
            span_keys = (
                (self._kinds[item_idx] << 32)
                + positions[hits]
                - self._offsets[item_idx]
            )
            lo, hi = np.searchsorted(
                self._keys, [span_keys - lookback, span_keys], "right"
            )
            rows, (hits, item_idx) = expand_spans(lo, hi - lo), np.repeat(
                [hits, item_idx], hi - lo, axis=1
            )
            starts = self._offsets[item_idx] + (self._keys[rows] & 0xFFFFFFFF)
            lengths = self._lengths[rows]
            max_span = starts + lengths - self._gram_chars - positions[hits]
            has_enough_hits = (
                padded.take(hits + self._needed[lengths] - 1, mode="clip")
                - hit_keys[hits]
                <= max_span
            )
            if has_enough_hits.any():
                passage_ids = rows + self._row_shifts[item_idx]
                yield np.stack(
                    [passage_ids, starts, lengths, hit_keys[hits] >> 32]
                ).compress(has_enough_hits, axis=1)

    def _recounted(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the passages that also share enough half-length q-grams with their band.

        Each region is compared with its band once; a prefix sum then gives the count for every passage in it.
        """
        q = max(self._gram_chars // 2, 1)
        width = 2 * self._stripe
        shifts = diagonals - starts
        bounds = find_run_boundaries(shifts << 32 | starts // REGION_CHARS)
        regions = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        region_starts = starts[bounds[:-1]]
        offsets = starts - region_starts[regions]
        max_stop = int((offsets + lengths).max())
        positions = region_starts[:, None] + np.arange(max_stop + width)

        def hash_grams(source: np.ndarray, indices: np.ndarray) -> np.ndarray:
            hashes = hash_char_ngrams(
                source.take(indices.ravel(), mode="clip"), q, 16
            ).astype(np.uint16)
            return np.pad(hashes, (0, q - 1)).reshape(indices.shape)

        pattern = hash_grams(self._characters, positions[:, :max_stop])
        text = hash_grams(code_points, positions + shifts[bounds[:-1], None])
        is_shared = np.zeros(pattern.shape, bool)
        for diagonal in range(width):
            is_shared |= text[:, diagonal : diagonal + max_stop] == pattern
        prefix_sums = np.pad(is_shared, ((0, 0), (1, 0))).cumsum(1, dtype=np.int32)
        counts = (
            prefix_sums[regions, offsets + lengths - q + 1]
            - prefix_sums[regions, offsets]
        )
        return counts >= lengths - q + 1 - self._budgets[lengths] * q

    def _hits(self, code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the item position and diagonal of every shared q-gram, in batches that overlap by the longest match."""
        slots = hash_char_ngrams(code_points, self._gram_chars, self._bits)
        positions = np.flatnonzero(self._occupied[slots])
        slots = slots[positions].astype(np.intp)
        posting_starts = self._slot_starts[slots]
        counts = self._slot_starts[slots + 1] - posting_starts
        hit_offsets, start = lengths_to_offsets(counts), 0
        while start < len(positions):
            stop = min(
                np.searchsorted(hit_offsets, hit_offsets[start] + HITS_PER_PASS),
                len(positions),
            )
            batch = slice(
                start,
                np.searchsorted(
                    positions, positions[stop - 1] + self._longest + self._stripe
                ),
            )
            item_positions = self._places[
                expand_spans(posting_starts[batch], counts[batch])
            ]
            yield item_positions, np.repeat(
                positions[batch], counts[batch]
            ) - item_positions
            start = stop

    def _compared(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each passage with the text, anchored where its first q-gram occurs in its band.

        Return a mismatch mask and the end offsets in the text. Most passages of a quotation match exactly and need
        no alignment.
        """
        width = 2 * self._stripe
        rows = np.arange(lengths.max())[:, None]
        pattern = self._characters.take(starts + rows, mode="clip")
        text = code_points.take(
            diagonals + np.arange(width + self._gram_chars)[:, None], mode="clip"
        )
        is_anchor = np.all(
            [
                text[row : row + width] == pattern[row]
                for row in range(self._gram_chars)
            ],
            0,
        )
        anchors = diagonals + is_anchor.argmax(0)
        return (
            (code_points.take(anchors + rows, mode="clip") != pattern)
            & (rows < lengths)
        ).any(0), anchors + lengths

    def _aligned(
        self,
        code_points: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance in its band, widened by the edit budget, and its end offset.

        Runs of insertions are propagated in power-of-two steps, which together cover any edit budget.
        Costs never decrease, so an alignment is pruned once it exceeds the largest budget on all diagonals.
        """
        max_edits = int(self._budgets[lengths].max())
        width = 2 * (self._stripe + max_edits)
        band_starts = diagonals - max_edits
        text = code_points.take(
            band_starts + np.arange(lengths.max() + width)[:, None], mode="clip"
        )
        pattern = self._characters.take(
            starts + np.arange(lengths.max())[:, None], mode="clip"
        )
        steps = [1 << power for power in range(max_edits.bit_length())]
        costs, final_costs = np.zeros(
            (2, width, len(starts)), np.min_scalar_type(self._longest + self._stripe)
        )
        final_costs, active = final_costs + max_edits + 1, np.arange(len(starts))
        for row in range(lengths.max()):
            prev_costs, costs = costs, costs + (text[row : row + width] != pattern[row])
            np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
            for step in steps:
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
            finished = np.flatnonzero(lengths[active] == row + 1)
            final_costs[:, active[finished]] = costs[:, finished]
            if (row + 1) % ROWS_PER_PRUNING == 0:
                viable = np.flatnonzero(
                    (costs.min(0) <= max_edits) & (lengths[active] > row + 1)
                )
                if not len(viable):
                    break
                active, costs, text, pattern = (
                    array.take(viable, -1) for array in (active, costs, text, pattern)
                )
        return final_costs.min(0), band_starts + lengths + final_costs.argmin(0)


def _build_passage_indexes(
    items: pa.Table,
    gram_chars: int,
    edit_percent: int,
    span_fn: Callable[[int], np.ndarray],
) -> list[tuple[list[int | None], PassageIndex]]:
    """Group items by q-gram size and return the item ids and index of each group.

    The size is halved until it suits an item, which keeps the number of groups small. Most items share one size.
    """

    @cache
    def choose_gram_size(length: int) -> int:
        lengths = np.diff(span_fn(length))
        size = gram_chars
        while (lengths // size <= lengths * edit_percent // 100).any():
            size //= 2
        return size

    groups = defaultdict(lambda: ([], []))
    for item_id, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist()):
        ids, texts = groups[choose_gram_size(len(text))]
        ids.append(item_id)
        texts.append(text)
    return [
        (ids, PassageIndex(texts, size, edit_percent, span_fn))
        for size, (ids, texts) in groups.items()
    ]


def _contains_whole_words(text: str, words: str) -> bool:
    """Return whether ``words`` occurs verbatim in ``text`` without starting or ending inside a word."""
    start = text.find(words)
    while start >= 0 and (
        INSIDE_WORD.match(text, start) or INSIDE_WORD.match(text, start + len(words))
    ):
        start = text.find(words, start + 1)
    return start >= 0


def _select_covering_passages(
    starts: np.ndarray, lengths: np.ndarray, edits: np.ndarray
) -> Iterator[int]:
    """Greedily select, from one item's matches in one text, the passages that add the most coverage.

    A window can extend past the end of a quotation by using up edits, so each edit has a two-character penalty.
    """
    starts = starts - starts.min()
    uncovered = np.ones((starts + lengths).max(), bool)
    gains = np.maximum(lengths - 2 * edits, 1)
    while gains[best := int(gains.argmax())] > 0:
        yield best
        uncovered[starts[best] : starts[best] + lengths[best]] = False
        prefix_sums = lengths_to_offsets(uncovered)
        gains = prefix_sums[starts + lengths] - prefix_sums[starts] - 2 * edits


def _find_quoted_passages(index: PassageIndex, texts: list[str]) -> Iterator[list[int]]:
    """Yield the text index, item index, start, length and edits of the passages that cover each quotation."""
    min_edits = index.find(texts)
    pairs = np.array(list(min_edits), np.int64).reshape(-1, 2)
    edits = np.fromiter(min_edits.values(), np.int64)
    order = np.lexsort(pairs.T[::-1])
    rows, passage_ids = pairs[order].T
    matches = np.column_stack([rows, *index.described(passage_ids), edits[order]])
    for start, stop in pairwise(find_run_boundaries(rows << 32 | matches[:, 1])):
        yield from (
            matches[start + best].tolist()
            for best in _select_covering_passages(*matches[start:stop, 2:].T)
        )


def _normalise_texts(texts: list[str]) -> list[str]:
    """Normalise a batch of texts. Long runs are rare and the regex is slow, so a vectorised scan finds them first."""
    normalised = [" ".join(text.casefold().split()) for text in texts]
    code_points = to_code_points("\n".join(normalised))
    repeats = np.flatnonzero(code_points[1:] == code_points[:-1])
    runs = repeats[: 1 - RUN_CHARS][
        repeats[RUN_CHARS - 1 :] - repeats[: 1 - RUN_CHARS] == RUN_CHARS - 1
    ]
    for row in np.unique(
        np.searchsorted(
            lengths_to_offsets([len(text) + 1 for text in normalised]), runs, "right"
        )
        - 1
    ):
        normalised[row] = LONG_RUN.sub(r"\1", normalised[row])
    return normalised


def _normalise_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in arrays:
        yield pa.array(_normalise_texts(texts.to_pylist()), pa.string())


def _search_batches(
    indexed: list[tuple[list[int | None], PassageIndex]],
    word_chars: int,
    arrays: Iterator[pa.Array],
) -> Iterator[pa.Array]:
    match_type = pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int32(),
            "chars": pa.int32(),
            "edits": pa.int32(),
        }
    )
    for chunk in rechunk_by_size(arrays, CHUNK_BYTES):
        texts = _normalise_texts(chunk.to_pylist())
        matches = [set() for _ in texts]
        for ids, index in indexed:
            for row, item_idx, *match_fields in _find_quoted_passages(index, texts):
                if len(
                    item_text := index.item(item_idx)
                ) >= word_chars or _contains_whole_words(texts[row], item_text):
                    matches[row].add((ids[item_idx], *match_fields))
        yield pa.array(map(list, matches), pa.list_(match_type))
