"""Finding passages of test sets in a corpus, with one Aho-Corasick automaton.

Questions, answers and documents are normalised alike: A-Z in lower case, and words of ASCII
letters, digits and non-ASCII characters joined by single spaces. One scan of a text finds the
windows of all items, and no text is shuffled.

Neighbouring windows share all but one word, so storing each would repeat every word once per
window. The automaton holds the items cut into pieces of half a window instead. Every window has one
such piece in it whole, and the windows around a piece that is found are then checked exactly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from ahocorasick import STORE_INTS, Automaton
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchlake.functions.expressions import column_list, exprs
from pitchlake.llm.batches import sizes_to_offsets, sum_segments, with_text_columns
from pitchlake.llm.words import Words, is_code_point_start, build_translation_table
from pitchlake.scratch import materialize, release

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# A matcher takes about 50 bytes of memory for each byte of the items, in every Python worker.
MAX_AUTOMATON_TEXT_BYTES = 6 << 20

_WORD_TRANSLATION_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)
_SPANS_TYPE = (
    "array<struct<start: bigint, stop: bigint, first_word: bigint, n_words: bigint>>"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    max_text_bytes: int = MAX_AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` to every row.

    `benchmark` has an `item_id` and the text columns `fields`, such as a question and an answer. A
    field with fewer than `window_words` words is one window. A word is hit if it lies in a window,
    and a document is contaminated if at least `min_hit_percent` of its words are hit. `spans` are
    the runs of hit words, with `start` and `stop` in code points of the original text, from 0.
    `item_ids` lists the items found, once each and sorted as strings.

    Null and empty texts have no words and are clean; null and empty fields match nothing. An item
    without an id hits words but is not listed. Repeated rows each get their own result.

    A benchmark of more than `max_text_bytes` is not broadcast whole. It is dealt into parts of
    about that size, which take one pass over the corpus each and give the same result.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    context = docs.sparkSession.sparkContext
    earlier = [F.array().cast("array<string>"), F.array().cast(_SPANS_TYPE)]
    stored = None
    for pass_no, items in enumerate(
        _chunk_benchmark(benchmark, fields, max_text_bytes)
    ):
        if pass_no:
            docs = materialize(docs)
            earlier = [F.col("item_ids"), F.col("spans")]
            release(stored)
            stored = docs
        # A broadcast would refer to the class by name, which executors may be unable to import.
        matcher = context.broadcast(vars(BenchmarkMatcher.of(items, window_words)))
        docs = with_text_columns(
            docs, _RESULT_SCHEMA, partial(_scan_texts, matcher), *earlier
        )
    is_contaminated = f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
    return docs.withColumn("contaminated", F.expr(is_contaminated))


def _chunk_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[list[Row]]:
    """The `item_id` and `text` of all fields, in at least one part."""
    texts = f"explode(array({column_list(fields)}))"
    items = benchmark.select(*exprs(item_id="string(item_id)", text=texts)).filter(
        "text != ''"
    )
    items = items.distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    count = ceil(total / max_bytes)
    for part in range(count):
        yield items.filter(f"pmod(xxhash64(item_id, text), {count}) = {part}").collect()


def _to_normalised_text(words: Words) -> str:
    """The words between spaces, one character per byte: word `n` follows place `bounds[n]`."""
    return " " + words.data.tobytes().decode("latin-1")


@dataclass(frozen=True)
class BenchmarkMatcher:
    """The automaton over some items, and their windows for the exact check.

    The automaton reports the number of words in a piece. `windows` has a row for each of the sorted
    `digests`: the number of its item, and where it begins and ends in the items' `text`.
    """

    automaton: Automaton
    window_words: int
    piece_words: int
    text: str
    item_ids: list[str | None]
    digests: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: Sequence[Row], window_words: int) -> Self:
        """Index rows of `item_id` and `text`. An item shorter than a window is one piece."""
        words = Words.of(
            pa.array([item.text for item in items], pa.string()),
            _WORD_TRANSLATION_TABLE,
        )
        text = _to_normalised_text(words)
        bounds = words.bounds
        piece_words = ceil(window_words / 2)
        automaton = Automaton(STORE_INTS)
        for first, count in zip(words.per_text.tolist(), words.counts.tolist()):
            size = piece_words if count >= window_words else count
            for start in range(first, first + count - size + 1, size) if count else ():
                automaton.add_word(text[bounds[start] : bounds[start + size] + 1], size)
        automaton.make_automaton()

        owners = words.owners
        starts = np.arange(len(words))
        stops = starts + np.minimum(words.counts, window_words)[owners]
        fits = stops <= words.per_text[owners + 1]
        windows = np.column_stack(
            [owners[fits], bounds[starts[fits]], bounds[stops[fits]]]
        )
        digests = np.fromiter(
            (_digest(text[begin:end]) for _, begin, end in windows), np.uint64
        )
        order = np.argsort(digests)
        ids = [item.item_id for item in items]
        return cls(
            automaton,
            window_words,
            piece_words,
            text,
            ids,
            digests[order],
            windows[order],
        )

    def find(self, words: Words) -> Iterator[tuple[int, int, frozenset]]:
        """Every occurrence of a window: its first word, the word after it, and its items' ids."""
        text = _to_normalised_text(words)
        holders_of = cache(self._holders_of)
        starts, stops = self._candidates(text, words)
        for start, stop, begin, end in zip(
            starts, stops, *words.bounds[[starts, stops]]
        ):
            if holders := holders_of(text[begin:end]):
                yield start, stop, holders

    def _candidates(self, text: str, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The pieces that the automaton finds and the windows around them, as runs of words."""
        matches = self.automaton.iter(text) if len(self.automaton) else ()
        ends, sizes = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        pieces = np.searchsorted(words.bounds, ends) - sizes
        leads = np.arange(self.window_words - self.piece_words + 1)
        windows = np.unique(pieces[sizes == self.piece_words, None] - leads)
        windows = windows[windows >= 0]
        starts = np.concatenate([pieces, windows])
        stops = np.concatenate([pieces + sizes, windows + self.window_words])
        within_one_text = stops <= words.per_text[words.owners[starts] + 1]
        return starts[within_one_text], stops[within_one_text]

    def _holders_of(self, passage: str) -> frozenset:
        digest = _digest(passage)
        first, stop = (
            self.digests.searchsorted(digest, side) for side in ("left", "right")
        )
        alike = self.windows[first:stop].tolist()
        return frozenset(
            self.item_ids[item]
            for item, begin, end in alike
            if self.text[begin:end] == passage
        )


def _digest(passage: str) -> np.uint64:
    return np.uint64(xxh64_intdigest(passage.encode("latin-1")))


def _scan_texts(
    matcher: Broadcast, texts: pa.Array, earlier_ids: pa.Array, earlier_spans: pa.Array
) -> dict[str, Sequence]:
    """Scan a chunk of texts, and unite the hits with those of earlier passes."""
    words = Words.of(texts, _WORD_TRANSLATION_TABLE)
    owners = words.owners
    is_hit = np.zeros(len(words), bool)
    found = set()
    for start, stop, holders in BenchmarkMatcher(**matcher.value).find(words):
        is_hit[start:stop] = True
        found.add((owners[start], holders))
    item_ids = [set(ids) for ids in earlier_ids.to_pylist()]
    for owner, holders in found:
        item_ids[owner] |= holders - {None}
    for first, spans in zip(words.per_text, earlier_spans.to_pylist()):
        for span in spans:
            is_hit[first + span["first_word"] :][: span["n_words"]] = True
    n_hit = sum_segments(is_hit, words.per_text)
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "item_ids": [sorted(ids) for ids in item_ids],
        "spans": [
            _extract_hit_spans(texts, words, is_hit, no) if n else []
            for no, n in enumerate(n_hit)
        ],
    }


def _extract_hit_spans(
    texts: pa.Array, words: Words, is_hit: np.ndarray, text_no: int
) -> list[tuple]:
    """The runs of hit words in one text, mapped back to its original characters."""
    first, stop = words.per_text[text_no : text_no + 2]
    edges = np.flatnonzero(np.diff(is_hit[first:stop], prepend=False, append=False))
    firsts = first + edges[::2]
    lasts = first + edges[1::2] - 1
    last_sizes = words.bounds[lasts + 1] - words.bounds[lasts] - 1
    character_at = sizes_to_offsets(
        is_code_point_start(np.frombuffer(texts[text_no].as_buffer(), np.uint8))
    )
    starts = character_at[words.origins[firsts]]
    stops = character_at[words.origins[lasts] + last_sizes]
    return list(zip(starts, stops, firsts - first, lasts - firsts + 1))
