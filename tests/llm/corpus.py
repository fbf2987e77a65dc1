"""Small test corpora. All texts are synthetic, and some are deliberately garbled."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pitchlake.operators.rows import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "    \t\r\n\v\f ",
    "a",
    "One Two",
    "ONE  two\tTHREE",
    "  leading and trailing  ",
    "it's we'll 'tis THEY'RE 12345 3.14 a_b",
    "line\nline\n\n\nline \nline\r\nline\r\n",
    "<s> </s> <unk> <0x0A> <|endoftext|>",
    "▁marked▁▁space ▁ x",
    "nul\x00byte \x1c\x1f\x85 no\xa0break line　wide",
    "ÉCOLE École école İstanbul ẞ ß ǅ é",
    "日本語のテキスト、空白なし。한국어 🙂👩‍👩‍👧 \U0010ffff�",
    "### *** $$$ %%% &&& ||| <<< >>>",
    "again " * 40,
    "x" * 5_000,
    " " * 300 + "end",
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "_key",
    "_result",
    "_found",
    "_turn",
    "_others",
    "label",
    "line",
    "a.b `c`",
]
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def prose(seed, words, vocabulary=2_000):
    """Generate a text of random words with occasional punctuation."""
    rng = random.Random(seed)
    syllables = ["ta", "ri", "mon", "é", "sul", "ka", "ne", "por", "di", "lu"]

    def generate_word():
        word_id = int(vocabulary ** rng.random())
        word = "".join(syllables[int(digit)] for digit in str(word_id))
        return word + rng.choice([""] * 10 + [",", "."])

    return " ".join(generate_word() for _ in range(words))


def junk(seed, words):
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    tokens = prose(seed, words).split()
    styles = [
        [f"{w.upper()}!!" for w in tokens],
        [f"{w}###" for w in tokens],
        [tokens[0]] * words,
    ]
    return " ".join(styles[seed % 3])


def make_documents(spark, texts, ids=None, partitions=3):
    """Create a documents DataFrame from texts, numbered from 0 unless `ids` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def make_edge_case_documents(spark):
    """Create documents with nulls, duplicate rows and ids, long text and `CONFLICTING_COLUMNS`."""
    rows = [
        (doc_id, f"Share this page\n{prose(doc_id, 40)}", "aa", "web", 1)
        for doc_id in (1, 1, 2, 3, 4, 5)
    ]
    rows += [
        (2, prose(20, 40), None, None, None),
        (6, prose(6, 100_000), "bb", "web", 2),
    ]
    rows += [(None, prose(7, 40), "bb", "web", 3), (8, "", "aa", "web", 0), (None,) * 5]
    extra_columns = {
        name: F.create_map(F.lit("mine"), F.lit(name)) for name in CONFLICTING_COLUMNS
    }
    return (
        create_literal_df(spark, rows, DOCUMENT_SCHEMA)
        .repartition(2)
        .withColumns(extra_columns)
    )


def make_labels(spark, qualities):
    """Create quality labels for documents numbered from 0."""
    return create_literal_df(
        spark, list(enumerate(qualities)), "doc_id bigint, quality int"
    )


def collect_sorted_by_id(df):
    """Collect a DataFrame's rows, sorted by `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def stored(data_dir, table, column):
    """Read one column of a Parquet table into a dict keyed by `doc_id`."""
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).sort_by("doc_id")
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist()))
