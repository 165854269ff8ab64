"""Small synthetic corpora and helpers shared by the brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tallymill.sources.tables import literal_table, table_path

SYLLABLES = "ka lo mi ne su ra ti vo be du ge fa ré ñu ßö zy th on er an".split()

# Column names the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "findings row digest doc_rank text_hash text_id n_words kept spans start end n copies "
    "content grade word count changed payload class_id name"
).split()


def generate_text(seed, n_words):
    """Generate deterministic synthetic words with occasional full stops and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
    ).strip()


def edge_case_rows():
    """Return rows covering nulls, empty and wordless texts, duplicate rows and IDs, and a long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, "?!"),
        (904, "x"),
        (None, generate_text("no id", 90)),
        (905, generate_text("twice", 90)),
        (905, generate_text("twice", 90)),
        (906, generate_text("one text", 70)),
        (906, generate_text("another text", 70)),
        (907, "İstanbul ǅ 𝔘𝔫𝔦 \x00 nul no-break line \x1c K"),
        (908, generate_text("long", 100_000)),
    ]


def documents(spark, rows, partitions=3):
    """Build a partitioned DataFrame of (doc_id, text) rows with the CLASHING_COLUMNS added."""
    df = literal_table(spark, rows, "doc_id bigint, text string")
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    return df.repartition(partitions, "doc_id").withColumns(extra_columns)


def sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        table_path(data_dir, table_name), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def plain_words(text):
    """Split a text into words, lowercasing ASCII letters only."""
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def sha256(value):
    """Return the SHA-256 hex digest of a string or bytes."""
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def find_true_runs(flags):
    """Return the half-open (start, end) span of each run of consecutive true flags."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def frozen(value):
    """Recursively convert lists and Rows to tuples so the value is hashable."""
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows):
    """Convert a DataFrame or iterable of rows to a Counter for order-independent comparison."""
    return Counter(map(frozen, rows.collect() if hasattr(rows, "collect") else rows))
