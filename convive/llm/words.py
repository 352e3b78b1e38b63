"""Counts and shares that describe a text's form."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_lines", "n_upper", "n_digits", "n_calls")
#: What rules and classifiers see: shares that don't follow a text's length.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "words_a_line": "n_words / greatest(n_lines, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "call_share": "n_calls / greatest(n_words, 1)",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for i, w in enumerate(windows):
        if found[w] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def count_text(text: str) -> tuple[int, ...]:
    """The values of COUNTS.  Words are runs without ASCII white space."""
    raw = text.encode()
    words = raw.split()
    held = lambda signs: len(raw) - len(raw.translate(None, signs))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), len(text) - held(SPACE), held(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(set(words)), len(lines), held(_UPPER), held(_DIGITS),
            held(b"!"))


def text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and COUNTS of each text (null: empty)."""
    fields = [docs.schema[c] for c in ("doc_id", *keep)]
    names = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields),
                       *(f"{c} long" for c in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_text(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *(pa.array([r[i] for r in found], pa.int64())
                                       for i in range(len(COUNTS)))],
                names=[*batch.schema.names[1:], *COUNTS])

    return docs.select("text", "doc_id", *keep).mapInArrow(count, names)


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of a table with doc_id that have a label, the same in
    each run; ``label`` is 0 or 1.  Contradicting labels of a document cancel out."""
    known = (labels.where(F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.avg(label).alias("label")).where("label in (0, 1)"))
    return rows.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
