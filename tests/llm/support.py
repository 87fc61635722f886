"""Synthetic corpus builders and pure Python reference implementations of the operators with exact results."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row key key_hash text_hash size content start label rank_no part id vector step position score found "
    "fingerprint component shard block count pieces index file"
).split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ko mi ra nu se to ka".split(),
    "bb": "sch ung keit ver ö ein ach".split(),
    "cc": "при вет до ма ро ски".split(),
}


def prose(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document(doc_id, text, lang="aa", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def numbered(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def table(rows, schema=DOCUMENTS_SCHEMA) -> pa.Table:
    """Build an Arrow table from the rows, adding a dummy column for each name in CONFLICTING_COLUMN_NAMES."""
    result = pa.Table.from_pylist(rows, schema)
    for name in CONFLICTING_COLUMN_NAMES:
        result = result.append_column(
            name, pa.array(["extra"] * len(rows), pa.string())
        )
    return result


def frame(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(table(rows, schema))


def write(output_dir, **tables) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def tokenize_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text):
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_remove_repeats(texts, window_size):
    """Remove repeated byte windows and return the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [
            content[start : start + window_size]
            for start in range(len(content) - window_size + 1)
        ]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        duplicate_mask = bytearray(len(content))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results
