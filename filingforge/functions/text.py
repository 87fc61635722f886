"""Text helpers for Japanese filings, which mix full-width and half-width forms."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    lit,
    regexp_extract_all,
    split,
    struct,
    translate,
    trim,
)

FULL_STOP = "。"
NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]"

# Old and variant kanji that are common in names, each followed by its modern form.
KANJI_VARIANT_PAIRS = "髙高 﨑崎 嵜崎 國国 廣広 濱浜 濵浜 澤沢 齋斎 齊斉 邊辺 邉辺 嶋島 櫻桜 龍竜 藏蔵 德徳 榮栄 實実 學学 會会 鐵鉄 氣気 螢蛍"

_HIRAGANA, _KATAKANA = (
    "".join(map(chr, range(ord(first), ord(last) + 1)))
    for first, last in ("ぁゖ", "ァヶ")
)


def normalize_nfkc(text: Column | str, lower: bool = False) -> Column:
    """Apply Unicode NFKC normalization and optionally lowercase. Uses a UDF because Spark has no built-in for NFKC."""

    def normalize_value(value: str) -> str:
        # No character composes with a full stop, so sentences can be normalized independently. This is several times
        # faster on long text, because already normalized sentences pass the Unicode quick check.
        normalized = FULL_STOP.join(
            [
                unicodedata.normalize("NFKC", sentence)
                for sentence in value.split(FULL_STOP)
            ]
        )
        return normalized.lower() if lower else normalized

    @arrow_udf("string")
    def normalize_udf(values: pa.Array) -> pa.Array:
        return pa.array(
            [value and normalize_value(value) for value in values.to_pylist()],
            values.type,
        )

    return normalize_udf(text)


def normalize_for_matching(text: Column | str) -> Column:
    """Normalize character width, case, kana script and kanji variants for name matching."""
    variant_kanji, modern_kanji = map("".join, zip(*KANJI_VARIANT_PAIRS.split()))
    return translate(
        normalize_nfkc(text, lower=True),
        _HIRAGANA + variant_kanji,
        _KATAKANA + modern_kanji,
    )


def character_bigrams(text: Column | str) -> Column:
    """Return the distinct character bigrams of a string, or the string itself if it is a single character."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(..|\A.\z))"), 1))


def build_search_terms(terms: Sequence[str]) -> Column:
    """Build an array of structs pairing each original ``term`` with its normalized ``needle``.

    Match the ``needle`` against the output of ``normalize_nfkc(..., lower=True)``.
    """
    if not terms or not all(terms):
        raise ValueError("give at least one search term, and no empty one")
    normalized_terms = {
        term: unicodedata.normalize("NFKC", term).lower() for term in terms
    }
    term_structs = [
        struct(lit(term).alias("term"), lit(normalized).alias("needle"))
        for term, normalized in normalized_terms.items()
    ]
    return array(*term_structs)


def split_comma_list(column_name: str) -> Column:
    """Split a comma-separated column into an array of distinct, trimmed, non-empty items."""
    return array_distinct(array_remove(split(trim(column_name), " *, *"), ""))
