"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample text in that language. A
document compresses best with the dictionary that shares its words and syllables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    substring,
    try_element_at,
    xxhash64,
)

from orderloom.errors import ConfigurationError
from orderloom.llm.arrays import to_struct_array
from orderloom.llm.training import get_oversampling_fraction
from orderloom.llm.workers import apply_text_udf, sanitized_text, with_struct_fields

UNDETERMINED = "und"

_COMPRESSION_LEVEL = 8
_MIN_MATCH_LENGTH = 4
_EXCERPT_CHARACTERS = 400
_LETTER_PATTERN = regex.compile(r"\p{L}")

# Compress in independent chunks so long texts match against the dictionary, not their own content.
_CHUNK_BYTES = 2048

# Zstandard stores very short inputs uncompressed unless they include highly compressible data.
_PADDING = bytes(32)

# Map digits, punctuation and line breaks to spaces, since they carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language, ordered by descending language frequency."""

    dictionaries: dict[str, bytes]

    def identify(self, documents: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add `lang_pred`, `margin`, `score` and `rejected`, based only on the full `text`.

        `lang_pred` is the language with the smallest compressed size; ties go to the more frequent
        language. `margin` is the fraction of bytes saved over the runner-up, which may be the
        no-dictionary baseline. A text is `rejected` if its margin is below `min_margin`, as is
        typical of mixed and unknown languages. `score` increases from 0 to 1 with the margin and
        equals 0.5 at `min_margin`.

        Texts that are null or have no letters are labelled "und" and rejected with score 0, as are
        all texts if the model has no languages. All rows are preserved, and output columns
        overwrite existing columns of the same name.
        """
        if min_margin <= 0:
            raise ConfigurationError("min_margin must be above 0")
        prediction = apply_text_udf(
            documents.sparkSession, self._compare, "lang_pred string, margin double"
        )
        margin = col("margin")
        return with_struct_fields(documents, prediction).withColumns(
            {
                "score": 1 - F.pow(0.5, margin / min_margin),
                "rejected": margin < min_margin,
            }
        )

    def _compare(self, texts: pa.Array) -> pa.Array:
        labels = np.array([*self.dictionaries, UNDETERMINED], object)
        best_idx = np.full(len(texts), len(labels) - 1)
        margins = np.zeros(len(texts))
        has_letters = [
            _LETTER_PATTERN.search(text) is not None for text in texts.to_pylist()
        ]
        if self.dictionaries and any(has_letters):
            normalized = _normalize_texts(texts.filter(has_letters))
            sizes = np.array(
                [_sizes(normalized, self.dictionaries[lang]) for lang in labels[:-1]]
            )
            runner_up_sizes = np.sort(
                np.vstack([sizes, _sizes(normalized, b"")]), axis=0
            )[1]
            best_idx[has_letters] = sizes.argmin(axis=0)
            margins[has_letters] = np.maximum(
                1 - sizes.min(axis=0) / runner_up_sizes, 0
            )
        return to_struct_array(
            lang_pred=pa.array(labels[best_idx], pa.string()), margin=margins
        )


def fit_languages(
    documents: DataFrame,
    examples_per_language: int = 1000,
    dictionary_bytes: int = 1 << 17,
    max_languages: int = 250,
) -> LanguageModel:
    """Build a compression dictionary for each `lang` from excerpts of its documents.

    Up to `examples_per_language` documents per language are sampled by hash, each contributing one
    short excerpt. Rows with no language or no letters are ignored, and texts are deduplicated. To
    bound the model size, raise `ConfigurationError` if there are over `max_languages` languages.
    """
    labelled_df = documents.select(
        col("lang").cast("string"),
        (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw"),
        sanitized_text(),
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN.pattern))
    counts_df = labelled_df.groupBy("lang").agg(
        approx_count_distinct("draw"), F.count("*").alias("rows")
    )
    languages = counts_df.orderBy(desc("rows"), "lang").take(max_languages + 1)
    if len(languages) > max_languages:
        raise ConfigurationError(
            f"The documents name more than {max_languages} languages"
        )

    fractions = {
        lang: get_oversampling_fraction(examples_per_language, count)
        for lang, count, _ in languages
    }
    samples: dict[str, list[str]] = {lang: [] for lang in fractions}
    for _, lang, excerpt in sorted(_sample_excerpts(labelled_df, fractions).collect()):
        samples[lang].append(excerpt)

    def build_dictionary(excerpts: list[str]) -> bytes:
        distinct = pa.array(excerpts[:examples_per_language], pa.string()).unique()
        return b" ".join(_normalize_texts(distinct))[:dictionary_bytes]

    return LanguageModel(
        {lang: build_dictionary(excerpts) for lang, excerpts in samples.items()}
    )


def _sample_excerpts(labelled_df: DataFrame, fractions: dict[str, float]) -> DataFrame:
    """Return distinct (`draw`, `lang`, `excerpt`) rows, sampled at each language's fraction.

    Rows are filtered before the shuffle, so no task has to hold all documents of a language.
    """
    fraction = try_element_at(
        map_from_arrays(
            lit(list(fractions)).cast("array<string>"),
            lit(list(fractions.values())).cast("array<double>"),
        ),
        col("lang"),
    )
    max_start = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0))
    start = pmod(xxhash64("text"), max_start + 1).cast("int")
    excerpt = substring("text", start + 1, _EXCERPT_CHARACTERS).alias("excerpt")
    return (
        labelled_df.filter(col("draw") <= fraction)
        .select("draw", "lang", excerpt)
        .distinct()
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase and deduplicate each text's words, since repeats compress with any dictionary."""
    lowered = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" ".join(dict.fromkeys(text.translate(_LETTERS_ONLY).split()))
        for text in lowered
    ]


def _sizes(texts: list[bytes], dictionary: bytes) -> list[int]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        dict_size=len(dictionary),
        min_match=_MIN_MATCH_LENGTH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    overhead = len(compressor.compress(_PADDING))

    def get_compressed_size(text: bytes) -> int:
        chunks = (
            text[start : start + _CHUNK_BYTES]
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        return sum(
            max(len(compressor.compress(chunk + _PADDING)) - overhead, 1)
            for chunk in chunks
        )

    return list(map(get_compressed_size, texts))
