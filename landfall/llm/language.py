"""Compression-based language identification.

Each language gets a raw-content zstandard dictionary of its most common words. A text is compressed
once with each dictionary, and the smallest output determines the predicted language. The margin
over the runner-up is the confidence score.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from landfall.llm.frames import passes, text_column
from landfall.session import create_literal_df

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Above this cardinality the labels aren't languages, and the dictionaries are too big to broadcast.
MAX_LANGUAGES = 500

_COMPRESSION_LEVEL = 6
# Compress in chunks; otherwise back-references within a long text would outweigh the dictionary.
_CHUNK_BYTES = 2048
# zstandard leaves a chunk uncompressed unless it saves enough, so short texts would always tie.
# This padding makes every chunk compressible, so each dictionary match affects the output size.
_TAIL_PADDING = bytes(40)
# Longer runs of letters, as in scripts without spaces, are split into several words.
_WORD_PATTERN = r"[\p{L}\p{M}]{1,24}"

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    labelled_df: DataFrame, sample_size: int = 1000, vocab_size: int = 8000
) -> dict[str, bytes]:
    """Fit a compression dictionary for each `lang` from rows with non-null `lang` and `text`.

    Up to `sample_size` distinct texts per language are sampled by hash and used in full. Each
    dictionary lists the top `vocab_size` words by document frequency, with the most common last,
    where back-references are shortest. Texts without letters are ignored.
    """
    texts = labelled_df.select(col("lang").cast("string").alias("lang"), text_column())
    texts = texts.where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", xxhash64("text"))

    def limit_per_language(
        df: DataFrame, limit: int, *order_by: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy("lang").orderBy(*order_by))
        return df.withColumn("place", rank).where(col("place") <= limit)

    with passes(labelled_df.sparkSession) as checkpoint:
        candidates = _prefilter_samples(
            checkpoint(texts.select("lang", "draw")), sample_size
        )
        sample_keys = checkpoint(limit_per_language(candidates, sample_size, "draw"))
        sample_df = texts.join(
            broadcast(sample_keys), ["lang", "draw"], "left_semi"
        ).distinct()
        words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
        words_df = sample_df.select("lang", explode(words).alias("word"))
        doc_frequencies = words_df.groupBy("lang", "word").count()
        top_words = limit_per_language(
            doc_frequencies, vocab_size, desc("count"), "word"
        )
        vocab = (
            top_words.select("lang", "place", "word")
            .toArrow()
            .sort_by([("place", "descending")])
        )

    entries = defaultdict(list)
    for language, word in zip(vocab["lang"].to_pylist(), vocab["word"].to_pylist()):
        entries[language].append(word)
    return {
        language: f" {' '.join(entries[language])} ".encode()
        for language in sorted(entries)
    }


def _prefilter_samples(hashes: DataFrame, sample_size: int) -> DataFrame:
    """Keep each language's lowest hashes: well over `sample_size`, but few enough for one task."""
    counts = (
        hashes.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    counts = create_literal_df(hashes.sparkSession, counts, "lang string, texts long")
    expected_rank = (col("draw") / 2.0**64 + 0.5) * col("texts")
    candidates = hashes.join(broadcast(counts), "lang").where(
        expected_rank <= 1.5 * sample_size + 30
    )
    return candidates.select("lang", "draw").distinct()


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Predict each row's language from its `text`, adding or overwriting three columns.

    * `lang_pred`: the language with the smallest compressed size, with ties broken by name.
      It is 'und' if the text is null or has no letters, or if there are no dictionaries.
    * `score`: the fraction of bytes saved relative to the runner-up, from 0 to 1. A no-dictionary
      baseline is also compared, so a text in an unknown script scores about 0.
    * `rejected`: whether the language is 'und' or the score is below `min_margin`, as happens for
      ties, very short texts, and an even mix of languages.

    Rows are classified independently, so duplicates get the same result; other columns are ignored.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    prediction = _predict_language(dictionaries, min_margin)
    predictions_df = documents.select(
        struct("*").alias("row"), prediction.alias("verdict")
    )
    row = col("row")
    for name in _PREDICTION_TYPE.names:
        row = row.withField(name, col("verdict")[name])
    return predictions_df.select(row.alias("row")).select("row.*")


def drop_unidentified(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, leaving the rest unchanged."""
    return documents.where(~_predict_language(dictionaries, min_margin).rejected)


def _predict_language(dictionaries: Mapping[str, bytes], min_margin: float) -> Column:
    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(dictionaries, min_margin)
        for texts in batches:
            yield pa.array(
                map(classifier.verdict, _normalize_texts(texts)), _PREDICTION_TYPE
            )

    return predict(text_column())


def _normalize_texts(texts: pa.Array, batch_size: int = 256) -> Iterator[bytes | None]:
    """Lowercase each text and replace non-letters with spaces; yield None if it has no letters."""
    for start in range(0, len(texts), batch_size):
        batch = pc.utf8_lower(texts.slice(start, batch_size))
        normalized = pc.replace_substring_regex(
            batch, r"[^\p{L}\p{M} ][^\p{L}\p{M}]*", " "
        )
        has_letters = pc.match_substring_regex(batch, r"\p{L}")
        yield from pc.if_else(has_letters, normalized, None).cast(
            pa.large_binary()
        ).to_pylist()


class _Classifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self.min_margin = min_margin
        self.unaided = self._compressor(None)
        self.compressors = {
            language: self._compressor(
                zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            )
            for language, content in dictionaries.items()
        }

    @staticmethod
    def _compressor(
        dictionary: zstandard.ZstdCompressionDict | None,
    ) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
        )

    def verdict(self, normalized_text: bytes | None) -> tuple[str, float, bool]:
        if normalized_text is None or not self.compressors:
            return UNDETERMINED, 0.0, True
        text = b" %s " % normalized_text.strip()
        chunks = [
            text[i : i + _CHUNK_BYTES] + _TAIL_PADDING
            for i in range(0, len(text), _CHUNK_BYTES)
        ]

        def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
            return sum(len(compressor.compress(chunk)) for chunk in chunks)

        ranking = sorted(
            (compressed_size(compressor), name)
            for name, compressor in self.compressors.items()
        )
        best_size, language = ranking[0]
        runner_up_size = min(
            [compressed_size(self.unaided), *(size for size, _ in ranking[1:])]
        )
        margin = max(0.0, 1 - best_size / runner_up_size)
        return language, margin, margin < self.min_margin
