"""Byte-level BPE encoding and decoding. Frequent words are looked up in a lexicon; the rest use exact BPE merging."""

from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from gridweek.llm.bpe_lexicon import Lexicon
from gridweek.llm.bpe_vocabulary import Vocabulary
from gridweek.llm.bpe_words import split_words
from gridweek.llm.support.frames import StagingArea, sanitize_texts
from gridweek.llm.support.ragged import Ragged, map_chunks, lengths_to_offsets
from gridweek.storage.workspace import create_unique_folder

_MAX_LEXICON_WORD_BYTES = 64


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec whose ids match the tokenizers library with ``add_special_tokens=False``, for any lexicon."""

    vocabulary: Vocabulary
    lexicon_file: str

    @classmethod
    def compile(
        cls, docs: DataFrame, tokenizer_file: str, lexicon_words: int = 65_536
    ) -> Self:
        """Build a lexicon of the ``lexicon_words`` most frequent words in ``docs`` and distribute it to executors.

        Long texts are counted in full. Empty input produces a lexicon with no words, so every word falls back to
        BPE merging.
        """
        spark = docs.sparkSession
        vocabulary = Vocabulary.load(tokenizer_file)
        special_tokens = list(vocabulary.specials)

        def count_words(chunk: pa.RecordBatch) -> list[pa.Array]:
            words, _ = split_words(Ragged.of(chunk["text"]), special_tokens)
            counts = words.to_binary().value_counts()
            return counts.filter(
                pc.less_equal(
                    pc.binary_length(counts.field(0)), _MAX_LEXICON_WORD_BYTES
                )
            ).flatten()

        words = _find_most_frequent_words(
            map_chunks(sanitize_texts(docs), count_words, "word binary, n long"),
            lexicon_words,
        )
        ids = vocabulary.merge(Ragged.from_rows(words, np.uint8)).to_lists().to_pylist()
        entries = dict(zip(words, map(tuple, ids))) | {
            text: (token_id,) for text, token_id in vocabulary.specials.items()
        }

        # Keep the file in shared storage so that executors that start later can still fetch it.
        folder = create_unique_folder(spark, "lexicon")
        folder.remove_on_exit()
        file = folder / f"{folder.name}.fst"
        file.write_bytes(Lexicon.compile(entries).to_bytes())
        spark.sparkContext.addFile(file.uri)
        return cls(vocabulary, file.name)

    def encode(
        self, docs: DataFrame, packed: bool = False, decoded: bool = False
    ) -> DataFrame:
        """Tokenize each input row and return ``doc_id``, ``n_tokens`` and ``ids``.

        ``ids`` is an array, or a binary of little-endian uint32 values if ``packed`` is set. ``decoded`` adds the
        ``text`` column that ``decode`` would return, without the memory cost of a second Python worker per task.
        Special tokens in the text map to their ids. Null or empty texts produce no ids, and invalid UTF-8 is
        treated as U+FFFD. Nothing is truncated. Other columns are ignored, and empty input returns no rows.
        """

        def encode_chunk(chunk: pa.RecordBatch) -> list:
            ids = encode_texts(
                chunk["text"],
                self.vocabulary,
                Lexicon.map_file(SparkFiles.get(self.lexicon_file)),
            )
            columns = [
                chunk["doc_id"],
                ids.lengths,
                ids.to_binary() if packed else ids.to_lists(),
            ]
            return (
                [*columns, decode_ids(ids, self.vocabulary.spellings)]
                if decoded
                else columns
            )

        schema = (
            f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        )
        return map_chunks(
            sanitize_texts(docs),
            encode_chunk,
            f"{schema}, text string" if decoded else schema,
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each input row and return ``doc_id``, ``ids`` (array or packed binary) and ``text``.

        Special tokens are preserved, null or unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        token_bytes = self.vocabulary.spellings
        ids_type = encoded_df.schema["ids"].dataType.simpleString()

        def decode_chunk(chunk: pa.RecordBatch) -> tuple:
            ids = Ragged.of(chunk["ids"])
            ids = (
                Ragged(ids.values.view("<u4"), ids.offsets // 4)
                if ids_type == "binary"
                else ids
            )
            return chunk["doc_id"], chunk["ids"], decode_ids(ids, token_bytes)

        return map_chunks(
            encoded_df.select("doc_id", "ids"),
            decode_chunk,
            f"doc_id long, ids {ids_type}, text string",
        )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon) -> Ragged:
    """Return the token ids of each text, looking up or merging each distinct word in the batch only once."""
    words, word_offsets = split_words(Ragged.of(texts), vocabulary.specials)
    if not len(words):
        return Ragged(np.empty(0, "<i4"), word_offsets)
    dict_encoded = words.to_binary().dictionary_encode()
    unique_words = Ragged.of(dict_encoded.dictionary)
    is_known, known_ids = lexicon.look_up(unique_words)
    lookup = Ragged.stacked(
        known_ids, vocabulary.merge(unique_words.take(np.flatnonzero(~is_known)))
    )
    lookup_rows = (
        np.where(is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known))
        - 1
    )
    ids = Ragged(lookup.values.astype("<i4"), lookup.offsets).take(
        lookup_rows[dict_encoded.indices.to_numpy()]
    )
    return Ragged(ids.values, ids.offsets[word_offsets])


def decode_ids(ids: Ragged, token_bytes: Ragged) -> list[str]:
    is_known = (ids.values >= 0) & (ids.values < len(token_bytes))
    tokens = token_bytes.take(ids.values[is_known].astype(np.int64))
    texts = Ragged(
        tokens.values, tokens.offsets[lengths_to_offsets(is_known)[ids.offsets]]
    )
    return [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]


def _find_most_frequent_words(
    partial_counts_df: DataFrame, n_words: int
) -> list[bytes]:
    """Return the ``n_words`` most frequent words.

    A log2 histogram gives a minimum count to filter on first, so that not every task emits its own full top N.
    """
    with StagingArea(partial_counts_df.sparkSession, "word-counts") as staging:
        counts_df = staging.stage(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        histogram = sorted(
            counts_df.groupBy(length(F.bin("n")) - 1).count().collect(), reverse=True
        )
        cumulative = zip(histogram, accumulate(n for _, n in histogram))
        min_count = next(
            (1 << exponent for (exponent, _), total in cumulative if total >= n_words),
            1,
        )
        ranked_df = counts_df.where(col("n") >= min_count).orderBy(desc("n"), "word")
        return ranked_df.limit(n_words).toArrow()["word"].to_pylist()
