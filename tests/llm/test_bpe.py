import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridweek.llm.bpe import BytePairCodec, encode_texts
from gridweek.llm.bpe_lexicon import Lexicon
from gridweek.llm.bpe_vocabulary import Vocabulary
from gridweek.llm.corpus import get_tokenizer_path
from gridweek.llm.support.ragged import Ragged
from tests.llm.corpora import documents, with_edge_case_texts

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　\x00''!.-_7²٣aAdelmrstvéß中😀́\U00010d50",
    *(
        "  ",
        "'s",
        "'re",
        "'ll",
        " the",
        "ing",
        "aaaa",
        "0000",
        "====",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(10)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


def test_token_ids_match_reference_tokenizer_on_edge_cases(library):
    rng = random.Random(11)
    long_words = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ("a", "ab", "etaoinsé")
        for n in (48, 49, 3001)
    ]
    unicode_samples = [
        f"a{chr(code)}1{chr(code)}!"
        for code in range(0, 0x32000, 7)
        if not 0xD800 <= code < 0xE000
    ]
    texts = [*make_edge_case_texts(20_000), *long_words, *unicode_samples]
    lexicon = Lexicon.compile({b"<|endoftext|>": (50256,)})
    actual = (
        encode_texts(pa.array(texts), Vocabulary.load(get_tokenizer_path()), lexicon)
        .to_lists()
        .to_pylist()
    )
    assert actual == [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]


def test_memory_mapped_lexicon_matches_only_compiled_words(tmp_path):
    rng = random.Random(12)
    words = list(
        {bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 7))) for _ in range(3000)}
    )
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[::2]
    }
    (tmp_path / "lexicon").write_bytes(Lexicon.compile(entries).to_bytes())
    is_known, ids = Lexicon.map_file(str(tmp_path / "lexicon")).look_up(
        Ragged.from_rows(words, np.uint8)
    )
    assert is_known.tolist() == [word in entries for word in words]
    assert list(map(tuple, ids.to_lists().to_pylist())) == list(entries.values())


def test_lexicon_shares_states_for_common_suffixes():
    stems = {b"b": 1, b"k": 2, b"r": 3, b"s": 4}
    suffixes = {b"ing": (8,), b"ings": (8, 9)}
    entries = {
        stem + suffix: (stem_id, *suffix_ids)
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    assert Lexicon.compile(entries).n_states == len("?ings") + 2


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(get_tokenizer_path()).with_name("word_bpe_49k.json")))


@pytest.mark.parametrize(("lexicon_words", "packed"), [(20, False), (65_536, True)])
def test_encode_decode_round_trip(spark, library, lexicon_words, packed):
    docs_df = documents(spark, with_edge_case_texts(make_edge_case_texts(200)))
    codec = BytePairCodec.compile(docs_df, get_tokenizer_path(), lexicon_words)
    decoded_rows = codec.decode(codec.encode(docs_df, packed)).collect()
    assert (
        codec.encode(docs_df, packed, decoded=True).drop("n_tokens").collect()
        == decoded_rows
    )
    for input_row, decoded_row in zip(docs_df.collect(), decoded_rows, strict=True):
        ids = (
            np.frombuffer(decoded_row.ids, "<u4").tolist()
            if packed
            else decoded_row.ids
        )
        assert ids == library.encode(input_row.text or "", add_special_tokens=False).ids
        assert (decoded_row.doc_id, decoded_row.text) == (
            input_row.doc_id,
            input_row.text or "",
        )


def test_codec_compiled_from_empty_table_decodes_arbitrary_ids(spark, library):
    codec = BytePairCodec.compile(documents(spark, {}), get_tokenizer_path())
    assert codec.encode(documents(spark, {})).collect() == []
    rng = random.Random(13)
    rows = [rng.choices([*range(94, 188), 50256, 60_000, 262], k=8) for _ in range(200)]
    encoded_df = spark.createDataFrame(
        enumerate([*rows, None, [None, -1, 64]]), "doc_id long, ids array<int>"
    )
    expected = [*library.decode_batch(rows, skip_special_tokens=False), "", "a"]
    assert [row.text for row in codec.decode(encoded_df).collect()] == expected
